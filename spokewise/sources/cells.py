"""Cast cell text to typed values. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_add, when

from spokewise.functions.dates import parse_date
from spokewise.functions.numbers import finite
from spokewise.sources.xlsx import DATE, NUMBER

NUMERIC_TEXT = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]+)([eE][+-]?[0-9]{1,3})?\z"

_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]+)\z"
_ISO_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_TIME_TEXT = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?Z?)?\z"
)

_SECONDS_PER_DAY = 86_400
_EPOCH_1904_SERIAL = 1_462
_MAX_DATE_SERIAL = 2_958_465
# Excel's 1900 date system includes the nonexistent date 29 February 1900.
_FAKE_LEAP_DAY_SERIAL = 60


def convert_cell(
    text: Column, cell_type: Column, data_type: str, uses_1904_epoch: Column
) -> Column:
    """Cast a cell to ``data_type``. Each type accepts the following input:

    - bigint: whole numbers, and text that is optionally signed digits
    - double or decimal: numbers, and text that is a plain decimal number
    - timestamp_ntz: date serials, to the nearest second, and yyyy-MM-dd text
    - boolean: TRUE and FALSE, case-insensitive
    - string: every cell, as stored
    """
    is_number = cell_type.isin(NUMBER, DATE)
    if data_type == "string":
        return text
    if data_type == "bigint":
        decimal_value = text.try_cast("decimal(38,18)")
        return when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint")).when(
            is_number & (decimal_value % 1 == 0), decimal_value.try_cast("bigint")
        )
    if data_type == "double":
        return finite(
            when(is_number | text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
        )
    if data_type.startswith("decimal"):
        return when(is_number | text.rlike(_DECIMAL_TEXT), text.try_cast(data_type))
    if data_type == "timestamp_ntz":
        serial = when(is_number, text.try_cast("double"))
        return when(serial.isNotNull(), _from_serial(serial, uses_1904_epoch)).when(
            (cell_type == DATE) | text.rlike(_ISO_DATE_TEXT),
            text.try_cast("timestamp_ntz"),
        )
    if data_type == "boolean":
        return when(text.rlike(r"(?i)\A(true|false)\z"), text.try_cast("boolean"))
    raise ValueError(f"cells cannot be converted to {data_type}")


def parse_time_text(text: Column) -> Column:
    """Parse a year-first date, or an ISO datetime without an offset, as a timestamp."""
    return when(text.rlike(_ISO_TIME_TEXT), text.try_cast("timestamp_ntz")).otherwise(
        parse_date(text).cast("timestamp_ntz")
    )


def _from_serial(serial: Column, uses_1904_epoch: Column) -> Column:
    days = (
        when(uses_1904_epoch, serial + _EPOCH_1904_SERIAL)
        .when(serial < _FAKE_LEAP_DAY_SERIAL, serial + 1)
        .when(serial >= _FAKE_LEAP_DAY_SERIAL + 1, serial)
    )
    in_range = (serial >= 0) & (days <= _MAX_DATE_SERIAL)
    seconds = F.round(when(in_range, days) * _SECONDS_PER_DAY).cast("long")
    return timestamp_add("SECOND", seconds, lit("1899-12-30").cast("timestamp_ntz"))
