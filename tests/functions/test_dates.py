from datetime import date, datetime

import pytest

from spokewise.functions import dates
from tests.support.frames import evaluate


def test_parse_date_accepts_supported_formats(spark):
    date_strings = ["2011-01-07", "2011-1-7", "2011/1/07", "20110107"]
    assert (
        evaluate(spark, dates.parse_date, date_strings, "string")
        == [date(2011, 1, 7)] * 4
    )


def test_parse_date_returns_null_for_invalid_input(spark):
    invalid_dates = ["2011-02-30", "20111301", "2011-00-10"]
    unsupported_formats = [
        "07/01/2011",
        "2011-01/07",
        "2011-01",
        "2011-01-07T10:00",
        "2011-01-07\n",
        "",
        None,
    ]
    assert set(
        evaluate(spark, dates.parse_date, invalid_dates + unsupported_formats, "string")
    ) == {None}


@pytest.mark.parametrize(
    "unit, start, following",
    [
        ("day", date(2012, 2, 29), date(2012, 3, 1)),
        ("week", date(2012, 2, 27), date(2012, 3, 5)),
        ("month", date(2012, 2, 1), date(2012, 3, 1)),
        ("quarter", date(2012, 1, 1), date(2012, 4, 1)),
        ("year", date(2012, 1, 1), date(2013, 1, 1)),
    ],
)
def test_floor_and_ceiling_date_return_period_bounds(spark, unit, start, following):
    timestamps = [datetime(2012, 2, 29, 23, 59, 59)]
    assert evaluate(
        spark, lambda d: dates.floor_date(d, unit), timestamps, "timestamp_ntz"
    ) == [start]
    assert evaluate(
        spark, lambda d: dates.ceiling_date(d, unit), timestamps, "timestamp_ntz"
    ) == [following]


def test_floor_date_raises_on_unknown_unit(spark):
    with pytest.raises(ValueError, match="fortnight"):
        evaluate(spark, lambda d: dates.floor_date(d, "fortnight"), [], "date")
