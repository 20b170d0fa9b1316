"""Final column selection and type casting for plan output."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from spokewise.functions.names import col


def result(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (all by default), casting decimals to doubles for charting."""
    decimal_cols = {
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    }
    return df.select(
        [
            col(name).cast("double").alias(name) if name in decimal_cols else col(name)
            for name in columns or df.columns
        ]
    )
