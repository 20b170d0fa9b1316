"""Recode column values using a small mapping or a lookup table of any size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, when

from spokewise.functions.names import col
from spokewise.operators.joins import left_join
from spokewise.operators.ordering import OrderBy
from spokewise.operators.windows import first_rows


def recode_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace the values in ``mapping`` in a single pass, leaving unmapped values unchanged."""
    replacements = [when(col(column) == old, new) for old, new in mapping.items()]
    return df.withColumn(column, coalesce(*replacements, col(column)))


def deduplicate_rules(
    rules: DataFrame, old_col: str, new_col: str, precedence: OrderBy
) -> DataFrame:
    """Keep the first non-null mapping per ``old_col`` value, so recoding never duplicates rows."""
    return first_rows(
        rules.filter(col(old_col).isNotNull() & col(new_col).isNotNull()),
        precedence,
        [old_col],
    )


def recode_from_table(
    df: DataFrame,
    column: str,
    rules: DataFrame,
    old_col: str,
    new_col: str,
    *,
    into: str | None = None
) -> DataFrame:
    """Apply rules from :func:`deduplicate_rules` in a single pass, keeping their other columns."""
    joined = left_join(
        df, rules.withColumnRenamed(new_col, "_new"), {column: old_col}, hot_keys_in=df
    )
    return joined.withColumn(into or column, coalesce("_new", col(column))).drop("_new")
