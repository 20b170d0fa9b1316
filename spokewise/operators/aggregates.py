"""Grouped aggregations. Each is a single hash aggregation with a map-side combine before shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct

from spokewise.functions.aggregates import mean, missing, total
from spokewise.functions.names import col, cols


def sum_by_group(
    df: DataFrame,
    measures: Mapping[str, str],
    by: Sequence[str] = (),
    *,
    skip_nulls: bool = False,
    with_known: bool = False,
) -> DataFrame:
    """Sum columns per group; ``measures`` maps each output column name to its source column.

    A sum is null if any input value is null, unless ``skip_nulls`` is set. ``with_known`` adds a
    ``known_<name>`` column per measure with the sum of its non-null values.
    """
    sums = [
        total(col(source), skip_nulls=skip_nulls).alias(name)
        for name, source in measures.items()
    ]
    for name, source in measures.items() if with_known else ():
        sums.append(total(col(source), skip_nulls=True).alias(f"known_{name}"))
    return df.groupBy(cols(by)).agg(*sums)


def add_up(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum all non-grouping columns per group, keeping their names and treating null as 0."""
    return sum_by_group(
        df, {name: name for name in df.columns if name not in by}, by, skip_nulls=True
    )


def pre_aggregate(df: DataFrame, measure: str, by: Sequence[str]) -> DataFrame:
    """Reduce each group to at most two rows: the sum of its non-null values, and one for any nulls.

    Any downstream sum of the measure gives the same result as over ``df``, whether or not it skips
    nulls. Pre-aggregating by the join key before a join removes skew from hot keys.
    """
    grouped = df.groupBy(*cols(by), col(measure).isNull().alias("_unknown"))
    return grouped.agg(F.sum(col(measure)).alias(measure)).drop("_unknown")


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns of the same type into distinct (attribute, value) rows."""
    return df.unpivot([], cols(columns), "attribute", "value").distinct()


def summarize(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count, null count, sum, mean, min and max, in one row per group and measure."""
    summaries = []
    for name in measures:
        value = col(name)
        summaries.append(
            struct(
                lit(name).alias("measure"),
                count(value).alias("n"),
                missing(value).alias("missing"),
                total(value, skip_nulls=True).cast("double").alias("total"),
                mean(value, skip_nulls=True).alias("mean"),
                F.min(value).cast("double").alias("minimum"),
                F.max(value).cast("double").alias("maximum"),
            )
        )
    grouped = df.groupBy(cols(by)).agg(array(*summaries).alias("_summaries"))
    return grouped.select(*cols(by), inline("_summaries"))


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column: position, type, row and non-null counts, and min/max as strings."""
    profiles = [
        struct(
            lit(position).cast("long").alias("position"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(col(name)).alias("value_count"),
            F.min(col(name)).cast("string").alias("minimum"),
            F.max(col(name)).cast("string").alias("maximum"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*profiles).alias("_profiles")).select(inline("_profiles"))
