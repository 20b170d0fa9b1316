"""Approximate aggregations with known error bounds, where each task emits a fixed-size sketch."""

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from spokewise.functions.dates import floor_date
from spokewise.functions.names import col, cols
from spokewise.operators.windows import top_rows, with_group_aggregates
from spokewise.storage.scratch import materialize

# 2^15 HyperLogLog registers give a standard error of 0.6%.
DISTINCT_COUNT_BITS = 15


def approx_quantiles(
    df: DataFrame,
    column: str,
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    *,
    rank_error: float = 1e-4,
) -> DataFrame:
    """Return approximate percentiles, with one row per group and ``percent``.

    Each row holds the group's non-null count ``n`` and an observed ``value`` near that rank.
    """
    values = percentile_approx(
        col(column).cast("double"),
        [percent / 100 for percent in percentiles],
        round(1 / rank_error),
    )
    grouped = df.filter(col(column).isNotNull()).groupBy(cols(by))
    summaries = grouped.agg(count("*").alias("n"), values.alias("value"))
    labels = lit(list(percentiles)).cast("array<bigint>").alias("percent")
    return summaries.select(*cols(by), "n", inline(arrays_zip(labels, "value")))


def approx_balanced_ranges(
    df: DataFrame, column: str, num_ranges: int
) -> list[tuple[int, int]]:
    """Split an integer column into up to ``num_ranges`` contiguous ranges of similar row count.

    Each range is an inclusive (first, last) pair.
    """
    probabilities = [i / num_ranges for i in range(1, num_ranges + 1)]
    bounds_expr = percentile_approx(col(column), probabilities, 100 * num_ranges)
    low, high, bounds = df.agg(
        F.min(col(column)), F.max(col(column)), bounds_expr
    ).first()
    if low is None:
        return []
    upper_bounds = sorted(
        {bound for bound in bounds[:-1] if low <= bound < high} | {high}
    )
    return [
        (prev_end + 1, end)
        for prev_end, end in itertools.pairwise([low - 1, *upper_bounds])
    ]


def approx_distinct_by_period(
    df: DataFrame, date_col: str, count_cols: Mapping[str, str]
) -> DataFrame:
    """Return approximate distinct counts and the exact ``row_count`` per month and per year.

    ``count_cols`` maps each output name to the column to count. Yearly counts are merged from the
    monthly sketches, so the input is scanned once.
    """
    sketches = [
        hll_sketch_agg(col(source), DISTINCT_COUNT_BITS).alias(name)
        for name, source in count_cols.items()
    ]
    monthly_sketches = (
        df.filter(col(date_col).isNotNull())
        .groupBy(floor_date(col(date_col)).alias("month"))
        .agg(count("*").alias("row_count"), *sketches)
        .withColumn("year", floor_date(col("month"), "year"))
    )
    period_sketches = (
        monthly_sketches.unpivot(
            ["row_count", *count_cols], ["month", "year"], "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[hll_union_agg(name).alias(name) for name in count_cols],
        )
    )
    # After a union, a sketch is estimated from its registers alone, which makes the estimate
    # independent of row order.
    return period_sketches.withColumns(
        {name: hll_sketch_estimate(hll_union(name, name)) for name in count_cols}
    )


def heavy_hitters(
    df: DataFrame, key: str, weight: str, share: float, error: float
) -> DataFrame:
    """Find the keys that account for more than ``share`` of the total positive, integer ``weight``.

    Returns each key with its weight, underestimated by at most ``error`` of the total, and the exact
    ``total``. No key above ``share`` is missed, and none below ``share - error`` is returned.
    Each task keeps a Misra-Gries sketch of 1 / ``error`` counters (Agarwal et al., "Mergeable
    Summaries", 2012), so the shuffle size does not grow with key cardinality.
    """
    num_counters = math.ceil(1 / error)
    valid_df = df.filter(col(key).isNotNull() & (col(weight) > 0))
    valid_df = valid_df.select(
        col(key).alias("key"), col(weight).cast("long").alias("weight")
    )
    schema = f"key {df.schema[key].dataType.simpleString()}, weight long"
    sketches = valid_df.mapInArrow(
        lambda batches: _sketch_partition(batches, num_counters), schema
    )
    merged = materialize(sketches.groupBy("key").agg(F.sum("weight").alias("weight")))
    return (
        with_group_aggregates(merged, {"total": F.sum("weight")})
        .filter(
            col("key").isNotNull() & (col("weight") > (share - error) * col("total"))
        )
        .toDF(key, weight, "total")
    )


def _sketch_partition(
    batches: Iterator[pa.RecordBatch], num_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Misra-Gries sketch, plus a null-key row with the discarded weight."""
    sketch, total_weight = None, 0
    for batch in batches:
        table = pa.table(batch.columns, names=["key", "weight"])
        total_weight += pc.sum(table["weight"], min_count=0).as_py()
        table = table if sketch is None else pa.concat_tables([sketch, table])
        sums = table.group_by("key", use_threads=False).aggregate([("weight", "sum")])
        weights = sums["weight_sum"].to_numpy()
        if len(weights) > num_counters:
            weights = (
                weights
                - weights[weights.argpartition(-num_counters - 1)[-num_counters - 1]]
            )
        sketch = pa.table({"key": sums["key"], "weight": weights}).filter(weights > 0)
    if sketch is not None:
        discarded_weight = total_weight - pc.sum(sketch["weight"], min_count=0).as_py()
        yield from sketch.to_batches()
        yield pa.record_batch([[None], [discarded_weight]], schema=sketch.schema)


def repeatable_sample(
    df: DataFrame, key: str, size: int, by: Sequence[str] = (), *, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample of ``size`` rows per group, or all rows if fewer.

    Rows are sampled by a hash of their unique ``key``, independent of storage and partitioning.
    """
    hashed = df.withColumn("_draw", xxhash64(col(key), lit(seed)))
    return top_rows(hashed, size, ["_draw", key], by, into="_place").drop(
        "_draw", "_place"
    )
