"""Ntile buckets and quantile bands for groups of any size. Both are null for a null value."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, count, lit, when

from spokewise.functions.names import col, cols
from spokewise.operators.joins import join_group_summary
from spokewise.operators.ordering import OrderBy
from spokewise.operators.prefix_sums import RunningSumSpec, add_running_sums
from spokewise.operators.quantiles import exact_probability, quantiles
from spokewise.operators.windows import add_row_number, with_group_aggregates
from spokewise.storage.scratch import materialize


class Bands(NamedTuple):
    """Labels for values strictly ``above`` the quantile at each probability, plus a default."""

    above: Mapping[str, float]
    otherwise: str


QUARTILE_BANDS = Bands({"High": 0.75, "Medium": 0.25}, "Low")


def add_ntile_bins(
    df: DataFrame,
    column: str,
    num_buckets: int,
    tie_break: OrderBy = (),
    by: Sequence[str] = (),
    *,
    into: str = "bucket",
) -> DataFrame:
    """Split each group, in ascending value order, into buckets whose sizes differ by at most one."""
    order_by = [column, *tie_break]
    if by:
        ranked = add_running_sums(
            df, {"_place": col(column).isNotNull().cast("int")}, order_by, by
        )
    else:
        ranked = add_row_number(df, order_by, into="_place")
        ranked = with_group_aggregates(ranked, {"_place_total": count(col(column))})
    return ranked.select(*cols(df.columns), _bucket(column, num_buckets).alias(into))


def add_quantile_bands(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    *,
    bands: Bands = QUARTILE_BANDS,
    into: str = "band",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Label each row by the highest exact quantile that its value exceeds within its group.

    Only the distinct values are sorted; ``df`` itself is just scanned twice. To scan it only once,
    pass ``counted``: the same values, pre-aggregated with a ``count`` column.
    """
    probabilities = {f"_{label}": p for label, p in bands.above.items()}
    thresholds = quantiles(
        counted or df, column, probabilities, by, copies="count" if counted else None
    )
    joined = join_group_summary(
        df, materialize(thresholds) if by else thresholds, by, skewed=True
    )
    band = _band_label(column, bands, lambda label: col(column) > col(f"_{label}"))
    return joined.select(*cols(df.columns), band.alias(into))


def add_bins_and_bands(
    df: DataFrame,
    column: str,
    num_buckets: int,
    tie_break: OrderBy = (),
    by: Sequence[str] = (),
    *,
    bands: Bands = QUARTILE_BANDS,
) -> DataFrame:
    """Add ``bucket`` as in :func:`add_ntile_bins` and ``band`` as in :func:`add_quantile_bands`.

    Both are derived from a single sort, without computing quantiles: a value exceeds the quantile
    at p if and only if more than (n - 1)p values are smaller than it.
    """
    rank_increments = {"_place": col(column).isNotNull().cast("int")}
    tie_rank_spec = RunningSumSpec({"_place_in_tie": lit(1)}, [*by, column])
    ranked = add_running_sums(
        df, rank_increments, [column, *tie_break], by, also=tie_rank_spec
    )
    num_smaller = col("_place") - col("_place_in_tie")
    num_others = col("_place_total") - 1
    band = _band_label(
        column,
        bands,
        lambda label: num_smaller > num_others * exact_probability(bands.above[label]),
    )
    bucket = _bucket(column, num_buckets)
    return ranked.select(*cols(df.columns), bucket.alias("bucket"), band.alias("band"))


def _bucket(column: str, num_buckets: int) -> Column:
    """Return the ntile bucket for row ``_place`` of ``_place_total``, with larger buckets first."""
    if num_buckets < 1:
        raise ValueError("there must be at least one bucket")
    row_index = col("_place") - 1
    remainder = col("_place_total") % num_buckets
    base_size = _integer_divide(col("_place_total"), lit(num_buckets))
    return (
        when(col(column).isNull(), None)
        .when(
            row_index < remainder * (base_size + 1),
            _integer_divide(row_index, base_size + 1) + 1,
        )
        .otherwise(_integer_divide(row_index - remainder, base_size) + 1)
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _band_label(
    column: str, bands: Bands, exceeds_quantile: Callable[[str], Column]
) -> Column:
    band = when(col(column).isNull(), None)
    for label in sorted(bands.above, key=bands.above.get, reverse=True):
        band = band.when(exceeds_quantile(label), label)
    return band.otherwise(bands.otherwise)
