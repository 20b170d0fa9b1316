"""Test that range-partitioned operators match the results of a single-partition window."""

import itertools
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from spokewise.operators import binning, quantiles, sorting, windows
from spokewise.operators.ordering import Descending
from spokewise.operators.series import add_period_change
from tests.support.compare import assert_rows, rows
from tests.support.frames import (
    make_df,
    collect_sorted,
    largest_partition_share,
    make_indexed_df,
    physical_plan,
)
from tests.support.settings import as_if_large

grouped_values = st.lists(
    st.tuples(
        st.sampled_from(["a", "a", "a", "b", None]), st.none() | st.integers(-5, 5)
    ),
    max_size=40,
)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def table(spark, pairs):
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    return make_df(spark, indexed_pairs, "n long, g string, value long")


def groups(pairs):
    keys = {key for key, _ in pairs}
    return {key: [(n, v) for n, (g, v) in enumerate(pairs) if g == key] for key in keys}


@few_examples
@given(grouped_values)
def test_running_totals_match_python_reference(spark, pairs):
    expected = []
    for key, group_rows in groups(pairs).items():
        sums = list(itertools.accumulate(value or 0 for _, value in group_rows))
        for rank, ((n, value), cumsum) in enumerate(zip(group_rows, sums), start=1):
            expected.append(
                (n, key, value, cumsum, cumsum / sums[-1] if sums[-1] else None, rank)
            )
    options = {
        "into": "sum",
        "share_into": "share",
        "rank_into": "rank",
        "skip_nulls": True,
    }
    with as_if_large(spark):
        actual = windows.add_running_total(
            table(spark, pairs), "value", ["n"], ["g"], **options
        )
        assert_rows(actual, expected)


@few_examples
@given(grouped_values, st.integers(1, 5), st.booleans())
def test_ntile_bins_match_numpy_array_split(spark, pairs, num_buckets, grouped):
    expected = dict.fromkeys(range(len(pairs)))
    for group_rows in groups([(g if grouped else "", v) for g, v in pairs]).values():
        sorted_ids = [
            n for _, n in sorted((v, n) for n, v in group_rows if v is not None)
        ]
        for bucket, row_ids in enumerate(
            np.array_split(sorted_ids, num_buckets), start=1
        ):
            expected |= dict.fromkeys(row_ids, bucket)
    with as_if_large(spark):
        actual = binning.add_ntile_bins(
            table(spark, pairs), "value", num_buckets, ["n"], ["g"] * grouped
        )
        assert dict(rows(actual.select("n", "bucket"))) == expected


@few_examples
@given(grouped_values)
def test_quantiles_match_numpy(spark, pairs):
    probabilities = {"low": 0, "third": 1 / 3, "q3": 0.75, "high": 1}
    non_null_by_group = groups([pair for pair in pairs if pair[1] is not None])
    expected = [
        (key, *np.quantile([v for _, v in group_rows], list(probabilities.values())))
        for key, group_rows in non_null_by_group.items()
    ]
    with as_if_large(spark):
        actual = quantiles.quantiles(table(spark, pairs), "value", probabilities, ["g"])
        assert_rows(
            [(key, *map(float, values)) for key, *values in rows(actual)], expected
        )


@few_examples
@given(grouped_values)
def test_quantile_and_rank_based_bands_match_numpy(spark, pairs):
    expected = dict.fromkeys(range(len(pairs)))
    for group_rows in groups(pairs).values():
        non_null = {n: v for n, v in group_rows if v is not None}
        for n, value in non_null.items():
            band_index = (
                value > np.quantile(list(non_null.values()), [0.25, 0.75])
            ).sum()
            expected[n] = ["Low", "Medium", "High"][band_index]
    with as_if_large(spark):
        from_quantiles = binning.add_quantile_bands(table(spark, pairs), "value", ["g"])
        from_ranks = binning.add_bins_and_bands(
            table(spark, pairs), "value", 3, ["n"], ["g"]
        )
        assert dict(rows(from_quantiles.select("n", "band"))) == expected
        assert dict(rows(from_ranks.select("n", "band"))) == expected


def test_row_number_sorts_nulls_last_in_both_directions(spark, any_size):
    df = make_indexed_df(spark, ["b", None, "\U0001f6b2", "Ａ", "B"], "string")
    assert collect_sorted(windows.add_row_number(df, ["value"]), "position") == [
        2,
        5,
        4,
        3,
        1,
    ]
    assert collect_sorted(
        windows.add_row_number(df, [Descending("value")]), "position"
    ) == [3, 5, 1, 2, 4]


def test_row_number_preserves_decimal_precision_at_any_magnitude(spark, large):
    bases = (-(10**20), 0, 10**13)
    amounts = [base + Decimal(cents) / 100 for base in bases for cents in (-1, 0, 1)]
    df = make_indexed_df(spark, [None, *amounts], "decimal(38,2)")
    ranked = windows.add_row_number(df, [Descending("value"), "n"])
    assert collect_sorted(ranked, "position") == list(range(10, 0, -1))


def test_running_total_propagates_nulls(spark, any_size):
    df = make_indexed_df(spark, [1, 2, None, 2])
    actual = windows.add_running_total(
        df, "value", ["n"], into="sum", share_into="share"
    )
    assert collect_sorted(actual, "sum") == [1, 3, None, None]
    assert set(collect_sorted(actual, "share")) == {None}


@pytest.mark.parametrize("offset", [1, 17, -3])
def test_lag_crosses_range_partitions_without_join(spark, large, offset):
    df = table(spark, [("a" if n % 5 else None, n % 7 or None) for n in range(40)])
    actual, expected = (
        windows.add_lag(
            df, "value", ["n"], ["g"], into="lag", offset=offset, bounded=bounded
        )
        for bounded in (False, True)
    )
    assert (
        "Join" not in physical_plan(actual)
        and physical_plan(actual).count("Exchange") == 1
    )
    assert_rows(actual, rows(expected))


def test_lag_and_first_value(spark, any_size):
    df = table(spark, [("a", None), (None, 1), ("a", 2), (None, 3), ("a", 4), ("a", 5)])
    lagged = windows.add_lag(df, "value", ["n"], ["g"], into="lag", offset=2)
    assert collect_sorted(lagged, "lag") == [None] * 5 + [2]
    first = windows.first_value(df, "value", ["n"], ["g"], into="first")
    assert collect_sorted(first, "first") == [None, 1, None, 1, None, None]


def test_group_share_handles_nulls_and_zero_totals(spark, any_size):
    df = table(
        spark, [("a", 1), ("a", 3), ("b", 2), ("b", None), (None, 1), (None, -1)]
    )
    shares = windows.add_group_share(df, "value", ["g"])
    assert collect_sorted(shares, "share") == [0.25, 0.75, None, None, None, None]
    assert (
        collect_sorted(
            windows.add_group_share(df, "value", ["g"], skip_nulls=True), "share"
        )[2]
        == 1
    )


def test_period_change_fills_missing_lag_with_current_value(spark):
    changes = add_period_change(
        make_indexed_df(spark, [0, 5, 10, None, 4]), "value", "n"
    )
    assert collect_sorted(changes, "value_lag_1") == [0, 0, 5, 10, 4]
    assert collect_sorted(changes, "pct_diff_1") == [None, None, 1.0, None, 0.0]


@pytest.mark.parametrize("n", [2, 1500, 5000])
def test_top_last_and_slice_rows_support_any_length(spark, n):
    df = spark.range(2000)
    sort_keys = [Descending("id")]
    all_rows = [(2000 - position, position) for position in range(1, 2001)]
    assert_rows(windows.top_rows(df, n, sort_keys), all_rows[:n])
    assert_rows(sorting.last_rows(df, n, sort_keys), all_rows[-n:])
    assert_rows(sorting.slice_rows(df, 2, n, sort_keys), all_rows[1:n])


def test_top_rows_applies_partial_limit_before_shuffle(spark):
    top = windows.top_rows(
        spark.range(100).withColumn("g", col("id") % 2), 3, ["id"], ["g"]
    )
    assert "row_number(), 3, Partial" in physical_plan(top)


@pytest.mark.parametrize("by", [[], ["g"]])
def test_single_group_of_identical_rows_is_split_across_partitions(spark, large, by):
    df = spark.range(0, 20_000, 1, 16).select(
        (col("id") < 0).alias("g"), lit(1).alias("value")
    )
    ranked = windows.add_row_number(df, ["value"], by)
    assert Counter(collect_sorted(ranked, "position", "position")) == Counter(
        range(1, 20_001)
    )
    assert largest_partition_share(ranked) < 0.8


def test_row_number_requires_sort_key(spark):
    with pytest.raises(ValueError, match="sort key"):
        windows.add_row_number(spark.range(1), [])
