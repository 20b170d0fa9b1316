from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spokewise.operators import aggregates, joins, recode, sizing, skew
from tests.support.compare import assert_rows, rows
from tests.support.frames import (
    make_df,
    collect_sorted,
    largest_partition_share,
    make_indexed_df,
    physical_plan,
)
from tests.support.settings import configured


@pytest.fixture
def sides(spark):
    left = make_df(
        spark, [(1, "a"), (0, "b"), (None, "c")], "`product.id` int, note string"
    )
    right = make_df(
        spark, [(1, "x"), (1, "y"), (None, "z")], "`bike.id` long, note string"
    )
    return left, right, {"product.id": "bike.id"}


@pytest.fixture(params=[6, None], ids=["hot id", "hot null"])
def skewed(spark, request):
    """Return a fact table with one hot key in half its rows and a dimension that duplicates it."""
    key = when(col("id") % 2 == 0, request.param).otherwise(col("id") % 5000)
    facts = spark.range(0, 100_000, 1, 32).select("id", key.alias("key"))
    keys = [(key,) for key in [*range(8, 4000), request.param, request.param]]
    return facts, make_df(spark, keys, "key int").withColumn("found", lit(1))


def test_left_join_handles_unmatched_duplicate_and_null_keys(sides, any_size):
    joined = joins.left_join(*sides)
    assert joined.columns == ["product.id", "note_x", "note_y"]
    assert_rows(
        joined, [(1, "a", "x"), (1, "a", "y"), (0, "b", None), (None, "c", "z")]
    )


def test_null_safe_matching_can_be_disabled(sides):
    assert (None, "c", None) in rows(joins.left_join(*sides, match_nulls=False))


def test_semi_and_anti_joins_are_complementary(sides):
    assert_rows(joins.matching_rows(*sides), [(1, "a"), (None, "c")])
    assert_rows(joins.anti_join(*sides), [(0, "b")])


def test_salting_reduces_skew_and_preserves_results(spark, skewed, large):
    facts, dimension = skewed
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        unsalted = joins.left_join(facts, dimension, ["key"])
        salted = joins.star_join(facts, (dimension, ["key"]))
        assert largest_partition_share(unsalted) > 0.5
        assert largest_partition_share(salted) < 0.15
        assert (
            salted.exceptAll(unsalted).isEmpty()
            and salted.count() == unsalted.count() == 150_000
        )


def test_salting_reduces_dimension_side_skew(spark, skewed, large):
    dimension = skewed[0]
    facts = skewed[1].withColumn("key", col("key").cast("long"))
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        unsalted = joins.left_join(facts, dimension, ["key"])
        salted = joins.star_join(facts, (dimension, ["key"]))
        assert largest_partition_share(unsalted) > 0.5
        assert largest_partition_share(salted) < 0.2
        assert (
            salted.exceptAll(unsalted).isEmpty() and salted.count() == unsalted.count()
        )


def test_salted_join_handles_hot_keys_on_either_or_both_sides(spark, large):
    left = spark.range(0, 900, 1, 3).selectExpr(
        "id AS a", "array(1, 2, id)[id % 3] AS key"
    )
    right = spark.range(0, 900, 1, 3).selectExpr(
        "id AS b", "array(2, 5, id)[id % 3] AS key"
    )
    unsalted = joins.left_join(left, right, ["key"])
    salted = joins.star_join(left, (right, ["key"]))
    assert "_left_salt" in physical_plan(salted)
    assert salted.exceptAll(unsalted).isEmpty() and salted.count() == unsalted.count()


def test_key_with_two_rows_is_not_salted_at_high_partition_count(spark):
    dimension = spark.range(0, 400_000, 1, 4).select((col("id") % 200_000).alias("key"))
    facts = spark.range(100).select(col("id").alias("key"))
    conf = {
        "spark.sql.shuffle.partitions": "20000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, conf):
        assert "Generate" not in physical_plan(
            joins.star_join(facts, (dimension, ["key"]))
        )


def test_shared_hot_key_is_salted_on_both_sides(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(0, 900_000, 1, 32).select(key.alias("key"))
    with configured(spark, {"spark.sql.shuffle.partitions": "20000"}):
        (hot_keys,) = skew.detect_hot_keys(df, [col("key")])
    left, right = (skew.JoinSide(df.toDF(name), [col(name)], hot_keys) for name in "ab")
    with mock.patch.object(type(df), "join", autospec=True) as mock_join:
        skew.salted_left_join(left, right, [col("a") == col("b")])
    for side in mock_join.call_args.args[:2]:
        rows_per_task = side.groupBy(side.columns).count()
        total_rows, max_task_rows = rows_per_task.agg(
            F.sum("count"), F.max("count")
        ).first()
        assert total_rows <= 600_000 + 16 * 300_000 and max_task_rows <= 20_000


def test_fact_join_balances_partitions_and_preserves_results(skewed, large):
    facts, dimension = skewed
    with mock.patch.object(
        sizing, "JOIN_TASK_BYTES", sizing.estimated_bytes(facts) // 24
    ):
        joined = joins.fact_join(facts, dimension, ["key"])
    expected = joins.left_join(facts, dimension, ["key"])
    assert largest_partition_share(joined) < 0.1
    assert (
        joined.exceptAll(expected).isEmpty()
        and joined.count() == expected.count() == 150_000
    )


def test_fact_join_matches_left_join_columns_and_rows(sides, any_size):
    joined = joins.fact_join(*sides)
    assert joined.columns == ["product.id", "note_x", "note_y"]
    assert_rows(
        joined, [(1, "a", "x"), (1, "a", "y"), (0, "b", None), (None, "c", "z")]
    )


def test_star_join_shuffles_facts_once_and_preserves_results(spark, skewed, large):
    facts, products = skewed
    facts = facts.selectExpr(
        "*", "if(id % 3 = 0, null, id % 2001) AS shop", "id % 3001 AS day"
    )
    shops = make_df(
        spark, [(n, 2) for n in [*range(1500), 7, None]], "shop int, found int"
    )
    days = make_df(spark, [(n, -n) for n in range(2500)], "day long, weather long")
    dimensions = (products, ["key"]), (shops, ["shop"]), (days, ["day"])
    with mock.patch.object(
        sizing, "JOIN_TASK_BYTES", sizing.estimated_bytes(facts) // 27
    ):
        joined, expected = joins.star_join(facts, *dimensions), facts
    for join_spec in dimensions:
        expected = joins.left_join(expected, *join_spec)
    assert physical_plan(joined).count("Exchange") == 1 + len(dimensions)
    assert joined.columns == expected.columns and largest_partition_share(joined) < 0.1
    assert joined.exceptAll(expected).isEmpty() and joined.count() == expected.count()


@pytest.mark.parametrize("hash_slices, cells", [(1, 16), (5, 25)])
def test_star_join_limits_replication_of_large_dimensions(
    spark, large, hash_slices, cells
):
    facts = spark.range(0, 6400, 1, 2).selectExpr(
        "id", "id % 2003 AS bike", "id % 2011 AS shop"
    )
    bikes = spark.range(2000).selectExpr("id AS bike", "-id AS price")
    dimensions = (bikes, ["bike"]), (bikes.toDF("shop", "rent"), ["shop"])
    limits = {
        "JOIN_TASK_BYTES": sizing.estimated_bytes(facts) // 32,
        "HASH_TABLE_BYTES": sizing.estimated_bytes(bikes) // hash_slices,
    }
    low_parallelism = mock.patch.object(
        type(spark.sparkContext), "defaultParallelism", 2
    )
    with mock.patch.multiple(sizing, **limits), low_parallelism:
        joined = joins.star_join(facts, *dimensions)
    expected = joins.left_join(joins.left_join(facts, *dimensions[0]), *dimensions[1])
    assert joined.rdd.getNumPartitions() == cells and "Sort" not in physical_plan(
        joined
    )
    assert_rows(joined, rows(expected))


def test_aqe_splits_skewed_partition_in_unsalted_join(spark, skewed, large):
    conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    with configured(spark, conf):
        totals = (
            joins.left_join(*skewed, ["key"])
            .groupBy("key")
            .agg(F.sum("id"), F.sum("found"))
        )
        totals.collect()
    assert "skew=true" in physical_plan(totals)


@pytest.mark.parametrize("skip_nulls", [False, True])
def test_pre_aggregation_preserves_sums(spark, skip_nulls):
    df = make_indexed_df(spark, [1, 2, None, 4, 5, None, None, 8, None]).withColumn(
        "n", col("n") % 3
    )
    expected, actual = (
        aggregates.sum_by_group(
            input_df, {"sum": "value"}, ["n"], skip_nulls=skip_nulls
        )
        for input_df in (df, aggregates.pre_aggregate(df, "value", ["n"]))
    )
    assert_rows(actual, rows(expected))


def test_recode_does_not_chain_mappings(spark):
    df = make_indexed_df(spark, ["a", "b", "A", None], "string")
    recoded = recode.recode_values(df, "value", {"a": "b", "b": "c"})
    assert collect_sorted(recoded, "value") == ["b", "c", "A", None]
