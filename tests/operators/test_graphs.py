import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spokewise.operators import graphs, sketches, spelling
from tests.support.compare import assert_rows, rows
from tests.support.frames import make_df


def test_resolves_long_chains_and_detects_long_cycles(spark):
    chain = [(n, n + 1) for n in range(70)]
    cycle = [(100 + n, 100 + (n + 1) % 16) for n in range(16)] + [(99, 100)]
    edges = make_df(
        spark, [*chain, *cycle, (200, 200), (201, 200)], "old long, new long"
    )
    expected = [(n, 70, 70 - n, False) for n in range(70)]
    expected += [(n, None, None, True) for n, _ in cycle]
    expected += [(200, 200, 0, False), (201, 200, 1, False)]
    assert_rows(graphs.resolve_chains(edges, "old", "new"), expected)


def test_connected_components_of_shuffled_path_star_and_self_loop(spark, large):
    path = random.Random(0).sample(range(60), 60)
    star_edges = [(150, leaf) for leaf in range(100, 200)]
    edges = make_df(
        spark, [*zip(path, path[1:]), *star_edges, (300, 300)], "a long, b long"
    )
    expected = [(n, 0) for n in range(1, 60)] + [(n, 100) for n in range(101, 200)]
    assert_rows(graphs.connected_components(edges, "a", "b"), expected)


def test_matches_spellings_only_at_edit_distance_one(spark):
    long_word = "ab" * 500
    word_counts = {
        "carbon": 9,
        "carbn": 1,
        "scarbon": 1,
        "carbons": 1,
        "carban": 1,
        "carbno": 1,
    }
    word_counts |= {"cabron": 1, long_word: 2, long_word + "c": 1, long_word[2:]: 1}
    words = make_df(spark, word_counts.items(), "word string, uses long")
    matches_df = spelling.find_more_frequent_spellings(words)
    expected = dict.fromkeys(["carbn", "scarbon", "carbons", "carban"], "carbon") | {
        long_word + "c": long_word
    }
    assert dict(rows(matches_df.select("word", "commoner_word"))) == expected


def test_heavy_hitters_stay_within_error_bound_with_few_counters(spark):
    key = when(col("id") % 10 == 0, col("id") % 30).otherwise(col("id"))
    df = spark.range(0, 90_000, 1, 3).select(key.alias("key"), lit(2).alias("weight"))
    actual = sorted(
        rows(sketches.heavy_hitters(df, "key", "weight", share=0.03, error=0.01))
    )
    assert [(key, total) for key, _, total in actual] == [
        (key, 180_000) for key in (0, 10, 20)
    ]
    assert all(6000 - 1800 <= weight <= 6000 for _, weight, _ in actual)


def test_distinct_estimates_do_not_depend_on_order_or_duplicates(spark):
    df = spark.range(0, 200_000, 1, 1).withColumn("day", lit("2011-01-07").cast("date"))
    shuffled = df.union(df).repartition(5).sortWithinPartitions(F.hash("id"))
    baseline_estimates, shuffled_estimates = (
        sketches.approx_distinct_by_period(table, "day", {"ids": "id"}).drop(
            "row_count"
        )
        for table in (df, shuffled)
    )
    assert_rows(shuffled_estimates, rows(baseline_estimates))
    assert all(abs(row["ids"] - 200_000) < 4000 for row in baseline_estimates.collect())
