"""Evaluate machine learning plans against brute-force references and held-out data."""

import itertools
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from spokewise.plans import predictions, product_names
from tests.support.compare import assert_rows, connect_duckdb, rows
from tests.support.settings import as_if_large
from tests.support.tables import messy, write_tables


def best_kmeans_error(points, k):
    rng, errors = np.random.default_rng(1), []
    for _ in range(10):
        centroids, labels = (
            rng.choice(np.unique(points, axis=0), k, replace=False),
            None,
        )
        while True:
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            if np.array_equal(labels, labels := squared_distances.argmin(axis=1)):
                break
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        errors.append(squared_distances.min(axis=1).sum())
    return min(errors)


def test_spelling_groups_match_brute_force_pairwise_comparison(spark, data_dir):
    connection = connect_duckdb(data_dir)
    names = [
        name for (name,) in connection.sql("SELECT model FROM bikes").fetchall() if name
    ]
    tokens = itertools.chain.from_iterable(name.split(" ") for name in names)
    word_counts = Counter(
        token.lower() for token in tokens if re.fullmatch("[A-Za-z]{6,}", token)
    )
    connection.register("words", pd.DataFrame({"word": list(word_counts)}))
    edges_query = "SELECT a.word, b.word FROM words a JOIN words b ON levenshtein(a.word, b.word) = 1"
    groups = {word: {word} for word in word_counts}
    for src, dst in connection.sql(edges_query).fetchall():
        merged = groups[src] | groups[dst]
        groups |= dict.fromkeys(merged, merged)
    expected = [
        (
            word,
            word_counts[word],
            min(group, key=lambda w: (-word_counts[w], w)),
            len(group),
        )
        for word, group in groups.items()
    ]
    assert_rows(product_names.model_spelling_groups(spark, data_dir), expected)


def test_suggested_fixes_recover_held_out_rules(spark, data_dirs, tmp_path):
    connection = connect_duckdb(data_dirs["sf0.1"])
    fixes = connection.sql("FROM model_fixes ORDER BY fix_id").fetchall()
    train_fixes = fixes[::2]
    data_dir = write_tables(
        tmp_path, bikes=connection.sql("FROM bikes").fetchall(), model_fixes=train_fixes
    )
    suggestions = product_names.suggest_model_fixes(spark, data_dir)
    suggested = dict(rows(suggestions.select("model", "suggested_model")))

    train_names = {old for _, old, new in train_fixes if new is not None}
    typos_query = """SELECT old_model, new_model FROM model_fixes
        WHERE levenshtein(old_model, new_model) = 1 AND old_model IN (SELECT model FROM bikes)"""
    held_out = {
        old: new
        for old, new in connection.sql(typos_query).fetchall()
        if old not in train_names
    }
    covered = held_out.keys() & suggested.keys()
    assert not train_names & suggested.keys()
    assert len(covered) >= 0.8 * len(held_out) > 100
    assert sum(suggested[name] == held_out[name] for name in covered) >= 0.9 * len(
        covered
    )


def test_valid_names_get_no_suggestions(spark, tmp_path):
    valid_name_counts = {
        "Trail Carbon": 40,
        "Synapse Disc": 40,
        "Scalpel Team": 40,
        "Trial Team": 2,
    }
    valid_name_counts |= {"Trails Carbon": 30, "Scalpel Teams": 30, "Unheard Rarity": 1}
    names = [name for name, count in valid_name_counts.items() for _ in range(count)]
    names += ["Trail Carbn", "Synapse Disk", "Scalpell Team"]
    fixes = [(1, "Trail Carbn", "Trail Carbon"), (2, "Synapse Disk", "Synapse Disc")]
    fixes += [(3, "Trailz Carbon", "Trails Carbon")]
    bikes = [(n, name, None, None) for n, name in enumerate(names)]
    data_dir = write_tables(tmp_path, bikes=bikes, model_fixes=fixes)
    suggested = product_names.suggest_model_fixes(spark, data_dir).select(
        "model", "suggested_model"
    )
    assert_rows(suggested, [("Scalpell Team", "Scalpel Team")])


def test_category_classifier_handles_high_cardinality_labels(spark, tmp_path):
    bikes = [
        (n, f"Family{n // 20} Disc", f"Kind {n // 20} - Any", 100) for n in range(5000)
    ]
    result = predictions.category_classifier(
        spark, write_tables(tmp_path, bikes=bikes)
    ).toPandas()
    assert (result.predicted_category + " - Any" == result.description).all()


def test_price_model_handles_high_cardinality_features(spark, tmp_path):
    rng = np.random.default_rng(0)
    categories = rng.integers(600, size=12_000)
    tiers = rng.integers(400, size=12_000)
    log_prices = (
        7 + rng.normal(0, 0.6, 600)[categories] + rng.normal(0, 0.3, 400)[tiers]
    )
    bikes = [
        (
            n,
            f"Trail T{tier}",
            f"Road - Kind {category} - Carbon",
            round(np.exp(log_price)),
        )
        for n, (category, tier, log_price) in enumerate(
            zip(categories, tiers, log_prices)
        )
    ]
    result = predictions.price_model(
        spark, write_tables(tmp_path, bikes=bikes)
    ).toPandas()
    # A per-description mean would ignore the tier effect, giving a log-price RMSE of about 0.3.
    assert (
        np.log(result.predicted_price / result.price)[result.held_out].pow(2).mean()
        < 0.06**2
    )


def test_price_model_outperforms_per_description_mean_baseline(spark, data_dirs):
    bikes = predictions.price_model(spark, data_dirs["sf0.01"]).toPandas()
    priced = bikes[bikes.price > 0].assign(log=lambda df: np.log(df.price))
    train = priced[~priced.held_out]
    test = priced[priced.held_out]
    baseline = test.description.map(train.groupby("description").log.mean())
    baseline = baseline.fillna(train.log.mean())
    errors = [test.log - np.log(test.predicted_price), test.log - baseline]
    assert len(test) > 300 and np.linalg.norm(errors[0]) <= 0.6 * np.linalg.norm(
        errors[1]
    )


def test_category_classifier_meets_held_out_accuracy_threshold(spark, data_dirs):
    bikes = predictions.category_classifier(spark, data_dirs["sf0.01"]).toPandas()
    test = bikes[bikes.held_out & (bikes.description.str.len() > 0)]
    assert len(test) > 300
    assert (
        test.description.str.split(" - ").str[0] == test.predicted_category
    ).mean() >= 0.85


@pytest.mark.parametrize(
    "plan, answer", [(predictions.price_model, 3), (predictions.category_classifier, 2)]
)
def test_held_out_labels_and_partitioning_do_not_affect_predictions(
    spark, data_dirs, tmp_path, plan, answer
):
    bikes = [list(bike) for bike in reversed(messy()["bikes"])]
    for bike in bikes:
        if bike[0] is not None and bike[0] % 5 == 0:
            bike[answer] = None
    original = [
        (row[0], row[1], row[-1]) for row in rows(plan(spark, data_dirs["messy"]))
    ]
    with as_if_large(spark):
        masked = rows(plan(spark, write_tables(tmp_path, bikes=bikes)))
    assert len(original) == len(bikes) and all(row[-1] for row in original)
    assert_rows([(row[0], row[1], row[-1]) for row in masked], original)


@pytest.mark.parametrize(
    "plan", [predictions.price_model, predictions.category_classifier]
)
def test_predictions_are_null_without_training_data(spark, tmp_path, plan):
    bikes = [(5, "Held out", "Road - Race - Carbon", 100), (1, "Blank", "", 0)]
    assert [
        row[-1] for row in rows(plan(spark, write_tables(tmp_path, bikes=bikes)))
    ] == [None] * 2


def test_forecast_captures_trend_and_seasonality_despite_outlier(spark, tmp_path):
    orderlines = []
    for month in range(84):
        units = (
            (1000 + 10 * month)
            * (2 if month % 12 == 5 else 1)
            * (50 if month == 60 else 1)
        )
        date = datetime(2011 + month // 12, month % 12 + 1, 1)
        orderlines.append((month, month, 1, date, 1, 1, units))
    data_dir = write_tables(
        tmp_path, orderlines=orderlines, bikes=[(1, "Any", "Road", 1)]
    )
    result = predictions.monthly_sales_forecast(spark, data_dir).toPandas()
    assert len(result) == 12 and np.allclose(result.forecast, result.actual, rtol=0.1)
