"""Predict a bike's category from its name tokens and price band using naive Bayes.

The model is a DataFrame with one row per observed (feature, label) pair, so it supports any number
of features and labels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    concat_ws,
    explode,
    floor,
    lit,
    log,
    log1p,
    log2,
    struct,
)

from spokewise.functions.names import col
from spokewise.models.words import tokenize_name
from spokewise.operators.joins import join_group_summary, left_join
from spokewise.operators.windows import add_group_share
from spokewise.storage.scratch import materialize, materialize_with_metrics

# Pseudocount added to each feature, distributed across labels in proportion to the class priors.
SMOOTHING = 0.2
PRICE_BANDS_PER_DOUBLING = 3

# Scores are summed as fixed-point integers (millionths), so row order cannot change a prediction.
_FIXED_POINT_SCALE = 1e6
_INPUT_COLUMNS = ["model", "price"]


def predict_categories(
    training: DataFrame, label_col: str, bikes: DataFrame
) -> DataFrame:
    """Add ``predicted_category`` to ``bikes``; it is null only if there are no training rows."""
    examples = training.select(*_INPUT_COLUMNS, col(label_col).alias("label"))
    log_prior = (log("share") * _FIXED_POINT_SCALE).cast("long").alias("prior")
    priors, majority_class = materialize_with_metrics(
        add_group_share(examples.groupBy("label").count(), "count").select(
            "label", "share", log_prior
        ),
        label=F.min(struct(-col("prior"), "label"))["label"],
        prior=F.max("prior"),
    )
    feature_counts = join_group_summary(
        _extract_features(examples).groupBy("clue", "label").count(), priors, ["label"]
    )
    evidence = (
        log1p(col("count") / (SMOOTHING * col("share"))) * _FIXED_POINT_SCALE
    ).cast("long")
    model = materialize(
        feature_counts.select("clue", "label", "prior", evidence.alias("evidence"))
    )

    features = _extract_features(bikes.select(_INPUT_COLUMNS).distinct())
    scores = (
        left_join(features, model, ["clue"], hot_keys_in=features, right_repeats=True)
        .groupBy(*_INPUT_COLUMNS, "label", "prior")
        .agg((F.sum("evidence") + col("prior")).alias("score"))
    )
    # Among labels with no matching features, only the majority class can have the top score.
    candidates = scores.filter(col("score") > majority_class["prior"])
    best_label = F.min(struct(-col("score"), -col("prior"), "label"))["label"]
    predictions = candidates.groupBy(_INPUT_COLUMNS).agg(
        best_label.alias("predicted_category")
    )
    predicted_category = coalesce("predicted_category", lit(majority_class["label"]))
    with_predictions = left_join(bikes, predictions, _INPUT_COLUMNS, hot_keys_in=bikes)
    return with_predictions.withColumn("predicted_category", predicted_category)


def _extract_features(bikes: DataFrame) -> DataFrame:
    """Explode each bike into one row per feature (``clue``): its name tokens and its price band."""
    price_band = floor(log2("price") * PRICE_BANDS_PER_DOUBLING).cast("string")
    features = array_append(
        tokenize_name(col("model")), concat_ws("", lit("$"), price_band)
    )
    return bikes.withColumn("clue", explode(features))
