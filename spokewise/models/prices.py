"""Predict a bike's price from its name and description.

Features affect price multiplicatively, so log price is modelled as a sum of effects: one per name
token and one per description segment. The effects are fitted jointly by ridge regression, solved by
conjugate gradients on a DataFrame with one row per term, so the number of terms is unlimited.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    split,
    transform,
)

from spokewise.functions.names import col, cols
from spokewise.models.words import tokenize_name
from spokewise.operators.joins import left_join
from spokewise.operators.sizing import repartition_if_small
from spokewise.operators.skew import detect_hot_keys
from spokewise.storage.scratch import materialize, materialize_with_metrics, replace

# L2 regularization strength, equivalent to this many extra zero-effect observations per term.
SHRINKAGE = 1.0
# Stop when an iteration reduces the loss by at most this fraction of the total reduction so far.
TOLERANCE = 0.001

_INPUT_COLUMNS = ["model", "description"]


def predict_prices(training: DataFrame, bikes: DataFrame) -> DataFrame:
    """Add ``predicted_price`` to ``bikes``, fitted on the training rows with a positive price.

    Predictions are clipped to the range of those prices, and are null only if there are none.
    """
    priced = repartition_if_small(training.filter("price > 0"))
    examples, stats = materialize_with_metrics(
        priced.select(
            monotonically_increasing_id().alias("row"), _extract_terms(), "price"
        ),
        mean=_exact_sum(log("price")) / count("*"),
        low=F.min("price").cast("double"),
        high=F.max("price").cast("double"),
    )
    mean_log_price = lit(stats["mean"]).cast("double")
    target = (log("price") - mean_log_price).alias("excess")
    effects = _fit_effects(
        examples.select("row", target, explode("terms").alias("term"))
    )

    distinct_inputs = repartition_if_small(bikes.select(_INPUT_COLUMNS).distinct())
    occurrences = distinct_inputs.select(
        *_INPUT_COLUMNS, explode(_extract_terms()).alias("term")
    )
    with_effects = left_join(occurrences, effects, ["term"], hot_keys_in=occurrences)
    effect_sums = with_effects.groupBy(_INPUT_COLUMNS).agg(
        _exact_sum(col("effect")).alias("_effect")
    )
    prediction = F.round(exp(mean_log_price + coalesce("_effect", lit(0.0))), 2)
    clipped = least(greatest(prediction, lit(stats["low"])), lit(stats["high"]))
    joined = left_join(bikes, effect_sums, _INPUT_COLUMNS, hot_keys_in=bikes)
    return joined.select(*cols(bikes.columns), clipped.alias("predicted_price"))


def _fit_effects(occurrences: DataFrame) -> DataFrame:
    """Fit an ``effect`` per ``term`` so that each ``row``'s effects sum to about its ``excess``.

    Uses preconditioned conjugate gradients. ``pull`` is the residual of the normal equations,
    ``response`` is the system matrix times the search ``direction``, and ``mass`` is the diagonal
    (Jacobi) preconditioner, which puts rare and frequent terms on the same scale.
    """
    (hot_keys,) = detect_hot_keys(occurrences, [col("term")])
    residual, diagonal, direction, matvec = cols(
        ["pull", "mass", "direction", "response"]
    )
    state = materialize(
        occurrences.groupBy("term").agg(
            _exact_sum(col("excess")).alias("pull"),
            (count("*") + SHRINKAGE).alias("mass"),
        )
    )
    terms = state.withColumns({"effect": lit(0.0), "direction": residual / diagonal})
    total_gain = 0.0
    while True:
        with_direction = left_join(
            occurrences, terms.select("term", direction), ["term"], hot_keys_in=hot_keys
        )
        row_deltas = with_direction.groupBy("row").agg(
            _exact_sum(direction).alias("shift"), collect_list("term").alias("terms")
        )
        by_term = row_deltas.select("shift", explode("terms").alias("term")).groupBy(
            "term"
        )
        with_matvec = terms.join(
            by_term.agg(_exact_sum(col("shift")).alias("response")), "term"
        )
        state = replace(
            state, with_matvec.withColumn("response", matvec + SHRINKAGE * direction)
        )

        products = [
            residual * residual / diagonal,
            residual * matvec / diagonal,
            matvec * matvec / diagonal,
        ]
        inner_products = state.agg(
            *map(_exact_sum, [*products, direction * matvec])
        ).first()
        residual_sq, cross_term, matvec_sq, curvature = inner_products
        if not residual_sq or not curvature:
            return state.select("term", "effect")
        step = residual_sq / curvature
        next_residual_sq = residual_sq - 2 * step * cross_term + step * step * matvec_sq
        updates = {
            "effect": col("effect") + step * direction,
            "pull": residual - step * matvec,
        }
        terms = state.withColumns(updates).drop("response")
        terms = terms.withColumn(
            "direction",
            residual / diagonal + next_residual_sq / residual_sq * direction,
        )
        total_gain += step * residual_sq
        if step * residual_sq <= TOLERANCE * total_gain:
            return terms.select("term", "effect")


def _exact_sum(value: Column) -> Column:
    """Sum as decimals, so the result is independent of row order and reproducible across runs."""
    return F.sum(value.cast("decimal(28,12)")).cast("double")


def _extract_terms() -> Column:
    """Return the name's tokens, followed by the description's segments tagged by position."""
    segments = transform(
        split(coalesce("description", lit("")), " - "),
        lambda segment, index: concat_ws(
            " ", lit(":"), index.cast("string"), tokenize_name(segment)
        ),
    )
    return concat(tokenize_name(col("model")), segments).alias("terms")
