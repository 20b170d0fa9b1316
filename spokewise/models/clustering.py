"""K-means clustering of sparse vectors, implemented with joins and aggregations.

The vectors are first reduced, block by block, to a small weighted coreset, sampled so that even
small, distant clusters are represented. Multiple restarts run on the coreset in parallel, and the
best result is refined on the full dataset, which then takes only a few passes. Unlike MLlib's
k-means, the result is independent of input partitioning and the number of features is unlimited.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    count,
    count_if,
    desc,
    explode,
    first,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from spokewise.functions.aggregates import missing, total
from spokewise.functions.names import col
from spokewise.models.vectors import dot_products
from spokewise.operators.joins import left_join
from spokewise.storage.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    replace,
)

SUMMARY_SIZE = 1024
NUM_RESTARTS = 20
# Refinement converges when at most this fraction of the vectors would be reassigned.
CONVERGENCE_FRACTION = 0.005

# Floating-point tolerance for comparing squared distances.
_EPSILON = 1e-14


class Clusters(NamedTuple):
    """``members`` is (id, total, cluster, distance) and ``means`` is (cluster, feature, mean)."""

    members: DataFrame
    means: DataFrame


def k_means(
    vectors: DataFrame, k: int, *, summary_size: int = SUMMARY_SIZE
) -> Clusters:
    """Assign share vectors to clusters numbered 1 to ``k``.

    Fewer clusters are returned only if there are fewer than ``k`` distinct vectors. Each member's
    distance is measured to the exact centroid of its cluster. Duplicate vectors share a cluster.
    """
    points, counts = materialize_with_metrics(
        vectors.groupBy("signature").agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("features").alias("features"),
            first("weights").alias("weights"),
        ),
        distinct=count("*"),
        copies=total(col("copies")),
    )
    k = max(1, min(k, counts["distinct"]))
    assignment = last_pass = _best_initial_clusters(
        _summary(points, counts["distinct"], summary_size, k), k
    )

    while True:
        sums, centroids, squared_norms = _cluster_means(points, assignment, k)
        distances, metrics = materialize_with_metrics(
            _compute_distances(points, assignment, centroids, squared_norms),
            unplaced=missing(col("cluster")),
            moving=total(when(~col("settled"), col("copies")), skip_nulls=True),
            **{
                f"uses_{index}": count_if(col("nearest") == index) for index in range(k)
            },
        )
        empty_clusters = [
            i for i in range(min(k, counts["distinct"])) if metrics[f"uses_{i}"] == 0
        ]
        has_converged = metrics["moving"] <= CONVERGENCE_FRACTION * counts["copies"]
        if has_converged and not metrics["unplaced"] and not empty_clusters:
            break
        release(last_pass, sums)
        assignment = _next_assignment(distances, empty_clusters)
        last_pass = distances

    assigned = left_join(points.select("signature", "id"), distances, ["id"]).drop("id")
    members = left_join(vectors, assigned, ["signature"], hot_keys_in=vectors).select(
        "id",
        "total",
        (col("cluster") + 1).alias("cluster"),
        sqrt("own_square").alias("distance"),
    )
    exploded = centroids.select(
        posexplode("means").alias("index", "mean"), "feature"
    ).filter("mean > 0")
    cluster_id = (col("index") + 1).cast("long").alias("cluster")
    return Clusters(members, exploded.select(cluster_id, "feature", "mean"))


def _explode_features(points: DataFrame, *keep_columns: str) -> DataFrame:
    pairs = arrays_zip(col("features").alias("feature"), col("weights").alias("weight"))
    return points.select(*keep_columns, inline(pairs))


def _cluster_means(
    points: DataFrame, assignment: DataFrame, k: int
) -> tuple[DataFrame, DataFrame, list[float]]:
    """Return the materialized sums, per-feature cluster means, and squared centroid norms."""
    entries = _explode_features(points.join(assignment, "id"), "cluster", "copies")
    weighted = col("weight") * col("copies")
    sums = entries.groupBy("feature").agg(
        *[
            F.sum(when(col("cluster") == i, weighted).otherwise(0)).alias(f"sum_{i}")
            for i in range(k)
        ]
    )
    # Each vector's weights sum to 1, so a cluster's feature sums add up to its size.
    sums, totals = materialize_with_metrics(
        sums,
        **{f"size_{i}": F.sum(f"sum_{i}") for i in range(k)},
        **{f"square_{i}": F.sum(col(f"sum_{i}") ** 2) for i in range(k)},
    )
    sizes = [totals[f"size_{i}"] or 1.0 for i in range(k)]
    means = array(*[col(f"sum_{i}") / size for i, size in enumerate(sizes)]).alias(
        "means"
    )
    squared_norms = [
        (totals[f"square_{i}"] or 0.0) / size**2 for i, size in enumerate(sizes)
    ]
    return sums, sums.select("feature", means), squared_norms


def _compute_distances(
    points: DataFrame,
    assignment: DataFrame,
    centroids: DataFrame,
    squared_norms: list[float],
) -> DataFrame:
    """Compute each point's squared distance to its assigned centroid, and its nearest cluster."""
    entries = _explode_features(points, "id", "copies")
    weight = col("weight")
    sq_dists = [
        F.sum(weight * (weight - 2 * col("means")[index])) + squared_norm
        for index, squared_norm in enumerate(squared_norms)
    ]
    distances = (
        left_join(entries, centroids, ["feature"], hot_keys_in=entries)
        .groupBy("id", "copies")
        .agg(array(*sq_dists).alias("squares"))
    )
    assigned_sq_dist = get("squares", col("cluster").cast("int"))
    min_sq_dist = array_min("squares")
    is_stable = coalesce(assigned_sq_dist <= min_sq_dist + _EPSILON, lit(False))
    is_nearest = transform("squares", lambda sq_dist: sq_dist <= min_sq_dist + _EPSILON)
    nearest = when(is_stable, col("cluster")).otherwise(
        array_position(is_nearest, True) - 1
    )
    return left_join(distances, assignment, ["id"]).select(
        "id",
        "copies",
        "cluster",
        when(assigned_sq_dist > _EPSILON, assigned_sq_dist)
        .otherwise(0.0)
        .alias("own_square"),
        min_sq_dist.alias("least_square"),
        is_stable.alias("settled"),
        nearest.alias("nearest"),
    )


def _next_assignment(distances: DataFrame, empty_clusters: list[int]) -> DataFrame:
    """Assign points to their nearest cluster and reseed empty clusters with the farthest points."""
    cluster = col("nearest")
    if empty_clusters:
        farthest_points = distances.orderBy(desc("least_square"), "id").take(
            len(empty_clusters)
        )
        for index, point in zip(empty_clusters, farthest_points):
            cluster = when(col("id") == point["id"], index).otherwise(cluster)
    return distances.select("id", cluster.alias("cluster"))


def _summary(points: DataFrame, num_points: int, target_size: int, k: int) -> DataFrame:
    """Reduce the points to a weighted coreset of about ``target_size`` rows.

    Each row's ``copies`` is the sum over all the points it represents.
    """
    target_size = max(target_size, 4 * k)

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id").drop_columns("block")
        weights = block["copies"].to_numpy()
        rng = np.random.default_rng(0)
        num_seeds = min(target_size // 4, block.num_rows)
        seeds, nearest = _k_means_plus_plus_seeds(
            dot_products(block, block), weights, num_seeds, rng
        )
        seed_weights = pa.array(np.bincount(nearest, weights), pa.int64())
        return (
            block.drop_columns("copies")
            .take(seeds)
            .append_column("copies", seed_weights)
        )

    points = points.drop("signature")
    while num_points > target_size:
        num_blocks = max(4, math.ceil(num_points / (2 * target_size)))
        bucketed = points.withColumn(
            "block", pmod(xxhash64("id", lit(num_blocks)), num_blocks)
        )
        points = materialize(
            bucketed.groupBy("block").applyInArrow(sample_block, points.schema)
        )
        num_points = num_blocks * (target_size // 4)
    return points


def _best_initial_clusters(coreset: DataFrame, k: int) -> DataFrame:
    """Run several k-means++ restarts on the coreset and return the lowest-inertia assignment."""

    def run_restart(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        gram = dot_products(block, block)
        weights = block["copies"].to_numpy()
        rng = np.random.default_rng(block["start"][0].as_py())
        inertia, labels = _run_lloyd(
            gram, weights, _k_means_plus_plus_seeds(gram, weights, k, rng)[1]
        )
        result = {"cluster": labels, "error": np.full(block.num_rows, inertia)}
        return pa.table({"start": block["start"], "id": block["id"], **result})

    restarts = coreset.withColumn("start", explode(sequence(lit(1), lit(NUM_RESTARTS))))
    schema = "start int, id long, cluster long, error double"
    runs, best_run = materialize_with_metrics(
        restarts.groupBy("start").applyInArrow(run_restart, schema),
        start=F.min(struct("error", "start"))["start"],
    )
    return replace(
        runs, runs.filter(col("start") == best_run["start"]).select("id", "cluster")
    )


def _k_means_plus_plus_seeds(
    gram: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[list[int], np.ndarray]:
    """Sample ``k`` seeds and return their indices along with each point's cluster label.

    Sampling is weighted by squared distance to the nearest previously chosen seed.
    """
    squared_norms = gram.diagonal()
    sq_dists = []
    seeds = []
    min_sq_dist = np.inf
    sampling_weights = weights.astype(float)
    for _ in range(k):
        seeds.append(
            rng.choice(
                len(sampling_weights), p=sampling_weights / sampling_weights.sum()
            )
        )
        sq_dists.append(squared_norms + squared_norms[seeds[-1]] - 2 * gram[seeds[-1]])
        min_sq_dist = np.minimum(min_sq_dist, sq_dists[-1])
        sampling_weights = weights * np.maximum(min_sq_dist, _EPSILON)
        sampling_weights[seeds] = 0
    labels = np.argmin(sq_dists, axis=0)
    labels[seeds] = range(k)
    return seeds, labels


def _run_lloyd(
    gram: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm on a Gram matrix and return the final inertia and cluster labels."""
    k, rows = labels.max() + 1, np.arange(len(labels))
    while True:
        membership = np.eye(k)[labels] * weights[:, None]
        membership /= membership.sum(axis=0)
        centroid_dots = gram @ membership
        sq_dists = (
            gram.diagonal()[:, None]
            - 2 * centroid_dots
            + (membership * centroid_dots).sum(axis=0)
        )
        assigned_sq_dist = sq_dists[rows, labels]
        new_labels = np.where(
            assigned_sq_dist > sq_dists.min(axis=1) + _EPSILON,
            sq_dists.argmin(axis=1),
            labels,
        )
        if np.array_equal(new_labels, labels) or len(np.unique(new_labels)) < k:
            return float(assigned_sq_dist @ weights), labels
        labels = new_labels
