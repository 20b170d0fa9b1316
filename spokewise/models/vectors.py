"""Sparse vectors stored as rows: an integer ``id``, sorted ``features`` and their ``weights``.

Features are plain strings, so no vocabulary has to be built and their number is unlimited.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
)

from spokewise.functions.names import col
from spokewise.storage.scratch import materialize

_FEATURE_BATCH_SIZE = 1024


def build_share_vectors(
    df: DataFrame, id_col: str, feature_col: str, amount_col: str
) -> DataFrame:
    """Build one vector per id from its positive amounts per feature, normalized by its ``total``.

    Adds a ``signature`` hash column that is equal for identical vectors.
    """
    amounts = df.groupBy(
        col(id_col).alias("id"), col(feature_col).alias("feature")
    ).agg(F.sum(col(amount_col)).alias("amount"))
    entries_by_id = amounts.groupBy("id").agg(
        F.sum("amount").alias("total"),
        sort_array(collect_list(struct("feature", "amount"))).alias("entries"),
    )
    vectors = entries_by_id.select(
        "id",
        "total",
        F.col("entries.feature").alias("features"),
        transform("entries.amount", lambda value: value / col("total")).alias(
            "weights"
        ),
    )
    digest = unhex(sha2(to_json(struct("features", "weights")), 256))
    return materialize(vectors.withColumn("signature", digest))


def dot_products(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute the pairwise dot product matrix of two blocks of vectors, within a single task."""
    vocabulary = pc.unique(pc.list_flatten(right["features"])).sort()
    left_entries = _to_sparse_entries(left, vocabulary)
    right_entries = _to_sparse_entries(right, vocabulary)
    products = np.zeros((left.num_rows, right.num_rows))
    for start in range(0, len(vocabulary), _FEATURE_BATCH_SIZE):
        feature_range = range(start, min(start + _FEATURE_BATCH_SIZE, len(vocabulary)))
        dense_left = _to_dense_matrix(*left_entries, left.num_rows, feature_range)
        products += (
            dense_left
            @ _to_dense_matrix(*right_entries, right.num_rows, feature_range).T
        )
    return products


def _to_sparse_entries(
    block: pa.Table, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO arrays of row indices, vocabulary indices (-1 if absent) and weights."""
    rows = np.repeat(
        np.arange(block.num_rows), pc.list_value_length(block["features"]).to_numpy()
    )
    columns = pc.index_in(pc.list_flatten(block["features"]), vocabulary).fill_null(-1)
    return rows, columns.to_numpy(), pc.list_flatten(block["weights"]).to_numpy()


def _to_dense_matrix(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    num_rows: int,
    feature_range: range,
) -> np.ndarray:
    in_range = (columns >= feature_range.start) & (columns < feature_range.stop)
    matrix = np.zeros((num_rows, len(feature_range)))
    matrix[rows[in_range], columns[in_range] - feature_range.start] = weights[in_range]
    return matrix
