"""Shared helpers for corpus operators: document keys, joins and scratch workspaces.

Ids may be null or duplicated. A *document* is identified by both its id and its text, so rows that
match on both get the same result, while rows that share only an id are processed independently.
Documents are ordered by id, nulls last, with a hash of the text as the tiebreaker.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)

from spokewise.functions.names import cols
from spokewise.operators.joins import JoinKeys, left_join
from spokewise.operators.skew import JoinSide, detect_hot_keys, salted_left_join
from spokewise.storage.scratch import materialize, scratch_scope

DOCUMENT_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"

# Keys encode a null id as the maximum id. A flag bit above the text hash distinguishes the two.
_LAST_ID, _NO_ID_BIT = 2**63 - 1, 2**62
_WORKSPACE_SETTINGS = {
    # Shuffle files are as large as the corpus and would otherwise remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several off-heap copies of each text batch exist while it is transferred to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def document_key() -> Column:
    """Return a non-null key column named ``doc`` that identifies and orders documents."""
    non_null_id = coalesce(doc_id(), lit(_LAST_ID)).alias("id")
    null_flag = when(isnull("doc_id"), _NO_ID_BIT).otherwise(0)
    text_hash = (pmod(xxhash64("text"), _NO_ID_BIT) + null_flag).alias("text_hash")
    return struct(non_null_id, text_hash).alias("doc")


def id_from_key(key: Column) -> Column:
    """Extract the original, possibly null, id from a document key."""
    return when(key["text_hash"] < _NO_ID_BIT, key["id"])


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def rows_for_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Look up one matching row of ``docs`` for each row of the single-column DataFrame ``keys``."""
    doc_key = unique_column_name(docs, "key")
    lookup_key = unique_column_name(docs, "wanted")
    keys = materialize(keys.toDF(lookup_key))
    # Cast to the exact stored type, including nullability, so the join reuses the shuffle of the texts.
    deduplicated = docs.withColumn(
        doc_key, key.cast(keys.schema[0].dataType)
    ).dropDuplicates([doc_key])
    packed = deduplicated.select(doc_key, struct(cols(docs.columns)).alias("row"))
    (hot_keys,) = detect_hot_keys(keys, [col(lookup_key)])
    sides = JoinSide(keys, [col(lookup_key)], hot_keys), JoinSide(
        packed, [col(doc_key)], {}
    )
    joined = salted_left_join(*sides, [col(lookup_key) == col(doc_key)])
    return joined.filter(isnotnull(doc_key)).select("row.*")


def salted_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Perform an inner join, salting hot keys. ``left`` is read twice, once for sampling."""
    flagged_right = right.withColumn("_found", lit(True))
    return (
        left_join(left, flagged_right, on, hot_keys_in=left)
        .filter("_found")
        .drop("_found")
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope with Spark settings for corpus scans, restoring the originals on exit."""
    previous_settings = {name: spark.conf.get(name) for name in _WORKSPACE_SETTINGS}
    try:
        for name, value in _WORKSPACE_SETTINGS.items():
            spark.conf.set(name, value)
        with scratch_scope(spark) as keep:
            yield keep
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)
