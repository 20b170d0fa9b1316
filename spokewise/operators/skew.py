"""Hot key detection and salting for skewed joins.

One side's rows for a hot key are split into task-sized salt buckets, and the other side's rows for
that key are replicated once per salt. A key that is hot on both sides is joined on every pair of
salts, each with one bucket from either side. A hot key missed by sampling only affects performance.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from spokewise.functions.names import col
from spokewise.operators import sizing

SAMPLE_FRACTION = 0.02
# Salt buckets are hash-partitioned and may collide, so each is sized to a fraction of a partition.
SPLITS_PER_PARTITION = 4

_SALTS = ("_left_salt", "_right_salt")
_MATCHED = "_matched"

# Maps each hot key's hash to its number of salt buckets.
HotKeys = Mapping[int, int]


class JoinSide(NamedTuple):
    """One side of a join: its DataFrame, join keys and hot keys."""

    rows: DataFrame
    keys: Sequence[Column]
    hot: HotKeys


def detect_hot_keys(df: DataFrame, *key_lists: Sequence[Column]) -> list[HotKeys]:
    """Detect hot keys for each list of key columns, using a single sample.

    A key is hot if its rows exceed one salt bucket. The bucket size is at least
    ``sizing.MIN_TASK_ROWS``, so a few duplicates do not make a key hot. The number of hot keys is
    bounded by the total number of buckets.
    """
    if sizing.estimated_bytes(df) <= sizing.ONE_TASK_BYTES:
        return [{} for _ in key_lists]
    hashes = df.select(array(*map(key_hash, key_lists)).alias("hashes"))
    sample = hashes.sample(SAMPLE_FRACTION, seed=0).select(
        posexplode("hashes").alias("n", "hash")
    )
    min_count = sizing.MIN_TASK_ROWS * SAMPLE_FRACTION
    num_buckets = SPLITS_PER_PARTITION * sizing.shuffle_partitions(df)
    counts = (
        sample.rollup(struct("n", "hash").alias("key"))
        .count()
        .filter(col("count") > min_count)
    )
    top_counts = dict(
        counts.orderBy(desc("count"), "key").take(len(key_lists) * num_buckets + 1)
    )
    bucket_size = max(min_count, top_counts.pop(None, 0) / len(key_lists) / num_buckets)
    hot_keys = [{} for _ in key_lists]
    for (list_index, key), count in top_counts.items():
        if count > bucket_size:
            hot_keys[list_index][key] = 2 ** math.ceil(math.log2(count / bucket_size))
    return hot_keys


def salted_left_join(
    left: JoinSide, right: JoinSide, conditions: Sequence[Column]
) -> DataFrame:
    """Left join on ``conditions``, salting the hot keys of either side."""
    if not left.hot and not right.hot:
        return left.rows.join(right.rows, list(conditions), "left")
    left_df = left.rows
    right_df = right.rows.withColumn(_MATCHED, lit(True))
    salt_conditions = []
    left_salt, right_salt = _SALTS
    replica_salts = [f"{name}_copy" for name in _SALTS]
    if left.hot:
        left_df = _add_salt(left_df, left.keys, left.hot, left_salt)
        right_df = _replicate_per_salt(right_df, right.keys, left.hot, replica_salts[0])
        salt_conditions.append(col(left_salt) == col(replica_salts[0]))
    if right.hot:
        right_df = _add_salt(right_df, right.keys, right.hot, right_salt)
        left_df = _replicate_per_salt(left_df, left.keys, right.hot, replica_salts[1])
        salt_conditions.append(col(right_salt) == col(replica_salts[1]))
    joined = left_df.join(right_df, [*conditions, *salt_conditions], "left")
    if right.hot:
        # A right-side hot key always has matches, so drop replicas that hit an empty salt bucket.
        joined = joined.filter(
            col(_MATCHED).isNotNull() | ~key_hash(left.keys).isin(*right.hot)
        )
    return joined.drop(*_SALTS, *replica_salts, _MATCHED)


def key_hash(keys: Sequence[Column]) -> Column:
    """Return the hash that identifies a join key in ``HotKeys``."""
    # Spark's hash skips nulls, so (null, 1) and (1, null) would otherwise collide.
    return xxhash64(*keys, *(key.isNull() for key in keys[1:]))


def salt_count(keys: Sequence[Column], hot_keys: HotKeys) -> Column:
    """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
    hashes_by_count = defaultdict(list)
    for key, count in hot_keys.items():
        hashes_by_count[count].append(key)
    cases = [
        when(key_hash(keys).isin(hashes), count)
        for count, hashes in hashes_by_count.items()
    ]
    return coalesce(*cases, lit(1))


def _add_salt(
    df: DataFrame, keys: Sequence[Column], hot_keys: HotKeys, salt_col: str
) -> DataFrame:
    # Unlike a random salt, the input partition ID is stable across task retries.
    return df.withColumn(salt_col, spark_partition_id() % salt_count(keys, hot_keys))


def _replicate_per_salt(
    df: DataFrame, keys: Sequence[Column], hot_keys: HotKeys, salt_col: str
) -> DataFrame:
    return df.withColumn(
        salt_col, explode(sequence(lit(0), salt_count(keys, hot_keys) - 1))
    )
