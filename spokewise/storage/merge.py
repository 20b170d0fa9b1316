"""Upsert batches into a stored table by key, reading and rewriting only the affected buckets.

A table is hash-partitioned on its first key column. Adjacent IDs hash to the same bucket, so a
batch of recent orders touches few buckets. Buckets are rewritten in full, so small files do not
accumulate. Once the buckets grow too large, the next merge repartitions the table into more.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    concat,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from spokewise.functions.names import col, cols
from spokewise.operators.joins import left_join, matching_rows, anti_join
from spokewise.operators.sizing import estimated_bytes, fits_broadcast
from spokewise.storage.scratch import materialize
from spokewise.storage.store import Transaction

BUCKET_BYTES = 128 * 1024 * 1024
# IDs that differ only in this many low-order bits share a bucket.
NEIGHBOUR_BITS = 16

# Values have the form '3-of-16', so partition directory names record the bucket count.
_BUCKET = "key_bucket"


class MergeResult(NamedTuple):
    """The rows matching a batch's keys, before and after the merge."""

    before: DataFrame
    after: DataFrame


@dataclass(frozen=True)
class KeyedTable:
    """A stored table whose rows are looked up by the ``key`` columns.

    Set ``skewed`` if the number of rows per key is unbounded.
    """

    name: str
    key: Sequence[str]
    skewed: bool = False

    def merge(
        self,
        txn: Transaction,
        batch: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> MergeResult:
        """Upsert ``batch``, creating the table if needed. The batch is read several times.

        ``combine`` reduces any mix of existing and new rows to the rows to keep for their keys.
        It never receives existing rows whose key is not in the batch.
        """

        def combine_with_batch(existing_df: DataFrame) -> DataFrame:
            return combine(existing_df.unionByName(batch, allowMissingColumns=True))

        return self.rewrite(txn, batch, combine_with_batch)

    def add(self, txn: Transaction, batch: DataFrame) -> None:
        """Insert all rows of ``batch``."""
        self.merge(txn, batch, lambda rows: rows)

    def add_new(self, txn: Transaction, batch: DataFrame) -> MergeResult:
        """Insert only rows whose key is not in the table, so replaying a batch is idempotent."""
        return self.rewrite(
            txn,
            batch,
            lambda existing_df: existing_df.unionByName(
                anti_join(batch, existing_df, self.key)
            ),
        )

    def rewrite(
        self,
        txn: Transaction,
        keys_df: DataFrame,
        update: Callable[[DataFrame], DataFrame],
    ) -> MergeResult:
        """Replace the rows whose key is in ``keys_df`` with the result of ``update`` on them."""
        if self.name not in txn:
            initial_df = materialize(update(keys_df.limit(0)))
            self._save(txn, initial_df, _bucket_count(initial_df))
            return MergeResult(initial_df.limit(0), initial_df)

        existing_df = txn.read(self.name)
        affected_buckets = None
        bucket_labels = txn.partitions(self.name, _BUCKET)
        num_buckets = int(bucket_labels[0].rpartition("-")[2]) if bucket_labels else 0
        has_capacity = estimated_bytes(existing_df) < 2 * num_buckets * BUCKET_BYTES
        if has_capacity:
            buckets_df = keys_df.select(self._bucket(keys_df, num_buckets)).distinct()
            affected_buckets = [label for (label,) in buckets_df.collect()]
            existing_df = txn.read_partitions(self.name, _BUCKET, affected_buckets)
            if not affected_buckets:
                return MergeResult(existing_df, existing_df)

        candidates_df = self._with_stored_id(keys_df, existing_df)
        before_df = materialize(
            matching_rows(existing_df, candidates_df, self.key, skewed=self.skewed)
        )
        after_df = materialize(
            update(before_df).select(cols(existing_df.columns)).to(existing_df.schema)
        )
        merged_df = after_df.unionByName(
            anti_join(existing_df, before_df, self.key, skewed=self.skewed)
        )
        self._save(
            txn,
            merged_df,
            num_buckets if has_capacity else _bucket_count(existing_df, after_df),
            affected_buckets,
        )
        return MergeResult(before_df, after_df)

    def _with_stored_id(self, keys_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Prefilter a large batch's keys to existing IDs, using a bitmap with 64 IDs per row.

        If the remaining keys can be broadcast, the lookup shuffles neither the batch nor the table.
        """
        key_types = [df.schema[self.key[0]].dataType for df in (keys_df, existing_df)]
        is_integral_key = all(
            isinstance(data_type, IntegralType) for data_type in key_types
        )
        if not is_integral_key or fits_broadcast(keys_df.select(cols(self.key))):
            return keys_df
        ids = coalesce(col(self.key[0]).cast("long"), lit(0))
        word_index = shiftright(ids, 6).alias("_word")
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(ids, 64).cast("int")
        )
        bitmap_df = materialize(
            existing_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
        )
        if not fits_broadcast(bitmap_df):
            return keys_df
        joined_df = left_join(
            keys_df.select(*cols(self.key), word_index), bitmap_df, ["_word"]
        )
        matched_df = joined_df.filter(col("_bits").bitwiseAND(bit_mask) != 0)
        return materialize(matched_df.select(cols(self.key)).distinct())

    def _save(
        self,
        txn: Transaction,
        rows: DataFrame,
        num_buckets: int,
        affected_buckets: Sequence[str] | None = None,
    ) -> None:
        bucketed_df = rows.withColumn(_BUCKET, self._bucket(rows, num_buckets)).hint(
            "rebalance", _BUCKET
        )
        txn.replace_partitions(self.name, bucketed_df, _BUCKET, affected_buckets)

    def _bucket(self, rows: DataFrame, num_buckets: int) -> Column:
        hash_key = col(self.key[0])
        if isinstance(rows.schema[self.key[0]].dataType, IntegralType):
            hash_key = shiftright(hash_key.cast("long"), NEIGHBOUR_BITS)
        bucket_id = pmod(xxhash64(hash_key), num_buckets)
        return concat(bucket_id.cast("string"), lit(f"-of-{num_buckets}"))


def _bucket_count(*dfs: DataFrame) -> int:
    return 1 << (sum(map(estimated_bytes, dfs)) // BUCKET_BYTES).bit_length()
