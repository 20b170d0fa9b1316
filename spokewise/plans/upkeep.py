"""Incremental table maintenance for amended order entries and catalogue updates.

Each batch commits its table changes and the checkpoint of completed batches atomically, so an
interrupted job can be restarted on the same output directory.
"""

import itertools
import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, bool_or, lit, struct, when, xxhash64

from spokewise.functions.dates import floor_date
from spokewise.functions.names import col
from spokewise.operators.aggregates import add_up
from spokewise.operators.joins import anti_join
from spokewise.operators.ordering import Descending
from spokewise.operators.sketches import approx_balanced_ranges
from spokewise.operators.windows import first_rows
from spokewise.plans.lines import (
    DESCRIPTION_PARTS,
    drop_nulls,
    priced_lines,
    compute_line_values,
)
from spokewise.plans.results import result
from spokewise.session import concurrently
from spokewise.sources.tables import SCHEMAS, InputTables
from spokewise.storage.merge import KeyedTable, MergeResult
from spokewise.storage.scratch import scratch_scope
from spokewise.storage.store import Transaction, TableStore

BATCHES = 3
# Split a large backlog into more batches to limit the work lost on interruption.
MAX_BATCH_ROWS = 10**10
LINE_KEY = ["order_id", "order_line"]

CURRENT_LINES = KeyedTable("current_lines", LINE_KEY)
KEYLESS_ENTRIES = KeyedTable("keyless_entries", ["row_id"])
CATALOGUE = KeyedTable("catalogue", ["bike_id"], skewed=True)
KEYLESS_UPDATES = KeyedTable("keyless_updates", ["update_id"])
LATEST_UPDATES = KeyedTable("latest_updates", ["bike_id"])
JOINED_LINES = KeyedTable("joined_lines", ["product_id"], skewed=True)
MONTHLY_SALES = "monthly_sales"

_LACKS_LINE_KEY = "order_id is null or order_line is null"
_VERSION = ["updated_at", "update_id"]
_ENTRY = ["row_id", "order_date", "product_id", "quantity"]


def latest_entries(entries: DataFrame) -> DataFrame:
    """Return the entry with the highest ``row_id`` for each order line."""
    return first_rows(entries, [Descending("row_id")], LINE_KEY)


def merge_entries(change: Transaction, batch: DataFrame) -> list[MergeResult]:
    """Upsert entries into the current order lines. Idempotent and independent of batch order."""
    upsert_keyed = partial(
        CURRENT_LINES.merge, change, drop_nulls(batch, *LINE_KEY), latest_entries
    )
    insert_keyless = partial(
        KEYLESS_ENTRIES.add_new, change, batch.filter(_LACKS_LINE_KEY)
    )
    return concurrently(change.spark, [upsert_keyed, insert_keyless])


def update_monthly_sales(
    change: Transaction, batch: DataFrame, bikes: DataFrame
) -> None:
    """Add a batch to the monthly sales and retract the entries it supersedes."""
    entries = compute_line_values(batch, bikes).select(
        *LINE_KEY,
        "row_id",
        floor_date(col("order_date")).alias("year_month"),
        "line_value",
    )
    keyed_result, keyless_result = merge_entries(change, entries)

    def to_deltas(rows: DataFrame, sign: int) -> DataFrame:
        count = lit(sign).alias("line_count")
        sales = (col("line_value") * sign).alias("sales")
        return rows.select("year_month", count, sales)

    before, after = map(DataFrame.unionByName, keyed_result, keyless_result)
    contributions = to_deltas(after, 1).unionByName(to_deltas(before, -1))
    if MONTHLY_SALES in change:
        contributions = contributions.unionByName(change.read(MONTHLY_SALES))
    change.replace(
        MONTHLY_SALES, add_up(contributions, ["year_month"]).filter("line_count > 0")
    )


def store_catalogue(change: Transaction, bikes: DataFrame) -> None:
    """Write the initial catalogue that later updates are merged into."""
    CATALOGUE.add(change, _with_null_version(bikes).withColumn("status", lit("kept")))


def merge_catalogue_updates(change: Transaction, updates: DataFrame) -> None:
    """Upsert the latest version of each updated bike, tolerating late and duplicate updates."""
    incoming = drop_nulls(updates, "bike_id").withColumn("status", lit("inserted"))
    CATALOGUE.merge(change, incoming, _get_latest_versions)
    KEYLESS_UPDATES.add_new(change, updates.filter("bike_id is null"))


def store_joined_lines(
    change: Transaction, orderlines: DataFrame, bikes: DataFrame
) -> None:
    """Append new order lines, joined to the catalogue with its known updates applied."""
    entries = orderlines.select(_ENTRY)
    if JOINED_LINES.name in change:
        entries = anti_join(entries, change.read(JOINED_LINES.name), ["row_id"])
    catalogue = _with_null_version(bikes)
    if LATEST_UPDATES.name in change:
        latest = change.read(LATEST_UPDATES.name)
        catalogue = anti_join(catalogue, latest, ["bike_id"], skewed=True).unionByName(
            latest
        )
    JOINED_LINES.add(change, priced_lines(entries, catalogue))


def refresh_joined_lines(change: Transaction, updates: DataFrame) -> None:
    """Rebuild the stored lines that were joined to a stale version of their bike."""
    keep_latest = partial(
        first_rows, order_by=[Descending(name) for name in _VERSION], by=["bike_id"]
    )
    merge_result = LATEST_UPDATES.merge(
        change, drop_nulls(updates, "bike_id"), keep_latest
    )
    new_versions = anti_join(merge_result.after, merge_result.before, ["update_id"])
    changed_keys = new_versions.select(col("bike_id").alias("product_id"))
    JOINED_LINES.rewrite(
        change,
        changed_keys,
        lambda lines: priced_lines(lines.select(_ENTRY).distinct(), new_versions),
    )


def apply_in_batches(
    store: TableStore,
    entries: DataFrame,
    apply_batch: Callable[[Transaction, DataFrame], None],
    batches: int = BATCHES,
) -> None:
    """Apply unprocessed entries to the store in batches of ascending ``row_id``.

    The store's ``batches`` metadata lists the first and last ``row_id`` of each completed batch.
    A batch is reprocessed if its set of entries has changed, so ``apply_batch`` must be idempotent
    per entry. If there have never been any entries, the tables are created empty.
    """
    completed_ranges = [tuple(bounds) for bounds in store.notes.get("batches", [])]
    backfill_ranges, new_entries = [], entries
    if completed_ranges:
        backfill_ranges = approx_balanced_ranges(
            entries.filter(col("row_id") < min(completed_ranges)[0]), "row_id", 1
        )
        new_entries = entries.filter(col("row_id") > max(completed_ranges)[1])
    batches = max(batches, math.ceil(new_entries.count() / MAX_BATCH_ROWS))
    ranges = sorted(
        backfill_ranges
        + completed_ranges
        + approx_balanced_ranges(new_entries, "row_id", batches)
    )
    fingerprints = dict(zip(completed_ranges, store.notes.get("marks", [])))
    for previous, (first, last) in itertools.pairwise([None, *ranges]):
        # Each batch also covers the id gap between it and the previous batch.
        batch = entries.filter(
            col("row_id").between(previous[1] + 1 if previous else first, last)
        )
        if (fingerprint := _fingerprint(batch)) != fingerprints.get((first, last)):
            fingerprints[first, last] = fingerprint
            with scratch_scope(store.spark), store.change() as txn:
                apply_batch(txn, batch)
                txn.notes.update(
                    batches=list(fingerprints), marks=list(fingerprints.values())
                )
    if not store.tables:
        with store.change() as txn:
            apply_batch(txn, entries.limit(0))


def upsert_orderlines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert all entries in batches, keeping the latest entry for each order line."""
    entries = InputTables(spark, data_dir).orderlines
    store = TableStore(spark, output_dir, job="upsert_orderlines")
    apply_in_batches(store, entries, merge_entries, batches)
    return store.read(CURRENT_LINES.name).select(
        *LINE_KEY, "row_id", "order_date", "customer_id", "product_id", "quantity"
    )


def incremental_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Update stored monthly sales incrementally, counting only the latest entry of each line."""
    tables = InputTables(spark, data_dir)
    store = TableStore(spark, output_dir, job="incremental_monthly_sales")
    update = partial(update_monthly_sales, bikes=tables.bikes)
    apply_in_batches(store, tables.orderlines, update, batches)
    return result(store.read(MONTHLY_SALES))


def upsert_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalogue if it does not exist, then upsert the bike updates into it."""
    tables = InputTables(spark, data_dir)
    store = TableStore(spark, output_dir, job="upsert_catalogue")
    updates = tables.read("bike_updates")
    if CATALOGUE.name not in store:
        with scratch_scope(spark), store.change() as txn:
            store_catalogue(txn, tables.bikes)
    with scratch_scope(spark), store.change() as txn:
        merge_catalogue_updates(txn, updates)
    return result(store.read(CATALOGUE.name), *SCHEMAS["bikes"], "status", "update_id")


def refresh_wide_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join and append new order lines, then refresh the lines of updated bikes."""
    tables = InputTables(spark, data_dir)
    store = TableStore(spark, output_dir, job="refresh_wide_table")
    updates = tables.read("bike_updates")
    if (fingerprint := _fingerprint(tables.orderlines)) != store.notes.get("entries"):
        with scratch_scope(spark), store.change() as txn:
            store_joined_lines(txn, tables.orderlines, tables.bikes)
            txn.notes["entries"] = fingerprint
    with scratch_scope(spark), store.change() as txn:
        refresh_joined_lines(txn, updates)
    lines = store.read(JOINED_LINES.name).withColumn(
        "refreshed", col("update_id").isNotNull()
    )
    return result(
        lines, *_ENTRY, "price", "total_price", "model", *DESCRIPTION_PARTS, "refreshed"
    )


def _fingerprint(entries: DataFrame) -> list[int | None]:
    """Return a row count and ``row_id`` checksum for detecting changes to the set of entries."""
    return list(entries.agg(F.count("*"), bit_xor(xxhash64("row_id"))).first())


def _with_null_version(bikes: DataFrame) -> DataFrame:
    """Add null version columns to original catalogue rows, so they sort before any update."""
    types = SCHEMAS["bike_updates"]
    return bikes.withColumns({name: lit(None).cast(types[name]) for name in _VERSION})


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    latest = F.max(struct(*_VERSION, "model", "description", "price")).alias("newest")
    in_original_catalogue = bool_or(col("status") != "inserted")
    status = (
        when(in_original_catalogue, "updated").otherwise("inserted").alias("status")
    )
    return (
        rows.groupBy("bike_id")
        .agg(latest, status)
        .select("bike_id", "newest.*", "status")
    )
