"""Jobs that run each corpus operator on a data directory with its production settings.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from spokewise.llm import (
    archive_reader,
    archive_writer,
    decontamination,
    jaccard_join,
    licenses,
    line_dedup,
    mixing,
    paragraph_dedup,
    quality,
    token_counts,
    token_store,
)
from spokewise.sources.tables import InputTables
from spokewise.storage.scratch import scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of a table in the data directory."""
    return spark.read.parquet(InputTables(spark, folder).path(name))


def fit_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit n-gram log ratios between the documents labelled good and the full corpus."""
    return quality.fit_log_ratios(quality.select_trusted_documents(docs, labels), docs)


def weighted_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a source mix weighted by ``SOURCE_WEIGHTS``, with the same total size as the corpus."""
    return mixing.plan_mix(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS))


def store_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write a token store, and read back each document's offset, length and checksum."""
    store_dir = output_dir or scratch_dir(docs.sparkSession, "tokens")
    token_store.write_tokens(docs, store_dir)
    stored = token_store.read_tokens(docs.sparkSession, store_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, quality score and keep flag."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_documents(
        docs, fit_quality(docs, read_table(spark, data_dir, "labels"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the blocks of lines that each document shares with earlier documents."""
    return line_dedup.remove_aligned_lines(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its highest-coverage benchmark item, if coverage is at least 50%."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(*tables)


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, in total and in its lead sentence, opening and body."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(docs, token_counts.article_sections(col("text")))
    section_cols = [
        col("sections")[index]["tokens"].cast("long").alias(f"{name}_tokens")
        for index, name in enumerate(["lead", "opening", "body"])
    ]
    return counts.select("doc_id", "n_tokens", *section_cols, "n_crossing")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with the words it contributes to the weighted source mix."""
    return weighted_mix(read_table(spark, data_dir, "documents")).documents


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with the licenses whose text or notice it contains."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store all documents as token ids, and return each one's offset, length and checksum."""
    return store_tokens(read_table(spark, data_dir, "documents"), output_dir)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the minimum id in its connected component of near duplicates."""
    return jaccard_join.jaccard_components(read_table(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the paragraphs and passages that duplicate earlier ones."""
    return paragraph_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to web archives, and return the records read back from them."""
    archive_dir = output_dir or scratch_dir(spark, "archives")
    archive_writer.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    entries = archive_reader.read_indexes(
        archive_reader.list_archives(spark, archive_dir)
    )
    return archive_reader.read_records(entries).select(
        col("page_id").cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to_page_id").cast("long").alias("refers_to"),
        "url",
        "problem",
    )
