"""Detect benchmark contamination in training text, including edited or reordered items.

A seed is an n-gram of ``min_match`` words. A single scan reduces each document to the n-grams that
pass a Bloom filter of benchmark seeds, which avoids shuffling the corpus and supports benchmarks of
any size. These excerpts are joined to the items by seed. For candidate pairs whose shared seeds
could reach the coverage threshold, greedy string tiling computes the actual coverage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
)

from spokewise.llm.arrays import (
    arrow_schema,
    iter_chunks,
    coverage_mask,
    counts_to_offsets,
    to_lists,
)
from spokewise.llm.documents import (
    DOCUMENT_KEY_TYPE,
    doc_id,
    document_key,
    salted_join,
    unique_column_name,
    valid_text,
    workspace,
)
from spokewise.llm.fingerprints import DROP_PUNCTUATION, Texts, Words
from spokewise.llm.tiling import greedy_tiles
from spokewise.storage.scratch import materialize, materialize_with_metrics

FILTER_BITS_PER_SEED = 64
# Caps the broadcast at 32 MiB. A saturated filter has more false positives, but results are the same.
MAX_FILTER_BITS = 1 << 28
# Seeds that occur more often than this in the benchmark are treated as boilerplate.
MAX_SEED_FREQUENCY = 8

_PROBE_SHIFTS = (0, 18, 36)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_TILES_SCHEMA = "tiles array<struct<item_word: int, doc_word: int, n_words: int>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Flag each row of ``docs`` that contains an item from ``benchmark`` (item_id, text).

    Matching ignores case and punctuation. A document contains an item if tiles of at least
    ``min_match`` words cover ``min_coverage`` of the item's words. Returns ``doc_id``,
    ``contaminated``, ``n_items``, and the ``item_id``, ``coverage`` and ``tiles`` of the item with
    the highest coverage (ties broken by smallest id). Clean documents get null, 0 and no tiles.

    On either side, null texts and texts shorter than ``min_match`` words never match. Texts are
    not truncated. Null and duplicate document ids are preserved, and duplicate items count once.
    Other columns are ignored. If the benchmark is empty, every document is clean. If ``docs`` is
    empty, so is the result.
    """
    leaks = _find_leaks(docs, benchmark, min_match, min_coverage)
    ranking = struct(
        -col("coverage"), isnull("item_id"), "item_id", "coverage", "tiles"
    )
    leak_summary = leaks.groupBy("doc").agg(
        count("*").alias("n_items"), F.min(ranking).alias("best")
    )
    joined = docs.select(doc_id(), document_key()).join(leak_summary, "doc", "left")
    return joined.select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce("best.tiles", array()).alias("tiles"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    key_col = unique_column_name(docs, "doc")
    contaminated = _find_leaks(docs, benchmark, min_match, min_coverage).select(
        col("doc").alias(key_col)
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(contaminated, key_col, "left_anti")
        .drop(key_col)
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return doc, item_id, coverage and tiles for each matching document-item pair."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    with workspace(docs.sparkSession) as keep:
        items, metrics = materialize_with_metrics(
            _prepare_benchmark_items(benchmark, min_match), seeds=F.sum(size("seeds"))
        )
        bloom_filter = _build_bloom_filter(items, metrics["seeds"] or 1)
        excerpts = materialize(
            _extract_excerpts(docs, bloom_filter, min_match).dropDuplicates(["doc"])
        )
        pairs = materialize(
            _find_candidate_pairs(excerpts, items, min_match, min_coverage)
        )
        patterns = items.select("item", "item_id", col("words").alias("pattern"))
        candidates = salted_join(pairs, patterns, ["item"]).join(
            excerpts.drop("seeds"), "doc"
        )
        return keep(
            _compute_tiles(candidates, min_match).filter(
                col("coverage") >= min_coverage
            )
        )


def _normalize_words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    return Words(Texts(normalized), DROP_PUNCTUATION)


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _normalize_words(chunk["text"])
            seeds, seed_starts, _ = words.windows(min_match)
            columns = {
                "item_id": chunk["item_id"],
                "words": to_lists(words.fingerprints, words.offsets),
                "seeds": to_lists(seeds, np.searchsorted(seed_starts, words.offsets)),
            }
            yield pa.record_batch(columns)

    distinct_items = benchmark.select(
        col("item_id").cast("long"), valid_text()
    ).distinct()
    items = distinct_items.mapInArrow(
        tokenize_batches, "item_id long, words array<long>, seeds array<long>"
    )
    return items.withColumn("item", monotonically_increasing_id())


def _build_bloom_filter(items: DataFrame, num_seeds: int) -> np.ndarray:
    num_bits = min(
        1 << (num_seeds * FILTER_BITS_PER_SEED).bit_length(), MAX_FILTER_BITS
    )
    probes = [
        shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    seeds = items.select(explode("seeds").alias("seed"))
    set_bits = seeds.select(explode(array(probes)).alias("bit"))
    bits_by_word = set_bits.groupBy(shiftright("bit", 6).alias("word"))
    table = bits_by_word.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
    ).toArrow()
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[table["word"].to_numpy()] = table["bits"].to_numpy()
    return bloom_filter


def _extract_excerpts(
    docs: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return each document's seeds that pass the Bloom filter, with their words and word positions."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)
    mask = 64 * len(bloom_filter) - 1

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _normalize_words(chunk["text"])
            seeds, seed_starts, _ = words.windows(min_match)
            for shift in _PROBE_SHIFTS:
                bit = seeds.view(np.int64) >> shift & mask
                hits = np.flatnonzero(
                    broadcast_filter.value[bit >> 6] >> (bit & 63) & 1
                )
                seeds = seeds[hits]
                seed_starts = seed_starts[hits]
            # Keep the word after each run as a separator. It never matches, so tiles cannot cross it.
            word_indices = np.flatnonzero(
                coverage_mask(seed_starts, min_match + 1, len(words) + 1)[:-1]
            )
            offsets = np.searchsorted(word_indices, words.offsets)
            seed_offsets = np.searchsorted(seed_starts, words.offsets)
            columns = {
                "doc": chunk["doc"],
                "seeds": to_lists(seeds, seed_offsets),
                "words": to_lists(
                    _mask_non_seed_words(words, seed_starts, min_match)[word_indices],
                    offsets,
                ),
                "places": to_lists(
                    word_indices - np.repeat(words.offsets[:-1], np.diff(offsets)),
                    offsets,
                ),
            }
            yield pa.record_batch(columns).filter(np.diff(seed_offsets) > 0)

    schema = f"doc {DOCUMENT_KEY_TYPE}, seeds array<long>, words array<long>, places array<long>"
    return docs.select(document_key(), valid_text()).mapInArrow(filter_batches, schema)


def _mask_non_seed_words(
    words: Words, seed_starts: np.ndarray, min_match: int
) -> np.ndarray:
    """Return the word fingerprints, zeroing those not covered by any seed."""
    return words.fingerprints * coverage_mask(seed_starts, min_match, len(words))


def _count_seed_words(seed_starts: Column, min_match: int) -> Column:
    spans = transform(seed_starts, lambda start: sequence(start, start + min_match - 1))
    return size(array_distinct(flatten(spans)))


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the document-item pairs whose shared seeds could reach ``min_coverage``.

    Joining on boilerplate would pair a document with every item that uses it. If an item's
    boilerplate alone is below the threshold, it is excluded from the join and assumed to match.
    """
    seeds = items.select(
        "item",
        size("words").alias("n_words"),
        posexplode("seeds").alias("place", "seed"),
    )
    boilerplate_flags = seeds.groupBy("seed").agg(
        (count("*") > MAX_SEED_FREQUENCY).alias("is_wording")
    )
    flagged_seeds = seeds.join(boilerplate_flags, "seed")
    boilerplate_starts = collect_list(when(col("is_wording"), col("place")))
    boilerplate_size = _count_seed_words(boilerplate_starts, min_match)
    below_threshold = boilerplate_size / F.max("n_words") < min_coverage
    assumed_matches = flagged_seeds.groupBy("item").agg(
        when(below_threshold, boilerplate_size).alias("presumed")
    )
    seed_index = flagged_seeds.join(assumed_matches, "item").filter(
        "not is_wording or presumed is null"
    )

    doc_seeds = excerpts.select("doc", explode(array_distinct("seeds")).alias("seed"))
    shared_seeds = salted_join(doc_seeds, materialize(seed_index), ["seed"])
    covered_words = _count_seed_words(collect_set("place"), min_match)
    max_coverage = (covered_words + coalesce(F.max("presumed"), lit(0))) / F.max(
        "n_words"
    )
    upper_bounds = shared_seeds.groupBy("doc", "item").agg(max_coverage.alias("most"))
    return upper_bounds.filter(col("most") >= min_coverage).drop("most")


def _compute_tiles(pairs: DataFrame, min_match: int) -> DataFrame:
    tile_type = arrow_schema(_TILES_SCHEMA).field(0).type.value_type

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles, counts, coverage = [], [], []
            for row in zip(batch["pattern"], batch["words"], batch["places"]):
                pattern, words, positions = (cell.values.to_numpy() for cell in row)
                matches = greedy_tiles(
                    pattern.view(np.uint64), words.view(np.uint64), min_match
                )
                tiles += [
                    (start, int(positions[excerpt_start]), length)
                    for start, excerpt_start, length in matches
                ]
                counts.append(len(matches))
                coverage.append(sum(length for _, _, length in matches) / len(pattern))
            columns = {
                "doc": batch["doc"],
                "item_id": batch["item_id"],
                "coverage": pa.array(coverage, pa.float64()),
                "tiles": to_lists(
                    pa.array(tiles, tile_type), counts_to_offsets(counts)
                ),
            }
            yield pa.record_batch(columns)

    schema = f"doc {DOCUMENT_KEY_TYPE}, item_id long, coverage double, {_TILES_SCHEMA}"
    return pairs.select("doc", "item_id", "pattern", "words", "places").mapInArrow(
        tile_batches, schema
    )
