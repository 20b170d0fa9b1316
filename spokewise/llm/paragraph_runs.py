"""Detect near-duplicate passages made up of short paragraphs.

From each paragraph, the shortest run of paragraphs that meets the minimum length gets a MinHash
signature, both forwards and backwards. Adjacent runs overlap, so connected components would chain
them into text that is not duplicated. A run therefore counts only if it is directly similar to one
that ends before it begins. It is compared with the earlier members of its LSH buckets in growing
batches, until no candidates remain or none could extend the match. Only the first batch, with a few
candidates per band, is materialized as pairs. Later batches are compared in blocks (see
:mod:`spokewise.llm.run_blocks`).
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_repeat,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    floor,
    get,
    least,
    reverse,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from spokewise.llm.arrays import (
    iter_chunks,
    from_binary,
    from_lists,
    counts_to_offsets,
    concat_ranges,
    to_binary,
    to_lists,
)
from spokewise.llm.collisions import hash_join, find_colliding_bands
from spokewise.llm.documents import salted_join, workspace
from spokewise.llm.fingerprints import RollingHash, Texts, Words
from spokewise.llm.minhash import Banding, range_band_keys
from spokewise.llm.run_blocks import find_similar_in_blocks
from spokewise.llm.spans import SPAN, span_columns, texts_with_spans, word_bounds
from spokewise.llm.verification import meets_jaccard_threshold, overlaps
from spokewise.operators.skew import JoinSide, detect_hot_keys, salted_left_join
from spokewise.storage.scratch import materialize, replace

# Growth factor of the candidate batches. It affects performance, but not which words are found.
_GROWTH = 8


def find_similar_runs(
    texts: DataFrame,
    min_words: int,
    shingle_size: int,
    threshold_percent: int,
    banding: Banding,
) -> DataFrame:
    """Return spans of at least ``min_words`` similar to earlier text, each with a ``source``."""
    with workspace(texts.sparkSession) as keep:
        runs = materialize(_run_signatures(texts, min_words, shingle_size, banding))
        runs = replace(runs, _filter_colliding_runs(runs))
        agg_exprs = [F.min("place").alias("place"), first("bands").alias("bands")]
        distinct_runs = materialize(runs.groupBy("wording", "size").agg(*agg_exprs))
        originals = distinct_runs.select("wording", col("place").alias("earlier"))
        exact_duplicates = salted_join(
            runs.select("wording", "place"), originals, ["wording"]
        ).filter(_starts_after_earlier())
        spans = [exact_duplicates.select("place.*", col("earlier.doc").alias("source"))]
        spans += _find_near_duplicates(
            distinct_runs,
            materialize(_load_run_contents(texts, distinct_runs, shingle_size)),
            threshold_percent,
        )
        passages = _merge_spans(reduce(DataFrame.unionByName, spans))
        return keep(passages.filter(col("end_word") - col("first_word") >= min_words))


def _paragraph_bounds(words: Words) -> np.ndarray:
    return np.unique(
        np.searchsorted(words.starts, words.texts.cut(words.texts.bytes == ord("\n")))
    )


def _shortest_runs(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word indices of the distinct runs. Both are non-decreasing."""
    bounds = _paragraph_bounds(words)
    bound_indices = np.arange(len(bounds))
    starts = np.append(
        bound_indices, np.searchsorted(bounds, bounds - min_words, "right") - 1
    )
    ends = np.append(np.searchsorted(bounds, bounds + min_words), bound_indices)
    pair_keys = np.unique(
        (starts * len(bounds) + ends)[(starts >= 0) & (ends < len(bounds))]
    )
    starts = bounds[pair_keys // len(bounds)]
    ends = bounds[pair_keys % len(bounds)]
    in_one_text = ends <= words.offsets[np.searchsorted(words.offsets, starts, "right")]
    return starts[in_one_text], ends[in_one_text]


def _distinct_counts(
    shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the distinct shingles in each range. ``starts`` and ``ends`` must be non-decreasing."""
    order = np.argsort(shingles)
    tie_indices = np.flatnonzero(np.diff(shingles[order]) == 0)
    dup_positions = np.union1d(order[tie_indices], order[tie_indices + 1])
    dup_positions = dup_positions[np.argsort(shingles[dup_positions], kind="stable")]
    prev_indices = np.flatnonzero(np.diff(shingles[dup_positions]) == 0)
    # Subtract a duplicate from every range that contains both it and its previous occurrence.
    low = np.searchsorted(ends, dup_positions[prev_indices + 1], "right")
    high = np.maximum(
        np.searchsorted(starts, dup_positions[prev_indices], "right"), low
    )
    opened, closed = (
        np.bincount(bound, minlength=len(starts) + 1) for bound in (low, high)
    )
    return ends - starts - np.cumsum(opened - closed)[:-1]


def _run_signatures(
    texts: DataFrame, min_words: int, shingle_size: int, banding: Banding
) -> DataFrame:
    """Compute each run's bands. ``is_echo`` flags those carried over from an overlapping run."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(Texts(chunk["text"], lower_ascii=True))
            starts, ends = _shortest_runs(words, min_words)
            if not len(starts):
                continue
            hasher = RollingHash(words.fingerprints)
            shingle_starts = np.arange(len(words) - shingle_size + 1)
            shingle_ranges = (
                hasher.between(shingle_starts, shingle_starts + shingle_size),
                starts,
                ends - shingle_size + 1,
            )
            rows = np.arange(len(starts) + 1)
            bands = range_band_keys(*shingle_ranges, banding)
            is_new = bands != np.roll(bands, 1, axis=0)
            is_carried_over = ~is_new & (rows[:-1, None] > 0)
            is_carried_over &= (
                ends[np.maximum.accumulate(is_new * rows[:-1, None])] > starts[:, None]
            )
            columns = {
                "size": _distinct_counts(*shingle_ranges),
                "wording": hasher.between(starts, ends).view(np.int64),
                "bands": to_lists(bands.ravel(), rows * banding.bands),
                "is_echo": to_binary(is_carried_over.ravel(), rows * banding.bands),
            }
            yield pa.record_batch(span_columns(chunk, words, starts, ends) | columns)

    schema = f"{SPAN}, size long, wording long, bands array<long>, is_echo binary"
    location = struct("doc", "first_word", "end_word").alias("place")
    return texts.mapInArrow(compute_signatures, schema).select(
        location, "size", "wording", "bands", "is_echo"
    )


def _filter_colliding_runs(runs: DataFrame) -> DataFrame:
    """Keep only the runs and bands with a collision, not counting carried-over bands."""
    postings = runs.select("wording", explode("bands").alias("band"))
    postings = hash_join(postings, _find_colliding_run_bands(runs), "band")
    colliding_bands = postings.groupBy("wording").agg(
        collect_set("band").alias("bands")
    )
    return hash_join(
        runs.select("wording", "size", "place"), colliding_bands, "wording"
    )


def _find_colliding_run_bands(runs: DataFrame) -> DataFrame:
    """Return the bands that occur more than once, ignoring occurrences flagged ``is_echo``."""

    def drop_carried_over(bands: pa.Array, is_carried_over: pa.Array) -> np.ndarray:
        return from_lists(bands)[0][~from_binary(is_carried_over, bool)[0]]

    return find_colliding_bands(runs, ["bands", "is_echo"], drop_carried_over)


def _load_run_contents(
    texts: DataFrame, kinds: DataFrame, shingle_size: int
) -> DataFrame:
    """Re-read the texts to get each distinct run's ordered shingles and paragraph boundaries."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(Texts(chunk["text"], lower_ascii=True))
            bounds = _paragraph_bounds(words)
            hasher = RollingHash(words.fingerprints)
            spans = np.stack(word_bounds(chunk["spans"], words))
            fingerprints = chunk["spans"].flatten().field("wording").to_numpy()
            split_points = (
                np.flatnonzero(
                    np.diff(np.cumsum(spans[1] - spans[0]) // (len(words) + 1))
                )
                + 1
            )
            for (starts, ends), batch_fingerprints in zip(
                np.hsplit(spans, split_points), np.split(fingerprints, split_points)
            ):
                counts = ends - starts - shingle_size + 1
                shingle_starts = concat_ranges(starts, counts)
                first_bound = np.searchsorted(bounds, starts)
                n_bounds = np.searchsorted(bounds, ends, "right") - first_bound
                relative_bounds = bounds[
                    concat_ranges(first_bound, n_bounds)
                ] - np.repeat(starts, n_bounds)
                shingles = hasher.between(shingle_starts, shingle_starts + shingle_size)
                columns = {
                    "wording": batch_fingerprints,
                    "tokens": to_lists(shingles, counts_to_offsets(counts)),
                    "bounds": to_lists(
                        relative_bounds.astype(np.int32), counts_to_offsets(n_bounds)
                    ),
                }
                yield pa.record_batch(columns)

    run_spans = kinds.select("place.*", "wording")
    # Cast to the exact stored type, including nullability, so deduplication reuses the join's shuffle.
    texts = texts.withColumn("doc", col("doc").cast(run_spans.schema["doc"].dataType))
    matched_texts = (
        texts_with_spans(texts, run_spans, "wording")
        .dropDuplicates(["doc"])
        .drop("doc")
    )
    return matched_texts.mapInArrow(
        extract_shingles, "wording long, tokens array<long>, bounds array<int>"
    )


def _find_near_duplicates(
    kinds: DataFrame, contents: DataFrame, threshold_percent: int
) -> Iterator[DataFrame]:
    """Yield matched spans per candidate batch. A bucket's earliest run is in the first batch."""
    postings = kinds.select("wording", "size", "place", explode("bands").alias("band"))
    buckets = postings.groupBy("band").agg(
        count("*").alias("holders"),
        F.min("place").alias("earlier"),
        F.min("size").alias("smallest"),
    )
    postings = materialize(
        salted_join(postings, buckets.filter("holders > 1"), ["band"])
    )
    hash_rank = floor((xxhash64("wording") / 2.0**64 + 0.5) * (col("holders") - 1))
    rank = when(col("place") == col("earlier"), 0).otherwise(hash_rank)
    postings = postings.withColumn("cell", xxhash64("earlier"))

    pending = postings.filter(_starts_after_earlier()).drop("earlier")
    high = _GROWTH
    matches = materialize(
        _find_first_matches(
            pending, postings.filter(rank < high), contents, threshold_percent
        )
    )
    yield matches.select("doc", "span.*", "source")
    pending = pending.filter(col("holders") > high).drop("place")
    if pending.isEmpty():
        return

    # Later batches come only from the large buckets, so drop the shingles of all other runs.
    large_bucket_runs = (
        postings.filter(col("holders") > high).select("wording", "place").distinct()
    )
    contents = replace(
        contents, contents.join(large_bucket_runs.hint("shuffle_hash"), "wording")
    )
    upper_bounds = materialize(
        _overlap_upper_bounds(
            materialize(_filter_unmatched_runs(contents, matches)), contents
        )
    )
    pending = pending.join(upper_bounds, "wording")
    pending = pending.filter(
        meets_jaccard_threshold(
            *map(col, ["reach", "size", "smallest"]), threshold_percent
        )
    )
    while True:
        pending = materialize(pending.join(matches, ["wording", "span"], "left_anti"))
        if pending.isEmpty():
            return
        low, high = high, high * _GROWTH
        batch = postings.filter(rank.between(low, high - 1))
        similar_runs = find_similar_in_blocks(
            pending, batch, contents, threshold_percent
        ).join(contents, "wording")
        matches = materialize(
            similar_runs.select("wording", "place.doc", _shared_span(), "source")
        )
        yield matches.select("doc", "span.*", "source")
        pending = pending.filter(col("holders") > high)


def _find_first_matches(
    runs: DataFrame,
    candidate_batch: DataFrame,
    contents: DataFrame,
    threshold_percent: int,
) -> DataFrame:
    """Return the span each run shares with each similar ``partner``, given few candidates per band."""
    passthrough_cols = ["wording", "place", "partner", "source"]

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlap, lead, trail = overlaps(
                batch["own_tokens"], batch["partner_tokens"]
            )
            set_sizes = batch["size"].to_numpy(), batch["partner_size"].to_numpy()
            columns = {name: batch[name] for name in passthrough_cols}
            result = pa.record_batch(columns | {"lead": lead, "trail": trail})
            yield result.filter(
                meets_jaccard_threshold(overlap, *set_sizes, threshold_percent)
            )

    sizes = col("size"), col("partner_size")
    candidates = candidate_batch.select("band", "wording", "size", "place")
    collisions = runs.join(
        candidates.toDF("band", "partner", "partner_size", "earlier"), "band"
    )
    collisions = collisions.filter(
        _starts_after_earlier()
        & meets_jaccard_threshold(least(*sizes), *sizes, threshold_percent)
    )
    source = col("earlier.doc").alias("source")
    pairs = collisions.select(
        "wording", "size", "place", "partner", "partner_size", source
    ).distinct()
    schema = f"{pairs.select(passthrough_cols).schema.toNullable().toDDL()}, lead long, trail long"
    pairs_with_tokens = _with_tokens(
        materialize(pairs), contents.select("wording", "tokens")
    )
    matches = pairs_with_tokens.mapInArrow(verify_pairs, schema)
    matches_with_bounds = matches.join(contents.select("wording", "bounds"), "wording")
    return matches_with_bounds.select(
        "wording", "place.doc", _shared_span(), "partner", "source"
    )


def _with_tokens(pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add the shingles of both runs. Both joins read them identically, so they share one shuffle."""
    own_tokens = tokens.toDF("owner", "own_tokens")
    partner_tokens = tokens.toDF("other", "partner_tokens")
    left_key = col("partner")
    right_key = col("other")
    (hot_keys,) = detect_hot_keys(pairs, [left_key])
    sides = JoinSide(pairs, [left_key], hot_keys), JoinSide(
        partner_tokens, [right_key], {}
    )
    with_partner_tokens = salted_left_join(*sides, [left_key == right_key])
    return with_partner_tokens.join(own_tokens, col("wording") == col("owner"))


def _filter_unmatched_runs(runs: DataFrame, matches: DataFrame) -> DataFrame:
    """Keep the runs that are not fully matched by another run in ``runs``."""
    internal_matches = matches.join(
        runs.select(col("wording").alias("partner")), "partner", "left_semi"
    )
    full_spans = runs.withColumn("span", struct("place.first_word", "place.end_word"))
    return full_spans.join(internal_matches, ["wording", "span"], "left_anti").drop(
        "span"
    )


def _overlap_upper_bounds(runs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return upper bounds on the shingle count and span each run shares with an earlier candidate."""
    token = explode(array_distinct("tokens")).alias("token")
    first_occurrences = (
        candidates.select("place", token)
        .groupBy("token")
        .agg(F.min("place").alias("earlier"))
    )
    seen_tokens = salted_join(
        runs.select("wording", "place", token), first_occurrences, ["token"]
    ).filter(_starts_after_earlier())
    shared_tokens = seen_tokens.groupBy("wording").agg(
        collect_list("token").alias("shared")
    )
    max_overlap = size("shared").cast("long").alias("reach")
    with_margins = runs.join(shared_tokens, "wording").select(
        "*", *_unmatched_margins("tokens", "shared")
    )
    return with_margins.select("wording", max_overlap, _shared_span())


def _starts_after_earlier() -> Column:
    """Return the condition that ``place`` starts at or after the end of ``earlier``."""
    current = col("place")
    earlier = col("earlier")
    is_later_in_doc = (earlier["doc"] == current["doc"]) & (
        earlier["end_word"] <= current["first_word"]
    )
    return (earlier["doc"] < current["doc"]) | is_later_in_doc


def _unmatched_margins(tokens_col: str, other_col: str) -> list[Column]:
    """Count a run's leading (``lead``) and trailing (``trail``) shingles not in ``other_col``."""

    def count_leading_unmatched(tokens: Column) -> Column:
        return array_position(tokens, get(array_intersect(tokens, other_col), 0)) - 1

    return [
        count_leading_unmatched(col(tokens_col)).alias("lead"),
        count_leading_unmatched(reverse(tokens_col)).alias("trail"),
    ]


def _shared_span() -> Column:
    """Return a run's span, trimming the paragraphs that lie mostly in its unmatched margins."""

    def snap_to_boundary(word_index: Column) -> Column:
        targets = array_repeat(word_index, size("bounds"))
        distances = zip_with(
            "bounds", targets, lambda bound, target: array(F.abs(bound - target), bound)
        )
        return (col("place.first_word") + array_min(distances)[1]).cast("int")

    start = snap_to_boundary(col("lead"))
    end = snap_to_boundary(array_max("bounds") - col("trail"))
    return struct(start.alias("first_word"), end.alias("end_word")).alias("span")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", col("first_word") > prev_max_end)
    passages = flagged.withColumn("passage", count_if("opens").over(doc_window))
    merged = passages.groupBy("doc", "passage").agg(
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
        F.min("source").alias("source"),
    )
    return merged.drop("passage")
