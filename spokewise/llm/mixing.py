"""Mix sources according to target weights using a low-discrepancy schedule.

Each source's documents are shuffled once per pass and split into fixed-size blocks. The mix is a
sequence of slots, each holding one block. Slots are assigned to sources by mapping van der Corput
points through the cumulative source weights, so every contiguous range of the mix approximates the
target proportions. A source's n-th slot receives its n-th block.

Only built-in Spark functions are used. No step collects a source into a single task, and the source
list is itself a DataFrame, so it scales to millions of sources.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from spokewise.llm.documents import doc_id, salted_join, rows_for_keys
from spokewise.operators.joins import join_group_summary, left_join
from spokewise.operators.prefix_sums import add_running_count, add_running_sums
from spokewise.operators.sizing import shuffle_partitions
from spokewise.storage.scratch import materialize, materialize_with_metrics

WORD = r"[^\x20\x09-\x0D]+"
POINTS_PER_TASK = 1 << 16
# Minimum number of unit interval bins for the equi-join that maps points to sources.
MIN_CELLS = 4096


class Mix(NamedTuple):
    """A plan for mixing sources.

    ``documents`` has one row per input row: ``doc_id``, ``size``, ``source_size``, ``target`` (the
    source's target word count), ``taken`` (the document's words in the mix, including repeats) and
    ``source``. ``pieces`` defines the mix when sorted by ``slot`` and ``slot_word``: each row
    selects ``n_words`` words of ``doc_id``, starting at ``first_word``.
    """

    documents: DataFrame
    pieces: DataFrame


def cycled_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = materialize(docs.select(_source()).distinct())
    pattern_index = ((col("place") - 1) % len(pattern)).cast("int")
    weight = lit([float(weight) for weight in pattern])[pattern_index]
    return add_running_count(sources, "place", ["source"]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_passes: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``share`` times the corpus word count, using ``weights`` (source, weight).

    Each source is read at most ``max_passes`` times, and any shortfall is redistributed among the
    other sources by weight. Each source contributes exactly its target, rounded to the nearest
    word. The result is deterministic.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    duplicate weight entries are summed. Texts that are null or contain no words have size 0 and are
    not sampled. Long texts span multiple blocks. Rows with null or duplicate ids are all included.
    Other columns are ignored, and empty input produces an empty mix.
    """
    if share < 0 or max_passes < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative, and passes and block size must be positive"
        )
    size = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long").alias("size")
    row_id = monotonically_increasing_id().alias("row")
    rows = materialize(
        docs.select(row_id, doc_id(), _content_hash().alias("content"), _source(), size)
    )
    targets = _compute_source_targets(rows, weights, share, max_passes)

    quota = F.round("target").cast("long")
    targets = targets.withColumns(
        {"quota": quota, "blocks": _ceil_div(quota, block_words)}
    )
    cumulative = add_running_sums(
        materialize(targets), {"end_block": col("blocks")}, ["source"]
    )
    sources, metrics = materialize_with_metrics(
        cumulative.select(
            *targets.columns, expr("end_block - blocks").alias("first_block")
        ),
        n_sources=count("*"),
        n_slots=coalesce(F.sum("blocks"), lit(0)),
    )
    rows = materialize(salted_join(rows, sources, ["source"]))
    blocks = _shuffled_blocks(rows, block_words, seed)
    segments = blocks.join(_schedule_blocks(sources, **metrics), "block").drop("block")

    sampled_words = segments.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents = rows.join(sampled_words, "row", "left").fillna(0, ["taken"])
    columns = ["doc_id", "size", "source_size", "target", "taken", "source"]
    return Mix(documents.select(columns), segments)


def mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the sampled rows of ``docs`` with all their columns, once per occurrence in the mix.

    The document truncated by a source's target is included if at least half of it is sampled.
    """
    doc_passes = mix.pieces.groupBy("row", "pass", "doc_id", "content", "size")
    selected = doc_passes.agg(F.sum("n_words").alias("taken")).filter(
        "2 * taken >= size"
    )
    join_key = struct(doc_id(), _content_hash().alias("content"))
    return rows_for_keys(docs, join_key, selected.select(struct("doc_id", "content")))


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _content_hash() -> Column:
    """Hash content to distinguish rows with the same id. Rows matching on both are interchangeable."""
    return xxhash64("text", isnull("text"), "source")


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return _div(dividend + divisor - 1, divisor)


def _compute_source_targets(
    rows: DataFrame, weights: DataFrame, share: float, max_passes: int
) -> DataFrame:
    """Compute each source's size and its target word count by water-filling.

    The target is the source's weight times a common level, capped at its limit. Sources saturate in
    order of limit / weight. Assuming that all preceding sources are saturated gives a level that is
    never too high and is exact for the first unsaturated source, so the maximum is the true level.
    """
    source_sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source()).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    weight, limit = col("weight"), col("limit")
    sources = (
        left_join(source_sizes, source_weights.filter(weight > 0), ["source"])
        .withColumn(
            "limit", when(weight > 0, max_passes * col("source_size")).otherwise(0)
        )
        .withColumn("full_at", limit / weight)
    )
    sum_cols = {"limits": limit, "weights": weight, "sizes": col("source_size")}
    sources = add_running_sums(materialize(sources), sum_cols, ["full_at", "source"])
    remaining_words = share * col("sizes_total") - (col("limits") - limit)
    remaining_weight = col("weights_total") - col("weights") + weight
    with_level = join_group_summary(
        sources, sources.agg(F.max(remaining_words / remaining_weight).alias("level"))
    )
    target = least(limit.cast("double"), weight * col("level"))
    return with_level.select("source", "source_size", target.alias("target"))


def _schedule_blocks(sources: DataFrame, n_sources: int, n_slots: int) -> DataFrame:
    """Assign a ``block`` to each ``slot``, with blocks numbered consecutively by source.

    Points are integers: scaling the first 2^bits points of the sequence by 2^bits gives a
    permutation of [0, 2^bits). Points at or above ``n_slots`` are skipped, so each source gets
    exactly one point per block.
    """
    n_bits = max(n_slots - 1, 1).bit_length()
    n_partitions = max(
        1, min(shuffle_partitions(sources), (1 << n_bits) // POINTS_PER_TASK)
    )
    reversed_bits = [
        shiftleft(_bit(position), n_bits - 1 - position) for position in range(n_bits)
    ]
    points = sources.sparkSession.range(0, 1 << n_bits, 1, n_partitions)
    points = points.withColumn("point", reduce(add, reversed_bits)).filter(
        col("point") < n_slots
    )

    start = col("first_block")
    end = col("first_block") + col("blocks")
    bin_width = n_slots // max(n_sources, MIN_CELLS) + 1
    bin_index = explode(sequence(_div(start, bin_width), _div(end - 1, bin_width)))
    source_bins = sources.filter("blocks > 0").select(
        "first_block", "blocks", bin_index.alias("cell")
    )
    candidates = points.withColumn("cell", _div(col("point"), bin_width)).join(
        source_bins, "cell"
    )
    rank = _count_earlier_points_below(end, n_bits) - _count_earlier_points_below(
        start, n_bits
    )
    return candidates.filter((start <= col("point")) & (col("point") < end)).select(
        _count_earlier_points_below(lit(n_slots), n_bits).alias("slot"),
        (start + rank).alias("block"),
    )


def _bit(position: int) -> Column:
    return shiftright("id", position).bitwiseAND(1)


def _count_earlier_points_below(limit: Column, n_bits: int) -> Column:
    """Count the preceding points that are below ``limit``, to rank slots without sorting.

    Each set bit of the row index corresponds to a run of evenly spaced earlier points, starting at
    an offset given by the low bits of the current row's point.
    """
    counts = []
    for position in range(n_bits):
        stride = 1 << (n_bits - position)
        offset = col("point").bitwiseAND(stride // 2 - 1)
        counts.append(
            _bit(position)
            * shiftright(limit - offset + (stride - 1), n_bits - position)
        )
    return reduce(add, counts)


def _shuffled_blocks(rows: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source's documents and return the document segments that make up each block."""
    passes = explode(sequence(lit(1), _ceil_div(col("quota"), col("source_size"))))
    doc_passes = (
        rows.filter("size > 0 and quota > 0")
        .withColumn("pass", passes)
        .withColumn("draw", xxhash64("doc_id", "content", "pass", lit(seed)))
        .drop("source_size", "target", "blocks")
    )
    with_offsets = add_running_sums(
        doc_passes, {"end": col("size")}, ["pass", "draw"], ["first_block"]
    )
    start = col("end") - col("size")
    stop = least("end", "quota")
    block_index = explode(
        sequence(_div(start, block_words), _div(stop - 1, block_words))
    )
    block_start = col("number") * block_words
    segment_start = greatest(start, block_start)
    segments = with_offsets.filter(start < stop).withColumn("number", block_index)
    return segments.select(
        (col("first_block") + col("number")).alias("block"),
        (segment_start - block_start).alias("slot_word"),
        (segment_start - start).alias("first_word"),
        (least(stop, block_start + block_words) - segment_start).alias("n_words"),
        *["doc_id", "source", "pass", "size", "row", "content"],
    )
