"""Detect near-duplicate documents with an exact Jaccard similarity join on word shingles.

Shingles are counted across the corpus, and identical sets are deduplicated. Each distinct set is
indexed by the token combinations of its extended prefix. Candidate pairs that share a signature are
verified by their exact overlap, and the resulting edges are grouped into connected components.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, first, length, lit

from spokewise.llm.arrays import iter_chunks, from_binary, row_sums
from spokewise.llm.documents import (
    document_key,
    id_from_key,
    salted_join,
    rows_for_keys,
    workspace,
)
from spokewise.llm.linking import (
    MAX_ODDNESS,
    generate_node_id,
    find_similar_groups,
    with_roots,
)
from spokewise.llm.prefixes import signatures
from spokewise.llm.shingle_counts import find_shared_shingles
from spokewise.storage.scratch import materialize


def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_rows`` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than
    ``shingle_words`` words produces one shingle. Two rows are linked if their shingle sets have a
    Jaccard similarity of at least ``percent``. Each component is labeled with its smallest id.

    Null texts and texts without words never match. Texts are not truncated. Duplicate rows are
    preserved. Rows with null ids are linked as usual, but ``component_id`` is null only if every id
    in the component is null. Other columns are ignored, and empty input gives an empty result.
    """
    return _find_components(docs, shingle_words, percent).select(
        id_from_key(col("doc")).alias("doc_id"),
        col("size").alias("n_shingles"),
        id_from_key(col("first_doc")).alias("component_id"),
        "component_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep one row for the first document in each component, preserving all columns."""
    representatives = _find_components(docs, shingle_words, percent).filter(
        "doc = first_doc"
    )
    return rows_for_keys(docs, document_key(), representatives.select("doc").distinct())


def _find_components(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")
    with workspace(docs.sparkSession) as keep:
        doc_shingles = materialize(find_shared_shingles(docs, shingle_words, percent))
        is_candidate = length("levels") > 0
        sets = materialize(_distinct_sets(doc_shingles.filter(is_candidate)))
        groups = find_similar_groups(
            sets, materialize(_build_postings(sets, percent)), percent
        )

        sets_with_roots = materialize(
            with_roots(sets.drop("size", "tokens", "levels"), groups)
        )
        components = sets_with_roots.groupBy("root").agg(
            F.min("first_doc").alias("first_doc"),
            F.sum("copies").alias("component_rows"),
        )
        by_digest = salted_join(
            sets_with_roots.select("digest", "root"), components, ["root"]
        ).drop("root")
        members = doc_shingles.filter(is_candidate).select("doc", "size", "digest")
        singletons = doc_shingles.filter(~is_candidate).select(
            "doc", "size", col("doc").alias("first_doc"), lit(1).alias("component_rows")
        )
        return keep(
            salted_join(members, by_digest, ["digest"])
            .drop("digest")
            .unionByName(singletons)
        )


def _distinct_sets(doc_shingles: DataFrame) -> DataFrame:
    """Deduplicate sets. Among near duplicates, the one with the most frequent shingles gets the lowest id."""

    @arrow_udf("double")
    def mean_level(levels: pa.Array) -> pa.Array:
        values, offsets = from_binary(levels, np.uint8)
        return pa.array(row_sums(values, offsets) / np.diff(offsets))

    sets = doc_shingles.groupBy("digest").agg(
        F.min("doc").alias("first_doc"),
        count("*").alias("copies"),
        *[first(name).alias(name) for name in ("size", "tokens", "levels")],
    )
    frequency_score = mean_level("levels") / 16 * F.size("tokens") / col("size")
    return sets.select("*", generate_node_id(MAX_ODDNESS * (1 - frequency_score)))


def _build_postings(sets: DataFrame, percent: int) -> DataFrame:
    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "levels"):
            tokens = chunk["tokens"].flatten().to_numpy().view(np.uint64)
            levels, offsets = from_binary(chunk["levels"], np.uint8)
            signatures_per_set = [
                signatures(tokens[start:end], levels[start:end], size, percent)
                for (start, end), size in zip(
                    pairwise(offsets), chunk["size"].to_pylist()
                )
            ]
            counts = [len(hashes) for hashes, _ in signatures_per_set]
            hashes, reach = map(np.concatenate, zip(*signatures_per_set))
            set_columns = {
                name: np.repeat(chunk[name].to_numpy(), counts)
                for name in ("node", "size")
            }
            yield pa.record_batch(
                {"signature": hashes.view(np.int64), **set_columns, "reach": reach}
            )

    projected = sets.select("node", "size", "tokens", "levels")
    return projected.mapInArrow(
        generate_postings, "signature long, node long, size long, reach long"
    )
