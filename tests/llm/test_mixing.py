from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from spokewise.llm import mixing, queries, queries_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    make_edge_case_documents,
    generate_sentence,
)
from tests.support.compare import assert_rows, rows
from tests.support.frames import make_df, physical_plan
from tests.support.settings import as_if_large


def compute_reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = {
            s: 3 * sizes[s]
            for s, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[s]
        }
        if not capped:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(documents):
    sizes, sampled_words = Counter(), Counter()
    for row in documents:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = compute_reference_targets(sizes)
    for row in documents:
        source = row["source"]
        assert row["target"] == pytest.approx(float(targets[source]))
        assert abs(sampled_words[source] - targets[source]) <= 0.5
        full_epochs = targets[source] // max(sizes[source], 1)
        assert (
            full_epochs * row["size"]
            <= row["taken"]
            <= min(full_epochs + 1, 3) * row["size"]
        )


@pytest.fixture(scope="module")
def docs(spark):
    counts = {"B": 3, "a": 20, "b": 300, "c": 58, "é": 90, None: 40}
    sources = [source for source, count in counts.items() for _ in range(count)]
    doc_rows = [
        (n, generate_sentence(n, 1 + n * 7 % 40), source)
        for n, source in enumerate(sources)
    ]
    return make_df(spark, doc_rows, "doc_id long, text string, source string")


def test_sources_meet_targets_regardless_of_partitioning(spark, docs):
    mix = queries.weighted_mix(docs).documents
    assert_meets_targets(mix.collect())
    assert_agrees_with_sql(mix, queries_sql.SOURCE_SIZES, documents=docs)
    assert "Python" not in physical_plan(mix) and "Arrow" not in physical_plan(mix)
    with as_if_large(spark):
        assert_rows(queries.weighted_mix(docs.repartition(5)).documents, rows(mix))


def test_slots_follow_van_der_corput_sequence_with_equal_block_sizes(spark, docs):
    weight_rows = [("b", 1), ("b", 2), (None, 1), ("a", 0), ("c", None), ("absent", 9)]
    weights = make_df(spark, weight_rows, "source string, weight int")
    pieces = mixing.plan_mix(docs, weights, share=0.5, block_words=32).pieces
    slots = {}
    for piece in pieces.orderBy("slot", "slot_word").collect():
        source, offset = slots.get(piece["slot"], (piece["source"], 0))
        assert (piece["source"], piece["slot_word"]) == (source, offset)
        assert (
            0
            <= piece["first_word"]
            < piece["first_word"] + piece["n_words"]
            <= piece["size"]
        )
        slots[piece["slot"]] = (source, offset + piece["n_words"])
    sources, sizes = zip(*slots.values())
    assert list(slots) == list(range(len(slots))) and sizes.count(32) >= len(slots) - 2
    points = [
        point for n in range(256) if (point := int(f"{n:08b}"[::-1], 2)) < len(slots)
    ]
    assert list(sources) == [
        "b" if point < sources.count("b") else None for point in points
    ]
    assert all(abs(sources[:n].count("b") - 0.75 * n) <= 2 for n in range(len(slots)))


def test_handles_edge_case_rows_and_input_without_words(spark):
    docs = make_edge_case_documents(spark)
    actual = queries.weighted_mix(docs).documents.collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert_meets_targets(actual)
    zero_word_mix = queries.weighted_mix(docs.filter("doc_id = 1"))
    assert_rows(zero_word_mix.documents, [(1, 0, 0, 0.0, 0, "web")])
    assert queries.weighted_mix(docs.limit(0)).documents.isEmpty()
