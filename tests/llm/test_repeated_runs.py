import random

import pytest

from spokewise.llm import queries
from spokewise.llm.documents import document_key
from spokewise.llm.repeated_runs import find_repeated_runs
from tests.llm.corpus import documents, generate_words, split_words
from tests.support.frames import collect_sorted


def lowered(text):
    return split_words(text.encode().lower().decode())


def brute_force_repeated_runs(texts, width):
    """Return (text index, word position) for every word in a run seen in an earlier text."""
    seen, repeated = set(), set()
    for n, words in enumerate(map(lowered, texts)):
        runs = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        starts = [start for start, run in enumerate(runs) if run in seen]
        repeated |= {(n, start + offset) for start in starts for offset in range(width)}
        seen.update(runs)
    return repeated


def assert_repeats_match_reference(spark, texts, width):
    spans = find_repeated_runs(
        documents(spark, texts).select(document_key(), "text"), width
    )
    words, actual = list(map(lowered, texts)), set()
    ranges_df = spans.select("doc.id", "first_word", "end_word", "source.id")
    for doc_id, start, end, source_id in ranges_df.collect():
        assert source_id < doc_id and " ".join(words[doc_id][start:end]) in " ".join(
            words[source_id]
        )
        actual |= {(doc_id, position) for position in range(start, end)}
    assert actual and actual == brute_force_repeated_runs(texts, width)


def test_matches_reference_on_overlapping_excerpts(spark, any_size):
    rng = random.Random(0)
    passage = generate_words("passage", 400)
    texts = []
    for n in range(60):
        start = rng.randrange(340)
        excerpt = passage[start : start + rng.randint(30, 90)]
        texts.append(" ".join((generate_words(n, n % 4) + excerpt) * (1 + n % 2)))
    assert_repeats_match_reference(spark, texts, 50)


@pytest.mark.parametrize("width", [2, 9])
def test_matches_reference_on_two_word_vocabulary_with_tied_minimum_hashes(
    spark, width
):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("aAab", k=rng.randrange(40))) for _ in range(60)]
    assert_repeats_match_reference(spark, texts, width)


def test_matches_reference_on_sample_data(spark, data_dirs):
    docs = queries.read_table(spark, data_dirs["sf0.01"], "documents")
    assert_repeats_match_reference(spark, collect_sorted(docs, "text", "doc_id"), 50)
