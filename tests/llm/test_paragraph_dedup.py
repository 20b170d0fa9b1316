import random
from unittest import mock

import numpy as np
import pyarrow as pa

from spokewise.llm import paragraph_runs, queries, repeated_runs, run_blocks
from spokewise.llm.arrays import counts_to_offsets
from spokewise.llm.documents import document_key
from spokewise.llm.minhash import band_keys, range_band_keys, tune_banding
from spokewise.llm.paragraph_dedup import remove_repeated_passages
from spokewise.llm.verification import overlaps
from spokewise.storage.scratch import materialize
from tests.llm.corpus import (
    DUPLICATE_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_words,
    generate_sentence,
    shingles,
    split_words,
)
from tests.support.compare import assert_rows, rows
from tests.support.frames import make_df, collect_sorted, physical_plan


def make_paragraph_variant(*positions):
    """Return a 104-word paragraph with the words at the given positions replaced."""
    return " ".join(
        "changed" if n in positions else w
        for n, w in enumerate(generate_words("paragraph", 104))
    )


def test_keeps_only_first_paragraph_per_connected_component(spark):
    near_duplicate = make_paragraph_variant(35, 70)
    transitive_duplicate = make_paragraph_variant(35, 70, 17, 52)
    dissimilar = make_paragraph_variant(25, 45, 62, 85)
    repeated = generate_sentence("twice", 50)
    cases = {
        f"intro\n{make_paragraph_variant()}": (
            0,
            None,
            f"intro\n{make_paragraph_variant()}",
        ),
        f"above\n{near_duplicate}\nbelow": (104, 0, "above\nbelow"),
        f"{transitive_duplicate}\nintro": (104, 0, "intro"),
        dissimilar: (0, None, dissimilar),
        f"{repeated}\nbetween\n{repeated}": (50, 4, f"{repeated}\nbetween\n"),
        "sing " + "la " * 60 + "loud": (0, None, "sing " + "la " * 60 + "loud"),
        "hum " + "la " * 90 + "softly": (90, 5, "hum softly"),
    }
    expected = [(n, *outcome) for n, outcome in enumerate(cases.values())]
    assert_rows(remove_repeated_passages(documents(spark, cases)), expected)


def wrap_text(text, *word_counts):
    """Wrap the text into lines with the given word counts."""
    words = iter(text.split())
    return "\n".join(
        " ".join(next(words) for _ in range(count)) for count in word_counts
    )


def test_removes_near_duplicate_passage_of_short_paragraphs(spark):
    unique_text = generate_sentence("own", 30)
    short_text = generate_sentence("brief", 47)
    single_word_lines = "\n".join(generate_words("list", 200))
    cases = {
        wrap_text(make_paragraph_variant(), 25, 48, 2, 29): None,
        f"above\n{wrap_text(make_paragraph_variant(35, 80), 25, 48, 2, 29)}\n{unique_text}": (
            104,
            0,
            f"above\n{unique_text}",
        ),
        wrap_text(make_paragraph_variant(10, 25, 45, 62, 85, 95), 25, 48, 2, 29): None,
        single_word_lines: None,
        f"{short_text}\none two three": None,
        f"{short_text}\nfour five six": None,
    }
    expected = [
        (n, *(outcome or (0, None, text)))
        for n, (text, outcome) in enumerate(cases.items())
    ]
    assert_rows(remove_repeated_passages(documents(spark, cases)), expected)


def test_removes_many_near_duplicates_of_short_paragraphs(spark):
    words = generate_words("verse", 60)
    variants = [
        [*words[: 20 + n % 20], f"edit{n}", *words[21 + n % 20 :]] for n in range(100)
    ]
    texts = [
        wrap_text(" ".join(variant), 20, 20, 20)
        for variant in [variants[0], words, *variants[1:]]
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, texts))
    assert (
        collect_sorted(deduplicated_df, "n_removed_words", "doc_id") == [0] + [60] * 100
    )


def test_large_near_duplicate_group_prunes_candidate_pairs_without_losing_matches(
    spark,
):
    # Synthetic variants with enough edits that many are similar to only a few others.
    rng = random.Random(0)
    words = generate_words("chorus", 70)
    texts = []
    for _ in range(300):
        edit_positions = rng.sample(range(70), 3)
        edited = " ".join(
            "changed" if n in edit_positions else word for n, word in enumerate(words)
        )
        texts.append(wrap_text(edited, 4, 31, 31, 4))
    docs = documents(spark, texts).select(document_key(), "text")
    original_with_tokens = paragraph_runs._with_tokens
    pair_counts = []

    def spy_with_tokens(pairs, tokens):
        pair_counts.append(pairs.count())
        return original_with_tokens(pairs, tokens)

    def find_spans_and_count_pairs():
        pair_counts.clear()
        with mock.patch.object(paragraph_runs, "_with_tokens", spy_with_tokens):
            spans = paragraph_runs.find_similar_runs(
                docs, 50, 5, 75, tune_banding(0.75, 0.99)
            )
        return sorted(rows(spans.select("doc.id", "first_word", "end_word"))), sum(
            pair_counts
        )

    with mock.patch.object(run_blocks, "BLOCK_TOKENS", 20 * run_blocks.MIN_RUN_TOKENS):
        spans, pair_count = find_spans_and_count_pairs()
    with mock.patch.object(paragraph_runs, "_GROWTH", 10**6):
        baseline_spans, baseline_pair_count = find_spans_and_count_pairs()
    assert spans == baseline_spans and 0 < len(spans) < len(texts) - 1
    assert pair_count < baseline_pair_count / 4


def test_overlapping_runs_match_per_set_band_keys_and_distinct_counts():
    rng = np.random.default_rng(0)
    banding = tune_banding(0.75, 0.99)
    tokens = rng.integers(1, 30, 500).astype(np.uint64)
    starts = np.sort(rng.integers(0, 500, 200))
    ends = np.minimum(np.maximum.accumulate(starts + rng.integers(1, 40, 200)), 500)
    token_sets = [np.unique(tokens[start:end]) for start, end in zip(starts, ends)]
    sizes = [len(token_set) for token_set in token_sets]
    expected = band_keys(np.concatenate(token_sets), counts_to_offsets(sizes), banding)
    assert range_band_keys(tokens, starts, ends, banding).tolist() == expected.tolist()
    assert paragraph_runs._distinct_counts(tokens, starts, ends).tolist() == sizes


def test_overlaps_counts_distinct_shared_tokens_per_row():
    left = pa.array([[9, 1, 2, 1, 8, 7], [3, 4], [-(2**63), 5, 2**63 - 1]])
    right = pa.array([[1, 2, 2, 3], [9, 1], [2**63 - 1]])
    shared, leading, trailing = (counts.tolist() for counts in overlaps(left, right))
    assert shared == [2, 0, 1] and leading[::2] == [1, 2] and trailing[::2] == [2, 0]


def test_filters_colliding_spans_without_sort(spark, large):
    spans = materialize(
        make_df(spark, enumerate([7, -1, 7, 3, 7]), "n long, band long")
    )
    colliding = repeated_runs._filter_colliding_spans(spans)
    assert_rows(colliding.select("n"), [(0,), (2,), (4,)])
    assert "Sort" not in physical_plan(colliding)


def test_band_collisions_within_and_across_batches_ignore_flagged_repeats(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    signatures = [
        ([min_long, 1, 2], b"\0\0\0"),
        ([min_long, 1, max_long], b"\0\1\0"),
        ([3, 4, max_long], b"\1\0\0"),
    ]
    signatures += [([3, -9, 0], b"\1\0\0")] * 5 + [([2, 4, 5], b"\1\1\1")]
    runs = make_df(spark, signatures, "bands array<long>, is_echo binary")
    for num_partitions in (1, len(signatures)):
        colliding = paragraph_runs._find_colliding_run_bands(
            runs.repartition(num_partitions)
        )
        assert_rows(colliding, [(min_long,), (-9,), (0,), (max_long,)])


def test_reuses_shingle_shuffle_for_both_sides_of_pair(spark, large):
    pairs = materialize(make_df(spark, [(2, 1), (3, 1)], "wording long, partner long"))
    tokens = make_df(
        spark, [(n, [n]) for n in range(4)], "wording long, tokens array<long>"
    )
    joined_df = paragraph_runs._with_tokens(pairs, materialize(tokens))
    actual = [row.own_tokens + row.partner_tokens for row in joined_df.collect()]
    assert sorted(actual) == [[2, 1], [3, 1]]
    assert "ReusedExchange" in physical_plan(joined_df)


def test_detects_duplicate_passage_within_and_across_paragraphs(spark, large):
    passage = generate_words("passage", 50)
    short_passage = generate_words("brief", 49)
    texts = []
    for n in range(90):
        words = (
            generate_words(("before", n), 60)
            + (passage if n % 3 else short_passage)
            + generate_words(("after", n), 60)
        )
        texts.append(" ".join(words[: 40 + n]) + "\n" + " ".join(words[40 + n :]))
    for n, removed, source, text in rows(
        remove_repeated_passages(documents(spark, texts))
    ):
        if n % 3 and n > 1:
            assert removed == 50 and source == 1 and text.count("\n") == 1
            words_after = split_words(text)
            words_before = split_words(texts[n])
            assert words_after == words_before[:60] + words_before[-60:]
        else:
            assert (removed, source, text) == (0, None, texts[n])


def test_sample_dedup_removes_long_duplicate_passages_and_preserves_unique_text(
    spark, data_dirs
):
    data_dir = data_dirs["sf0.001"]
    seen_long = set()
    seen_short = set()
    before = collect_sorted(
        queries.read_table(spark, data_dir, "documents"), "text", "doc_id"
    )
    after = collect_sorted(
        queries.deduplicated_passages(spark, data_dir), "text", "doc_id"
    )
    for original, deduplicated in zip(before, after):
        assert not seen_long & {
            run
            for run in shingles(deduplicated, 50) & shingles(original, 50)
            if len(run) == 50
        }
        short_runs = shingles(original, 20)
        assert (
            deduplicated == original
            or short_runs & seen_short
            or len(short_runs) < len(split_words(original)) - 19
        )
        seen_long |= shingles(original, 50)
        seen_short |= short_runs
    assert before != after


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    expected = [
        (n, "" if text == DUPLICATE_TEXT and n != 5 else text)
        for n, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows(remove_repeated_passages(docs).select("doc_id", "text"), expected)
    assert remove_repeated_passages(docs.limit(0)).isEmpty()
