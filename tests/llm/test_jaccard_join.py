from collections import Counter

from spokewise.llm import linking, queries
from spokewise.llm.jaccard_join import jaccard_components
from tests.llm.corpus import (
    brute_force_components,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_words,
    shingles,
)
from tests.support.compare import assert_rows
from tests.support.frames import make_df, collect_sorted


def brute_force_clusters(texts):
    shingle_sets = list(map(shingles, texts))
    component_ids = brute_force_components(shingle_sets)
    sizes = Counter(component_ids)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, sizes[component_id])
        for doc_id, component_id in enumerate(component_ids)
    ]


def make_edge_case_texts():
    """Build a skewed group spanning the similarity threshold, a chain, and borderline pairs."""
    skewed_group = [
        replace_words(generate_words("hot", 90), n, n % 5)[: 90 - n % 7]
        for n in range(150)
    ]
    chain = [
        generate_words("chain", 400)[start : start + 64] for start in range(0, 320, 8)
    ]
    borderline = [
        generate_words(seed, size)
        for seed, prefix_length in enumerate([34, 33])
        for size in (44, prefix_length)
    ]
    boilerplate = [
        generate_words("shared", 80) + generate_words(n, 20) for n in range(100, 140)
    ]
    short_texts = [
        "one two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
        "",
        "",
    ]
    return [
        " ".join(words)
        for words in skewed_group + chain[::-1] + borderline + boilerplate
    ] + short_texts


def test_components_match_brute_force(spark):
    texts = make_edge_case_texts()
    assert_rows(
        jaccard_components(documents(spark, texts)), brute_force_clusters(texts)
    )


def test_groups_spanning_multiple_blocks_stay_connected(spark, large, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_TOKENS", 3 * linking.MIN_SET_TOKENS)
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 60)
    texts = make_edge_case_texts()
    assert_rows(
        jaccard_components(documents(spark, texts)), brute_force_clusters(texts)
    )


def test_sample_components_match_brute_force(spark, data_dirs):
    texts = collect_sorted(
        queries.read_table(spark, data_dirs["sf0.001"], "documents"), "text", "doc_id"
    )
    assert_rows(
        queries.near_duplicate_groups(spark, data_dirs["sf0.001"]),
        brute_force_clusters(texts),
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    singletons = [(1, 0), (2, 0), (3, 0), (4, 299_996), (6, 66), (None, 56), (None, 0)]
    duplicates = [(doc_id, 76, 5, 4) for doc_id in (5, 5, 6, None)]
    expected = [(doc_id, size, doc_id, 1) for doc_id, size in singletons] + duplicates
    assert_rows(jaccard_components(make_edge_case_documents(spark)), expected)
    assert jaccard_components(make_edge_case_documents(spark).limit(0)).isEmpty()


def test_handles_min_and_max_int64_ids(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    rows = [(None, "a"), (max_id, "a"), (min_id, "b"), (0, "b")]
    result_df = jaccard_components(make_df(spark, rows, "doc_id long, text string"))
    expected = [(None, max_id), (max_id, max_id), (min_id, min_id), (0, min_id)]
    assert_rows(result_df.select("doc_id", "component_id"), expected)
