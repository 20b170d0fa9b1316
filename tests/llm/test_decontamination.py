import re

from spokewise.llm import queries
from spokewise.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    DUPLICATE_TEXT,
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    generate_words,
    generate_sentence,
)
from tests.support.compare import assert_rows, rows
from tests.support.frames import make_df, collect_sorted


def benchmark(spark, items):
    return make_df(spark, items, "item_id long, text string")


def test_detects_reordered_edited_and_reformatted_items(spark, any_size):
    item = generate_words("item", 40)
    noise = generate_words("noise", 30)
    cases = [
        (noise + item + noise, 1.0),
        (item[30:] + noise + item[10:30] + item[:10], 1.0),
        ([f"“{word.upper()}”," for word in item], 1.0),
        ([word if n % 10 else "edit" for n, word in enumerate(item)], 0.9),
        (noise + item[:20], 0.5),
        (item[:19] + noise + item[:19], 0.0),
        (item[::-1], 0.0),
        ([word for n in range(0, 40, 3) for word in [*item[n : n + 3], "gap"]], 0.0),
    ]
    docs_df = documents(spark, [" ".join(words) for words, _ in cases])
    actual = sorted(
        find_contamination(docs_df, benchmark(spark, [(7, " ".join(item))])).collect()
    )
    for row, (_, coverage) in zip(actual, cases, strict=True):
        assert (row["contaminated"], row["coverage"]) == (coverage > 0, coverage)
    assert actual[1]["tiles"] == [(0, 60, 10), (10, 40, 20), (30, 0, 10)]


def test_shared_boilerplate_counts_toward_coverage_but_is_not_flagged_alone(spark):
    boilerplate = generate_sentence("which of these", 12)
    benchmark_df = benchmark(
        spark, [(n, f"{boilerplate} {generate_sentence(n, 18)}") for n in range(30)]
    )
    docs_df = documents(
        spark, [boilerplate, f"{generate_sentence(3, 4)} and {boilerplate}"]
    )
    result_df = find_contamination(docs_df, benchmark_df).select(
        "doc_id", "n_items", "item_id", "coverage"
    )
    assert_rows(result_df, [(0, 0, None, 0.0), (1, 1, 3, 16 / 30)])
    low_threshold_df = find_contamination(
        docs_df, benchmark_df, min_coverage=0.4
    ).select("n_items", "item_id")
    assert_rows(low_threshold_df, [(30, 0), (30, 3)])


def test_flags_sample_documents_containing_benchmark_items(spark, data_dirs):
    sample_dir = data_dirs["sf0.01"]
    texts, items = (
        [
            " ".join(re.findall(r"\w+", text.lower()))
            for text in collect_sorted(df, "text", sort_key)
        ]
        for table_name, sort_key in (("documents", "doc_id"), ("benchmark", "item_id"))
        for df in [queries.read_table(spark, sample_dir, table_name)]
    )
    contains_item = [any(item in text for item in items) for text in texts]
    assert (
        collect_sorted(
            queries.benchmark_leaks(spark, sample_dir), "contaminated", "doc_id"
        )
        == contains_item
    )
    assert sum(contains_item) > 10


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    last_line = LONG_TEXT.rpartition("\n")[2]
    matching_items = [
        (None, DUPLICATE_TEXT),
        (9, DUPLICATE_TEXT),
        (9, DUPLICATE_TEXT),
        (None, last_line),
    ]
    benchmark_df = benchmark(
        spark, [*matching_items, (1, None), (2, ""), (3, generate_sentence("no id", 3))]
    )
    actual = rows(
        find_contamination(docs_df, benchmark_df).select("doc_id", "n_items", "item_id")
    )
    clean_rows = [(doc_id, 0, None) for doc_id in (1, 2, 3, 6, None, None)]
    assert_rows(
        actual,
        [*clean_rows, (4, 1, None), *[(doc_id, 2, 9) for doc_id in (5, 5, 6, None)]],
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()
