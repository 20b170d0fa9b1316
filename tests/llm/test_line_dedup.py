from spokewise.llm import queries
from spokewise.llm.line_dedup import remove_aligned_lines
from tests.llm.corpus import (
    DUPLICATE_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_sentence,
)
from tests.support.compare import assert_rows
from tests.support.frames import collect_sorted


def lines(names):
    """Build text with a line of over 100 characters per letter and a blank line per space."""
    return "\n".join(
        generate_sentence(name, 18) if name != " " else "" for name in names
    )


def test_removes_aligned_blocks_from_later_document(spark):
    cases = {
        "abcd efg": "abcd efg",
        "hij": "hij",
        "xbcyd ez": "xyz",
        "fgkhi": "k",
        "efgmab": "mab",
        "nao": "nao",
        "pqpq": "pqpq",
        "rahs": "rahs",
        "tahu": "tu",
    }
    actual = (
        remove_aligned_lines(documents(spark, map(lines, cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row["text"] for row in actual] == list(map(lines, cases.values()))
    assert [row["n_removed_lines"] for row in actual] == [
        len(before) - len(after) for before, after in cases.items()
    ]
    assert actual[2]["blocks"] == [(1, 2, 0, 1), (4, 3, 0, 3)]
    assert actual[3]["blocks"] == [(0, 2, 0, 6), (3, 2, 1, 0)]


def test_rare_lines_pair_documents_beyond_first_occurrence(spark):
    docs = documents(spark, map(lines, ["ab", "hi", "axh", "ayh", "azh"]))
    actual = remove_aligned_lines(docs).orderBy("doc_id").collect()
    assert [row["text"] for row in actual] == list(
        map(lines, ["ab", "hi", "axh", "y", "z"])
    )
    assert actual[3]["blocks"] == actual[4]["blocks"] == [(0, 1, 2, 0), (2, 1, 2, 2)]


def test_removes_frequent_duplicates_and_keeps_isolated_boilerplate(spark, large):
    base_texts = [f"{generate_sentence(n, 30)}\nHome | About" for n in range(300)]
    texts = [
        f"{lines('abc')} \r\n{text}" if n % 3 == 1 else text
        for n, text in enumerate(base_texts)
    ]
    actual = collect_sorted(
        remove_aligned_lines(documents(spark, texts)), "text", "doc_id"
    )
    assert actual == [
        generate_sentence(n, 30) if n % 3 == 1 and n > 1 else texts[n]
        for n in range(300)
    ]


def test_sample_dedup_preserves_distinct_lines_and_empties_exact_duplicates(
    spark, data_dirs
):
    data_dir = data_dirs["sf0.01"]
    before = collect_sorted(
        queries.read_table(spark, data_dir, "documents"), "text", "doc_id"
    )
    after = collect_sorted(
        queries.deduplicated_lines(spark, data_dir), "text", "doc_id"
    )
    lines_before, lines_after = (
        set(map(str.strip, "\n".join(texts).split("\n"))) for texts in (before, after)
    )
    assert lines_before | {""} == lines_after | {""}
    duplicate_indices = [n for n, text in enumerate(before) if before.index(text) < n]
    assert sum(len(after[n]) for n in duplicate_indices) < 0.01 * sum(
        len(before[n]) for n in duplicate_indices
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    expected = [
        (n, "" if text == DUPLICATE_TEXT and n != 5 else text)
        for n, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows(remove_aligned_lines(docs).select("doc_id", "text"), expected)
    assert remove_aligned_lines(docs.limit(0)).isEmpty()
