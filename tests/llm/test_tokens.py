"""Test token counts and token files against direct tokenization of each text."""

import os
import zlib
from itertools import accumulate, chain

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit
from tokenizers import Tokenizer

from spokewise.llm import queries, token_counts, token_store
from spokewise.llm.encoding import DEFAULT_TOKENIZER
from spokewise.llm.token_counts import article_sections, count_tokens, section
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support.compare import assert_rows, rows
from tests.support.frames import make_df, collect_sorted, physical_plan


def tokenizer_file(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_sections(spans):
    return array(
        *[section(str(n), lit(start), lit(end)) for n, (start, end) in enumerate(spans)]
    )


@pytest.mark.parametrize(
    "name, rule",
    [
        *((DEFAULT_TOKENIZER, rule) for rule in token_counts.RULES),
        ("word_bpe_49k.json", "largest"),
    ],
)
def test_assigns_tokens_to_sections_by_rule(spark, name, rule):
    text = "Unbelievable 語😀 international news.\nMore"
    spans = [(0, 4), (4, 5), (5, 21), (21, 31)]
    tokens = Tokenizer.from_file(tokenizer_file(name)).encode(
        text, add_special_tokens=False
    )
    expected = np.zeros(len(spans))
    sections_per_token = []
    for start, end in tokens.offsets:
        overlap_lengths = np.array(
            [
                max(min(end, span_end) - max(start, span_start), 0)
                for span_start, span_end in spans
            ]
        )
        sections_per_token.append(
            len(section_indices := np.flatnonzero(overlap_lengths))
        )
        if sections_per_token[-1] and rule == "split":
            expected += overlap_lengths / overlap_lengths.sum()
        elif sections_per_token[-1]:
            section_by_rule = {
                "largest": overlap_lengths.argmax(),
                "first": section_indices[0],
                "last": section_indices[-1],
            }
            expected[section_by_rule[rule]] += 1
    docs = documents(spark, [text, text]).coalesce(1)
    for row in count_tokens(
        docs, make_sections(spans), rule, tokenizer_file(name)
    ).collect():
        assert [
            section_row["tokens"] for section_row in row["sections"]
        ] == pytest.approx(expected)
        assert row[1:4] == (
            len(sections_per_token),
            sum(n > 1 for n in sections_per_token),
            sections_per_token.count(0),
        )


def test_unordered_overlapping_and_null_sections(spark):
    docs = documents(spark, ["a b c d e"])
    spans = [(3, None), (None, 5), (7, 2), (50, 60)]
    (row,) = count_tokens(docs, make_sections(spans)).collect()
    assert [section_row[1:] for section_row in row["sections"]] == [
        (5, 9, 2),
        (0, 5, 3),
        (9, 9, 0),
        (9, 9, 0),
    ]
    assert count_tokens(docs, lit(None)).collect() == [(0, 5, 0, 5, [])]


def test_section_counts_sum_to_total_for_edge_case_rows(spark, ids_of):
    docs = make_edge_case_documents(spark)
    sections = article_sections(col("text"))
    counts_df = count_tokens(docs, sections)
    actual = [
        (*row[:2], sum(section_row["tokens"] for section_row in row[-1]))
        for row in counts_df.collect()
    ]
    assert_rows(
        actual, [(n, *[len(ids_of(text))] * 2) for n, text, _ in EDGE_CASE_ROWS]
    )
    assert count_tokens(docs.limit(0), sections).isEmpty()


def test_sample_section_counts_sum_to_total_without_shuffle(spark, data_dirs):
    counts_df = queries.section_token_counts(spark, data_dirs["sf0.001"])
    assert all(row[1] == sum(row[2:5]) and row[2] for row in rows(counts_df))
    assert "Exchange" not in physical_plan(counts_df)


def test_sample_tokens_round_trip_by_document_and_position(
    spark, data_dirs, tmp_path, ids_of, large
):
    texts = collect_sorted(
        queries.read_table(spark, data_dirs["sf0.001"], "documents"), "text", "doc_id"
    )
    token_sequences = [[*ids_of(text), 0] for text in texts]
    store_dir = str(tmp_path / "a 100% store")
    starts = accumulate(map(len, token_sequences), initial=0)
    expected = [
        (n, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for n, (start, ids) in enumerate(zip(starts, token_sequences))
    ]
    assert_rows(queries.stored_tokens(spark, data_dirs["sf0.001"], store_dir), expected)

    token_stream = list(chain.from_iterable(token_sequences))
    positions = [*range(0, len(token_stream), 997), 0, len(token_stream) - 1]
    positions_df = make_df(
        spark,
        [(position,) for position in [*positions, -1, len(token_stream), None]],
        "position long",
    )
    assert_rows(
        token_store.read_tokens_at(positions_df, store_dir),
        [(position, token_stream[position]) for position in positions],
    )
    with pytest.raises(FileExistsError):
        token_store.write_tokens(documents(spark, ["again"]), store_dir)


def test_stores_edge_case_rows_in_order_and_ignores_orphan_files(
    spark, tmp_path, ids_of
):
    (tmp_path / "part-00000-lost.dac").write_bytes(
        b"made up: what a lost executor left"
    )
    token_store.write_tokens(
        make_edge_case_documents(spark), str(tmp_path), end_id=70_000
    )
    stored = rows(token_store.read_tokens(spark, str(tmp_path)).orderBy("start"))
    assert [row[0] for row in stored] == [row[0] for row in EDGE_CASE_ROWS]
    assert [row[1] for row in stored] == [0, *accumulate(row[2] for row in stored[:-1])]
    expected = [
        (n, np.array([*ids_of(text), 70_000], "<u4").tobytes())
        for n, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows([(row[0], row[3]) for row in stored], expected)
    assert queries.store_tokens(make_edge_case_documents(spark).limit(0)).isEmpty()
