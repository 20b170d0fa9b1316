import re
from collections import Counter

import pytest

import corpus_pipeline
from spokewise.llm import token_store
from tests.llm.corpus import (
    DUPLICATE_TEXT,
    replace_words,
    make_edge_case_documents,
    generate_words,
    generate_sentence,
)
from tests.support.frames import make_df, physical_plan

QUESTION = generate_sentence("question", 30)


def generate_article(seed):
    """Return rare words interleaved with a stop word to mimic natural-language repetition."""
    return [
        word for rare_word in generate_words(seed, 60) for word in ("the", rare_word)
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {n: generate_article(n) for n in range(70)}
    texts |= {
        100 + n: [f"{word}$$$" for word in generate_article(100 + n)] for n in range(5)
    }
    texts |= {
        200: generate_article(3),
        201: replace_words(generate_article(4), 0, 2),
        300: generate_article(300) + [QUESTION],
    }
    doc_rows = [
        (n, " ".join(words), "a" if n < 25 else "b") for n, words in texts.items()
    ]
    trusted_labels = [(n, 1, 0) for n in range(9)]
    tables = {
        "documents": make_df(
            spark, doc_rows, "doc_id long, text string, source string"
        ),
        "labels": make_df(spark, trusted_labels, "doc_id long, quality int, toxic int"),
        "benchmark": make_df(
            spark, [(0, QUESTION), (1, DUPLICATE_TEXT)], "item_id long, text string"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        table.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_token_files_reflect_every_stage(spark, folder, tmp_path):
    output_rows = corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
    doc_counts = Counter(row["doc_id"] for row in output_rows)
    # Source weights of 5 and 2 split 70 equal-length documents into 50 and 20.
    assert max(doc_counts) < 70 and all(doc_counts[n] == 2 for n in range(25))
    assert sorted(doc_counts[n] for n in range(25, 70)) == [0] * 25 + [1] * 20
    assert token_store.read_tokens(spark, str(tmp_path)).count() == 70


@pytest.mark.parametrize(
    "name, ids",
    {
        "quality": [4, 5, 5, 6, 6, None, None],
        "near_duplicates": [1, 2, 3, 4, 5, 6, None, None],
        "decontamination": [1, 2, 3, 4, 6, None, None],
        "token_ids": [1, 2, 3, 4, 5, 5, 6, 6, None, None, None],
    }.items(),
)
def test_stages_handle_edge_case_rows(spark, folder, name, ids):
    docs = make_edge_case_documents(spark)
    output_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert Counter(row["doc_id"] for row in output_df.collect()) == Counter(ids)
    assert name == "token_ids" or output_df.dtypes == docs.dtypes


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.deduplicate, corpus_pipeline.mix_sources]
)
def test_texts_are_shuffled_only_once(spark, folder, stage, large):
    plan = physical_plan(
        stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    )
    assert len(re.findall(r"Exchange hashpartitioning\((?!wanted)", plan)) == 1


def test_mixing_upsamples_edge_case_rows_without_truncation(spark, folder):
    docs = make_edge_case_documents(spark)
    mixed_df = corpus_pipeline.mix_sources(spark, docs, folder)
    small_source_rows = [
        row for row in docs.collect() if row["source"] != "books" and row["text"]
    ]
    expected = [row for row in small_source_rows if row["text"].strip()] * 3
    actual = [row for row in mixed_df.collect() if row["source"] != "books"]
    assert (
        sorted(actual, key=str) == sorted(expected, key=str)
        and mixed_df.dtypes == docs.dtypes
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_empty_input(spark, folder, name, stage):
    assert stage(spark, make_edge_case_documents(spark).limit(0), folder).isEmpty()
