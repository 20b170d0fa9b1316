import math
import re
from collections import Counter

import numpy as np
import pytest

from spokewise.llm import quality, queries, queries_sql
from tests.llm.corpus import assert_agrees_with_sql, documents, make_edge_case_documents
from tests.support.compare import assert_rows
from tests.support.frames import make_df, collect_sorted, physical_plan

ZERO_WEIGHTS = np.zeros(8)


def ngrams(text):
    tokens = re.findall(r"[a-z]+|[^a-z\s]+", text)
    return [*tokens, *zip(tokens, tokens[1:])]


def test_word_statistics_match_reference_sql(spark, data_dirs):
    sample = queries.read_table(spark, data_dirs["sf0.001"], "documents").select(
        "doc_id", "text"
    )
    edge_case_texts = [
        "a a a a a a",
        "x\n\nx\n \nx\r\n \nx",
        "é\xa0語 #<|>\v😀",
        "1 2 3 4 5 " * 2,
        None,
        "",
    ]
    docs = sample.union(
        make_df(spark, enumerate(edge_case_texts, 1000), "doc_id long, text string")
    )
    scored_df = quality.score_documents(docs, ZERO_WEIGHTS)
    assert_agrees_with_sql(scored_df, queries_sql.WORD_STATISTICS, documents=docs)


def test_scores_are_mean_log_ratios_and_threshold_is_inclusive(spark):
    texts = [
        "the cat sat on the mat, and a dog sat by it.",
        "buy !!! now !!! " * 2,
        "the dog",
    ]
    trusted_counts = Counter(ngrams(texts[0]))
    raw_counts = Counter(ngram for text in texts for ngram in ngrams(text))
    scale = trusted_counts.total() / raw_counts.total()
    expected_ratios = {
        ngram: math.log((trusted_counts[ngram] + 2) / (raw_counts[ngram] * scale + 2))
        for ngram in raw_counts
    }
    docs = documents(spark, texts)
    ratios = quality.fit_log_ratios(docs.where("doc_id = 0"), docs)
    scores = collect_sorted(quality.score_documents(docs, ratios), "score", "doc_id")
    expected = [
        np.mean([expected_ratios[ngram] for ngram in ngrams(text)]) for text in texts
    ]
    assert scores == pytest.approx(expected, abs=1e-5)
    assert quality.filter_by_quality(docs, ratios, scores[0]).count() == 1
    assert quality.filter_by_quality(docs, ratios, scores[0] + 1e-9).count() == 0


def test_drops_low_quality_and_keeps_high_quality_held_out_documents(spark, data_dirs):
    docs = queries.read_table(spark, data_dirs["sf0.1"], "documents")
    labels = queries.read_table(spark, data_dirs["sf0.1"], "labels")
    ratios = queries.fit_quality(docs, labels.where("doc_id % 2 = 0"))
    scored_df = quality.score_documents(docs, ratios)
    held_out = scored_df.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert (
        held_out[(held_out.quality == 1) & ~held_out.base_failed].kept.mean() >= 0.995
    )
    assert held_out[(held_out.quality == 0) & ~held_out.base_failed].kept.mean() <= 0.05
    assert "Exchange" not in physical_plan(scored_df)


def test_trusts_only_documents_with_consistently_good_labels(spark):
    label_rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 1, 0),
        (3, 0, 0),
        (4, None, 0),
    ]
    labels = make_df(
        spark, [*label_rows, (None, 1, 0)], "doc_id long, quality int, toxic int"
    )
    assert_rows(
        quality.select_trusted_documents(documents(spark, "abcde"), labels),
        [(0, "a"), (1, "b")],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    ratios = quality.fit_log_ratios(docs.limit(0), docs)
    scored_df = quality.score_documents(docs, ratios).select(
        "doc_id", "n_words", "kept", "score"
    )
    rejected_rows = [(doc_id, 0, False, None) for doc_id in (1, 2, 3, None)]
    doc_sizes = [
        (4, 300_000),
        (5, 80),
        (5, 80),
        (6, 80),
        (6, 70),
        (None, 80),
        (None, 60),
    ]
    assert_rows(
        scored_df, rejected_rows + [(*doc_size, True, 0.0) for doc_size in doc_sizes]
    )
    assert not quality.fit_log_ratios(docs, docs.limit(0)).any()
    assert quality.score_documents(docs.limit(0), ratios).isEmpty()
