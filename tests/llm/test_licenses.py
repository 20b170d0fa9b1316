import re
from itertools import pairwise

from spokewise.llm import queries
from spokewise.llm.license_templates import TEMPLATES, TEXTS
from spokewise.llm.licenses import scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_words,
    generate_sentence,
)
from tests.support.compare import assert_rows
from tests.support.frames import collect_sorted, physical_plan


def dice(left, right):
    left, right = (set(pairwise(re.findall(r"\w+", text))) for text in (left, right))
    return 2 * len(left & right) / (len(left) + len(right))


def test_each_template_matches_its_own_license(spark):
    result_df = scan_licenses(documents(spark, [text for _, text in TEMPLATES]))
    assert_rows(
        result_df.drop("licenses"),
        [(doc_id, name, 1.0) for doc_id, (name, _) in enumerate(TEMPLATES)],
    )


def test_pruning_preserves_all_matches(spark):
    templates = [
        (f"size {size}", generate_sentence("terms", size))
        for size in (6, 20, 24, 31, 60)
    ]
    texts = [
        " ".join(replace_words(generate_words("terms", n), n, n % 4))
        for n in range(2, 100)
    ]
    best_matches = [
        min((-dice(text, template_text), name) for name, template_text in templates)
        for text in texts
    ]
    expected = [
        (doc_id, name, -neg_score)
        for doc_id, (neg_score, name) in enumerate(best_matches)
        if -neg_score >= 0.8
    ]
    assert 30 < len(expected) < 90
    result_df = scan_licenses(documents(spark, texts), templates)
    assert_rows(result_df.drop("licenses").dropna(), expected)


def test_detects_notices_in_comments_and_at_end_of_long_texts(spark):
    comment = "\n".join(
        f" * {line.strip().upper()}" for line in TEXTS["ISC"].splitlines()
    )
    cases = {
        f"/* Copyright (c) 2031 Made Up Ltd\n *\n{comment}\n */\n{generate_sentence(1, 500)}": [
            "ISC"
        ],
        f"{LONG_TEXT}\nlicensed under the MIT licence": ["MIT"],
        "Licensed under CC BY-NC 4.0.\nCopyright 2031 Made Up, all rights reserved": [
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "We sat under the tree and discussed what a license is for.": [],
    }
    actual = collect_sorted(
        scan_licenses(documents(spark, cases)), "licenses", "doc_id"
    )
    assert actual == list(cases.values())


def test_detects_inline_notices(spark):
    prefix = generate_sentence("before", 300)
    suffix = generate_sentence("after", 300)
    cases = {
        f"{prefix}. Licensed under the Apache License, Version 2.0. {suffix}": [
            "Apache-2.0"
        ],
        f"{prefix}! Released under\nthe ISC License. {suffix}": ["ISC"],
        f"{prefix}\nLicensed under CC BY-SA 4.0. {suffix}": ["CC-BY-SA-4.0"],
        f"{prefix}. {' '.join(TEXTS['MIT'].split())} {suffix}": ["MIT"],
        f"{prefix}. They asked whether the MIT License would suit a book. {suffix}": [],
    }
    actual = collect_sorted(
        scan_licenses(documents(spark, cases)), "licenses", "doc_id"
    )
    assert actual == list(cases.values())


def test_detects_multi_paragraph_header_before_long_body(spark):
    license_names = ["BSD-2-Clause", "BSD-3-Clause"]
    texts = []
    for name in license_names:
        clauses = re.split(
            r" (?=\d\. |THIS SOFTWARE IS)", " ".join(TEXTS[name].split())
        )
        # The copyright holder is fictitious.
        header = "\n *\n * ".join(
            ["Copyright (c) 2031 Made Up. All rights reserved.", *clauses]
        )
        texts.append(
            f"/* {header}\n */\n{generate_sentence(1, 300)}\n\n{generate_sentence(2, 300)}"
        )
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    expected = [
        (doc_id, name, 1.0, [name, all_rights_reserved])
        for doc_id, name in enumerate(license_names)
    ]
    assert_rows(scan_licenses(documents(spark, texts)), expected)


def test_pruning_preserves_multi_paragraph_matches(spark):
    license_text = generate_sentence("terms", 60)
    texts = []
    expected = []
    license_bigrams = set(pairwise(license_text.split()))
    for n in range(40):
        words = (
            generate_words(("above", n), 50 + n)
            + replace_words(license_text.split(), n, n % 8)
            + generate_words("below", 50)
        )
        paragraph_size = 3 + n % 13
        paragraphs = [
            " ".join(words[start : start + paragraph_size])
            for start in range(0, len(words), paragraph_size)
        ]
        spans = (
            " ".join(paragraphs[start:stop])
            for stop in range(len(paragraphs) + 1)
            for start in range(stop)
        )
        texts.append("\n\n".join(paragraphs))
        scores = [
            (
                len(license_bigrams & set(pairwise(span.split()))),
                dice(span, license_text),
            )
            for span in spans
        ]
        if matches := [score for score in scores if score[1] >= 0.8]:
            expected.append((n, "terms", max(matches)[1]))
    assert 10 < len(expected) < 40
    result_df = scan_licenses(documents(spark, texts), [("terms", license_text)])
    assert_rows(result_df.drop("licenses").dropna(), expected)


def test_edited_license_ranks_above_exact_boilerplate_match(spark):
    license_text = " ".join(replace_words(TEXTS["MIT"].split(), 0, 2))
    row = scan_licenses(
        documents(spark, [f"All rights reserved.\n\n{license_text}"])
    ).first()
    assert row["license"] == "MIT" and row["dice"] < 1
    assert row["licenses"] == ["LicenseRef-All-Rights-Reserved", "MIT"]


def test_scans_sample_without_python_udfs_or_shuffle(spark, data_dirs):
    texts = collect_sorted(
        queries.read_table(spark, data_dirs["sf0.01"], "documents"), "text", "doc_id"
    )
    result_df = queries.document_licenses(spark, data_dirs["sf0.01"])
    has_notice = [bool(re.search("License|rights reserved", text)) for text in texts]
    assert [
        bool(name) for name in collect_sorted(result_df, "license", "doc_id")
    ] == has_notice
    assert not re.search("Exchange|Python|Arrow", physical_plan(result_df))


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_rows(
        scan_licenses(make_edge_case_documents(spark)),
        [(doc_id, None, None, []) for doc_id, _, _ in EDGE_CASE_ROWS],
    )
    assert scan_licenses(make_edge_case_documents(spark).limit(0)).isEmpty()
