"""Detect license texts and notices using the Dice coefficient of word bigrams.

Candidate passages are sentences, lines, paragraphs, runs of paragraphs and the full text. The
coefficient 2|A ∩ B| / (|A| + |B|) can reach t only if the overlap is at least t / (2 - t) times the
size of the larger set. This bound prunes, in order, templates that overlap too little with the
text, passages with too few template bigrams, and templates of an incompatible size.

The scan uses only built-in Spark functions and requires no shuffle.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_sort,
    array_union,
    arrays_overlap,
    coalesce,
    concat,
    element_at,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spokewise.llm.documents import doc_id
from spokewise.llm.license_templates import TEMPLATES

# Templates are embedded in the query plan. This limit is several times the full SPDX license list.
MAX_TEMPLATE_CHARS = 20_000_000

# Dated copyright statements vary between copies of a license. Match up to a period or line end.
_COPYRIGHT = r"(?:copyright|©)(?: \(c\)| ©)? \d{4}[^.\n]{0,100}?(?=all rights|[.\n]|$)"
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
# Delimiters for sentences that may span lines, sentences within a line, lines, and paragraphs.
_BOUNDARIES = (r"[.!?]\s+", r"[.!?]\s+|\n", r"\n", _PARAGRAPH_END)
_MATCHES_TYPE = (
    "array<struct<negated_dice: double, license: string, negated_overlap: int>>"
)
_TEMPLATES_TYPE = "array<struct<license: string, bigrams: array<long>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_percent: int = 80,
) -> DataFrame:
    """Find the licenses matching a passage of each row with a Dice score of ``min_percent`` or more.

    ``templates`` holds (license, text) pairs. Matching ignores case, punctuation and copyright
    statements, and treats "licence" as "license" and "https" as "http". Each passage counts only
    toward its best-matching license. Returns ``doc_id``, the primary ``license`` with its ``dice``
    score, and a sorted list of all ``licenses`` found. The primary license has the most matching
    bigrams, so a full license text outranks a boilerplate notice above it. Ties are broken by
    highest Dice score, then by name.

    Null, empty and unmatched texts produce nulls and an empty list. Texts are never truncated.
    Null and duplicate ids pass through, other columns are ignored, and empty input produces empty
    output.
    """
    if not templates or sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates must hold from 1 to {MAX_TEMPLATE_CHARS} characters"
        )
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    template_pairs = explode(
        from_json(lit(json.dumps(templates)), "array<array<string>>")
    )
    templates_df = docs.sparkSession.range(1, numPartitions=1).select(
        template_pairs.alias("pair")
    )
    bigrams_df = templates_df.select(
        F.col("pair")[0], _bigrams(_normalize_text(F.col("pair")[1]))
    )
    template_records = [
        {"license": name, "bigrams": bigrams} for name, bigrams in bigrams_df.collect()
    ]
    vocabulary = sorted(
        {bigram for template in template_records for bigram in template["bigrams"]}
    )
    templates_col = from_json(lit(json.dumps(template_records)), _TEMPLATES_TYPE)

    def find_matches(text: Column) -> Column:
        known_bigrams = F.filter(_bigrams(text), lambda bigram: bigram.isin(vocabulary))
        candidates = _let(
            known_bigrams,
            lambda bigrams: _candidate_templates(bigrams, templates_col, min_percent),
        )
        return _let(
            candidates, lambda col: _match_passages(text, col, vocabulary, min_percent)
        )

    matches = _let(_normalize_text(coalesce("text", lit(""))), find_matches)
    best_match = array_min(transform("matches", _match_sort_key))
    return docs.select(doc_id(), matches.alias("matches")).select(
        "doc_id",
        best_match["license"].alias("license"),
        (-best_match["negated_dice"]).alias("dice"),
        array_sort(array_distinct("matches.license")).alias("licenses"),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def _normalize_text(text: Column) -> Column:
    normalized = regexp_replace(lower(text), _COPYRIGHT, " ")
    for variant, canonical in {"licence": "license", "https:": "http:"}.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return normalized


def _split_passages(text: Column) -> Column:
    splits = [split(text, boundary) for boundary in _BOUNDARIES]
    return array_distinct(concat(*splits, array(text)))


def _can_reach_threshold(smaller: Column, larger: Column, min_percent: int) -> Column:
    return (200 - min_percent) * smaller.cast("long") >= min_percent * larger.cast(
        "long"
    )


def _candidate_templates(
    known_bigrams: Column, templates: Column, min_percent: int
) -> Column:
    """Filter templates by overlap with the full text, whose bigrams include every passage's."""

    def is_candidate(template: Column) -> Column:
        size = F.size(template["bigrams"])
        intersection = array_intersect(template["bigrams"], known_bigrams)
        has_enough_bigrams = _can_reach_threshold(
            F.size(known_bigrams), size, min_percent
        )
        return has_enough_bigrams & _can_reach_threshold(
            F.size(intersection), size, min_percent
        )

    return F.filter(templates, is_candidate)


def _match_passages(
    text: Column, templates: Column, vocabulary: Sequence[int], min_percent: int
) -> Column:
    """Return each passage's best template match, if any. Skip splitting if there are no templates."""

    def find_best_match(bigrams: Column) -> Column:
        return _best_template_match(bigrams, templates, vocabulary, min_percent)

    passage_matches = transform(
        _split_passages(text), lambda passage: _let(_bigrams(passage), find_best_match)
    )
    run_matches = _let(
        _paragraph_bigrams(text),
        lambda paragraphs: _match_paragraph_runs(
            paragraphs, templates, find_best_match, min_percent
        ),
    )
    matches = F.filter(
        concat(passage_matches, run_matches), lambda match: match.isNotNull()
    )
    return when(F.size(templates) > 0, matches).otherwise(array())


def _paragraph_bigrams(text: Column) -> Column:
    """Return the bigrams of each paragraph that contains words.

    ``own`` holds the bigrams within the paragraph, and ``link`` holds the bigram that spans the
    boundary with the previous paragraph.
    """

    def hash_paragraphs(paragraphs: Column) -> Column:
        def hash_paragraph(words: Column, index: Column) -> Column:
            boundary_bigram = xxhash64(
                element_at(get(paragraphs, index - 1), -1), words[0]
            )
            return struct(
                _hash_word_pairs(words).alias("own"),
                array(boundary_bigram).alias("link"),
            )

        return transform(paragraphs, hash_paragraph)

    tokenized = transform(split(text, _PARAGRAPH_END), _words)
    return _let(F.filter(tokenized, lambda words: F.size(words) > 0), hash_paragraphs)


def _match_paragraph_runs(
    paragraphs: Column,
    templates: Column,
    find_best_match: Callable[[Column], Column],
    min_percent: int,
) -> Column:
    """Match runs of consecutive paragraphs against the templates.

    A run starts at each paragraph that shares a bigram with a template, and is extended until it
    is too large to match any template.
    """

    def match_runs_from(
        first_paragraph: Column, index: Column, max_template_size: Column
    ) -> Column:
        def extend_run(acc: Column, paragraph: Column) -> Column:
            def score_run(bigrams: Column) -> Column:
                matches = array_union(acc["found"], array(find_best_match(bigrams)))
                updated = struct(bigrams.alias("own"), matches.alias("found"))
                return when(F.size(bigrams) > F.size(acc["own"]), updated).otherwise(
                    acc
                )

            bigrams = array_union(
                acc["own"], concat(paragraph["link"], paragraph["own"])
            )
            can_extend = _can_reach_threshold(
                max_template_size, F.size(acc["own"]), min_percent
            )
            return when(can_extend, _let(bigrams, score_run)).otherwise(acc)

        leading_bigrams = concat(
            first_paragraph["own"], get(paragraphs, index + 1)["link"]
        )
        overlaps_template = exists(
            templates,
            lambda template: arrays_overlap(template["bigrams"], leading_bigrams),
        )
        initial_state = struct(
            first_paragraph["own"].alias("own"),
            array().cast(_MATCHES_TYPE).alias("found"),
        )
        final_state = aggregate(
            F.slice(paragraphs, index + 2, F.size(paragraphs)),
            initial_state,
            extend_run,
        )
        return when(overlaps_template, final_state["found"]).otherwise(array())

    def match_all_runs(max_template_size: Column) -> Column:
        return flatten(
            transform(
                paragraphs,
                lambda paragraph, i: match_runs_from(paragraph, i, max_template_size),
            )
        )

    return _let(
        array_max(transform(templates, lambda template: F.size(template["bigrams"]))),
        match_all_runs,
    )


def _match_sort_key(match: Column) -> Column:
    sort_fields = ["negated_overlap", "negated_dice", "license"]
    return struct(*(match[name].alias(name) for name in sort_fields))


def _bigrams(passage: Column) -> Column:
    return _let(_words(passage), _hash_word_pairs)


def _words(passage: Column) -> Column:
    return regexp_extract_all(passage, lit(r"[\p{L}\p{N}]+"), 0)


def _hash_word_pairs(words: Column) -> Column:
    n_pairs = greatest(F.size(words) - 1, lit(0))
    left_words = F.slice(words, 1, n_pairs)
    right_words = F.slice(words, 2, n_pairs)
    return array_distinct(
        zip_with(left_words, right_words, lambda a, b: xxhash64(a, b))
    )


def _best_template_match(
    bigrams: Column, templates: Column, vocabulary: Sequence[int], min_percent: int
) -> Column:
    """Return the match with the highest Dice score, or null if none reaches ``min_percent``."""

    def has_compatible_size(template: Column) -> Column:
        sizes = F.size(bigrams), F.size(template["bigrams"])
        return _can_reach_threshold(least(*sizes), greatest(*sizes), min_percent)

    def select_best_match(known_bigrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            twice_overlap = 2 * F.size(
                array_intersect(known_bigrams, template["bigrams"])
            )
            total_size = F.size(bigrams) + F.size(template["bigrams"])
            dice = twice_overlap / total_size
            license_name = template["license"].alias("license")
            negated_overlap = (-twice_overlap).alias("negated_overlap")
            match = struct((-dice).alias("negated_dice"), license_name, negated_overlap)
            return when(100 * twice_overlap >= min_percent * total_size, match)

        best_match = array_min(
            transform(F.filter(templates, has_compatible_size), score_template)
        )
        size = greatest(F.size(bigrams), lit(1))
        return when(
            _can_reach_threshold(F.size(known_bigrams), size, min_percent), best_match
        )

    return _let(
        F.filter(bigrams, lambda bigram: bigram.isin(vocabulary)), select_best_match
    )
