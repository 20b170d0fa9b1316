"""Suggest corrections for misspelt product names, learned from existing correction rules.

A word is a typo candidate if a more frequent word is one edit away. That also holds for many real
product families, so the rules serve as labelled data: the words they correct are known typos, and
the words in the corrected names are known to be valid. Candidates are bucketed by word frequency
and by how much more frequent the alternative spelling is. The typo rate among a bucket's labelled
candidates is used as the confidence for its unlabelled ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    left,
    levenshtein,
    lit,
    log2,
    map_from_entries,
    mode,
    size,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from spokewise.functions.names import col
from spokewise.functions.text import upper_case
from spokewise.operators.joins import join_group_summary, left_join, anti_join
from spokewise.operators.spelling import (
    normalize_word,
    find_more_frequent_spellings,
    word_counts,
)
from spokewise.storage.scratch import materialize

MIN_LETTERS = 3
MIN_CONFIDENCE = 0.5
# A rule that changes a word by more than this edit distance is a rename, not a typo fix.
MAX_TYPO_EDITS = 2


def suggest_fixes(
    bikes: DataFrame,
    fixes: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    min_letters: int = MIN_LETTERS,
    max_edits: int = MAX_TYPO_EDITS,
) -> DataFrame:
    """Return one row per ``model`` that is likely misspelt and has no rule in ``fixes``.

    Each row has the number of ``bike_rows`` with that name, the ``suggested_model``, the number of
    ``words_changed``, and the minimum ``confidence`` across those changes.
    """
    corrections = _find_word_corrections(bikes, fixes, min_letters, max_edits)
    corrections = corrections.filter(col("confidence") > min_confidence)
    model_counts = bikes.groupBy("model").agg(count("*").alias("bike_rows"))
    unmatched = anti_join(model_counts, fixes, {"model": "old_model"})
    tokens = unmatched.withColumn("token", explode(array_distinct(split("model", " "))))
    words = tokens.withColumn("word", normalize_word(col("token"), min_letters)).dropna(
        subset="word"
    )

    replacement = struct("token", _match_case(col("token"), col("correction")))
    misspelt = (
        left_join(words, materialize(corrections), ["word"], hot_keys_in=words)
        .dropna(subset="correction")
        .groupBy("model", "bike_rows")
        .agg(
            map_from_entries(collect_list(replacement)).alias("changes"),
            F.min("confidence").alias("confidence"),
        )
    )
    corrected_tokens = transform(
        split("model", " "),
        lambda token: coalesce(try_element_at("changes", token), token),
    )
    return misspelt.select(
        "model",
        "bike_rows",
        array_join(corrected_tokens, " ").alias("suggested_model"),
        size("changes").cast("long").alias("words_changed"),
        "confidence",
    )


def _find_word_corrections(
    bikes: DataFrame, fixes: DataFrame, min_letters: int, max_edits: int
) -> DataFrame:
    """Return (word, correction, confidence) for each typo candidate not known to be valid."""
    known_typos = materialize(_extract_known_typos(fixes, min_letters, max_edits))
    typo_lookup = known_typos.groupBy("word").agg(
        mode("correction", True).alias("listed_correction")
    )
    valid_words = word_counts(known_typos, "new_model", min_letters).toDF(
        "word", "approvals"
    )
    candidates = find_more_frequent_spellings(word_counts(bikes, "model", min_letters))

    bucket_keys = {
        "rarity": floor(log2("uses")),
        "lead": floor(log2(col("commoner_uses") / col("uses"))),
    }
    labelled = left_join(
        left_join(candidates, typo_lookup, ["word"]), valid_words, ["word"]
    ).withColumns(bucket_keys)
    labelled = materialize(labelled)
    is_typo = col("listed_correction").isNotNull()
    is_valid = col("approvals").isNotNull()
    # Laplace smoothing: a bucket with no labelled words gets a rate of 0.5.
    typo_rate = (count_if(is_typo & ~is_valid) + 1) / (count_if(is_typo | is_valid) + 2)
    bucket_rates = labelled.groupBy(*bucket_keys).agg(typo_rate.alias("typo_share"))
    return (
        join_group_summary(labelled, materialize(bucket_rates), list(bucket_keys))
        .filter(~is_valid)
        .select(
            "word",
            coalesce("listed_correction", "commoner_word").alias("correction"),
            when(is_typo, 1.0).otherwise(col("typo_share")).alias("confidence"),
        )
    )


def _extract_known_typos(
    fixes: DataFrame, min_letters: int, max_edits: int
) -> DataFrame:
    """Return (word, correction, new_model) for each rule that fixes a typo in exactly one word."""
    token_pairs = arrays_zip(
        split("old_model", " ").alias("old"), split("new_model", " ").alias("new")
    )
    changes = F.filter(token_pairs, lambda pair: ~pair["old"].eqNullSafe(pair["new"]))
    changed_pair = get("changes", 0)
    return (
        fixes.withColumn("changes", changes)
        .filter(size("changes") == 1)
        .select(
            normalize_word(changed_pair["old"], min_letters).alias("word"),
            normalize_word(changed_pair["new"], min_letters).alias("correction"),
            "new_model",
        )
        .filter(levenshtein("word", "correction", max_edits) > 0)
    )


def _match_case(token: Column, word: Column) -> Column:
    """Uppercase or capitalize the lowercase ``word`` as needed to match the case of ``token``."""
    capitalized = concat(upper_case(left(word, lit(1))), substr(word, lit(2)))
    return (
        when(token.rlike(r"\A[A-Z]+\z"), upper_case(word))
        .when(token.rlike(r"\A[A-Z]"), capitalized)
        .otherwise(word)
    )
