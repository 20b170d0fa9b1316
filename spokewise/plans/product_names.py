"""Clean product names and extract the product family, tier and keyword features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    lit,
    size,
    split,
    substr,
    when,
)

from spokewise.functions.names import col
from spokewise.functions.text import lower_case, trim_text
from spokewise.models.typos import (
    MAX_TYPO_EDITS,
    MIN_CONFIDENCE,
    MIN_LETTERS,
    suggest_fixes,
)
from spokewise.operators import recode
from spokewise.operators.columns import derive_columns, add_keyword_flags
from spokewise.operators.graphs import resolve_chains
from spokewise.operators.spelling import cluster_spellings, word_counts
from spokewise.plans.results import result
from spokewise.sources.tables import InputTables


class BaseRule(NamedTuple):
    """Rule that uses the first ``length`` words of a name as its model base.

    Applies when the lowercased word at position ``word`` (1-based) matches ``pattern``.
    """

    pattern: str
    length: int
    word: int = 1


@dataclass(frozen=True)
class NameRules:
    """Base rules in order of precedence, tier keyword patterns, and name corrections."""

    base_rules: Sequence[BaseRule]
    keywords: Mapping[str, str]
    corrections: Mapping[str, str] = field(default_factory=dict)


# Keywords to flag in the model tier.
KEYWORDS = ("black", "red", "hi_mod", "team", "ultegra", "dura_ace", "disc")

# Legacy rules for multi-word product families and known misspellings. They check the wrong word
# for the wheel size and do not match 'Hi-Mod' or 'Dura Ace', but are kept so that old reports
# can be reproduced.
ORIGINAL_RULES = NameRules(
    base_rules=(
        BaseRule("supersix", 2),
        BaseRule("beast", 4),
        BaseRule("bad", 2),
        BaseRule("fat", 2),
        BaseRule("29", 2),
    ),
    keywords={keyword: keyword for keyword in KEYWORDS},
    corrections={
        "CAAD Disc Ultegra": "CAAD12 Disc Ultegra",
        "Supersix Evo Hi-Mod Utegra": "Supersix Evo Hi-Mod Ultegra",
        "Syapse Carbon Tiagra": "Synapse Carbon Tiagra",
    },
)
# Rules with those bugs fixed. Name corrections are maintained in the model_fixes table.
CORRECTED_RULES = NameRules(
    base_rules=(*ORIGINAL_RULES.base_rules[:-1], BaseRule("29", 2, word=2)),
    keywords={keyword: keyword.replace("_", "[-_ ]") for keyword in KEYWORDS},
)


def with_model_base(bikes: DataFrame, base_rules: Sequence[BaseRule]) -> DataFrame:
    """Add ``model_base``, the name's leading words; null if the name is too short for its rule."""
    words = col("_words")
    base_lengths = [
        when(lower_case(get(words, rule.word - 1)).rlike(rule.pattern), rule.length)
        for rule in base_rules
    ]
    base = array_join(F.slice(words, 1, col("_length")), " ")
    return derive_columns(
        bikes,
        _words=split("model", " "),
        _length=coalesce(*base_lengths, lit(1)),
        model_base=when(size(words) >= col("_length"), base),
    ).drop("_words", "_length")


def extract_name_features(
    bikes: DataFrame, rules: NameRules, *, append: bool = True
) -> DataFrame:
    """Correct ``model``, split it into base and tier, and flag the tier's keywords.

    If ``append`` is false, all other input columns are dropped.
    """
    input_df = bikes if append else bikes.select("model")
    corrected_df = recode.recode_values(input_df, "model", rules.corrections)
    tier = trim_text(substr("model", F.length("model_base") + 1))
    parsed_df = with_model_base(corrected_df, rules.base_rules).withColumn(
        "model_tier", tier
    )
    return add_keyword_flags(parsed_df, lower_case(col("model_tier")), rules.keywords)


def product_name_features(
    spark: SparkSession, data_dir: str, rules: NameRules = ORIGINAL_RULES
) -> DataFrame:
    """Return each corrected product name with its base, tier and keyword flags."""
    return extract_name_features(
        InputTables(spark, data_dir).bikes, rules, append=False
    )


def product_name_features_corrected(
    spark: SparkSession, data_dir: str, rules: NameRules = CORRECTED_RULES
) -> DataFrame:
    """Add name features to the full catalogue using ``model_fixes`` and the corrected rules."""
    tables = InputTables(spark, data_dir)
    fixes = _load_model_fixes(tables).drop("fix_id")
    bikes = recode.recode_from_table(
        tables.bikes, "model", fixes, "old_model", "new_model"
    )
    return result(extract_name_features(bikes, rules))


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's original name, corrected name and the ID of the applied fix."""
    tables = InputTables(spark, data_dir)
    recoded = recode.recode_from_table(
        tables.bikes,
        "model",
        _load_model_fixes(tables),
        "old_model",
        "new_model",
        into="fixed_model",
    )
    return recoded.select("bike_id", "model", "fixed_model", "fix_id")


def resolve_fix_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name in ``model_fixes`` transitively to its final name, flagging cycles."""
    chains = resolve_chains(
        _load_model_fixes(InputTables(spark, data_dir)), "old_model", "new_model"
    )
    return chains.withColumnRenamed("new_model", "final_model")


def model_spelling_groups(
    spark: SparkSession, data_dir: str, min_letters: int = 6
) -> DataFrame:
    """Cluster the words in product names by spelling similarity to find typos."""
    return cluster_spellings(
        word_counts(InputTables(spark, data_dir).bikes, "model", min_letters)
    )


def suggest_model_fixes(
    spark: SparkSession,
    data_dir: str,
    min_confidence: float = MIN_CONFIDENCE,
    min_letters: int = MIN_LETTERS,
    max_edits: int = MAX_TYPO_EDITS,
) -> DataFrame:
    """Suggest corrections for misspelt names not yet covered by ``model_fixes``.

    Words with at least ``min_letters`` letters are corrected if the confidence exceeds
    ``min_confidence``. An existing rule is used as a training example if it changes a single word
    by an edit distance of at most ``max_edits``.
    """
    tables = InputTables(spark, data_dir)
    return suggest_fixes(
        tables.bikes, _load_model_fixes(tables), min_confidence, min_letters, max_edits
    )


def _load_model_fixes(tables: InputTables) -> DataFrame:
    return recode.deduplicate_rules(
        tables.read("model_fixes"), "old_model", "new_model", ["fix_id"]
    )
