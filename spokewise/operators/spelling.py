"""Find words at Levenshtein distance 1 without pairwise comparison.

Each word is indexed by every pattern formed by replacing one letter with a wildcard or inserting
one. Two words are one edit apart if and only if they share a pattern. A pattern matches at most one
word per letter of the alphabet plus one, regardless of vocabulary size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    min_by,
    sequence,
    sha2,
    shiftright,
    split,
    substr,
    when,
)

from spokewise.functions.names import col, cols
from spokewise.functions.text import lower_case
from spokewise.operators.graphs import connected_components
from spokewise.operators.joins import join_group_summary, left_join
from spokewise.operators.ordering import Descending
from spokewise.operators.windows import add_row_number

# Words never contain a space, so it is safe to use as the wildcard.
_WILDCARD = " "
_DIGEST_LENGTH = 64


def normalize_word(token: Column, min_length: int) -> Column:
    """Lowercase a token made up of ``min_length`` or more ASCII letters; otherwise return null."""
    return when(token.rlike(rf"\A[A-Za-z]{{{min_length},}}\z"), lower_case(token))


def word_counts(df: DataFrame, column: str, min_length: int) -> DataFrame:
    """Split a text column on spaces and count each normalized word, returning (word, uses)."""
    tokens = df.select(explode(split(col(column), " ")).alias("token"))
    words = tokens.select(normalize_word(col("token"), min_length).alias("word"))
    return (
        words.filter("word is not null").groupBy("word").agg(count("*").alias("uses"))
    )


def cluster_spellings(words: DataFrame) -> DataFrame:
    """Cluster distinct (word, uses) rows that are transitively connected by single edits.

    Adds ``group_size`` and ``canonical_word``, the cluster's most frequent word. Ties are broken
    alphabetically.
    """
    ranked = _rank_by_frequency(words)
    components = connected_components(
        _link_to_most_frequent(ranked), "word_id", "commoner_id"
    )
    members = left_join(ranked, components, {"word_id": "node"})
    members = members.withColumn("root", coalesce("root", "word_id"))
    clusters = members.groupBy("root").agg(
        min_by("word", "word_id").alias("canonical_word"),
        count("*").alias("group_size"),
    )
    return join_group_summary(members, clusters, ["root"], skewed=True).drop(
        "word_id", "root"
    )


def find_more_frequent_spellings(words: DataFrame) -> DataFrame:
    """Return the distinct (word, uses) rows that have a more frequent word one edit away.

    Adds the most frequent such word as ``commoner_word`` and its count as ``commoner_uses``.
    """
    ranked = _rank_by_frequency(words)
    matches = (
        _link_to_most_frequent(ranked)
        .groupBy("word_id")
        .agg(F.min("commoner_id").alias("best_id"))
    )
    lookup = ranked.select("word_id", "word", "uses").toDF(
        "id", "commoner_word", "commoner_uses"
    )
    joined = left_join(
        left_join(matches, ranked, ["word_id"]), lookup, {"best_id": "id"}
    )
    less_frequent = joined.filter("commoner_uses > uses")
    return less_frequent.select(*cols(words.columns), "commoner_word", "commoner_uses")


def _rank_by_frequency(words: DataFrame) -> DataFrame:
    return add_row_number(words, [Descending("uses"), "word"], into="word_id")


def _link_to_most_frequent(ranked: DataFrame) -> DataFrame:
    """Link each word to the most frequent word matching each of its wildcard patterns."""
    word = col("word")
    # Even slots insert the wildcard before or after a letter; odd slots replace a letter.
    slots = ranked.withColumn("slot", explode(sequence(lit(0), 2 * length(word))))
    prefix = left(word, shiftright("slot", 1))
    suffix = substr(word, shiftright(col("slot") + 1, 1) + 1)
    patterns = slots.select(
        "word_id", _hash_if_long(concat(prefix, lit(_WILDCARD), suffix)).alias("key")
    )
    most_frequent_id = (
        F.min("word_id").over(Window.partitionBy("key")).alias("commoner_id")
    )
    return patterns.select("word_id", most_frequent_id).filter("commoner_id < word_id")


def _hash_if_long(pattern: Column) -> Column:
    """Hash patterns longer than a digest, to keep shuffle size linear in word length."""
    return when(length(pattern) > _DIGEST_LENGTH, sha2(pattern, 256)).otherwise(pattern)
