"""Small test corpora. All words, pages and benchmark items are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support.compare import assert_rows
from tests.support.frames import make_df

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "KEY",
    "_key",
    "size",
    "row",
    "id",
    "content",
    "kept",
    "tokens",
    "a.b",
]


def generate_words(seed: object, count: int) -> list[str]:
    """Generate deterministic random words. Different seeds share no word sequences."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghéñ", k=rng.randint(3, 11))) for _ in range(count)
    ]


def generate_sentence(seed: object, count: int) -> str:
    return " ".join(generate_words(seed, count))


def replace_words(
    words: Sequence[str], seed: object, num_replacements: int
) -> list[str]:
    """Return a copy of ``words`` with new words at ``num_replacements`` random positions."""
    indices = random.Random(str(seed)).sample(range(len(words)), num_replacements)
    replacements = dict(zip(indices, generate_words(("edit", seed), num_replacements)))
    return [replacements.get(index, word) for index, word in enumerate(words)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(sets: Sequence[set], threshold_pct: int = 75) -> list[int]:
    """Return the lowest index in each set's connected component by all-pairs Jaccard similarity."""
    component_ids = list(range(len(sets)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            if left and 100 * len(left & right) >= threshold_pct * len(left | right):
                min_id, max_id = sorted((component_ids[j], component_ids[i]))
                component_ids = [
                    min_id if component_id == max_id else component_id
                    for component_id in component_ids
                ]
    return component_ids


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


LONG_TEXT = "\n".join(generate_sentence(("long", line), 60) for line in range(5000))
DUPLICATE_TEXT = generate_sentence("copied", 80)
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\n\r\n", None),
    (4, LONG_TEXT, "books"),
    (5, DUPLICATE_TEXT, None),
    (5, DUPLICATE_TEXT, None),
    (6, DUPLICATE_TEXT, "web"),
    (6, generate_sentence("same id", 70), "web"),
    (None, DUPLICATE_TEXT, "web"),
    (None, generate_sentence("no id", 60), "books"),
    (None, None, None),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, a 2+ MB text, duplicate IDs and rows, and conflicting columns."""
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, create_map(lit("extra"), lit(1))
    )
    return make_df(
        spark, EDGE_CASE_ROWS, "doc_id long, text string, source string"
    ).withColumns(extra_columns)


def assert_agrees_with_sql(df: DataFrame, sql: str, **tables: DataFrame) -> None:
    """Assert that ``df`` matches the DuckDB result of ``sql`` on the columns the query selects."""
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table.toArrow())
    expected = connection.sql(sql)
    assert_rows(df.select(expected.columns), expected.fetchall())
