"""Operators to select, reorder, rename and split columns. Each is a single projection."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, split
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from spokewise.functions.names import col, cols
from spokewise.functions.text import pattern_flag

TYPE_CLASSES = {
    "numeric": (NumericType,),
    "text": (StringType, CharType, VarcharType),
    "date": (DateType, TimestampType, TimestampNTZType),
    "boolean": (BooleanType,),
}


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")


def require_unique_names(names: Sequence[str]) -> None:
    """Raise ``ValueError`` on duplicate column names, ignoring case as Spark does."""
    name_counts = Counter(name.lower() for name in names)
    duplicates = sorted({name for name in names if name_counts[name.lower()] > 1})
    if duplicates:
        raise ValueError(f"column names collide: {', '.join(duplicates)}")


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns in the given order. Names may contain dots."""
    require_columns(df, names)
    return df.select(cols(names))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop the named columns. Unlike ``DataFrame.drop``, raise if a column does not exist."""
    require_columns(df, names)
    return df.drop(*names)


def drop_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drop columns whose name contains a match for the regex ``pattern``, ignoring case."""
    return df.drop(
        *[name for name in df.columns if re.search(pattern, name, re.IGNORECASE)]
    )


def containing(substring: str) -> re.Pattern:
    """Build a case-insensitive substring selector for :func:`reorder_columns`."""
    return re.compile(re.escape(substring), re.IGNORECASE)


def reorder_columns(df: DataFrame, *selectors: str | re.Pattern) -> DataFrame:
    """Move columns to the front by name or pattern, in the order they are first matched."""
    require_columns(
        df, [selector for selector in selectors if isinstance(selector, str)]
    )
    selected = []
    for selector in selectors:
        selected += (
            [selector]
            if isinstance(selector, str)
            else filter(selector.search, df.columns)
        )
    return df.select(cols(dict.fromkeys(selected + df.columns)))


def select_by_type(df: DataFrame, type_class: str) -> DataFrame:
    """Select columns by type class: 'numeric', 'text', 'date' or 'boolean'."""
    if type_class not in TYPE_CLASSES:
        raise ValueError(
            f"type class must be one of {', '.join(TYPE_CLASSES)}: {type_class!r}"
        )
    dtypes = TYPE_CLASSES[type_class]
    return df.select(
        cols(field.name for field in df.schema if isinstance(field.dataType, dtypes))
    )


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, preserving their order and rejecting name collisions."""
    require_columns(df, new_names)
    names = [new_names.get(name, name) for name in df.columns]
    require_unique_names(names)
    return df.toDF(*names)


def normalize_names(
    df: DataFrame, pattern: str = r"\.", replacement: str = "_"
) -> DataFrame:
    """Apply a regex replacement to every column name. By default, dots become underscores."""
    return rename_columns(
        df, {name: re.sub(pattern, replacement, name) for name in df.columns}
    )


def derive_columns(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add or overwrite columns sequentially, so later expressions can reference earlier ones."""
    for name, expression in expressions.items():
        if name not in df.columns:
            require_unique_names([*df.columns, name])
        df = df.withColumn(name, expression)
    return df


def separate_column(
    df: DataFrame,
    column: str,
    into: Sequence[str],
    separator: str,
    *,
    keep_source: bool = False,
) -> DataFrame:
    """Split a string column on a regex, inserting the ``into`` columns at its position.

    Tokens are not trimmed and may be empty. Missing tokens are null and extra tokens are dropped.
    """
    require_columns(df, [column])
    position = df.columns.index(column)
    before = df.columns[: position + keep_source]
    after = df.columns[position + 1 :]
    require_unique_names([*before, *into, *after])
    tokens = split(col(column), separator, len(into) + 1)
    split_cols = [get(tokens, index).alias(name) for index, name in enumerate(into)]
    return df.select(*cols(before), *split_cols, *cols(after))


def add_keyword_flags(
    df: DataFrame, text: Column, patterns: Mapping[str, str]
) -> DataFrame:
    """Add a 0/1 column for each named pattern, indicating whether it occurs in ``text``."""
    return df.withColumns(
        {name: pattern_flag(text, pattern) for name, pattern in patterns.items()}
    )
