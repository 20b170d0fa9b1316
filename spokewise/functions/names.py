"""Helpers for referencing columns whose names contain dots, spaces or backticks."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """Return the column with this exact name, quoted so dots are not parsed as struct access."""
    return F.col("`" + name.replace("`", "``") + "`")


def cols(names: Iterable[str]) -> list[Column]:
    """Return the columns with these exact names."""
    return [col(name) for name in names]
