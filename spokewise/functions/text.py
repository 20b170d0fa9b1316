"""Text expressions. Patterns are Java regular expressions."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    lit,
    lower,
    regexp_replace,
    try_reflect,
    typeof,
    upper,
    when,
)

from spokewise.functions.names import col

MISSING_TEXT = "NA"

# The lookbehind avoids repeatedly scanning long runs of interior whitespace.
_OUTER_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def trim_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE, "")


def lower_case(text: Column) -> Column:
    """Lowercase with full Unicode case mapping, regardless of executor locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def upper_case(text: Column) -> Column:
    """Uppercase with full Unicode case mapping (sharp s to 'SS'), regardless of executor locale."""
    return collate(upper(collate(text, "UNICODE")), "UTF8_BINARY")


def pattern_flag(text: Column, pattern: str) -> Column:
    """Return 1 if the pattern matches anywhere in the text, 0 if not, and null for null input."""
    return text.rlike(pattern).cast("int")


def as_text(value: Column) -> Column:
    """Cast the value to a string, formatting whole floating-point numbers as plain integers."""
    text = value.cast("string")
    double_value = text.try_cast("double")
    long_value = double_value.try_cast("long")
    is_whole_float = typeof(value).isin("double", "float") & (
        long_value == double_value
    )
    return when(is_whole_float, long_value.cast("string")).otherwise(text)


def concat_text(*parts: Column | str, separator: str = "") -> Column:
    """Concatenate columns and string literals with ``separator``. Return null if any is null."""
    exprs = []
    for part in parts:
        exprs += [lit(separator), lit(part) if isinstance(part, str) else as_text(part)]
    return concat(*exprs[1:])


def render_template(template: str, **substitutions: Column) -> Column:
    """Fill each ``{name}`` placeholder in the template per row, rendering nulls as NA.

    Names are looked up in ``substitutions`` first, then resolved as DataFrame columns.
    """
    exprs = []
    for literal, name, format_spec, conversion in string.Formatter().parse(template):
        exprs.append(lit(literal))
        if name is None:
            continue
        if not name or format_spec or conversion:
            raise ValueError(f"slots must be plain names: {template!r}")
        value = substitutions[name] if name in substitutions else col(name)
        exprs.append(coalesce(as_text(value), lit(MISSING_TEXT)))
    return concat(*exprs)


def replace_first(text: Column, pattern: Column, replacement: str = "") -> Column:
    """Replace the first match of a per-row pattern with a literal string.

    Patterns often come from the data, so an invalid one returns null instead of failing the job.
    Validation is slow, so if patterns repeat, apply :func:`first_match_pattern` to the distinct
    values.
    """
    return replace_match(text, first_match_pattern(pattern), replacement)


def first_match_pattern(pattern: Column) -> Column:
    """Wrap the pattern for use with :func:`replace_match`, or return null if it is invalid."""
    # Capture the rest of the text to prevent a second match; the replacement restores it.
    wrapped = concat(lit(r"(?:\A|(?!\G))(?:"), pattern, lit(r")(?<remainder>(?s:.*))"))
    return when(_is_valid_regex(pattern) & _is_valid_regex(wrapped), wrapped)


def replace_match(
    text: Column, validated_pattern: Column, replacement: str = ""
) -> Column:
    """Like :func:`replace_first`, but for a pattern returned by :func:`first_match_pattern`."""
    escaped = replacement.replace("\\", "\\\\").replace("$", "\\$")
    return regexp_replace(text, validated_pattern, lit(escaped + "${remainder}"))


def _is_valid_regex(pattern: Column) -> Column:
    compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)
    return compiled.isNotNull()
