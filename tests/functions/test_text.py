import pytest
from pyspark.sql.functions import col

from spokewise.functions import text
from tests.support.frames import evaluate, make_df


def test_trim_removes_leading_and_trailing_unicode_whitespace(spark):
    values = ["\t\xa0a  b\N{EM SPACE}\n", " \x85", "x" + " " * 50_000 + "y", None]
    assert evaluate(spark, text.trim_text, values, "string") == [
        "a  b",
        "",
        values[2],
        None,
    ]


def test_case_conversion_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert evaluate(spark, text.upper_case, ["weiß", None], "string") == [
            "WEISS",
            None,
        ]
        assert evaluate(spark, text.lower_case, ["DISC Ä"], "string") == ["disc ä"]
    finally:
        locale_class.setDefault(original_locale)


def test_concat_propagates_nulls_and_formats_whole_numbers_as_integers(spark):
    def build_label(column):
        return text.concat_text("No", column, separator=" ")

    assert evaluate(spark, build_label, [1.0, 3e9, 1.5, None], "double") == [
        "No 1",
        "No 3000000000",
        "No 1.5",
        None,
    ]
    assert evaluate(spark, build_label, ["1.0"], "string") == ["No 1.0"]


def test_template_substitutes_columns_and_expressions(spark):
    def render(column):
        return text.render_template(
            "{{{value}}} is {loud}", loud=text.upper_case(column)
        )

    assert evaluate(spark, render, ["a", None], "string") == ["{a} is A", "{NA} is NA"]


def test_template_rejects_format_specs(spark):
    with pytest.raises(ValueError, match="plain names"):
        text.render_template("{price:.2f}")


def test_replace_first_supports_per_row_patterns(spark):
    cases = [
        ("ab-ab", "ab", "$1-ab"),
        ("x", "ab", "x"),
        ("\U0001f6b2 a\nb a", "b|a", "\U0001f6b2 $1\nb a"),
        ("Steel (B) Steel B", "Steel (B)", "Steel (B) $1"),
        ("abba bb", r"(b)\1", "a$1a bb"),
        ("ax", "x*", "$1ax"),
        ("", "", "$1"),
        ("ab", "a)(b", None),
        ("ab", "(", None),
        ("ab", None, None),
        (None, "a", None),
    ]
    df = make_df(spark, cases, "text string, pattern string, expected string")
    result_df = df.select(text.replace_first(col("text"), col("pattern"), "$1"))
    assert [row[0] for row in result_df.collect()] == [case[2] for case in cases]
