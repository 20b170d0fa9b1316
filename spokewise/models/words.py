"""Product name tokenization for the models."""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, coalesce, lit, regexp_extract_all

from spokewise.functions.text import lower_case


def tokenize_name(name: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens in order, or an empty array for null.

    For example, 'Hi-Mod', 'Hi_Mod' and 'hi mod' all produce the same tokens.
    """
    text = lower_case(coalesce(name, lit("")))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0))
