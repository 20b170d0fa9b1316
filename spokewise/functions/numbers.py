"""Safe arithmetic expressions that return null instead of an error, infinity or NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log, try_divide, try_mod, when


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null on division by zero.

    Operands are cast first, because dividing high-precision decimals keeps only six decimal places.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def logarithm(value: Column) -> Column:
    """Return the natural logarithm, or null unless the value is positive and finite."""
    return finite(log(value))


def power(value: Column, exponent: float) -> Column:
    """Return the value raised to ``exponent``, or null if that is not a finite real number."""
    return finite(F.pow(value, exponent))


def ceil_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two non-negative numbers and round up. Exact for integers and decimals."""
    remainder = try_mod(numerator, denominator)
    quotient = F.round(try_divide(numerator - remainder, denominator)).cast("long")
    return quotient + (remainder > 0).cast("long")
