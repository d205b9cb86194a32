"""Strict number parsing and exact division, without floating-point arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from shopstrata.functions.text import is_full_match

MONEY_TYPE = "decimal(16,2)"
CONTROL_TOTAL_TYPE = "decimal(28,2)"


def integer_from_text(text: Column, most_digits: int = 18) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint; return null for other input."""
    return F.when(
        is_full_match(text, f"-?[0-9]{{1,{most_digits}}}"), text.try_cast("bigint")
    )


def money_from_text(text: Column) -> Column:
    """Parse a plain decimal that fits `MONEY_TYPE` without rounding; return null otherwise."""
    return F.when(
        is_full_match(text, r"-?[0-9]{1,14}(\.[0-9]{1,2})?"), text.try_cast(MONEY_TYPE)
    )


def sum_or_zero(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def sum_numeric_columns(schema: StructType) -> Column:
    """Sum a row's numeric columns for use in a control total, treating nulls as 0."""
    numeric_cols = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    terms = [f"coalesce(CAST(`{name}` AS decimal(22,2)), 0)" for name in numeric_cols]
    return F.expr(" + ".join(terms) or "0").cast(CONTROL_TOTAL_TYPE)


def truncated_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a bigint truncated toward zero, or null if the denominator is 0."""
    return F.when(denominator != 0, F.call_function("div", numerator, denominator))


def rounded_ratio(numerator: Column, denominator: Column, per: int = 1) -> Column:
    """Return the quotient multiplied by `per`, or null if the denominator is 0.

    The result is rounded to two decimal places, with halves rounded away from zero.
    """
    thousandths = truncated_ratio(
        numerator.cast("decimal(28,2)") * (1000 * per), denominator
    )
    return (thousandths.cast("decimal(20,0)") / 1000).cast(MONEY_TYPE)
