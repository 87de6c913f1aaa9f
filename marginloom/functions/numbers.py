"""Parsing, formatting and arithmetic for amounts.

Amounts are summed as exact decimals, so totals do not depend on how rows are partitioned.
Only ratios are doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, replace, translate, when

from marginloom.functions.text import OPTIONAL_WHITESPACE, extract_first_match

AMOUNT_TYPE = "decimal(18,4)"
TOTAL = "decimal(38,4)"
ROUNDED_TOTAL_TYPE = "decimal(38,2)"

_PLAIN_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_ANY_NUMBER = rf"\A{OPTIONAL_WHITESPACE}({_PLAIN_NUMBER}(?:[eE][+-]?[0-9]++)?){OPTIONAL_WHITESPACE}\z"
_GROUPED_NUMBER = rf"\A{OPTIONAL_WHITESPACE}(-?[0-9]{{1,3}}(?:\.[0-9]{{3}})++,[0-9]++){OPTIONAL_WHITESPACE}\z"


def parse_number(text: Column) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent. Return null for anything else.

    A plain cast would also accept non-ASCII digits, and would spend minutes rescaling ``1e-99999999``.
    """
    number = extract_first_match(text, _ANY_NUMBER)
    return (
        when(text.rlike(rf"\A{_PLAIN_NUMBER}\z"), text)
        .when(F.abs(number.try_cast("double")) < 1e-5, "0")
        .otherwise(number)
        .try_cast(AMOUNT_TYPE)
    )


def parse_decimal_comma(text: Column) -> Column:
    """Parse a number with a decimal comma or point. ``1.234,56`` is treated as ambiguous and returns null."""
    return parse_number(replace(text, lit(","), lit(".")))


def parse_grouped_number(text: Column) -> Column:
    """Parse only numbers with dots as thousands separators and a decimal comma, such as ``1.234,56``."""
    return translate(extract_first_match(text, _GROUPED_NUMBER), ",.", ".").try_cast(
        AMOUNT_TYPE
    )


def parse_ledger_number(text: Column, allow_thousands: bool) -> Column:
    """Parse a ledger number, coercing unparseable values to 0. ``1.234,56`` parses only with ``allow_thousands``."""
    value = parse_decimal_comma(text)
    return null_to_zero(
        coalesce(value, parse_grouped_number(text)) if allow_thousands else value
    )


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Aggregate function: return the exact sum of a decimal column, or 0 if it has no non-null values."""
    return null_to_zero(F.sum(value)).cast(TOTAL)


def round_to_cents(value: Column) -> Column:
    """Round to two decimal places using banker's rounding (half to even), to match the accounting records."""
    return bround(value, 2).cast(ROUNDED_TOTAL_TYPE)


def format_decimal_comma(value: Column) -> Column:
    """Format a number with a decimal comma and exactly two decimal places: ``1234,56``."""
    return replace(round_to_cents(value).cast("string"), lit("."), lit(","))


def positive_or_null(value: Column) -> Column:
    """Return the value as a double if it is positive, else null. A share of a zero or negative area is undefined."""
    return when(value > 0, value.cast("double"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return numerator.cast("double") / positive_or_null(denominator)


def deviation_pct(actual: Column, expected: Column) -> Column:
    """Return the percent deviation of ``actual`` from ``expected``: null if either is null, 0 if ``expected`` is 0."""
    deviation = when(expected == 0, 0.0).otherwise(100 * (actual - expected) / expected)
    return when(actual.isNotNull(), deviation)
