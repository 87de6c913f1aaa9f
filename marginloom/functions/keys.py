"""Normalized join keys for articles, customers, suppliers and products, which each source formats differently."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    lpad,
    nullif,
    regexp_replace,
    substring,
    upper,
    when,
)

from marginloom.functions.numbers import null_to_zero, parse_number
from marginloom.functions.text import (
    OPTIONAL_WHITESPACE,
    extract_first_match,
    is_blank,
    strip,
)

ARTICLE_KEY_WIDTH = 6


def drop_float_suffix(code: Column) -> Column:
    """Remove the ``.0`` suffix added when a spreadsheet treats a code as a number. ``10.05`` is unchanged."""
    return when(code.endswith(".0"), substring(code, 1, length(code) - 2)).otherwise(
        code
    )


def article_key(code: Column) -> Column:
    """Normalize ``371``, ``371.0`` and ``000371`` to one key. Longer codes are not truncated; blanks become null."""

    def zero_pad(value: Column) -> Column:
        return lpad(value, greatest(length(value), lit(ARTICLE_KEY_WIDTH)), "0")

    is_all_digits = code.rlike(r"\A[0-9]++\z")
    return when(is_all_digits, zero_pad(code)).when(
        ~is_blank(code), zero_pad(drop_float_suffix(strip(code)))
    )


def is_total_code(code: Column) -> Column:
    """Return whether the code's article key is ``000000``, which marks a sheet's total row. Never returns null."""
    return code.isNotNull() & code.rlike(
        rf"\A{OPTIONAL_WHITESPACE}(?:0{{1,{ARTICLE_KEY_WIDTH}}}(?:\.0)?|\.0){OPTIONAL_WHITESPACE}\z"
    )


def numeric_article(cell: Column) -> Column:
    """Convert an article cell to an integer string. Unparseable cells become ``0``, the same as the total row."""
    return null_to_zero(parse_number(cell).cast("long")).cast("string")


def customer_id_from_code(code: Column) -> Column:
    """Parse a code of 1 to 18 digits as a customer id. Return null for labels such as ``S/C``."""
    return extract_first_match(
        code, rf"\A{OPTIONAL_WHITESPACE}([0-9]{{1,18}}){OPTIONAL_WHITESPACE}\z"
    ).cast("long")


def customer_name_key(name: Column) -> Column:
    """Uppercase a name and remove non-alphanumeric characters. Return null if the result is empty."""
    return nullif(regexp_replace(upper(name), r"[^\p{L}\p{Nd}]+", ""), lit(""))


def supplier_code(contact: Column) -> Column:
    """Extract the numeric code from a contact formatted as ``(code) NAME``. Return null if there is no match."""
    return extract_first_match(contact, r"\A\(([0-9]+)\)")


def product_key(description: Column) -> Column:
    """Trim and uppercase a product description. Return null if it is blank."""
    return when(~is_blank(description), upper(strip(description)))
