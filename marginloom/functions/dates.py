"""Date and period functions. A period is a month, stored as the date of its first day.

Every parser here accepts only the years 0001 to 9999. A table with one row per period therefore has at most
119,988 rows regardless of data volume, which makes it safe to broadcast or collect.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    date_format,
    find_in_set,
    lit,
    lower,
    lpad,
    make_date,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    trunc,
    when,
)

from marginloom.functions.numbers import parse_number
from marginloom.functions.text import (
    OPTIONAL_WHITESPACE,
    base_name,
    extract_first_match,
)

# The first three letters of the Spanish month names, January to December.
SPANISH_MONTHS = (
    "ene",
    "feb",
    "mar",
    "abr",
    "may",
    "jun",
    "jul",
    "ago",
    "sep",
    "oct",
    "nov",
    "dic",
)

DEFAULT_YEAR = 2025
SPREADSHEET_EPOCH = date(1899, 12, 30)
LAST_DAY_SERIAL = 99_999

_YEAR = r"(?!0000)\d{4}"
_END = rf"{OPTIONAL_WHITESPACE}\z"

# Each pattern uses alternation to locate and capture its token, so parsing a label takes only two regex matches.
_MONTH_TOKEN = (
    rf"(?is)\A{OPTIONAL_WHITESPACE}(?:"
    rf"(?=[a-z](?!.*-0000{_END}))"  # a month name, unless the year is 0000
    rf"|{_YEAR}-(?=\d\d{_END})"  # YYYY-MM
    rf"|(?=\d\d-{_YEAR}{_END})"  # MM-YYYY
    r")(\d\d|[a-z]{3})"
)
_YEAR_TOKEN = (
    rf"(?s)\A{OPTIONAL_WHITESPACE}(?:"
    r"(?=\d{4})"  # a leading YYYY
    rf"|.*-(?=\d\d(?:\d\d)?{_END})"  # a trailing -YY or -YYYY
    r")(\d++)"
)
_MONTH_TOKENS = ",".join([*SPANISH_MONTHS, *(f"{month:02d}" for month in range(1, 13))])


def parse_date(text: Column) -> Column:
    """Parse a leading ``YYYY-MM-DD`` date, ignoring leading whitespace. Return null if it is missing or invalid."""
    return extract_first_match(
        text, rf"\A{OPTIONAL_WHITESPACE}({_YEAR}-\d\d-\d\d)"
    ).try_cast("date")


def parse_sheet_date(text: Column) -> Column:
    """Parse a spreadsheet date cell that holds either a serial date or an ISO date string."""
    serial = parse_number(text)
    from_serial = date_add(lit(SPREADSHEET_EPOCH), serial.cast("int"))
    return when(serial.between(1, LAST_DAY_SERIAL), from_serial).otherwise(
        parse_date(text)
    )


def to_period(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def format_period(date_col: Column | str) -> Column:
    """Format a date as ``YYYY-MM``, the format used in hand-off files."""
    return date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months, including across years."""
    return F.year(date_col) * 12 + F.month(date_col)


def parse_month_label(label: Column, default_year: int = DEFAULT_YEAR) -> Column:
    """Parse a label like ``2025-01``, ``01-2025``, ``ene-25``, ``enero-2025`` or ``enero`` to a period, or null.

    Case and surrounding whitespace are ignored. A Spanish month without a year uses ``default_year``.
    """
    # Fast path: nearly all labels use one of three fixed-width formats, which parse by position in a third of the time.
    month_abbr = substring(label, 1, 3)
    year_month = concat_ws("-", substring(label, 4, 4), substring(label, 1, 2))
    from_abbr = make_date(
        substring(label, 5, 2).cast("int") + 2000,
        _month_token_position(month_abbr),
        lit(1),
    )
    return (
        when(label.rlike(rf"^(?:{'|'.join(SPANISH_MONTHS)})-\d\d\z"), from_abbr)
        .when(label.rlike(r"^2\d{3}-\d\d\z"), label.try_cast("date"))
        .when(label.rlike(r"^\d\d-2\d{3}\z"), year_month.try_cast("date"))
        .otherwise(_parse_any_label(label, default_year))
    )


def _month_token_position(token: Column) -> Column:
    return find_in_set(token, lit(_MONTH_TOKENS))


def _parse_any_label(label: Column, default_year: int) -> Column:
    position = _month_token_position(lower(regexp_extract(label, _MONTH_TOKEN, 1)))
    month = (nullif(position, lit(0)) - 1) % 12 + 1
    year_digits = regexp_extract(label, _YEAR_TOKEN, 1)
    year = lpad(
        year_digits, 4, when(year_digits == "", f"{default_year:04d}").otherwise("20")
    )
    return make_date(year.cast("int"), month, lit(1))


def period_from_file_name(path: Column) -> Column:
    """Parse the period from the first ``MM-YYYY`` in a file's base name. Dates in directory names are ignored."""
    label = regexp_extract(base_name(path), r"\d\d-\d{4}", 0)
    return regexp_replace(label, rf"(\d\d)-({_YEAR})", "$2-$1").try_cast("date")
