"""Column functions for trimming, matching and classifying strings."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring_index,
    translate,
    when,
)

# Characters with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches zero or more whitespace characters, so patterns can skip padding without creating a trimmed copy.
OPTIONAL_WHITESPACE = r"\p{IsWhite_Space}*+"


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if at least one condition holds."""
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Return true if every condition holds."""
    return reduce(and_, conditions, lit(True))


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only strings. The result is never null."""
    return text.isNull() | text.rlike(rf"\A{OPTIONAL_WHITESPACE}\z")


def extract_first_match(text: Column, pattern: str) -> Column:
    """Extract the first capture group of the first match, or null if there is no match or the group is empty."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def starts_with_any(text: Column, prefixes: Sequence[str]) -> Column:
    """Build a case-sensitive prefix predicate that can be pushed down to Parquet scans."""
    return any_of(text.startswith(prefix) for prefix in prefixes)


def normalize_header(name: Column) -> Column:
    """Trim and lowercase a header and replace spaces with underscores: `` Cond. Pago`` becomes ``cond._pago``."""
    return translate(lower(strip(name)), " ", "_")


def is_unnamed(name: Column) -> Column:
    """Return true for the placeholder header that exports assign to unnamed columns."""
    return name.startswith("Unnamed")


def base_name(path: Column) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(path, "/", -1)


def basename_matches(path: Column, pattern: str) -> Column:
    """Return true if the entire base name matches a case-sensitive pattern, with ``*`` as the only wildcard."""
    literal_parts = (re.escape(part) for part in pattern.split("*"))
    return base_name(path).rlike(rf"(?s)\A{'.*'.join(literal_parts)}\z")


def classify_by_keywords(
    text: Column, rules: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first label in ``rules`` with a keyword found in the text (case-sensitive), or ``default``."""
    matches = (
        when(any_of(map(text.contains, keywords)), label)
        for label, keywords in rules.items()
    )
    return coalesce(*matches, lit(default))
