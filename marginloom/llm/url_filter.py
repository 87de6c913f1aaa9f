"""URL filtering with rules indexed by their rarest literal token.

A token is a run of ASCII letters and digits. Each rule is indexed by whichever of its complete tokens appears in the
fewest URLs. An equi-join on tokens finds each URL's candidate rules, and only those regexes are evaluated, so cost
scales with the number of matches rather than the number of rules. Only built-in Spark functions are used.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    translate,
    when,
)

from marginloom.operators.skew import lookup_join, salted_join
from marginloom.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Sentinel token emitted for every URL. It is the join key for rules that have no complete token.
_MATCH_ALL_TOKEN = ""


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _tokenize(text: Column) -> Column:
    """Return the distinct lowercase tokens in ``text``, plus ``_MATCH_ALL_TOKEN``."""
    return array_distinct(
        split(lower(regexp_replace(concat(lit(" "), text), "[^A-Za-z0-9]+", " ")), " ")
    )


def _compile_rules(
    rules: DataFrame,
    rule_type: str,
    text: Column,
    regex: Column,
    complete_tokens: Column,
) -> DataFrame:
    action = col("action")
    validated_action = when(action.isin(ALLOW, BLOCK), action).otherwise(
        raise_error(lit("an action is allow or block"))
    )
    # Matching rules are resolved by taking the max of this struct, so field order defines precedence.
    fields = {
        "is_site": lit(rule_type == "site"),
        "length": length(text),
        "action": validated_action,
        "text": text,
    }
    rule = struct(*(value.alias(name) for name, value in fields.items()))
    non_null_rules = rules.filter(text.isNotNull() & action.isNotNull())
    return non_null_rules.select(
        rule.alias("rule"),
        regex.alias("regex"),
        _tokenize(complete_tokens).alias("tokens"),
    )


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from ``host``, ``path`` and ``action``, skipping rows where any of them is null.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The rule's path must be
    empty or start with a slash.
    """
    host = _lower_ascii(col("host"))
    path = col("path")
    regex = concat(
        lit(r"\A(?:[^/?]*\.)?"),
        _escape_regex(host),
        lit(r"(?![^/?])"),
        _escape_regex(path),
    )
    indexable_path = regexp_replace(path, r"[A-Za-z0-9]+\z", "")
    return _compile_rules(
        rules, "site", concat(host, path), regex, concat(host, indexable_path)
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile pattern rules from ``pattern`` and ``action``, skipping rows where either is null.

    Patterns match case-insensitively anywhere in the host, path and query. ``*`` matches any text. ``^`` matches the
    start, the end, or one character that is not an ASCII letter or digit.
    """
    pattern = col("pattern")
    wildcard_regex = replace(_escape_regex(pattern), lit(r"\*"), lit(".*"))
    regex = concat(
        lit("(?is)"),
        replace(wildcard_regex, lit(r"\^"), lit(r"(?:[^A-Za-z0-9]|\A|\z)")),
    )
    partial_token_regex = r"(?<![^*])[A-Za-z0-9]++|[A-Za-z0-9]++(?![^*])"
    return _compile_rules(
        rules,
        "pattern",
        pattern,
        regex,
        regexp_replace(pattern, partial_token_regex, ""),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each compiled rule by its least frequent ``token`` in ``url_tokens``."""
    rule_tokens = rules.select("rule", "regex", explode("tokens").alias("token"))
    rule_token_counts = salted_join(
        rule_tokens, url_tokens.groupBy("token").count(), ["token"], ["regex"], "left"
    )
    sort_key = struct(
        col("token") == _MATCH_ALL_TOKEN, coalesce("count", lit(0)), "token"
    )
    return rule_token_counts.groupBy("rule", "regex").agg(
        F.min(sort_key)["token"].alias("token")
    )


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Assign an allow or block verdict to each page's ``url``.

    ``rules`` can be any union of outputs from ``compile_site_rules`` and ``compile_pattern_rules``.

    Returns ``page_id``, ``url``, ``host`` (after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased),
    ``path``, the matched site ``rule`` or ``pattern``, and the ``verdict`` (``default`` if nothing matches).
    Site rules take precedence over patterns, then longer rules over shorter ones, then block over allow.

    A URL that is null or lacks ``://`` has an empty host and path. Every row gets a verdict, including duplicates and
    rows with null IDs. Other columns are dropped, so page contents are never shuffled. URLs are never truncated.
    Empty ``pages`` produces no rows. If ``rules`` is empty, every verdict is ``default``.
    """

    def extract_url_part(group_index: int) -> Column:
        return regexp_extract(
            coalesce("url", lit("")), r"://([^/?#]*)([^?#]*)([^#]*)", group_index
        )

    # The materialized row ID keeps duplicate rows distinct and distributes them when the token join is salted.
    urls = materialize(
        pages.select("page_id", "url", monotonically_increasing_id().alias("serial"))
    )
    urls = urls.withColumns(
        {"host": _lower_ascii(extract_url_part(1)), "path": extract_url_part(2)}
    )
    urls = urls.withColumn("address", concat("host", "path", extract_url_part(3)))
    url_tokens = urls.withColumn("token", explode(_tokenize(col("address"))))
    candidates = lookup_join(
        url_tokens, index_rules(rules, url_tokens), ["token"], ["serial"], "left"
    )
    matched_rule = when(regexp_like("address", col("regex")), col("rule"))
    best_match = col("best")
    return (
        candidates.filter(col("rule").isNotNull() | (col("token") == _MATCH_ALL_TOKEN))
        .groupBy("serial", "page_id", "url", "host", "path")
        .agg(F.max(matched_rule).alias("best"))
        .withColumns(
            {
                "rule": when(best_match.is_site, best_match.text),
                "verdict": coalesce(best_match.action, lit(default)),
                "pattern": when(~best_match.is_site, best_match.text),
            }
        )
        .drop("serial", "best")
    )
