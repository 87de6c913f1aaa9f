"""Build the article master, its latest state and its history from the manually maintained article list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct

from marginloom.functions.keys import article_key
from marginloom.functions.text import is_blank
from marginloom.operators.frames import require_columns
from marginloom.operators.ordering import sort_into_ranges, with_lag_or_lead
from marginloom.sources.tables import read_table

TRACKED_ATTRIBUTES = ("customer_id", "unit_m2", "line_speed")
ATTRIBUTES = ("description", *TRACKED_ATTRIBUTES)


def normalize_entries(sheet: DataFrame) -> DataFrame:
    """Drop entries with a blank article code and normalize ``article`` to its key."""
    require_columns(sheet, ["article"], "the article list")
    return sheet.filter(~is_blank(col("article"))).withColumn(
        "article", article_key(col("article"))
    )


def get_rejected_entries(sheet: DataFrame) -> DataFrame:
    """Return the raw entries that ``normalize_entries`` drops, with the rejection reason."""
    return sheet.filter(is_blank(col("article"))).withColumn(
        "reason", lit("no article code")
    )


def known_articles(sheet: DataFrame) -> DataFrame:
    """Return the distinct article keys, with the number of ``records`` for each."""
    return normalize_entries(sheet).groupBy("article").agg(count("*").alias("records"))


def build_master(sheet: DataFrame) -> DataFrame:
    """Deduplicate by article, keeping all attributes of the first entry and adding the entry count."""
    return (
        normalize_entries(sheet)
        .groupBy("article")
        .agg(
            min_by(struct(*ATTRIBUTES), "entry_id").alias("first"),
            count("*").alias("entries"),
        )
        .select("article", "first.*", "entries")
    )


def to_master_rows(sheet: DataFrame) -> DataFrame:
    """Convert entries to the schema of the current master, without deduplicating them."""
    first_loaded_at = col("loaded_at").alias("first_loaded_at")
    return normalize_entries(sheet).select(
        "article", "entry_id", *ATTRIBUTES, "loaded_at", first_loaded_at
    )


def merge_master_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate master rows by article, keeping the latest entry and the earliest load time.

    The merge is idempotent and gives the same result regardless of batching or input order.
    """
    latest = max_by(
        struct("entry_id", *ATTRIBUTES, "loaded_at"), struct("loaded_at", "entry_id")
    )
    return (
        rows.groupBy("article")
        .agg(latest.alias("latest"), F.min("first_loaded_at").alias("first_loaded_at"))
        .select("article", "latest.*", "first_loaded_at")
    )


def build_history(sheet: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each article's customer, unit area and line speed.

    Each version is valid until the next; unchanged entries create no version. Within a load, the last entry wins.
    """
    states = (
        normalize_entries(sheet)
        .groupBy("article", "loaded_at")
        .agg(_latest_tracked_attributes().alias("state"))
    )
    sorted_states = sort_into_ranges(states, ["article", "loaded_at"])
    with_previous = with_lag_or_lead(
        sorted_states, "previous", col("state"), ["article"], following=False
    )
    versions = with_previous.filter(~col("state").eqNullSafe(col("previous")))
    return with_lag_or_lead(
        versions, "valid_to", col("loaded_at"), ["article"], following=True
    ).select("article", col("loaded_at").alias("valid_from"), "valid_to", "state.*")


def _latest_tracked_attributes() -> Column:
    return max_by(struct(*TRACKED_ATTRIBUTES), "entry_id")


def load_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the article master from the article sheet in ``data_dir``."""
    return build_master(read_table(spark, data_dir, "article_sheet"))


def article_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective-dated history of each article's customer, unit area and line speed."""
    return build_history(read_table(spark, data_dir, "article_sheet"))
