"""Conform production rows from any source to common keys.

A production row mixes three grains: ``m2`` is per row, ``revenue`` is the customer's monthly total, and ``labour`` is
the company's monthly total. The last two repeat on every row and must never be summed before allocation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from marginloom.functions.dates import DEFAULT_YEAR, parse_month_label
from marginloom.functions.keys import article_key, customer_id_from_code, is_total_code
from marginloom.functions.numbers import total
from marginloom.operators.frames import filter_parsed_not_null, require_columns
from marginloom.operators.skew import HotKeys
from marginloom.sources.tables import read_table, store_table
from marginloom.workspace import materialize, new_scratch_path

CUSTOMER_MONTH = ("period", "customer_id")
CONFORMED_COLUMNS = (
    "period",
    "article",
    "description",
    "customer_id",
    "customer",
    "m2",
    "revenue",
    "labour",
)


def _normalize_article_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(~is_total_code(col("article"))).withColumn(
        "article", article_key(col("article"))
    )


def conform_handoff(rows: DataFrame, default_year: int = DEFAULT_YEAR) -> DataFrame:
    """Derive the period and article key for hand-off rows and drop sheet total rows. Other columns pass through."""
    require_columns(rows, ("month_label", "article"), "the production hand-off")
    period = parse_month_label(col("month_label"), default_year)
    return (
        _normalize_article_rows(rows).withColumn("period", period).drop("month_label")
    )


def conform_consolidated(rows: DataFrame) -> DataFrame:
    """Derive the article key and customer ID for consolidated workbook rows and drop sheet total rows."""
    customer_id = customer_id_from_code(col("customer_code"))
    return (
        _normalize_article_rows(rows)
        .withColumn("customer_id", customer_id)
        .drop("customer_code")
    )


def filter_dated_rows(rows: DataFrame) -> DataFrame:
    """Keep conformed rows with a non-null period. All of them count towards their month's area."""
    return filter_parsed_not_null(rows, "period")


def filter_reportable_rows(rows: DataFrame) -> DataFrame:
    """Keep conformed rows with a non-null period and customer. Only these appear in the report."""
    return filter_dated_rows(rows.filter(col("customer_id").isNotNull()))


def area_by_customer_month(rows: DataFrame) -> DataFrame:
    """Sum the painted area of conformed rows by customer and month."""
    return (
        filter_reportable_rows(rows)
        .groupBy(*CUSTOMER_MONTH)
        .agg(total("m2").alias("m2"))
    )


def keep_latest_loads(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Merge stored and incoming raw rows, keeping only the latest load of each workbook.

    Loads are always complete. If the same load appears in both inputs, the incoming copy replaces the stored one.
    """
    keys = ["source_file", "loaded_at", "is_arriving"]
    rows = stored.withColumn("is_arriving", lit(False)).unionByName(
        arriving.withColumn("is_arriving", lit(True))
    )
    loads = materialize(rows.groupBy(*keys).count())
    latest = (
        loads.groupBy("source_file")
        .agg(F.max(struct(*keys[1:])).alias("last"))
        .select("source_file", "last.*")
    )
    # Few loads are superseded. Writing them out gives Spark their size, so it can broadcast them and avoid a shuffle.
    superseded = store_table(
        loads.select(*keys).subtract(latest),
        new_scratch_path(rows.sparkSession, "superseded"),
    )
    hot_keys = HotKeys.from_counts(loads, keys, col("count"))
    return hot_keys.join(rows, superseded, ["row_id"], "left_anti").select(
        *arriving.columns
    )


def conform_production(
    spark: SparkSession, data_dir: str, default_year: int = DEFAULT_YEAR
) -> DataFrame:
    """Read the production hand-off, normalize its month and article keys, and drop total rows."""
    rows = conform_handoff(read_table(spark, data_dir, "production_rows"), default_year)
    return rows.select("row_id", *CONFORMED_COLUMNS, "loaded_at")
