"""Checks for missing, unusable and resent workbooks in each desk's monthly deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    lag,
    regexp_extract,
    struct,
    when,
)

from marginloom.functions.dates import month_index, parse_month_label
from marginloom.functions.keys import is_total_code
from marginloom.functions.numbers import total
from marginloom.plans.production import conform_handoff, filter_dated_rows
from marginloom.sources.tables import read_table


def find_desk_gaps(production_df: DataFrame) -> DataFrame:
    """Return ranges of months with no conformed rows between each desk's first and last month.

    The desk is the top-level directory in ``source_file``.
    """
    desk = regexp_extract("source_file", "^([^/]*)/", 1).alias("desk")
    return (
        filter_dated_rows(production_df)
        .select(desk, "period")
        .distinct()
        .withColumn(
            "previous", lag("period").over(Window.partitionBy("desk").orderBy("period"))
        )
        .select(
            "desk",
            add_months("previous", 1).alias("first_missing"),
            add_months("period", -1).alias("last_missing"),
            (month_index("period") - month_index("previous") - 1).alias("months"),
        )
        .filter(col("months") > 0)
    )


def find_unparseable_labels(raw_df: DataFrame) -> DataFrame:
    """Return unparseable month labels, with the article row count and area dropped for each."""
    return (
        raw_df.filter(
            parse_month_label(col("month_label")).isNull()
            & ~is_total_code(col("article"))
        )
        .groupBy("month_label")
        .agg(
            count("*").alias("row_count"),
            total("m2").alias("m2"),
            F.min("source_file").alias("example_file"),
        )
    )


def compare_loads(raw_df: DataFrame) -> DataFrame:
    """Compare article row count and area between the first and last load of each reloaded workbook.

    A load that contains only a total row still counts, and is treated as an empty workbook.
    """
    load_stats = struct("loaded_at", "row_count", "m2")
    is_article = ~is_total_code(col("article"))
    return (
        raw_df.groupBy("source_file", "loaded_at")
        .agg(
            count_if(is_article).alias("row_count"),
            total(when(is_article, col("m2"))).alias("m2"),
        )
        .groupBy("source_file")
        .agg(
            count("*").alias("loads"),
            F.min(load_stats).alias("first"),
            F.max(load_stats).alias("last"),
        )
        .filter(col("loads") > 1)
        .select(
            "source_file",
            "loads",
            col("first.loaded_at").alias("first_loaded_at"),
            col("last.loaded_at").alias("last_loaded_at"),
            (col("last.row_count") - col("first.row_count")).alias("row_change"),
            (col("last.m2") - col("first.m2")).alias("m2_change"),
        )
    )


def desk_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months where a desk's production is missing, which shifts its cost to other desks' customers."""
    return find_desk_gaps(
        conform_handoff(read_table(spark, data_dir, "production_rows"))
    )


def unreadable_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable month labels that exclude production from the report and need fixing at the source."""
    return find_unparseable_labels(read_table(spark, data_dir, "production_rows"))


def resent_workbook_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resent workbooks, which the report double-counts, with the changes between loads."""
    return compare_loads(read_table(spark, data_dir, "production_rows"))
