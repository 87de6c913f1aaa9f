"""Referential integrity checks between production rows and the article master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from marginloom.functions.numbers import total
from marginloom.operators.skew import salted_join
from marginloom.plans.articles import load_master
from marginloom.plans.production import conform_production, filter_reportable_rows


def flag_articles(production_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Flag whether each conformed row's article is in the master, and whether it belongs to another customer."""
    owners = master_df.select(
        "article",
        lit(True).alias("known"),
        col("customer_id").alias("master_customer_id"),
    )
    return salted_join(production_df, owners, ["article"], ["row_id"], "left").select(
        "row_id",
        "article",
        "customer_id",
        col("known").isNotNull().alias("known"),
        "master_customer_id",
        coalesce(col("customer_id") != col("master_customer_id"), lit(False)).alias(
            "other_owner"
        ),
    )


def find_unmatched_articles(
    production_df: DataFrame, master_df: DataFrame
) -> DataFrame:
    """Return reported articles missing from the master. Rows are aggregated first, so each join key is unique."""
    return (
        filter_reportable_rows(production_df)
        .filter(col("article").isNotNull())
        .groupBy("article")
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
            total("m2").alias("m2"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
        .join(master_df.select("article"), "article", "left_anti")
    )


def flag_known_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each production row's article is known and whether it belongs to another customer."""
    return flag_articles(
        conform_production(spark, data_dir), load_master(spark, data_dir)
    )


def orphan_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles that appear in the margin report but are missing from the master."""
    return find_unmatched_articles(
        conform_production(spark, data_dir), load_master(spark, data_dir)
    )
