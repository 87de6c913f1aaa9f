"""Approximate aggregations using mergeable sketches, which avoid shuffling distinct values or sorted rows."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    month,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    year,
)

from marginloom.plans.allocation import profitability
from marginloom.plans.production import conform_production, filter_reportable_rows
from marginloom.sources.tables import store_table
from marginloom.workspace import new_scratch_path

# A theta sketch of 2**14 hashes is exact up to that cardinality and has a standard error of 0.8% above it. Unlike
# HyperLogLog's running estimator, it depends only on the set of values and not on their order or partitioning.
SKETCH_SIZE_LOG2 = 14

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (5, 25, 50, 75, 95)


def build_monthly_sketches(production: DataFrame) -> DataFrame:
    """Count reportable rows and build theta sketches of their customers and articles for each month."""
    return (
        filter_reportable_rows(production)
        .groupBy("period")
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg("customer_id", SKETCH_SIZE_LOG2).alias("customers"),
            theta_sketch_agg("article", SKETCH_SIZE_LOG2).alias("articles"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and articles per month, per year and overall by merging the monthly sketches."""
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, SKETCH_SIZE_LOG2)).alias(name)
        for name in ("customers", "articles")
    )
    rollup_counts = (
        sketches.withColumns({"year": year("period"), "month": month("period")})
        .rollup("year", "month")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )
    # A rollup over empty input returns no grand total row, so add one for that case.
    empty_input_total = sketches.agg(count("*").alias("row_count")).filter(
        col("row_count") == 0
    )
    return rollup_counts.unionByName(
        empty_input_total, allowMissingColumns=True
    ).fillna(0, subset=["customers", "articles"])


def margin_quantiles(
    report: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate unweighted percentiles of margin per square metre over each month's article rows."""
    estimates = percentile_approx(
        "margin_per_m2", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        report.filter(col("margin_per_m2").isNotNull())
        .groupBy("period")
        .agg(count("*").alias("row_count"), estimates.alias("margin_per_m2"))
        .withColumn("pct", lit(list(percentiles)))
        .select("period", "row_count", inline(arrays_zip("pct", "margin_per_m2")))
        .select("period", "pct", "row_count", "margin_per_m2")
    )


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate active customers and articles per month, year and overall. Save monthly sketches for later rollups."""
    sketch_dir = posixpath.join(
        output_dir or new_scratch_path(spark, "distinct-keys"), "monthly_sketches"
    )
    return estimate_distinct_counts(
        store_table(
            build_monthly_sketches(conform_production(spark, data_dir)), sketch_dir
        )
    )


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate distribution of margin per square metre over each month's article rows."""
    return margin_quantiles(profitability(spark, data_dir))
