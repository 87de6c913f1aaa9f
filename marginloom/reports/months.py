"""Company-wide monthly reports: KPIs, unit costs and seasonality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_distinct, month

from marginloom.functions.numbers import null_to_zero, safe_divide, total
from marginloom.plans.allocation import (
    COSTS,
    month_totals,
    pool_shares,
    with_material_pools,
)
from marginloom.plans.margins import customer_month_margins, load_customer_months
from marginloom.plans.production import conform_production, filter_reportable_rows
from marginloom.plans.supplier import load_spend

SEASONAL_MEASURES = ("m2", "revenue", "margin")


def sum_months(customer_months: DataFrame) -> DataFrame:
    """Sum the report columns by month. A sum is null if all of its inputs are null.

    Nulls are ignored per column, so margin may differ from revenue minus variable cost.
    """
    paint, chemicals, labour = pool_shares(
        safe_divide(col("customer_m2"), col("month_m2"))
    ).values()
    return customer_months.groupBy("period").agg(
        F.sum("revenue").alias("revenue"),
        total("customer_m2").alias("m2"),
        F.sum(
            null_to_zero(paint) + null_to_zero(chemicals) + null_to_zero(labour)
        ).alias("variable_cost"),
        F.sum("margin").alias("margin"),
        count("*").alias("customers"),
    )


def headline_totals(customer_months: DataFrame) -> DataFrame:
    """Return ``sum_months`` with null sums replaced by 0, for reconciliation against the accounts."""
    return sum_months(customer_months).fillna(0.0, subset=["revenue", "margin"])


def headline_figures(production: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute monthly revenue, area, variable cost, margin, and customer and article counts from conformed rows."""
    article_counts = (
        filter_reportable_rows(production)
        .groupBy("period")
        .agg(count_distinct("article").alias("articles"))
    )
    return headline_totals(customer_month_margins(production, spend)).join(
        broadcast(article_counts), "period"
    )


def unit_costs(production: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute monthly costs and paint quantity per square metre of total area, including rows without a customer."""
    monthly_totals = with_material_pools(month_totals(production), spend)
    paint, chemicals, labour = (
        safe_divide(col(f"{cost}_pool"), col("month_m2")) for cost in COSTS
    )
    return monthly_totals.select(
        "period",
        col("month_m2").alias("m2"),
        paint.alias("paint_per_m2"),
        chemicals.alias("chemicals_per_m2"),
        labour.alias("labour_per_m2"),
        (paint + chemicals + labour).alias("cost_per_m2"),
        safe_divide(col("paint_qty"), col("month_m2")).alias("paint_qty_per_m2"),
    )


def seasonality(monthly_totals: DataFrame) -> DataFrame:
    """Divide each calendar month's mean total by the overall monthly mean, per measure from ``sum_months``."""
    measure_totals = (
        monthly_totals.filter(col("m2") > 0)
        .select(
            month("period").alias("month"),
            *(col(name).cast("double") for name in SEASONAL_MEASURES),
        )
        .unpivot("month", list(SEASONAL_MEASURES), "measure", "total")
        .filter(col("total").isNotNull())
    )
    measure_window = Window.partitionBy("measure")
    overall_mean = F.sum("total").over(measure_window) / F.sum("periods").over(
        measure_window
    )
    return (
        measure_totals.groupBy("measure", "month")
        .agg(
            count("*").alias("periods"),
            avg("total").alias("mean_total"),
            F.sum("total").alias("total"),
        )
        .withColumn("seasonality", safe_divide(col("mean_total"), overall_mean))
        .drop("total")
    )


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly KPIs: revenue, area, variable cost, margin, and customer and article counts."""
    return headline_figures(
        conform_production(spark, data_dir), load_spend(spark, data_dir)
    )


def monthly_unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's cost per square metre, which is its break-even price."""
    return unit_costs(conform_production(spark, data_dir), load_spend(spark, data_dir))


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report area, revenue and margin for each calendar month relative to the average month."""
    return seasonality(sum_months(load_customer_months(spark, data_dir)))
