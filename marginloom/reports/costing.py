"""Alternative costing methods, each addressing a limitation of allocating monthly purchases by area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    sequence,
    when,
)

from marginloom.functions.numbers import null_to_zero, safe_divide
from marginloom.operators.apportion import apportion_cents
from marginloom.operators.skew import salted_join
from marginloom.plans.allocation import AreaTotals, with_margin_per_m2
from marginloom.plans.articles import load_master
from marginloom.plans.margins import (
    allocate_customer_months,
    billing_aggregates,
    load_customer_months,
)
from marginloom.plans.production import conform_production, filter_dated_rows
from marginloom.plans.purchases import monthly_purchase_costs
from marginloom.plans.supplier import load_spend


def material_rates(months: DataFrame, window_months: int) -> DataFrame:
    """Compute the trailing paint and chemical cost per square metre, using only months with both spend and area."""
    window_periods = sequence(
        "period", add_months("period", window_months - 1), expr("INTERVAL 1 MONTH")
    )
    return (
        months.filter(col("paint_pool").isNotNull() & (col("month_m2") > 0))
        .withColumn("period", explode(window_periods))
        .groupBy("period")
        .agg(
            safe_divide(
                F.sum(col("paint_pool") + col("chemicals_pool")), F.sum("month_m2")
            ).alias("material_rate")
        )
    )


def smooth_material_cost(
    production: DataFrame, spend: DataFrame, window_months: int = 3
) -> DataFrame:
    """Compute customer-month margins at a trailing material rate, which also covers months without purchases."""
    totals = AreaTotals.of(production, extra=billing_aggregates()).with_spend(spend)
    margin = col("revenue") - col("labour") - col("material_rate") * col("m2")
    return with_margin_per_m2(
        allocate_customer_months(totals)
        .filter(col("revenue").isNotNull() & col("labour").isNotNull())
        .join(
            broadcast(material_rates(totals.by_month, window_months)), "period", "left"
        )
        .select("customer_id", "period", "m2", "material_rate", margin.alias("margin"))
    )


def allocate_overhead(
    customer_months: DataFrame, purchase_costs: DataFrame
) -> DataFrame:
    """Allocate equipment spend and other suppliers' invoices by area. Those invoices are booked as negative amounts."""
    overhead_pool = null_to_zero("equipment").cast("double") - null_to_zero("net").cast(
        "double"
    )
    overhead = overhead_pool * safe_divide(col("m2"), col("month_m2"))
    loaded_margin = col("margin") - overhead
    return (
        customer_months.filter(col("margin").isNotNull())
        .join(broadcast(purchase_costs.select("period", "net")), "period", "left")
        .select(
            "customer_id",
            "period",
            "m2",
            "margin",
            overhead.alias("overhead"),
            loaded_margin.alias("loaded_margin"),
            safe_divide(loaded_margin, col("m2")).alias("loaded_margin_per_m2"),
        )
    )


def labour_by_line_time(production: DataFrame, master: DataFrame) -> DataFrame:
    """Allocate labour to each customer-month both by area and by line time.

    Line time is piece count divided by line speed. Rows whose article has no valid unit area or speed fall back to
    allocation by area, so both columns have the same monthly total.
    """
    throughput = master.filter((col("unit_m2") > 0) & (col("line_speed") > 0)).select(
        "article",
        (col("unit_m2") * col("line_speed")).cast("double").alias("m2_per_time"),
    )
    has_line_time = (col("m2") > 0) & col("m2_per_time").isNotNull()
    time_aggregates = [
        count_if(has_line_time).alias("timed_rows"),
        count("m2").alias("measured_rows"),
        null_to_zero(F.sum(when(has_line_time, col("m2")))).alias("timed_m2"),
        null_to_zero(F.sum(when(has_line_time, col("m2") / col("m2_per_time")))).alias(
            "line_time"
        ),
    ]
    totals = AreaTotals.of(
        salted_join(production, throughput, ["article"], ["row_id"], "left"),
        extra=time_aggregates,
    )
    customers = (
        totals.reported()
        .withColumn("labour_per_m2", safe_divide(col("labour_pool"), col("month_m2")))
        .filter(col("labour_per_m2").isNotNull() & (col("measured_rows") > 0))
    )
    months = customers.groupBy("period").agg(
        safe_divide(F.sum("timed_m2"), F.sum("line_time")).alias("mean_m2_per_time")
    )
    equivalent_m2 = (
        col("customer_m2")
        - col("timed_m2")
        + col("line_time") * null_to_zero("mean_m2_per_time")
    )
    return customers.join(broadcast(months), "period").select(
        "customer_id",
        "period",
        "timed_rows",
        (col("labour_per_m2") * col("customer_m2")).alias("labour_by_area"),
        (col("labour_per_m2") * equivalent_m2).alias("labour_by_time"),
    )


def apportion_material_costs(production: DataFrame, spend: DataFrame) -> DataFrame:
    """Allocate monthly paint and chemical costs in whole cents to rows with positive area, with or without a customer."""
    positive_area_rows = filter_dated_rows(production.filter(col("m2") > 0)).select(
        "row_id", "period", "m2"
    )
    pools = spend.select("period", (col("paint") + col("chemicals")).alias("pool"))
    return apportion_cents(
        positive_area_rows, pools, weight="m2", unique_by="row_id", name="materials"
    )


def smoothed_cost_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer margins with material cost averaged over three months, since materials are bought in advance."""
    return smooth_material_cost(
        conform_production(spark, data_dir), load_spend(spark, data_dir)
    )


def fully_loaded_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly margin net of equipment and all other purchases."""
    return allocate_overhead(
        load_customer_months(spark, data_dir), monthly_purchase_costs(spark, data_dir)
    )


def line_time_labour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labour per customer and month, allocated both by line time and by area."""
    return labour_by_line_time(
        conform_production(spark, data_dir), load_master(spark, data_dir)
    )


def allocate_to_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return material cost per article row in whole cents that sum exactly to the monthly total, for ledger posting."""
    return apportion_material_costs(
        conform_production(spark, data_dir), load_spend(spark, data_dir)
    )
