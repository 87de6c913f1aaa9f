"""Standard costing: allocate paint and chemical costs to articles by consumption rather than monthly purchases.

Materials are bought in advance, so monthly purchases fluctuate around consumption. The two are assumed equal over
the full history, which gives a standard usage per square metre. Each month is charged that usage at its own purchase
price, or at the latest price if it had no purchases. Any difference from the booked cost is reported as a variance.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, last, lit, min_by, when

from marginloom.audits.reconciliation import aggregate_booked_totals
from marginloom.functions.numbers import null_to_zero, safe_divide
from marginloom.operators.skew import salted_join
from marginloom.plans.allocation import (
    AreaTotals,
    month_totals,
    with_margin,
    with_shares,
)
from marginloom.plans.articles import load_master
from marginloom.plans.production import conform_production, filter_reportable_rows
from marginloom.plans.supplier import load_spend
from marginloom.sources.tables import read_table
from marginloom.workspace import materialize

MATERIALS = ("paint", "chemicals")


def with_standard_rates(months: DataFrame, spend: DataFrame) -> DataFrame:
    """Full outer join monthly production and spend, adding ``_usage`` and ``_price`` columns for each material.

    Usage is total quantity purchased divided by total area painted, from the first to the last month with positive
    area (flagged by ``in_span``). A month without purchases therefore draws down stock, and a month without production
    adds to it. The unpartitioned windows run over monthly aggregates only.
    """
    global_window = Window.partitionBy()
    active_period = when(col("month_m2") > 0, col("period"))
    pools = spend.withColumnsRenamed(
        {material: f"{material}_pool" for material in MATERIALS}
    )
    months = months.join(pools, "period", "full").withColumns(
        {
            "in_span": col("period").between(
                F.min(active_period).over(global_window),
                F.max(active_period).over(global_window),
            ),
            "painted_m2": greatest("month_m2", lit(0)),
        }
    )

    def sum_over_span(name: str) -> Column:
        return null_to_zero(F.sum(when(col("in_span"), col(name))).over(global_window))

    rate_columns = {}
    for material in MATERIALS:
        unit_price = when(
            col(f"{material}_pool") > 0,
            safe_divide(col(f"{material}_pool"), col(f"{material}_qty")),
        )
        rate_columns[f"{material}_usage"] = safe_divide(
            sum_over_span(f"{material}_qty"), sum_over_span("painted_m2")
        )
        rate_columns[f"{material}_price"] = coalesce(
            last(unit_price, ignorenulls=True).over(Window.orderBy("period")),
            min_by(unit_price, when(unit_price.isNotNull(), col("period"))).over(
                global_window
            ),
            lit(0.0),
        )
    return months.withColumns(rate_columns)


def cost_by_consumption(
    production: DataFrame,
    spend: DataFrame,
    master: DataFrame,
    control_totals: DataFrame,
) -> DataFrame:
    """Build the margin report at standard material cost, with each row's share of the variance from booked cost.

    Chemicals are allocated by area. Paint is weighted by area times booth time, as a slower line applies a thicker
    coat; articles without a known speed use the monthly average. ``book_variance`` is allocated by reported area,
    so that each month's costs sum to its booked variable cost. It is null when no booked cost is available.
    """
    speeds = materialize(
        master.filter(col("line_speed") > 0).select(
            "article", col("line_speed").cast("double")
        )
    )
    with_speed = salted_join(
        filter_reportable_rows(production),
        speeds,
        ["article"],
        ["row_id"],
        "left",
        hashed=True,
    )
    exposure = when(col("m2") > 0, col("m2") / col("line_speed"))
    # Partitioning by article spreads a customer's rows across all tasks, making partial aggregation ineffective.
    # Aggregate by customer before the join, and only by month after it.
    totals = AreaTotals.of(production)
    mean_speeds = materialize(
        with_speed.filter(exposure.isNotNull())
        .groupBy("period")
        .agg(safe_divide(F.sum("m2"), F.sum(exposure)).alias("mean_speed"))
    )
    customers = totals.by_customer.filter(col("customer_id").isNotNull())
    reported_area = customers.groupBy("period").agg(
        F.sum("customer_m2").alias("reported_m2")
    )
    standard_cost_per_m2 = sum(
        (col(f"{material}_usage") * col(f"{material}_price") for material in MATERIALS),
        safe_divide(col("labour_pool"), col("month_m2")),
    )
    months = (
        with_standard_rates(totals.by_month, spend)
        .join(reported_area, "period")
        .join(mean_speeds, "period", "left")
        .join(aggregate_booked_totals(control_totals), "period", "left")
        .withColumn(
            "variance_per_m2",
            safe_divide(col("booked_variable_cost"), col("reported_m2"))
            - standard_cost_per_m2,
        )
    )

    m2 = col("m2").cast("double")
    paint_qty = coalesce(exposure * col("mean_speed"), m2) * col("paint_usage")
    chemicals_qty = m2 * col("chemicals_usage")
    costed = with_shares(with_speed, AreaTotals(totals.by_customer, months)).select(
        "row_id",
        "customer_id",
        "period",
        "article",
        "m2",
        paint_qty.alias("paint_qty"),
        chemicals_qty.alias("chemicals_qty"),
        (col("revenue") * col("share_of_customer")).alias("revenue"),
        (paint_qty * col("paint_price")).alias("paint"),
        (chemicals_qty * col("chemicals_price")).alias("chemicals"),
        (col("labour_pool") * col("share_of_month")).alias("labour"),
        (m2 * col("variance_per_m2")).alias("book_variance"),
    )
    return with_margin(costed).withColumn(
        "reconciled_margin", col("margin") - null_to_zero("book_variance")
    )


def estimate_paint_stock(production: DataFrame, spend: DataFrame) -> DataFrame:
    """Return monthly paint purchases, estimated usage and cumulative stock change over the production date range."""
    purchased_qty = null_to_zero("paint_qty")
    used_qty = col("painted_m2") * col("paint_usage")
    months = with_standard_rates(month_totals(production), spend).filter("in_span")
    return months.select(
        "period",
        purchased_qty.alias("bought_qty"),
        used_qty.alias("used_qty"),
        F.sum(purchased_qty - used_qty)
        .over(Window.orderBy("period"))
        .alias("stock_change_qty"),
    )


def paint_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative paint purchases minus usage, to show when purchase timing distorts monthly margins."""
    return estimate_paint_stock(
        conform_production(spark, data_dir), load_spend(spark, data_dir)
    )


def consumption_based_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margin per article row based on material consumption, reconciled with the booked variable cost."""
    return cost_by_consumption(
        conform_production(spark, data_dir),
        load_spend(spark, data_dir),
        load_master(spark, data_dir),
        read_table(spark, data_dir, "control_totals"),
    )
