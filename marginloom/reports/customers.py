"""Customer profitability reports: rankings and trends in margin per square metre."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    row_number,
    struct,
    when,
    year,
)

from marginloom.functions.dates import month_index
from marginloom.functions.numbers import TOTAL, safe_divide, total
from marginloom.operators.ordering import with_row_number, with_rank, sort_into_ranges
from marginloom.plans.allocation import (
    COSTS,
    AreaTotals,
    pool_shares,
    with_margin_per_m2,
)
from marginloom.plans.margins import (
    allocate_customer_months,
    billing_aggregates,
    if_margin_known,
    load_customer_months,
    sum_margins,
)
from marginloom.plans.production import (
    CUSTOMER_MONTH,
    area_by_customer_month,
    conform_production,
)
from marginloom.plans.supplier import load_spend
from marginloom.workspace import materialize

# Round values before sorting so that floating-point error cannot break a tie.
RANKING_DECIMALS = 4
MONEY_DECIMALS = 2

MIN_REPRICING_GAP = 0.01


def aggregate_customer_years(
    customer_months: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate area, revenue and margin by calendar year and customer."""
    return sum_margins(
        customer_months, [year("period").alias("year"), "customer_id"], *extra_aggs
    )


def aggregate_named_customer_years(
    production: DataFrame, spend: DataFrame
) -> DataFrame:
    """Compute ``aggregate_customer_years`` plus each customer's latest name in the year, in a single scan.

    Aggregating a string column forces a sort-based aggregation, so rows are first hash-aggregated by name variant.
    """
    totals_by_name = AreaTotals.of(
        production,
        extra=[*billing_aggregates(), F.max("row_id").alias("last_row")],
        split_by=["customer"],
    )
    name_struct = when(col("customer").isNotNull(), struct("last_row", "customer"))
    by_customer = totals_by_name.by_customer.groupBy(*CUSTOMER_MONTH).agg(
        *(
            F.sum(column).alias(column)
            for column in ("customer_m2", "billed_m2", "revenue_by_area")
        ),
        F.max(name_struct).alias("name"),
    )
    customer_months = allocate_customer_months(
        AreaTotals(by_customer, totals_by_name.by_month).with_spend(spend)
    )
    return aggregate_customer_years(
        customer_months, F.max("name")["customer"].alias("customer")
    )


def cost_breakdown(production: DataFrame, spend: DataFrame) -> DataFrame:
    """Sum each margin report column by customer and month. A sum is null if all of its inputs are null.

    Nulls are ignored per column, and ``margin_per_m2`` covers only the area with a known margin.
    """
    totals = AreaTotals.of(
        production,
        extra=[*billing_aggregates(), F.sum("m2").cast(TOTAL).alias("known_m2")],
    ).with_spend(spend)
    costs = pool_shares(safe_divide(col("known_m2"), col("month_m2")))
    customer_months = allocate_customer_months(totals).withColumns(
        {"m2": col("known_m2"), **costs}
    )
    return customer_months.select(
        "customer_id", "period", "m2", "revenue", *COSTS, "margin", "margin_per_m2"
    )


def rank_customers(customer_years: DataFrame) -> DataFrame:
    """Add ``margin_rank``, ranking customers within each year by margin per square metre, descending, nulls last."""
    return with_rank(
        customer_years,
        "margin_rank",
        -F.round("margin_per_m2", RANKING_DECIMALS),
        ["year"],
        "customer_id",
    )


def monthly_trend(
    customer_months: DataFrame, customers: Collection[int] | None = None
) -> DataFrame:
    """Return margin per square metre by customer and month, with the previous calendar month's value."""
    if customers is not None:
        customer_months = customer_months.filter(col("customer_id").isin(*customers))
    previous_month_window = (
        Window.partitionBy("customer_id")
        .orderBy(month_index("period"))
        .rangeBetween(-1, -1)
    )
    return customer_months.select(
        "customer_id",
        "period",
        if_margin_known("m2").alias("m2"),
        if_margin_known("revenue").alias("revenue"),
        "margin",
        "margin_per_m2",
        F.max("margin_per_m2")
        .over(previous_month_window)
        .alias("previous_margin_per_m2"),
    )


def trailing_sums(customer_months: DataFrame, window_months: int = 12) -> DataFrame:
    """Sum each customer's margin over a rolling window of calendar months. Inactive months count towards its length."""
    rolling_window = (
        Window.partitionBy("customer_id")
        .orderBy(month_index("period"))
        .rangeBetween(1 - window_months, 0)
    )
    rolling_sums = customer_months.select(
        "customer_id",
        "period",
        count("margin").over(rolling_window).alias("months"),
        F.sum(if_margin_known("m2")).over(rolling_window).alias("m2"),
        F.sum("margin").over(rolling_window).alias("margin"),
    )
    return with_margin_per_m2(rolling_sums)


def margin_curve(customer_years: DataFrame) -> DataFrame:
    """Rank each year's customers by descending margin and compute their cumulative shares of margin and area."""
    sort_keys = ["year", F.round("margin", MONEY_DECIMALS).desc(), "customer_id"]
    known_margins = customer_years.filter(col("margin").isNotNull()).select(
        "year", "customer_id", "margin", "m2"
    )
    return with_row_number(
        sort_into_ranges(known_margins, sort_keys),
        "place",
        ["year"],
        running=["margin", "m2"],
    ).select(
        "year",
        "customer_id",
        "place",
        "margin",
        safe_divide(col("running_margin"), col("total_margin")).alias(
            "cumulative_margin_share"
        ),
        safe_divide(col("running_m2"), col("total_m2")).alias("cumulative_m2_share"),
    )


def find_repricing_candidates(customer_years: DataFrame) -> DataFrame:
    """Find customers with above-average area and a margin per square metre below the year's overall value."""
    known_margins = customer_years.filter(col("margin_per_m2").isNotNull())
    benchmarks = known_margins.groupBy("year").agg(
        safe_divide(F.sum("margin"), F.sum("m2")).alias("benchmark"),
        F.sum("m2").alias("year_m2"),
        count("*").alias("customers"),
    )
    margin_gap = col("benchmark") - col("margin_per_m2")
    above_mean_area = col("m2") * col("customers") > col("year_m2")
    shortfall = margin_gap * col("m2")
    return (
        known_margins.join(broadcast(benchmarks), "year")
        .filter(above_mean_area & (margin_gap > MIN_REPRICING_GAP))
        .select(
            "year",
            "customer_id",
            "m2",
            "margin_per_m2",
            "benchmark",
            shortfall.alias("shortfall"),
            safe_divide(100 * shortfall, col("revenue")).alias("price_rise_pct"),
        )
    )


def build_margin_bridge(ranking: DataFrame) -> DataFrame:
    """Decompose each customer's year-over-year margin change into volume, price and cost effects."""
    m2 = col("m2").cast("double")
    metrics = struct(
        "year",
        "m2",
        "margin",
        "margin_per_m2",
        "margin_rank",
        (col("revenue") / m2).alias("price"),
        ((col("revenue") - col("margin")) / m2).alias("unit_cost"),
    )
    current, previous = col("new"), col("old")
    return (
        ranking.filter(col("m2") > 0)
        .select("year", "customer_id", metrics.alias("new"))
        .withColumn(
            "old", lag(current).over(Window.partitionBy("customer_id").orderBy("year"))
        )
        .filter(previous["year"] == col("year") - 1)
        .select(
            "year",
            "customer_id",
            (current["margin"] - previous["margin"]).alias("margin_change"),
            ((current["m2"] - previous["m2"]) * previous["margin_per_m2"]).alias(
                "volume_effect"
            ),
            ((current["price"] - previous["price"]) * current["m2"]).alias(
                "price_effect"
            ),
            ((previous["unit_cost"] - current["unit_cost"]) * current["m2"]).alias(
                "cost_effect"
            ),
            (previous["margin_rank"] - current["margin_rank"]).alias("rank_change"),
        )
    )


def find_activity_streaks(monthly_areas: DataFrame) -> DataFrame:
    """Find each customer's streaks of consecutive months with positive area."""
    active_months = materialize(monthly_areas.filter(col("m2") > 0))
    latest_period = active_months.agg(F.max("period")).scalar()
    customer_window = Window.partitionBy("customer_id")
    # Gaps and islands: month index minus row number is constant within a streak, so it identifies the streak.
    streak_id = month_index("period") - row_number().over(
        customer_window.orderBy("period")
    )
    previous_end = lag("last_period").over(customer_window.orderBy("first_period"))
    return (
        active_months.withColumn("run", streak_id)
        .groupBy("customer_id", "run")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            count("*").cast("int").alias("months"),
            total("m2").alias("m2"),
        )
        .withColumn(
            "idle_before", month_index("first_period") - month_index(previous_end) - 1
        )
        .withColumn("is_current", col("last_period") == latest_period)
        .drop("run")
    )


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers within each year by margin per square metre, including their total margin."""
    return rank_customers(
        aggregate_named_customer_years(
            conform_production(spark, data_dir), load_spend(spark, data_dir)
        )
    )


def customer_monthly_trend(
    spark: SparkSession, data_dir: str, customers: Collection[int] | None = None
) -> DataFrame:
    """Report margin per square metre by customer and month, optionally filtered to the given customers."""
    return monthly_trend(load_customer_months(spark, data_dir), customers)


def customer_cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, itemised costs and margin for each customer and month in the margin report."""
    return cost_breakdown(
        conform_production(spark, data_dir), load_spend(spark, data_dir)
    )


def trailing_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's margin per square metre over the trailing twelve calendar months."""
    return trailing_sums(load_customer_months(spark, data_dir))


def customer_margin_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly margin concentration across customers as cumulative shares of margin and area."""
    return margin_curve(aggregate_customer_years(load_customer_months(spark, data_dir)))


def repricing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report high-volume, low-margin customers and the price increase needed to reach the average unit margin."""
    return find_repricing_candidates(
        aggregate_customer_years(load_customer_months(spark, data_dir))
    )


def margin_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's year-over-year margin and rank changes, with volume, price and cost effects."""
    return build_margin_bridge(
        rank_customers(aggregate_customer_years(load_customer_months(spark, data_dir)))
    )


def customer_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of active months to distinguish current, churned and returning customers."""
    return find_activity_streaks(
        area_by_customer_month(conform_production(spark, data_dir))
    )
