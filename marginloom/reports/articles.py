"""The dashboard's drill-down from customers to their articles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    row_number,
    struct,
    transform,
    trunc,
)

from marginloom.functions.aggregates import last_non_null
from marginloom.functions.numbers import null_to_zero, total
from marginloom.operators.frames import union_by_name
from marginloom.plans.allocation import profitability, with_margin_per_m2
from marginloom.plans.margins import sum_margins
from marginloom.reports.customers import MONEY_DECIMALS

ROLLUP_LEVELS = ((), ("year",), ("year", "quarter"))
ROLLUP_KEYS = ("year", "quarter", "customer_id")


def sum_articles(report: DataFrame, customer_id: int | None = None) -> DataFrame:
    """Sum area and margin by customer and article over all periods, keeping the article's latest description."""
    if customer_id is not None:
        report = report.filter(col("customer_id") == customer_id)
    # Aggregating a string forces a sort aggregate, so first reduce its input with a hash aggregate by description.
    by_description = sum_margins(
        report,
        ["customer_id", "article", "description"],
        F.max("row_id").alias("last_row"),
    )
    description = last_non_null(col("description"), col("last_row")).alias(
        "description"
    )
    return sum_margins(by_description, ["customer_id", "article"], description).drop(
        "revenue"
    )


def get_top_articles(article_totals: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each customer's ``top_n`` articles by margin.

    Spark applies the limit in each task before the shuffle, so customers with many articles do not cause skew.
    """
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.round("margin", MONEY_DECIMALS).desc(), "article"
    )
    return (
        article_totals.filter(col("article").isNotNull() & col("margin").isNotNull())
        .select(
            "customer_id",
            row_number().over(rank_window).alias("place"),
            "article",
            "m2",
            "margin",
        )
        .filter(col("place") <= top_n)
    )


def _expand_rollup_periods(quarters: Column) -> Column:
    """Expand distinct quarters into distinct rollup periods: each quarter, each year and all time."""
    null_int = lit(None).cast("int")

    def build_period(year: Column, quarter: Column) -> Column:
        return struct(year.alias("year"), quarter.alias("quarter"))

    return concat(
        transform(
            quarters, lambda start: build_period(F.year(start), F.quarter(start))
        ),
        transform(
            array_distinct(transform(quarters, F.year)),
            lambda year: build_period(year, null_int),
        ),
        array(build_period(null_int, null_int)),
    )


def _count_articles(report: DataFrame) -> DataFrame:
    """Return the exact distinct article count for each rollup group that has articles.

    Each article is first reduced to its set of quarters, whose size is bounded by the date range. It is then counted
    once per rollup period, so no task has to hold a group's distinct articles in memory.
    """
    quarters = collect_set(trunc("period", "quarter")).alias("quarters")
    per_customer = (
        report.filter(col("article").isNotNull())
        .groupBy("customer_id", "article")
        .agg(quarters)
    )
    overall = (
        per_customer.select("article", explode("quarters").alias("period"))
        .groupBy("article")
        .agg(quarters)
    )
    return (
        union_by_name([per_customer, overall])
        .select("customer_id", inline(_expand_rollup_periods(col("quarters"))))
        .groupBy(*ROLLUP_KEYS)
        .agg(count("*").alias("articles"))
    )


def roll_up_margins(report: DataFrame) -> DataFrame:
    """Roll up margin by quarter, year and all time, both per customer and across all customers.

    Assumes every report row has a period and a customer. Rows are pre-aggregated by quarter and customer before
    being expanded into the six grouping sets. Distinct article counts are non-additive and are computed separately.
    """
    report = report.filter(col("margin").isNotNull())
    aggregates = [
        total("m2").alias("m2"),
        F.sum("revenue").alias("revenue"),
        F.sum("margin").alias("margin"),
    ]
    with_quarter = report.withColumns(
        {"year": F.year("period"), "quarter": F.quarter("period")}
    )
    grouping_sets = [
        [*period_keys, *customer_keys]
        for period_keys in ROLLUP_LEVELS
        for customer_keys in ((), ("customer_id",))
    ]
    totals = (
        with_quarter.groupBy(*ROLLUP_KEYS)
        .agg(*aggregates)
        .groupingSets(grouping_sets, *ROLLUP_KEYS)
        .agg(*aggregates)
    )
    grouped = union_by_name([totals, _count_articles(report)]).groupBy(*ROLLUP_KEYS)
    return with_margin_per_m2(
        grouped.agg(*aggregates, null_to_zero(F.sum("articles")).alias("articles"))
    )


def article_detail(
    spark: SparkSession, data_dir: str, customer_id: int | None = None
) -> DataFrame:
    """Return area, margin and margin per square metre by customer and article, optionally for one customer."""
    return sum_articles(profitability(spark, data_dir), customer_id)


def top_articles_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top five articles by margin."""
    return get_top_articles(article_detail(spark, data_dir))


def margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margin pre-aggregated by year and quarter, per customer and overall."""
    return roll_up_margins(profitability(spark, data_dir))
