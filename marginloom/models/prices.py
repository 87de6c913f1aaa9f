"""Estimates of prices not recorded in the accounts: sales prices per square metre and typical supplier prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, exp, ln, regr_slope, year

from marginloom.functions.dates import month_index
from marginloom.functions.numbers import safe_divide
from marginloom.operators.ridge import fit_ridge
from marginloom.operators.trimming import trim_outliers
from marginloom.plans.production import (
    CUSTOMER_MONTH,
    conform_production,
    filter_reportable_rows,
)
from marginloom.plans.supplier import classify_supplier_lines, filter_priced_lines
from marginloom.workspace import materialize

MIN_PRICED_MONTHS = 6
RIDGE_PENALTY = 0.1


def compute_monthly_prices(production: DataFrame) -> DataFrame:
    """Compute area and price per square metre for each customer-month with positive revenue and area."""
    return (
        filter_reportable_rows(production)
        .groupBy(*CUSTOMER_MONTH)
        .agg(
            F.sum("m2").alias("m2"),
            safe_divide(F.max("revenue"), F.sum("m2")).alias("price"),
        )
        .filter(col("price") > 0)
    )


def fit_price_trends(prices: DataFrame) -> DataFrame:
    """Fit a least-squares trend to each customer's log prices. Return the monthly factor and latest fitted price."""
    log_price = ln("price")
    month = month_index("period")
    slope = regr_slope(log_price, month)
    return (
        prices.groupBy("customer_id")
        .agg(
            count("*").alias("months"),
            exp(slope).alias("monthly_factor"),
            F.max("period").alias("last_period"),
            exp(avg(log_price) + slope * (F.max(month) - avg(month))).alias(
                "fitted_price"
            ),
        )
        .filter(col("months") >= MIN_PRICED_MONTHS)
    )


def fit_article_prices(
    production: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Estimate a price factor per customer and article by ridge regression on the customer's monthly article mix.

    Prices are normalized by the monthly mean, which removes inflation, and then by the customer's own mean.
    The residual is regressed on each article's share of the area. The penalty shrinks rare articles towards 1.
    """
    priced = production.filter(
        col("article").isNotNull() & (col("m2") > 0) & (col("revenue") > 0)
    )
    prices = materialize(compute_monthly_prices(priced))
    market_prices = prices.groupBy("period").agg(avg("price").alias("market_price"))
    relative_price = col("price") / col("market_price")
    customer_window = Window.partitionBy("customer_id")
    group = col("customer_id").alias("group")
    observation = month_index("period").alias("observation")
    targets = (
        prices.join(broadcast(market_prices), "period")
        .select(
            group,
            observation,
            (relative_price / avg(relative_price).over(customer_window) - 1).alias("y"),
            col("m2").cast("double").alias("scale"),
            count("*").over(customer_window).alias("months"),
        )
        .filter(col("months") >= MIN_PRICED_MONTHS)
    )
    features = (
        filter_reportable_rows(priced)
        .groupBy(group, col("article").alias("feature"), observation)
        .agg(F.sum("m2").cast("double").alias("value"))
    )
    return fit_ridge(features, targets, penalty).select(
        col("group").alias("customer_id"),
        col("feature").alias("article"),
        col("observations").alias("months"),
        (1 + col("coefficient")).alias("price_factor"),
    )


def find_price_outliers(lines: DataFrame) -> DataFrame:
    """Return supplier lines whose unit price is an outlier for their product and year.

    Trimming is iterative because one extreme error can inflate the standard deviation enough to mask smaller ones.
    """
    unit_price = safe_divide(col("amount"), col("quantity")).alias("unit_price")
    prices = filter_priced_lines(lines).select(
        "doc_no",
        "doc_date",
        "product",
        "quantity",
        "amount",
        unit_price,
        year("period").alias("year"),
    )
    outliers = trim_outliers(
        prices, ["product", "year"], "unit_price", sigmas=3, min_share=0.01
    )
    return outliers.drop("year").withColumnRenamed("mean", "usual_price")


def customer_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the growth in each customer's price per square metre, to identify prices that lag inflation."""
    return fit_price_trends(compute_monthly_prices(conform_production(spark, data_dir)))


def article_price_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the relative prices of each customer's articles, which area-based allocation cannot show."""
    return fit_article_prices(conform_production(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors in supplier amounts that distort the cost pools."""
    return find_price_outliers(classify_supplier_lines(spark, data_dir))
