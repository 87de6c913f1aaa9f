"""Monthly painted area forecasts per customer: the customer's level times a company-wide seasonal factor.

A single customer's history is too noisy to estimate seasonality, so it is pooled across customers. The level is an
exponentially weighted mean since the customer's first month, including inactive months. The decay is selected by a
backtest within the training period. Only tables with a few rows per month are collected or broadcast.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    inline,
    lit,
    make_date,
    struct,
    when,
)

from marginloom.functions.dates import month_index
from marginloom.functions.numbers import TOTAL, null_to_zero, total
from marginloom.operators.frames import create_local_df
from marginloom.plans.production import area_by_customer_month, conform_production
from marginloom.workspace import materialize

HORIZON_MONTHS = 3
RECENT_MONTHS = 12
DECAYS = (0.6, 0.7, 0.8, 0.9)


class MonthTotal(NamedTuple):
    """A month's company-wide positive area and the number of customers with rows in that month."""

    area: float
    customers: int


def compute_seasonal_factors(totals: Mapping[int, MonthTotal]) -> list[float]:
    """Return twelve seasonal factors, indexed by ``month_index`` modulo 12. Months without data default to 1.

    Months are weighted by customer count, so a month with only a few recorded rows has little influence.
    """

    def mean_area(months: Collection[MonthTotal]) -> float:
        return sum(month.area * month.customers for month in months) / sum(
            month.customers for month in months
        )

    overall_mean = mean_area(totals.values()) if totals else 0
    seasons = (
        [stats for month, stats in totals.items() if month % 12 == season]
        for season in range(12)
    )
    return [
        mean_area(months) / overall_mean if months and overall_mean else 1.0
        for months in seasons
    ]


def forecast_from_origin(
    areas: DataFrame,
    totals: Mapping[int, MonthTotal],
    origin: int,
    decays: Sequence[float],
) -> DataFrame:
    """Return forecast and actual area for the months after ``origin``, per recently active customer and decay.

    ``areas`` holds the positive ``m2`` per customer and ``month``. Forecasts use no data from after ``origin``.
    """
    history = {month: stats for month, stats in totals.items() if month <= origin}
    seasonal_factors = compute_seasonal_factors(history)
    steps = range(1, HORIZON_MONTHS + 1)
    weight_rows = [
        (origin + step, decay, None, None) for decay in decays for step in steps
    ]
    for decay in decays:
        exposure = 0.0
        for month in range(origin, min(history, default=origin) - 1, -1):
            weight = decay ** (origin - month)
            exposure += weight * seasonal_factors[month % 12]
            weight_rows.append((month, decay, weight, exposure))
    weights = create_local_df(
        areas.sparkSession,
        weight_rows,
        "month int, decay double, weight double, exposure double",
    )

    # Normalize by the exposure at the customer's first month: the weighted sum of seasonal factors since then.
    level = F.sum(col("m2") * col("weight")) / F.max("exposure")
    outcomes = (
        struct(
            lit(origin + step).alias("month"),
            null_to_zero(F.max(when(col("month") == origin + step, col("m2"))))
            .cast(TOTAL)
            .alias("actual_m2"),
            F.round(level * seasonal_factors[(origin + step) % 12], 4).alias(
                "forecast_m2"
            ),
        )
        for step in steps
    )
    is_recent = col("month").between(origin - RECENT_MONTHS + 1, origin)
    return (
        areas.join(broadcast(weights), "month")
        .groupBy("customer_id", "decay")
        .agg(array(*outcomes).alias("outcomes"), F.max(is_recent).alias("is_recent"))
        .filter("is_recent")
        .select("customer_id", "decay", inline("outcomes"))
    )


def forecast_latest_months(customer_areas: DataFrame) -> DataFrame:
    """Hold out the latest three months and forecast them from the earlier ones."""
    indexed = materialize(
        customer_areas.select("customer_id", month_index("period").alias("month"), "m2")
    )
    has_area = col("m2") > 0
    monthly_totals = indexed.groupBy("month").agg(
        total(when(has_area, col("m2"))).cast("double"), count("*")
    )
    totals = {
        month: MonthTotal(*stats) for month, *stats in sorted(monthly_totals.collect())
    }
    areas = indexed.filter(has_area)
    origin = max(totals, default=0) - HORIZON_MONTHS

    backtest = forecast_from_origin(areas, totals, origin - HORIZON_MONTHS, DECAYS)
    absolute_error = F.sum(F.abs(col("forecast_m2") - col("actual_m2")).cast(TOTAL))
    errors_by_decay = dict(backtest.groupBy("decay").agg(absolute_error).collect())
    best_decay = min(DECAYS, key=lambda decay: (errors_by_decay.get(decay, 0), -decay))

    period = make_date(
        floor((col("month") - 1) / 12).cast("int"), (col("month") - 1) % 12 + 1, lit(1)
    )
    forecasts = forecast_from_origin(areas, totals, origin, [best_decay])
    return forecasts.select(
        "customer_id", period.alias("period"), "actual_m2", "forecast_m2"
    )


def forecast_customer_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recently active customer's forecast and actual area for the latest three months."""
    return forecast_latest_months(
        area_by_customer_month(conform_production(spark, data_dir))
    )
