"""Reconciliation of the report's totals against the accounting control totals.

Revenue and area must agree. Cost and margin are informational only, because the report charges what was
purchased in a month while accounting charges what was consumed.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from marginloom.functions.numbers import deviation_pct, null_to_zero
from marginloom.plans.margins import load_customer_months
from marginloom.reports.months import headline_totals
from marginloom.sources.tables import read_table

METRICS = ("revenue", "m2", "variable_cost", "margin")

# Maximum deviation, in percent, allowed by each hard check.
TOLERANCE_PCT = {"revenue": 5.0, "m2": 0.1}

# The month whose figures the accountants have validated.
VALIDATED_PERIOD = date(2025, 1, 1)


def aggregate_booked_totals(control_totals: DataFrame) -> DataFrame:
    """Sum the control totals per period and pivot them into ``booked_<metric>`` columns. Missing metrics are null."""
    agg_exprs = (
        F.sum(when(col("metric") == metric, col("expected")))
        .cast("double")
        .alias(f"booked_{metric}")
        for metric in METRICS
    )
    return (
        control_totals.filter(col("period").isNotNull())
        .groupBy("period")
        .agg(*agg_exprs)
    )


def with_reconciliation_status(
    metrics_df: DataFrame, tolerance_pct: Mapping[str, float] = TOLERANCE_PCT
) -> DataFrame:
    """Add severity, deviation and, for hard checks, a verdict to rows of ``metric``, ``actual`` and ``expected``."""
    tolerance = coalesce(
        *(when(col("metric") == name, pct) for name, pct in tolerance_pct.items()),
        lit(None),
    )
    deviation = deviation_pct(col("actual"), col("expected"))
    within_tolerance = F.abs(deviation) <= tolerance
    return metrics_df.select(
        *metrics_df.drop("actual", "expected").columns,
        when(tolerance.isNull(), "info").otherwise("hard").alias("severity"),
        "actual",
        "expected",
        deviation.alias("deviation_pct"),
        when(within_tolerance, "ok").when(~within_tolerance, "fail").alias("verdict"),
    )


def reconcile_months(totals: DataFrame, control_totals: DataFrame) -> DataFrame:
    """Reconcile each metric for every period present in either the ``headline_totals`` or the control totals."""
    metric_structs = (
        struct(
            lit(metric).alias("metric"),
            col(metric).cast("double").alias("actual"),
            col(f"booked_{metric}").alias("expected"),
        )
        for metric in METRICS
    )
    joined_df = totals.join(aggregate_booked_totals(control_totals), "period", "full")
    return with_reconciliation_status(
        joined_df.select("period", inline(array(*metric_structs)))
    )


def reconcile_period(
    customer_months: DataFrame, control_totals: DataFrame, period: date
) -> DataFrame:
    """Reconcile the four metrics for one period, even if it has no rows, and add the customer count over all periods."""
    in_period = col("period") == lit(period)
    agg_exprs = (
        null_to_zero(F.sum(metric)).cast("double").alias(metric) for metric in METRICS
    )
    actual = (
        headline_totals(customer_months.filter(in_period))
        .agg(*agg_exprs)
        .unpivot([], list(METRICS), "metric", "actual")
    )
    customer_count = customer_months.select(
        lit("customers").alias("metric"),
        count_distinct("customer_id").cast("double").alias("actual"),
    )
    expected = (
        control_totals.filter(in_period & col("metric").isin(*METRICS))
        .groupBy("metric")
        .agg(F.sum("expected").cast("double").alias("expected"))
    )
    return with_reconciliation_status(
        actual.unionByName(customer_count).join(broadcast(expected), "metric", "left")
    )


def reconcile_kpis(
    spark: SparkSession, data_dir: str, period: date = VALIDATED_PERIOD
) -> DataFrame:
    """Reconcile one month's revenue, area, cost and margin against the control totals (default: January 2025)."""
    customer_months = load_customer_months(spark, data_dir)
    return reconcile_period(
        customer_months, read_table(spark, data_dir, "control_totals"), period
    )


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every month's totals against the accounting control totals."""
    totals = headline_totals(load_customer_months(spark, data_dir))
    return reconcile_months(totals, read_table(spark, data_dir, "control_totals"))
