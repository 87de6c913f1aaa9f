"""Aggregate margins by customer and month without building the row-level report.

Allocation is linear in area, so a customer-month's allocated totals can be derived from three sums over its raw
rows. Reports at this grain or coarser therefore scan production once and never join or shuffle individual rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from marginloom.functions.numbers import TOTAL, safe_divide
from marginloom.plans.allocation import (
    AreaTotals,
    pool_shares,
    with_margin,
    with_margin_per_m2,
)
from marginloom.plans.production import conform_production
from marginloom.plans.supplier import load_spend


def billing_aggregates() -> list[Column]:
    """Return the extra ``AreaTotals`` aggregates required by ``allocate_customer_months``.

    Revenue is weighted by area rather than taken from one row, because the repeated value may differ between rows.
    """
    return [
        F.sum(when(col("revenue").isNotNull(), col("m2")))
        .cast(TOTAL)
        .alias("billed_m2"),
        F.sum(col("revenue") * col("m2")).alias("revenue_by_area"),
    ]


def allocate_customer_months(totals: AreaTotals) -> DataFrame:
    """Return each reportable customer-month with its totals, ``m2``, ``revenue``, costs and ``margin``.

    The measures cover only rows with non-null revenue, since only those can have a margin.
    """
    measures = {
        "m2": col("billed_m2"),
        "revenue": safe_divide(col("revenue_by_area"), col("customer_m2")),
        **pool_shares(safe_divide(col("billed_m2"), col("month_m2"))),
    }
    return with_margin(totals.reported().withColumns(measures)).drop(
        "billed_m2", "revenue_by_area"
    )


def customer_month_margins(rows: DataFrame, spend: DataFrame) -> DataFrame:
    """Aggregate conformed rows that have a ``row_id`` and apply ``allocate_customer_months``."""
    return allocate_customer_months(
        AreaTotals.of(rows, extra=billing_aggregates()).with_spend(spend)
    )


def if_margin_known(column_name: str) -> Column:
    """Null out a column where the margin is null, so that area, revenue and margin cover the same rows."""
    return when(col("margin").isNotNull(), col(column_name))


def sum_margins(
    df: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Sum ``m2``, ``revenue`` and ``margin`` per key over rows with a non-null margin; null if there are none."""
    sums = [
        F.sum(if_margin_known(name)).alias(name) for name in ("m2", "revenue", "margin")
    ]
    return with_margin_per_m2(
        df.groupBy(*keys)
        .agg(*extra_aggs, *sums)
        .withColumn("m2", col("m2").cast(TOTAL))
    )


def load_customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer-month margins from the tables in ``data_dir``."""
    return customer_month_margins(
        conform_production(spark, data_dir), load_spend(spark, data_dir)
    )
