"""Allocation of amounts in whole cents using the largest remainder method.

Finding the largest remainders does not require a full sort. A histogram of the remainders identifies the cutoff
bucket where the leftover cents run out, and only the rows in that bucket are shuffled and sorted.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    floor,
    lit,
    when,
)

from marginloom.functions.numbers import ROUNDED_TOTAL_TYPE, safe_divide
from marginloom.operators.ordering import with_row_number, sort_into_ranges
from marginloom.workspace import materialize

REMAINDER_BUCKETS = 256


def apportion_cents(
    df: DataFrame, pools: DataFrame, weight: str, unique_by: str, name: str
) -> DataFrame:
    """Allocate each period's ``pool`` across its rows by a positive decimal weight, preserving the exact total.

    Each row gets its share rounded down. Leftover cents go to the largest remainders, with ties broken by the lowest
    ``unique_by``. Integer arithmetic keeps remainder comparisons exact. Periods without a pool are dropped.
    Only tables with one row per period are broadcast.
    """
    weighted = df.withColumn("_units", (col(weight) * 10_000).cast("decimal(18,0)"))
    period_totals = (
        weighted.groupBy("period")
        .agg(F.sum("_units").alias("_all_units"))
        .join(pools, "period")
        .select(
            "period",
            "_all_units",
            (F.abs("pool") * 100).cast("decimal(19,0)").alias("_cents"),
            when(col("pool") < 0, -1).otherwise(1).alias("_sign"),
        )
    )
    share_numerator = col("_cents") * col("_units")
    shares = materialize(
        weighted.join(broadcast(period_totals), "period")
        .withColumn("_whole", call_function("div", share_numerator, col("_all_units")))
        .withColumn("_remainder", share_numerator - col("_whole") * col("_all_units"))
        .withColumn(
            "_band",
            floor(
                safe_divide(col("_remainder"), col("_all_units")) * REMAINDER_BUCKETS
            ).cast("int"),
        )
        .select(
            *df.columns,
            "_sign",
            col("_cents").cast("long"),
            "_whole",
            "_remainder",
            "_band",
        )
    )
    bucketed = shares.join(
        broadcast(materialize(_find_remainder_cutoff(shares))), "period"
    )
    cutoff_rows = sort_into_ranges(
        bucketed.filter(col("_band") == col("_last_band")),
        ["period", desc("_remainder"), unique_by],
    )

    def allocate(subset: DataFrame, gets_extra_cent: Column) -> DataFrame:
        cents = col("_sign") * (col("_whole") + gets_extra_cent.cast("int"))
        return subset.select(
            *df.columns,
            (cents * lit(Decimal("0.01"))).cast(ROUNDED_TOTAL_TYPE).alias(name),
        )

    non_cutoff = allocate(
        bucketed.filter(col("_band") != col("_last_band")),
        col("_band") > col("_last_band"),
    )
    return non_cutoff.unionByName(
        allocate(
            with_row_number(cutoff_rows, "_place", ["period"]),
            col("_place") <= col("_left"),
        )
    )


def _find_remainder_cutoff(shares: DataFrame) -> DataFrame:
    """Return each period's cutoff bucket (``_last_band``) and the leftover cents to allocate in it (``_left``)."""
    buckets = shares.groupBy("period", "_cents", "_band").agg(
        count("*").alias("rows"), F.sum("_whole").alias("dealt")
    )
    period_window = Window.partitionBy("period")
    rows_in_higher_buckets = F.sum("rows").over(
        period_window.orderBy(desc("_band"))
    ) - col("rows")
    return (
        buckets.withColumn(
            "_left",
            col("_cents") - F.sum("dealt").over(period_window) - rows_in_higher_buckets,
        )
        .filter(col("_left").between(0, col("rows") - 1))
        .select("period", col("_band").alias("_last_band"), "_left")
    )
