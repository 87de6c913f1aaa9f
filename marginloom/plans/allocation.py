"""Contribution margin: revenue and cost allocated to article rows in proportion to painted area.

    revenue = the customer's revenue for the month * m2 / the customer's area that month
    cost    = the month's paint, chemicals or labour * m2 / the month's total area
    margin  = revenue - paint - chemicals - labour

A share is null unless its denominator is positive, and a null term makes the margin null. Rows without a customer
count towards the month's area but are not reported, so their share of the cost is excluded from the report too.

No step windows over all rows of a month or customer. One pass aggregates by customer and month. Monthly totals are
rolled up from that and broadcast, since there are few months; customer totals are joined back with hot keys salted.
For a sorted report, that join uses the sort's range partitioning instead, so the rows are shuffled only once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, count, min_by, when

from marginloom.functions.aggregates import first_non_null
from marginloom.functions.dates import DEFAULT_YEAR
from marginloom.functions.numbers import positive_or_null, safe_divide, total
from marginloom.operators.ordering import PLANNED_RANGE_ID, PlannedRanges
from marginloom.operators.skew import HotKeys
from marginloom.plans.production import (
    CUSTOMER_MONTH,
    conform_production,
    filter_dated_rows,
    filter_reportable_rows,
)
from marginloom.plans.supplier import load_spend
from marginloom.workspace import materialize

COSTS = ("paint", "chemicals", "labour")
REPORT_COLUMNS = (
    "customer",
    "customer_id",
    "period",
    "article",
    "description",
    "m2",
    "revenue",
    *COSTS,
    "margin",
    "margin_per_m2",
)
REPORT_ORDER = ("period", "customer", "article")


@dataclass(frozen=True)
class AreaTotals:
    """The allocation denominators, computed in one pass over the rows.

    ``by_customer`` has one row per period and customer (including the null customer), with ``customer_m2`` and
    ``row_count``. ``by_month`` has one row per period, with ``month_m2`` and ``labour_pool``.
    """

    by_customer: DataFrame
    by_month: DataFrame

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        labour_order: Column | None = None,
        extra: Sequence[Column] = (),
        split_by: Sequence[str] = (),
    ) -> "AreaTotals":
        """Aggregate conformed rows. Monthly labour is the first non-null by ``labour_order`` (default ``row_id``).

        ``extra`` aggregates are added to ``by_customer`` to save callers a second pass. ``split_by`` adds grouping
        columns, so a customer-month may span several rows, which the caller must sum before allocating.
        """
        sort_key = when(
            col("labour").isNotNull(),
            col("row_id") if labour_order is None else labour_order,
        )
        by_customer = materialize(
            filter_dated_rows(rows)
            .groupBy(*CUSTOMER_MONTH, *split_by)
            .agg(
                total("m2").alias("customer_m2"),
                count("*").alias("row_count"),
                min_by("labour", sort_key).alias("first_labour"),
                F.min(sort_key).alias("labour_order"),
                *extra,
            )
        )
        by_month = by_customer.groupBy("period").agg(
            total("customer_m2").alias("month_m2"),
            first_non_null(col("first_labour"), col("labour_order")).alias(
                "labour_pool"
            ),
        )
        return cls(by_customer.drop("first_labour", "labour_order"), by_month)

    def with_spend(self, spend: DataFrame) -> "AreaTotals":
        """Add ``paint_pool`` and ``chemicals_pool`` to ``by_month``. A month without spend has null pools, not 0."""
        return AreaTotals(self.by_customer, with_material_pools(self.by_month, spend))

    def with_months_settled(self) -> "AreaTotals":
        """Collect the monthly totals and embed them in the query plan so that several queries can reuse them."""
        months = self.by_month
        return AreaTotals(
            self.by_customer,
            months.sparkSession.createDataFrame(months.toArrow(), months.schema),
        )

    def reported(self) -> DataFrame:
        """Return the customer-months with a non-null customer, joined to their monthly totals."""
        return self.by_customer.filter(col("customer_id").isNotNull()).join(
            broadcast(self.by_month), "period"
        )


def month_totals(rows: DataFrame, *extra: Column) -> DataFrame:
    """Compute ``AreaTotals.by_month`` directly from rows with a ``row_id``, when customer totals are not needed."""
    labour_pool = first_non_null(col("labour"), col("row_id")).alias("labour_pool")
    return (
        filter_dated_rows(rows)
        .groupBy("period")
        .agg(total("m2").alias("month_m2"), labour_pool, *extra)
    )


def with_material_pools(months: DataFrame, spend: DataFrame) -> DataFrame:
    """Join months to their spend, renaming paint and chemicals as cost pools. Equipment is not a variable cost."""
    pools = spend.withColumnsRenamed(
        {"paint": "paint_pool", "chemicals": "chemicals_pool"}
    )
    return months.join(broadcast(pools), "period", "left")


def _with_customer_totals(
    rows: DataFrame,
    customers: DataFrame,
    row_key: Sequence[str],
    ranges: PlannedRanges | None,
) -> DataFrame:
    # Casting high-precision decimals is slow, so cast the totals to double here instead of per row after the join.
    lookup_cols = [
        *CUSTOMER_MONTH,
        "customer_m2",
        positive_or_null(col("customer_m2")).alias("own_divisor"),
    ]
    if ranges is None:
        hot_customers = HotKeys.from_counts(customers, CUSTOMER_MONTH, col("row_count"))
        return hot_customers.join(rows, customers.select(*lookup_cols), row_key)
    join_keys = ("customer_id", "period")
    customer_totals = customers.withColumn(
        "customer_m2", F.sum("customer_m2").over(Window.partitionBy(*join_keys))
    )
    return ranges.join(
        rows, customer_totals.select(PLANNED_RANGE_ID, *lookup_cols), join_keys
    )


def with_shares(
    rows: DataFrame,
    totals: AreaTotals,
    row_key: Sequence[str] = ("row_id",),
    ranges: PlannedRanges | None = None,
) -> DataFrame:
    """Return the reportable rows with their totals, ``share_of_month`` and ``share_of_customer``.

    ``row_key`` uniquely identifies a row and is used to salt hot customers. With ``ranges``, rows are partitioned by
    ``PLANNED_RANGE_ID`` instead; they must already have that column, and the totals must be split by it.
    """
    customers = totals.by_customer.filter(col("customer_id").isNotNull())
    pool_cols = [c for c in totals.by_month.columns if c.endswith("_pool")]
    months = totals.by_month.withColumns(
        {
            "month_divisor": positive_or_null(col("month_m2")),
            **{c: col(c).cast("double") for c in pool_cols},
        }
    )
    m2 = col("m2").cast("double")
    return (
        _with_customer_totals(filter_reportable_rows(rows), customers, row_key, ranges)
        .join(broadcast(months), "period")
        .withColumns(
            {
                "share_of_month": m2 / col("month_divisor"),
                "share_of_customer": m2 / col("own_divisor"),
            }
        )
        .drop("month_divisor", "own_divisor")
    )


def pool_shares(share_of_month: Column) -> dict[str, Column]:
    """Return the paint, chemicals and labour costs allocated to a share of the month's area."""
    return {cost: col(f"{cost}_pool").cast("double") * share_of_month for cost in COSTS}


def with_margin(df: DataFrame) -> DataFrame:
    """Add ``margin`` and ``margin_per_m2``, computed from revenue and the three cost columns."""
    margin = col("revenue") - col("paint") - col("chemicals") - col("labour")
    return with_margin_per_m2(df.withColumn("margin", margin))


def with_margin_per_m2(df: DataFrame) -> DataFrame:
    """Add margin divided by area. Apply after aggregation to get a ratio of sums rather than a mean of ratios."""
    return df.withColumn("margin_per_m2", safe_divide(col("margin"), col("m2")))


def allocate_costs(
    rows: DataFrame,
    totals: AreaTotals,
    row_key: Sequence[str] = ("row_id",),
    ranges: PlannedRanges | None = None,
) -> DataFrame:
    """Allocate revenue and costs, returning ``row_key`` and unrounded ``REPORT_COLUMNS`` for each reportable row.

    ``totals`` must come from the same conformed rows and include spend. For ``ranges``, see ``with_shares``.
    """
    revenue = col("revenue").cast("double") * col("share_of_customer")
    measures = {"revenue": revenue, **pool_shares(col("share_of_month"))}
    rows_with_shares = with_shares(rows, totals, row_key, ranges)
    return with_margin(rows_with_shares.withColumns(measures)).select(
        *row_key, *REPORT_COLUMNS
    )


def build_margin_report(
    rows: DataFrame, spend: DataFrame, in_ranges: bool = False
) -> DataFrame:
    """Build the margin report from conformed rows that have a ``row_id``.

    With ``in_ranges``, the result is range-partitioned by ``report_order`` and includes ``PLANNED_RANGE_ID``.
    """
    if not in_ranges:
        return allocate_costs(rows, AreaTotals.of(rows).with_spend(spend))
    ranges = PlannedRanges.estimate(rows, [*REPORT_ORDER, "row_id"])
    rows = ranges.label(rows)
    totals = AreaTotals.of(rows, split_by=[PLANNED_RANGE_ID]).with_spend(spend)
    return allocate_costs(rows, totals, [PLANNED_RANGE_ID, "row_id"], ranges)


def report_order(row_key: Sequence[str]) -> list[Column]:
    """Return the report's sort order: month, customer name, article and ``row_key``, with nulls last."""
    return [asc_nulls_last(name) for name in (*REPORT_ORDER, *row_key)]


def area_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reportable row's allocation weights: its share of the month's area and of its customer's area."""
    rows = conform_production(spark, data_dir)
    return with_shares(rows, AreaTotals.of(rows)).select(
        "row_id",
        *CUSTOMER_MONTH,
        "m2",
        "month_m2",
        "customer_m2",
        "share_of_month",
        "share_of_customer",
    )


def profitability(
    spark: SparkSession,
    data_dir: str,
    default_year: int = DEFAULT_YEAR,
    in_ranges: bool = False,
) -> DataFrame:
    """Compute revenue, costs, margin and margin per square metre for every article row.

    ``in_ranges`` range-partitions the rows by ``report_order`` so that a later ``sort_into_ranges`` needs no shuffle.
    """
    return build_margin_report(
        conform_production(spark, data_dir, default_year),
        load_spend(spark, data_dir),
        in_ranges,
    )
