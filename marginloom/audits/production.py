"""Checks for data loss and inconsistencies between the production hand-off and the report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    grouping,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    when,
)

from marginloom.functions.dates import parse_month_label
from marginloom.functions.keys import article_key, is_total_code
from marginloom.functions.numbers import null_to_zero, safe_divide, total
from marginloom.plans.allocation import (
    AreaTotals,
    month_totals,
    pool_shares,
    with_material_pools,
)
from marginloom.plans.handoff import PRODUCTION_HEADERS
from marginloom.plans.production import (
    CUSTOMER_MONTH,
    conform_production,
    filter_dated_rows,
)
from marginloom.plans.supplier import load_spend
from marginloom.sources.tables import read_table

STAGES = ("read", "conformed", "dated", "reported")
DISTINCT_COUNT_COLUMNS = {
    "files": "source_file",
    "months": "period",
    "customers": "customer_id",
    "articles": "article",
}

# A total row matches its sheet if the relative difference is at most 1 / TOTAL_ROW_PRECISION.
TOTAL_ROW_PRECISION = 1_000


def get_first_rows(raw_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` raw hand-off rows, ordered by ``row_id``."""
    return raw_df.select("row_id", *PRODUCTION_HEADERS).orderBy("row_id").limit(count)


def count_undefined_shares(totals: AreaTotals) -> DataFrame:
    """Return a single row with counts of the report rows whose month or customer area is zero or negative."""

    def count_rows_where(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col("row_count"))))

    return totals.reported().agg(
        null_to_zero(F.sum("row_count")).alias("row_count"),
        count_rows_where(col("month_m2") == 0).alias("zero_month_rows"),
        count_rows_where(col("customer_m2") == 0).alias("zero_customer_rows"),
        count_rows_where(col("month_m2") < 0).alias("negative_month_rows"),
        count_rows_where(col("customer_m2") < 0).alias("negative_customer_rows"),
    )


def count_rows_by_stage(raw_df: DataFrame) -> DataFrame:
    """Count rows and distinct keys at each stage from the hand-off to the report, in a single pass.

    Each stage is a subset of the previous one, so only the last stage reached by each row and key value is needed.
    """
    parsed_df = raw_df.select(
        "source_file",
        "customer_id",
        parse_month_label(col("month_label")).alias("period"),
        article_key(col("article")).alias("article"),
        is_total_code(col("article")).alias("is_total"),
    )
    last_stage = (
        when(col("is_total"), 0)
        .when(isnull("period"), 1)
        .when(isnull("customer_id"), 2)
        .otherwise(3)
    )
    keys = list(DISTINCT_COUNT_COLUMNS.values())
    stage_indices = range(len(STAGES))
    key_counts = (
        parsed_df.withColumn("reach", last_stage)
        .groupingSets([[key] for key in keys], *keys)
        .agg(
            (grouping("period") == 0).alias("is_month"),
            *(
                count_if(col("reach") >= stage).alias(f"rows_{stage}")
                for stage in stage_indices
            ),
        )
    )

    def count_rows_at(stage: int) -> Column:
        return null_to_zero(F.sum(when(col("is_month"), col(f"rows_{stage}"))))

    def summarize_stage(stage: int) -> Column:
        has_rows = col(f"rows_{stage}") > 0
        return struct(
            lit(STAGES[stage]).alias("stage"),
            count_rows_at(stage).alias("row_count"),
            (count_rows_at(max(stage - 1, 0)) - count_rows_at(stage)).alias("dropped"),
            *(
                F.count(when(has_rows, col(key))).alias(name)
                for name, key in DISTINCT_COUNT_COLUMNS.items()
            ),
        )

    return key_counts.agg(
        array(*map(summarize_stage, stage_indices)).alias("stages")
    ).select(inline("stages"))


def compute_unallocated_costs(production_df: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute the share of each month's cost pools that is excluded from the report because rows have no customer."""
    is_unallocated = col("customer_id").isNull()
    months = month_totals(
        production_df,
        count_if(is_unallocated).alias("row_count"),
        total(when(is_unallocated, col("m2"))).alias("m2"),
    )
    costs = pool_shares(safe_divide(col("m2"), col("month_m2")))
    return with_material_pools(months.filter(col("row_count") > 0), spend).select(
        "period",
        "row_count",
        "m2",
        *(value.alias(name) for name, value in costs.items()),
    )


def check_total_rows(raw_df: DataFrame) -> DataFrame:
    """Compare each load's last total row with the sum of its article rows.

    More than one total row means that unparseable article codes were misclassified as totals.
    """
    is_total = col("is_total")
    return (
        raw_df.withColumn("is_total", is_total_code(col("article")))
        .groupBy("source_file", "loaded_at")
        .agg(
            count_if(is_total).alias("total_rows"),
            count_if(~is_total).alias("detail_rows"),
            max_by("m2", when(is_total, col("row_id"))).alias("stated_m2"),
            total(when(~is_total, col("m2"))).alias("detail_m2"),
        )
        .withColumn("difference", col("stated_m2") - col("detail_m2"))
        .withColumn(
            "agrees", F.abs("difference") * TOTAL_ROW_PRECISION <= F.abs("stated_m2")
        )
    )


def find_conflicting_values(production_df: DataFrame) -> DataFrame:
    """Return months with conflicting labour values and customer-months with conflicting revenue values."""
    unpivoted_df = filter_dated_rows(production_df).select(
        "period",
        "row_id",
        stack(
            lit(2),
            *(lit("labour"), lit(None).cast("long"), col("labour")),
            *(
                lit("revenue"),
                col("customer_id"),
                when(col("customer_id").isNotNull(), col("revenue")),
            ),
        ).alias("figure", "customer_id", "value"),
    )
    return (
        unpivoted_df.filter(col("value").isNotNull())
        .groupBy("figure", *CUSTOMER_MONTH, "value")
        .agg(F.min("row_id").alias("first_row"))
        .groupBy("figure", *CUSTOMER_MONTH)
        .agg(
            F.count("*").alias("versions"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            min_by("value", "first_row").alias("first_figure"),
        )
        .filter(col("versions") > 1)
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the production hand-off."""
    return get_first_rows(read_table(spark, data_dir, "production_rows"))


def zero_denominator_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report rows whose revenue or costs are undefined because an area total is zero or negative."""
    return count_undefined_shares(AreaTotals.of(conform_production(spark, data_dir)))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, rows, months, customers and articles at each stage from the hand-off to the report."""
    return count_rows_by_stage(read_table(spark, data_dir, "production_rows"))


def unallocated_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly cost excluded from the report because its rows have no customer."""
    return compute_unallocated_costs(
        conform_production(spark, data_dir), load_spend(spark, data_dir)
    )


def total_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each loaded workbook's total row against the sum of its article rows."""
    return check_total_rows(read_table(spark, data_dir, "production_rows"))


def repeated_figure_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denormalized labour and revenue values that are inconsistent across rows."""
    return find_conflicting_values(conform_production(spark, data_dir))
