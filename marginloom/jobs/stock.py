"""FIFO costing of inventory issues, so that material purchased in advance is charged when it is consumed.

A product's monthly purchases form lots, each covering a range of cumulative quantity. Its issues cover consecutive
ranges on the same scale and are priced from the lots they overlap. A return reverses the most recent consumption.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    greatest,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from marginloom.functions.dates import to_period
from marginloom.functions.keys import article_key, product_key
from marginloom.functions.numbers import null_to_zero, safe_divide, total
from marginloom.functions.text import classify_by_keywords, is_blank
from marginloom.jobs.output import RESULT_TABLE, JobOutput
from marginloom.operators.frames import filter_parsed_not_null
from marginloom.operators.ordering import sort_into_ranges, with_running_total
from marginloom.operators.skew import lookup_join
from marginloom.plans import supplier
from marginloom.plans.allocation import AreaTotals, with_margin_per_m2, with_shares
from marginloom.plans.production import conform_production, filter_dated_rows
from marginloom.sources.tables import read_table
from marginloom.workspace import materialize


def build_purchase_lots(lines: DataFrame) -> DataFrame:
    """Build each product's ``lots``, at most one per month, with a ``price`` and a ``low`` to ``high`` quantity range.

    The first lot has no lower bound and the last has no upper bound. A month is included only if its net quantity and
    amount are both positive.
    """
    product_window = Window.partitionBy("product").orderBy("period")
    cumulative_quantity = F.sum("quantity").over(product_window)
    lot = struct(
        "period",
        when(
            lag("period").over(product_window).isNotNull(),
            cumulative_quantity - col("quantity"),
        ).alias("low"),
        when(
            lead("period").over(product_window).isNotNull(), cumulative_quantity
        ).alias("high"),
        safe_divide(col("amount"), col("quantity")).alias("price"),
    )
    return (
        filter_parsed_not_null(supplier.product_lines(lines), "period")
        .groupBy("product", "period")
        .agg(total("quantity").alias("quantity"), total("amount").alias("amount"))
        .filter((col("quantity") > 0) & (col("amount") > 0))
        .select("product", lot.alias("lot"))
        .groupBy("product")
        .agg(sort_array(collect_list("lot")).alias("lots"))
    )


def _rejection_reason() -> Column:
    return (
        when(is_blank(col("description")), "no product")
        .when(col("issued_on").isNull(), "no date")
        .when(col("quantity").isNull(), "no quantity")
    )


def compute_issue_costs(issues: DataFrame, lots: DataFrame) -> DataFrame:
    """Return the valid issues with their FIFO ``cost``, which is null if the product was never purchased."""
    valid_df = issues.filter(_rejection_reason().isNull()).select(
        "issue_id",
        "issued_on",
        product_key(col("description")).alias("product"),
        article_key(col("article")).alias("article"),
        "quantity",
    )
    sorted_df = sort_into_ranges(valid_df, ["product", "issued_on", "issue_id"])
    cumulative_df = with_running_total(sorted_df, "after", "quantity", ["product"])
    cumulative_df = cumulative_df.withColumn("before", col("after") - col("quantity"))

    def add_lot_cost(cost: Column, lot: Column) -> Column:
        after, before = (
            least(greatest(col(bound), lot.low), lot.high)
            for bound in ("after", "before")
        )
        return cost + (after - before).cast("double") * lot.price

    category = classify_by_keywords(
        col("product"), supplier.CATEGORY_KEYWORDS, supplier.DEFAULT_CATEGORY
    )
    return lookup_join(cumulative_df, lots, ["product"], ["issue_id"], "left").select(
        "issue_id",
        to_period("issued_on").alias("period"),
        "product",
        category.alias("category"),
        "article",
        "quantity",
        aggregate("lots", lit(0.0), add_lot_cost).alias("cost"),
    )


def allocate_issue_costs(df: DataFrame, issue_costs: DataFrame) -> DataFrame:
    """Build the margin report for conformed production rows, using paint and chemicals issued rather than purchased.

    Material issued for an article is allocated over that article's positive area in the month. The remainder, including
    material issued for articles that were not painted, is allocated over the month's total area. A month without a
    costed issue has a null material cost and therefore a null margin.
    """
    keys = ["period", "article"]
    is_painted = col("m2") > 0
    materials = issue_costs.filter(
        (col("category") != "equipment") & col("cost").isNotNull()
    )
    painted_area = (
        filter_dated_rows(df.filter(is_painted))
        .groupBy(*keys)
        .agg(total("m2").alias("article_m2"))
    )
    costs = materialize(
        materials.groupBy(*keys)
        .agg(F.sum("cost").alias("cost"))
        .join(painted_area, keys, "left")
    )
    is_common = col("article_m2").isNull()
    pools = costs.groupBy("period").agg(
        null_to_zero(F.sum(when(is_common, col("cost")))).alias("common_pool")
    )
    rates = costs.filter(~is_common).select(
        *keys, safe_divide(col("cost"), col("article_m2")).alias("direct_rate")
    )

    totals = AreaTotals.of(df)
    by_month = totals.by_month.join(broadcast(pools), "period", "left")
    joined_df = lookup_join(
        with_shares(df, AreaTotals(totals.by_customer, by_month)),
        rates,
        keys,
        ["row_id"],
        "left",
    )
    direct_cost = null_to_zero(when(is_painted, col("direct_rate") * col("m2")))
    allocated_df = joined_df.select(
        "row_id",
        "customer_id",
        *keys,
        "m2",
        (col("revenue") * col("share_of_customer")).alias("revenue"),
        when(col("common_pool").isNotNull(), direct_cost).alias("direct_materials"),
        (col("common_pool") * col("share_of_month")).alias("common_materials"),
        (col("labour_pool") * col("share_of_month")).alias("labour"),
    )
    margin = (
        col("revenue")
        - col("direct_materials")
        - col("common_materials")
        - col("labour")
    )
    return with_margin_per_m2(allocated_df.withColumn("margin", margin))


def issue_based_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin per article row from the cost of its issued materials, to reveal expensive finishes."""
    lots = build_purchase_lots(supplier.classify_supplier_lines(spark, data_dir))
    issue_costs = compute_issue_costs(
        read_table(spark, data_dir, "material_issues"), lots
    )
    return allocate_issue_costs(conform_production(spark, data_dir), issue_costs)


def cost_material_issues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the FIFO cost of each inventory issue from the paint supplier's purchase lines."""
    with JobOutput(spark, "cost_material_issues", output_dir) as output:
        issues = read_table(spark, data_dir, "material_issues")
        output.quarantine(
            "issues",
            issues.withColumn("reason", _rejection_reason()).filter(
                col("reason").isNotNull()
            ),
        )
        lots = build_purchase_lots(supplier.classify_supplier_lines(spark, data_dir))
        issue_costs = output.store(RESULT_TABLE, compute_issue_costs(issues, lots))
        output.store("checks/without_cost", issue_costs.filter(col("cost").isNull()))
        output.warn_if_any(
            "checks/without_cost",
            "issues have no cost because their product was never bought",
        )
        return issue_costs
