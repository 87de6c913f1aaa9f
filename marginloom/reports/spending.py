"""Purchasing reports: spend by category and supplier, price indices and product frequency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    product,
    struct,
    try_divide,
    when,
    year,
)

from marginloom.functions.numbers import safe_divide, total
from marginloom.operators.frames import filter_parsed_not_null
from marginloom.operators.ordering import with_rank
from marginloom.plans.purchases import purchase_invoices
from marginloom.plans.supplier import (
    CREDIT_NOTE_PREFIX,
    INVOICE_PREFIX,
    classify_supplier_lines,
    filter_priced_lines,
    product_lines,
)
from marginloom.workspace import materialize


def net_spend(lines: DataFrame) -> DataFrame:
    """Sum invoiced, credited and net amounts by month and category, without rounding or changing their signs."""
    doc_no, amount = col("doc_no"), col("amount")
    return (
        filter_parsed_not_null(lines, "period")
        .groupBy("period", "category")
        .agg(
            count("*").alias("line_count"),
            total("quantity").alias("quantity"),
            total(when(doc_no.startswith(INVOICE_PREFIX), amount)).alias("invoiced"),
            total(when(doc_no.startswith(CREDIT_NOTE_PREFIX), amount)).alias(
                "credited"
            ),
        )
        .withColumn("net", col("invoiced") + col("credited"))
    )


def rank_suppliers(invoices: DataFrame) -> DataFrame:
    """Rank each year's suppliers by spend and add their share. Invoices are negative, so the sort is ascending."""
    supplier_totals = materialize(
        invoices.filter(col("doc_date").isNotNull() & col("supplier_code").isNotNull())
        .groupBy(year("doc_date").alias("year"), "supplier_code")
        .agg(count("*").alias("invoices"), total("net").alias("net"))
    )
    yearly_totals = supplier_totals.groupBy("year").agg(
        F.sum("net").cast("double").alias("year_net")
    )
    return (
        with_rank(supplier_totals, "spend_rank", col("net"), ["year"], "supplier_code")
        .join(broadcast(yearly_totals), "year")
        .withColumn("spend_share", try_divide("net", "year_net"))
        .drop("year_net")
    )


def chained_price_index(lines: DataFrame, category: str = "paint") -> DataFrame:
    """Compute a chained Paasche index, comparing each month's purchases at current and previous-month prices.

    Each link includes only products bought in both months, so a change in product mix is not read as a price change.
    Each window partition holds one row per month, either for a single product or for the index itself.
    """
    product_window = Window.partitionBy("product").orderBy("period")
    product_months = (
        filter_priced_lines(lines)
        .filter(col("category") == category)
        .groupBy("product", "period")
        .agg(F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity"))
        .withColumn("last_bought", lag("period").over(product_window))
        .withColumn(
            "last_price",
            lag(safe_divide(col("amount"), col("quantity"))).over(product_window),
        )
    )
    link_ratio = safe_divide(
        F.sum("amount"), F.sum(col("quantity") * col("last_price"))
    )
    most_recent_basket = (
        product_months.groupBy("period", "last_bought")
        .agg(count("*").alias("products"), link_ratio.alias("link"))
        .groupBy("period")
        .agg(F.max(struct("last_bought", "products", "link")).alias("basket"))
    )
    period_window = Window.orderBy("period")
    is_linked = col("basket.last_bought") == lag("period").over(period_window)
    links = most_recent_basket.select(
        "period",
        when(is_linked, col("basket.products")).otherwise(0).alias("products"),
        when(is_linked, col("basket.link")).alias("link"),
    )
    return links.withColumn(
        "price_index", 100 * product(coalesce("link", lit(1.0))).over(period_window)
    )


def find_frequent_products(lines: DataFrame, min_pct: int = 1) -> DataFrame:
    """Find products that account for at least ``min_pct`` percent of their category's lines.

    Partial aggregation before the shuffle makes exact counts only slightly more expensive than a sketch.
    """
    product_counts = (
        product_lines(lines)
        .groupBy("category", "product")
        .agg(count("*").alias("estimated_lines"))
    )
    category_counts = product_counts.groupBy("category").agg(
        F.sum("estimated_lines").alias("category_lines")
    )
    return (
        product_counts.join(broadcast(category_counts), "category")
        .filter(100 * col("estimated_lines") >= min_pct * col("category_lines"))
        .select("category", "product", "category_lines", "estimated_lines")
    )


def net_spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoiced, credited and net spend with the paint supplier by month and category."""
    return net_spend(classify_supplier_lines(spark, data_dir))


def supplier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by yearly invoiced spend, excluding the paint supplier."""
    return rank_suppliers(purchase_invoices(spark, data_dir))


def paint_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a monthly price index that separates price changes from volume changes in the paint cost pool."""
    return chained_price_index(classify_supplier_lines(spark, data_dir))


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent products in each category, to show what the keyword rules match most often."""
    return find_frequent_products(classify_supplier_lines(spark, data_dir))
