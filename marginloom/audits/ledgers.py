"""Checks on the purchase and supplier ledgers, which feed the cost pools."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from marginloom.functions.dates import month_index, parse_date, to_period
from marginloom.functions.numbers import (
    TOTAL,
    parse_decimal_comma,
    parse_grouped_number,
    total,
)
from marginloom.functions.text import is_blank
from marginloom.plans.purchases import (
    INVOICE_DEDUP_KEYS,
    is_paint_supplier,
    purchase_invoices,
)
from marginloom.plans.supplier import (
    classify_supplier_lines,
    is_invoice_or_credit,
    filter_voucher_lines,
)
from marginloom.sources.tables import read_table

# The two ledgers agree on a voucher if they differ by at most this many cents.
VOUCHER_TOLERANCE_CENTS = 5


def find_near_duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Group distinct invoices that differ only in document number, with the amount that deduplication removes."""
    return (
        invoices.groupBy(*INVOICE_DEDUP_KEYS)
        .agg(
            count("*").alias("invoices"),
            F.min("doc_no").alias("first_doc_no"),
            F.max("doc_no").alias("last_doc_no"),
        )
        .filter(col("invoices") > 1)
        .withColumn("merged_net", (col("net") * (col("invoices") - 1)).cast(TOTAL))
    )


def audit_amounts(supplier_ledger: DataFrame) -> DataFrame:
    """Count the amounts coerced to 0 per month, by cause: missing, thousands separator or malformed."""
    amount = col("amount")
    lines = filter_voucher_lines(supplier_ledger).select(
        to_period(parse_date(col("doc_date"))).alias("period"),
        is_blank(amount).alias("missing"),
        parse_decimal_comma(amount).isNull().alias("unreadable"),
        parse_grouped_number(amount).alias("recovered"),
    )
    return lines.groupBy("period").agg(
        count("*").alias("line_count"),
        count_if("missing").alias("missing_lines"),
        count("recovered").alias("recoverable_lines"),
        count_if(col("unreadable") & ~col("missing") & col("recovered").isNull()).alias(
            "junk_lines"
        ),
        total("recovered").alias("recovered_amount"),
    )


def get_paint_supplier_vouchers(purchase_ledger: DataFrame) -> DataFrame:
    """Return the paint supplier's invoices and credit notes from the purchase ledger."""
    return purchase_ledger.filter(
        is_invoice_or_credit(col("doc_no")) & is_paint_supplier(col("contact"))
    )


def reconcile_vouchers(
    purchase_ledger: DataFrame, supplier_lines: DataFrame
) -> DataFrame:
    """Reconcile the two ledgers by voucher. Their signs are opposite, so matching amounts sum to 0."""
    purchase_totals = (
        get_paint_supplier_vouchers(purchase_ledger)
        .groupBy("doc_no")
        .agg(total("net").alias("purchase_net"))
    )
    supplier_totals = supplier_lines.groupBy("doc_no").agg(
        total("amount").alias("supplier_amount")
    )
    status = (
        when(isnull("supplier_amount"), "only_purchases")
        .when(isnull("purchase_net"), "only_supplier")
        .when(F.abs("difference") * 100 <= VOUCHER_TOLERANCE_CENTS, "equal")
        .otherwise("different")
    )
    return (
        purchase_totals.join(supplier_totals, "doc_no", "full")
        .withColumn("difference", col("purchase_net") + col("supplier_amount"))
        .withColumn("status", status)
    )


def cost_by_posting_delay(supplier_lines: DataFrame) -> DataFrame:
    """Aggregate paint and chemical costs by period and posting delay in months, with a running total."""
    months_late = greatest(month_index("loaded_at") - month_index("period"), lit(0))
    return (
        supplier_lines.filter(
            col("period").isNotNull() & col("category").isin("paint", "chemicals")
        )
        .groupBy("period", months_late.alias("months_late"))
        .agg(count("*").alias("line_count"), total("amount").alias("amount"))
        .withColumn(
            "amount_to_date",
            F.sum("amount").over(Window.partitionBy("period").orderBy("months_late")),
        )
    )


def sample_invoices(
    invoices: DataFrame, per_period: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of distinct invoices, stratified by month, with sampling weights.

    Invoices are ranked by hash, so the sample does not depend on row order. Each task shuffles only its own
    rows with the lowest hashes.
    """
    columns = ("doc_no", *INVOICE_DEDUP_KEYS)
    dated_invoices = invoices.filter(col("period").isNotNull()).select(
        "period", *columns
    )
    period_counts = dated_invoices.groupBy("period").agg(count("*").alias("population"))
    sample_window = Window.partitionBy("period").orderBy(
        xxhash64(lit(seed), *columns), *columns
    )
    return (
        dated_invoices.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= per_period)
        .join(broadcast(period_counts), "period")
        .withColumn("weight", col("population") / least("population", lit(per_period)))
        .drop("draw")
    )


def lookalike_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices that differ only in number and get deduplicated: either double billing or lost cost."""
    return find_near_duplicate_invoices(purchase_invoices(spark, data_dir))


def coerced_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the supplier amounts coerced to zero each month and sum the recoverable ones."""
    return audit_amounts(read_table(spark, data_dir, "supplier_ledger"))


def ledger_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the supplier ledger covers the vouchers that the purchases stage excludes."""
    return reconcile_vouchers(
        read_table(spark, data_dir, "purchase_ledger"),
        classify_supplier_lines(spark, data_dir),
    )


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late postings add to each month's material cost, to decide when the month can be closed."""
    return cost_by_posting_delay(classify_supplier_lines(spark, data_dir))


def invoice_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 purchase invoices per month, to check against paper records."""
    return sample_invoices(purchase_invoices(spark, data_dir))
