"""Purchase ledger invoices, excluding the paint supplier, whose invoices are itemized in the supplier ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, month

from marginloom.functions.dates import parse_date, to_period
from marginloom.functions.keys import supplier_code
from marginloom.functions.numbers import total
from marginloom.functions.text import is_blank, starts_with_any
from marginloom.operators.frames import require_columns
from marginloom.sources.tables import read_table

# The voucher prefix of purchase invoices, and the paint supplier's account code and free-text name in the ERP.
INVOICE_PREFIXES = ("FC",)
PAINT_SUPPLIER_CODE = "30002"
PAINT_SUPPLIER_NAME = "EMPRENDIMIENTOS 30002"

INVOICE_DEDUP_KEYS = ("doc_date", "contact", "concept", "net")


def is_paint_supplier(
    contact: Column, code: str = PAINT_SUPPLIER_CODE, name: str = PAINT_SUPPLIER_NAME
) -> Column:
    """Return whether the contact matches the paint supplier's code or exact name. A null contact returns false."""
    return contact.isNotNull() & (contact.startswith(f"({code})") | (contact == name))


def _filter_other_supplier_invoices(
    ledger: DataFrame, prefixes: Sequence[str]
) -> DataFrame:
    require_columns(ledger, ("doc_no", *INVOICE_DEDUP_KEYS), "the purchase ledger")
    return ledger.filter(
        starts_with_any(col("doc_no"), prefixes) & ~is_paint_supplier(col("contact"))
    )


def _has_invalid_date() -> Column:
    return parse_date(col("doc_date")).isNull() & ~is_blank(col("doc_date"))


def parse_invoices(
    ledger: DataFrame, prefixes: Sequence[str] = INVOICE_PREFIXES
) -> DataFrame:
    """Return invoice rows with a valid or blank date, with ``doc_date`` parsed.

    Payments and empty rows are dropped. Duplicates and amount signs are preserved.
    """
    invoices = _filter_other_supplier_invoices(ledger, prefixes).filter(
        ~_has_invalid_date()
    )
    return invoices.withColumn("doc_date", parse_date(col("doc_date")))


def get_invalid_date_invoices(
    ledger: DataFrame, prefixes: Sequence[str] = INVOICE_PREFIXES
) -> DataFrame:
    """Return the raw invoice rows that ``parse_invoices`` rejects, with a ``reason`` column."""
    rejected = _filter_other_supplier_invoices(ledger, prefixes).filter(
        _has_invalid_date()
    )
    return rejected.withColumn("reason", lit("unreadable date"))


def to_purchase_rows(
    ledger: DataFrame, prefixes: Sequence[str] = INVOICE_PREFIXES
) -> DataFrame:
    """Project invoices to the purchases export schema, without deduplicating."""
    invoices = parse_invoices(ledger, prefixes)
    return invoices.select(
        "doc_date", month("doc_date").alias("month"), "contact", "concept", "net"
    )


def deduplicate_purchases(
    ledger: DataFrame, prefixes: Sequence[str] = INVOICE_PREFIXES
) -> DataFrame:
    """Deduplicate purchases on date, contact, concept and amount.

    This removes duplicates from overlapping exports, but also collapses separate invoices that share those values.
    """
    return to_purchase_rows(ledger, prefixes).distinct()


def deduplicate_invoices(ledger: DataFrame) -> DataFrame:
    """Deduplicate invoices and add the period and supplier code.

    The deduplication key includes the voucher number, so otherwise identical invoices are preserved.
    """
    invoices = parse_invoices(ledger).select("doc_no", *INVOICE_DEDUP_KEYS).distinct()
    return invoices.select(
        "doc_no",
        "doc_date",
        to_period("doc_date").alias("period"),
        supplier_code(col("contact")).alias("supplier_code"),
        "contact",
        "concept",
        "net",
    )


def purchase_costs_by_month(purchases: DataFrame) -> DataFrame:
    """Count and sum deduplicated purchases by document month. Costs are negative, as booked."""
    return (
        purchases.filter(col("doc_date").isNotNull())
        .groupBy(to_period("doc_date").alias("period"))
        .agg(
            count("*").alias("invoices"),
            count_distinct("contact").alias("contacts"),
            total("net").alias("net"),
        )
    )


def purchase_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned purchase ledger, including voucher numbers."""
    return deduplicate_invoices(read_table(spark, data_dir, "purchase_ledger"))


def monthly_purchase_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the overlapping purchase exports and aggregate costs by month."""
    return purchase_costs_by_month(
        deduplicate_purchases(read_table(spark, data_dir, "purchase_ledger"))
    )
