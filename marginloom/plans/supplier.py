"""Build cost pools from the monthly net spend on paint and chemicals in the paint supplier's ledger."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, upper, when

from marginloom.functions.dates import parse_date, to_period
from marginloom.functions.keys import product_key
from marginloom.functions.numbers import parse_ledger_number, round_to_cents, total
from marginloom.functions.text import classify_by_keywords, is_blank, starts_with_any
from marginloom.operators.frames import filter_parsed_not_null, require_columns
from marginloom.sources.tables import read_table

# Voucher prefixes of the supplier's invoices and credit notes.
INVOICE_PREFIX = "FC-"
CREDIT_NOTE_PREFIX = "CC-"
VOUCHER_PREFIXES = (INVOICE_PREFIX, CREDIT_NOTE_PREFIX)

# Description keywords that identify non-paint products. The first matching rule takes precedence.
CATEGORY_KEYWORDS = {
    "chemicals": ("FOSFODESENGRASE", "CHEMISA"),
    "equipment": ("ROD HOLDER", "DEFLECTOR", "EQUIPO DE PINTURA"),
}
DEFAULT_CATEGORY = "paint"
CATEGORIES = (DEFAULT_CATEGORY, *CATEGORY_KEYWORDS)

# Maps each monthly spend column to the category and measure that it sums.
SPEND_COLUMNS = {
    "paint_qty": ("paint", "quantity"),
    "paint": ("paint", "amount"),
    "chemicals_qty": ("chemicals", "quantity"),
    "chemicals": ("chemicals", "amount"),
    "equipment": ("equipment", "amount"),
}


def is_invoice_or_credit(
    doc_no: Column, prefixes: Sequence[str] = VOUCHER_PREFIXES
) -> Column:
    """Return whether a voucher counts towards spend. Debit notes, payments and subtotals do not."""
    return starts_with_any(doc_no, prefixes)


def filter_voucher_lines(
    ledger: DataFrame, prefixes: Sequence[str] = VOUCHER_PREFIXES
) -> DataFrame:
    """Return the raw invoice and credit note lines."""
    require_columns(
        ledger,
        ("doc_no", "doc_date", "description", "quantity", "amount"),
        "the supplier ledger",
    )
    return ledger.filter(is_invoice_or_credit(col("doc_no"), prefixes))


def get_undated_lines(
    ledger: DataFrame, prefixes: Sequence[str] = VOUCHER_PREFIXES
) -> DataFrame:
    """Return the raw invoice and credit note lines whose date is missing or invalid, with a ``reason`` column."""
    rejected = filter_voucher_lines(ledger, prefixes).filter(
        parse_date(col("doc_date")).isNull()
    )
    return rejected.withColumn(
        "reason",
        when(is_blank(col("doc_date")), "no date").otherwise("unreadable date"),
    )


def classify_lines(
    ledger: DataFrame,
    keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
    prefixes: Sequence[str] = VOUCHER_PREFIXES,
    read_thousands: bool = False,
) -> DataFrame:
    """Parse invoice and credit note lines and add a period and category. Credit notes stay negative.

    ``keywords`` must be uppercase and match descriptions case-insensitively. Unparseable numbers default to 0,
    including ``1.234,56`` unless ``read_thousands`` is set.
    """
    # These expressions are reused below; project them first so they are evaluated once per row.
    shared_columns = {
        "doc_date": parse_date(col("doc_date")),
        "in_capitals": upper("description"),
    }
    lines = filter_voucher_lines(ledger, prefixes).withColumns(shared_columns)
    return lines.select(
        "doc_no",
        "doc_date",
        to_period("doc_date").alias("period"),
        "description",
        classify_by_keywords(col("in_capitals"), keywords, DEFAULT_CATEGORY).alias(
            "category"
        ),
        *(
            parse_ledger_number(col(name), read_thousands).alias(name)
            for name in ("quantity", "amount")
        ),
        *(["loaded_at"] if "loaded_at" in ledger.columns else []),
    )


def product_lines(lines: DataFrame) -> DataFrame:
    """Return classified lines with a non-blank description, adding the ``product`` key."""
    return lines.filter(~is_blank(col("description"))).withColumn(
        "product", product_key(col("description"))
    )


def filter_priced_lines(lines: DataFrame) -> DataFrame:
    """Return dated product lines with a positive quantity and amount, for calculating unit prices."""
    return filter_parsed_not_null(
        product_lines(lines).filter((col("quantity") > 0) & (col("amount") > 0)),
        "period",
    )


def spend_by_month(lines: DataFrame) -> DataFrame:
    """Aggregate net quantity and spend by month, pivoted by category and rounded only after summing.

    The pivot is a single conditional aggregation, so it also supports streaming DataFrames.
    """
    aggregates = (
        round_to_cents(total(when(col("category") == category, col(measure)))).alias(
            name
        )
        for name, (category, measure) in SPEND_COLUMNS.items()
    )
    return filter_parsed_not_null(lines, "period").groupBy("period").agg(*aggregates)


def classify_supplier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the supplier's invoice and credit note lines and classify them as paint, chemicals or equipment."""
    return classify_lines(read_table(spark, data_dir, "supplier_ledger"))


def load_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly supplier spend from ``data_dir``."""
    return spend_by_month(classify_supplier_lines(spark, data_dir))
