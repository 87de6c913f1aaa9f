"""The four stages upstream of the integration job: purchases, supplier spend, production and articles.

Given a ``handoff_dir``, the last three also write the CSV files that ``profitability_job`` reads from that folder.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marginloom.functions.dates import format_period
from marginloom.jobs.handover import publish_handoff
from marginloom.jobs.ingest import (
    ingest_purchase_workbooks,
    ingest_supplier_workbooks,
    load_cells,
    store_cells,
)
from marginloom.jobs.output import JobOutput
from marginloom.plans import articles, ledger_sheets, purchases, sheets, supplier
from marginloom.sources.delimited import (
    write_csv,
    write_dashboard_csv,
    write_semicolon_csv,
)
from marginloom.sources.folders import file_name_matches
from marginloom.sources.tables import read_table
from marginloom.sources.workbooks import DecodedWorkbooks, decode_workbooks


def run_purchases_stage(
    ledger: DataFrame,
    output: JobOutput,
    prefixes: Sequence[str] = purchases.INVOICE_PREFIXES,
) -> DataFrame:
    """Store and export the distinct purchase invoices; quarantine those with an unreadable date."""
    invoices = purchases.deduplicate_purchases(ledger, prefixes)
    return output.publish(
        invoices,
        write_dashboard_csv,
        invoices=purchases.get_invalid_date_invoices(ledger, prefixes),
    )


def run_supplier_stage(
    ledger: DataFrame,
    output: JobOutput,
    prefixes: Sequence[str] = supplier.VOUCHER_PREFIXES,
    read_thousands: bool = False,
) -> DataFrame:
    """Store and export monthly spend; quarantine ledger lines without a valid date."""
    months = supplier.spend_by_month(
        supplier.classify_lines(
            ledger, prefixes=prefixes, read_thousands=read_thousands
        )
    )
    return output.publish(
        months, _write_spend, lines=supplier.get_undated_lines(ledger, prefixes)
    )


def _write_spend(months: DataFrame, folder: str) -> None:
    write_semicolon_csv(
        months.withColumn("period", format_period("period")).sortWithinPartitions(
            "period"
        ),
        folder,
    )


def run_article_stage(sheet: DataFrame, output: JobOutput) -> DataFrame:
    """Store and export the article master; quarantine entries without an article code."""
    return output.publish(
        articles.build_master(sheet),
        write_csv,
        entries=articles.get_rejected_entries(sheet),
    )


def validate_workbooks(decoded: DecodedWorkbooks, output: JobOutput) -> DataFrame:
    """Record each workbook's status in the ``workbooks`` table and quarantine invalid workbooks."""
    status_df = output.store("workbooks", sheets.inspect_workbooks(decoded.rows))
    output.quarantine("workbooks", sheets.get_invalid_workbooks(status_df))
    return status_df


def run_production_stage(
    cells: DataFrame,
    output: JobOutput,
    pattern: str = sheets.WORKBOOK_PATTERN,
    labour_columns: Sequence[int] = sheets.LABOUR_COLUMNS,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Store and export the article rows of valid workbooks. Invalid workbooks are skipped entirely and quarantined.

    ``cells`` may include the receipt rows of decoded files. The ``workbooks`` table records each workbook's status.
    """
    status_df = output.store("workbooks", sheets.inspect_workbooks(cells, pattern))
    production_df = transform(
        sheets.consolidate_workbooks(cells, status_df, labour_columns)
    )
    return output.publish(
        production_df,
        write_semicolon_csv,
        workbooks=sheets.get_invalid_workbooks(status_df),
    )


def decode_production_workbooks(
    files_df: DataFrame, output: JobOutput
) -> DecodedWorkbooks:
    """Decode and store the two required sheets of each production workbook in a file table."""
    workbooks = files_df.filter(file_name_matches(sheets.WORKBOOK_PATTERN))
    return store_cells(decode_workbooks(workbooks, sheets.PRODUCTION_SHEETS), output)


def clean_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefixes: Sequence[str] = purchases.INVOICE_PREFIXES,
) -> DataFrame:
    """Run the purchases stage: deduplicate ledger invoices, add their month and export them for the dashboard."""
    with JobOutput(spark, "clean_purchases", output_dir) as output:
        return run_purchases_stage(
            read_table(spark, data_dir, "purchase_ledger"), output, prefixes
        )


def monthly_supplier_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    handoff_dir: str | None = None,
    prefixes: Sequence[str] = supplier.VOUCHER_PREFIXES,
    read_thousands: bool = False,
) -> DataFrame:
    """Run the supplier stage: aggregate net monthly quantity and spend on paint, chemicals and equipment."""
    with JobOutput(spark, "monthly_supplier_spend", output_dir) as output:
        spend_df = run_supplier_stage(
            read_table(spark, data_dir, "supplier_ledger"),
            output,
            prefixes,
            read_thousands,
        )
        return publish_handoff(spend_df, "spend", handoff_dir, output)


def purchases_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    pattern: str = ledger_sheets.PURCHASE_PATTERN,
    prefixes: Sequence[str] = purchases.INVOICE_PREFIXES,
) -> DataFrame:
    """Run the purchases stage directly on the monthly workbooks, for vouchers missing from the ledger table."""
    with JobOutput(spark, "purchases_from_workbooks", output_dir) as output:
        ledger = ingest_purchase_workbooks(
            spark, data_dir, output.path("ingest"), folder, pattern
        )
        return run_purchases_stage(ledger, output, prefixes)


def supplier_spend_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    handoff_dir: str | None = None,
    pattern: str = ledger_sheets.SUPPLIER_PATTERN,
    sheet: str = ledger_sheets.SUPPLIER_SHEET,
    prefixes: Sequence[str] = supplier.VOUCHER_PREFIXES,
    read_thousands: bool = False,
) -> DataFrame:
    """Run the supplier stage directly on the monthly workbooks, for vouchers missing from the ledger table."""
    with JobOutput(spark, "supplier_spend_from_workbooks", output_dir) as output:
        staging_dir = output.path("ingest")
        ledger = ingest_supplier_workbooks(
            spark, data_dir, staging_dir, folder, pattern, sheet, read_thousands
        )
        return publish_handoff(
            run_supplier_stage(ledger, output, prefixes), "spend", handoff_dir, output
        )


def article_master(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    handoff_dir: str | None = None,
) -> DataFrame:
    """Run the article stage: build one row per article with its customer, piece area and line speed."""
    with JobOutput(spark, "article_master", output_dir) as output:
        master_df = run_article_stage(
            read_table(spark, data_dir, "article_sheet"), output
        )
        return publish_handoff(master_df, "articles", handoff_dir, output)


def consolidate_production(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    handoff_dir: str | None = None,
    pattern: str = sheets.WORKBOOK_PATTERN,
    labour_columns: Sequence[int] = sheets.LABOUR_COLUMNS,
) -> DataFrame:
    """Run the production stage on archived cells: build article rows with area, customer revenue and monthly labour."""
    with JobOutput(spark, "consolidate_production", output_dir) as output:
        result_df = run_production_stage(
            read_table(spark, data_dir, "sheet_cells"), output, pattern, labour_columns
        )
        return publish_handoff(result_df, "production", handoff_dir, output)


def consolidate_workbook_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    handoff_dir: str | None = None,
    pattern: str = sheets.WORKBOOK_PATTERN,
    labour_columns: Sequence[int] = sheets.LABOUR_COLUMNS,
) -> DataFrame:
    """Run the production stage on a folder of raw workbooks (default: the restored archive), skipping invalid files."""
    with JobOutput(spark, "consolidate_workbook_files", output_dir) as output:
        decoded = load_cells(
            data_dir, folder, pattern, output, sheets.PRODUCTION_SHEETS
        )
        result_df = run_production_stage(decoded.rows, output, pattern, labour_columns)
        return publish_handoff(result_df, "production", handoff_dir, output)


def quarantine_bad_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the status of each production workbook in the landing folder; quarantine those that fail to load."""
    with JobOutput(spark, "quarantine_bad_files", output_dir) as output:
        decoded = decode_production_workbooks(
            read_table(spark, data_dir, "workbook_files"), output
        )
        return validate_workbooks(decoded, output).select(
            "file_path", "status", "detail"
        )
