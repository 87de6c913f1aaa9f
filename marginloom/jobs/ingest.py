"""Ingest spreadsheets and CSV files from a drop folder into typed tables.

Each job reads from ``folder``. If it is omitted, the job first restores the required files from the archived drop
folder in ``data_dir``.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, monotonically_increasing_id

from marginloom.jobs.output import RESULT_TABLE, JobOutput
from marginloom.plans import article_sheets, handoff, ledger_sheets
from marginloom.plans.articles import known_articles
from marginloom.sources.folders import (
    DropFolder,
    file_name_matches,
    small_file_settings,
)
from marginloom.sources.tables import read_table
from marginloom.sources.workbooks import DecodedWorkbooks, decode_workbooks


def open_drop_folder(
    spark: SparkSession,
    data_dir: str,
    archive: str,
    folder: str | None,
    file_filter: Column,
) -> DropFolder:
    """Return the matching files in ``folder`` if given; otherwise restore them from ``archive`` to a new folder."""
    if folder:
        return DropFolder.walk(spark, folder).only(file_filter)
    return DropFolder.restore(read_table(spark, data_dir, archive).filter(file_filter))


def store_cells(decoded_df: DataFrame, output: JobOutput) -> DecodedWorkbooks:
    """Store a ``decode_workbooks`` result as the ``cells`` table, so that each file is decoded only once."""
    stored_df = output.store(
        "cells",
        decoded_df,
        files_found=count_if(isnull("sheet")),
        files_undecodable=count("error"),
    )
    return DecodedWorkbooks(stored_df)


def load_cells(
    data_dir: str,
    folder: str | None,
    pattern: str,
    output: JobOutput,
    sheets: Collection[str | int] | None = None,
) -> DecodedWorkbooks:
    """Decode and store the workbooks in the drop folder whose names match ``pattern``."""
    files = open_drop_folder(
        output.spark, data_dir, "workbook_files", folder, file_name_matches(pattern)
    )
    return store_cells(decode_workbooks(files, sheets), output)


def load_records(
    read_records: Callable[[DropFolder], DataFrame],
    folder: DropFolder,
    name: str,
    output: JobOutput,
) -> DataFrame:
    """Parse one type of CSV handoff once, quarantine invalid records and return valid ones with a ``record_id``."""
    with small_file_settings(output.spark):
        records_df = read_records(folder).withColumn(
            "record_id", monotonically_increasing_id()
        )
        stored_df = output.store(f"records/{name}", records_df)
    output.quarantine(name, handoff.get_rejected_records(stored_df))
    return handoff.get_valid_records(stored_df)


def _log_file_errors(errors_df: DataFrame, output: JobOutput) -> None:
    output.store("file_faults", errors_df)
    output.warn_if_any(
        "file_faults",
        f"files are undecodable or incomplete, see {output.path('file_faults')}",
    )


def extract_purchase_ledger(decoded: DecodedWorkbooks, output: JobOutput) -> DataFrame:
    """Extract typed rows from decoded purchase sheets, and log any file errors."""
    layouts = ledger_sheets.find_purchase_layouts(decoded.cells)
    _log_file_errors(
        ledger_sheets.file_faults(
            decoded.files, layouts, ledger_sheets.PURCHASE_HEADERS
        ),
        output,
    )
    return ledger_sheets.read_purchase_rows(decoded.cells, layouts)


def extract_supplier_ledger(
    decoded: DecodedWorkbooks, output: JobOutput, read_thousands: bool
) -> DataFrame:
    """Extract typed rows from decoded supplier sheets, and log any file errors."""
    layouts = ledger_sheets.find_supplier_layouts(decoded.cells)
    _log_file_errors(
        ledger_sheets.file_faults(
            decoded.files, layouts, ledger_sheets.SUPPLIER_HEADERS
        ),
        output,
    )
    return ledger_sheets.read_supplier_rows(decoded.cells, layouts, read_thousands)


def extract_article_entries(files: DropFolder, output: JobOutput) -> DataFrame:
    """Extract numbered entries from the first sheet of each article list, and log any file errors."""
    decoded = store_cells(
        decode_workbooks(files, [article_sheets.ARTICLE_SHEET_INDEX]), output
    )
    layouts = article_sheets.find_article_layouts(decoded.cells)
    _log_file_errors(
        ledger_sheets.file_faults(
            decoded.files, layouts, article_sheets.ARTICLE_HEADERS
        ),
        output,
    )
    return article_sheets.read_entries(decoded.cells, layouts, files.listing)


def scan_cell_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Decode every file in the drop folder, regardless of name, into one table of cells and their coordinates."""
    with JobOutput(spark, "scan_cell_grid", output_dir) as output:
        decoded = load_cells(data_dir, folder, "*", output)
        output.quarantine("files", decoded.failures)
        return decoded.cells


def ingest_legacy_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Decode legacy ERP exports into a table of cells and their coordinates.

    The format is detected from the file content. Only corrupt files are quarantined.
    """
    with JobOutput(spark, "ingest_legacy_workbooks", output_dir) as output:
        files = open_drop_folder(
            spark, data_dir, "legacy_files", folder, file_name_matches("*")
        )
        decoded = store_cells(decode_workbooks(files, legacy=True), output)
        output.quarantine("files", decoded.failures)
        return decoded.cells


def ingest_purchase_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    pattern: str = ledger_sheets.PURCHASE_PATTERN,
) -> DataFrame:
    """Combine the monthly purchase workbooks into one typed ledger, and log any file errors."""
    with JobOutput(spark, "ingest_purchase_workbooks", output_dir) as output:
        decoded = load_cells(
            data_dir, folder, pattern, output, [ledger_sheets.PURCHASE_SHEET_INDEX]
        )
        return output.store(RESULT_TABLE, extract_purchase_ledger(decoded, output))


def ingest_supplier_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    pattern: str = ledger_sheets.SUPPLIER_PATTERN,
    sheet: str = ledger_sheets.SUPPLIER_SHEET,
    read_thousands: bool = False,
) -> DataFrame:
    """Load ``sheet`` from the paint supplier's workbooks into a typed ledger, and log any file errors."""
    with JobOutput(spark, "ingest_supplier_workbooks", output_dir) as output:
        decoded = load_cells(data_dir, folder, pattern, output, [sheet])
        return output.store(
            RESULT_TABLE, extract_supplier_ledger(decoded, output, read_thousands)
        )


def ingest_article_workbook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    pattern: str = article_sheets.ARTICLE_PATTERN,
) -> DataFrame:
    """Load the article list spreadsheets into the entries used to build the article master."""
    with JobOutput(spark, "ingest_article_workbook", output_dir) as output:
        files = open_drop_folder(
            spark,
            data_dir,
            "article_files",
            folder,
            file_name_matches(pattern, any_case=True),
        )
        return output.store(RESULT_TABLE, extract_article_entries(files, output))


def scan_regional_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read the production handoff CSVs (semicolon-delimited, decimal commas) and quarantine invalid records."""
    with JobOutput(spark, "scan_regional_csv", output_dir) as output:
        files = open_drop_folder(
            spark,
            data_dir,
            "handoff_files",
            folder,
            file_name_matches(handoff.PRODUCTION_FILE),
        )
        return load_records(
            handoff.read_production_records, files, "production", output
        ).drop("record_id")


def scan_article_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read the article handoff CSVs and return the distinct article keys used by the coverage check."""
    with JobOutput(spark, "scan_article_csv", output_dir) as output:
        files = open_drop_folder(
            spark,
            data_dir,
            "handoff_files",
            folder,
            file_name_matches(handoff.ARTICLES_FILE),
        )
        records_df = load_records(
            handoff.read_article_records, files, "articles", output
        )
        return output.store(RESULT_TABLE, known_articles(records_df))
