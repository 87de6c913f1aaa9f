"""Input tables and their declared schemas. Each is a ``<name>.parquet`` file or directory in the data directory."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from marginloom.sources.filesystem import move_to_backup

_FILE_TABLE_SCHEMA = "file_path string, modified_at timestamp_ntz, content binary"

SCHEMAS = {
    "production_rows": """
        row_id bigint, source_file string, month_label string, article string, description string,
        customer_id bigint, customer string, m2 decimal(18,4), revenue decimal(18,4), labour decimal(18,4),
        loaded_at timestamp_ntz""",
    "article_sheet": """
        entry_id bigint, article string, description string, customer_id bigint, unit_m2 decimal(18,4),
        line_speed decimal(18,4), loaded_at timestamp_ntz""",
    "supplier_ledger": """
        doc_no string, doc_date string, description string, quantity string, amount string,
        source_file string, loaded_at timestamp_ntz""",
    "purchase_ledger": """
        doc_no string, doc_date string, net decimal(18,4), contact string, concept string,
        source_file string, loaded_at timestamp_ntz""",
    "sheet_cells": "file_path string, sheet string, sheet_idx int, row_no int, col_no int, cell_value string",
    "workbook_files": _FILE_TABLE_SCHEMA,
    "handoff_files": _FILE_TABLE_SCHEMA,
    "legacy_files": _FILE_TABLE_SCHEMA,
    "article_files": _FILE_TABLE_SCHEMA,
    "material_issues": """
        issue_id bigint, issued_on date, description string, article string, quantity decimal(18,4),
        loaded_at timestamp_ntz""",
    "control_totals": "cost_centre string, period date, metric string, expected decimal(18,4)",
    "product_labels": "description string, category string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name}; the tables are {', '.join(SCHEMAS)}")
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using the schema stored in its Parquet files.

    Applying the declared schema would silently fill a missing column with nulls instead of causing an error.
    """
    return spark.read.parquet(table_path(data_dir, name))


def store_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Back up any existing table at ``path``, write ``df`` there as Parquet, and read it back."""
    move_to_backup(df.sparkSession, path)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
