"""Exports for downstream consumers: the handoff file, the sorted report and the production history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marginloom.jobs.ingest import load_records, open_drop_folder
from marginloom.jobs.output import EXPORT_DIR, RESULT_TABLE, JobOutput
from marginloom.jobs.stages import validate_workbooks, decode_production_workbooks
from marginloom.operators.frames import union_by_name, use_all_cores
from marginloom.operators.ordering import with_row_number, sort_into_ranges
from marginloom.plans import handoff, sheets
from marginloom.plans.allocation import REPORT_COLUMNS, profitability, report_order
from marginloom.plans.production import (
    conform_consolidated,
    conform_handoff,
    conform_production,
)
from marginloom.session import run_concurrently
from marginloom.sources.delimited import (
    REGIONAL_SEPARATOR,
    read_csv_records,
    write_dashboard_csv,
    write_semicolon_csv,
)
from marginloom.sources.folders import file_name_matches
from marginloom.sources.tables import read_table
from marginloom.workspace import materialize

HISTORY_COLUMNS = (
    "source",
    "file_path",
    "period",
    "article",
    "customer_id",
    "customer",
    "m2",
    "revenue",
    "labour",
)


def write_regional_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the production handoff as semicolon-delimited CSV with decimal commas, and return the rows read back."""
    columns = ["row_id", *handoff.PRODUCTION_HEADERS]
    with JobOutput(spark, "write_regional_csv", output_dir) as output:
        production_df = read_table(spark, data_dir, "production_rows").select(*columns)
        output.export(
            use_all_cores(production_df, splits_per_core=0.5), write_semicolon_csv
        )
    exported_df = read_csv_records(
        spark,
        output.path(EXPORT_DIR),
        "*.csv",
        dict(zip(columns, columns)),
        REGIONAL_SEPARATOR,
    )
    return exported_df.select(*columns).withColumns(
        {name: col(name).cast("long") for name in ("row_id", "customer_id")}
    )


def sort_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the margin report sorted by month, customer name and article, and return it with line numbers.

    The report is sorted once. Each range partition is written to one file, so file name order preserves the sort.
    """
    with JobOutput(spark, "sort_report", output_dir) as output:
        sorted_df = sort_into_ranges(
            profitability(spark, data_dir, in_ranges=True), report_order(["row_id"])
        )
        output.export(sorted_df.select(*REPORT_COLUMNS), write_dashboard_csv)
        return with_row_number(sorted_df, "line_no").select(
            "line_no", "row_id", *REPORT_COLUMNS
        )


def union_production_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the four production sources into one history table with conformed keys, partitioned by month."""
    load_table = partial(read_table, spark, data_dir)
    output = JobOutput(spark, "union_production_sources", output_dir)

    def load_from_cells() -> DataFrame:
        cells_df = load_table("sheet_cells")
        inspected_df = materialize(sheets.inspect_workbooks(cells_df))
        return conform_consolidated(
            sheets.consolidate_workbooks(cells_df, inspected_df)
        )

    def load_from_workbooks() -> DataFrame:
        decoded = decode_production_workbooks(load_table("workbook_files"), output)
        inspected_df = validate_workbooks(decoded, output)
        return conform_consolidated(
            sheets.consolidate_workbooks(decoded.cells, inspected_df)
        )

    def load_from_csv() -> DataFrame:
        folder = open_drop_folder(
            spark,
            data_dir,
            "handoff_files",
            None,
            file_name_matches(handoff.PRODUCTION_FILE),
        )
        return conform_handoff(
            load_records(handoff.read_production_records, folder, "production", output)
        )

    loaders = {
        "rows": partial(conform_production, spark, data_dir),
        "cells": load_from_cells,
        "workbooks": load_from_workbooks,
        "csv": load_from_csv,
    }
    with output:
        named_dfs = zip(loaders, run_concurrently(spark, *loaders.values()))
        history_df = union_by_name(
            df.withColumn("source", lit(name)) for name, df in named_dfs
        )
        return output.store(
            RESULT_TABLE, history_df.select(*HISTORY_COLUMNS), partition_by="period"
        )
