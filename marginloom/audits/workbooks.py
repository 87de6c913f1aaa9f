"""Checks for data quality issues in the production workbooks that consolidation would silently ignore."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    length,
    sha2,
    sort_array,
    struct,
    unhex,
)

from marginloom.functions.keys import numeric_article
from marginloom.functions.numbers import total
from marginloom.functions.text import is_blank, is_unnamed, normalize_header, strip
from marginloom.operators.skew import salted_join
from marginloom.plans import sheets
from marginloom.sources.tables import read_table
from marginloom.workspace import materialize


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return every non-empty file that has a byte-identical duplicate, treating the earliest copy as the original.

    Contents are read once and compared by SHA-256, so only digests are shuffled.
    """
    digests = materialize(
        files.filter(length("content") > 0).select(
            "file_path", "modified_at", unhex(sha2("content", 256)).alias("digest")
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(struct("modified_at", "file_path"))["file_path"].alias(
                "original_path"
            ),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    return salted_join(digests, originals, ["digest"], ["file_path"]).select(
        "file_path", "original_path", "copies"
    )


def count_layouts(cells: DataFrame, sheet: str = sheets.AREA_SHEET) -> DataFrame:
    """Count the workbooks that use each distinct header layout of a sheet. Only the header rows are aggregated."""
    value = col("cell_value")
    is_header = (col("row_no") == 0) & ~is_blank(value) & ~is_unnamed(strip(value))
    header = sort_array(
        collect_list(struct("col_no", normalize_header(value).alias("name")))
    )
    return (
        sheets.filter_by_sheet(cells, sheet)
        .filter(is_header)
        .groupBy("file_path")
        .agg(array_join(header["name"], "|").alias("layout"))
        .groupBy("layout")
        .agg(count("*").alias("workbooks"), F.min("file_path").alias("example_path"))
    )


def find_unallocated_revenue(cells: DataFrame) -> DataFrame:
    """Return revenue for customers with no article row in the same workbook, for workbooks that can be consolidated."""
    sheet_rows = sheets.read_sheet_rows(
        cells, materialize(sheets.inspect_workbooks(cells))
    )
    customers = materialize(
        sheet_rows.groupBy("file_path", "period", "customer_code").agg(
            total("revenue").alias("revenue"),
            F.max("is_area").alias("listed"),
            F.max(col("is_area") & (numeric_article(col("article")) != "0")).alias(
                "painted"
            ),
        )
    )
    is_billed = col("customer_code").rlike(r"\A[0-9]+\z") & (col("revenue") != 0)
    unallocated_df = customers.filter(is_billed & ~col("painted")).drop(
        "listed", "painted"
    )
    files_with_area_rows = customers.filter("listed").select("file_path").distinct()
    return salted_join(
        unallocated_df,
        files_with_area_rows,
        ["file_path"],
        ["customer_code"],
        "left_semi",
    )


def duplicate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte-identical files in the drop folder, which consolidation would double-count."""
    return find_duplicate_files(read_table(spark, data_dir, "workbook_files"))


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the area sheets' header layouts, to detect schema drift before it causes workbooks to be dropped."""
    return count_layouts(read_table(spark, data_dir, "sheet_cells"))


def unallocated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue excluded from the report because nothing was painted for the billed customer."""
    return find_unallocated_revenue(read_table(spark, data_dir, "sheet_cells"))
