"""Parse monthly production workbooks: painted area from one sheet, revenue and labour from the income statement.

Each transformation is a single plan over the cells of all workbooks. A workbook never affects another's rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    length,
    lit,
    struct,
    upper,
    when,
)

from marginloom.functions.dates import period_from_file_name
from marginloom.functions.keys import drop_float_suffix, numeric_article
from marginloom.functions.numbers import TOTAL, null_to_zero, parse_number, total
from marginloom.functions.text import base_name, strip
from marginloom.operators import grids
from marginloom.operators.frames import filter_parsed_not_null
from marginloom.operators.skew import HotKeys
from marginloom.sources.folders import file_name_matches
from marginloom.sources.tables import read_table
from marginloom.workspace import materialize

# The file, sheet, header and row names that the ERP gives a production workbook.
WORKBOOK_PATTERN = "ER_*-*_SUPERFICIE.XLS*"
AREA_SHEET = "SUP_PINTADA"
AREA_HEADERS = {
    "article": "ARTICULO",
    "description": "DESCRIPCIÓN",
    "customer_code": "CLIENTE",
    "customer": "NOMBRE",
    "m2": "TOTAL SUP.",
}
STATEMENT_SHEET = "ESTADO_DE_RESULTADO"
STATEMENT_HEADERS = {"customer": "CLIENTE", "malbec": "MALBEC", "neto": "NETO"}
STATEMENT_MARKER = "MALBEC"
LABOUR_LABEL = "MOD"
LABOUR_COLUMNS = (2, 3)

PRODUCTION_SHEETS = (AREA_SHEET, STATEMENT_SHEET)
STATUS_OK = "ok"

CONSOLIDATED_SCHEMA = """
    file_path string, row_no int, period date, article string, description string, customer_code string,
    customer string, m2 decimal(18,4), revenue decimal(38,4), labour decimal(38,4)"""


def filter_by_sheet(cells: DataFrame, sheet_name: str) -> DataFrame:
    """Return the cells of the named sheet in each workbook."""
    return cells.filter(col("sheet") == sheet_name)


def find_area_layouts(cells: DataFrame) -> DataFrame:
    """Find the positions of the five required columns in each workbook's area sheet."""
    return grids.first_row_layout(filter_by_sheet(cells, AREA_SHEET), AREA_HEADERS)


def _header_rules() -> dict[str, grids.HeaderRule]:
    header_name = strip(col("cell_value"))
    contains_marker = upper("cell_value").contains(STATEMENT_MARKER)
    return {
        "area": grids.HeaderRule(
            AREA_HEADERS, when(col("row_no") == 0, header_name), lit(False), AREA_SHEET
        ),
        "statement": grids.HeaderRule(
            STATEMENT_HEADERS, header_name, contains_marker, STATEMENT_SHEET
        ),
    }


def _labour_row() -> Column:
    return when(col("sheet") == STATEMENT_SHEET, grids.labelled_row(LABOUR_LABEL))


def find_statement_layouts(cells: DataFrame) -> DataFrame:
    """Find the header row and the three required columns in each income statement, skipping any title rows."""
    return grids.find_sheet_layout(
        filter_by_sheet(cells, STATEMENT_SHEET), _header_rules()["statement"]
    )


def _parse_area_fields(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"article": numeric_article(col("article")), "m2": parse_number(col("m2"))}
    )


def read_area_rows(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse the rows of area sheets that have all five required columns. Article ``0`` marks a total row."""
    valid_layouts = layouts.filter(grids.has_columns(AREA_HEADERS))
    rows = _parse_area_fields(
        grids.extract_data_rows(
            filter_by_sheet(cells, AREA_SHEET), valid_layouts, AREA_HEADERS
        )
    )
    return rows.withColumn("customer_code", drop_float_suffix(col("customer_code")))


def read_statement_lines(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse the lines of statements that have all three required columns. ``amount`` is ``malbec`` plus ``neto``.

    The customer column also contains labels, so ``customer_code`` remains a string.
    """
    valid_layouts = layouts.filter(grids.has_columns(STATEMENT_HEADERS))
    lines = grids.extract_data_rows(
        filter_by_sheet(cells, STATEMENT_SHEET), valid_layouts, STATEMENT_HEADERS
    ).select(
        "file_path",
        "row_no",
        drop_float_suffix(col("customer")).alias("customer_code"),
        null_to_zero(parse_number(col("malbec"))).alias("malbec"),
        null_to_zero(parse_number(col("neto"))).alias("neto"),
    )
    return lines.withColumn("amount", (col("malbec") + col("neto")).cast(TOTAL))


def sum_customer_revenue(lines: DataFrame) -> DataFrame:
    """Sum statement amounts by workbook and customer code."""
    return (
        lines.filter(col("customer_code").isNotNull())
        .groupBy("file_path", "customer_code")
        .agg(total("amount").alias("revenue"), count("*").alias("line_count"))
    )


def read_labour(
    cells: DataFrame, labour_columns: Sequence[int] = LABOUR_COLUMNS
) -> DataFrame:
    """Read each workbook's labour cost by column position from its statement's first labour row, defaulting to 0."""
    label_rows = cells.groupBy("file_path").agg(F.min(_labour_row()).alias("row_no"))
    amount_cells = filter_by_sheet(cells, STATEMENT_SHEET).filter(
        col("col_no").isin(*labour_columns)
    )
    return (
        label_rows.join(amount_cells, ["file_path", "row_no"], "left")
        .groupBy("file_path", col("row_no").alias("label_row"))
        .agg(total(parse_number(col("cell_value"))).alias("labour"))
    )


def inspect_workbooks(cells: DataFrame, pattern: str = WORKBOOK_PATTERN) -> DataFrame:
    """Return one row per matching workbook with both layouts, ``label_row`` and the first failed check's ``status``.

    ``cells`` is scanned once. It may include per-file decode status rows, where an ``error`` marks the file unreadable.
    """

    def build_status(status: str, *detail: Column) -> Column:
        return struct(lit(status).alias("status"), concat(*detail).alias("detail"))

    def validate_sheet(name: str, rule: grids.HeaderRule) -> Column:
        missing = grids.missing_headers(rule.headers, name)
        sheet_error = build_status(
            f"no_{name}_sheet", lit(f"no cell in a sheet named {rule.sheet}")
        )
        columns_error = build_status(
            f"{name}_columns", lit(f"the header of {rule.sheet} lacks "), missing
        )
        return when(col(name).isNull(), sheet_error).when(missing != "", columns_error)

    rules = _header_rules()
    null_string = lit(None).cast("string")
    validation_result = coalesce(
        when(col("error").isNotNull(), build_status("unreadable", col("error"))),
        *(validate_sheet(name, rule) for name, rule in rules.items()),
        build_status(STATUS_OK, null_string),
    )
    cells = (
        cells if "error" in cells.columns else cells.withColumn("error", null_string)
    )
    layouts = grids.find_layouts(
        cells, rules, ["file_path", "error"], label_row=_labour_row()
    )
    # Match file names once per workbook. A plain filter would be pushed down to the scan and run once per cell.
    validated = layouts.withColumn(
        "verdict", when(file_name_matches(pattern), validation_result)
    )
    last_band = greatest(*(f"{name}.last_band" for name in rules)).alias("last_band")
    period = period_from_file_name(col("file_path")).alias("period")
    return filter_parsed_not_null(validated, "verdict").select(
        "file_path", period, "verdict.*", *rules, "label_row", last_band
    )


def get_invalid_workbooks(inspected: DataFrame) -> DataFrame:
    """Return the workbooks that failed validation, with their ``status`` and ``reason``."""
    return inspected.filter(col("status") != STATUS_OK).select(
        "file_path", "status", col("detail").alias("reason")
    )


def read_sheet_rows(
    cells: DataFrame,
    inspected: DataFrame,
    labour_columns: Sequence[int] = LABOUR_COLUMNS,
) -> DataFrame:
    """Extract the rows of both sheets from valid workbooks in a single pass over the cells.

    ``is_area`` marks article rows, whose fields remain strings. ``revenue`` is set on statement lines with a
    ``customer_code``, and ``labour`` on the labour row. Every row includes ``period`` and ``band``.
    """
    row_no = col("row_no")
    col_no = col("col_no")
    value = col("cell_value")
    is_area = col("is_area")
    area = col("area")
    statement = col("statement")
    is_article = is_area & (row_no > area.header_row)
    is_statement_line = ~is_area & (row_no > statement.header_row)
    text_conditions = {
        field: is_article & (col_no == area[f"{field}_col"]) for field in AREA_HEADERS
    }
    text_conditions["customer_code"] |= is_statement_line & (
        col_no == statement.customer_col
    )
    amount_conditions = {
        "revenue": is_statement_line
        & col_no.isin(statement.malbec_col, statement.neto_col),
        "labour": ~is_area
        & (row_no == col("label_row"))
        & col_no.isin(*labour_columns),
    }
    non_null_cells = cells.filter(
        col("sheet").isin(*PRODUCTION_SHEETS) & value.isNotNull()
    )
    cells_with_layout = grids.join_by_band(
        non_null_cells, inspected.filter(col("status") == STATUS_OK)
    )
    field_no = coalesce(
        *(when(condition, i) for i, condition in enumerate(text_conditions.values()))
    )
    code = col("customer_code")
    return (
        cells_with_layout.withColumn("is_area", col("sheet") == AREA_SHEET)
        .withColumns({"field_no": field_no, **amount_conditions})
        .withColumn("number", when(col("revenue") | col("labour"), parse_number(value)))
        .filter(~is_area | col("field_no").isNotNull())
        .groupBy("file_path", "band", "is_area", "row_no", "period")
        .agg(
            *(
                F.max(when(col("field_no") == i, value)).alias(field)
                for i, field in enumerate(text_conditions)
            ),
            *(
                F.sum(when(col(name), col("number"))).alias(name)
                for name in amount_conditions
            ),
        )
        .withColumns(
            {
                "customer_code": drop_float_suffix(code),
                "revenue": when(code.isNotNull(), col("revenue")),
            }
        )
    )


def consolidate_workbooks(
    cells: DataFrame,
    inspected: DataFrame,
    labour_columns: Sequence[int] = LABOUR_COLUMNS,
) -> DataFrame:
    """Return article rows with their area, customer revenue and monthly labour cost.

    Rows of a single-band workbook are already colocated, so window sums add the totals without a join. The rare
    multi-band workbook is aggregated and joined back with its hot keys salted. Materialize ``inspected`` first, as it
    is read multiple times.
    """
    keys_by_measure = {
        "labour": ["file_path"],
        "revenue": ["file_path", "customer_code"],
    }
    rows = read_sheet_rows(
        cells, inspected.filter(col("last_band") == 0), labour_columns
    )
    for name, keys in keys_by_measure.items():
        rows = rows.withColumn(
            name, F.sum(name).over(Window.partitionBy("band", *keys))
        )
    if not (multi_band_workbooks := inspected.filter(col("last_band") > 0)).isEmpty():
        joined = multi_band_rows = materialize(
            read_sheet_rows(cells, multi_band_workbooks, labour_columns)
        )
        for name, keys in keys_by_measure.items():
            totals = multi_band_rows.groupBy(*keys).agg(F.sum(name).alias(name))
            joined = HotKeys.estimate(multi_band_rows, keys).join(
                joined.drop(name), totals, ["row_no"], "left"
            )
        rows = rows.unionByName(joined)
    measures = (
        null_to_zero(name).cast(TOTAL).alias(name) for name in ("revenue", "labour")
    )
    return _parse_area_fields(
        rows.filter("is_area").select(
            "file_path", "row_no", "period", *AREA_HEADERS, *measures
        )
    )


def list_workbooks(files: DataFrame, pattern: str = WORKBOOK_PATTERN) -> DataFrame:
    """List production workbooks, including unreadable ones, with the period parsed from each file name."""
    return files.filter(file_name_matches(pattern)).select(
        "file_path",
        base_name(col("file_path")).alias("file_name"),
        period_from_file_name(col("file_path")).alias("period"),
        length("content").cast("long").alias("size_bytes"),
    )


def discover_workbooks(
    spark: SparkSession, data_dir: str, pattern: str = WORKBOOK_PATTERN
) -> DataFrame:
    """List the monthly production workbooks in the drop folder."""
    return list_workbooks(read_table(spark, data_dir, "workbook_files"), pattern)


def area_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the painted-area rows of every archived workbook, resolving columns by header name."""
    cells = read_table(spark, data_dir, "sheet_cells")
    return read_area_rows(cells, find_area_layouts(cells))


def detect_header_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the header row and required column positions in each archived income statement."""
    return find_statement_layouts(read_table(spark, data_dir, "sheet_cells")).drop(
        "last_band"
    )


def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the lines of every archived income statement."""
    cells = read_table(spark, data_dir, "sheet_cells")
    return read_statement_lines(cells, find_statement_layouts(cells))


def revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total statement revenue by workbook and customer."""
    return sum_customer_revenue(statement_lines(spark, data_dir))


def workbook_labour(
    spark: SparkSession, data_dir: str, labour_columns: Sequence[int] = LABOUR_COLUMNS
) -> DataFrame:
    """Load the monthly labour cost from each archived workbook."""
    return read_labour(read_table(spark, data_dir, "sheet_cells"), labour_columns)
