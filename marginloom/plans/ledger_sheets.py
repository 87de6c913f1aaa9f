"""Parse the ERP's purchase and supplier ledgers: monthly workbooks whose headers vary in case, padding and order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    when,
)

from marginloom.functions.dates import parse_sheet_date
from marginloom.functions.numbers import parse_ledger_number, parse_number
from marginloom.functions.text import is_unnamed, normalize_header
from marginloom.operators import grids

# The file, sheet and header names of the ERP's exports. Purchase headers are given in normalized form.
PURCHASE_PATTERN = "COMPRAS_*"
PURCHASE_SHEET_INDEX = 0
PURCHASE_HEADERS = {
    "doc_no": "cpte.",
    "doc_date": "fecha",
    "contact": "contacto",
    "concept": "concepto",
    "net": "neto",
    "pay_terms": "cond._pago",
}
SUPPLIER_PATTERN = "PINTURA_*"
SUPPLIER_SHEET = "FACTURAS ND NC ANUAL"
SUPPLIER_HEADERS = {
    "doc_no": "CPTE.",
    "doc_date": "FECHA",
    "description": "DESCRIPCIÓN",
    "quantity": "CANT.",
    "amount": "TOTAL",
}


def find_purchase_layouts(cells: DataFrame) -> DataFrame:
    """Find the column positions in each purchase sheet, ignoring header case and padding."""
    return grids.first_row_layout(cells, PURCHASE_HEADERS, normalize_header)


def read_purchase_rows(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Union purchase sheets by column name, filling missing columns with null and keeping all non-empty rows."""
    rows = grids.extract_data_rows(
        cells, layouts, PURCHASE_HEADERS, makes_row=lit(True)
    )
    return rows.withColumns(
        {"doc_date": parse_sheet_date(col("doc_date")), "net": parse_number(col("net"))}
    )


def find_supplier_layouts(cells: DataFrame) -> DataFrame:
    """Find the column positions in each supplier sheet and record which columns have a header."""
    is_named = (col("row_no") == 0) & ~is_unnamed(col("cell_value"))
    named_columns = collect_set(when(is_named, col("col_no"))).alias("named_columns")
    return grids.first_row_layout(
        cells, SUPPLIER_HEADERS, read_name=lambda name: name, extra=[named_columns]
    )


def read_supplier_rows(
    cells: DataFrame, layouts: DataFrame, parse_thousands: bool = False
) -> DataFrame:
    """Parse supplier sheets that have all five columns, skipping rows with values only in unnamed columns."""
    valid_layouts = layouts.filter(grids.has_columns(SUPPLIER_HEADERS))
    in_named_column = array_contains("named_columns", col("col_no"))
    return grids.extract_data_rows(
        cells, valid_layouts, SUPPLIER_HEADERS, makes_row=in_named_column
    ).withColumns(
        {
            "doc_date": parse_sheet_date(col("doc_date")),
            "quantity": parse_ledger_number(col("quantity"), parse_thousands),
            "amount": parse_ledger_number(col("amount"), parse_thousands),
        }
    )


def file_faults(
    files: DataFrame, layouts: DataFrame, headers: dict[str, str]
) -> DataFrame:
    """Return the files that cannot be decoded or are missing the sheet or a column, each with the ``reason``."""
    missing = grids.missing_headers(headers)
    reason = coalesce(
        "error",
        when(col("header_row").isNull(), "the sheet is missing or empty"),
        when(missing != "", concat(lit("the header lacks "), missing)),
    )
    validation_results = files.join(layouts, "file_path", "left").select(
        "file_path", reason.alias("reason")
    )
    return validation_results.filter(col("reason").isNotNull())
