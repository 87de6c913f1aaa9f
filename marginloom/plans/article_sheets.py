"""Parse each desk's article list: a spreadsheet whose header row is at a variable offset below the title rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from marginloom.functions.numbers import parse_decimal_comma
from marginloom.functions.text import extract_first_match, strip
from marginloom.operators import grids
from marginloom.operators.ordering import with_row_number, sort_into_ranges

# Article list file and header names, in upper case; both are matched case-insensitively.
ARTICLE_PATTERN = "ART_POR_CLIENTE.XLSX"
ARTICLE_SHEET_INDEX = 0
ARTICLE_HEADERS = {
    "article": "ARTICULO",
    "description": "DESCRIPCIÓN",
    "customer_id": "CLIENTE",
    "unit_m2": "M2 UNIDAD",
    "line_speed": "VELOCIDAD",
}


def find_article_layouts(cells: DataFrame) -> DataFrame:
    """Find the column positions in each article list. The header is the first row with the article column name."""
    header = upper(strip(col("cell_value")))
    return grids.find_sheet_layout(
        cells,
        grids.HeaderRule(ARTICLE_HEADERS, header, header == ARTICLE_HEADERS["article"]),
    )


def read_entries(
    cells: DataFrame, layouts: DataFrame, file_listing: DataFrame
) -> DataFrame:
    """Parse typed entries from the lists that have a header, numbering them from 1 in load order.

    ``file_listing`` provides each file's ``modified_at``. Unparseable values and missing columns become null;
    article codes are left unchanged.
    """
    load_times = file_listing.select("file_path", col("modified_at").alias("loaded_at"))
    valid_layouts = layouts.filter("marker_found").join(load_times, "file_path")
    entries = grids.extract_data_rows(
        cells, valid_layouts, ARTICLE_HEADERS, ["loaded_at"]
    ).withColumns(
        {
            "customer_id": extract_first_match(
                strip(col("customer_id")), r"\A([0-9]{1,18})(?:\.0)?\z"
            ).cast("long"),
            "unit_m2": parse_decimal_comma(col("unit_m2")),
            "line_speed": parse_decimal_comma(col("line_speed")),
        }
    )
    order = ["loaded_at", "file_path", "row_no"]
    return with_row_number(sort_into_ranges(entries, order), "entry_id").select(
        "entry_id", *ARTICLE_HEADERS, *order
    )
