"""Header detection and pivoting of spreadsheet cells into rows, where the layout may differ per workbook.

Most functions take the cells of one sheet per workbook: ``file_path``, ``row_no``, ``col_no``, ``cell_value``.
No step requires a whole workbook in a single task. Long sheets are partitioned into row buckets (bands), and each
workbook's metadata is replicated to all of its bands.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    upper,
    when,
)

from marginloom.functions.numbers import null_to_zero
from marginloom.functions.text import all_of, any_of, strip
from marginloom.operators.frames import use_all_cores
from marginloom.operators.skew import rows_per_slice

MAX_BANDS = 1_024


def _band(df: DataFrame) -> Column:
    return pmod(
        floor(col("row_no") / rows_per_slice(df.sparkSession)), lit(MAX_BANDS)
    ).cast("int")


def _position(field: str, layout: str | None = None) -> Column:
    return col(f"{layout}.{field}_col" if layout else f"{field}_col")


def _header_index_aggregates(name: Column, headers: Mapping[str, str]) -> list[Column]:
    return [
        F.min(when(name == header, col("col_no"))).alias(f"{field}_col")
        for field, header in headers.items()
    ]


def first_row_layout(
    cells: DataFrame,
    headers: Mapping[str, str],
    read_name: Callable[[Column], Column] = strip,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return one layout row per workbook for sheets whose header is row 0.

    ``headers`` maps each field to its header name as normalized by ``read_name``. The layout holds ``header_row``,
    ``last_band``, the ``extra`` aggregates and ``<field>_col``: the leftmost matching column index, or null.
    """
    header_name = when(col("row_no") == 0, read_name(col("cell_value")))
    return (
        cells.withColumn("_name", header_name)
        .groupBy("file_path")
        .agg(
            F.max(_band(cells)).alias("last_band"),
            *_header_index_aggregates(col("_name"), headers),
            *extra,
        )
        .withColumn("header_row", lit(0))
    )


class HeaderRule(NamedTuple):
    """Header detection rule: use the first row with a cell matching ``marks``, falling back to row 0.

    ``name`` normalizes a cell's text to a header name, and ``headers`` maps each field to its header name.
    ``sheet`` restricts the rule to a single sheet.
    """

    headers: Mapping[str, str]
    name: Column
    marks: Column
    sheet: str | None = None


def find_layouts(
    cells: DataFrame,
    rules: Mapping[str, HeaderRule],
    keys: Sequence[str] = ("file_path",),
    **min_exprs: Column,
) -> DataFrame:
    """Compute each workbook's layout for every rule, and its minimum of each of ``min_exprs``, in a single pass.

    A layout is a struct like a row of ``first_row_layout`` plus ``marker_found``, or null if the sheet has no cells.
    Cells that match neither a marker nor a header are pre-aggregated into one group per sheet before the shuffle.
    """
    indexed_rules = list(enumerate(rules.values()))

    def select_by_rule(values: Iterable[Column]) -> Column:
        return coalesce(
            *(when(col("_rule") == index, value) for index, value in enumerate(values))
        )

    rule_matches = (
        when(col("sheet") == rule.sheet if rule.sheet else lit(True), i)
        for i, rule in indexed_rules
    )
    flagged = cells.withColumn("_rule", coalesce(*rule_matches)).withColumns(
        {
            "_name": select_by_rule(rule.name for _, rule in indexed_rules),
            "_marked": select_by_rule(rule.marks for _, rule in indexed_rules),
        }
    )
    all_headers = {
        f"_{i}_{field}": header
        for i, rule in indexed_rules
        for field, header in rule.headers.items()
    }
    candidate_row = when(
        col("_marked") | col("_name").isin(*all_headers.values()), col("row_no")
    )
    candidates = flagged.groupBy(*keys, "_rule", candidate_row.alias("_row")).agg(
        (count_if("_marked") > 0).alias("_marked"),
        F.max(_band(cells)).alias("last_band"),
        *_header_index_aggregates(col("_name"), all_headers),
        *(F.min(value).alias(name) for name, value in min_exprs.items()),
    )

    def build_layout(index: int, rule: HeaderRule) -> Column:
        in_scope = col("_rule") == index
        marker_row = when(in_scope & col("_marked"), col("_row"))
        last_band = when(in_scope, col("last_band"))
        fallback_priority = 2**31
        priority = coalesce(
            marker_row, when(in_scope & (col("_row") == 0), fallback_priority)
        )
        layout = struct(
            null_to_zero(F.min(marker_row)).alias("header_row"),
            F.min(marker_row).isNotNull().alias("marker_found"),
            *(
                min_by(_position(f"_{index}_{field}"), priority).alias(f"{field}_col")
                for field in rule.headers
            ),
            F.max(last_band).alias("last_band"),
        )
        return when(F.max(last_band).isNotNull(), layout)

    layouts = (
        build_layout(*entry).alias(name) for name, entry in zip(rules, indexed_rules)
    )
    return candidates.groupBy(*keys).agg(
        *layouts, *(F.min(name).alias(name) for name in min_exprs)
    )


def find_sheet_layout(cells: DataFrame, rule: HeaderRule) -> DataFrame:
    """Run ``find_layouts`` on one sheet per workbook and flatten the layout into top-level columns."""
    return find_layouts(cells, {"layout": rule}).select("file_path", "layout.*")


def has_columns(fields: Iterable[str]) -> Column:
    """Return whether the layout has a column for every field."""
    return all_of(_position(field).isNotNull() for field in fields)


def missing_headers(headers: Mapping[str, str], layout: str | None = None) -> Column:
    """Return the comma-separated headers missing from a flat layout or the ``layout`` struct; empty if none."""
    return concat_ws(
        ", ",
        *(
            when(_position(field, layout).isNull(), name)
            for field, name in headers.items()
        ),
    )


def join_by_band(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join cells to layouts on workbook and band, spreading long sheets across tasks. Layouts need ``last_band``."""
    join_keys = ["file_path", "band"]
    replicated_layouts = layouts.withColumn(
        "band", explode(sequence(lit(0), "last_band"))
    ).drop("last_band")
    return use_all_cores(cells.withColumn("band", _band(cells)), by=join_keys).join(
        replicated_layouts, join_keys
    )


def extract_data_rows(
    cells: DataFrame,
    layouts: DataFrame,
    fields: Iterable[str],
    passthrough_cols: Sequence[str] = (),
    makes_row: Column | None = None,
) -> DataFrame:
    """Pivot cells into one row of text fields per sheet row below the header, for the workbooks in ``layouts``.

    A row is emitted if it has a non-null cell matching ``makes_row``; by default, a cell in any field's column.
    The layout's ``passthrough_cols`` are copied to every row. The join and the pivot share one shuffle.
    """
    field_matches = {field: col("col_no") == _position(field) for field in fields}
    return (
        join_by_band(cells.filter(col("cell_value").isNotNull()), layouts)
        .filter(col("row_no") > col("header_row"))
        .filter(any_of(field_matches.values()) if makes_row is None else makes_row)
        .groupBy("file_path", "band", "row_no", *passthrough_cols)
        .agg(
            *(
                F.max(when(is_match, col("cell_value"))).alias(field)
                for field, is_match in field_matches.items()
            )
        )
        .drop("band")
    )


def labelled_row(label: str) -> Column:
    """Return the row number of a first-column cell matching ``label``, ignoring case and padding; otherwise null."""
    return when(
        (col("col_no") == 0) & (upper(strip(col("cell_value"))) == label.upper()),
        col("row_no"),
    )
