"""The three CSV files that each desk delivers to the integration stage: production, spend and articles.

Each reader returns all records with their parsed types. Invalid records have a rejection ``reason`` and their raw
text in ``record``; both columns are null for valid records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, to_json, when

from marginloom.functions.dates import DEFAULT_YEAR, parse_month_label, format_period
from marginloom.functions.numbers import parse_decimal_comma
from marginloom.functions.text import extract_first_match, strip
from marginloom.sources.delimited import REGIONAL_SEPARATOR, read_drop_folder_csv
from marginloom.sources.folders import DropFolder

# File names and their column-to-header mappings, in field order.
PRODUCTION_FILE = "production.csv"
PRODUCTION_HEADERS = {
    "month_label": "mes",
    "article": "articulo",
    "description": "descripcion",
    "customer_id": "cod_cliente",
    "customer": "cliente",
    "m2": "m2",
    "revenue": "ingresos",
    "labour": "cv_mod",
}
SPEND_FILE = "spend.csv"
SPEND_HEADERS = {
    "month_label": "MES",
    "paint_qty": "CANT_PINTURA",
    "paint": "TOTAL_PINTURA",
    "chemicals_qty": "CANT_QUIMICOS",
    "chemicals": "TOTAL_QUIMICOS",
    "equipment": "GASTOS_EN_EQUIPOS",
}
ARTICLES_FILE = "articles.csv"
ARTICLES_HEADERS = {
    "article": "articulo",
    "customer_id": "cod_cliente",
    "unit_m2": "m2_unidad",
    "line_speed": "velocidad",
}


def _with_rejection_reason(
    records: DataFrame,
    headers: dict[str, str],
    parsed: dict[str, Column],
    *errors: Column,
) -> DataFrame:
    field_count_error = when(col("malformed").isNotNull(), f"not {len(headers)} fields")
    raw_record = coalesce("malformed", to_json(struct(*headers)))
    flagged = records.withColumn("reason", coalesce(field_count_error, *errors))
    return flagged.withColumns(
        {"record": when(col("reason").isNotNull(), raw_record), **parsed}
    ).drop("malformed")


def read_production_records(folder: DropFolder) -> DataFrame:
    """Read production records, rejecting those with unparseable numbers so no value is silently lost or misread."""
    records = read_drop_folder_csv(
        folder, PRODUCTION_FILE, PRODUCTION_HEADERS, REGIONAL_SEPARATOR
    )
    records = records.withColumn("customer_id", nullif(col("customer_id"), lit("nan")))
    parsed = {
        "customer_id": extract_first_match(
            col("customer_id"), r"\A([0-9]{1,18})(?:\.0)?\z"
        ).cast("long"),
        **{
            name: parse_decimal_comma(col(name)) for name in ("m2", "revenue", "labour")
        },
    }
    errors = (
        when(col(name).isNotNull() & value.isNull(), f"junk in {name}")
        for name, value in parsed.items()
    )
    return _with_rejection_reason(records, PRODUCTION_HEADERS, parsed, *errors)


def read_spend_records(folder: DropFolder) -> DataFrame:
    """Read spend records. An unparseable number becomes null, leaving the record's other values usable."""
    records = read_drop_folder_csv(
        folder, SPEND_FILE, SPEND_HEADERS, REGIONAL_SEPARATOR
    )
    parsed = {
        name: parse_decimal_comma(col(name))
        for name in SPEND_HEADERS
        if name != "month_label"
    }
    return _with_rejection_reason(records, SPEND_HEADERS, parsed)


def read_article_records(folder: DropFolder) -> DataFrame:
    """Read article records as strings to preserve leading zeros in codes."""
    return _with_rejection_reason(
        read_drop_folder_csv(folder, ARTICLES_FILE, ARTICLES_HEADERS),
        ARTICLES_HEADERS,
        {},
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter(col("reason").isNull()).drop("reason", "record")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records with their source file and rejection reason."""
    return records.filter(col("reason").isNotNull()).select(
        "file_path", "record", "reason"
    )


def sum_desk_spend(
    spend_records: DataFrame, default_year: int = DEFAULT_YEAR
) -> DataFrame:
    """Sum monthly paint and chemicals spend across all desks. A total is null if no desk reported a value."""
    period = parse_month_label(col("month_label"), default_year).alias("period")
    return spend_records.groupBy(period).agg(
        F.sum("paint").alias("paint"), F.sum("chemicals").alias("chemicals")
    )


def _rename_to_headers(df: DataFrame, headers: dict[str, str]) -> DataFrame:
    return df.select(*headers).toDF(*headers.values())


def as_production_records(consolidated: DataFrame) -> DataFrame:
    """Convert consolidated rows to the production file schema. Non-numeric customer codes are left empty."""
    customer_id = extract_first_match(strip(col("customer_code")), r"\A([0-9]{1,18})\z")
    formatted = consolidated.withColumns(
        {"month_label": format_period("period"), "customer_id": customer_id}
    )
    return _rename_to_headers(formatted, PRODUCTION_HEADERS)


def as_spend_records(months: DataFrame) -> DataFrame:
    """Convert monthly spend to the spend file schema."""
    return _rename_to_headers(
        months.withColumn("month_label", format_period("period")), SPEND_HEADERS
    )


def as_article_records(master: DataFrame) -> DataFrame:
    """Convert the article master to the articles file schema."""
    return _rename_to_headers(master, ARTICLES_HEADERS)
