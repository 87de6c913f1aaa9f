"""Tests for job outputs, failure handling and restarts. The malformed input data is synthetic."""

import csv
import io
import re
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marginloom.catalog import build_sql_statement
from marginloom.cli import main
from marginloom.jobs import stages
from marginloom.jobs.close import full_close_job
from marginloom.jobs.exports import sort_report, union_production_sources
from marginloom.jobs.integration import profitability_job
from marginloom.operators.frames import MissingColumnsError
from marginloom.plans.allocation import REPORT_COLUMNS
from marginloom.plans.ledger_sheets import SUPPLIER_HEADERS, SUPPLIER_SHEET
from marginloom.sources.tables import SCHEMAS
from tests.comparing import (
    assert_matches_reference_sql,
    assert_rows_equal,
    connect_duckdb,
    read_exported_records,
    read_parquet_columns,
    summary,
)
from tests.spreadsheets import (
    AREA_HEADER,
    extract_cells_with_regex,
    make_production_sheets,
    make_workbook,
)
from tests.tables import (
    make_file_table_rows,
    make_arrow_table,
    read_rows,
    write_folder,
    write_tables,
)

JANUARY = date(2026, 1, 1)
SHEETS = make_production_sheets(
    articles=[
        [371, "Panel", 1.0, "Alfa", 10.005],
        [372.9, "Tapa", 2, "Beta", 30],
        ["TOTAL", None, None, None, 40],
    ],
    statement=[
        [1, "Alfa", 100, 700],
        [1.0, "Alfa", None, 200],
        [" mod", None, 50, 150],
        ["MOD", None, 9, 9],
    ],
)
WORKBOOKS = {
    "ok/ER_01-2026_SUPERFICIE.XLSX": make_workbook(SHEETS),
    "unreadable/ER_01-2026_SUPERFICIE.XLSX": b"",
    "no_area_sheet/ER_01-2026_SUPERFICIE.XLSX": make_workbook(
        {**SHEETS, "SUP_PINTADA": []}
    ),
    "area_columns/ER_01-2026_SUPERFICIE.XLSX": make_workbook(
        {"SUP_PINTADA": [AREA_HEADER[:4]]}
    ),
    "no_statement_sheet/ER_01-2026_SUPERFICIE.XLSX": make_workbook(
        {"SUP_PINTADA": SHEETS["SUP_PINTADA"]}
    ),
    "statement_columns/ER_01-2026_SUPERFICIE.XLSX": make_workbook(
        {
            **SHEETS,
            "ESTADO_DE_RESULTADO": [["Ventas Malbec"], *SHEETS["ESTADO_DE_RESULTADO"]],
        }
    ),
}


@pytest.fixture
def inputs(spark, tmp_path):
    invoices = [
        ("FC-1", "2026-01-05"),
        ("FC-2", "2026-01-05"),
        ("FC-3", "s/f"),
        ("PA-1", "s/f"),
    ]
    return write_tables(
        tmp_path / "in",
        workbook_files=make_file_table_rows(WORKBOOKS),
        purchase_ledger=[
            {"doc_no": doc_no, "doc_date": day, "concept": 'a, "b"', "net": -5}
            for doc_no, day in invoices
        ],
        supplier_ledger=[
            {"doc_no": doc_no, "doc_date": day, "amount": "40,0025"}
            for doc_no, day in invoices
        ],
        article_sheet=[{"article": "371.0"}, {"article": " "}],
        control_totals=[("x", JANUARY, "m2", 99)],
    )


def connect_with_decoded_cells(data_dir):
    """Return a DuckDB connection with `sheet_cells` replaced by the cells decoded from `workbook_files`."""
    files = read_rows(data_dir, "workbook_files")
    cells = [
        cell
        for file in files
        for cell in extract_cells_with_regex(file["file_path"], file["content"])
    ]
    return connect_duckdb(data_dir).register(
        "sheet_cells", make_arrow_table(SCHEMAS["sheet_cells"], cells)
    )


def read_handoff_records(data_dir, file_name, num_fields):
    for file in read_rows(data_dir, "handoff_files"):
        if file["file_path"].endswith(f"/{file_name}"):
            records = list(
                csv.reader(
                    io.StringIO(file["content"].decode("utf-8-sig"), newline=""),
                    delimiter=";",
                )
            )
            yield from (
                [field or None for field in record]
                for record in records[1:]
                if len(record) == num_fields
            )


def read_valid_handoff_production(data_dir):
    """Yield the valid production handoff records, parsed with the standard library's csv module."""
    for *text_fields, code, customer, m2, revenue, labour in read_handoff_records(
        data_dir, "production.csv", 8
    ):
        measures = [
            value and value.replace(",", ".") for value in (m2, revenue, labour)
        ]
        all_numeric = all(
            re.fullmatch(r"-?\d+\.?\d*", value or "0") for value in measures
        )
        if all_numeric and re.fullmatch(r"\d+(\.0)?|nan", code or "nan"):
            customer_id = (
                None if code in (None, "nan") else int(code.removesuffix(".0"))
            )
            yield *text_fields, customer_id, customer, *(
                value and Decimal(value) for value in measures
            )


def assert_export_matches(output_dir, rows):
    """Assert that the dashboard export contains exactly these rows, sorted by month, customer name and article."""
    parsers = [str, int, date.fromisoformat, str, str, Decimal, *[float] * 6]
    records = read_exported_records(output_dir, marked=True)
    assert tuple(records[0]) == REPORT_COLUMNS
    exported = [
        tuple(parse(text) if text else None for parse, text in zip(parsers, r.values()))
        for r in records
    ]
    assert Counter(exported) == Counter(
        tuple(None if value == "" else value for value in row) for row in rows
    )
    sort_keys = [
        [(row[index] is None, row[index]) for index in (2, 0, 3)] for row in exported
    ]
    assert sort_keys == sorted(sort_keys)
    return exported


def test_purchases_stage_quarantines_invalid_rows_and_replaces_export(
    spark, inputs, tmp_path
):
    for _ in range(2):
        stages.clean_purchases(spark, inputs, str(tmp_path))
    invoice = {
        "doc_date": "2026-01-05",
        "month": "1",
        "contact": "",
        "concept": 'a, "b"',
        "net": "-5.0000",
    }
    assert read_exported_records(tmp_path, marked=True) == [invoice]
    assert read_parquet_columns(
        tmp_path / "quarantine/invoices", "doc_no", "reason"
    ) == [("FC-3", "unreadable date")]
    assert summary(tmp_path)["counts"] == {
        "result": 1,
        "quarantine/invoices": 1,
        "export": 1,
    }
    assert len(list(tmp_path.glob("_replaced/export-*/*.csv"))) == 1


def test_supplier_stage_exports_spend_and_quarantines_invalid_rows(
    spark, inputs, tmp_path
):
    stages.monthly_supplier_spend(spark, inputs, str(tmp_path))
    (monthly_spend,) = read_exported_records(tmp_path, ";")
    assert list(monthly_spend.values()) == [
        "2026-01",
        "0,00",
        "80,00",
        "0,00",
        "0,00",
        "0,00",
    ]
    assert read_parquet_columns(tmp_path / "quarantine/lines", "doc_no") == [("FC-3",)]


def test_ledger_stages_read_directly_from_workbooks(spark, tmp_path):
    invoice = ["FC-1", 46023, -5, "(1) A", "x"]
    purchases = [
        ["Cpte.", "Fecha", "Neto", "Contacto", "Concepto"],
        invoice,
        invoice,
        ["PA-1", 46023, 5],
    ]
    supplier_lines = [
        ["FC-1", 46023, "Chemisa", "2,5", 10],
        ["CC-1", "2026-01-09", "chemisa", -1, "-4"],
        ["FC-2"],
    ]
    files = {
        "COMPRAS_1.xlsx": make_workbook({"Hoja": purchases}),
        "PINTURA_1.xlsx": make_workbook(
            {SUPPLIER_SHEET: [list(SUPPLIER_HEADERS.values()), *supplier_lines]}
        ),
    }
    input_dir = write_folder(tmp_path, files)
    assert_rows_equal(
        stages.purchases_from_workbooks(spark, "", folder=input_dir),
        [(JANUARY, 1, "(1) A", "x", -5)],
    )
    assert_rows_equal(
        stages.supplier_spend_from_workbooks(spark, "", folder=input_dir),
        [(JANUARY, 0, 0, 1.5, 6, 0)],
    )


def test_article_stage_preserves_leading_zeros(spark, inputs, tmp_path):
    stages.article_master(spark, inputs, str(tmp_path))
    assert [record["article"] for record in read_exported_records(tmp_path)] == [
        "000371"
    ]
    assert read_parquet_columns(tmp_path / "quarantine/entries", "entry_id") == [(2,)]


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (stages.clean_purchases, "purchase_ledger", "net"),
        (stages.monthly_supplier_spend, "supplier_ledger", "amount"),
    ],
)
def test_stage_fails_and_reports_missing_column(spark, tmp_path, job, table, column):
    pq.write_table(
        make_arrow_table(SCHEMAS[table], []).drop_columns(column),
        tmp_path / f"{table}.parquet",
    )
    with pytest.raises(MissingColumnsError, match=rf"lacks the column\(s\) {column}"):
        job(spark, str(tmp_path), str(tmp_path / "out"))
    assert summary(tmp_path / "out")["state"] == "failed"


def test_workbook_status_reports_first_validation_error(spark, inputs):
    status_df = stages.quarantine_bad_files(spark, inputs).selectExpr(
        "file_path", "status", "detail IS NULL"
    )
    assert_rows_equal(
        status_df,
        [(path, path.split("/")[0], path.startswith("ok")) for path in WORKBOOKS],
    )


def test_invalid_workbooks_do_not_block_valid_workbooks(spark, tmp_path):
    input_dir = write_folder(tmp_path / "drop", WORKBOOKS)
    output_dir = tmp_path / "out"
    df = stages.consolidate_workbook_files(spark, "", str(output_dir), input_dir).drop(
        "file_path", "description"
    )
    expected = [
        (1, JANUARY, "371", "1", "Alfa", Decimal("10.005"), 1000, 200),
        (2, JANUARY, "372", "2", "Beta", 30, 0, 200),
        (3, JANUARY, "0", None, None, 40, 0, 200),
    ]
    assert_rows_equal(df, expected)
    assert sorted(
        record["m2"] for record in read_exported_records(output_dir, ";")
    ) == ["10,00", "30,00", "40,00"]
    assert {
        "files_found": 6,
        "quarantine/workbooks": 5,
        "export": 3,
    }.items() <= summary(output_dir)["counts"].items()

    assert (
        stages.consolidate_workbook_files(
            spark, "", str(output_dir), input_dir, pattern="none*"
        ).collect()
        == []
    )
    assert read_exported_records(output_dir, ";") == []


@pytest.mark.parametrize("data", ["dirty_data", "sample_data"])
def test_workbook_consolidation_matches_reference_sql_on_decoded_cells(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    df = stages.consolidate_workbook_files(spark, data_dir)
    assert_matches_reference_sql(
        df, connect_with_decoded_cells(data_dir), "consolidate_production"
    )


def test_sorted_export_preserves_line_order_across_files(
    spark, small_data, as_if_large, tmp_path
):
    rows = (
        sort_report(spark, small_data, str(tmp_path))
        .orderBy("line_no")
        .select(*REPORT_COLUMNS)
        .collect()
    )
    assert len(list(tmp_path.glob("export/*.csv"))) > 1
    assert [row[5:] for row in assert_export_matches(tmp_path, rows)] == [
        row[5:] for row in rows
    ]


def test_integration_job_allocates_costs_from_csv_handoff(
    spark, sample_data, as_if_large, tmp_path
):
    # The reference SQL takes each month's first labour value and this job takes the maximum, so sort descending.
    production = sorted(
        read_valid_handoff_production(sample_data), key=lambda row: -(row[-1] or 0)
    )
    months = {
        "abr-26": "2026-04",
        "may-26": "2026-05",
        "04-2026": "2026-04",
        "05-2026": "2026-05",
    }
    ledger = [
        {
            "doc_no": "FC-",
            "doc_date": f"{months.get(record[0], record[0])}-01",
            "description": name,
            "amount": amount,
        }
        for record in read_handoff_records(sample_data, "spend.csv", 6)
        for name, amount in (("paint", record[2]), ("chemisa", record[4]))
    ]
    connection = connect_duckdb(sample_data).register(
        "supplier_ledger", make_arrow_table(SCHEMAS["supplier_ledger"], ledger)
    )
    numbered_rows = [(row_id, "", *row, None) for row_id, row in enumerate(production)]
    connection.register(
        "production_rows", make_arrow_table(SCHEMAS["production_rows"], numbered_rows)
    )

    report = profitability_job(spark, sample_data, str(tmp_path)).collect()
    assert_rows_equal(
        report,
        [
            row[1:]
            for row in connection.sql(build_sql_statement("profitability")).fetchall()
        ],
    )
    assert_export_matches(tmp_path, report)
    counts = summary(tmp_path)["counts"]
    assert counts["records/production"] - counts["quarantine/production"] == len(
        production
    )
    assert (
        counts["export"] == len(report)
        and counts["checks/orphan_articles"]
        and counts["failed_checks"]
    )


def test_close_job_allocates_costs_from_raw_workbooks(spark, dirty_data, tmp_path):
    connection = connect_with_decoded_cells(dirty_data)
    handoff_sql = f"""
        SELECT *, row_number() OVER (ORDER BY file_path, row_no) AS row_id, strftime(period, '%Y-%m') AS month_label,
               CASE WHEN regexp_full_match(trim(customer_code), '[0-9]+') THEN customer_code::BIGINT END AS customer_id,
               NULL AS loaded_at
        FROM ({build_sql_statement("consolidate_production")})"""
    connection.register(
        "production_rows",
        connection.sql(handoff_sql).to_arrow_table().drop_columns("period"),
    )
    expected = connection.sql(
        f"SELECT file_path, row_no, p.* EXCLUDE (row_id) FROM ({build_sql_statement('profitability')}) p"
        " JOIN production_rows USING (row_id)"
    ).fetchall()
    report = full_close_job(spark, dirty_data, str(tmp_path)).collect()
    assert any(row.margin for row in report)
    assert_rows_equal(report, expected)


def test_close_job_resumes_after_failure_and_reprocesses_changed_inputs(
    spark, inputs, tmp_path, monkeypatch
):
    output_dir = tmp_path / "close"

    def list_result_files():
        return {
            stage.name: sorted(stage.glob("result/*.parquet"))
            for stage in output_dir.iterdir()
            if stage.is_dir()
        }

    def run_close_job():
        files_before = list_result_files()
        rows = full_close_job(spark, inputs, str(output_dir)).collect()
        return rows, {
            stage
            for stage, files in list_result_files().items()
            if files != files_before.get(stage)
        }

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(stages, "write_csv", raise_connection_error)
        full_close_job(spark, inputs, str(output_dir))
    assert not (output_dir / "integration").exists()

    resumed_rows, rerun_stages = run_close_job()
    assert rerun_stages == {"articles", "integration"}
    uninterrupted_df = full_close_job(
        spark, inputs, folder=write_folder(tmp_path / "drop", WORKBOOKS)
    )
    assert len(resumed_rows) == 2 and set(resumed_rows) == set(
        uninterrupted_df.collect()
    )
    assert_export_matches(output_dir / "integration", [row[2:] for row in resumed_rows])
    assert read_parquet_columns(
        output_dir / "integration/checks/orphan_articles", "article"
    ) == [("000372",)]
    assert summary(output_dir / "integration")["counts"]["failed_checks"] == 1

    assert run_close_job()[1] == set()
    write_tables(Path(inputs), supplier_ledger=[])
    rows, rerun_stages = run_close_job()
    assert rerun_stages == {"supplier_spend", "integration"} and all(
        row.paint is None for row in rows
    )


def test_history_unions_all_four_sources_and_partitions_by_month(
    spark, small_data, tmp_path
):
    sheets_sql = f"""
        SELECT period, lpad(article, greatest(length(article), 6)::INT, '0'),
               CASE WHEN regexp_full_match(trim(customer_code), '[0-9]+') THEN trim(customer_code)::BIGINT END,
               customer, m2, revenue, labour
        FROM ({build_sql_statement("consolidate_production")}) WHERE article <> '0'"""
    rows_sql = f"SELECT * EXCLUDE (row_id, description, loaded_at) FROM ({build_sql_statement('conform_production')})"
    handoff = make_arrow_table(
        SCHEMAS["production_rows"],
        [(0, "", *row, None) for row in read_valid_handoff_production(small_data)],
    )
    batches = {
        "rows": connect_duckdb(small_data).execute(rows_sql),
        "cells": connect_duckdb(small_data).execute(sheets_sql),
        "workbooks": connect_with_decoded_cells(small_data).execute(sheets_sql),
        "csv": connect_duckdb(small_data)
        .register("production_rows", handoff)
        .execute(rows_sql),
    }
    expected = [
        (source, *row) for source, batch in batches.items() for row in batch.fetchall()
    ]
    history_df = union_production_sources(spark, small_data, str(tmp_path))
    assert_rows_equal(history_df.drop("file_path"), expected)
    assert history_df.filter("(file_path IS NULL) <> (source = 'rows')").isEmpty()
    assert len(
        read_parquet_columns(tmp_path / "result/period=2026-01-01", "m2")
    ) == sum(row[1] == JANUARY for row in expected)


def test_cli_lists_and_runs_queries(spark, inputs, tmp_path, capsys):
    main(["list"])
    assert re.search(
        r"(?m)^customer_ranking +Customers ranked", capsys.readouterr().out
    )
    main(
        [
            "run",
            "monthly_purchase_costs",
            "--data",
            inputs,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "2026-01-01" in capsys.readouterr().out
    assert read_parquet_columns(tmp_path / "out/result", "period", "net") == [
        (JANUARY, -5)
    ]
    with pytest.raises(SystemExit):
        main(["run", "profitability", "--data", inputs, "--folder", inputs])
    with pytest.raises(SystemExit, match="production_rows.parquet"):
        main(["run", "profitability", "--data", inputs])
