"""Tests for chained pipeline stages and argument forwarding. All input data is synthetic."""

from datetime import date

import pytest

from marginloom.cli import main
from marginloom.jobs import handover, stages
from marginloom.jobs.close import chain_stage_handoffs, close_from_workbooks
from marginloom.jobs.handover import get_handoff_record_counts
from marginloom.jobs.integration import profitability_job
from marginloom.plans.ledger_sheets import SUPPLIER_HEADERS, SUPPLIER_SHEET
from marginloom.plans.production import conform_consolidated, filter_reportable_rows
from tests.comparing import (
    assert_rows_equal,
    read_exported_records,
    read_parquet_columns,
    summary,
)
from tests.spreadsheets import grid_to_cells, make_production_sheets, make_workbook
from tests.tables import make_file_table_rows, write_folder, write_tables

JANUARY = date(2026, 1, 1)
WORKBOOK_PATH = "_d/ER_01-2026_SUPERFICIE.XLS"
SPECIAL_CHARS_TEXT = ' 3/4"; two\nlines '


def production(m2, labour):
    articles = [
        [371, SPECIAL_CHARS_TEXT, " 01", "Alfa", m2],
        [5, None, "S/C", None, 10],
        ["TOTAL", None, None, None, 99],
    ]
    return make_production_sheets(
        articles, [[" 01", "Alfa", 0, 500], ["MOD", None, labour, 0, 7]]
    )


@pytest.fixture
def inputs(spark, tmp_path):
    lines = [
        ["FC-1", 46023, "polvo", 1, "1.000,00"],
        ["FC-2", 46023, "polvo", 1, 40],
        ["ND-1", 46023, "polvo", 1, 4],
    ]
    header = list(SUPPLIER_HEADERS.values())
    files = {
        WORKBOOK_PATH: make_workbook(production(30.005, 80)),
        "COMPRAS_1.xlsx": make_workbook(
            {"s": [["Cpte.", "Fecha", "Neto"], ["FC-1", 46023, -5], ["X-1", 46023, -6]]}
        ),
        "PINTURA_1.xlsx": make_workbook(
            {SUPPLIER_SHEET: [header, *lines[1:]], "Otra": [header, *lines]}
        ),
    }
    legacy_files = {
        WORKBOOK_PATH: make_workbook(production(50, 999)),
        "PINTURA_2.xls": files["PINTURA_1.xlsx"],
        "COMPRAS_2.xls": b"",
    }
    return write_tables(
        tmp_path / "in",
        workbook_files=make_file_table_rows(files),
        legacy_files=make_file_table_rows(legacy_files),
        article_files=make_file_table_rows(
            {"ART_POR_CLIENTE.XLSX": make_workbook({"s": [["ARTICULO"], [5]]})}
        ),
        sheet_cells=grid_to_cells("mine.xls", production(30, 80)),
        supplier_ledger=[
            {"doc_no": line[0], "doc_date": "2026-01-05", "amount": str(line[4])}
            for line in lines
        ],
        purchase_ledger=[{"doc_no": "FC-1", "net": -5}, {"doc_no": "X-1", "net": -6}],
        article_sheet=[{"article": "371"}],
        production_rows=[
            {"month_label": "enero", "customer_id": customer, "m2": 1}
            for customer in (1, 2, 3)
        ],
        control_totals=[],
    )


def test_integration_job_reads_standalone_stage_outputs(spark, inputs, tmp_path):
    handoff_dir = str(tmp_path / "handoff")
    stages.monthly_supplier_spend(
        spark, inputs, handoff_dir=handoff_dir, read_thousands=True
    )
    stages.consolidate_workbook_files(spark, inputs, handoff_dir=handoff_dir)
    with pytest.raises(FileNotFoundError, match="articles"):
        get_handoff_record_counts(spark, handoff_dir)
    stages.article_master(spark, inputs, handoff_dir=handoff_dir)
    stages.monthly_supplier_spend(spark, inputs, handoff_dir=handoff_dir)
    # The pipeline rounds the area to 30.00, which is three quarters of the monthly total.
    expected = [
        (
            "Alfa",
            1,
            JANUARY,
            "000371",
            SPECIAL_CHARS_TEXT,
            30,
            500.0,
            30.0,
            0.0,
            60.0,
            410.0,
            410 / 30,
        )
    ]
    assert_rows_equal(profitability_job(spark, inputs, folder=handoff_dir), expected)
    assert_rows_equal(
        chain_stage_handoffs(spark, inputs, handoff_dir=handoff_dir), expected
    )


def test_rejects_interrupted_handoff_and_preserves_unmanaged_files(
    spark, inputs, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    handoff_dir = write_folder(
        tmp_path / "handoff", {"articles/articles.csv": b"the desk's own"}
    )
    monkeypatch.setattr(handover, "move", raise_connection_error)
    with pytest.raises(ConnectionError):
        stages.article_master(spark, inputs, handoff_dir=handoff_dir)
    with pytest.raises(FileNotFoundError, match="unfinished"):
        profitability_job(spark, inputs, folder=handoff_dir)
    assert (
        tmp_path / "handoff/articles/articles.csv"
    ).read_bytes() == b"the desk's own"


def test_chained_stages_read_all_written_records(
    spark, dirty_data, as_if_large, tmp_path
):
    columns = ["customer", "customer_id", "period", "article", "description"]
    expected_df = filter_reportable_rows(
        conform_consolidated(stages.consolidate_workbook_files(spark, dirty_data))
    )
    assert_rows_equal(
        chain_stage_handoffs(spark, dirty_data, str(tmp_path)).select(columns),
        expected_df.select(columns),
    )
    assert (
        len(list(tmp_path.glob("handoff/production/run-*/part-*/production.csv"))) > 1
    )
    counts = summary(tmp_path)["counts"]
    integration_counts = summary(tmp_path / "integration")["counts"]
    for dataset in ("production", "spend", "articles"):
        assert (
            counts[f"written/{dataset}"]
            == counts[f"read/{dataset}"]
            > 0
            == integration_counts[f"quarantine/{dataset}"]
        )


def test_close_from_workbooks_merges_sources_and_reruns_only_affected_stages(
    spark, inputs, tmp_path
):
    output_dir = tmp_path / "out"
    columns = ["source", "file_path", "row_no", "paint", "labour"]
    # The month totals 100.005 m2. Each source adds 40 in paint cost, and labour comes from the current workbook.
    shares = {"drop": 30.005 / 100.005, "legacy": 50 / 100.005}
    report_df = close_from_workbooks(spark, inputs, str(output_dir)).select(columns)
    assert_rows_equal(
        report_df,
        [
            (source, WORKBOOK_PATH, 1, 80 * share, 80 * share)
            for source, share in shares.items()
        ],
    )
    assert len(read_exported_records(output_dir / "integration", marked=True)) == 2
    assert read_parquet_columns(
        output_dir / "integration/checks/orphan_articles", "article"
    ) == [("000371",)]
    assert {"purchases": 1, "purchases_files": 2, "production": 6}.items() <= summary(
        output_dir
    )["counts"].items()

    production_files_before = sorted(output_dir.glob("production/result/*"))
    options = {
        "supplier_sheet": "Otra",
        "supplier_prefixes": ["FC", "ND"],
        "read_thousands": True,
    }
    report_df = close_from_workbooks(
        spark, inputs, str(output_dir), purchase_prefixes=["X"], **options
    ).select(columns)
    assert_rows_equal(
        report_df,
        [
            (source, WORKBOOK_PATH, 1, 2088 * share, 80 * share)
            for source, share in shares.items()
        ],
    )
    assert read_parquet_columns(output_dir / "purchases/result", "net") == [(-6,)]
    assert sorted(output_dir.glob("production/result/*")) == production_files_before


def test_month_without_year_uses_default_year(spark, inputs, tmp_path):
    files = {
        "production.csv": b"header\nenero;1;;1;;2;0;0\n",
        "spend.csv": b"header\nene;0;6;0;0;0\n",
    }
    report_df = profitability_job(
        spark, inputs, folder=write_folder(tmp_path / "csv", files), default_year=2026
    )
    assert_rows_equal(report_df.select("period", "paint"), [(JANUARY, 6.0)])


@pytest.mark.parametrize(
    ("query", "settings", "column", "expected"),
    [
        ("clean_purchases", ["prefixes=FC,X"], "net", [-6, -5]),
        (
            "monthly_supplier_spend",
            ["prefixes=FC-1,ND", "read_thousands=true"],
            "paint",
            [1004],
        ),
        (
            "supplier_spend_from_workbooks",
            ["sheet=Otra", "read_thousands=true"],
            "paint",
            [1040],
        ),
        (
            "consolidate_production",
            ["pattern=mine.*", "labour_columns=2,4"],
            "labour",
            [87] * 3,
        ),
        ("conform_production", ["default_year=2026"], "period", [JANUARY] * 3),
        ("reconcile_kpis", ["period=2025-02-01"], "actual", [0, 0, 0, 0, 3]),
        ("customer_monthly_trend", ["customers=1,3"], "customer_id", [1, 3]),
    ],
)
def test_cli_forwards_arguments_to_query(
    spark, inputs, tmp_path, query, settings, column, expected
):
    main(
        [
            "run",
            query,
            "--data",
            inputs,
            "--output",
            str(tmp_path / "out"),
            *(f"--set={setting}" for setting in settings),
        ]
    )
    assert (
        sorted(
            value for (value,) in read_parquet_columns(tmp_path / "out/result", column)
        )
        == expected
    )


def test_cli_sets_refresh_start_date(spark, inputs, tmp_path):
    # All rows were loaded in February 2025: production for one month and supplier lines for another.
    for extra_args, expected_months in (([], 0), (["--set", "since=2025-01-01"], 2)):
        main(
            [
                "run",
                "refresh_changed_months",
                "--data",
                inputs,
                "--output",
                str(tmp_path / "out"),
                *extra_args,
            ]
        )
        assert summary(tmp_path / "out")["counts"] == {
            "months_refreshed": expected_months
        }


@pytest.mark.parametrize("setting", ["colour=red", "read_thousands=perhaps"])
def test_cli_rejects_invalid_argument(inputs, setting, capsys):
    with pytest.raises(SystemExit):
        main(["run", "monthly_supplier_spend", "--data", inputs, "--set", setting])
    assert "read_thousands" in capsys.readouterr().err
