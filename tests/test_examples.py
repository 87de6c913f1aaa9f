"""Test reports and audits against hand-calculated results on a small synthetic dataset.

The margin report for ``INPUT_ROWS`` is:

    row  month    customer  article  m2  revenue  paint  labour  margin
    1    2024-12  1         1        10  100      10     20      70
    2    2024-12  2         2        10  100      10     20      70
    3    2025-01  1         1        10  150      20     10      120
    4    2025-01  1         2        10  150      20     10      120
    5    2025-01  2         none     60  120      120    60      -60
    8    2025-02  1         1        50  400      null   50      null
    9    2025-02  3         9      null  null     null   null    null

Row 6 has 20 m2 in January but no customer, row 7 is a total row and row 10 has no month. February has no spend.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from marginloom.catalog import queries
from tests.comparing import assert_rows_equal
from tests.spreadsheets import AREA_HEADER, grid_to_cells, make_production_sheets
from tests.tables import write_tables

DEC = date(2024, 12, 1)
JAN = date(2025, 1, 1)
FEB = date(2025, 2, 1)
MAR = date(2025, 3, 1)
EARLY = datetime(2025, 1, 20)
LATE = datetime(2025, 3, 2)
LAST = datetime(2025, 4, 1)
ONE, TWO, NINE = "000001", "000002", "000009"
BOOK = "a/ER_01-2025_SUPERFICIE.XLS"
BARE_BOOK = "b/ER_01-2025_SUPERFICIE.XLS"

INPUT_ROWS = {
    "production_rows": [
        (1, "a/dec", "dic-24", "1", "old", 1, "Alfa", 10, 100, 40, EARLY),
        (2, "b/dec", "dic-24", "2", None, 2, "Beta", 10, 100, 40, EARLY),
        (3, "a/jan", "ene-25", "1", "new", 1, "Alfa", 10, 300, None, EARLY),
        (4, "a/jan", "ene-25", "2", None, 1, "ALFA", 10, 300, 100, EARLY),
        (5, "a/jan", "ene-25", None, None, 2, None, 60, 120, 90, EARLY),
        (6, "a/jan", "ene-25", "1", None, None, None, 20, 0, 100, EARLY),
        (7, "a/jan", "ene-25", "0", None, None, None, 100.1, 0, 100, EARLY),
        (8, "b/feb", "feb-25", "1", None, 1, None, 50, 400, 50, LATE),
        (9, "b/feb", "feb-25", "9", None, 3, "Gama", None, 10, 50, LATE),
        (10, "b/feb", "2025-13", "1", None, 1, "Alfa", 7, 1, 1, LATE),
    ],
    "supplier_ledger": [
        ("FC-1", "2024-12-05", "polvo", "4", "20", "s", EARLY),
        ("FC-2", "2025-01-05", " Polvo", "20", "120", "s", EARLY),
        ("FC-2", "2025-01-05", "laca", "5", "90,0", "s", LATE),
        ("CC-1", "2025-01-06", "laca", "-1", "-10", "s", LATE),
        ("FC-3", "2025-01-07", "deflector", "1", "30", "s", EARLY),
        ("FC-4", "s/f", None, "1", "1.234,50", "s", EARLY),
        ("FC-4", None, None, "1", "$ 1", "s", EARLY),
        ("FC-4", None, None, "1", " ", "s", EARLY),
        ("ND-1", "2025-02-01", "polvo", "1", "999", "s", EARLY),
    ],
    "purchase_ledger": [
        ("FC-7", "2025-01-09", -10, "(41) Uno", None, "p", EARLY),
        ("FC-7", "2025-01-09", -10, "(41) Uno", None, "p", LATE),
        ("FC-8", "2025-01-09", -10, "(41) Uno", None, "p", EARLY),
        ("FC-9", "2025-01-10", -20, "(7) Dos", "x", "p", EARLY),
        ("FC-5", "2025-01-11", None, "(8) Tres", None, "p", EARLY),
        ("FC-1", "2024-12-05", -20.05, "(30002) P", None, "p", EARLY),
        ("FC-2", "2025-01-05", -200, "(30002) P", None, "p", LAST),
        ("FC-6", "2025-01-05", None, "(30002) P", None, "p", EARLY),
    ],
    "article_sheet": [
        (1, "1", None, 1, 1, 1, EARLY),
        (2, "2.0", None, 2, 1, 3, EARLY),
        (3, "000001", "reworded", 1, 1, 1, LATE),
        (4, "1", None, 5, 1, 1, LAST),
        (5, "1", None, None, 1, 1, LAST),
    ],
    "control_totals": [
        ("x", JAN, "revenue", 150),
        ("y", JAN, "revenue", 250),
        ("x", JAN, "m2", 100),
        ("x", JAN, "margin", 90),
        ("x", FEB, "m2", 0),
        ("x", FEB, "revenue", None),
        ("x", MAR, "revenue", 5),
    ],
    "material_issues": [
        (1, FEB, "POLVO ", "1.0", 3, EARLY),
        (2, JAN, "polvo", None, 3, EARLY),
        (3, FEB, "polvo", "0", -4, EARLY),
        (4, MAR, "polvo", " ", 30, EARLY),
        (5, JAN, "laca", None, -1, EARLY),
        (6, JAN, "chemisa", None, 1, EARLY),
        (7, None, "polvo", None, 1, EARLY),
    ],
    "sheet_cells": [
        *grid_to_cells(
            BOOK,
            make_production_sheets(
                [[371.0, "Tapa", 1.0, "Alfa", "x"], ["TOTAL", None, 2, None, 5]],
                [
                    [1.0, None, 10, "x"],
                    [2, None, 1, 2],
                    ["2", None, None, 4],
                    [" mod ", None, 5, "1,5"],
                ],
            ),
        ),
        *grid_to_cells(
            BARE_BOOK, {"SUP_PINTADA": [[" articulo", *AREA_HEADER[1:], "Unnamed: 5"]]}
        ),
    ],
    "workbook_files": [
        ("c", EARLY, b"1"),
        ("b", EARLY, b"1"),
        (BOOK, LATE, b"1"),
        ("d", LATE, b""),
        ("e", LATE, b""),
    ],
}

EXPECTED = {
    "kpi_totals": [
        (DEC, 200.0, 20, 60.0, 140.0, 2, 2),
        (JAN, 420.0, 80, 240.0, 180.0, 2, 2),
        (FEB, 400.0, 50, 50.0, 0.0, 2, 2),
    ],
    "reconcile_summary": [
        (DEC, "revenue", "hard", 200.0, None, None, None),
        (DEC, "m2", "hard", 20.0, None, None, None),
        (DEC, "variable_cost", "info", 60.0, None, None, None),
        (DEC, "margin", "info", 140.0, None, None, None),
        (JAN, "revenue", "hard", 420.0, 400.0, 5.0, "ok"),
        (JAN, "m2", "hard", 80.0, 100.0, -20.0, "fail"),
        (JAN, "variable_cost", "info", 240.0, None, None, None),
        (JAN, "margin", "info", 180.0, 90.0, 100.0, None),
        (FEB, "revenue", "hard", 400.0, None, None, None),
        (FEB, "m2", "hard", 50.0, 0.0, 0.0, "ok"),
        (FEB, "variable_cost", "info", 50.0, None, None, None),
        (FEB, "margin", "info", 0.0, None, None, None),
        (MAR, "revenue", "hard", None, 5.0, None, None),
        (MAR, "m2", "hard", None, None, None, None),
        (MAR, "variable_cost", "info", None, None, None, None),
        (MAR, "margin", "info", None, None, None, None),
    ],
    "monthly_unit_costs": [
        (DEC, 20, 1.0, 0.0, 2.0, 3.0, 0.2),
        (JAN, 100, 2.0, 0.0, 1.0, 3.0, 0.24),
        (FEB, 50, None, None, 1.0, None, None),
    ],
    "seasonality_index": [
        *(
            ("m2", month, 1, m2, m2 / 50)
            for month, m2 in ((12, 20.0), (1, 80.0), (2, 50.0))
        ),
        *(
            ("revenue", month, 1, total, total / 340)
            for month, total in ((12, 200.0), (1, 420.0), (2, 400.0))
        ),
        *(
            ("margin", month, 1, total, total / 160)
            for month, total in ((12, 140.0), (1, 180.0))
        ),
    ],
    "area_shares": [
        (1, DEC, 1, 10, 20, 10, 0.5, 1.0),
        (2, DEC, 2, 10, 20, 10, 0.5, 1.0),
        (3, JAN, 1, 10, 100, 20, 0.1, 0.5),
        (4, JAN, 1, 10, 100, 20, 0.1, 0.5),
        (5, JAN, 2, 60, 100, 60, 0.6, 1.0),
        (8, FEB, 1, 50, 50, 50, 1.0, 1.0),
        (9, FEB, 3, None, 50, 0, None, None),
    ],
    "customer_ranking": [
        (2024, 1, "Alfa", 10, 100.0, 70.0, 7.0, 1),
        (2024, 2, "Beta", 10, 100.0, 70.0, 7.0, 1),
        (2025, 1, "ALFA", 20, 300.0, 240.0, 12.0, 1),
        (2025, 2, None, 60, 120.0, -60.0, -1.0, 2),
        (2025, 3, "Gama", None, None, None, None, 3),
    ],
    "customer_monthly_trend": [
        (1, DEC, 10, 100.0, 70.0, 7.0, None),
        (2, DEC, 10, 100.0, 70.0, 7.0, None),
        (1, JAN, 20, 300.0, 240.0, 12.0, 7.0),
        (2, JAN, 60, 120.0, -60.0, -1.0, 7.0),
        (1, FEB, None, None, None, None, 12.0),
        (3, FEB, None, None, None, None, None),
    ],
    "customer_cost_breakdown": [
        (1, DEC, 10, 100.0, 10.0, 0.0, 20.0, 70.0, 7.0),
        (2, DEC, 10, 100.0, 10.0, 0.0, 20.0, 70.0, 7.0),
        (1, JAN, 20, 300.0, 40.0, 0.0, 20.0, 240.0, 12.0),
        (2, JAN, 60, 120.0, 120.0, 0.0, 60.0, -60.0, -1.0),
        (1, FEB, 50, 400.0, None, None, 50.0, None, None),
        (3, FEB, None, None, None, None, None, None, None),
    ],
    "trailing_margin": [
        (1, DEC, 1, 10, 70.0, 7.0),
        (2, DEC, 1, 10, 70.0, 7.0),
        (1, JAN, 2, 30, 310.0, 310 / 30),
        (2, JAN, 2, 70, 10.0, 10 / 70),
        (1, FEB, 2, 30, 310.0, 310 / 30),
        (3, FEB, 0, None, None, None),
    ],
    "margin_bridge": [
        (2025, 1, 170.0, 70.0, 100.0, 0.0, 0),
        (2025, 2, -130.0, 350.0, -480.0, 0.0, -1),
    ],
    "customer_margin_curve": [
        (2024, 1, 1, 70.0, 0.5, 0.5),
        (2024, 2, 2, 70.0, 1.0, 1.0),
        (2025, 1, 1, 240.0, 240 / 180, 0.25),
        (2025, 2, 2, -60.0, 1.0, 1.0),
    ],
    "repricing_candidates": [(2025, 2, 60, -1.0, 2.25, 195.0, 162.5)],
    "customer_activity_spells": [
        (1, DEC, FEB, 3, 80, None, True),
        (2, DEC, JAN, 2, 70, None, False),
    ],
    "article_detail": [
        (1, ONE, "new", 20, 190.0, 9.5),
        (1, TWO, None, 10, 120.0, 12.0),
        (2, TWO, None, 10, 70.0, 7.0),
        (2, None, None, 60, -60.0, -1.0),
        (3, NINE, None, None, None, None),
    ],
    "top_articles_per_customer": [
        (1, 1, ONE, 20, 190.0),
        (1, 2, TWO, 10, 120.0),
        (2, 1, TWO, 10, 70.0),
    ],
    "margin_rollup": [
        (None, None, None, 100, 620.0, 320.0, 2, 3.2),
        (None, None, 1, 30, 400.0, 310.0, 2, 310 / 30),
        (None, None, 2, 70, 220.0, 10.0, 1, 10 / 70),
        *((2024, quarter, None, 20, 200.0, 140.0, 2, 7.0) for quarter in (None, 4)),
        *(
            (2024, quarter, customer, 10, 100.0, 70.0, 1, 7.0)
            for quarter in (None, 4)
            for customer in (1, 2)
        ),
        *((2025, quarter, None, 80, 420.0, 180.0, 2, 2.25) for quarter in (None, 1)),
        *((2025, quarter, 1, 20, 300.0, 240.0, 2, 12.0) for quarter in (None, 1)),
        *((2025, quarter, 2, 60, 120.0, -60.0, 0, -1.0) for quarter in (None, 1)),
    ],
    "smoothed_cost_margin": [
        (1, DEC, 10, 1.0, 70.0, 7.0),
        (2, DEC, 10, 1.0, 70.0, 7.0),
        (1, JAN, 20, 220 / 120, 280 - 20 * 220 / 120, 14 - 220 / 120),
        (2, JAN, 60, 220 / 120, -50.0, -50 / 60),
        (1, FEB, 50, 220 / 120, 350 - 50 * 220 / 120, 7 - 220 / 120),
    ],
    "fully_loaded_margin": [
        (1, DEC, 10, 70.0, 0.0, 70.0, 7.0),
        (2, DEC, 10, 70.0, 0.0, 70.0, 7.0),
        (1, JAN, 20, 240.0, 12.0, 228.0, 11.4),
        (2, JAN, 60, -60.0, 36.0, -96.0, -1.6),
    ],
    "paint_price_index": [(DEC, 0, None, 100.0), (JAN, 1, 1.2, 120.0)],
    "cost_material_issues": [
        (2, JAN, "POLVO", "paint", None, 3, 3 * 5.0),
        (1, FEB, "POLVO", "paint", ONE, 3, 5.0 + 2 * 6),
        (3, FEB, "POLVO", "paint", "000000", -4, -2 * 6.0 - 2 * 5),
        (4, MAR, "POLVO", "paint", None, 30, 2 * 5.0 + 28 * 6),
        (5, JAN, "LACA", "paint", None, -1, -20.0),
        (6, JAN, "CHEMISA", "chemicals", None, 1, None),
    ],
    "issue_based_margin": [
        (1, 1, DEC, ONE, 10, 100.0, None, None, 20.0, None, None),
        (2, 2, DEC, TWO, 10, 100.0, None, None, 20.0, None, None),
        (3, 1, JAN, ONE, 10, 150.0, 0.0, -0.5, 10.0, 140.5, 14.05),
        (4, 1, JAN, TWO, 10, 150.0, 0.0, -0.5, 10.0, 140.5, 14.05),
        (5, 2, JAN, None, 60, 120.0, 0.0, -3.0, 60.0, 63.0, 1.05),
        (8, 1, FEB, ONE, 50, 400.0, 17.0, -22.0, 50.0, 355.0, 7.1),
        (9, 3, FEB, NINE, None, None, 0.0, None, None, None, None),
    ],
    "net_spend_by_category": [
        (DEC, "paint", 1, 4, 20, 0, 20),
        (JAN, "paint", 3, 24, 210, -10, 200),
        (JAN, "equipment", 1, 1, 30, 0, 30),
    ],
    "frequent_products": [
        ("paint", "POLVO", 4, 2),
        ("paint", "LACA", 4, 2),
        ("equipment", "DEFLECTOR", 1, 1),
    ],
    "late_postings": [(DEC, 1, 1, 20, 20), (JAN, 0, 1, 120, 120), (JAN, 2, 2, 80, 200)],
    "coerced_amount_audit": [
        (DEC, 1, 0, 0, 0, 0),
        (JAN, 4, 0, 0, 0, 0),
        (None, 3, 1, 1, 1, Decimal("1234.5")),
    ],
    "ledger_crosscheck": [
        ("FC-1", Decimal("-20.05"), 20, Decimal("-0.05"), "equal"),
        ("FC-2", -200, 210, 10, "different"),
        ("FC-6", 0, None, None, "only_purchases"),
        *(
            (doc_no, None, amount, None, "only_supplier")
            for doc_no, amount in (("CC-1", -10), ("FC-3", 30), ("FC-4", 0))
        ),
    ],
    "stream_voucher_match": [("FC-1", EARLY, EARLY), ("FC-2", LAST, LATE)],
    "monthly_purchase_costs": [(JAN, 3, 3, -30)],
    "lookalike_invoices": [
        (date(2025, 1, 9), "(41) Uno", None, -10, 2, "FC-7", "FC-8", -10)
    ],
    "supplier_ranking": [
        (2025, "41", 2, -20, 1, 0.5),
        (2025, "7", 1, -20, 1, 0.5),
        (2025, "8", 1, 0, 3, 0.0),
    ],
    "article_history": [
        (ONE, EARLY, LAST, 1, 1, 1),
        (ONE, LAST, None, None, 1, 1),
        (TWO, EARLY, None, 2, 1, 3),
    ],
    "article_master": [(ONE, None, 1, 1, 1, 4), (TWO, None, 2, 1, 3, 1)],
    "upsert_article_master": [
        (ONE, 5, None, None, 1, 1, LAST, EARLY),
        (TWO, 2, None, 2, 1, 3, EARLY, EARLY),
    ],
    "flag_known_articles": [
        *((row_id, ONE, 1, True, 1, False) for row_id in (1, 3, 8, 10)),
        (2, TWO, 2, True, 2, False),
        (4, TWO, 1, True, 2, True),
        (5, None, 2, False, None, False),
        (6, ONE, None, True, 1, False),
        (9, NINE, 3, False, None, False),
    ],
    "stage_counts": [
        ("read", 10, 0, 4, 3, 3, 4),
        ("conformed", 9, 1, 4, 3, 3, 3),
        ("dated", 8, 1, 4, 3, 3, 3),
        ("reported", 7, 1, 4, 3, 3, 3),
    ],
    "total_row_check": [
        ("a/dec", EARLY, 0, 1, None, 10, None, None),
        ("b/dec", EARLY, 0, 1, None, 10, None, None),
        ("a/jan", EARLY, 1, 4, Decimal("100.1"), 100, Decimal("0.1"), True),
        ("b/feb", LATE, 0, 3, None, 57, None, None),
    ],
    "repeated_figure_conflicts": [("labour", JAN, None, 2, 90, 100, 100)],
    "desk_month_gaps": [("b", JAN, JAN, 1)],
    "unreadable_month_labels": [("2025-13", 1, 7, "b/feb")],
    "area_sheet_rows": [
        (BOOK, 1, "371", "Tapa", "1", "Alfa", None),
        (BOOK, 2, "0", None, "2", None, 5),
    ],
    "detect_header_row": [(BOOK, 2, True, 0, 2, 3)],
    "statement_lines": [
        (BOOK, 3, "1", 10, 0, 10),
        (BOOK, 4, "2", 1, 2, 3),
        (BOOK, 5, "2", 0, 4, 4),
        (BOOK, 6, " mod ", 5, 0, 5),
    ],
    "revenue_by_customer": [
        (BOOK, "1", 10, 1),
        (BOOK, "2", 7, 2),
        (BOOK, " mod ", 5, 1),
    ],
    "workbook_labour": [(BOOK, 6, 5), (BARE_BOOK, None, 0)],
    "unallocated_revenue": [(BOOK, JAN, "2", 7)],
    "header_layouts": [("articulo|descripción|cliente|nombre|total_sup.", 2, BOOK)],
    "discover_workbooks": [(BOOK, "ER_01-2025_SUPERFICIE.XLS", JAN, 1)],
    "duplicate_workbooks": [(path, "b", 3) for path in ("b", "c", BOOK)],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("books"), **INPUT_ROWS)
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def run_query(name):
        return queries()[name](spark.newSession(), data_dir).collect()

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXPECTED[name])


def test_allocates_remainder_cents_to_lowest_row_ids_and_more_labour_to_slow_articles(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        production_rows=[
            (n, "a", "ene-25", str(n), None, n, None, 10, 0, 60, EARLY)
            for n in (1, 2, 3)
        ],
        supplier_ledger=[("CC-1", "2025-01-05", "polvo", "-1", "-0,05", "s", EARLY)],
        article_sheet=INPUT_ROWS["article_sheet"],
    )
    cents_df = queries()["allocate_to_cents"](spark, data_dir).selectExpr(
        "row_id", "100 * materials"
    )
    assert_rows_equal(cents_df, [(1, -2), (2, -2), (3, -1)])
    expected_labour = [
        (1, JAN, 1, 20.0, 30.0),
        (2, JAN, 1, 20.0, 10.0),
        (3, JAN, 0, 20.0, 20.0),
    ]
    assert_rows_equal(queries()["line_time_labour"](spark, data_dir), expected_labour)


def test_reports_resent_workbook_with_only_total_row(spark, tmp_path):
    loads = [
        {"article": "1", "m2": 4, "loaded_at": EARLY},
        {"article": "0", "m2": 9, "loaded_at": LATE},
    ]
    changes_df = queries()["resent_workbook_changes"](
        spark, write_tables(tmp_path, production_rows=loads)
    )
    assert_rows_equal(changes_df, [("a.xls", 2, EARLY, LATE, -1, -4)])
