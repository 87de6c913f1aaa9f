"""Tests for cost allocation, using a hand-calculated example and invariants on the sample data."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from marginloom.audits.coverage import orphan_articles
from marginloom.audits.production import unallocated_costs, zero_denominator_counts
from marginloom.audits.reconciliation import reconcile_kpis
from marginloom.plans.allocation import AreaTotals, build_margin_report, profitability
from marginloom.plans.production import conform_production
from marginloom.plans.supplier import classify_lines, load_spend
from marginloom.reports.articles import article_detail
from marginloom.reports.consumption import consumption_based_margin, paint_stock_balance
from marginloom.reports.customers import customer_monthly_trend, customer_ranking
from tests.comparing import assert_rows_equal, run_reference_sql
from tests.tables import LOADED_AT, make_df, write_tables

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    production = [
        ("ene-25", "1", 1, "Alfa", 10, 1000, 200),
        ("2025-01", "2.0", 1, "Alfa", 30, 1000, 200),
        ("01-2025", "3", 2, "Beta", 40, 600, 999),
        ("ene-25", "4", 3, "Gama", 0, 50, 200),
        ("ene-25", "5", None, None, 20, 0, 200),
        ("ene-25", "0", None, None, 100, 0, 200),
        ("feb-25", "1", 1, "Alfa", 50, 500, 100),
        ("mar-25", "3", 2, "Beta", 20, 0, 0),
    ]
    ledger = [
        ("FC-1", "2025-01-10", "polvo", "14", "350,00"),
        ("CC-1", "2025-01-11", "polvo", "-4", "-50"),
        ("FC-2", "2025-01-12", "chemisa", "6", "100"),
        ("FC-3", "2025-01-13", "deflector", "1", "5000"),
        ("PA-1", "2025-01-14", None, None, "7000"),
        ("FC-4", "2025-03-01", "polvo", "2", "40"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        production_rows=[
            (n, "a", *row[:2], None, *row[2:], LOADED_AT)
            for n, row in enumerate(production, 1)
        ],
        supplier_ledger=[(*line, "s", LOADED_AT) for line in ledger],
        article_sheet=[
            {"article": code, "line_speed": speed}
            for code, speed in (("1", 1), ("2", 3), ("4", None))
        ],
        control_totals=[
            ("x", JANUARY, *line)
            for line in (("revenue", 1650), ("m2", 100), ("variable_cost", 500))
        ],
    )


def test_profitability_matches_worked_example(spark, example):
    report_df = profitability(spark, example).drop(
        "row_id", "customer_id", "description"
    )
    expected = [
        ("Alfa", JANUARY, "000001", 10, 250.0, 30.0, 10.0, 20.0, 190.0, 19.0),
        ("Alfa", JANUARY, "000002", 30, 750.0, 90.0, 30.0, 60.0, 570.0, 19.0),
        ("Beta", JANUARY, "000003", 40, 600.0, 120.0, 40.0, 80.0, 360.0, 9.0),
        ("Gama", JANUARY, "000004", 0, None, 0.0, 0.0, 0.0, None, None),
        ("Alfa", FEBRUARY, "000001", 50, 500.0, None, None, 100.0, None, None),
        ("Beta", MARCH, "000003", 20, 0.0, 40.0, 0.0, 0.0, -40.0, -2.0),
    ]
    assert_rows_equal(report_df, expected)


def test_diagnostics_match_worked_example(spark, example):
    assert_rows_equal(
        orphan_articles(spark, example), [("000003", 2, 1, 60, JANUARY, MARCH)]
    )
    assert_rows_equal(zero_denominator_counts(spark, example), [(6, 0, 1, 0, 0)])
    assert_rows_equal(
        unallocated_costs(spark, example), [(JANUARY, 1, 20, 60.0, 20.0, 40.0)]
    )


def test_reconciliation_reports_failed_check_without_raising(spark, example):
    expected = [
        ("revenue", 1600.0, "ok"),
        ("m2", 80.0, "fail"),
        ("variable_cost", 480.0, None),
        ("margin", 1120.0, None),
        ("customers", 3.0, None),
    ]
    assert_rows_equal(
        reconcile_kpis(spark, example).select("metric", "actual", "verdict"), expected
    )


def test_ranks_customers_by_ratio_of_sums(spark, example):
    ranking_df = customer_ranking(spark, example).select(
        "customer", "margin_per_m2", "margin_rank"
    )
    assert_rows_equal(
        ranking_df, [("Alfa", 760 / 40, 1), ("Beta", 320 / 60, 2), ("Gama", None, 3)]
    )


def test_customer_filter_preserves_allocation_shares(spark, example):
    trend_df = customer_monthly_trend(spark, example, customers=[2]).select(
        "period", "margin"
    )
    assert_rows_equal(trend_df, [(JANUARY, 360.0), (MARCH, -40.0)])
    assert_rows_equal(customer_monthly_trend(spark, example, customers=[]), [])
    assert_rows_equal(
        article_detail(spark, example, customer_id=2).select("article", "margin"),
        [("000003", 320.0)],
    )


def test_parses_thousands_separators_only_when_enabled(spark):
    ledger_df = make_df(
        spark,
        "supplier_ledger",
        [{"doc_no": "FC-1", "quantity": "2,5", "amount": "1.234,50"}],
    )
    assert_rows_equal(
        classify_lines(ledger_df).select("quantity", "amount"), [(2.5, 0)]
    )
    assert_rows_equal(
        classify_lines(ledger_df, read_thousands=True).select("quantity", "amount"),
        [(2.5, 1234.5)],
    )


def test_consumption_costing_matches_worked_example(spark, example):
    # 12 units of paint cover 170 m2. The unit price is 30 in January (forward-filled to February) and 20 in March.
    # Article 1 runs at a third of article 2's line speed, so its 10 m2 use as much paint as article 2's 30 m2.
    costs_df = consumption_based_margin(spark, example)
    weighted_areas_and_prices = [
        (1, 20, 30),
        (2, 20, 30),
        (3, 40, 30),
        (4, 0, 30),
        (7, 50, 30),
        (8, 20, 20),
    ]
    expected = [
        (row_id, m2 * 12 / 170, m2 * 12 / 170 * price)
        for row_id, m2, price in weighted_areas_and_prices
    ]
    assert_rows_equal(costs_df.select("row_id", "paint_qty", "paint"), expected)
    book_costs_df = costs_df.groupBy("period").agg(
        expr("sum(paint + chemicals + labour + book_variance)")
    )
    assert_rows_equal(
        book_costs_df, [(JANUARY, 500.0), (FEBRUARY, None), (MARCH, None)]
    )


@pytest.mark.parametrize(
    ("painted", "bought", "stock"),
    [
        ({1: 100, 2: 100, 3: 100}, {1: 30}, [20, 10, 0]),
        ({1: 100, 3: 100}, {1: 10, 2: 20, 4: 99}, [-5, 15, 0]),
    ],
    ids=["bought_ahead", "bought_while_idle"],
)
def test_purchased_paint_is_fully_consumed(spark, tmp_path, painted, bought, stock):
    data_dir = write_tables(
        tmp_path,
        production_rows=[
            {"month_label": f"2025-0{m}", "customer_id": 1, "m2": m2}
            for m, m2 in painted.items()
        ],
        supplier_ledger=[
            ("FC-1", f"2025-0{m}-01", "polvo", str(n), f"{n}0", "s", LOADED_AT)
            for m, n in bought.items()
        ],
        article_sheet=[],
        control_totals=[],
    )
    balances = paint_stock_balance(spark, data_dir).orderBy("period").collect()
    assert [row.stock_change_qty for row in balances] == pytest.approx(stock)
    assert_rows_equal(
        consumption_based_margin(spark, data_dir).agg(
            F.sum("paint_qty"), F.sum("paint")
        ),
        [(30.0, 300.0)],
    )


def test_consumption_costing_aggregates_customers_before_shuffling_by_article(
    spark, example, as_if_large, monkeypatch, capsys
):
    compute_totals = AreaTotals.of

    def explain_and_compute_totals(rows, **kwargs):
        rows.explain()
        return compute_totals(rows, **kwargs)

    monkeypatch.setattr(AreaTotals, "of", explain_and_compute_totals)
    costs_df = consumption_based_margin(spark, example)
    totals_input_plan = capsys.readouterr().out
    assert "FileScan" in totals_input_plan and "Exchange" not in totals_input_plan
    costs_df.explain()
    plan = capsys.readouterr().out
    assert "entry_id" not in plan and "ShuffledHashJoin [article#" in plan
    weighted_areas = {1: 20, 2: 20, 3: 40, 4: 0, 7: 50, 8: 20}
    assert_rows_equal(
        costs_df.select("row_id", "paint_qty"),
        [(row_id, m2 * 12 / 170) for row_id, m2 in weighted_areas.items()],
    )


def test_consumption_tracks_book_costs_more_closely_than_purchases(spark, sample_data):
    costs_by_period = consumption_based_margin(spark, sample_data).groupBy("period")
    totals = (
        costs_by_period.agg(
            expr("sum(paint + chemicals + labour)"), F.sum("book_variance")
        )
        .dropna()
        .collect()
    )
    reconciliation = {
        r["period"]: r
        for r in run_reference_sql(sample_data, "reconcile_summary")
        if r["metric"] == "variable_cost"
    }
    assert len(totals) > 30
    assert [cost + variance for _, cost, variance in totals] == pytest.approx(
        [reconciliation[r[0]]["expected"] for r in totals]
    )
    purchase_variance = sum(
        abs(reconciliation[period]["actual"] - reconciliation[period]["expected"])
        for period, *_ in totals
    )
    assert sum(abs(variance) for *_, variance in totals) < 0.6 * purchase_variance


def test_allocated_and_unallocated_costs_sum_to_cost_pools(spark, sample_data):
    cost_dfs = [
        query(spark, sample_data).select("period", "paint")
        for query in (profitability, unallocated_costs)
    ]
    totals_df = (
        cost_dfs[0]
        .union(cost_dfs[1])
        .groupBy("period")
        .agg(F.sum("paint").alias("paint"))
        .dropna()
    )
    assert_rows_equal(
        totals_df,
        load_spend(spark, sample_data)
        .join(totals_df, "period", "left_semi")
        .select("period", "paint"),
    )


def test_margin_report_is_identical_after_repartitioning(spark, small_data):
    production_df = conform_production(spark, small_data)
    spend_df = load_spend(spark, small_data)
    assert set(build_margin_report(production_df, spend_df).collect()) == set(
        build_margin_report(production_df.repartition(7), spend_df).collect()
    )
