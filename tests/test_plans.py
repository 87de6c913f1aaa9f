"""Tests for the physical plan properties that determine query scalability."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit, nullif

from marginloom.catalog import queries
from marginloom.jobs import stages
from marginloom.operators import ordering
from marginloom.plans import production
from marginloom.reports.articles import roll_up_margins
from marginloom.session import scoped_settings
from marginloom.sources.tables import read_table
from marginloom.workspace import (
    SHARED_FOLDER_SETTING,
    new_scratch_path,
    get_shared_folder,
)
from tests.comparing import (
    assert_matches_reference_sql,
    assert_rows_equal,
    connect_duckdb,
)
from tests.tables import make_df, write_tables


@pytest.fixture
def plan(spark, small_data, capsys):
    def explain_query(query_name):
        with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            queries()[query_name](spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def extract_operators(plan_text):
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan_text)


def test_allocation_avoids_windows_and_python_udfs_and_broadcasts_only_on_period(plan):
    plan_text = plan("profitability")
    assert not re.search(
        "Window|Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan_text
    )
    assert set(
        re.findall(r"BroadcastHashJoin\s+Left keys \[1\]: \[(\w+)#", plan_text)
    ) == {"period"}
    assert extract_operators(plan_text).count("BroadcastHashJoin") == 2


def test_customer_reports_do_not_rescan_production_rows(plan):
    assert "production_rows" not in plan("customer_monthly_trend")


def test_rollup_counts_distinct_articles_without_expanding_them_per_level(
    spark, capsys
):
    sales = [
        (2024, 12, 1, "a"),
        (2025, 1, 1, "a"),
        (2025, 2, 1, "a"),
        (2025, 4, 1, "a"),
        (2025, 1, 2, "a"),
    ]
    sales += [(2025, 1, 2, "b"), (2025, 1, 2, "b"), (2025, 7, 2, None)]
    rows = [
        (date(year, month, 1), customer_id, article, 1, 3.0, 2.0)
        for year, month, customer_id, article in sales
    ]
    schema = "period date, customer_id bigint, article string, m2 decimal(18,4), revenue double, margin double"
    rollup_df = roll_up_margins(
        make_df(spark, schema, [*rows, (date(2025, 1, 1), 3, "c", 1, 3.0, None)])
    )
    # Keyed by customer ID: (year, quarter, row count, distinct article count).
    groups = {
        None: [
            (None, None, 8, 2),
            (2024, None, 1, 1),
            (2024, 4, 1, 1),
            (2025, None, 7, 2),
        ]
        + [(2025, 1, 5, 2), (2025, 2, 1, 1), (2025, 3, 1, 0)],
        1: [(None, None, 4, 1), (2024, None, 1, 1), (2024, 4, 1, 1), (2025, None, 3, 1)]
        + [(2025, 1, 2, 1), (2025, 2, 1, 1)],
        2: [(None, None, 4, 2), (2025, None, 4, 2), (2025, 1, 3, 2), (2025, 3, 1, 0)],
    }
    expected = [
        (
            year,
            quarter,
            customer_id,
            row_count,
            3.0 * row_count,
            2.0 * row_count,
            article_count,
            2.0,
        )
        for customer_id, subtotals in groups.items()
        for year, quarter, row_count, article_count in subtotals
    ]
    assert_rows_equal(rollup_df, expected)
    rollup_df.explain()
    assert not re.search(r"Expand .*article#", capsys.readouterr().out)


def test_purchase_invoices_pushes_down_prefix_filter_and_prunes_columns(plan):
    plan_text = plan("purchase_invoices")
    assert "StringStartsWith(doc_no,FC)" in plan_text
    assert (
        "struct<doc_no:string,doc_date:string,net:decimal(18,4),contact:string,concept:string>"
        in plan_text
    )
    assert extract_operators(plan_text).count("Exchange") == 1


def test_header_promotion_shuffles_cells_once(plan):
    plan_text = plan("area_sheet_rows")
    assert "EqualTo(sheet,SUP_PINTADA)" in plan_text
    assert re.findall(
        r"hashpartitioning\(([^)]*)\)", re.sub(r"#\d+|, 8", "", plan_text)
    ) == [
        "file_path, band",
        "file_path",
        "file_path, band",
    ]


@pytest.mark.parametrize("name", ["top_articles_per_customer", "invoice_audit_sample"])
def test_window_group_limit_applies_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    ["stage_counts", "total_row_check", "repeated_figure_conflicts", "preview_rows"],
)
def test_production_audits_scan_once(plan, name):
    assert extract_operators(plan(name)).count("Scan") == 1


@pytest.mark.parametrize(
    ("module", "name", "table", "scans"),
    [
        (stages, "consolidate_production", "sheet_cells", 2),
        (production, "customer_ranking", "production_rows", 1),
    ],
)
def test_jobs_limit_scans_of_largest_table(
    spark, small_data, monkeypatch, module, name, table, scans
):
    df = read_table(spark, small_data, table)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        module, "read_table", lambda *_: df.mapInArrow(count_rows, df.schema)
    )
    queries()[name](spark, small_data).collect()
    assert rows_scanned.value == scans * df.count()


def test_range_count_is_capped_so_output_files_sort_by_name(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_RANGES", 3)
    rows = ordering.sort_into_ranges(spark.range(100, 0, -1), ["id"]).collect()
    assert [row.id for row in rows] == list(range(1, 101)) and {
        row[ordering.RANGE_ID] for row in rows
    } == {0, 1, 2}


def test_sort_report_shuffles_rows_once_before_cost_allocation(
    spark, as_if_large, tmp_path, monkeypatch, capsys
):
    names = ["Beta", "alfa", None, "Ñandú", "Alfa"]
    articles = ["7", None, "3"]
    rows = [
        {
            "month_label": f"2025-0{1 + n % 2}",
            "customer_id": n % 7 or None,
            "customer": names[n % 5],
        }
        | {
            "article": articles[n % 3],
            "description": "Panel",
            "m2": n % 11,
            "revenue": 500,
            "labour": n,
        }
        for n in range(300)
    ]
    ledger = [
        {
            "doc_no": "FC-1",
            "doc_date": "2025-01-05",
            "description": "polvo",
            "amount": "90",
        }
    ]
    data_dir = write_tables(tmp_path, production_rows=rows, supplier_ledger=ledger)
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    assert_matches_reference_sql(
        queries()["sort_report"](spark, data_dir),
        connect_duckdb(data_dir),
        "sort_report",
    )
    exchanges = re.findall(
        r"\) Exchange\nInput .*description#.*", capsys.readouterr().out
    )
    assert len(exchanges) == 1 and "margin" not in exchanges[0]


@pytest.mark.parametrize("moved", [False, True])
def test_planned_ranges_sort_correctly_with_or_without_repartition(
    spark, as_if_large, moved
):
    df = spark.range(300).select("id", nullif(col("id") % 3, lit(0)).alias("key"))
    ranges = ordering.PlannedRanges.estimate(df, ["key", "id"])
    labelled_df = ranges.label(df)
    joined_df = ranges.join(
        labelled_df,
        labelled_df.groupBy("key", ordering.PLANNED_RANGE_ID).count(),
        ["key"],
    )
    sorted_df = ordering.sort_into_ranges(
        joined_df.repartition(3) if moved else joined_df, [asc_nulls_last("key"), "id"]
    )
    numbered_rows = (
        ordering.with_row_number(sorted_df, "place").orderBy("place").collect()
    )
    assert [row.id for row in numbered_rows] == sorted(
        range(300), key=lambda n: (n % 3 or 3, n)
    )
    assert all(0 < row["count"] < 100 for row in numbered_rows)


def test_scratch_path_uses_configured_shared_folder(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )


def test_cluster_requires_shared_folder_setting():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scoped_settings_respect_user_overrides_and_restore_conf(spark):
    original_conf = spark.conf.getAll
    with scoped_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.files.maxPartitionBytes": "1m",
        },
    ):
        assert spark.conf.getAll == original_conf | {
            "spark.sql.files.maxPartitionBytes": "1m"
        }
    assert spark.conf.getAll == original_conf
