"""Test incremental table updates for failure recovery, idempotency and out-of-order batches."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, upper

from marginloom.functions.dates import period_from_file_name
from marginloom.jobs import incremental
from marginloom.plans.articles import to_master_rows, merge_master_rows
from marginloom.plans.production import keep_latest_loads
from marginloom.sources import versioned
from marginloom.sources.changelog import ChangeLog
from marginloom.sources.filesystem import publish_json
from marginloom.sources.tables import read_table
from marginloom.sources.versioned import VersionedTable
from tests.comparing import (
    assert_matches_reference_sql,
    assert_rows_equal,
    connect_duckdb,
    read_parquet_columns,
    summary,
)
from tests.tables import LOADED_AT, add_part_file, make_df, write_tables


def fail_publish_at_version(patch, version):
    """Simulate a failure to publish ``version`` after its data has been written."""

    def publish_or_fail(spark, location, record):
        if record["version"] == version:
            raise ConnectionError("stopped")
        publish_json(spark, location, record)

    patch.setattr(versioned, "publish_json", publish_or_fail)


def test_partition_replacement_is_atomic(spark, tmp_path, monkeypatch):
    initial_df = make_df(
        spark, "month int, value string", [(1, "a"), (2, "b"), (3, "c"), (None, "d")]
    )
    table = VersionedTable(spark, str(tmp_path), col("month"), initial_df.schema)
    assert_rows_equal(table.read(), [])
    table.replace([], initial_df, "first")

    update_df = table.read(["1", "none"]).withColumn("value", upper("value"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_publish_at_version(patch, 2)
        table.replace(["1", "2", "none"], update_df, "second")
    assert_rows_equal(table.read(), initial_df)
    assert table.has_batch("first") and not table.has_batch("second")

    table.replace(["1", "2", "none"], update_df, "second")
    assert_rows_equal(table.read(), [(1, "A"), (3, "c"), (None, "D")])


def test_publish_rejects_existing_version(spark, tmp_path):
    publish_json(spark, str(tmp_path / "1.json"), "mine")
    with pytest.raises(FileExistsError):
        publish_json(spark, str(tmp_path / "1.json"), "theirs")
    assert (tmp_path / "1.json").read_text() == '"mine"'


@pytest.mark.parametrize(
    "job", [incremental.upsert_article_master, incremental.merge_resent_workbooks]
)
def test_restart_processes_only_uncommitted_batches(
    spark, dirty_data, tmp_path, monkeypatch, job
):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_publish_at_version(patch, 2)
        job(spark, dirty_data, str(tmp_path))
    assert_matches_reference_sql(
        job(spark, dirty_data, str(tmp_path)), connect_duckdb(dirty_data), job.__name__
    )
    assert len(list(tmp_path.glob("result/versions/*.json"))) == 3


def test_merge_handles_out_of_order_and_duplicate_batches(spark, dirty_data, tmp_path):
    production_df = read_table(spark, dirty_data, "production_rows")
    table = VersionedTable(
        spark,
        str(tmp_path),
        period_from_file_name(col("source_file")),
        production_df.schema,
    )
    batches = [
        batch_df for _, batch_df in incremental.iter_yearly_batches(production_df)
    ]
    for step, batch_index in enumerate([2, 0, 1, 2]):
        incremental.merge_batch(
            table, f"step {step}", batches[batch_index], keep_latest_loads
        )
    assert_matches_reference_sql(
        table.read(), connect_duckdb(dirty_data), "merge_resent_workbooks"
    )


def test_changelog_merges_and_compacts_out_of_order_and_duplicate_batches(
    spark, dirty_data, tmp_path
):
    articles_df = to_master_rows(read_table(spark, dirty_data, "article_sheet"))
    changelog = ChangeLog(spark, str(tmp_path), articles_df.schema, merge_master_rows)
    batches = [batch_df for _, batch_df in incremental.iter_yearly_batches(articles_df)]
    for batch_index in [2, 0, 2, 0, 0, 2, 0, 2, 1]:
        changelog.append(merge_master_rows(batches[batch_index]))
    assert_matches_reference_sql(
        changelog.read(), connect_duckdb(dirty_data), "upsert_article_master"
    )
    assert {file.split("/")[-2] for file in changelog.read().inputFiles()} == {
        "part=8",
        "part=9",
    }


def test_single_record_upsert_writes_one_row(spark, tmp_path):
    add_part_file(
        tmp_path, "article_sheet", [{"article": str(code)} for code in range(1, 200)]
    )
    incremental.upsert_article_master(spark, str(tmp_path), str(tmp_path / "out"))
    add_part_file(
        tmp_path,
        "article_sheet",
        [{"article": "7", "customer_id": 5, "loaded_at": datetime(2026, 1, 1)}],
    )
    master_df = incremental.upsert_article_master(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert (
        master_df.count() == 199
        and master_df.filter("customer_id = 5").first().first_loaded_at == LOADED_AT
    )
    assert read_parquet_columns(
        next(tmp_path.glob("out/result/data/2-*")), "article"
    ) == [("000007",)]


def test_refresh_rewrites_only_changed_months_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    late_arrival = {"loaded_at": datetime(2025, 7, 1)}
    row = {"article": "1", "customer_id": 1, "m2": 10, "revenue": 100, "labour": 20}
    invoice = {"doc_no": "FC-1", "amount": "30"}
    data_dir = write_tables(
        tmp_path / "in",
        production_rows=[
            *({**row, "month_label": f"2025-0{month}"} for month in (1, 2, 3)),
            {**row, **late_arrival, "month_label": "2025-01", "customer_id": None},
            {**row, **late_arrival, "month_label": "2025-03", "article": "0"},
        ],
        supplier_ledger=[
            {**invoice, "doc_date": "2025-01-09"},
            {**invoice, **late_arrival, "doc_date": "2025-02-09"},
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_publish_at_version(patch, 2)
        incremental.refresh_changed_months(spark, data_dir, str(tmp_path))
    for _ in range(2):
        report_df = incremental.refresh_changed_months(spark, data_dir, str(tmp_path))
        assert_matches_reference_sql(
            report_df, connect_duckdb(data_dir), "refresh_changed_months"
        )
    assert_rows_equal(
        report_df.select(F.month("period"), "refreshed"),
        [(1, True), (2, True), (3, False)],
    )
    assert len(list(tmp_path.glob("result/data/*/part=2025-03-01"))) == 1
    assert summary(tmp_path)["counts"]["months_refreshed"] == 0


def test_incremental_refresh_reads_only_new_rows_and_affected_partitions(
    spark, tmp_path
):
    row = {"article": "1", "customer_id": 1, "m2": 10, "revenue": 100, "labour": 20}
    output_dir = tmp_path / "out"
    write_tables(
        tmp_path,
        supplier_ledger=[],
        production_rows=[{**row, "month_label": m} for m in ("ene", "feb")],
    )
    incremental.refresh_changed_months(spark, str(tmp_path), str(output_dir))
    # Corrupt the unaffected month's stored input and overwrite the old source rows to verify that neither is reread.
    for file in output_dir.glob("inputs/production/data/*/part=2025-02-01/*.parquet"):
        file.write_bytes(b"damaged")
    for day in (1, 2):
        late_row = {
            **row,
            "row_id": 10 + day,
            "month_label": "ene",
            "loaded_at": datetime(2025, 8, day),
        }
        write_tables(tmp_path, production_rows=[late_row])
        report_df = incremental.refresh_changed_months(
            spark, str(tmp_path), str(output_dir)
        )
    assert_rows_equal(
        report_df.select("row_id", "labour"),
        [(1, 20 / 3), (11, 20 / 3), (12, 20 / 3), (2, 20.0)],
    )
