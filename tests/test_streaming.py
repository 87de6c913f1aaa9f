"""Tests for streaming jobs with restarts, missing checkpoint commits, and late, out-of-order input."""

import random

import pytest

from marginloom.catalog import queries
from marginloom.jobs.stages import consolidate_workbook_files
from marginloom.streaming.feeds import ChangedHistoryError
from marginloom.streaming.production import stream_customer_area, stream_workbook_ingest
from tests.comparing import (
    assert_matches_reference_sql,
    assert_rows_equal,
    connect_duckdb,
    run_reference_sql,
    read_parquet_columns,
    summary,
)
from tests.tables import add_part_file, read_rows, write_folder, write_tables

INPUTS = {
    "stream_supplier_spend": ["supplier_ledger"],
    "stream_clean_purchases": ["purchase_ledger"],
    "stream_customer_area": ["production_rows"],
    "stream_orphan_alerts": ["production_rows"],
    "stream_voucher_match": ["purchase_ledger", "supplier_ledger"],
}


def remove_last_checkpoint_commit(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", INPUTS)
def test_restarted_stream_matches_batch_result(spark, dirty_data, tmp_path, name):
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    add_part_file(data_dir, "article_sheet", read_rows(dirty_data, "article_sheet"))
    for part in range(2):
        for table in INPUTS[name]:
            rows = read_rows(dirty_data, table)
            random.Random(0).shuffle(rows)
            add_part_file(data_dir, table, rows[:100] if part == 0 else rows[100:])
        remove_last_checkpoint_commit(output_dir)
        result_df = queries()[name](spark, str(data_dir), str(output_dir))
    assert_matches_reference_sql(result_df, connect_duckdb(dirty_data), name)
    if name == "stream_supplier_spend":
        undated_lines = [
            line
            for line in run_reference_sql(dirty_data, "classify_supplier_lines")
            if not line["period"]
        ]
        assert spark.read.parquet(str(output_dir / "quarantine/lines")).count() == len(
            undated_lines
        )


def test_single_file_is_processed_in_micro_batches_exactly_once(
    spark, small_data, tmp_path
):
    run_stream = queries()["stream_clean_purchases"]
    first_run_rows = run_stream(spark, small_data, str(tmp_path)).collect()
    assert summary(tmp_path)["counts"]["invoices_batches"] == 3
    assert_rows_equal(run_stream(spark, small_data, str(tmp_path)), first_run_rows)


def test_appended_rows_are_processed_and_written_incrementally(spark, tmp_path):
    rows = [
        {"month_label": "ene-25", "article": "1", "customer_id": customer_id, "m2": 2}
        for customer_id in range(30)
    ]
    output_dir = tmp_path / "out"
    stream_customer_area(
        spark, write_tables(tmp_path, production_rows=rows), str(output_dir)
    )
    areas_df = stream_customer_area(
        spark, write_tables(tmp_path, production_rows=[*rows, rows[7]]), str(output_dir)
    )
    assert_rows_equal(
        areas_df.select("customer_id", "m2"),
        [(customer_id, 4 if customer_id == 7 else 2) for customer_id in range(30)],
    )
    assert read_parquet_columns(
        next(output_dir.glob("result/data/4-*")), "customer_id"
    ) == [(7,)]
    with pytest.raises(ChangedHistoryError):
        stream_customer_area(
            spark, write_tables(tmp_path, production_rows=rows[:5]), str(output_dir)
        )


def test_streaming_archived_workbooks_matches_batch_result(spark, small_data):
    assert_rows_equal(
        stream_workbook_ingest(spark, small_data),
        consolidate_workbook_files(spark, small_data),
    )


def test_workbooks_in_landing_directory_are_ingested_exactly_once(
    spark, dirty_data, tmp_path
):
    files = [
        (f"_10:30/{file['file_path']}", file["content"])
        for file in read_rows(dirty_data, "workbook_files")
    ]
    output_dir = tmp_path / "out"
    for part in range(2):
        landing_dir = write_folder(tmp_path / "drop", dict(files[part::2]))
        remove_last_checkpoint_commit(output_dir)
        result_df = stream_workbook_ingest(spark, "", str(output_dir), landing_dir)
    assert_rows_equal(
        result_df,
        consolidate_workbook_files(spark, "", str(tmp_path / "batch"), landing_dir),
    )
    assert result_df.count() == consolidate_workbook_files(spark, dirty_data).count()
    quarantined = (
        read_parquet_columns(job_dir / "quarantine/workbooks", "file_path", "status")
        for job_dir in (output_dir, tmp_path / "batch")
    )
    assert_rows_equal(*quarantined)
