"""Tests for retries of partially completed tasks, and for query plans that must not shuffle document text."""

import re

import pytest
from pyspark import TaskContext

from marginloom.llm import queries
from marginloom.llm.decontamination import find_contamination
from marginloom.llm.licenses import scan_licenses
from marginloom.llm.quality_rules import apply_quality_rules
from marginloom.llm.warc import extract_page_id, read_archives, write_archives
from marginloom.session import scoped_settings
from tests.llm.corpus import documents, prose

ROWS = [(seed, prose(seed, 200)) for seed in range(60)]


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it has yielded all its batches."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("this executor is lost, for the test")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.fixture
def small_batches(spark):
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield


def test_retried_tasks_archive_every_page_once(spark, small_batches, tmp_path):
    pages = documents(spark, ROWS).selectExpr(
        "doc_id AS page_id", "'u' AS url", "text AS html"
    )
    write_archives(fail_first_task_attempt(pages), str(tmp_path))
    archived_df = read_archives(spark, str(tmp_path)).select(
        extract_page_id("record_id"), "payload"
    )
    assert sorted(archived_df.collect()) == [
        (doc_id, text.encode()) for doc_id, text in ROWS
    ]


def test_retried_tasks_pack_the_same_sequences(spark, small_batches):
    docs = documents(spark, ROWS)
    baseline, retried = (
        sorted(queries.pack_and_list_pieces(df).collect())
        for df in (docs, fail_first_task_attempt(docs))
    )
    assert retried == baseline


def test_filters_evaluate_udf_once_without_shuffle(spark, small_data, capsys):
    docs, benchmark = (
        queries.load_table(spark, small_data, name)
        for name in ("documents", "benchmark")
    )
    for filtered_df in (
        find_contamination(docs, benchmark).filter("NOT contaminated"),
        apply_quality_rules(docs).filter("kept"),
        scan_licenses(docs).filter("size(licenses) = 0"),
    ):
        filtered_df.explain("formatted")
        operators = re.findall(r"(?m)^\(\d+\) (\w+)", capsys.readouterr().out)
        assert operators.count("ArrowEvalPython") == 1 and "Exchange" not in operators
