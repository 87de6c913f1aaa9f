"""Incremental batch updates that keep stored tables current without a full rebuild.

An interrupted update leaves the previous version readable. Each batch overwrites only the affected month partitions
or, when its keys are not confined to particular partitions, is appended to a change log.
"""

from collections.abc import Callable, Collection, Iterator
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from marginloom.functions.dates import period_from_file_name
from marginloom.jobs.output import RESULT_TABLE, JobOutput, log
from marginloom.plans.allocation import build_margin_report
from marginloom.plans.articles import to_master_rows, merge_master_rows
from marginloom.plans.production import (
    conform_production,
    filter_dated_rows,
    keep_latest_loads,
)
from marginloom.plans.supplier import classify_supplier_lines, spend_by_month
from marginloom.sources.changelog import ChangeLog
from marginloom.sources.tables import read_table
from marginloom.sources.versioned import VersionedTable
from marginloom.workspace import materialize

STORED_REPORT_SCHEMA = """
    row_id bigint, customer string, customer_id bigint, period date, article string, description string,
    m2 decimal(18,4), revenue double, paint double, chemicals double, labour double, margin double,
    margin_per_m2 double, refreshed boolean"""

# Default cutoff for the initial load: a new stored report is built from the rows loaded before this time.
FIRST_CUT_OFF = datetime(2025, 7, 1)


def _timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def iter_yearly_batches(rows: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield a batch ID and DataFrame per calendar year of ``loaded_at``. The ID changes if the year gains rows."""
    yearly_stats_df = rows.groupBy(F.year("loaded_at")).agg(
        F.min("loaded_at"), F.max("loaded_at"), count("*")
    )
    for year, min_loaded_at, max_loaded_at, row_count in sorted(
        yearly_stats_df.collect()
    ):
        batch_df = rows.filter(
            col("loaded_at").between(
                _timestamp_literal(min_loaded_at), _timestamp_literal(max_loaded_at)
            )
        )
        yield f"{year}: {row_count} rows up to {max_loaded_at}", batch_df


def merge_batch(
    table: VersionedTable,
    batch_id: str,
    batch_df: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the affected partitions with ``merge(stored_df, batch_df)``, skipping batches already applied."""
    if table.has_batch(batch_id):
        log.info("batch %s is already in %s", batch_id, table.folder)
        return
    affected_partitions = table.partitions_of(batch_df)
    table.replace(
        affected_partitions, merge(table.read(affected_partitions), batch_df), batch_id
    )
    log.info(
        "batch %s rewrote %s partitions of %s",
        batch_id,
        len(affected_partitions),
        table.folder,
    )


def upsert_article_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the article list into the master table in yearly batches, keeping the latest entry per article."""
    with JobOutput(spark, "upsert_article_master", output_dir) as output:
        entries_df = to_master_rows(read_table(spark, data_dir, "article_sheet"))
        master = ChangeLog(
            spark, output.path(RESULT_TABLE), entries_df.schema, merge_master_rows
        )
        for batch_id, batch_df in iter_yearly_batches(entries_df):
            if not master.has_batch(batch_id):
                master.append(merge_master_rows(batch_df), batch_id)
        return master.read()


def merge_resent_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge production rows into a stored table in yearly batches, keeping only the latest load of each workbook.

    The table is partitioned by the month in the file name, so all loads of a workbook share a partition.
    """
    with JobOutput(spark, "merge_resent_workbooks", output_dir) as output:
        production_df = read_table(spark, data_dir, "production_rows")
        table = VersionedTable(
            spark,
            output.path(RESULT_TABLE),
            period_from_file_name(col("source_file")),
            production_df.schema,
        )
        for batch_id, batch_df in iter_yearly_batches(production_df):
            merge_batch(table, batch_id, batch_df, keep_latest_loads)
        return table.read()


class StoredReport:
    """The margin report and its conformed inputs, stored as tables partitioned by month.

    The report is committed last, with the watermark (the load time that the next refresh starts from) as its batch ID.
    An interrupted refresh therefore restarts from the same watermark and overwrites any rows it had already stored
    from that time onward.
    """

    def __init__(self, output: JobOutput, rows: DataFrame, lines: DataFrame) -> None:
        open_monthly_table = partial(
            VersionedTable, output.spark, partition=col("period")
        )
        self.sources = (rows, lines)
        self.inputs = [
            open_monthly_table(output.path("inputs", name), schema=source_df.schema)
            for name, source_df in zip(("production", "supplier"), self.sources)
        ]
        self.report = open_monthly_table(
            output.path(RESULT_TABLE), schema=StructType.fromDDL(STORED_REPORT_SCHEMA)
        )

    def build(self, cutoff: datetime) -> None:
        """Store the input rows loaded before ``cutoff`` and build the initial report from them."""
        for table, source_df in zip(self.inputs, self.sources):
            table.replace(
                [],
                filter_dated_rows(
                    source_df.filter(col("loaded_at") < _timestamp_literal(cutoff))
                ),
            )
        self._publish(None, cutoff)

    def refresh(self, since: datetime) -> int:
        """Ingest the rows loaded at or after ``since``, and return the number of affected months.

        Each source is scanned once with the time filter pushed down. Stored inputs are read only for affected months.
        """
        is_new = col("loaded_at") >= _timestamp_literal(since)
        affected_months, max_loaded_at = set(), since
        for table, source_df in zip(self.inputs, self.sources):
            new_rows_df = materialize(filter_dated_rows(source_df.filter(is_new)))
            if latest_by_month := dict(
                new_rows_df.groupBy(col("period").cast("string"))
                .agg(F.max("loaded_at"))
                .collect()
            ):
                table.replace(
                    latest_by_month,
                    table.read(latest_by_month)
                    .filter(~is_new)
                    .unionByName(new_rows_df),
                )
                affected_months = affected_months | set(latest_by_month)
                max_loaded_at = max(max_loaded_at, *latest_by_month.values())
        if affected_months:
            self._publish(affected_months, max_loaded_at + timedelta(microseconds=1))
        return len(affected_months)

    def _publish(self, months: Collection[str] | None, watermark: datetime) -> None:
        """Overwrite entire month partitions, since one late-arriving row changes every allocation in its month."""
        production_df, supplier_df = (table.read(months) for table in self.inputs)
        report_df = build_margin_report(
            production_df, spend_by_month(supplier_df)
        ).withColumn("refreshed", lit(months is not None))
        self.report.replace(months or [], report_df, watermark.isoformat())


def refresh_changed_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Update the stored margin report with rows loaded since the last refresh, recomputing only the affected months.

    If no report exists yet, it is first built from the rows loaded before ``since`` (default ``FIRST_CUT_OFF``). After
    that, ``since`` is only needed to backfill rows whose load time is earlier than the current watermark.
    The ``refreshed`` column flags rows in months that a refresh has overwritten.
    """
    with JobOutput(spark, "refresh_changed_months", output_dir) as output:
        stored_report = StoredReport(
            output,
            conform_production(spark, data_dir),
            classify_supplier_lines(spark, data_dir),
        )
        if stored_report.report.last_batch() is None:
            stored_report.build(since or FIRST_CUT_OFF)
        watermark = datetime.fromisoformat(stored_report.report.last_batch())
        output.counts["months_refreshed"] = stored_report.refresh(
            min(since or watermark, watermark)
        )
        return stored_report.report.read()
