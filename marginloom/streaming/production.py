"""Streaming jobs for production workbooks and hand-off rows."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from marginloom.functions.aggregates import last_non_null
from marginloom.functions.numbers import safe_divide, total
from marginloom.jobs.output import RESULT_TABLE, JobOutput
from marginloom.plans import sheets
from marginloom.plans.articles import known_articles
from marginloom.plans.production import (
    CUSTOMER_MONTH,
    conform_handoff,
    filter_reportable_rows,
)
from marginloom.sources.folders import DropFolder, file_name_matches
from marginloom.sources.tables import read_table, store_table
from marginloom.sources.workbooks import decode_workbooks
from marginloom.streaming.feeds import read_folder_stream, read_table_stream
from marginloom.streaming.running import (
    build_append_writer,
    run_available_now,
    deduplicate_within_batches,
    totals_table,
    build_upsert_writer,
)
from marginloom.workspace import materialize


def month_to_date(production_df: DataFrame) -> DataFrame:
    """Compute the running row count, total area, latest revenue and revenue per square metre by customer and month."""
    return (
        filter_reportable_rows(production_df)
        .groupBy(*CUSTOMER_MONTH)
        .agg(
            count("*").alias("row_count"),
            total("m2").alias("m2"),
            last_non_null(col("revenue"), col("row_id")).alias("revenue"),
        )
        .withColumn("revenue_per_m2", safe_divide(col("revenue"), col("m2")))
    )


def orphan_alerts(production_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Return distinct (period, article) pairs for reportable rows whose article is missing from the article master.

    Known articles are filtered out before the stateful deduplication, so the state store holds only alerts.
    """
    articles_df = (
        filter_reportable_rows(production_df)
        .filter(col("article").isNotNull())
        .select("period", "article")
    )
    return (
        deduplicate_within_batches(articles_df)
        .join(master_df, "article", "left_anti")
        .select("period", "article")
        .dropDuplicates()
    )


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Consolidate each new production workbook exactly once, from ``folder`` if given or else ``workbook_files``.

    Workbooks are independent, so the stream is stateless. Each micro-batch overwrites its own subdirectory, which
    makes retries idempotent.
    """
    output = JobOutput(spark, "stream_workbook_ingest", output_dir)
    is_workbook = file_name_matches(sheets.WORKBOOK_PATTERN)
    drop_folder = DropFolder.walk(spark, folder).only(is_workbook) if folder else None

    def consolidate_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = replace(drop_folder, listing=batch_df) if drop_folder else batch_df
        decoded_df = materialize(decode_workbooks(files, sheets.PRODUCTION_SHEETS))
        inspected_df = materialize(sheets.inspect_workbooks(decoded_df))
        batch_dir = f"batch={batch_id}"
        store_table(
            sheets.consolidate_workbooks(decoded_df, inspected_df),
            output.path(RESULT_TABLE, batch_dir),
        )
        store_table(
            sheets.get_invalid_workbooks(inspected_df),
            output.path("quarantine", "workbooks", batch_dir),
        )

    with output:
        stream_df = (
            read_folder_stream(drop_folder, output)
            if drop_folder
            else read_table_stream(data_dir, "workbook_files", output).filter(
                is_workbook
            )
        )
        run_available_now(
            output, workbooks=stream_df.writeStream.foreachBatch(consolidate_batch)
        )
        return output.read(RESULT_TABLE, StructType.fromDDL(sheets.CONSOLIDATED_SCHEMA))


def stream_customer_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each customer's month-to-date area and revenue per square metre as rows arrive."""
    with JobOutput(spark, "stream_customer_area", output_dir) as output:
        totals_df = month_to_date(
            conform_handoff(read_table_stream(data_dir, "production_rows", output))
        )
        table = totals_table(totals_df, output.path(RESULT_TABLE), CUSTOMER_MONTH)
        run_available_now(output, totals=build_upsert_writer(totals_df, table))
        return table.read()


def stream_orphan_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per month and article for incoming production rows with no match in the article master."""
    with JobOutput(spark, "stream_orphan_alerts", output_dir) as output:
        master_df = output.store(
            "known_articles",
            known_articles(read_table(spark, data_dir, "article_sheet")),
        )
        alerts_df = orphan_alerts(
            conform_handoff(read_table_stream(data_dir, "production_rows", output)),
            master_df,
        )
        run_available_now(
            output, alerts=build_append_writer(alerts_df, output.path(RESULT_TABLE))
        )
        return output.read(RESULT_TABLE, alerts_df.schema)
