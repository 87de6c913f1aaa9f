"""Helpers for running streaming queries over all available input with exactly-once output."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from marginloom.jobs.output import JobOutput
from marginloom.session import scoped_settings
from marginloom.sources.changelog import BATCH, ChangeLog

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_within_batches(stream_df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle.

    Streaming deduplication and joins have no map-side combine, so a heavily duplicated row would overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, regardless of how late duplicates arrive."""
    return deduplicate_within_batches(stream_df).dropDuplicates()


def build_append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table. The sink's metadata log hides files from uncommitted batches."""
    return stream_df.writeStream.format("parquet").option("path", path)


def totals_table(totals_df: DataFrame, path: str, keys: Sequence[str]) -> ChangeLog:
    """Return a changelog table for a streaming aggregate that resolves each key to its row from the latest batch."""
    metrics = struct(*(name for name in totals_df.columns if name not in keys))

    def get_latest_records(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(max_by(metrics, BATCH).alias("latest"))
            .select(*keys, "latest.*")
        )

    return ChangeLog(totals_df.sparkSession, path, totals_df.schema, get_latest_records)


def build_upsert_writer(totals_df: DataFrame, table: ChangeLog) -> DataStreamWriter:
    """Build a writer that upserts only the aggregate rows changed by each micro-batch.

    Rows hold full totals rather than deltas, so replaying a batch is idempotent.
    """
    return totals_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.append(batch_df)
    )


def run_available_now(output: JobOutput, **writers: DataStreamWriter) -> None:
    """Run the named writers concurrently until all available input is processed."""
    # Each shuffle partition opens its own state store and is never coalesced, so default to one partition per core.
    settings = {
        **STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(
            output.spark.sparkContext.defaultParallelism
        ),
    }
    queries = {}
    try:
        with scoped_settings(output.spark, settings):
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", output.path("checkpoints", name)
                )
                queries[name] = checkpointed_writer.trigger(availableNow=True).start()
        for name, query in queries.items():
            query.awaitTermination()
            output.counts[f"{name}_batches"] = (
                query.lastProgress.batchId + 1 if query.lastProgress else 0
            )
    finally:
        for query in queries.values():
            query.stop()
