"""Manage a job's output directory.

result/              result rows, as Parquet
export/              the same rows as CSV, for jobs that export
quarantine/<name>/   rejected input, with the rejection reason
summary.json         row counts; marked finished only after all other output is written
_replaced/           output from previous runs; nothing is ever deleted
"""

import logging
import posixpath
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from marginloom.operators.frames import create_local_df
from marginloom.session import run_concurrently
from marginloom.sources.filesystem import is_folder, read_json, write_json
from marginloom.sources.tables import store_table
from marginloom.workspace import new_scratch_path

log = logging.getLogger("marginloom")

RESULT_TABLE = "result"
EXPORT_DIR = "export"
SUMMARY_FILE = "summary.json"

CsvWriter = Callable[[DataFrame, str], None]


class JobOutput:
    """Writes a job's tables and collects row counts during each write. Use it as a context manager around the job.

    A rerun overwrites each table. ``inputs`` is a fingerprint of the job's inputs, used on restart to check whether a
    finished result is still up to date.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        folder: str | None = None,
        inputs: str | None = None,
    ) -> None:
        self.spark = spark
        self.job = job
        self.folder = folder or new_scratch_path(spark, job)
        self.inputs = inputs
        self.counts: dict[str, int] = {}

    def __enter__(self) -> "JobOutput":
        self._write_summary("running")
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: Any) -> None:
        state = "failed" if exc_type else "finished"
        self._write_summary(state)
        log.info("%s %s in %s: %s", self.job, state, self.folder, self.counts)

    def path(self, *parts: str) -> str:
        """Return a path under the job's output directory."""
        return posixpath.join(self.folder, *parts)

    def resume(self) -> bool:
        """Return whether a previous run finished here with the same inputs, and restore its counts if so."""
        summary = read_json(self.spark, self.path(SUMMARY_FILE)) or {}
        is_current = (
            summary.get("state") == "finished" and summary.get("inputs") == self.inputs
        )
        if is_current:
            self.counts = summary["counts"]
        return is_current

    def store(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        **metrics: Column,
    ) -> DataFrame:
        """Write a Parquet table and return the stored rows. ``metrics`` are additional aggregates for the summary."""
        observation = Observation()
        stored_df = store_table(
            self._counted(df, observation, name, metrics), self.path(name), partition_by
        )
        self.counts.update(observation.get)
        return stored_df

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table written by a streaming query, or return an empty DataFrame if no batch was written."""
        if not is_folder(self.spark, self.path(name)):
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Write rejected input to a quarantine table, and log a warning if there is any."""
        self.store(f"quarantine/{name}", rejected_df)
        self.warn_if_any(
            f"quarantine/{name}", f"rejected, see {self.path('quarantine', name)}"
        )

    def export(self, df: DataFrame, writer: CsvWriter) -> None:
        """Write the CSV export with one of the writers in ``sources.delimited``."""
        observation = Observation()
        writer(self._counted(df, observation, EXPORT_DIR, {}), self.path(EXPORT_DIR))
        self.counts.update(observation.get)

    def publish(
        self, df: DataFrame, writer: CsvWriter, **rejected_dfs: DataFrame
    ) -> DataFrame:
        """Store and export a stage's result, quarantine rejected input concurrently, and return the stored rows."""

        def store_and_export() -> DataFrame:
            stored_df = self.store(RESULT_TABLE, df)
            self.export(stored_df, writer)
            return stored_df

        quarantine_tasks = (
            partial(self.quarantine, name, rejected_df)
            for name, rejected_df in rejected_dfs.items()
        )
        return run_concurrently(self.spark, store_and_export, *quarantine_tasks)[0]

    def warn_if_any(self, count_name: str, message: str) -> None:
        """Log a warning if the named count is not zero."""
        if self.counts[count_name]:
            log.warning("%s: %s %s", self.job, self.counts[count_name], message)

    @staticmethod
    def _counted(
        df: DataFrame, observation: Observation, name: str, metrics: dict[str, Column]
    ) -> DataFrame:
        return df.observe(
            observation,
            count("*").alias(name),
            *(expr.alias(key) for key, expr in metrics.items()),
        )

    def _write_summary(self, state: str) -> None:
        summary = {
            "job": self.job,
            "state": state,
            "inputs": self.inputs,
            "counts": self.counts,
        }
        write_json(self.spark, self.path(SUMMARY_FILE), summary)
