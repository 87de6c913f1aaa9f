"""A partitioned Parquet table with atomic updates.

Overwriting a directory that a merge also reads loses data if the merge fails partway. Instead, each update writes the
changed partitions to a new directory and then commits a manifest of partition locations. Readers see the previous
version until the commit. Unchanged partitions are not rewritten, and nothing is deleted. Concurrent writers are not
supported.
"""

import posixpath
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from marginloom.operators.frames import create_local_df
from marginloom.sources.filesystem import list_names, publish_json, read_json

_PARTITION = "part"


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A versioned table in ``folder``. ``partition`` must have low cardinality, such as a period or a hash bucket."""

    spark: SparkSession
    folder: str
    partition: Column
    schema: StructType

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``."""
        return [
            row[0] for row in rows.select(self._partition_name()).distinct().collect()
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally limited to the given partitions."""
        paths = [
            posixpath.join(self.folder, location)
            for name, location in self._latest()["partitions"].items()
            if partitions is None or name in partitions
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def has_batch(self, batch_id: str) -> bool:
        """Return whether an update with this batch ID has been committed."""
        return batch_id in self._latest()["batches"]

    def last_batch(self) -> str | None:
        """Return the most recently committed batch ID, if any."""
        return next(reversed(self._latest()["batches"]), None)

    def version(self) -> int:
        """Return the current version, which is the number of committed updates."""
        return self._latest()["version"]

    def replace(
        self, partitions: Collection[str], rows: DataFrame, batch_id: str | None = None
    ) -> None:
        """Commit a version in which ``rows`` overwrite the given partitions and any others present in ``rows``."""
        latest = self._latest()
        version = latest["version"] + 1
        version_dir = f"data/{version}-{uuid.uuid4().hex}"
        output_df = rows.select(
            *self.schema.names, self._partition_name().alias(_PARTITION)
        )
        output_df.write.partitionBy(_PARTITION).parquet(
            posixpath.join(self.folder, version_dir)
        )
        retained = {
            name: location
            for name, location in latest["partitions"].items()
            if name not in partitions
        }
        written = {
            name.removeprefix(f"{_PARTITION}="): f"{version_dir}/{name}"
            for name in list_names(self.spark, posixpath.join(self.folder, version_dir))
            if name.startswith(f"{_PARTITION}=")
        }
        batch_ids = latest["batches"] + ([batch_id] if batch_id else [])
        manifest = {
            "version": version,
            "batches": batch_ids,
            "partitions": retained | written,
        }
        publish_json(
            self.spark,
            posixpath.join(self.folder, "versions", f"{version:012d}.json"),
            manifest,
        )

    def _partition_name(self) -> Column:
        return coalesce(self.partition.cast("string"), lit("none"))

    def _latest(self) -> dict[str, Any]:
        manifest_dir = posixpath.join(self.folder, "versions")
        manifest_names = [
            name
            for name in list_names(self.spark, manifest_dir)
            if name.endswith(".json")
        ]
        if not manifest_names:
            return {"version": 0, "batches": [], "partitions": {}}
        return read_json(self.spark, posixpath.join(manifest_dir, manifest_names[-1]))
