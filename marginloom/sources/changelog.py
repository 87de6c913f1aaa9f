"""A keyed merge-on-read table. Changes are appended and resolved on read, so write cost scales with batch size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from marginloom.sources.versioned import VersionedTable

BATCH = "batch_no"

# Tiered compaction: every 8th batch is compacted with the previous 7, every 64th with the previous 63, and so on.
# Both the rewrites per row and the partitions opened per read are therefore logarithmic in the number of batches.
COMPACTION_INTERVAL = 8


class ChangeLog:
    """A change log stored in ``folder``. ``resolve`` deduplicates rows, each tagged with ``BATCH``, to one per key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._parts = VersionedTable(
            spark,
            folder,
            col(BATCH),
            StructType([*schema, StructField(BATCH, LongType())]),
        )
        self._resolve = resolve
        self.has_batch = self._parts.has_batch

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._resolve(self._parts.read())

    def append(self, changes: DataFrame, label: str | None = None) -> None:
        """Atomically commit a batch, which must contain at most one row per key."""
        batch_no, batches_to_compact = self._parts.version() + 1, 1
        while batch_no % (batches_to_compact * COMPACTION_INTERVAL) == 0:
            batches_to_compact *= COMPACTION_INTERVAL
        batch_col = lit(batch_no).cast("long")
        replaced_partitions = {
            str(previous_no)
            for previous_no in range(batch_no - batches_to_compact + 1, batch_no)
        }
        if replaced_partitions:
            changes = self._resolve(
                self._parts.read(replaced_partitions).unionByName(
                    changes.withColumn(BATCH, batch_col)
                )
            )
        self._parts.replace(
            replaced_partitions, changes.withColumn(BATCH, batch_col), label
        )
