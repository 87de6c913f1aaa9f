"""Range partitioning for globally ordering wide rows with a single shuffle.

Range boundaries and totals are computed on a narrow projection of the keys. Each row's range and that range's offset
are therefore known before the shuffle, so the wide rows can be numbered without being materialized or sampled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    explode,
    floor,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from marginloom.llm.columns import lengths_to_offsets

# Ranges are serialized with the tasks, at 8 bytes each plus 8 per key field. At this cap they grow larger instead.
MAX_RANGES = 1 << 20


def _encode_sort_keys(keys: pa.StructArray) -> np.ndarray:
    """Encode structs of longs as order-preserving byte strings."""
    unsigned = (
        np.column_stack([field.to_numpy() for field in keys.flatten()])
        ^ np.iinfo(np.int64).min
    )
    return (
        np.ascontiguousarray(unsigned, ">i8")
        .view(f"S{8 * keys.type.num_fields}")
        .ravel()
    )


@dataclass(frozen=True)
class KeyRanges:
    """The lower bound of each key range and the cumulative weight before it. ``before`` ends with the total weight."""

    lowest: np.ndarray
    before: np.ndarray

    @classmethod
    def measure(cls, keys: DataFrame, size_per_range: int) -> "KeyRanges":
        """Compute ranges from a materialized DataFrame of ``key`` (a struct of longs), ``weight`` and ``size``.

        All three must be non-null. Rows with equal keys share a range, so hot keys need a tiebreaker field.

        Targets one range per ``size_per_range`` and at least one per core. Spark balances ranges by row count, so each
        row gets an extra copy per multiple of the mean size. This keeps ranges within twice their share of both row
        count and size.
        """
        total_size, mean_size = keys.agg(F.sum("size"), avg("size")).first()
        num_ranges = max(
            math.ceil((total_size or 0) / size_per_range),
            keys.sparkSession.sparkContext.defaultParallelism,
        )
        copy_index = explode(
            sequence(lit(0), floor(col("size") / max(mean_size or 0, 1)))
        )
        ranges = (
            keys.select("key", "weight", copy_index.alias("copy"))
            .repartitionByRange(min(num_ranges, MAX_RANGES), "key")
            .groupBy(spark_partition_id())
            .agg(
                F.min("key").alias("lowest"),
                F.sum(when(col("copy") == 0, col("weight"))).alias("weight"),
            )
            .toArrow()
            .sort_by("lowest")
        )
        return cls(
            _encode_sort_keys(ranges["lowest"].combine_chunks()),
            lengths_to_offsets(ranges["weight"].to_numpy()),
        )

    @property
    def total(self) -> int:
        """The total weight of all rows."""
        return int(self.before[-1])

    def deal(
        self, df: DataFrame, key: Column, range_col: str, offset_col: str
    ) -> DataFrame:
        """Repartition by key range, adding the range id as ``range_col`` and the preceding weight as ``offset_col``."""
        boundaries, offsets = self.lowest[1:], self.before

        @arrow_udf("number int, before long")
        def find_range(keys: pa.Array) -> pa.Array:
            range_ids = np.searchsorted(
                boundaries, _encode_sort_keys(keys), side="right"
            ).astype(np.int32)
            return pa.StructArray.from_arrays(
                [range_ids, offsets[range_ids]], ["number", "before"]
            )

        assigned = df.withColumn(range_col, find_range(key))
        assigned = assigned.withColumns(
            {offset_col: col(range_col)["before"], range_col: col(range_col)["number"]}
        )
        return assigned.repartitionById(len(boundaries) + 1, col(range_col))
