"""Row numbers, ranks, running totals and lag/lead without shuffling a whole group into one task.

A window partitioned by year would put all of a year's customers in a single task. These operators instead sort rows
into balanced range partitions, process each independently, and use a per-range summary to carry state across
partition boundaries.

``group_cols`` must be calendar columns, such as a year or a period. The summary then has at most one row per range
plus one per month, and is broadcast.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    isnull,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from marginloom.functions.numbers import null_to_zero
from marginloom.operators.frames import union_by_name
from marginloom.operators.skew import rows_per_slice
from marginloom.workspace import materialize, materialize_with_metrics

RANGE_ID = "_range"
POSITION = "_position"
PLANNED_RANGE_ID = "_planned_range"

# Spark zero-pads part file numbers to five digits, so at most this many files sort correctly by name.
MAX_RANGES = 100_000

# Target size of a planned range in slices, and the number of rows sampled per range to estimate its boundaries.
_SLICES_PER_RANGE, _PROBES_PER_RANGE = 16, 200


@dataclass(frozen=True)
class PlannedRanges:
    """Precomputed range boundaries that let a lookup join and a sort share one shuffle.

    ``lowest`` is an array of each range's lower bound. It affects only partitioning, never the result.
    """

    key: Column
    lowest: Column
    count: int

    @classmethod
    def estimate(cls, df: DataFrame, keys: Sequence[str]) -> "PlannedRanges":
        """Estimate ranges of bounded size from a sample, ordered by ``keys`` ascending with nulls last."""
        spark = df.sparkSession
        row_count = max(df.count(), 1)
        num_slices = math.ceil(row_count / rows_per_slice(spark))
        parallelism = min(num_slices, spark.sparkContext.defaultParallelism)
        num_ranges = min(
            max(math.ceil(num_slices / _SLICES_PER_RANGE), parallelism), MAX_RANGES
        )
        key = struct(
            *(
                field
                for name in keys
                for field in (isnull(name).alias(f"_no_{name}"), name)
            )
        )
        sampled_keys = df.sample(
            min(1.0, num_ranges * _PROBES_PER_RANGE / row_count), seed=0
        ).select(key.alias("key"))
        boundaries, metrics = materialize_with_metrics(
            materialize(sampled_keys)
            .repartitionByRange(num_ranges, "key")
            .groupBy(spark_partition_id())
            .agg(F.min("key").alias("key"))
            .agg(sort_array(collect_list("key")).alias("lowest")),
            count=F.max(size("lowest")),
        )
        return cls(key, boundaries.scalar(), metrics["count"] or 1)

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's ``PLANNED_RANGE_ID`` by binary search over the boundaries, without a shuffle."""
        range_id = col(PLANNED_RANGE_ID)
        df = df.withColumns({"_key": self.key, PLANNED_RANGE_ID: lit(0)})
        for power in reversed(range((self.count - 1).bit_length())):
            in_upper_half = get(self.lowest, range_id + 2**power) <= col("_key")
            df = df.withColumn(
                PLANNED_RANGE_ID, range_id + when(in_upper_half, 2**power).otherwise(0)
            )
        return df.drop("_key")

    def join(
        self, facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Repartition labelled facts by planned range and enrich them with the lookup's non-key columns.

        ``lookup`` has one row per key and ``PLANNED_RANGE_ID``. It is unioned with the facts because a regular join
        would reshuffle them by key. A hot key spans many ranges, so no window partition is larger than a range.
        """
        key_window = Window.partitionBy(*keys, PLANNED_RANGE_ID)
        return (
            union_by_name([facts.withColumn("_is_fact", lit(True)), lookup])
            .repartitionById(self.count, col(PLANNED_RANGE_ID))
            .withColumns(
                {
                    name: F.max(name).over(key_window)
                    for name in lookup.drop(*keys, PLANNED_RANGE_ID).columns
                }
            )
            .filter("_is_fact")
            .drop("_is_fact")
        )


def sort_for_write(df: DataFrame, sort_cols: Sequence[Column | str]) -> DataFrame:
    """Sort rows into at most ``MAX_RANGES`` partitions, so that output file names follow the sort order."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if (
        max(int(initial_partitions or 0), int(conf.get("spark.sql.shuffle.partitions")))
        <= MAX_RANGES
    ):
        return df.orderBy(*sort_cols)
    return df.repartitionByRange(MAX_RANGES, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def sort_into_ranges(df: DataFrame, sort_cols: Sequence[Column | str]) -> DataFrame:
    """Sort and materialize rows with a ``RANGE_ID`` and an increasing ``POSITION`` that is consecutive per range.

    ``sort_cols`` must uniquely identify each row, so that ties cannot skew a range. Materializing fixes the
    boundaries, which Spark would otherwise resample on every use. The shuffle is skipped if rows have a
    ``PLANNED_RANGE_ID`` for the same sort order and are all still in their planned partitions.
    """
    position_cols = {
        RANGE_ID: spark_partition_id(),
        POSITION: monotonically_increasing_id(),
    }
    if PLANNED_RANGE_ID in df.columns:
        locally_sorted = df.sortWithinPartitions(*sort_cols).withColumns(position_cols)
        materialized, metrics = materialize_with_metrics(
            locally_sorted, moved=count_if(col(RANGE_ID) != col(PLANNED_RANGE_ID))
        )
        if not metrics["moved"]:
            return materialized.drop(PLANNED_RANGE_ID)
        df = materialized.drop(PLANNED_RANGE_ID, *position_cols)
    return materialize(sort_for_write(df, sort_cols).withColumns(position_cols))


def _summarize_ranges(
    sorted_df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by range and group, adding the ``_shift`` offset from a position to its row number in the group."""
    summary = sorted_df.groupBy(RANGE_ID, *group_cols).agg(
        F.count("*").alias("_rows"), F.min(POSITION).alias("_start"), *aggregates
    )
    offset = _sum_preceding_ranges("_rows", group_cols) - col("_start") + 1
    return summary.withColumn("_shift", offset).drop("_rows", "_start")


def _sum_preceding_ranges(name: str, group_cols: Sequence[str]) -> Column:
    preceding_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy(RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return null_to_zero(F.sum(name).over(preceding_ranges))


def with_row_number(
    sorted_df: DataFrame,
    name: str,
    group_cols: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group. The input comes from ``sort_into_ranges``, sorted by ``group_cols`` first.

    Each column in ``running`` also gets a running total, ``running_<column>``, and a group total, ``total_<column>``.
    """
    summary = _summarize_ranges(
        sorted_df, group_cols, *(F.sum(column).alias(column) for column in running)
    )
    group_window = Window.partitionBy(*group_cols)
    range_offsets = summary.select(
        RANGE_ID,
        *group_cols,
        "_shift",
        *(
            _sum_preceding_ranges(column, group_cols).alias(f"running_{column}")
            for column in running
        ),
        *(
            F.sum(column).over(group_window).alias(f"total_{column}")
            for column in running
        ),
    )
    running_window = (
        Window.partitionBy(RANGE_ID, *group_cols)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        f"running_{column}": col(f"running_{column}")
        + null_to_zero(F.sum(column).over(running_window))
        for column in running
    }
    return (
        sorted_df.join(broadcast(range_offsets), [RANGE_ID, *group_cols])
        .withColumns({name: col(POSITION) + col("_shift"), **sums})
        .drop(RANGE_ID, POSITION, "_shift")
    )


def with_rank(
    df: DataFrame, name: str, score: Column, group_cols: Sequence[str], unique_by: str
) -> DataFrame:
    """Rank each group's rows by ascending score, nulls last. Ties share a rank and leave gaps (1, 2, 2, 4).

    A tie that spans multiple ranges must be the last score of the range where it starts, so only the rank of each
    range's last score needs to be broadcast.
    """
    scored = df.withColumn(
        "_score", struct(score.isNull().alias("missing"), score.alias("value"))
    )
    sorted_df = sort_into_ranges(scored, [*group_cols, "_score", unique_by])
    last_tie = F.max(struct("_score", (-col(POSITION)).alias("negated_start"))).alias(
        "_last"
    )
    summary = materialize(_summarize_ranges(sorted_df, group_cols, last_tie))
    boundary_ranks = summary.groupBy(*group_cols, "_last._score").agg(
        F.min(col("_shift") - col("_last.negated_start")).alias("_border_rank")
    )
    rank_in_range = F.min(POSITION).over(
        Window.partitionBy(RANGE_ID, *group_cols, "_score")
    ) + col("_shift")
    return (
        sorted_df.join(broadcast(summary.drop("_last")), [RANGE_ID, *group_cols])
        .join(broadcast(boundary_ranks), [*group_cols, "_score"], "left")
        .select(*df.columns, coalesce("_border_rank", rank_in_range).alias(name))
    )


def with_lag_or_lead(
    sorted_df: DataFrame, name: str, value: Column, keys: Sequence[str], following: bool
) -> DataFrame:
    """Add a skew-safe ``lag`` of the non-null ``value`` per key, or a ``lead`` if ``following`` is true.

    ``sorted_df`` comes from ``sort_into_ranges``, sorted by the keys first, and may have been filtered since.
    Only one key can span each range boundary, so at most one row per range is broadcast.
    """
    direction = -1 if following else 1
    position = col(POSITION) * direction
    cross_range_window = Window.partitionBy(*keys).orderBy(col(RANGE_ID) * direction)
    boundary_values = (
        sorted_df.groupBy(RANGE_ID, *keys)
        .agg(max_by(value, position).alias("_edge"))
        .withColumn("_edge", lag("_edge").over(cross_range_window))
        .filter(col("_edge").isNotNull())
    )
    in_range_window = Window.partitionBy(RANGE_ID, *keys).orderBy(position)
    return (
        sorted_df.join(broadcast(boundary_values), [RANGE_ID, *keys], "left")
        .withColumn(name, coalesce(lag(value).over(in_range_window), "_edge"))
        .drop("_edge")
    )


def with_running_total(
    sorted_df: DataFrame, name: str, column: str, keys: Sequence[str]
) -> DataFrame:
    """Add a running total of ``column`` per key, for any key skew or cardinality.

    ``sorted_df`` comes from ``sort_into_ranges``, sorted by the keys first. At most one row per range is broadcast.
    """
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_offsets = (
        sorted_df.groupBy(RANGE_ID, *keys)
        .agg(F.sum(column).alias("_carried"))
        .withColumn("_carried", F.sum("_carried").over(preceding_ranges))
        .filter(col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(RANGE_ID, *keys)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sorted_df.join(broadcast(range_offsets), [RANGE_ID, *keys], "left")
        .withColumn(
            name,
            null_to_zero("_carried") + null_to_zero(F.sum(column).over(running_window)),
        )
        .drop("_carried")
    )
