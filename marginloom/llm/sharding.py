"""Sharding with Hilbert curve clustering on multiple metadata columns.

Each column is bucketed into cells with similar row counts, and a row's cells determine its Hilbert index. The curve
moves one cell at a time, so a contiguous segment has a small bounding box across all columns. A filter on any of them
can therefore skip most files using min/max statistics.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    col,
    count,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from marginloom.functions.numbers import null_to_zero
from marginloom.llm.columns import spare_name
from marginloom.llm.ranges import KeyRanges
from marginloom.operators.ordering import with_row_number, sort_into_ranges
from marginloom.operators.skew import HotKeys
from marginloom.workspace import materialize, ship_library

_MAX_CURVE_BITS = 32


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute Hilbert indices from one coordinate array per dimension (Skilling, "Programming the Hilbert curve")."""
    axes = [axis.astype(np.int64) for axis in cells]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (axis >> level ^ index) & 1
    return index


def _compute_cell_boundaries(
    df: DataFrame, bits: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the lower bounds and ids of each column's non-empty cells, at most ``2**bits`` per column.

    Values are assigned to cells by the midpoint of their cumulative row counts, which preserves their order.
    """
    names = df.columns
    axis_structs = [
        struct(
            lit(axis).alias("axis"),
            *(when(lit(name == axis), col(name)).alias(name) for name in names),
        )
        for axis in names
    ]
    counts = (
        df.select(inline(array(*axis_structs)))
        .dropna("all", subset=names)
        .groupBy("axis", *names)
        .count()
    )
    cumulative = with_row_number(
        sort_into_ranges(counts, ["axis", *names]), "place", ["axis"], ["count"]
    )
    quantile = (col("running_count") - col("count") / 2) / col("total_count")
    cells = cumulative.groupBy("axis", floor(quantile * 2**bits).alias("cell")).agg(
        *(F.min(n).alias(n) for n in names)
    )
    table = cells.toArrow().sort_by("cell")
    cells_by_axis = [table.select([name, "cell"]).drop_null() for name in names]
    return [
        (axis_cells[0].to_numpy(), axis_cells[1].to_numpy())
        for axis_cells in cells_by_axis
    ]


def _assign_cells(
    values: pa.Array, lower_bounds: np.ndarray, cell_ids: np.ndarray
) -> np.ndarray:
    is_valid = ~values.is_null(nan_is_null=True).to_numpy(zero_copy_only=False)
    cells = np.zeros(len(values), np.int64)
    cells[is_valid] = cell_ids[
        np.searchsorted(
            lower_bounds[1:],
            values.filter(is_valid).to_numpy(zero_copy_only=False),
            "right",
        )
    ]
    return cells


def _sort_key(curve_index: Column, text_hash: Column, id_hash: Column) -> Column:
    fields = {
        "curve_index": curve_index,
        "text_hash": text_hash,
        "id_hash": id_hash,
        "serial": lit(0).cast("long"),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    bits: int = 8,
    bytes_per_task: int = 32 << 20,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``; each partition of the result is sorted by them.

    Shards are contiguous segments of the curve whose row counts differ by at most one, and slots are numbered
    consecutively from 0. ``dimensions`` names numeric, string or temporal columns, each bucketed into ``2**bits``
    cells; nulls and NaN go to the first cell. Within a cell, identical texts are adjacent and the order depends only on
    ``text`` and ``doc_id``. A cell or a group of duplicate texts or rows, however large, can be split across tasks, and
    across shards as needed to balance row counts. Duplicate rows get distinct slots, and null texts and ids are
    allowed. Existing columns with the output names are overwritten. If the input is empty or has fewer rows than
    shards, some shards are empty.
    """
    if num_shards < 1 or not 1 <= bits * len(dimensions) <= _MAX_CURVE_BITS:
        raise ValueError(
            f"there must be a shard, and the dimensions must have 1 to {_MAX_CURVE_BITS} bits together"
        )
    ship_library(docs.sparkSession)
    key_col, range_col, offset_col, rank_col = map(
        spare_name, ("key", "range", "before", "rank")
    )
    hashes = (xxhash64("text"), xxhash64("doc_id"))
    size = null_to_zero(octet_length("text"))
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    projected = materialize(
        docs.select(*dimensions, *hashes, size).toDF(
            *axes, "text_hash", "id_hash", "size"
        )
    )
    boundaries = _compute_cell_boundaries(projected.select(*axes), bits)

    @arrow_udf("long")
    def compute_curve_index(*columns: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                [
                    _assign_cells(column, *bounds)
                    for column, bounds in zip(columns, boundaries)
                ],
                bits,
            )
        )

    keys = materialize(
        projected.select(
            _sort_key(
                compute_curve_index(*axes), projected.text_hash, projected.id_hash
            ).alias(key_col),
            "size",
        )
    )
    keyed_docs = docs.withColumn(
        key_col, _sort_key(compute_curve_index(*dimensions), *hashes)
    )
    if (hot_keys := HotKeys.estimate(keys, [key_col])).slices is not None:
        # Materialize the tiebreaker id so that duplicate rows keep the same distinct keys on every read.
        hot_rows, other_rows = hot_keys.split(keyed_docs)
        hot_rows = materialize(
            hot_rows.withColumn(
                key_col, col(key_col).withField("serial", monotonically_increasing_id())
            )
        )
        keyed_docs = other_rows.union(hot_rows)
        keys = hot_keys.split(keys)[1].union(hot_rows.select(key_col, size))
    ranges = KeyRanges.measure(
        keys.toDF("key", "size").withColumn("weight", lit(1)), bytes_per_task
    )

    rank_in_range = row_number().over(Window.partitionBy(range_col).orderBy(key_col))
    ranked = ranges.deal(keyed_docs, col(key_col), range_col, offset_col).withColumn(
        rank_col, col(offset_col) + rank_in_range - 1
    )
    shard = _integer_divide(col(rank_col) * num_shards, max(ranges.total, 1))
    slot = col(rank_col) - _integer_divide(
        shard * ranges.total + num_shards - 1, num_shards
    )
    sharded_docs = ranked.withColumns(
        {
            "curve_index": col(key_col)["curve_index"],
            "shard": shard.cast("int"),
            "slot": slot,
        }
    )
    return sharded_docs.drop(
        key_col, range_col, offset_col, rank_col
    ).sortWithinPartitions("shard", "slot")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("long"))


def write_shards(sharded_docs: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of ``assign_shards`` to a new directory, partitioned by shard, and read it back."""
    sharded_docs.write.partitionBy("shard").parquet(output_dir)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        output_dir
    )


def compute_file_bounds(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return ``shard``, ``first_slot``, ``rows`` and per-dimension min/max for each file written by ``write_shards``.

    A loader can use ``min_<dimension>`` and ``max_<dimension>`` to prune files without opening them.
    """
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return df.groupBy(
        df.metadataColumn("_metadata").file_path.alias("file"), "shard"
    ).agg(F.min("slot").alias("first_slot"), count("*").alias("rows"), *bounds)
