"""Helpers for adding columns computed from whole texts, in size-bounded slices of rows and without a shuffle."""

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marginloom.workspace import ship_library

SLICE_BYTES = 1 << 20


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def spare_name(label: str) -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{label}_{uuid.uuid4().hex[:8]}"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(content: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``content``. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_row_slices(
    values: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split rows into slices of at most ``slice_bytes`` plus one value. Individual values are never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[
        :-1
    ]
    starts = np.flatnonzero(np.diff(byte_offsets // slice_bytes, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def with_arrow_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Mapping[str, object]],
    *inputs: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema`` using an Arrow UDF, overwriting existing columns of the same name.

    ``compute`` receives one Arrow array per input and returns one array per new column, keyed by name. Slice size is
    measured on the first input. Only the inputs are serialized to Python, and only the new columns are sent back.
    """
    ship_library(df.sparkSession)
    fields = list(ddl_to_arrow_schema(schema))

    @arrow_udf(schema)
    def compute_udf(*arrays: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in iter_row_slices(arrays[0], slice_bytes):
            cols = compute(*(array[row_slice] for array in arrays))
            chunks.append(
                pa.StructArray.from_arrays(
                    [pa.array(cols[f.name], f.type) for f in fields], fields=fields
                )
            )
        return pa.concat_arrays(chunks)

    # explode blocks predicate pushdown, so filtering on the new columns does not evaluate the UDF a second time.
    result_col = spare_name("result")
    result_df = df.withColumn(result_col, explode(F.array(compute_udf(*inputs))))
    return result_df.withColumns(
        {field.name: col(result_col)[field.name] for field in fields}
    ).drop(result_col)
