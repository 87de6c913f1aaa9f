"""Decode spreadsheet files into a single table of cell positions and values.

This is the only step that parses workbook files. Compressed files are not splittable, so decoding is parallelized per
file. Header detection, type conversion and joins all run in Spark on the resulting cells.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marginloom.operators.frames import use_all_cores
from marginloom.sources import xls, xlsx
from marginloom.sources.folders import DropFolder, Files, iter_archived_files
from marginloom.sources.tables import SCHEMAS, store_table
from marginloom.sources.xls_values import resolve_values
from marginloom.workspace import new_scratch_path, ship_library

# Set this to true to make every job decode legacy binary workbooks instead of quarantining them.
LEGACY_SETTING = "spark.marginloom.decodeLegacyWorkbooks"

DECODED_SCHEMA = f"{SCHEMAS['sheet_cells']}, error string"
CELLS_PER_BATCH = 20_000

_ARROW_ROW_TYPE = pa.struct(
    {
        "file_path": pa.string(),
        "sheet": pa.string(),
        "sheet_idx": pa.int32(),
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "cell_value": pa.string(),
        "error": pa.string(),
    }
)

# Task output schema when legacy decoding is enabled. See ``resolve_values`` for the extra columns.
_RECORD_SCHEMA = (
    f"{SCHEMAS['sheet_cells']}, kind int, bits bigint, file_no bigint, error string"
)
_ARROW_RECORD_TYPE = pa.struct(
    [
        *list(_ARROW_ROW_TYPE)[:-1],
        ("kind", pa.int32()),
        ("bits", pa.int64()),
        ("file_no", pa.int64()),
        _ARROW_ROW_TYPE["error"],
    ]
)


@dataclass(frozen=True)
class DecodedWorkbooks:
    """Views over a persisted ``decode_workbooks`` result."""

    rows: DataFrame

    @property
    def cells(self) -> DataFrame:
        """One row per non-empty cell."""
        return self.rows.filter(col("sheet").isNotNull()).drop("error")

    @property
    def files(self) -> DataFrame:
        """One row per file, with its decoding ``error`` (null on success)."""
        return self.rows.filter(col("sheet").isNull()).select("file_path", "error")

    @property
    def failures(self) -> DataFrame:
        """One row per file that failed to decode, with the failure ``reason``."""
        return self.files.filter(col("error").isNotNull()).withColumnRenamed(
            "error", "reason"
        )


def decode_workbooks(
    files: DataFrame | DropFolder,
    sheets: Collection[str | int] | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Decode a drop folder or file table into cell rows, plus one status row per file.

    Decoding is expensive, so persist the result. ``sheets`` filters sheets by name or tab index. A file that fails at
    any point produces only a status row with the error and does not affect other files.

    Legacy binary files fail unless ``legacy`` or ``LEGACY_SETTING`` is enabled. In that case, files are read eagerly
    and their raw records are staged in the shared folder, so the shared string join does not read any file twice.
    """
    spark = (files.listing if isinstance(files, DropFolder) else files).sparkSession
    legacy = legacy or spark.conf.get(LEGACY_SETTING, "false").lower() == "true"
    ship_library(spark)

    def decode_partition(partition_files: Files) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        # Paths in a file table may not be unique, so assign each file an ID for the shared string join.
        indexed_files = enumerate(
            partition_files, TaskContext.get().partitionId() << 32
        )
        for chunk in (
            chunk
            for file_no, file in indexed_files
            for chunk in _decode_file(file_no, *file, sheets, legacy)
        ):
            buffer.append(chunk)
            row_count += len(chunk)
            if row_count >= CELLS_PER_BATCH:
                yield pa.RecordBatch.from_struct_array(pa.concat_arrays(buffer))
                buffer, row_count = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.concat_arrays(buffer))

    schema = _RECORD_SCHEMA if legacy else DECODED_SCHEMA
    if isinstance(files, DropFolder):
        decoded_df = files.map_files(decode_partition, schema)
    else:
        repartitioned_df = use_all_cores(files.select("file_path", "content"))
        decoded_df = repartitioned_df.mapInArrow(
            lambda batches: decode_partition(iter_archived_files(batches)), schema
        )
    return (
        resolve_values(store_table(decoded_df, new_scratch_path(spark, "cell-records")))
        if legacy
        else decoded_df
    )


def _read_rows(
    file_no: int,
    file_path: str,
    content: bytes | None,
    sheets: Collection[str | int] | None,
    legacy: bool,
) -> Iterator[tuple]:
    def flatten_sheets(
        worksheets: Iterable[tuple[str, Iterator[tuple]]], *extra_fields: int | None
    ) -> Iterator[tuple]:
        return (
            (file_path, name, index, *cell, *extra_fields, None)
            for index, (name, cells) in enumerate(worksheets)
            for cell in cells
            if sheets is None or name in sheets or index in sheets
        )

    if not content:
        raise ValueError(
            "the file cannot be opened" if content is None else "the file is empty"
        )
    if not content.startswith(xls.SIGNATURE):
        worksheets = xlsx.read_sheets(content)
        return (
            flatten_sheets(worksheets, None, None, file_no)
            if legacy
            else flatten_sheets(worksheets)
        )
    if not legacy:
        raise ValueError(
            f"a legacy binary workbook, which is decoded only if {LEGACY_SETTING} is true"
        )
    strings, worksheets = xls.read_workbook(content)
    shared_string_rows = (
        (file_path, None, None, None, None, text, xls.SST, index, file_no, None)
        for index, text in enumerate(strings)
    )
    return chain(shared_string_rows, flatten_sheets(worksheets, file_no))


def _decode_file(
    file_no: int,
    file_path: str,
    content: bytes | None,
    sheets: Collection[str | int] | None,
    legacy: bool,
) -> list[pa.StructArray]:
    chunks = []
    error = None
    row_type = _ARROW_RECORD_TYPE if legacy else _ARROW_ROW_TYPE
    try:
        rows = _read_rows(file_no, file_path, content, sheets, legacy)
        while chunk := list(islice(rows, CELLS_PER_BATCH)):
            chunks.append(pa.array(chunk, row_type))
    except MemoryError:
        raise
    except Exception as exc:
        # Corrupt files can raise archive, decompression, XML or index errors. Treat them all as decoding failures.
        chunks, error = [], f"{type(exc).__name__}: {exc}"
    return [*chunks, pa.array([{"file_path": file_path, "error": error}], row_type)]
