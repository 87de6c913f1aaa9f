"""Pack documents into training sequences using bounded-space best-fit bin packing.

See Csirik and Johnson, "Best is better than first".

Each partition keeps a bounded number of windows (bins) open. A document is assigned to the best-fitting window; if none
fits, the fullest window is emitted to make room. Windows still open at the end are merged, first within each partition
and then across partitions. At most one leftover window per partition is shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, inline, shiftright, substring

from marginloom.llm.columns import ddl_to_arrow_schema, iter_row_slices
from marginloom.llm.tokens import (
    ENCODING_SETTINGS,
    ENCODING_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    broadcast_encoder,
)
from marginloom.session import scoped_settings
from marginloom.sources.tables import store_table
from marginloom.workspace import new_scratch_path, ship_library

# Number of partitions whose leftover windows are merged by one task; 16 MB of token ids at a capacity of 4,096.
PARTITIONS_PER_MERGE = 1_024

_SCHEMA = """
    sequence_id long, n_tokens long, ids binary, leftover boolean,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""

# Sequence id layout, from high to low bits: partition or merge group id, 1-bit merged flag, serial number.
_SERIAL_BITS = 32
_FREE_SPACE_KEY = attrgetter("free")


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class Window:
    """A bin that accumulates the pieces of one training sequence."""

    free: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> "Window":
        self.pieces.append(piece)
        self.free -= len(piece.ids)
        return self


class OpenWindows:
    """Best-fit packer with at most ``limit`` open windows, sorted fullest first.

    Emitted windows have at most ``max_padding`` unused token slots.
    """

    def __init__(self, capacity: int, limit: int, max_padding: int) -> None:
        self.capacity = capacity
        self.limit = limit
        self.max_padding = max_padding
        self.windows: list[Window] = []

    def place(self, piece: Piece) -> Iterator[Window]:
        """Pack a piece and yield any windows closed as a result."""
        while True:
            if len(piece.ids) > self.capacity:
                head, piece = piece.cut(self.capacity)
                yield Window(self.capacity).add(head)
            elif (
                best_idx := bisect_left(
                    self.windows, len(piece.ids), key=_FREE_SPACE_KEY
                )
            ) < len(self.windows):
                window = self.windows.pop(best_idx)
                break
            elif len(self.windows) < self.limit or len(piece.ids) == self.capacity:
                window = Window(self.capacity)
                break
            else:
                fullest = self.windows.pop(0)
                if fullest.free > self.max_padding:
                    head, piece = piece.cut(fullest.free)
                    fullest.add(head)
                yield fullest
        if window.add(piece).free:
            insort(self.windows, window, key=_FREE_SPACE_KEY)
        else:
            yield window


def merge_windows(
    windows: list[Window], capacity: int, max_padding: int
) -> tuple[list[Window], list[Window]]:
    """Repack underfilled windows, returning the completed windows and at most one leftover window."""
    completed = [window for window in windows if window.free <= max_padding]
    packer = OpenWindows(capacity, 1, max_padding)
    for piece in (
        piece
        for window in windows
        if window.free > max_padding
        for piece in window.pieces
    ):
        completed.extend(packer.place(piece))
    return completed, packer.windows


class _SequenceRowBuilder:
    """Assigns sequence ids to windows and converts them to Arrow record batches."""

    def __init__(self, schema: pa.Schema, task_id: int, merged: bool) -> None:
        self.schema = schema
        self.next_id = (2 * task_id + merged) << _SERIAL_BITS

    def batch(
        self, windows: Iterable[Window], leftover: bool = False
    ) -> pa.RecordBatch:
        rows = []
        for window in windows:
            pieces, offset = [], 0
            for piece in window.pieces:
                pieces.append(
                    (
                        piece.doc_id,
                        piece.start,
                        len(piece.ids),
                        piece.doc_tokens,
                        offset,
                    )
                )
                offset += len(piece.ids)
            ids = b"".join(piece.ids for piece in window.pieces)
            rows.append(
                dict(
                    sequence_id=self.next_id,
                    n_tokens=offset,
                    ids=ids,
                    leftover=leftover,
                    pieces=pieces,
                )
            )
            self.next_id += 1
        return pa.RecordBatch.from_pylist(rows, self.schema)


def _window_from_row(row: dict, capacity: int) -> Window:
    token_ids = np.frombuffer(row["ids"], TOKEN_ID_DTYPE)
    window = Window(capacity)
    for piece in row["pieces"]:
        piece_token_ids = token_ids[piece["offset"] :][: piece["length"]]
        window.add(
            Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], piece_token_ids)
        )
    return window


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = 4_096,
    open_windows: int = 64,
    max_padding: int = 32,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` to each and pack them into sequences of at most ``capacity`` tokens.

    Returns ``sequence_id`` (unique but not consecutive), ``n_tokens``, ``ids`` (little-endian 32-bit integers,
    unpadded) and ``pieces``. Each piece records its ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, and its ``offset`` in the sequence. Every token belongs to exactly one piece.

    A document is split only if it exceeds ``capacity``, or to fill a window that would otherwise be emitted with more
    than ``max_padding`` unused slots. One sequence per ``PARTITIONS_PER_MERGE`` partitions may exceed ``max_padding``.

    A null or empty text produces only the EOS token. Null document ids are preserved, duplicate rows are each packed,
    and other columns are ignored. Best-fit ties go to the least recently updated window. Empty input returns no rows.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding must not be negative"
        )
    spark = docs.sparkSession
    ship_library(spark)
    encoder = broadcast_encoder(spark, tokenizer_path, eos_token_id)
    schema = ddl_to_arrow_schema(_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = OpenWindows(capacity, open_windows, max_padding)
        row_builder = _SequenceRowBuilder(
            schema, TaskContext.get().partitionId(), merged=False
        )
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_row_slices(batch["text"], ENCODING_SLICE_BYTES)
        ):
            token_ids, offsets = encoder.value.encode(chunk["text"])
            tokenized_docs = zip(
                chunk["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            )
            # Copy the token ids; a view held in an open window would keep the entire chunk's array in memory.
            pieces = (
                Piece(doc_id, 0, len(tokens), tokens.copy())
                for doc_id, tokens in tokenized_docs
            )
            yield row_builder.batch(
                window for piece in pieces for window in packer.place(piece)
            )
        completed, partial = merge_windows(packer.windows, capacity, max_padding)
        yield row_builder.batch(completed)
        yield row_builder.batch(partial, leftover=True)

    def merge_leftovers(key: tuple[pa.Scalar, ...], leftovers: pa.Table) -> pa.Table:
        windows = [
            _window_from_row(row, capacity)
            for row in leftovers.sort_by("sequence_id").to_pylist()
        ]
        completed, partial = merge_windows(windows, capacity, max_padding)
        return pa.Table.from_batches(
            [
                _SequenceRowBuilder(schema, key[0].as_py(), merged=True).batch(
                    completed + partial
                )
            ]
        )

    packed = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        pack_partition, _SCHEMA
    )
    with scoped_settings(spark, ENCODING_SETTINGS):
        packed = store_table(
            packed, new_scratch_path(spark, "sequences"), partition_by="leftover"
        )
    merge_key = floor(
        shiftright("sequence_id", _SERIAL_BITS + 1) / PARTITIONS_PER_MERGE
    )
    merged = (
        packed.filter("leftover")
        .withColumn("merge", merge_key)
        .groupBy("merge")
        .applyInArrow(merge_leftovers, _SCHEMA)
    )
    return packed.filter("NOT leftover").unionByName(merged).drop("leftover")


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and its slice of the packed ``ids``."""
    byte_start = (col("offset") * TOKEN_ID_DTYPE.itemsize + 1).cast("int")
    byte_length = (col("length") * TOKEN_ID_DTYPE.itemsize).cast("int")
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    return pieces.withColumn("ids", substring("ids", byte_start, byte_length))
