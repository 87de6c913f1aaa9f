"""Compact token files that store token IDs as corpus frequency ranks, using Stream VByte (Lemire, Kurz and Rupp).

Each rank takes one to four bytes, and the 256 most frequent tokens take one. A control byte holds the lengths of four
ranks. Control bytes are stored separately from the data, so lengths can be decoded with a branchless table lookup.

An output directory contains ``ranking.json`` (token IDs in rank order) and ``.tok`` files whose names sort in document
order. Each file is a sequence of little-endian blocks with this layout:

* Header: magic bytes, global token offset, document count, data size in bytes, and a CRC-32 of the block body.
* One entry per document: ``doc_id``, its null flag, and the token count.
* Control bytes, then data bytes. Each document is padded with rank 0 to a multiple of four values.
"""

import posixpath
import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64
from tokenizers import Tokenizer

from marginloom.functions.numbers import null_to_zero
from marginloom.llm.columns import (
    with_arrow_columns,
    ddl_to_arrow_schema,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_row_slices,
)
from marginloom.llm.files import read_part_files, write_part_files
from marginloom.llm.ranges import KeyRanges
from marginloom.llm.tokens import (
    ENCODING_SETTINGS,
    ENCODING_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    broadcast_encoder,
)
from marginloom.session import scoped_settings
from marginloom.sources.filesystem import read_json, write_json
from marginloom.workspace import new_scratch_path

RANKING_FILE = "ranking.json"

_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4sQIQI")
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<u4")])
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Lookup tables indexed by control byte: the length of each of its four values, and a mask of their stored bytes.
_VALUE_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STORED_BYTE_MASK = (np.arange(4) < _VALUE_LENGTHS[:, :, None]).reshape(256, 16)
_DATA_BYTES = _VALUE_LENGTHS.sum(axis=1)


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 32-bit values as Stream VByte control and data bytes. The value count must be a multiple of four."""
    length_codes = sum(
        (values >= 1 << shift).view(np.uint8) for shift in (8, 16, 24)
    ).reshape(-1, 4)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return control, values.astype(TOKEN_ID_DTYPE, copy=False).view(np.uint8).compress(
        _STORED_BYTE_MASK.take(control, axis=0).ravel()
    )


def decode_values(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the output of ``encode_values``, using the control bytes to look up each data byte's position."""
    values = np.zeros(16 * len(control), np.uint8)
    values[np.flatnonzero(_STORED_BYTE_MASK.take(control, axis=0))] = data
    return values.view(TOKEN_ID_DTYPE)


def _padding_positions(n_tokens: np.ndarray) -> np.ndarray:
    """Return the insertion index of each padding value in the unpadded token array."""
    return np.repeat(lengths_to_offsets(n_tokens)[1:], -n_tokens % 4)


def _tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize documents and materialize the IDs, which are read twice: for frequency counting and for encoding.

    ``ids_hash`` and ``serial`` are tie-breakers for rows with the same ``doc_id``.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    scratch_path = new_scratch_path(spark, "token-ids")

    def tokenize_batch(texts: pa.Array) -> dict[str, object]:
        ids, offsets = encoder.value.encode(texts)
        return {
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids.astype(id_dtype), offsets * id_dtype.itemsize),
        }

    texts = docs.select(col("doc_id").cast("long"), "text")
    tokenized = with_arrow_columns(
        texts,
        "n_tokens long, ids binary",
        tokenize_batch,
        "text",
        slice_bytes=ENCODING_SLICE_BYTES,
    )
    tie_breakers = {
        "ids_hash": xxhash64("ids"),
        "serial": monotonically_increasing_id(),
    }
    tokenized = tokenized.drop("text").withColumns(tie_breakers)
    with scoped_settings(spark, ENCODING_SETTINGS):
        tokenized.write.parquet(scratch_path, compression="zstd")
    return spark.read.schema(tokenized.schema).parquet(scratch_path)


def _rank_ids(
    tokenized: DataFrame, id_dtype: np.dtype, vocabulary_size: int
) -> np.ndarray:
    """Return the observed token IDs, sorted by descending frequency and then ascending ID.

    Counts are pre-aggregated, so each partition emits at most one row per ID.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for ids in (
            batch["ids"][row_slice]
            for batch in batches
            for row_slice in iter_row_slices(batch["ids"])
        ):
            counts += np.bincount(
                flatten_bytes(ids)[0].view(id_dtype), minlength=vocabulary_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        tokenized.select("ids")
        .mapInArrow(count_tokens, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    return (
        totals.toArrow()
        .sort_by([("n", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
    )


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    tokens_written = 0
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_row_slices(batch["data"], 1 << 18)
    ):
        entries = np.empty(rows.num_rows, _ENTRY_DTYPE)
        entries["doc_id"], entries["n_tokens"] = (
            rows["doc_id"].fill_null(0).to_numpy(),
            rows["n_tokens"].to_numpy(),
        )
        entries["unnamed"] = rows["doc_id"].is_null().to_numpy(zero_copy_only=False)
        control = flatten_bytes(rows["control"])[0]
        data = flatten_bytes(rows["data"])[0]
        body = b"".join([entries.tobytes(), control, data])
        token_offset = rows["before"][0].as_py() + tokens_written
        yield _HEADER.pack(
            _MAGIC, token_offset, len(entries), len(data), zlib.crc32(body)
        ) + body
        tokens_written += int(entries["n_tokens"].sum())


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 16_000_000,
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them to a new directory in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``. Null document IDs sort first. Rows with duplicate IDs are all written,
    ordered by a hash of their tokens, and may span multiple files. Texts are never truncated, and other columns are
    ignored. Empty input produces a directory with no token files.
    """
    vocabulary_size = (
        max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1
    )
    id_dtype = np.dtype("<u2") if vocabulary_size <= 1 << 16 else TOKEN_ID_DTYPE
    tokenized = _tokenize(docs, tokenizer_path, end_id, id_dtype)
    ranking = _rank_ids(tokenized, id_dtype, vocabulary_size)
    id_to_rank = np.zeros(vocabulary_size, TOKEN_ID_DTYPE)
    id_to_rank[ranking] = np.arange(len(ranking))

    def encode_batch(ids: pa.Array) -> dict[str, object]:
        content, offsets = flatten_bytes(ids)
        n_tokens = np.diff(offsets) // id_dtype.itemsize
        control, data = encode_values(
            np.insert(
                id_to_rank.take(content.view(id_dtype)), _padding_positions(n_tokens), 0
            )
        )
        control_offsets = lengths_to_offsets(-(-n_tokens // 4))
        data_offsets = lengths_to_offsets(_DATA_BYTES.take(control))[control_offsets]
        return {
            "control": to_binary_array(control, control_offsets),
            "data": to_binary_array(data, data_offsets),
        }

    sort_key = F.struct(
        col("doc_id").isNotNull().cast("long"),
        null_to_zero("doc_id"),
        "ids_hash",
        "serial",
    )
    weighted_keys = tokenized.select(sort_key, "n_tokens", "n_tokens").toDF(
        "key", "weight", "size"
    )
    ranges = KeyRanges.measure(weighted_keys, tokens_per_file)
    encoded = with_arrow_columns(
        tokenized, "control binary, data binary", encode_batch, "ids"
    ).drop("ids")
    sorted_docs = (
        ranges.deal(encoded, sort_key, "range", "before")
        .drop("serial")
        .sortWithinPartitions("doc_id", "ids_hash")
    )
    write_part_files(sorted_docs, output_dir, ".tok", _serialize_blocks)
    write_json(
        docs.sparkSession, posixpath.join(output_dir, RANKING_FILE), ranking.tolist()
    )


def _read_block(
    header: bytes, stream: pa.NativeFile, ranking: np.ndarray
) -> list[object]:
    magic, token_offset, n_documents, n_data_bytes, checksum = _HEADER.unpack(header)
    if magic != _MAGIC:
        raise ValueError("it does not start with the magic bytes")
    raw_entries = stream.read(n_documents * _ENTRY_DTYPE.itemsize)
    entries = np.frombuffer(raw_entries, _ENTRY_DTYPE)
    n_tokens = entries["n_tokens"].astype(np.int64)
    n_control_bytes = int((-(-n_tokens // 4)).sum())
    encoded = stream.read(n_control_bytes + n_data_bytes)
    if zlib.crc32(encoded, zlib.crc32(raw_entries)) != checksum:
        raise ValueError("its checksum is wrong")
    pad_positions = _padding_positions(n_tokens)
    offsets = lengths_to_offsets(n_tokens)
    ranks = decode_values(
        *np.split(np.frombuffer(encoded, np.uint8), [n_control_bytes])
    )
    ids = ranking.take(np.delete(ranks, pad_positions + np.arange(len(pad_positions))))
    doc_ids = pa.array(entries["doc_id"].copy(), mask=entries["unnamed"].copy())
    return [
        doc_ids,
        token_offset + offsets[:-1],
        n_tokens,
        to_binary_array(ids, offsets * TOKEN_ID_DTYPE.itemsize),
    ]


def _parse_file(
    path: str, stream: pa.NativeFile, ranking: np.ndarray, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while header := stream.read(_HEADER.size):
        try:
            columns = _read_block(header, stream, ranking)
        except (ValueError, struct.error) as exc:
            raise ValueError(f"a block of {path} is damaged: {exc}") from None
        yield pa.record_batch(columns, schema)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` contains the original token IDs as little-endian 32-bit integers. An incompletely written directory or a
    corrupt block raises an error.
    """
    ranked_ids = read_json(spark, posixpath.join(input_dir, RANKING_FILE))
    if ranked_ids is None:
        raise FileNotFoundError(
            f"{input_dir} has no {RANKING_FILE}, so its token files are missing or incomplete"
        )
    parse = partial(
        _parse_file,
        ranking=np.array(ranked_ids, TOKEN_ID_DTYPE),
        schema=ddl_to_arrow_schema(_DOCUMENTS_SCHEMA),
    )
    return read_part_files(spark, input_dir, "*.tok", parse, _DOCUMENTS_SCHEMA)
