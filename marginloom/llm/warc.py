"""Write pages to WARC files and read them back as reassembled records.

Segments of a large record may be out of order or spread across files. They are grouped by origin record ID, sorted by
segment number and validated against the declared total length before the transfer encoding is decoded.
Unsegmented records are never shuffled.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline_outer,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from marginloom.llm import warc_format
from marginloom.llm.columns import (
    SLICE_BYTES,
    with_arrow_columns,
    ddl_to_arrow_schema,
    iter_row_slices,
)
from marginloom.llm.files import read_part_files, write_part_files
from marginloom.llm.warc_format import FormatError
from marginloom.operators.skew import lookup_join

PLACEHOLDER_URL = "about:blank"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"

# Maps column names to the WARC header fields they are read from.
_RECORD_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_SEGMENT_FIELDS = {
    "origin_id": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_FIELDS = _RECORD_FIELDS | _SEGMENT_FIELDS
_RAW_SCHEMA = (
    ", ".join(f"{name} string" for name in (*_FIELDS, "file", "problem"))
    + ", block binary"
)
_DECODED_SCHEMA = (
    "payload binary, payload_bytes long, payload_digest string, problem string"
)


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page ID from a record ID generated by ``write_archives``, or return null for any other ID."""
    return regexp_extract(record_id, r"^<urn:page:(-?[0-9]+):", 1).try_cast("long")


def _format_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or PLACEHOLDER_URL
    )


def _build_capture_headers(
    page: dict, captured_at: str, chunk_bytes: int
) -> tuple[dict[str, object], bytes]:
    payload = page["payload"]
    original = page["original"]
    digest = warc_format.payload_digest(payload)
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(page["page_id"], digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not is_revisit:
        body = warc_format.encode_chunked(payload, chunk_bytes)
        return fields, _HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + body
    fields |= {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _format_record_id(original["page_id"], digest),
        "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
        "WARC-Refers-To-Date": captured_at,
    }
    return fields, _HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    compression_level: int = 3,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is written as a
    response and the rest as revisits that reference it. Responses use chunked transfer encoding with chunks of
    ``chunk_bytes``, and blocks larger than ``segment_bytes`` are segmented. Each record is a separate gzip member,
    timestamped with ``captured_at`` (the current time by default).

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Spaces and control characters
    in URLs are percent-encoded. Null IDs sort first. Rows with the same ID and payload are all written and share a
    record ID. Other columns are ignored. Empty input produces a directory with no archives.
    """
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    captures = pages.select(
        col("page_id").cast("long"), make_valid_utf8("url").alias("url"), payload
    )
    captures = captures.withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .drop("copies")
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_row_slices(batch["payload"])
        ):
            for page in rows.to_pylist():
                for record in warc_format.format_records(
                    *_build_capture_headers(page, warc_date, chunk_bytes), segment_bytes
                ):
                    yield gzip.compress(record, compression_level, mtime=0)

    with_originals = lookup_join(
        captures, originals, ["content"], ["page_id", "url"], "left"
    ).drop("content")
    write_part_files(with_originals, output_dir, ".warc.gz", serialize)


def _read_raw_records(
    spark: SparkSession, input_dir: str, segmented: bool
) -> DataFrame:
    """Read either segmented or unsegmented records. The unsegmented output includes an error row per corrupt file."""
    schema = ddl_to_arrow_schema(_RAW_SCHEMA)

    def parse(path: str, stream: pa.NativeFile) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        try:
            reader = (
                gzip.GzipFile(fileobj=stream, mode="rb")
                if path.endswith(".gz")
                else io.BufferedReader(stream)
            )
            for fields, block in warc_format.parse_records(reader):
                if (_SEGMENT_FIELDS["number"] in fields) == segmented:
                    rows.append(
                        {name: fields.get(field) for name, field in _FIELDS.items()}
                    )
                    rows[-1].update(file=path, block=block)
                    batch_bytes += len(block) + sum(map(len, fields.values()))
                if batch_bytes >= 4 * SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        except (FormatError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            if not segmented:
                rows.append({"file": path, "problem": f"damaged archive: {exc}"})
        yield pa.RecordBatch.from_pylist(rows, schema)

    return read_part_files(spark, input_dir, "*.{warc,warc.gz}", parse, _RAW_SCHEMA)


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble records, returning one row per first segment, or one per origin ID if the first segment is missing.

    Continuation segments are deduplicated.
    """
    segment_number = col("number").try_cast("int")
    # array_join supports strings but not binary values. Casting to string and back preserves the bytes.
    segment = struct(
        segment_number.alias("number"), col("block").cast("string").alias("block")
    )
    records = segments.groupBy(
        coalesce("origin_id", "record_id").alias("origin_id")
    ).agg(
        F.max(when(segment_number == 1, struct(*_RECORD_FIELDS))).alias("head"),
        count_if(segment_number == 1).cast("int").alias("copies"),
        sort_array(collect_set(segment)).alias("parts"),
        F.max(col("total_length").try_cast("long")).alias("total_length"),
        F.min("file").alias("file"),
    )
    is_contiguous = col("parts.number") == sequence(lit(1), size("parts"))
    error = when(
        ~is_contiguous | col("total_length").isNull(), "missing or conflicting segments"
    ).when(length("block") != col("total_length"), "wrong total length")
    return (
        records.withColumn("block", array_join("parts.block", "").cast("binary"))
        .withColumn("problem", error)
        .select(
            inline_outer(array_repeat("head", "copies")),
            "origin_id",
            "file",
            "problem",
            "block",
        )
        .withColumn("record_id", col("origin_id"))
        .drop("origin_id")
    )


def _decode(
    block: bytes,
    record_type: str | None,
    content_type: str | None,
    declared_digest: str | None,
) -> tuple:
    digest_match = re.fullmatch(r"SHA1:([A-Z2-7]{32})", (declared_digest or "").upper())
    is_http = block and (content_type or "").lower().startswith("application/http")
    headers, payload = warc_format.split_http_message(block) if is_http else ({}, block)
    if record_type == "revisit":
        length_match = re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", ""))
        return (
            None,
            length_match and int(length_match[0]),
            digest_match and digest_match[1],
            None,
        )
    if headers.get("transfer-encoding", "").lower().endswith("chunked"):
        payload = warc_format.decode_chunked(payload)
    digest = warc_format.payload_digest(payload)
    if digest_match and digest_match[1] != digest:
        raise FormatError("wrong payload digest")
    return payload, len(payload), digest, None


def _decode_records(*columns: pa.Array) -> dict[str, object]:
    rows = []
    for *record, error in zip(*(column.to_pylist() for column in columns)):
        try:
            rows.append((None, None, None, error) if error else _decode(*record))
        except FormatError as exc:
            rows.append((None, None, None, str(exc)))
    return dict(
        zip(("payload", "payload_bytes", "payload_digest", "problem"), zip(*rows))
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a directory into one row per reassembled record.

    Returns ``record_id``, ``record_type``, ``url``, ``captured_at``, ``refers_to``, ``file``, ``payload`` (with HTTP
    headers and transfer encoding removed), ``payload_bytes`` and ``payload_digest``. Revisit records have a null
    payload and report the length and digest they declare for the referenced payload.

    Invalid records are never silently dropped. A record with missing segments, a length or digest mismatch, or
    malformed framing has an error message in ``problem`` and a null payload. A corrupt file yields the records before
    the corruption, plus one error row.
    """
    unsegmented = _read_raw_records(spark, input_dir, segmented=False).drop(
        *_SEGMENT_FIELDS
    )
    records = unsegmented.unionByName(
        reassemble_segments(_read_raw_records(spark, input_dir, segmented=True))
    )
    input_cols = ("block", "record_type", "content_type", "stated_digest", "problem")
    return with_arrow_columns(
        records, _DECODED_SCHEMA, _decode_records, *input_cols
    ).drop("block", "content_type", "stated_digest")
