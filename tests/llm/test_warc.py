"""Tests for WARC round trips and for reading hand-built archives, some deliberately corrupted."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from marginloom.llm.queries import archived_pages, load_table
from marginloom.llm.warc import extract_page_id, read_archives, write_archives
from marginloom.llm.warc_format import FormatError, decode_chunked, format_records
from marginloom.operators.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
CHUNKED = HEADERS + b"4;x=y\r\n\xff\r\n0\r\nA\r\n0123456789\r\n0\r\nT: v\r\n\r\n"


def pages(spark, rows):
    return create_local_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def segments(name, block=CHUNKED, size=25, **more):
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    fields |= {
        "WARC-Target-URI": "http://a.example/",
        "Content-Type": "application/http",
        **more,
    }
    return list(format_records(fields, block, size))


def test_segmented_and_chunked_payloads_round_trip(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS[1:],
        "\r\n\r\nWARC/1.1\r\n0\r\n\r\n",
        "é" * 500,
        prose(1, 30_000),
    ]
    rows = [
        (page_id, f"http://é.example/{page_id} x\r\nWARC-Type: y", html)
        for page_id, html in enumerate(htmls)
    ]
    write_archives(
        pages(spark, rows).withColumn("payload", lit(1)),
        str(tmp_path),
        segment_bytes=301,
        chunk_bytes=77,
    )
    result_df = read_archives(spark, str(tmp_path)).select(
        extract_page_id("record_id"), "url", "payload", "problem"
    )
    url_template = "http://é.example/{}%20x%0D%0AWARC-Type:%20y"
    assert sorted(result_df.collect()) == [
        (n, url_template.format(n), html.encode(), None) for n, html in enumerate(htmls)
    ]
    assert b"WARC-Type: continuation" in b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.gz")
    )


def test_duplicate_payloads_become_revisit_records_referencing_max_page_id(
    spark, as_if_large, tmp_path
):
    rows = [(n, None, "copied") for n in [None, *range(20), 19]] + [
        (30, "", None),
        (31, "u", ""),
        (32, "u", "single"),
    ]
    write_archives(
        pages(spark, rows), str(tmp_path), min_revisit_bytes=1, segment_bytes=40
    )
    result_df = read_archives(spark, str(tmp_path)).select(
        extract_page_id("record_id"),
        "record_type",
        extract_page_id("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    responses = [
        (19, b"copied"),
        (19, b"copied"),
        (30, b""),
        (31, b""),
        (32, b"single"),
    ]
    assert Counter(result_df.collect()) == Counter(
        [(n, "revisit", 19, 6, digest(b"copied")) for n in [None, *range(19)]]
        + [
            (n, "response", None, len(payload), digest(payload))
            for n, payload in responses
        ]
    )


def test_reassembles_segments_across_files_and_reports_errors(spark, tmp_path):
    complete, no_middle, no_last, no_first, bad_length = map(
        segments, ["whole", "gap", "endless", "headless", "short"]
    )
    bad_length[-1] = bad_length[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    corrupt = [
        no_middle[0],
        *no_middle[2:],
        *no_last[:-1],
        *no_first[1:],
        *bad_length,
        *segments("framing", CHUNKED[:-15]),
    ]
    corrupt += segments(
        "digest", size=999, **{"WARC-Payload-Digest": "sha1:" + digest(b"other")}
    )
    (tmp_path / "a.warc").write_bytes(b"".join([complete[2], complete[0], *corrupt]))
    (tmp_path / "b c.warc.gz").write_bytes(
        b"".join(map(gzip.compress, reversed(complete[1:])))
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(segments("early", size=999)[0]) + gzip.compress(complete[0])[:30]
    )
    actual = {
        row.record_id: row.problem or row.payload
        for row in read_archives(spark, str(tmp_path)).collect()
    }
    assert actual.pop(None).startswith("damaged archive")
    assert actual == {
        "<whole>": b"\xff\r\n00123456789",
        "<early>": b"\xff\r\n00123456789",
        **dict.fromkeys(
            ["<gap>", "<endless>", "<headless>"], "missing or conflicting segments"
        ),
        "<short>": "wrong total length",
        "<framing>": "broken chunk framing",
        "<digest>": "wrong payload digest",
    }


@pytest.mark.parametrize(
    "body",
    [b"", b"3\r\nabc\r\n", b"2\r\nabc\r\n0\r\n\r\n", b"-1\r\n", b"f" * 40 + b"\r\nabc"],
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(FormatError):
        decode_chunked(body)


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "new"))
    assert read_archives(spark, str(tmp_path / "new")).collect() == []


def test_archived_pages_returns_every_page(spark, small_data):
    payloads = {
        row.page_id: row.html.encode()
        for row in load_table(spark, small_data, "pages").collect()
    }
    result_df = archived_pages(spark, small_data).select(
        "page_id", "payload_bytes", "payload_digest", "problem"
    )
    assert sorted(result_df.collect()) == [
        (n, len(payload), digest(payload), None)
        for n, payload in sorted(payloads.items())
    ]
