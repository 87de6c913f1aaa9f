"""Tests for per-word tokenization, sequence packing and token files, checked against full-text tokenization."""

import json
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from marginloom.llm import packing, queries, tokens
from marginloom.llm.packing import (
    OpenWindows,
    Piece,
    pack_documents,
    explode_sequence_pieces,
)
from marginloom.llm.token_files import (
    decode_values,
    encode_values,
    read_token_files,
    write_token_files,
)
from marginloom.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

WORD_BPE = queries.PACKING_TOKENIZER
BYTE_BPE = queries.TOKEN_FILE_TOKENIZER
TEXTS = EDGE_CASE_TEXTS + [prose(seed, 5 + seed * 7 % 150) for seed in range(120)]
FRAGMENTS = [
    *" \n\t\r.,!)'sTé1\u00a0\u2009\u3000\u0085\u0301\x1f\x00Σ漢",
    "'ll",
    "  ",
    "<|endoftext|>",
    "word",
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name: str) -> TextEncoder:
    return TextEncoder(tokenizer(name).to_str(), 2)


def expected_ids(name: str, text: str | None) -> bytes:
    return np.array(
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


def encode_texts(text_encoder: TextEncoder, texts: list) -> list[bytes]:
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tobytes() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text()
        | st.none(),
        min_size=1,
    )
)
def test_word_splitting_preserves_token_ids(name, texts):
    assert encoder(name).cuts_at_words
    assert encode_texts(encoder(name), texts) == [
        expected_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_unicode_words_match_reference_token_ids(name):
    rng = random.Random(0)
    letters = [
        chr(code_point) for code_point in range(0x600) if chr(code_point).isalpha()
    ]
    text = " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(20_000)
    )
    assert encode_texts(encoder(name), [text]) == [expected_ids(name, text)]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)
    small_cache_encoder = TextEncoder(tokenizer(BYTE_BPE).to_str(), 2)
    assert [encode_texts(small_cache_encoder, [text])[0] for text in TEXTS] == [
        expected_ids(BYTE_BPE, text) for text in TEXTS
    ]


def test_falls_back_to_full_text_when_word_splitting_is_unsupported():
    definition = json.loads(tokenizer(BYTE_BPE).to_str())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text_encoder = TextEncoder(json.dumps(definition), 2)
    text = prose(1, 80)
    assert not text_encoder.cuts_at_words
    assert text_encoder.encode(pa.array([text]))[0].tolist() == [
        *Tokenizer.from_str(text_encoder.definition).encode(text).ids,
        2,
    ]


def place_all(packer: OpenWindows, lengths: list[int]) -> list[list[int]]:
    pieces = (
        Piece(doc_id, 0, length, np.zeros(length))
        for doc_id, length in enumerate(lengths)
    )
    return [
        [len(part.ids) for part in window.pieces]
        for piece in pieces
        for window in packer.place(piece)
    ]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = OpenWindows(capacity=10, limit=2, max_padding=10)
    assert place_all(packer, [5, 7, 2, 6, 4]) == [[7, 2], [6, 4]]
    assert [window.free for window in packer.windows] == [5]


def test_packer_splits_pieces_to_avoid_excess_padding():
    assert place_all(
        OpenWindows(capacity=10, limit=1, max_padding=1), [6, 6, 6, 25]
    ) == [[6, 4], [10], [10], [2, 6, 2]]


def test_packing_includes_every_token_once_with_bounded_padding(spark):
    docs = documents(spark, enumerate(TEXTS), 7).withColumns(
        {"ids": lit(0), "offset": lit("clash")}
    )
    sequences = pack_documents(
        docs,
        resolve_tokenizer_path(WORD_BPE),
        2,
        capacity=256,
        open_windows=4,
        max_padding=3,
    )
    reconstructed = defaultdict(bytes)
    sequence_lengths = Counter()
    pieces = explode_sequence_pieces(sequences).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            len(reconstructed[piece.doc_id]) == 4 * piece.start
            and len(piece.ids) == 4 * piece.length > 0
        )
        reconstructed[piece.doc_id] += piece.ids
    assert reconstructed == {
        doc_id: expected_ids(WORD_BPE, text) for doc_id, text in enumerate(TEXTS)
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and 4 * piece.doc_tokens == len(reconstructed[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        dict(sequences.select("sequence_id", "n_tokens").collect()) == sequence_lengths
    )
    assert (
        max(sequence_lengths.values()) == 256
        and sorted(sequence_lengths.values())[1] >= 253
    )


def test_packing_preserves_null_ids_and_duplicates_across_merges(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITIONS_PER_MERGE", 2)
    rows = [(None, "no id"), (1, "twice"), (1, "twice"), (2, None)] * 3
    pieces = explode_sequence_pieces(
        pack_documents(documents(spark, rows, 6), resolve_tokenizer_path(WORD_BPE), 2)
    ).collect()
    assert Counter((p.doc_id, p.ids) for p in pieces) == Counter(
        (i, expected_ids(WORD_BPE, t)) for i, t in rows
    )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(rows)


def test_empty_input_produces_no_sequences(spark):
    assert queries.pack_and_list_pieces(documents(spark, [])).collect() == []


@settings(database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
def test_variable_length_encoding_round_trips(values):
    values = np.array(values * 4, "<u4")
    control, data = encode_values(values)
    assert len(data) == sum(
        max(1, -(-int(value).bit_length() // 8)) for value in values
    )
    assert decode_values(control, data).tolist() == values.tolist()


def test_control_byte_encodes_four_value_lengths():
    control, data = encode_values(np.array([1, 256, 65_536, 1 << 24], "<u4"))
    assert control.tolist() == [0b11_10_01_00] and data.tolist() == [
        1,
        0,
        1,
        0,
        0,
        1,
        0,
        0,
        0,
        1,
    ]


def test_token_files_round_trip_in_id_order(spark, tmp_path):
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(TEXTS),
        (2**62, prose(0, 150_000)),
    ]
    output_dir = tmp_path / "token files"
    docs = documents(spark, reversed(rows), 5).withColumns(
        {"ids": lit(0), "data": lit("clash")}
    )
    write_token_files(docs, str(output_dir), resolve_tokenizer_path(BYTE_BPE), 2)
    expected = [expected_ids(BYTE_BPE, text) for _, text in rows]
    starts = accumulate((len(ids) // 4 for ids in expected), initial=0)
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert actual == [
        (row[0], start, len(ids) // 4, ids)
        for row, start, ids in zip(rows, starts, expected)
    ]

    counts = Counter(np.frombuffer(b"".join(expected), "<u4").tolist())
    assert json.loads((output_dir / "ranking.json").read_text()) == sorted(
        counts, key=lambda i: (-counts[i], i)
    )
    assert (
        sum(file.stat().st_size for file in output_dir.glob("*.tok"))
        < 1.3 * counts.total()
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows[:1]),
            str(output_dir),
            resolve_tokenizer_path(BYTE_BPE),
            2,
        )


def test_duplicate_ids_are_distributed_across_files_in_deterministic_order(
    spark, tmp_path
):
    rows = (
        [(None, "no id")] * 400
        + [(-(2**63), "lowest"), (0, "zero")]
        + [(7, f"text {n % 9}") for n in range(400)]
    )

    def write_and_read(num_partitions):
        output_dir = str(tmp_path / str(num_partitions))
        write_token_files(
            documents(spark, rows, num_partitions),
            output_dir,
            resolve_tokenizer_path(BYTE_BPE),
            2,
            tokens_per_file=250,
        )
        return read_token_files(spark, output_dir).orderBy("start").collect()

    actual = write_and_read(3)
    assert [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in rows
    ] and actual == write_and_read(1)
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    expected = {
        (doc_id, expected_ids(BYTE_BPE, text)): n
        for (doc_id, text), n in Counter(rows).items()
    }
    assert Counter((row.doc_id, row.ids) for row in actual) == expected
    sizes = [file.stat().st_size for file in tmp_path.glob("3/*.tok")]
    assert max(sizes) < sum(sizes) / 4


def test_reading_corrupt_or_incomplete_token_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        documents(spark, [(1, prose(1, 50))]),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_BPE),
        2,
    )
    (file,) = Path(tmp_path).glob("*.tok")
    file.write_bytes(file.read_bytes()[:-3])
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_token_files(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(BYTE_BPE), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_queries_match_reference_token_ids(spark, small_data):
    texts = dict(
        queries.load_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    checksums = (
        queries.stored_tokens(spark, small_data).select("doc_id", "ids_crc32").collect()
    )
    assert dict(checksums) == {
        doc_id: zlib.crc32(expected_ids(BYTE_BPE, text))
        for doc_id, text in texts.items()
    }
    ids = {doc_id: expected_ids(WORD_BPE, text) for doc_id, text in texts.items()}
    pieces = queries.packed_pieces(spark, small_data).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][4 * p.start :][: 4 * p.length])
        for p in pieces
    )
    assert 4 * sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
