"""Benchmark contamination detection in training documents, using one FM-index per shard.

Each task splits its documents into shards, indexes each shard's words and runs a backward search for every benchmark
n-gram. Matches are located through a sampled suffix array and merged into spans. Documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    substring,
    when,
    xxhash64,
    zip_with,
)

from marginloom.llm.columns import (
    with_arrow_columns,
    expand_ranges,
    lengths_to_offsets,
    spare_name,
)
from marginloom.llm.fm_index import PADDING, FMIndex
from marginloom.llm.words import NOT_ALPHANUMERIC, Texts, Words
from marginloom.workspace import materialize

_SPAN_FIELDS = ("start_word", "end_word", "start_byte", "end_byte")
_SPANS = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"

# Shard symbols: 0 is an out-of-vocabulary word, 1 terminates each document, and word symbols start at 2.
_DOCUMENT_END_SYMBOL = 1
_FIRST_WORD_SYMBOL = 2


@dataclass(frozen=True)
class Phrases:
    """Distinct benchmark n-grams, stored as rows of ``vocabulary`` indices, and the items that contain each one."""

    vocabulary: pa.Array
    windows: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, benchmark: pa.Table, window_words: int) -> "Phrases":
        words = Texts.of(benchmark["text"].combine_chunks()).split(NOT_ALPHANUMERIC)
        codes, vocabulary = words.encode(lower=True)
        ngrams_per_item = np.maximum(words.counts - window_words + 1, words.counts > 0)
        last_positions = expand_ranges(
            words.offsets[1:] - ngrams_per_item, ngrams_per_item
        )
        items = words.owners[last_positions]
        ngrams = np.full((len(items), window_words), PADDING, np.int32)
        for lag in range(window_words):
            in_bounds = last_positions - lag >= words.offsets[items]
            ngrams[in_bounds, -1 - lag] = codes[last_positions[in_bounds] - lag]
        distinct, inverse, counts = np.unique(
            ngrams, axis=0, return_inverse=True, return_counts=True
        )
        postings = items[np.argsort(inverse.ravel())]
        return cls(
            vocabulary,
            distinct,
            lengths_to_offsets(counts),
            postings,
            benchmark["item_id"].combine_chunks(),
        )

    def spelt_in(self, vocab: pa.Array) -> np.ndarray:
        """Re-encode the n-grams as the symbols of a shard with the given vocabulary."""
        symbols = (
            pc.index_in(self.vocabulary, vocab)
            .fill_null(-_FIRST_WORD_SYMBOL)
            .to_numpy()
            + _FIRST_WORD_SYMBOL
        )
        return np.append(symbols, np.int32(PADDING))[self.windows]

    def items_by_document(
        self, doc_indices: np.ndarray, ngram_indices: np.ndarray, n_documents: int
    ) -> pa.Array:
        """Return, for each document, the IDs of the benchmark items that contain its matched n-grams."""
        doc_indices, ngram_indices = _distinct_pairs(doc_indices, ngram_indices)
        counts = self.item_offsets[ngram_indices + 1] - self.item_offsets[ngram_indices]
        items = self.items[expand_ranges(self.item_offsets[ngram_indices], counts)]
        doc_indices, items = _distinct_pairs(np.repeat(doc_indices, counts), items)
        return _to_list_array(doc_indices, self.item_ids.take(items), n_documents)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _to_list_array(sorted_rows: np.ndarray, values: pa.Array, n_rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(sorted_rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def _search_shard(
    texts: pa.Array, prior_spans: pa.Array, phrases: Phrases
) -> dict[str, object]:
    words = Texts.of(texts).split(NOT_ALPHANUMERIC)
    codes, vocabulary = words.encode(lower=True)
    index = FMIndex(
        np.insert(codes + _FIRST_WORD_SYMBOL, words.offsets[1:], _DOCUMENT_END_SYMBOL)
    )
    ngram_indices, positions = index.find(phrases.spelt_in(vocabulary))

    doc_offsets = words.offsets[:-1] + np.arange(len(texts))
    doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
    lengths = (phrases.windows[ngram_indices] != PADDING).sum(axis=1)
    prior_flat = prior_spans.flatten()
    prior_offsets = doc_offsets[pc.list_parent_indices(prior_spans).to_numpy()]
    starts = np.concatenate(
        [positions, prior_offsets + prior_flat.field("start_word").to_numpy()]
    )
    ends = np.concatenate(
        [positions + lengths, prior_offsets + prior_flat.field("end_word").to_numpy()]
    )
    return {
        "n_words": words.counts,
        "spans": _merge_spans(starts, ends, doc_offsets, words),
        "item_ids": phrases.items_by_document(doc_indices, ngram_indices, len(texts)),
    }


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, doc_offsets: np.ndarray, words: Words
) -> pa.Array:
    """Merge overlapping or adjacent shard position ranges. The end-of-document symbol prevents cross-document spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = starts > np.concatenate([[-1], ends])[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    text_starts = words.texts.offsets[doc_indices]
    fields = (
        starts - doc_offsets[doc_indices],
        ends - doc_offsets[doc_indices],
        words.starts[starts - doc_indices] - text_starts,
        words.ends[ends - doc_indices - 1] - text_starts,
    )
    return _to_list_array(
        doc_indices, pa.StructArray.from_arrays(fields, _SPAN_FIELDS), len(doc_offsets)
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), "text"
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_id in range(n_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).toArrow()


def _search_block(docs: DataFrame, phrases: Phrases, shard_bytes: int) -> DataFrame:
    broadcast_phrases = docs.sparkSession.sparkContext.broadcast(phrases)
    prior_ids_col = spare_name("items")
    result_df = with_arrow_columns(
        docs.withColumnRenamed("item_ids", prior_ids_col),
        f"n_words long, spans {_SPANS}, item_ids array<string>",
        lambda texts, spans: _search_shard(texts, spans, broadcast_phrases.value),
        "text",
        "spans",
        slice_bytes=shard_bytes,
    )
    return result_df.withColumn(
        "item_ids", sort_array(array_union("item_ids", prior_ids_col))
    ).drop(prior_ids_col)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: float = 5,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag the spans of each document that match ``window_words`` consecutive words of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item shorter than the
    window is a single n-gram; one with no words or null text matches nothing. ``benchmark`` has ``item_id`` and
    ``text`` columns. Duplicate IDs are reported once, and a null ID is reported as an empty string.

    Adds ``n_words``; ``spans``, the merged half-open ranges of matched words, as word and UTF-8 byte offsets;
    ``n_hit``, the number of matched words; ``item_ids``, sorted as strings; and ``contaminated``, true if ``n_hit`` is
    positive and at least ``min_hit_percent`` percent of ``n_words``. Every row, including duplicates, is retained and
    searched independently and in full; null or empty text has no words. Input columns with these names are
    overwritten, and empty input produces no rows.

    The benchmark's size is computed first, then it is broadcast in blocks of about ``block_bytes`` of text. Each
    additional block requires another pass over the documents.
    """
    df = docs.withColumns(
        {"spans": array().cast(_SPANS), "item_ids": array().cast("array<string>")}
    )
    for block_id, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        df = _search_block(
            materialize(df) if block_id else df,
            Phrases.of(block, window_words),
            shard_bytes,
        )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.start_word,
    )
    is_contaminated = (col("n_hit") > 0) & (
        col("n_hit") * 100 >= col("n_words") * min_hit_percent
    )
    return df.withColumn("n_hit", n_hit).withColumn("contaminated", is_contaminated)


def remove_spans(df: DataFrame, replacement: str = "") -> DataFrame:
    """Replace each span flagged by ``find_contamination`` with ``replacement``. Null text stays null."""
    bytes_col = spare_name("content")
    starts = array_prepend(col("spans.end_byte"), lit(0).cast("long"))
    ends = array_append(col("spans.start_byte"), octet_length("text").cast("long"))
    parts = zip_with(
        starts,
        ends,
        lambda a, b: substring(
            bytes_col, (a + 1).cast("int"), (b - a).cast("int")
        ).cast("string"),
    )
    cleaned_text = when(size("spans") > 0, array_join(parts, replacement)).otherwise(
        col("text")
    )
    return (
        df.withColumn(bytes_col, col("text").cast("binary"))
        .withColumn("text", cleaned_text)
        .drop(bytes_col)
    )
