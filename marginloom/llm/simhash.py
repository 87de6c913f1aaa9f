"""Near-duplicate detection with SimHash (Charikar), using Golay-code keys for candidate generation.

Fingerprints are deduplicated first, so exact duplicates collapse to one row. Each distinct fingerprint is assigned to
one bucket per key, candidates within a bucket are verified by Hamming distance, and each task emits only a spanning
forest of the edges it finds. Hot buckets are split into slices, and each pair of slices goes to a separate task.
"""

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from marginloom.llm.columns import (
    with_arrow_columns,
    expand_ranges,
    flatten_bytes,
    spare_name,
)
from marginloom.llm.forests import Edges, find_component_roots, build_spanning_forest
from marginloom.llm.golay import MAX_DISTANCE, generate_fuzzy_keys
from marginloom.llm.words import Texts, compute_histograms
from marginloom.operators.skew import HotKeys, lookup_join, salted_join
from marginloom.workspace import materialize, ship_library

# At this many fingerprints, short keys collide often enough to justify the extra shuffle cost of long keys.
LONG_KEYS_THRESHOLD = 100_000_000

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _compute_fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> np.ndarray:
    words = Texts.of(texts).split()
    empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
    normalized, word_starts = flatten_bytes(
        pc.binary_join_element_wise(words.spellings(lower=True), empty, space)
    )
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    first_words = expand_ranges(words.offsets[:-1], shingle_counts)
    doc_indices = words.owners[first_words]
    ends = (
        word_starts[
            np.minimum(first_words + shingle_words, words.offsets[doc_indices + 1])
        ]
        - 1
    )
    shingles = map(
        normalized.tobytes().__getitem__,
        map(slice, memoryview(word_starts[first_words]), memoryview(ends)),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(seed)), "<u8", len(first_words)
    )
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    bit_counts = np.hstack(
        [
            compute_histograms(doc_indices, byte, (len(texts), 256)) @ _BITS_OF_BYTE
            for byte in hash_bytes
        ]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, seed: int = 42
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bitwise majority of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A shingle is ``shingle_words`` consecutive
    words joined by spaces, or all the words of a shorter text. Duplicate shingles are counted, and tied bits are 0.
    Null or blank text has fingerprint 0.
    """
    return with_arrow_columns(
        docs,
        "fingerprint long",
        lambda texts: {
            "fingerprint": _compute_fingerprints(texts, shingle_words, seed)
        },
        "text",
    )


def _assign_buckets(fingerprints: DataFrame, split_tail: bool) -> DataFrame:
    """Return ``bucket`` and ``fingerprint`` rows such that any two fingerprints with a common key share a bucket."""

    def generate_bucket_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, key_fingerprints = generate_fuzzy_keys(
                batch["fingerprint"].to_numpy(), split_tail
            )
            yield pa.record_batch({"bucket": keys, "fingerprint": key_fingerprints})

    bucketed = fingerprints.select("fingerprint").mapInArrow(
        generate_bucket_rows, "bucket long, fingerprint long"
    )
    hot_keys = HotKeys.estimate(bucketed, ["bucket"])
    if hot_keys.slices is None:
        return bucketed
    own_slice = pmod(xxhash64("fingerprint"), col("_slices")).cast("int")
    other_slice = col("other")
    return (
        hot_keys.with_slice_count(bucketed)
        .withColumn("other", explode(sequence(lit(0), col("_slices") - 1)))
        .select(
            xxhash64(
                "bucket",
                least(own_slice, other_slice),
                greatest(own_slice, other_slice),
            ).alias("bucket"),
            "fingerprint",
        )
    )


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by bucket so that no bucket spans multiple batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _flood_fill(unvisited: np.ndarray, max_distance: int) -> Iterator[Edges]:
    """Yield spanning edges per component, comparing only against unvisited nodes, which run out fast in dense buckets."""
    while len(unvisited) > 1:
        frontier = [unvisited[0]]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            node = frontier.pop()
            if (is_close := _hamming_distance(unvisited, node) <= max_distance).any():
                neighbors = unvisited[is_close]
                unvisited = unvisited[~is_close]
                frontier.extend(neighbors)
                yield neighbors, np.full(len(neighbors), node)


def _find_verified_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[Edges]:
    """Yield enough edges to connect all fingerprints that share a bucket and are within ``max_distance`` bits.

    Each row is compared with later rows at increasing offsets, and exhausted buckets are dropped. A bucket that has
    produced more edges than it has members is dense with near duplicates and switches to flood fill.
    """
    edge_counts = np.zeros(len(buckets), np.int64)
    for offset in count(1):
        if offset & (offset - 1) == 0:
            _, starts, sizes = np.unique(buckets, return_index=True, return_counts=True)
            is_active = sizes > offset
            is_dense = np.add.reduceat(edge_counts, starts) > sizes
            for start, size in zip(
                starts[is_active & is_dense], sizes[is_active & is_dense]
            ):
                yield from _flood_fill(fingerprints[start : start + size], max_distance)
            keep_mask = np.repeat(is_active & ~is_dense, sizes)
            buckets = buckets[keep_mask]
            fingerprints = fingerprints[keep_mask]
            edge_counts = edge_counts[keep_mask]
        if len(buckets) <= offset:
            return
        is_close = (
            _hamming_distance(fingerprints[offset:], fingerprints[:-offset])
            <= max_distance
        )
        if len(
            matches := np.flatnonzero(
                is_close & (buckets[offset:] == buckets[:-offset])
            )
        ):
            edge_counts[matches] += 1
            yield fingerprints[matches], fingerprints[matches + offset]


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, split_tail: bool = False
) -> DataFrame:
    """Find connected components of distinct fingerprints, linking pairs within Hamming distance ``max_distance``.

    Returns ``fingerprint`` and its component's ``root`` for every non-root member. ``split_tail`` selects the longer
    keys and does not change the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys find every pair only up to a distance of {MAX_DISTANCE}"
        )
    ship_library(fingerprints.sparkSession)

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            edges
            for rows in _iter_complete_buckets(batches)
            for edges in _find_verified_edges(*rows, max_distance)
        )
        nodes, roots = build_spanning_forest(edge_batches)
        yield pa.record_batch({"node": nodes, "root": roots})

    buckets = (
        _assign_buckets(fingerprints, split_tail)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return find_component_roots(
        buckets.mapInArrow(cluster_partition, "node long, root long")
    ).toDF("fingerprint", "root")


def _with_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``group``, the root fingerprint, to a materialized DataFrame with ``doc_id`` and ``fingerprint``."""
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    num_distinct = distinct.count()
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    # Each fingerprint expands to dozens of rows, so use more partitions than the input size would suggest.
    repartitioned = distinct.repartition(
        max(parallelism, num_distinct // 100_000), "fingerprint"
    )
    roots = cluster_fingerprints(
        repartitioned, max_distance, split_tail=num_distinct >= LONG_KEYS_THRESHOLD
    )
    joined = lookup_join(fingerprints, roots, ["fingerprint"], ["doc_id"], "left")
    return joined.withColumn("group", coalesce("root", "fingerprint")).drop("root")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Assign each document a ``component_id``: the smallest ``doc_id`` in its connected component of near duplicates.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates; other columns are
    ignored. Null and blank texts share fingerprint 0, which is matched like any other. Rows with a null id are still
    grouped, and ``component_id`` is null only if all ids in the group are null. Texts are hashed without truncation,
    and empty input returns no rows.
    """
    fingerprints = materialize(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    grouped = materialize(_with_groups(fingerprints, max_distance))
    component_ids = materialize(
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return salted_join(grouped, component_ids, ["group"], ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to exactly one row per ``group_near_duplicates`` group, preserving all columns.

    Keeps the row with the smallest ``doc_id``, with nulls last. Ties are broken by text hash, and any remaining ties
    are broken arbitrarily.
    """
    key_col = spare_name("row")
    row_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    keyed_docs = docs.withColumn(key_col, row_key)
    fingerprints = materialize(
        with_fingerprints(
            keyed_docs.select(key_col, "doc_id", "text"), shingle_words
        ).drop("text")
    )
    retained_keys = (
        _with_groups(fingerprints, max_distance)
        .groupBy("group")
        .agg(F.min(key_col).alias(key_col))
        .select(key_col)
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(retained_keys, key_col, "left_semi")
        .drop(key_col)
    )
