"""Tests for Hilbert curve indexing and sharding."""

import zlib
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from marginloom.llm.queries import load_table, shard_slots
from marginloom.llm.sharding import (
    assign_shards,
    compute_file_bounds,
    hilbert_index,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def assert_balanced_contiguous_shards(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in slots_by_shard.values()
    )
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    points = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(points.T, bits)
    assert sorted(index) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    rows = [
        (x * 32 + y, "text", 2.0**x, f"source{y:02d}")
        for x in range(32)
        for y in range(32)
    ]
    sharded_df = assign_shards(
        documents(spark, rows, more="score double, source string"),
        ["score", "source"],
        16,
    )
    bounds = compute_file_bounds(
        write_shards(sharded_df, str(tmp_path / "shards")), ["score", "source"]
    ).collect()
    assert sum(file.rows for file in bounds) == len(rows)
    assert (
        len({file.shard for file in bounds if file.min_score <= 1024 <= file.max_score})
        == 4
    )
    assert (
        len(
            {
                file.shard
                for file in bounds
                if file.min_source <= "source20" <= file.max_source
            }
        )
        == 4
    )


def test_edge_case_rows_and_hot_key_are_distributed_evenly(spark):
    scores = [None, float("nan"), -1.0, float("inf")]
    days = [None, date(2020, 1, 1), date(2021, 1, 1)]
    rows = [
        (n, text, scores[n % 4], days[n % 3], None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    rows += [(n, "copy", 1.0, days[1], None) for n in [None, None, *range(100, 400)]]
    docs = documents(
        spark, rows, more="score double, day date, slot string"
    ).withColumn("shard", lit("clash"))
    results = (
        assign_shards(docs, ["score", "day", "slot"], 7)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_balanced_contiguous_shards(results, 7)
    assert Counter((row.doc_id, row.text) for row in results) == Counter(
        row[:2] for row in rows
    )
    assert (
        max(Counter(row.task for row in results).values())
        <= 2 * len(rows) / spark.sparkContext.defaultParallelism
    )


def test_exact_duplicate_rows_are_distributed_across_partitions(spark, as_if_large):
    rows = (
        [(None, None, None)] * 400
        + [(7, "copy", "web")] * 400
        + [(n, f"t{n}", "book") for n in range(100)]
    )
    docs = documents(spark, rows, more="source string").withColumns(
        {"serial": lit(1), "_key_hash": lit(2)}
    )
    sharded_df = assign_shards(docs, ["source"], 7, bytes_per_task=200)
    results = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert_balanced_contiguous_shards(results, 7)
    assert Counter(row[:5] for row in results) == Counter((*row, 1, 2) for row in rows)
    assert max(Counter(row.task for row in results).values()) < 200


def test_handles_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    assert_balanced_contiguous_shards(
        assign_shards(documents(spark, [(1, "a"), (2, "b")]), ["doc_id"], 5).collect(),
        5,
    )
    assert (
        write_shards(
            assign_shards(documents(spark, []), ["doc_id"], 5), str(tmp_path / "none")
        ).collect()
        == []
    )


def test_shard_query_reports_every_document(spark, sample_data):
    texts = {
        row.doc_id: row.text.encode()
        for row in load_table(spark, sample_data, "documents").collect()
    }
    results = shard_slots(spark, sample_data).collect()
    assert_balanced_contiguous_shards(results, 24)
    assert sorted(row[:3] for row in results) == [
        (n, len(t) + 8, zlib.crc32(t)) for n, t in sorted(texts.items())
    ]
