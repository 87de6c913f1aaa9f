"""Tests that compare the generic operators with simple, single-task reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lag,
    lead,
    lit,
    rank,
    row_number,
    spark_partition_id,
)

from marginloom.operators import ordering, skew
from marginloom.operators.apportion import apportion_cents
from marginloom.operators.components import connected_components
from marginloom.operators.frames import (
    MissingColumnsError,
    union_by_name,
    require_columns,
)
from marginloom.operators.ridge import fit_ridge
from marginloom.operators.trimming import trim_outliers
from marginloom.session import scoped_settings
from tests.comparing import assert_rows_equal
from tests.tables import make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def facts(spark):
    """Return a skewed DataFrame: a third of the rows share one key and a third share one score, with nulls in both."""
    rng = random.Random(3)
    rows = [
        (
            n,
            rng.choice([2024, 2025, 2025]),
            rng.choice([1, None, n % 40]),
            rng.choice([0.0, None, n % 50 - 25.0]),
        )
        for n in range(900)
    ]
    return make_df(
        spark,
        "id long, year int, key long, score double",
        [*rows, (900, 2026, 2, None)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, how):
    lookup_df = make_df(
        spark,
        "key long, name string",
        [(1, "hot"), (1, "again"), (2, "b"), (None, "c"), (99, "d")],
    )
    assert_rows_equal(
        skew.salted_join(facts, lookup_df, ["key"], ["id"], how),
        facts.join(lookup_df, "key", how),
    )


def test_salted_join_keeps_keys_beyond_hot_key_limit(spark, facts, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    lookup_df = spark.range(40).withColumnRenamed("id", "key")
    assert_rows_equal(
        skew.salted_join(facts, lookup_df, ["key"], ["id"]),
        facts.join(lookup_df, "key"),
    )


def test_salted_join_distributes_hot_keys_across_partitions(spark, facts):
    joined_df = skew.salted_join(
        facts, facts.groupBy("key").count(), ["key"], ["id"], "left"
    )
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    for hot_key in (1, None):
        rows_per_partition = Counter(
            partition_id for key, partition_id in key_partitions if key == hot_key
        )
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_split_separates_hot_key_rows(spark, facts):
    counts_df = make_df(spark, "key long, n long", [(1, 300), (None, 300), (2, 1)])
    is_hot = "key <=> 1 OR key IS NULL"
    hot_df, non_hot_df = skew.HotKeys.from_counts(counts_df, ["key"], col("n")).split(
        facts
    )
    assert_rows_equal(hot_df, facts.filter(is_hot))
    assert_rows_equal(non_hot_df, facts.filter(f"NOT ({is_hot})"))
    assert [
        df.count()
        for df in skew.HotKeys.from_counts(counts_df, ["key"], lit(1)).split(facts)
    ] == [0, 901]


def test_salted_join_rejects_full_join_and_mismatched_key_types(facts):
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(facts, facts.select("key"), ["key"], ["id"], "full")
    with pytest.raises(TypeError, match="same types"):
        skew.salted_join(facts, facts.select(col("key").cast("int")), ["key"], ["id"])


def test_rank_preserves_ties_across_range_partitions(facts):
    expected = facts.withColumn(
        "rank", rank().over(Window.partitionBy("year").orderBy(asc_nulls_last("score")))
    )
    assert_rows_equal(
        ordering.with_rank(facts, "rank", col("score"), ["year"], "id"), expected
    )


def test_row_numbers_and_running_totals_continue_across_range_partitions(facts):
    sorted_df = ordering.sort_into_ranges(facts, ["year", "key", "id"])
    assert (
        sorted_df.groupBy(ordering.RANGE_ID).count().agg(F.max("count")).first()[0]
        < 200
    )
    year_window = Window.partitionBy("year")
    running_window = year_window.orderBy("key", "id")
    expected = facts.select(
        "id",
        row_number().over(running_window),
        F.sum("id").over(running_window),
        F.sum("id").over(year_window),
    )
    numbered_df = ordering.with_row_number(sorted_df, "place", ["year"], running=["id"])
    assert_rows_equal(
        numbered_df.select("id", "place", "running_id", "total_id"), expected
    )


@pytest.mark.parametrize("following", [False, True])
def test_lag_and_lead_skip_empty_range_partitions(facts, following):
    keyed_df = facts.filter("key IS NOT NULL")
    predicate = "key <> 1 OR id NOT BETWEEN 50 AND 800"
    sorted_df = ordering.sort_into_ranges(keyed_df, ["key", "id"]).filter(predicate)
    expected_col = (lead if following else lag)("id").over(
        Window.partitionBy("key").orderBy("id")
    )
    result_df = ordering.with_lag_or_lead(
        sorted_df, "other", col("id"), ["key"], following
    )
    assert_rows_equal(
        result_df.select("id", "other"),
        keyed_df.filter(predicate).select("id", expected_col),
    )


def test_apportions_leftover_cents_by_largest_remainder_then_lowest_id(spark):
    jan, feb, mar, apr = (date(2025, month, 1) for month in (1, 2, 3, 4))
    weights = [
        (3, jan, 1),
        (1, jan, 1),
        (2, jan, 1),
        (4, feb, 1),
        (5, feb, 2),
        (6, apr, 1),
    ]
    weights += [(7, mar, "99999999999999.9999"), (8, mar, "0.0001")]
    pools_df = make_df(
        spark, "period date, pool decimal(38,2)", [(jan, 1), (feb, -1), (mar, "9" * 16)]
    )
    shares_df = apportion_cents(
        make_df(spark, "id int, period date, m2 decimal(18,4)", weights),
        pools_df,
        "m2",
        "id",
        "part",
    )
    expected = {
        1: "0.34",
        2: "0.33",
        3: "0.33",
        4: "-0.33",
        5: "-0.67",
        7: "9" * 15 + "8.99",
        8: "0.01",
    }
    assert dict(shares_df.select("id", "part").collect()) == {
        key: Decimal(amount) for key, amount in expected.items()
    }


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(1000 + n, 1000) for n in range(200)]
    other_edges = [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (5000, 5000), (6000, None)]
    members = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, "a long, b long", chain_edges + star_edges + other_edges)
    ).collect():
        members[component].add(node)
    assert sorted(map(sorted, members.values())) == [
        [-3, -2, -1],
        list(range(301)),
        list(range(1000, 1200)),
    ]
    assert all(component in nodes for component, nodes in members.items())


def compute_reference_trimmed_mean(values):
    """Trim outliers iteratively, returning the removed (value, iteration) pairs and the mean of the remaining values."""
    removed = []
    for iteration in range(1, len(values)):
        mean = statistics.fmean(values)
        threshold = max(3 * statistics.stdev(values), 0.01 * mean)
        if not (
            outliers := [value for value in values if abs(value - mean) > threshold]
        ):
            break
        removed += [(value, iteration) for value in outliers]
        values = [value for value in values if value not in outliers]
    return removed, statistics.fmean(values)


def test_trim_outliers_iterates_until_convergence(spark):
    rng = random.Random(5)
    groups = {
        "nested slips": [rng.gauss(100, 5) for _ in range(200)]
        + [1e3, 1e5, 1e5, 1e7, 1e9, 1.0],
        "within one percent": [100.0] * 50 + [100.5],
        "constant": [7.0] * 20,
        "single": [3.0],
    }
    df = make_df(
        spark,
        "name string, price double",
        [(name, v) for name, values in groups.items() for v in values],
    )
    trimmed = {
        name: compute_reference_trimmed_mean(values) for name, values in groups.items()
    }
    expected = [
        (name, *outlier, mean)
        for name, (removed, mean) in trimmed.items()
        for outlier in removed
    ]
    assert max(row[2] for row in expected) >= 5
    assert_rows_equal(
        trim_outliers(df, ["name"], "price", sigmas=3, min_share=0.01), expected
    )


def test_batched_ridge_matches_normal_equations(spark):
    rng = np.random.default_rng(7)
    entries, targets, expected = [], [], []
    for group, num_features in enumerate([1, 5, 150]):
        values = rng.random((8, num_features)) * (rng.random((8, num_features)) < 0.4)
        values[0] += 0.1
        y, scale = rng.normal(size=8), rng.random(8) + 0.5
        design_matrix = values / scale[:, None]
        coefs = np.linalg.solve(
            design_matrix.T @ design_matrix + 0.1 * np.eye(num_features),
            design_matrix.T @ y,
        )
        entries += [
            (group, f"f{j}", 3 * int(i), values[i, j])
            for i, j in zip(*values.nonzero())
        ]
        targets += [(group, 3 * i, y[i], scale[i]) for i in range(8)]
        expected += [
            (group, f"f{j}", coefs[j], np.count_nonzero(values[:, j]))
            for j in range(num_features)
        ]
    entries.append((9, "no targets", 0, 1.0))
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        fitted_df = fit_ridge(
            make_df(
                spark,
                "group long, feature string, observation int, value double",
                entries,
            ),
            make_df(
                spark, "group long, observation int, y double, scale double", targets
            ),
            penalty=0.1,
        )
        assert_rows_equal(fitted_df, expected)


def test_union_by_name_keeps_duplicates_and_null_fills_missing_columns(spark):
    left_df = make_df(spark, "a int, b int", [(1, 2), (1, 2)])
    right_df = make_df(spark, "c int, a int", [(3, 4)])
    assert_rows_equal(
        union_by_name([left_df, right_df]), [(1, 2, None), (1, 2, None), (4, None, 3)]
    )


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(
        MissingColumnsError, match=r"the ledger lacks the column\(s\) b, c; it has a"
    ):
        require_columns(make_df(spark, "a int", []), ["a", "b", "c"], "the ledger")
