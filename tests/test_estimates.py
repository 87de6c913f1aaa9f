"""Tests that compare sketches and samples with exact counts and ranks."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marginloom.audits.ledgers import sample_invoices
from marginloom.plans.purchases import purchase_invoices
from marginloom.reports import sketches
from tests.comparing import assert_rows_equal, run_reference_sql


@pytest.fixture(params=["dirty_data", "sample_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_small_distinct_counts_are_exact_and_reproducible_from_stored_sketches(
    spark, data_dir, tmp_path
):
    rollup_groups = defaultdict(list)
    for row in run_reference_sql(data_dir, "conform_production"):
        if (period := row["period"]) and row["customer_id"] is not None:
            for group_key in (
                (period.year, period.month),
                (period.year, None),
                (None, None),
            ):
                rollup_groups[group_key].append(row)
    expected = [
        (
            *group_key,
            len(rows),
            *(
                len({row[column] for row in rows} - {None})
                for column in ("customer_id", "article")
            ),
        )
        for group_key, rows in rollup_groups.items()
    ]
    assert_rows_equal(
        sketches.approx_distinct_keys(spark, data_dir, str(tmp_path)), expected
    )
    assert_rows_equal(
        sketches.estimate_distinct_counts(
            spark.read.parquet(str(tmp_path / "monthly_sketches"))
        ),
        expected,
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    def estimate_counts(df):
        input_df = df.withColumns(
            {
                "period": lit(date(2025, 1, 1)),
                "customer_id": col("id"),
                "article": F.hex(col("id") % 90_000),
            }
        )
        return (
            sketches.estimate_distinct_counts(sketches.build_monthly_sketches(input_df))
            .filter("year IS NULL")
            .first()[3:]
        )

    ids_df = spark.range(300_000, numPartitions=1)
    assert estimate_counts(ids_df) == pytest.approx((300_000, 90_000), rel=0.03)
    assert estimate_counts(ids_df.union(ids_df).repartition(5)) == estimate_counts(
        ids_df
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    margins_by_period = defaultdict(list)
    for row in run_reference_sql(data_dir, "profitability"):
        if row["margin_per_m2"] is not None:
            margins_by_period[row["period"]].append(row["margin_per_m2"])
    estimates = sketches.approx_margin_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (p, pct) for p in margins_by_period for pct in (5, 25, 50, 75, 95)
    )
    for period, pct, row_count, estimate in estimates:
        values = sorted(margins_by_period[period])
        assert row_count == len(values)
        min_rank = max(row_count * (pct - 1) // 100, 1)
        max_rank = math.ceil(row_count * (pct + 1) / 100)
        assert values[min_rank - 1] - 1e-6 <= estimate <= values[max_rank - 1] + 1e-6


def test_audit_sample_is_stratified_unbiased_and_deterministic(spark, data_dir):
    invoices_df = purchase_invoices(spark, data_dir)
    sample = sample_invoices(invoices_df).collect()
    population = invoices_df.select(
        "period", "doc_no", "doc_date", "contact", "concept", "net"
    ).dropna(subset="period")
    population = population.collect()
    stratum_sizes = Counter(row.period for row in population)
    assert len({row[:6] for row in sample} & set(population)) == len(sample)
    assert Counter(row.period for row in sample) == {
        period: min(size, 20) for period, size in stratum_sizes.items()
    }
    assert all(
        row[6:] == (stratum_sizes[row.period], max(stratum_sizes[row.period] / 20, 1))
        for row in sample
    )

    median = statistics.median(row.net or 0 for row in population)
    below_median_counts = Counter(
        row.period for row in population if (row.net or 0) < median
    )
    expected_below_median = sum(
        below_median_counts[row.period] / stratum_sizes[row.period] for row in sample
    )
    assert abs(
        sum((row.net or 0) < median for row in sample) - expected_below_median
    ) <= 1.5 * math.sqrt(len(sample))
    assert_rows_equal(sample_invoices(invoices_df.repartition(5)), sample)
