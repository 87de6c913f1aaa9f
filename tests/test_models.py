"""Tests for fitted models and iterative queries, using brute-force references or accuracy on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from marginloom.models import categories
from marginloom.models.aliases import (
    customer_alias_groups,
    group_aliases,
    merged_customer_ranking,
)
from marginloom.models.churn import score_churn
from marginloom.models.forecast import forecast_latest_months
from marginloom.models.prices import (
    article_price_fit,
    customer_price_trend,
    unit_price_outliers,
)
from marginloom.models.segments import cluster_customers, customer_segments
from marginloom.models.spiral import customer_drop_spiral, simulate_drop_spiral
from marginloom.plans.production import area_by_customer_month, conform_production
from marginloom.workspace import materialize
from tests.comparing import assert_rows_equal, run_reference_sql
from tests.tables import make_df, read_rows, write_tables
from tests.test_operators import compute_reference_trimmed_mean

AREA_SCHEMA = "period date, customer_id long, m2 decimal(38,4)"


@pytest.fixture(params=["dirty_data", "sample_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def areas(spark, large_data):
    return materialize(area_by_customer_month(conform_production(spark, large_data)))


def reported(data_dir):
    pdf = pd.DataFrame(run_reference_sql(data_dir, "conform_production")).dropna(
        subset=["period", "customer_id"]
    )
    return pdf.astype({"customer_id": int, "revenue": float})


def test_alias_groups_match_reference_set_merging(spark, data_dir):
    groups, first_id_by_name = {}, {}
    for row in read_rows(data_dir, "production_rows"):
        if (customer_id := row["customer_id"]) is not None:
            groups.setdefault(customer_id, {customer_id})
            if name := "".join(filter(str.isalnum, (row["customer"] or "").upper())):
                merged = (
                    groups[customer_id]
                    | groups[first_id_by_name.setdefault(name, customer_id)]
                )
                groups.update(dict.fromkeys(merged, merged))
    assert_rows_equal(
        customer_alias_groups(spark, data_dir),
        [(c, min(group), len(group)) for c, group in groups.items()],
    )


def test_alias_matching_is_transitive_accent_sensitive_and_skips_empty_names(
    spark, as_if_large
):
    names = [(n, f"N.{n + offset} sa") for n in range(30) for offset in (0, 1)] + [
        (0, "n0SA"),
        (None, "n0sa"),
    ]
    names += [
        (50, None),
        (51, None),
        (52, ".."),
        (53, ".."),
        (54, "Peña"),
        (55, "Pena"),
    ]
    grouped_df = group_aliases(
        make_df(spark, "customer_id long, customer string", names)
    )
    assert_rows_equal(
        grouped_df, [(n, 0, 30) for n in range(30)] + [(n, n, 1) for n in range(50, 56)]
    )


def test_customer_with_multiple_ids_is_ranked_once(spark, tmp_path):
    accounts = [
        (1, "Alfa SA", 10, 100),
        (7, "ALFA S.A.", 30, 900),
        (2, "Beta", 10, 280),
    ]
    base_row = {"month_label": "ene-25", "labour": 0}
    data_dir = write_tables(
        tmp_path,
        production_rows=[
            base_row | dict(zip(("customer_id", "customer", "m2", "revenue"), row))
            for row in accounts
        ],
        supplier_ledger=[{"doc_no": "FC-1", "doc_date": "2025-01-01", "amount": "50"}],
    )
    expected = [
        (2025, 2, 1, 10, 280.0, 270.0, 27.0, 1),
        (2025, 1, 2, 40, 1000.0, 960.0, 24.0, 2),
    ]
    assert_rows_equal(merged_customer_ranking(spark, data_dir), expected)


def compute_reference_spiral(customers):
    results = []
    for year in {customer[0] for customer in customers}:
        remaining = [customer for customer in customers if customer[0] == year]
        labour_pool, iteration = sum(labour for *_, labour, _ in remaining), 0
        while remaining:
            iteration += 1
            labour_per_m2 = labour_pool / float(
                sum(customer[2] for customer in remaining)
            )
            margins = {
                customer: customer[4] - labour_per_m2 * float(customer[2])
                for customer in remaining
            }
            dropped = [customer for customer in remaining if margins[customer] < -0.01]
            results += [
                (*c[:3], c[4], iteration if dropped else None, margins[c])
                for c in dropped or remaining
            ]
            remaining = [
                customer
                for customer in remaining
                if dropped and customer not in dropped
            ]
    return results


def test_drop_spiral_matches_reference_simulation(spark, data_dir):
    totals = defaultdict(lambda: np.array([Decimal(0), 0.0, 0.0]))
    for row in run_reference_sql(data_dir, "profitability"):
        if row["margin"] is not None:
            totals[row["period"].year, row["customer_id"]] += (
                row["m2"],
                row["labour"],
                row["margin"] + row["labour"],
            )
    customers = [
        (*key, *measures) for key, measures in totals.items() if measures[0] > 0
    ]
    assert_rows_equal(
        customer_drop_spiral(spark, data_dir), compute_reference_spiral(customers)
    )


def test_drop_spiral_can_drop_all_customers_one_per_iteration(spark):
    cascade_rows = [(2024, n, 1, 100.0, 2500 / (25 - n) - 1) for n in range(25)]
    edge_cases = [
        (2025, 1, 2, 10.0, 9.995),
        (2026, 1, 1, -5.0, -6.0),
        (2026, 2, 1, -5.0, -4.0),
    ]
    schema = "year int, customer_id long, m2 decimal(38,4), labour double, contribution double"
    expected = compute_reference_spiral(cascade_rows + edge_cases)
    assert sorted(row[4] for row in expected if row[0] == 2024) == list(range(1, 26))
    assert_rows_equal(
        simulate_drop_spiral(make_df(spark, schema, cascade_rows + edge_cases)),
        expected,
    )


def test_unit_price_outliers_match_reference_trimming(spark, data_dir):
    groups = defaultdict(list)
    for line in run_reference_sql(data_dir, "product_lines"):
        if line["period"] and line["quantity"] > 0 and line["amount"] > 0:
            fields = [
                line[name]
                for name in ("doc_no", "doc_date", "product", "quantity", "amount")
            ]
            groups[line["product"], line["period"].year].append(
                (*fields, float(fields[4]) / float(fields[3]))
            )
    expected = []
    for lines in groups.values():
        outliers, mean = compute_reference_trimmed_mean([line[-1] for line in lines])
        expected += [
            (*line, dict(outliers)[line[-1]], mean)
            for line in lines
            if line[-1] in dict(outliers)
        ]
    assert expected
    assert_rows_equal(unit_price_outliers(spark, data_dir), expected)


def test_price_trends_match_numpy_polyfit(spark, data_dir):
    monthly = (
        reported(data_dir)
        .groupby(["customer_id", "period"], as_index=False)
        .agg({"m2": "sum", "revenue": "max"})
    )
    expected = []
    for customer_id, group in monthly[(monthly.m2 > 0) & (monthly.revenue > 0)].groupby(
        "customer_id"
    ):
        if len(group) >= 6:
            months = np.array(
                [12 * period.year + period.month for period in group.period]
            )
            slope, intercept = np.polyfit(
                months - months.max(), np.log(group.revenue / group.m2.astype(float)), 1
            )
            expected.append(
                (
                    customer_id,
                    len(group),
                    math.exp(slope),
                    group.period.max(),
                    math.exp(intercept),
                )
            )
    assert expected
    assert_rows_equal(customer_price_trend(spark, data_dir), expected)


def test_article_prices_match_normal_equations(spark, data_dir):
    pdf = (
        reported(data_dir)
        .dropna(subset="article")
        .astype({"m2": float})
        .query("m2 > 0 and revenue > 0")
    )
    monthly = pdf.groupby(["customer_id", "period"]).agg(
        {"m2": "sum", "revenue": "max"}
    )
    price = monthly.revenue / monthly.m2
    relative_price = price / price.groupby("period").transform("mean")
    expected = []
    for customer_id, group in pdf.groupby("customer_id"):
        area = group.pivot_table(
            index="period", columns="article", values="m2", aggfunc="sum", fill_value=0
        )
        if len(area) >= 6:
            shares = area.div(area.sum(axis=1), axis=0).to_numpy()
            y = relative_price[customer_id] / relative_price[customer_id].mean()
            coefs = np.linalg.solve(
                shares.T @ shares + 0.1 * np.eye(area.shape[1]),
                shares.T @ (y.to_numpy() - 1),
            )
            expected += [
                (customer_id, a, int((area[a] > 0).sum()), 1 + coef)
                for a, coef in zip(area.columns, coefs)
            ]
    assert expected
    assert_rows_equal(article_price_fit(spark, data_dir), expected)


def test_category_model_predicts_held_out_labels(spark, sample_data, tmp_path):
    products = categories.learn_product_category(
        spark, sample_data, str(tmp_path)
    ).toPandas()
    line_counts = Counter(
        (line["product"], line["category"])
        for line in run_reference_sql(sample_data, "product_lines")
    )
    assert (
        dict(zip(zip(products["product"], products.rule_category), products.line_count))
        == line_counts
    )
    recall = (products.predicted == products.label).groupby(products.label).mean()
    assert (
        set(recall.index) == {"paint", "chemicals", "equipment"} and recall.min() >= 0.9
    )

    model_df = spark.read.parquet(str(tmp_path / "model"))
    unseen_df = make_df(
        spark,
        "product string, label string",
        [("PASIBANTE NEUTRO", None), ("BOQUILLAS", None), ("?", None)],
    )
    predictions_df = categories.predict(unseen_df, model_df).drop("label")
    assert_rows_equal(
        predictions_df,
        [("PASIBANTE NEUTRO", "chemicals"), ("BOQUILLAS", "equipment"), ("?", "paint")],
    )


@pytest.mark.parametrize("own_label", ["paint", "chemicals", "equipment"])
def test_product_label_does_not_leak_into_its_prediction(spark, own_label):
    labels = [
        ("acido uno", "chemicals"),
        ("polvo uno", "paint"),
        (" Acido zzyzx qwerty", own_label),
    ]
    labels += [
        ("both", "paint"),
        ("BOTH", "equipment"),
        ("other", "tools"),
        (" ", "paint"),
        ("POLVO UNO", "paint"),
    ]
    labelled_df = categories.get_training_labels(
        make_df(spark, "product_labels", labels)
    )
    predictions = dict(
        categories.predict(labelled_df, categories.train(labelled_df))
        .drop("label")
        .collect()
    )
    assert set(predictions) == {"ACIDO UNO", "POLVO UNO", "ACIDO ZZYZX QWERTY"}
    assert predictions["ACIDO ZZYZX QWERTY"] == "chemicals"


def test_segments_have_low_inertia_and_are_ordered_by_margin(spark, sample_data):
    customers = customer_segments(spark, sample_data).toPandas()
    trend = run_reference_sql(sample_data, "customer_monthly_trend")
    month_counts = Counter(
        row["customer_id"] for row in trend if row["margin_per_m2"] is not None
    )
    assert dict(zip(customers.customer_id, customers.months)) == month_counts
    features = np.column_stack(
        [customers.margin_per_m2, customers.months, np.log(customers.m2.astype(float))]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(features)), customers.segment].sum()
        <= 0.55 * (features**2).sum()
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0], reverse=True)


@pytest.mark.parametrize("customers", [1, 5])
def test_identical_customers_form_one_segment(spark, customers):
    schema = "customer_id long, months long, m2 decimal(38,4), margin_per_m2 double"
    clustered_df = cluster_customers(
        make_df(spark, schema, [(n, 3, 10, 0.1) for n in range(customers)])
    )
    assert [row.segment for row in clustered_df.collect()] == [0] * customers


def test_forecast_beats_twelve_month_mean_without_data_leakage(areas):
    forecast = (
        forecast_latest_months(areas)
        .toPandas()
        .set_index(["customer_id", "period"])
        .sort_index()
    )
    monthly_area = (
        areas.toPandas()
        .pivot(index="customer_id", columns="period", values="m2")
        .astype(float)
    )
    monthly_area = monthly_area.fillna(0).clip(lower=0)
    recently_active = monthly_area[monthly_area.iloc[:, -15:-3].sum(axis=1) > 0]
    actual = recently_active.iloc[:, -3:]
    assert forecast.actual_m2.astype(float).to_dict() == actual.stack().to_dict()
    baseline_error = (
        actual.sub(recently_active.iloc[:, -15:-3].mean(axis=1), axis=0)
        .abs()
        .to_numpy()
        .sum()
    )
    assert forecast.forecast_m2.min() >= 0
    assert (forecast.forecast_m2 - actual.stack()).abs().sum() < 0.97 * baseline_error

    perturbed_df = areas.withColumn(
        "m2", when(col("period") >= actual.columns[0], -1).otherwise(col("m2"))
    )
    reforecast = (
        forecast_latest_months(perturbed_df)
        .toPandas()
        .set_index(["customer_id", "period"])
        .sort_index()
    )
    assert reforecast.forecast_m2.equals(forecast.forecast_m2)


def test_forecast_is_exact_for_stable_seasonality(spark):
    history = [(date(2023 + n // 12, n % 12 + 1, 1), 1, 10 + n % 12) for n in range(25)]
    forecast_df = forecast_latest_months(make_df(spark, AREA_SCHEMA, history))
    assert_rows_equal(
        forecast_df, [(1, period, m2, float(m2)) for period, _, m2 in history[-3:]]
    )


@pytest.mark.parametrize("december", [5, 9, 11])
def test_forecast_captures_seasonal_low(spark, december):
    history = [
        (date(2023 + n // 12, n % 12 + 1, 1), 1, december if n % 12 == 11 else 100)
        for n in range(36)
    ]
    forecast_df = forecast_latest_months(make_df(spark, AREA_SCHEMA, history))
    assert_rows_equal(
        forecast_df, [(1, period, m2, float(m2)) for period, _, m2 in history[-3:]]
    )


def test_churn_risk_meets_auc_threshold_without_data_leakage(areas):
    scored = score_churn(areas).toPandas().set_index("customer_id").sort_index()
    is_active = (
        areas.toPandas()
        .pivot(index="customer_id", columns="period", values="m2")
        .astype(float)
        > 0
    )
    recently_active = is_active[is_active.iloc[:, -9:-6].any(axis=1)]
    assert (
        scored.churned.to_dict()
        == (~recently_active.iloc[:, -6:].any(axis=1)).to_dict()
    )
    assert scored.risk.between(0, 1).all()
    churned_risk = scored.risk[scored.churned].to_numpy()
    retained_risk = scored.risk[~scored.churned].to_numpy()
    assert (1 + np.sign(churned_risk[:, None] - retained_risk).mean()) / 2 >= 0.8

    perturbed_df = areas.withColumn(
        "m2", when(col("period") > is_active.columns[-7], 0).otherwise(col("m2"))
    )
    rescored = (
        score_churn(perturbed_df).toPandas().set_index("customer_id").sort_index()
    )
    assert rescored.risk.equals(scored.risk)


def test_churn_risk_is_one_half_without_history(spark):
    rows = [
        (date(2025, 1, 1), 1, 5),
        (date(2025, 1, 1), 2, 5),
        (date(2025, 1, 1), 3, -5),
        (date(2025, 7, 1), 2, 5),
    ]
    assert_rows_equal(
        score_churn(make_df(spark, AREA_SCHEMA, rows)),
        [(1, True, 0.5), (2, False, 0.5)],
    )
