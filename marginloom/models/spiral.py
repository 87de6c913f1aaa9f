"""Death spiral simulation: dropping unprofitable customers reallocates labour, which can make others unprofitable."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    create_map,
    element_at,
    lit,
    nullif,
    transform,
)

from marginloom.functions.numbers import total
from marginloom.plans.margins import load_customer_months
from marginloom.workspace import materialize

# A customer is dropped only if the loss exceeds one cent.
LOSS_TOLERANCE = 0.01


def yearly_contributions(customer_months: DataFrame) -> DataFrame:
    """Aggregate area, labour and margin before labour by year and customer, keeping those with positive area."""
    return (
        customer_months.filter(col("margin").isNotNull())
        .groupBy(F.year("period").alias("year"), "customer_id")
        .agg(
            total("m2").alias("m2"),
            F.sum("labour").alias("labour"),
            F.sum(col("margin") + col("labour")).alias("contribution"),
        )
        .filter(col("m2") > 0)
    )


def _margin_at_rate(rate: Column) -> Column:
    return col("contribution") - rate * col("m2").cast("double")


def _lookup_by_year(
    values: dict[int, float] | dict[int, list[float]], value_type: str
) -> Column:
    year_map = create_map(*(lit(item) for pair in values.items() for item in pair))
    return year_map.cast(f"map<int, {value_type}>")[col("year")]


def compute_labour_rates(customers: DataFrame) -> dict[int, list[float]]:
    """Compute each year's labour rate per square metre in every round, until no customer is dropped or none remain.

    The remaining customers are exactly those that at least break even at the highest rate so far. One rate per year
    therefore captures the state, and each round is a single filtered aggregation over the materialized customers.
    """
    rates: dict[int, list[float]] = defaultdict(list)
    labour_pools: dict[int, float] = {}
    customer_counts: dict[int, int] = {}
    remaining = customers
    while True:
        totals = (
            remaining.groupBy("year")
            .agg(count("*"), F.sum("labour"), F.sum("m2").cast("double"))
            .collect()
        )
        max_rates = {}
        for year, customer_count, labour, m2 in totals:
            if customer_counts.get(year) != customer_count:
                customer_counts[year] = customer_count
                rates[year].append(labour_pools.setdefault(year, labour) / m2)
                max_rates[year] = max(rates[year])
        if not max_rates:
            return rates
        remaining = customers.filter(
            _margin_at_rate(_lookup_by_year(max_rates, "double")) >= -LOSS_TOLERANCE
        )


def simulate_drop_spiral(contributions: DataFrame) -> DataFrame:
    """Add each customer's ``drop_round`` (null if retained) and margin in that round (the last round if retained)."""
    customers = materialize(contributions)
    rates = _lookup_by_year(compute_labour_rates(customers), "array<double>")
    first_loss = array_position(
        transform(rates, lambda rate: _margin_at_rate(rate) < -LOSS_TOLERANCE), True
    )
    return (
        customers.withColumn("drop_round", nullif(first_loss, lit(0)).cast("int"))
        .withColumn(
            "final_margin",
            _margin_at_rate(element_at(rates, coalesce("drop_round", lit(-1)))),
        )
        .drop("labour")
    )


def customer_drop_spiral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate which customers stay profitable as unprofitable ones are iteratively dropped at fixed labour cost."""
    return simulate_drop_spiral(
        yearly_contributions(load_customer_months(spark, data_dir))
    )
