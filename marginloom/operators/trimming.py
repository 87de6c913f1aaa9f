"""Iterative outlier removal (sigma clipping) for groups of any size.

A group's remaining values are always defined by an interval, so each iteration needs only one row of state per group:
it aggregates the values within the bounds and tightens them. Values are never collected, and groups that have
converged are excluded from later iterations.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    sort_array,
    stddev_samp,
    struct,
)

from marginloom.functions.numbers import null_to_zero
from marginloom.operators.frames import union_by_name
from marginloom.operators.skew import HotKeys
from marginloom.workspace import materialize


def trim_outliers(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: float, min_share: float
) -> DataFrame:
    """Return the outlier rows, with the iteration that removed them (``removed_in``) and their group's final ``mean``.

    Each iteration removes values that deviate from the group mean by more than both ``sigmas`` sample standard
    deviations and ``min_share`` of the mean. Stops when an iteration removes nothing.
    """
    rows = materialize(df.withColumn("_row", monotonically_increasing_id()))
    values = rows.select(*keys, value_col, "_row")
    remaining = values.withColumns(
        {"low": lit(float("-inf")), "high": lit(float("inf"))}
    )
    mean = avg(value_col)
    threshold = greatest(
        sigmas * null_to_zero(stddev_samp(value_col)), min_share * F.abs(mean)
    )
    iteration_bounds = []
    for iteration in count(1):
        bounds = materialize(
            remaining.groupBy(*keys).agg(
                F.count("*").alias("size"),
                mean.alias("mean"),
                greatest(F.max("low"), mean - threshold).alias("low"),
                least(F.min("high"), mean + threshold).alias("high"),
                (
                    (F.min(value_col) < mean - threshold)
                    | (F.max(value_col) > mean + threshold)
                ).alias("removes"),
            )
        )
        iteration_bounds.append(bounds.withColumn("number", lit(iteration)))
        if iteration == 1:
            hot_keys = HotKeys.from_counts(bounds, keys, col("size"))
        unconverged = bounds.filter("removes").select(*keys, "low", "high")
        if unconverged.isEmpty():
            break
        is_in_bounds = col(value_col).between(col("low"), col("high"))
        remaining = hot_keys.join(values, unconverged, ["_row"]).filter(is_in_bounds)

    history = (
        union_by_name(iteration_bounds)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("number", "low", "high"))).alias(
                "intervals"
            ),
            max_by("mean", "number").alias("mean"),
        )
        .filter(size("intervals") > 1)
    )
    violations = F.filter(
        "intervals",
        lambda interval: ~col(value_col).between(interval["low"], interval["high"]),
    )
    return (
        hot_keys.join(rows, history, ["_row"])
        .select(*df.columns, get(violations, 0)["number"].alias("removed_in"), "mean")
        .filter(col("removed_in").isNotNull())
    )
