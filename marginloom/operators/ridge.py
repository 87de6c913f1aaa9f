"""Exact per-group ridge regression, for groups with few observations and any number of features.

In the dual form, x = A'(AA' + penalty I)^-1 y, the matrix to invert has one row per observation. The Gram matrix AA'
is a sum over features, so large groups are partitioned by feature and only their small partial sums are merged.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
)

from marginloom.operators.skew import SLICE, HotKeys
from marginloom.workspace import materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A partial Gram matrix, as (sorted observation IDs, matrix).
Gram = tuple[np.ndarray, np.ndarray]

_GROUPS_PER_BATCH = 500


def fit_ridge(entries: DataFrame, targets: DataFrame, penalty: float) -> DataFrame:
    """Fit the coefficients x that minimize ``|y - Ax|^2 + penalty |x|^2`` for each group.

    ``entries`` holds A in sparse form: ``group`` (long), ``feature``, ``observation`` (int) and ``value``. ``targets``
    has one row per ``group`` and ``observation``, with ``y`` and a ``scale`` by which that row of A is divided.
    Returns one row per ``group`` and ``feature``, with its ``coefficient`` and number of ``observations``.
    Groups without targets are dropped.
    """
    features = materialize(
        entries.groupBy("group", "feature").agg(
            collect_list(struct("observation", "value")).alias("entries")
        )
    )
    hot_keys = HotKeys.estimate(features, ["group"])
    partial_grams = (
        hot_keys.deal(features, ["feature"])
        .repartition("group", SLICE)
        .select("group", "entries")
        .sortWithinPartitions("group")
        .mapInArrow(
            _compute_partial_grams,
            "group long, observations array<int>, gram array<double>",
        )
    )
    sorted_targets = sort_array(
        collect_list(struct("observation", "y", "scale"))
    ).alias("targets")
    # A group's partial sums (at most one per slice) must share a partition; AQE never splits an explicit repartition.
    weights = (
        partial_grams.repartition("group")
        .join(targets.groupBy("group").agg(sorted_targets).hint("merge"), "group")
        .sortWithinPartitions("group")
        .mapInArrow(
            partial(_solve_dual_weights, penalty),
            "group long, observations array<int>, weights array<double>",
        )
        .select("group", map_from_arrays("observations", "weights").alias("weights"))
    )
    coefficient = aggregate(
        "entries",
        lit(0.0),
        lambda acc, entry: acc + entry["value"] * col("weights")[entry["observation"]],
    )
    return hot_keys.join(features, weights, ["feature"]).select(
        "group",
        "feature",
        coefficient.alias("coefficient"),
        size("entries").cast("long").alias("observations"),
    )


def _list_column_to_numpy(
    column: pa.ListArray, field: str | None = None
) -> list[np.ndarray]:
    """Return each row's list, or one field of its structs, as a NumPy view of the batch."""
    values = column.flatten().field(field) if field else column.flatten()
    return np.split(
        values.to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1]
    )


def _to_record_batches(
    rows: Iterator[tuple], *column_names: str
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _GROUPS_PER_BATCH)):
        yield pa.record_batch(dict(zip(column_names, map(list, zip(*chunk)))))


def _sum_gram_matrices(partial_grams: Iterable[Gram]) -> Gram:
    partial_grams = iter(partial_grams)
    observations, gram = next(partial_grams)
    for partial_gram in partial_grams:
        merged_ids = np.union1d(observations, partial_gram[0])
        merged_gram = np.zeros((len(merged_ids), len(merged_ids)))
        for ids, matrix in ((observations, gram), partial_gram):
            indices = np.searchsorted(merged_ids, ids)
            merged_gram[np.ix_(indices, indices)] += matrix
        observations, gram = merged_ids, merged_gram
    return observations, gram


def _compute_partial_grams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a partial Gram matrix per group, one batch at a time. The partition must be sorted by group."""

    def iter_grams() -> Iterator[tuple[int, Gram]]:
        for batch in batches:
            entries = batch["entries"].flatten()
            features = batch["entries"].value_parent_indices().to_numpy()
            groups, starts = np.unique(
                batch["group"].to_numpy()[features], return_index=True
            )
            columns = (
                features,
                entries.field("observation").to_numpy(),
                entries.field("value").to_numpy(),
            )
            for group, feature, observation, value in zip(
                groups, *(np.split(c, starts[1:]) for c in columns)
            ):
                observations, row_indices = np.unique(observation, return_inverse=True)
                design_matrix = np.zeros(
                    (len(observations), feature[-1] - feature[0] + 1)
                )
                design_matrix[row_indices, feature - feature[0]] = value
                yield group, (observations, design_matrix @ design_matrix.T)

    sums = (
        (group, *_sum_gram_matrices(gram for _, gram in grams))
        for group, grams in groupby(iter_grams(), itemgetter(0))
    )
    flattened = (
        (group, observations, gram.ravel()) for group, observations, gram in sums
    )
    return _to_record_batches(flattened, "group", "observations", "gram")


def _solve_dual_weights(
    penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Solve for each group's dual weights. A feature's coefficient is the weighted sum of its unscaled values."""

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            targets = zip(
                *(
                    _list_column_to_numpy(batch["targets"], field)
                    for field in ("observation", "y", "scale")
                )
            )
            yield from zip(
                batch["group"].to_numpy(),
                _list_column_to_numpy(batch["observations"]),
                _list_column_to_numpy(batch["gram"]),
                targets,
            )

    def solve_group(
        group: int, group_rows: list[tuple]
    ) -> tuple[int, np.ndarray, np.ndarray]:
        observations, gram = _sum_gram_matrices(
            (ids, flat.reshape(len(ids), -1)) for _, ids, flat, _ in group_rows
        )
        target_ids, y, scale = group_rows[0][-1]
        indices = np.searchsorted(target_ids, observations)
        y, scale = y[indices], scale[indices]
        return (
            group,
            observations,
            np.linalg.solve(gram / np.outer(scale, scale) + penalty * np.eye(len(y)), y)
            / scale,
        )

    solutions = (
        solve_group(group, list(group_rows))
        for group, group_rows in groupby(iter_rows(), itemgetter(0))
    )
    return _to_record_batches(solutions, "group", "observations", "weights")
