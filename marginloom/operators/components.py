"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the lowest hash among itself and its neighbours. This removes a
constant fraction of the nodes regardless of topology, so even a long chain converges in a logarithmic number of
iterations, each on a smaller graph than the last.
"""

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from marginloom.operators.skew import HotKeys
from marginloom.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge to another node with its ``component``, identified by a member node.

    ``edges`` has columns ``a`` and ``b`` of the same type. Edge direction and duplicate edges are ignored.
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    for iteration in count():
        leaders = materialize(_choose_leaders(edges, iteration))
        hot_keys = HotKeys.from_counts(leaders, ["node"], col("degree"))
        contractions.append((leaders.select("node", "leader"), hot_keys))
        edges = materialize(_contract_edges(edges, *contractions[-1]))
        if edges.isEmpty():
            break
    components = contractions.pop()[0].withColumnRenamed("leader", "component")
    for leaders, hot_keys in reversed(contractions):
        leader_components = components.withColumnRenamed("node", "leader")
        joined = replace(hot_keys, keys=("leader",)).join(
            leaders, leader_components, ["node"], "left"
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    a, b = (
        struct(xxhash64(lit(iteration), side).alias("lot"), col(side).alias("node"))
        for side in "ab"
    )
    return (
        edges.select(explode(array("a", "b")).alias("node"), least(a, b).alias("best"))
        .groupBy("node")
        .agg(
            min_by("best.node", "best.lot").alias("leader"),
            F.count("*").alias("degree"),
        )
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    for side, other_side in ("ab", "ba"):
        joined = replace(hot_keys, keys=(side,)).join(
            edges, leaders.withColumnRenamed("node", side), [other_side]
        )
        edges = joined.withColumnRenamed("leader", f"{side}_leader")
    return _normalize_edges(
        edges.select(col("a_leader").alias("a"), col("b_leader").alias("b"))
    )
