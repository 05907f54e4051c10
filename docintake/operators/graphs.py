"""Graph traversal to arbitrary depth.

All three operators use pointer doubling: each iteration replaces a node's pointer with that of its
target, so a path of length n takes about log2(n) iterations. Each iteration processes only unresolved
nodes and is materialized to the shared directory. Many rows soon point at the same ancestor, which
skews the join key, so all lookups use :func:`join_lookup`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.operators.frames import union_all
from docintake.operators.skew import fits_broadcast, join_lookup
from docintake.session import materialize, materialize_with_metrics

# Lookups against the same broadcast table share a stage, so extra hops add little cost.
_BROADCAST_HOPS = 3


def _lookup_node(
    df: DataFrame,
    nodes: DataFrame,
    pointer_col: str,
    scope: Sequence[str],
    *fields: str,
) -> DataFrame:
    """Add an ``ahead`` struct with the ``fields`` of the node referenced by ``pointer_col``, or null if unmatched."""
    targets = nodes.select(
        *scope, F.col("id").alias(pointer_col), F.struct(*fields).alias("ahead")
    )
    return join_lookup(df, targets, [*scope, pointer_col], "left", spread_by=df.columns)


def _jump_pointers(
    df: DataFrame, lookup_df: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Extend each row's path by the path of its ``top`` node in ``lookup_df``. Resolved paths are unchanged."""
    ancestor = F.col("ahead")
    return _lookup_node(df, lookup_df, "top", scope, "top", "depth", "status").select(
        *scope,
        "id",
        F.coalesce(ancestor.top, "top").alias("top"),
        (F.col("depth") + F.coalesce(ancestor.depth, F.lit(0))).alias("depth"),
        F.when(ancestor.isNull(), "orphaned")
        .otherwise(ancestor.status)
        .alias("status"),
    )


def resolve_roots(nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Resolve the root of each ``id`` by following ``parent``, matching ids only within the ``scope`` columns.

    ``status`` is ``rooted`` if the path ends at a node without a parent, ``orphaned`` if it ends at a
    parent missing from ``nodes``, and ``cyclic`` if it never ends. For non-cyclic paths, ``top`` is the
    last id and ``depth`` is the number of hops to it.
    """
    is_root = F.col("parent").isNull()
    is_unresolved = F.col("status").isNull()
    initial = nodes.select(
        *scope,
        "id",
        F.coalesce("parent", "id").alias("top"),
        F.when(is_root, 0).otherwise(1).cast("long").alias("depth"),
        F.when(is_root, "rooted").alias("status"),
    )
    current, metrics = materialize_with_metrics(initial, open=F.count_if(is_unresolved))
    resolved: list[DataFrame] = []
    previous_metrics = None
    # Every finite path resolves at least one node per iteration, so once progress stops the rest are cyclic.
    while metrics["open"] and metrics != previous_metrics:
        lookup_df = union_all([*resolved, current])
        active = current.filter(is_unresolved)
        for _ in range(_BROADCAST_HOPS if fits_broadcast(lookup_df) else 1):
            active = _jump_pointers(active, lookup_df, scope)
        resolved.append(current.filter(~is_unresolved))
        previous_metrics = metrics
        current, metrics = materialize_with_metrics(
            active, open=F.count_if(is_unresolved)
        )
    return union_all([*resolved, current.fillna({"status": "cyclic"})])


def find_connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Find the connected components of undirected ``edges`` with endpoints ``id`` and ``other``.

    Returns each ``id`` with the smallest id in its component as ``component``; that smallest id has no
    row of its own. Each node is attached to its smallest neighbour, the resulting trees are contracted
    to their roots, and the process repeats on the remaining edges between different trees.
    """

    def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
        joined = _lookup_node(df, roots, column, scope, "component")
        return joined.withColumn(column, F.coalesce("ahead.component", column)).select(
            df.columns
        )

    members = None
    while True:
        oriented_edges = edges.filter(F.col("id") != F.col("other")).select(
            *scope,
            F.greatest("id", "other").alias("id"),
            F.least("id", "other").alias("other"),
        )
        edges, metrics = materialize_with_metrics(
            oriented_edges.distinct(), links=F.count("*")
        )
        if not metrics["links"]:
            return (
                edges.withColumnRenamed("other", "component")
                if members is None
                else members
            )
        parents = edges.groupBy(*scope, "id").agg(F.min("other").alias("parent"))
        roots = resolve_roots(parents, scope).select(
            *scope, "id", F.col("top").alias("component")
        )
        members = materialize(
            roots
            if members is None
            else relabel(members, "component", roots).unionByName(roots)
        )
        edges = relabel(relabel(edges, "id", members), "other", members)


def compute_subtree_totals(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Sum the ``weights`` columns over each node and all its descendants in the ``parent`` hierarchy.

    After k iterations a node holds the sums of its descendants fewer than 2**k hops away, and propagates
    them to its ancestor 2**k hops up. Ancestor-descendant pairs are never enumerated. Nodes on a cycle
    are mutually reachable, so each gets the total of the cycle and of all nodes that lead into it.
    """
    nodes = materialize(nodes.select("id", "parent", *weights))
    ancestor = F.col("ahead")
    # Sums on a cycle accumulate repeatedly and may overflow. They are replaced at the end.
    sums = [F.try_sum(name).alias(name) for name in weights]
    # ``lowest`` is the smallest id seen along the path; on a cycle it converges to the cycle's identifier.
    active = nodes.filter(F.isnotnull("parent")).select(
        "id",
        F.col("parent").alias("jump"),
        F.col("id").alias("lowest"),
        F.struct(*weights).alias("own"),
        *weights,
    )
    contributions = [nodes.select("id", *weights, F.lit(True).alias("is_node"))]
    metrics = previous_metrics = None
    # At convergence, the remaining rows lead into cycles, and those still marked ``reached`` lie on a cycle.
    while metrics is None or (
        metrics["rows"] and (metrics != previous_metrics or metrics["lowered"])
    ):
        contributions.append(active.select(F.col("jump").alias("id"), *weights))
        incoming_sums = (
            contributions[-1].groupBy("id").agg(F.struct(*sums).alias("handed"))
        )
        next_active = (
            _lookup_node(active, active, "jump", (), "jump", "lowest")
            .filter(ancestor.isNotNull())
            .join(incoming_sums, "id", "left")
            .select(
                "id",
                ancestor.jump.alias("jump"),
                F.least("lowest", ancestor.lowest).alias("lowest"),
                "own",
                *(
                    F.try_add(name, F.coalesce(f"handed.{name}", F.lit(0))).alias(name)
                    for name in weights
                ),
                ancestor.lowest.alias("loop"),
                F.isnotnull("handed").alias("reached"),
                (ancestor.lowest < F.col("lowest")).alias("lowered"),
            )
        )
        previous_metrics = metrics
        active, metrics = materialize_with_metrics(
            next_active,
            rows=F.count("*"),
            reached=F.count_if("reached"),
            lowered=F.count_if("lowered"),
        )

    cycle_totals = (
        active.select("loop", "own.*")
        .groupBy("loop")
        .agg(F.struct(*sums).alias("whole_loop"))
    )
    cycle_nodes = active.filter("reached").select("id", "loop")
    contributions.append(
        join_lookup(cycle_nodes, cycle_totals, ["loop"], "inner", spread_by=["id"])
    )
    totals = F.coalesce(F.max("whole_loop"), F.struct(*sums)).alias("totals")
    aggregated = (
        union_all(contributions)
        .groupBy("id")
        .agg(totals, F.max("is_node").alias("is_node"))
    )
    return aggregated.filter("is_node").select("id", "totals.*")
