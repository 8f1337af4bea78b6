"""Resolve parent links to their roots, handling cycles and chains of any length."""

from pyspark.sql import DataFrame, Observation

from quotelake.functions.columns import aliased_exprs
from quotelake.operators.joins import salted_lookup
from quotelake.sources.location import materialize
from quotelake.sources.tables import union_all


def trace_roots(nodes: DataFrame, parent: str) -> DataFrame:
    """Return the ``root_id`` and ``depth`` (in edges) of every node whose parent exists.

    ``nodes`` must be unique by ``id``, and ``parent`` names its parent id column. A root is a node
    whose parent is null or missing; roots themselves are not returned. A node in a cycle, or leading
    into one, has a null root and depth.

    Pointer jumping makes the number of iterations logarithmic in the longest chain, and each one
    processes only unresolved nodes. Every unfinished acyclic chain resolves at least one node per
    iteration, so if none is resolved, all remaining nodes must be in a cycle or lead into one.
    """
    edges = nodes.filter(f"{parent} IS NOT NULL").selectExpr(
        "id", f"{parent} AS target"
    )
    edges = salted_lookup(
        edges, nodes.selectExpr("id AS target"), "target", edges, "left_semi"
    )
    unresolved = materialize(
        edges.selectExpr("id", "target", "1L AS depth", "false AS arrived"), "chain"
    )

    resolved: list[DataFrame] = []
    while True:
        updated = _jump_pointers(
            unresolved, pointers=union_all([*resolved, unresolved])
        )
        progress = Observation()
        counts = aliased_exprs(arrived_count="count_if(arrived)", node_count="count(*)")
        updated = materialize(updated.observe(progress, *counts), "chain")
        resolved.append(updated.filter("arrived"))
        unresolved = updated.filter("NOT arrived")
        if progress.get["arrived_count"] in (0, progress.get["node_count"]):
            break

    return union_all([*resolved, unresolved]).selectExpr(
        "id",
        "IF(arrived, target, NULL) AS root_id",
        "CAST(IF(arrived, depth, NULL) AS INT) AS depth",
    )


def _jump_pointers(unresolved: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each unresolved node to its target's target. A target with no outgoing pointer is the root.

    ``unresolved`` should be materialized. Nodes converge on the same targets, so key skew is remeasured on every jump.
    """
    next_hops = pointers.selectExpr(
        "id AS target",
        "target AS next_target",
        "depth AS next_depth",
        "arrived AS next_arrived",
    )
    return salted_lookup(
        unresolved, next_hops, "target", unresolved, "left"
    ).selectExpr(
        "id",
        "coalesce(next_target, target) AS target",
        "depth + coalesce(next_depth, 0) AS depth",
        "coalesce(next_arrived, true) AS arrived",
    )
