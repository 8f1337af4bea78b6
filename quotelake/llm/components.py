"""Distributed connected components for graphs too large for a single task or the driver."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.functions.columns import aliased_exprs
from quotelake.llm.batches import Batches, map_batches, map_groups
from quotelake.operators.joins import salted_lookup
from quotelake.sources.location import Location, materialize

LINKS_PER_TASK = 1_000_000

_STAR_EDGES_SCHEMA = "id long, parent long"


def _contract_to_stars(links: pa.Table) -> pa.Table:
    """Contract each component of ``links`` to a star whose edges point directly to its smallest node."""
    nodes, endpoints = np.unique(
        [links["id"].to_numpy(), links["parent"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes[roots] != nodes
    return pa.table({"id": nodes[is_child], "parent": nodes[roots][is_child]})


def _contract_batches_to_stars(batches: Batches) -> Batches:
    for batch in batches:
        yield from _contract_to_stars(pa.table(batch)).to_batches()


def connected_components(links: DataFrame, scratch: Location) -> DataFrame:
    """Each linked ``id`` with its ``component``, the smallest id that it can reach; those ids are not listed.

    ``links`` is a stored table with the long columns ``a`` and ``b``. In each pass, tasks replace their links by
    stars, and every link then skips to its parent's smallest parent. Links are dealt by their larger end, after
    being made into stars where they lie, so neither a huge component nor a hub falls on one task.
    """
    link_count = links.count()
    links = links.selectExpr("a AS id", "b AS parent")
    while True:
        bucket_expr = (
            f"pmod(xxhash64(id), {link_count // LINKS_PER_TASK + 1}) AS bucket"
        )
        bucketed = map_batches(
            links, _contract_batches_to_stars, _STAR_EDGES_SCHEMA
        ).selectExpr("*", bucket_expr)
        stars = materialize(
            map_groups(bucketed, "bucket", _contract_to_stars, _STAR_EDGES_SCHEMA),
            "stars",
            scratch,
        )
        grandparents = (
            stars.selectExpr("id AS parent", "parent AS above")
            .groupBy("parent")
            .agg(*aliased_exprs(above="min(above)"))
        )
        with_grandparents = salted_lookup(stars, grandparents, "parent", stars, "left")
        link_count, node_count, jump_count = with_grandparents.selectExpr(
            "count(*)", "count(DISTINCT id)", "count(above)"
        ).first()
        if link_count == node_count and not jump_count:
            return stars.withColumnRenamed("parent", "component")
        links = with_grandparents.selectExpr("id", "coalesce(above, parent) AS parent")
