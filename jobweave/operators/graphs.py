"""Iterative graph algorithms. Each iteration is materialized to the shared folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from jobweave.operators.joins import lookup
from jobweave.scratch import materialize

_JOINS_PER_PASS = 3
_HOPS_PER_PASS = 4


def resolve_chains(links: DataFrame) -> DataFrame:
    """Set the `value` of each row in `links` to that of the terminal node of its chain.

    Each row has a unique `node`, a `value`, and a `next` pointer that is null for terminal nodes;
    other columns pass through. Chains may merge but must be acyclic. Pointer jumping quadruples
    the distance covered in each iteration, so a chain of a million links takes ten iterations.
    """
    links = materialize(links)
    has_next = col("next").isNotNull()
    while not links.filter(has_next).isEmpty():
        targets = links.select(
            col("node").alias("next"), struct("value", "next").alias("_to")
        )
        updates = {
            "value": when(has_next, col("_to.value")).otherwise(col("value")),
            "next": col("_to.next"),
        }
        active_links = links.filter(has_next)
        for _ in range(_JOINS_PER_PASS):
            active_links = (
                lookup(active_links, targets, "next").withColumns(updates).drop("_to")
            )
        links = materialize(active_links.unionByName(links.filter(~has_next)))
    return links.drop("next")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a (`node`, `component`) row for each node linked to another by an edge (`a`, `b`).

    Each component is labelled with its minimum node. As in Boruvka's algorithm, every iteration
    merges each node with its minimum neighbour. This at least halves the node count, even on long
    chains, and contracts a star in a single iteration.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while not mappings or not edges.isEmpty():
        mapping = resolve_chains(_link_to_min_neighbour(edges)).select(
            "node", col("value").alias("component")
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = _renamed(edges, endpoint, mapping)
        edges = materialize(_normalize_edges(edges))

    components = mappings.pop()
    while mappings:
        components = _renamed(mappings.pop(), "component", components)
    return components


def shortest_path_lengths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum `hops` from any `node` in `sources` to each reachable `node`.

    Edges are directed from `node` to `neighbour`. There is no limit on path length.
    """
    edges = materialize(edges.select("node", "neighbour").distinct())
    distances = sources.select("node", lit(0).alias("hops"))
    self_and_neighbour = expr(
        "inline(array(struct(node, hops), struct(neighbour AS node, hops + 1 AS hops)))"
    )
    depth = 0
    while depth == 0 or not distances.filter(col("hops") == depth).isEmpty():
        for _ in range(_HOPS_PER_PASS):
            candidates = (
                lookup(distances, edges, "node").select(self_and_neighbour).dropna()
            )
            distances = candidates.groupBy("node").agg(F.min("hops").alias("hops"))
        distances = materialize(distances)
        depth += _HOPS_PER_PASS
    return distances


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _link_to_min_neighbour(edges: DataFrame) -> DataFrame:
    """Link each node to its minimum neighbour. A mutually linked pair terminates a chain."""
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, next)")
    min_neighbours = directed_edges.groupBy("node").agg(F.min("next").alias("next"))
    # Advance each pointer by two hops, which comes at no extra cost here.
    return lookup(
        min_neighbours, min_neighbours.toDF("next", "onward"), "next"
    ).selectExpr("node", "least(node, next) AS value", "nullif(onward, node) AS next")


def _renamed(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(
        col("node").alias(column), col("component").alias("_renamed")
    )
    joined = lookup(df, labels, column)
    return joined.withColumn(column, coalesce("_renamed", column)).drop("_renamed")
