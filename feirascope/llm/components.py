"""Connected components of a link graph: within one task, and across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from feirascope.llm.frames import settle


def find_local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For the nodes 0 to size - 1, the smallest node that each can reach.

    A task that passes on one link per node, to its root, keeps all the connectivity that it has
    found without emitting every pair of a dense group.
    """
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := roots[roots], roots):
            roots = jumped
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def connected_components(links: DataFrame) -> DataFrame:
    """From undirected links (node, other), the smallest node that each node can reach, as (node, root).

    Roots and unlinked nodes have no row. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star, which takes a logarithmic number of rounds even for
    a long chain. Each step is a minimum and a join, so no node's neighbours meet in one task.
    """
    ordered = links.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = settle(ordered.filter("node != other").distinct())
    while not _is_star_forest(edges):
        edges = settle(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every edge past its smaller end, at that end's own smallest neighbour."""
    parents = edges.groupBy("node").agg(F.min("other")).toDF("other", "parent")
    return edges.join(parents, "other", "left").select(
        "node", coalesce("parent", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node, and all its smaller neighbours, to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    moved = edges.join(smallest, "node").selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )
    return moved.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node that points at a smaller one has no other edge."""
    ends = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    return (
        ends.groupBy("node")
        .agg(expr("any(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
