"""Near-duplicate detection for embeddings: link same-label vectors whose cosine similarity meets a threshold.

See `collisions.py` for the LSH search. This module distributes it across the cluster:

- Identical vectors are deduplicated into one node with a copy count.
- A cell that is still skewed, e.g. by a large cluster of near-duplicates, is salted into partitions.
  Each pair of partitions forms a tile small enough for one task.
- A label's core is the set of vectors within half the threshold angle of its largest cell's centroid.
  By the triangle inequality they are all linked to each other, so no tile compares two core partitions.
- Each tile emits node degrees and a spanning forest instead of all matching pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from feirascope.llm.arrays import from_list_array, to_list_array
from feirascope.llm.collisions import LshSearchConfig, l2_normalize
from feirascope.llm.components import connected_components, find_local_roots
from feirascope.llm.frames import settle, get_shuffle_partitions

# Every round shuffles all vectors, so limiting the rounds per batch bounds disk usage.
_ROUNDS_AT_ONCE = 2
_GROUP = ["label", "dimensions"]
_CELL = [*_GROUP, "round", "cell"]


def find_near_duplicate_vectors(
    vectors: DataFrame, search: LshSearchConfig
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`, `label`) row.

    `n_links` is the number of other rows directly linked to the row. `component_id` is the smallest
    id in its connected component, and the row with that id is `kept`. The similarity threshold is
    inclusive. Vectors of different dimensions are never linked, nor are vectors that are null, empty
    or zero, contain a null or non-finite value, or have a null label. Duplicate rows are linked to
    each other. Rows with a null id count towards links but are never kept. Other columns are ignored,
    and empty input yields an empty result.
    """
    is_valid = expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    ).eqNullSafe(True)
    # Use a 128-bit digest as the join key from nodes back to rows, to avoid shuffling the vectors again.
    digest = struct(*(xxhash64(lit(salt), "label", "embedding") for salt in (0, 1)))
    hashed = vectors.select("vec_id", "label", "embedding", digest.alias("digest"))
    nodes = settle(
        hashed.filter(is_valid)
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumns(
            {"node": monotonically_increasing_id(), "dimensions": F.size("embedding")}
        )
    )
    edges = _find_similarity_edges(nodes, search)
    members = nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_ids = settle(
        members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    node_results = (
        members.join(degrees, "node", "left")
        .join(component_ids, "root")
        .selectExpr(
            "digest", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
        )
    )
    valid_rows = (
        hashed.filter(is_valid)
        .join(node_results, "digest")
        .select("vec_id", "n_links", "component_id")
    )
    invalid_rows = hashed.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_rows.unionByName(invalid_rows).withColumn(
        "kept", expr("coalesce(vec_id = component_id, false)")
    )


def _find_similarity_edges(nodes: DataFrame, search: LshSearchConfig) -> DataFrame:
    """Return spanning edges (node, other, links), where `links` is the node's degree within one tile or core."""
    group_sizes = settle(nodes.groupBy(*_GROUP).agg(count("*").alias("group_size")))
    num_rounds = search.rounds(
        search.cuts(group_sizes.agg(F.max("group_size")).first()[0] or 0)
    )
    indexed_nodes = settle(
        _with_cells(
            nodes.drop("first_id", "digest").join(group_sizes, _GROUP), search
        ).drop("group_size")
    )
    indexed_nodes = _with_core_flag(indexed_nodes, search)

    core_nodes = indexed_nodes.filter("core")
    core_stats = core_nodes.groupBy(*_GROUP).agg(
        F.min("node").alias("other"), F.sum("copies").alias("rows")
    )
    core_edges = core_nodes.join(core_stats, _GROUP).selectExpr(
        "node", "other", "rows - copies AS links"
    )
    tile_edges = (
        _run_search_rounds(indexed_nodes, first, search)
        for first in range(0, num_rounds, _ROUNDS_AT_ONCE)
    )
    return reduce(DataFrame.unionByName, map(settle, tile_edges), core_edges)


def _with_core_flag(nodes: DataFrame, search: LshSearchConfig) -> DataFrame:
    def dot(left: str, right: str) -> Column:
        return expr(
            f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (sum, z) -> sum + z)"
        )

    node_cells = nodes.withColumn("cell", col("cells")[0])
    skewed_cells = (
        node_cells.groupBy(*_GROUP, "cell")
        .count()
        .filter(col("count") > _max_partition_size(search))
    )
    largest_cells = settle(
        skewed_cells.groupBy(*_GROUP).agg(
            F.max(struct("count", "cell"))["cell"].alias("cell")
        )
    )
    if largest_cells.isEmpty():
        return nodes.withColumn("core", lit(False))
    norm = sqrt(dot("embedding", "embedding"))
    centroids = (
        node_cells.join(largest_cells, [*_GROUP, "cell"])
        .withColumn("length", norm)
        .select(*_GROUP, "length", posexplode("embedding").alias("axis", "value"))
        .groupBy(*_GROUP, "axis")
        .agg(F.sum(try_divide("value", "length")).alias("value"))
        .groupBy(*_GROUP)
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"))
    )
    cosine = try_divide(
        dot("embedding", "centre"), norm * sqrt(dot("centre", "centre"))
    )
    is_core = cosine.between(
        math.cos(math.acos(search.threshold) / 2) + 1e-9, 1 + 1e-9
    ).eqNullSafe(True)
    return settle(
        nodes.join(settle(centroids), _GROUP, "left")
        .withColumn("core", is_core)
        .drop("centre")
    )


def _max_partition_size(search: LshSearchConfig) -> int:
    """Return the size above which a cell is split, allowing for normal variation around the target size."""
    return 2 * search.cell_size


def _run_search_rounds(
    nodes: DataFrame, first: int, search: LshSearchConfig
) -> DataFrame:
    cells = posexplode(F.slice("cells", first + 1, _ROUNDS_AT_ONCE)).alias(
        "round", "cell"
    )
    node_cells = nodes.select("*", cells).withColumn("round", col("round") + first)
    # A skewed cell's partitions are numbered from 0: non-core partitions first, then core partitions.
    cell_sizes = node_cells.groupBy(*_CELL).agg(
        expr("count_if(NOT core) AS outside"), count_if("core").alias("inside")
    )
    skewed_cells = cell_sizes.filter(
        col("outside") + col("inside") > _max_partition_size(search)
    ).select(
        *_CELL,
        (floor(col("outside") / _max_partition_size(search)) + 1).alias("outer_parts"),
        ceil(col("inside") / _max_partition_size(search)).alias("core_parts"),
    )
    outer_parts = col("outer_parts")
    core_parts = col("core_parts")
    salt = xxhash64("node")
    in_core_part = col("core") & (core_parts > 0)
    part_id = when(in_core_part, outer_parts + pmod(salt, core_parts)).otherwise(
        pmod(salt, outer_parts)
    )
    paired_part_ids = sequence(
        lit(0), when(in_core_part, outer_parts).otherwise(outer_parts + core_parts) - 1
    )
    tile_key = (*_CELL, "low_part", "high_part")
    return (
        node_cells.join(settle(skewed_cells), _CELL, "left")
        .fillna({"outer_parts": 1, "core_parts": 0})
        .select(
            *node_cells.columns,
            part_id.alias("part"),
            explode(paired_part_ids).alias("partner"),
        )
        .withColumns(
            {
                "low_part": least("part", "partner"),
                "high_part": greatest("part", "partner"),
            }
        )
        .repartition(get_shuffle_partitions(nodes.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(
            lambda tile: _search_tile(tile, search), "node long, other long, links long"
        )
    )


def _with_cells(nodes: DataFrame, search: LshSearchConfig) -> DataFrame:
    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = [
                search.cuts(size) for size in batch["group_size"].to_numpy().tolist()
            ]
            shapes = np.stack([batch["dimensions"].to_numpy(), cuts], axis=1)
            for shape in np.unique(shapes, axis=0):
                sub_batch = batch.filter((shapes == shape).all(axis=1))
                cells = search.cells(
                    l2_normalize(_to_matrix(sub_batch["embedding"])), cuts=shape[1]
                )
                yield sub_batch.append_column(
                    "cells",
                    to_list_array(
                        cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1]
                    ),
                )

    return nodes.mapInArrow(
        assign_cells,
        StructType(nodes.schema.fields.copy()).add("cells", ArrayType(LongType())),
    )


def _search_tile(tile: pa.Table, search: LshSearchConfig) -> pa.Table:
    """Find near-duplicates between two partitions of a cell, or within a single partition."""
    nodes, copies, part_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    query_idx, candidate_idx = (
        np.flatnonzero(part_ids == tile[name][0].as_py())
        for name in ("low_part", "high_part")
    )
    pair_mask = (query_idx[:, None] < candidate_idx) | (
        tile["low_part"][0] != tile["high_part"][0]
    )
    is_core = tile["core"].to_numpy()
    pair_mask &= ~(is_core[query_idx, None] & is_core[candidate_idx])
    # Skip pairs that shared a cell in an earlier round, so each pair is counted once.
    for cells in _to_matrix(tile["cells"]).T[: tile["round"][0].as_py()]:
        pair_mask &= cells[query_idx, None] != cells[candidate_idx]
    unit_vectors = l2_normalize(_to_matrix(tile["embedding"]))
    rows, columns = np.nonzero(
        search.links(unit_vectors[query_idx], unit_vectors[candidate_idx], pair_mask)
    )
    left = query_idx[rows]
    right = candidate_idx[columns]
    degrees = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    roots = nodes[find_local_roots(len(nodes), left, right)]
    return pa.table(
        {"node": nodes, "other": roots, "links": degrees.astype(np.int64)}
    ).filter(degrees > 0)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_list_array(list_array)[0].reshape(len(list_array), -1)
