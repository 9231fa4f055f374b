"""Exact top-k inner product search over a table of M-tree pages.

Each vector is assigned to the cell of its nearest pivot. Cells are hash-partitioned into shards of bounded size, which
spreads out duplicate vectors, and one tree is built per shard. A query first searches one tree in its most promising
cell. The k-th score from that tree is a lower bound, used to prune cells whose covering radius cannot reach it. Each
task searches one tree for a bounded block of queries, and the top results from all trees are merged.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from panelprep.llm import arrays
from panelprep.llm.metric_tree import PAGE_CAPACITY, MetricTree
from panelprep.llm.pivot_cells import PivotCells, choose_pivots, assign_nearest_pivots
from panelprep.llm.tasks import (
    Columns,
    map_shard_pairs,
    map_shards,
    map_slices,
    save,
    saved_alone,
    compute_shard_count,
)
from panelprep.operators.joins import lookup_join

COMPONENTS_PER_SHARD = 4_000_000
QUERIES_IN_STEP = 64
# Vectors sampled per pivot when fitting the pivots. The total sample is capped at COMPONENTS_PER_SHARD components.
SAMPLED_PER_PIVOT = 32


class VectorIndex(NamedTuple):
    """A materialized table with one row per page of each ``tree``, and the pivot cells that the trees belong to."""

    pages: DataFrame
    cells: PivotCells
    dimensions: int
    number_type: str


def build_index(vectors: DataFrame, capacity: int = PAGE_CAPACITY) -> VectorIndex:
    """Index every valid ``(vec_id, embedding)`` row. Integer vectors give exact integer scores.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Short and empty vectors are
    zero-padded, duplicate rows are indexed separately, and other columns are ignored.
    """
    if capacity < 2:
        raise ValueError("A page needs room for two entries")
    number_type = "long" if _is_integral(vectors) else "double"
    valid_df = _usable(vectors, number_type)
    count, max_length = valid_df.agg(F.count("*"), F.max(size("embedding"))).first()
    dimensions = max_length or 1
    num_shards = compute_shard_count(
        vectors.sparkSession, count * dimensions, COMPONENTS_PER_SHARD
    )
    sample_size = max(
        1, min(num_shards * SAMPLED_PER_PIVOT, COMPONENTS_PER_SHARD // dimensions)
    )
    sampled_df = valid_df.where(xxhash64("vec_id") % (count // sample_size + 1) == 0)
    sample = sampled_df.limit(sample_size).toArrow()["embedding"]
    pivots = choose_pivots(
        _to_matrix(sample, dimensions).astype(float),
        math.ceil(sample_size / SAMPLED_PER_PIVOT),
    )
    sharded_df, cells = _assign_to_cells(valid_df, pivots, max(count / num_shards, 1))

    def build_pages(rows: pa.Table) -> Columns:
        tree = MetricTree.load(
            rows["vec_id"].to_numpy(),
            _to_matrix(rows["embedding"], dimensions),
            capacity,
        )
        return {
            "tree": np.full(len(tree.is_leaf), rows["shard"][0].as_py()),
            "page": np.arange(len(tree.is_leaf)),
            "is_leaf": tree.is_leaf,
            "vectors": arrays.to_list_array(
                tree.vectors.reshape(-1), tree.page_bounds * dimensions
            ),
            "target": arrays.to_list_array(tree.target, tree.page_bounds),
            "radius": arrays.to_list_array(tree.radius, tree.page_bounds),
            "parent_distance": arrays.to_list_array(
                tree.parent_distance, tree.page_bounds
            ),
        }

    schema = (
        f"tree int, page int, is_leaf boolean, vectors array<{number_type}>, target array<long>,"
        " radius array<double>, parent_distance array<double>"
    )
    return VectorIndex(
        save(map_shards(sharded_df, build_pages, schema), "pages"),
        cells,
        dimensions,
        number_type,
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int, exclude_own_id: bool = True
) -> DataFrame:
    """Return up to ``k`` matches per query, ranked by highest inner product, as ``(query_id, rank, vec_id, score)``.

    ``queries`` has the same columns as the indexed table, and its invalid rows are also skipped. Ties go to the
    smaller id. Identical queries are deduplicated; different vectors that share an id are searched separately. The
    result is empty if either table is empty. The search fails if an integer score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if index.number_type == "long" and not _is_integral(queries):
        raise TypeError("An index of integer vectors takes integer queries")
    query_df = (
        _usable(queries, index.number_type)
        .distinct()
        .withColumn("query", monotonically_increasing_id())
    )
    query_df = save(query_df.withColumn("floor", lit(-math.inf)), "queries")
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )

    query_df = _route_queries_to_trees(query_df, index)
    initial_hits_df = _hits(query_df, index, k, exclude_own_id)
    min_scores_df = initial_hits_df.groupBy("query").agg(
        when(F.count("*") == k, F.min("score").cast("double")).alias("floor")
    )
    query_df = (
        query_df.drop("floor")
        .join(min_scores_df.hint("merge"), "query", "left")
        .fillna(-math.inf, "floor")
    )
    hits_df = initial_hits_df.union(
        _hits(
            _route_queries_to_trees(
                query_df.withColumnRenamed("tree", "searched"), index
            ),
            index,
            k,
            exclude_own_id,
        )
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _assign_to_cells(
    vectors: DataFrame, pivots: np.ndarray, shard_size: float
) -> tuple[DataFrame, PivotCells]:
    """Assign each vector to a ``shard`` of its nearest pivot's cell, and return the vectors and the cell metadata."""

    def assign_batch(batch: pa.RecordBatch) -> Columns:
        matrix = _to_matrix(batch["embedding"], pivots.shape[1]).astype(float)
        cell = assign_nearest_pivots(matrix, pivots)
        distances = {
            "radius": np.linalg.norm(matrix - pivots[cell], axis=1),
            "norm": np.linalg.norm(matrix, axis=1),
        }
        return {
            "vec_id": batch["vec_id"],
            "embedding": batch["embedding"],
            "cell": cell,
            **distances,
        }

    schema = (
        f"{vectors.schema.toNullable().toDDL()}, cell int, radius double, norm double"
    )
    # Materialize the assignments: on recomputation, rounding could move a vector near a boundary to another cell.
    assigned_df = save(
        map_slices(vectors, assign_batch, schema, _vector_bytes), "cells"
    )
    cell_stats = np.zeros((3, len(pivots)))
    for cell, *stats in (
        assigned_df.groupBy("cell")
        .agg(F.max("radius"), F.max("norm"), F.count("*"))
        .collect()
    ):
        cell_stats[:, cell] = stats
    cells = PivotCells(
        pivots,
        *cell_stats[:2],
        arrays.lengths_to_bounds(np.ceil(cell_stats[2] / shard_size)),
    )
    start, end = (
        lit(cells.tree_bounds.tolist())[col("cell") + offset] for offset in (0, 1)
    )
    # Include the partition id in the salt to spread exact duplicates across shards.
    salt = xxhash64("vec_id", "embedding", spark_partition_id())
    return (
        assigned_df.select(
            "vec_id", "embedding", (start + pmod(salt, end - start)).alias("shard")
        ),
        cells,
    )


def _route_queries_to_trees(queries: DataFrame, index: VectorIndex) -> DataFrame:
    """Route each query to its initial ``tree`` or, once that is ``searched``, to others that may reach ``floor``."""
    cells, dimensions = index.cells, index.dimensions

    def route_batch(batch: pa.RecordBatch) -> Columns:
        matrix = _to_matrix(batch["embedding"], dimensions).astype(float)
        if "searched" in batch.column_names:
            rows, candidate_trees = cells.reaching(matrix, batch["floor"].to_numpy())
            is_unsearched = candidate_trees != batch["searched"].to_numpy()[rows]
            rows = rows[is_unsearched]
            trees = candidate_trees[is_unsearched]
        else:
            rows = np.arange(len(batch))
            trees = cells.first_trees(matrix, batch["query"].to_numpy())
        trees_per_query = arrays.to_list_array(
            trees, np.searchsorted(rows, np.arange(len(batch) + 1))
        )
        return {**dict(zip(batch.column_names, batch.columns)), "tree": trees_per_query}

    def estimate_row_sizes(batch: pa.RecordBatch) -> pa.Array:
        return pc.add(_vector_bytes(batch), int(cells.tree_bounds[-1]))

    routed_df = map_slices(
        queries,
        route_batch,
        f"{queries.schema.toNullable().toDDL()}, tree array<int>",
        estimate_row_sizes,
    )
    return save(routed_df, "routes").withColumn("tree", explode("tree"))


@saved_alone
def _hits(
    visits: DataFrame, index: VectorIndex, k: int, exclude_own_id: bool
) -> DataFrame:
    """Return the top ``k`` per (query, tree) pair. Each tree is sent to one task per query block, if it has any."""
    num_trees = int(index.cells.tree_bounds[-1])
    dimensions = index.dimensions

    def search_tree(pages: pa.Table, query_block: pa.Table) -> Columns:
        if not len(pages) or not len(query_block):
            return {}
        tree = _load_tree(pages, dimensions)
        query_ids = query_block["vec_id"].to_numpy()
        min_scores = query_block["floor"].to_numpy()
        matrix = _to_matrix(query_block["embedding"], dimensions)
        results = []
        for start in range(0, len(query_ids), QUERIES_IN_STEP):
            chunk = slice(start, start + QUERIES_IN_STEP)
            hits = tree.search(
                matrix[chunk],
                k,
                query_ids[chunk] if exclude_own_id else None,
                min_scores[chunk],
            )
            results.append((hits.query + start, hits.vec_id, hits.score))
        row, vec_id, score = map(np.concatenate, zip(*results))
        return {
            "query": query_block["query"].take(row),
            "query_id": query_ids[row],
            "vec_id": vec_id,
            "score": score,
        }

    num_blocks = ceil(F.count("*") * dimensions / COMPONENTS_PER_SHARD).alias("blocks")
    block_counts_df = save(visits.groupBy("tree").agg(num_blocks), "loads")
    first_shard = col("tree")
    tree_shards = sequence(
        first_shard, col("blocks") * num_trees - 1, lit(max(num_trees, 1))
    )
    query_shard = first_shard + pmod(xxhash64("query"), "blocks") * num_trees
    return map_shard_pairs(
        lookup_join(index.pages, block_counts_df, ["tree"])
        .withColumn("shard", explode(tree_shards))
        .drop("blocks"),
        lookup_join(visits, block_counts_df, ["tree"])
        .withColumn("shard", query_shard)
        .drop("blocks"),
        search_tree,
        f"query long, query_id long, vec_id long, score {index.number_type}",
    )


def _vector_bytes(batch: pa.RecordBatch) -> pa.Array:
    return pc.multiply(pc.list_value_length(batch["embedding"]), 8)


def _is_integral(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)


def _usable(vectors: DataFrame, number_type: str) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{number_type}>")
    )
    all_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    return typed_df.where(col("vec_id").isNotNull() & all_finite)


def _to_matrix(embeddings: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to matrix rows, truncated or zero-padded to ``dimensions``."""
    embeddings = pc.list_slice(embeddings, 0, dimensions)
    values = pc.list_flatten(embeddings).to_numpy()
    matrix = np.zeros((len(embeddings), dimensions), values.dtype)
    matrix[
        np.arange(dimensions) < pc.list_value_length(embeddings).to_numpy()[:, None]
    ] = values
    return matrix


def _load_tree(pages: pa.Table, dimensions: int) -> MetricTree:
    pages = pages.sort_by("page")
    column_names = ("vectors", "target", "radius", "parent_distance")
    vectors, *fields = (
        pc.list_flatten(pages[name]).to_numpy() for name in column_names
    )
    bounds = arrays.lengths_to_bounds(pc.list_value_length(pages["target"]).to_numpy())
    return MetricTree(
        bounds, pages["is_leaf"].to_numpy(), vectors.reshape(-1, dimensions), *fields
    )
