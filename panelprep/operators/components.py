"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows with the
logarithm of a component's size rather than with its diameter, and no step collects a node's adjacency list.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from panelprep.operators.joins import lookup_join
from panelprep.workspace import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list, where ``root`` is the smallest node in the component.

    Nodes that are their own root are omitted. Runs until convergence, with no iteration limit.
    """
    non_loop_edges = edges.toDF("_one", "_other").where(col("_one") != col("_other"))
    directed_edges = non_loop_edges.select(
        greatest("_one", "_other").alias("node"), least("_one", "_other").alias("root")
    )
    links = materialize(directed_edges.distinct(), "links")
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_links = (
            next(steps)(links)
            .groupBy("node", "root")
            .agg(F.max("_moved").alias("_moved"))
        )
        updated_links = materialize(updated_links, "links")
        unchanged_steps = (
            unchanged_steps + 1 if updated_links.where("_moved").isEmpty() else 0
        )
        links = updated_links.drop("_moved")
    return links


def _with_min_neighbour(links: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = (
        links.groupBy("node").agg(F.min("root")).toDF(join_key, "_smallest")
    )
    return lookup_join(links, min_neighbours, [join_key], "left")


def _large_star(links: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it is smaller."""
    return _with_min_neighbour(links, "root").select(
        "node",
        coalesce("_smallest", "root").alias("root"),
        col("_smallest").isNotNull().alias("_moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    is_moved = col("root") != col("_smallest")
    return _with_min_neighbour(links, "node").select(
        when(is_moved, col("root")).otherwise(col("node")).alias("node"),
        col("_smallest").alias("root"),
        is_moved.alias("_moved"),
    )
