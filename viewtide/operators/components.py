"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with the longest path, and no iteration increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.operators.groups import join_null_safe
from viewtide.workspace import iterate


def find_connected_components(
    pairs: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots have no row."""
    edges = pairs.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    return iterate(
        _drop_self_loops_and_duplicates(edges),
        lambda current: _small_star(_large_star(current)),
        _has_converged,
    )


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("root")).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        join_null_safe(edges, min_neighbours, ["root"])
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    endpoints = F.explode(F.array("node", "root")).alias("end")
    new_edges = join_null_safe(edges, _get_min_neighbours(edges), ["node"]).select(
        endpoints, "least"
    )
    return _drop_self_loops_and_duplicates(new_edges.toDF("node", "root"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has an outgoing edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("side") == 0).alias("points")
    )
    return degrees.filter(F.col("points") & (F.col("edges") > 1)).isEmpty()
