"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The iteration
count is logarithmic in the longest path, the edge count never grows, and no step collects a node's
adjacency list, so the algorithm handles both long paths and high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize, scratch_folder


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected `node` to its `root`, the minimum node in its component.

    Roots have no output row of their own. Each iteration is materialized to shared scratch storage,
    which truncates the query plan and limits recomputation to a lost executor's own tasks.
    """
    scratch_dir = scratch_folder(input_edges.sparkSession)
    edges = input_edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(edges, scratch_dir)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), scratch_dir)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min(edges.root).alias("least")
    )
    joined = skew_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = skew_join(edges, min_neighbours, ["node"], "inner")
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""

    def build_endpoint(column: str) -> Column:
        return struct(col(column).alias("id"), lit(column == "node").alias("has_root"))

    endpoints = edges.select(
        inline(array(build_endpoint("node"), build_endpoint("root")))
    )
    node_status = endpoints.groupBy("id").agg(
        (F.max("has_root") & (count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
