"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tillmark.operators.joins import lookup_join, materialize_lookup


class Components:
    """Maps each node to its root, the smallest node in its component. Only non-root nodes are stored."""

    def __init__(self, roots: DataFrame | None = None, size: int = 0) -> None:
        self._roots, self._size = roots, size

    def with_root(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Add or replace `output_col` with the component root of `node_col`."""
        if not self._size:
            return df.withColumn(output_col, col(node_col))
        joined = lookup_join(
            df, self._roots.toDF(node_col, "_root"), node_col, size=self._size
        )
        return joined.withColumn(output_col, coalesce("_root", node_col)).drop("_root")

    def linked(self, edges: DataFrame) -> "Components":
        """Return the components after merging along `edges`, a materialized table of (`low`, `high`) pairs.

        Each round hooks every root to its smallest neighbour, then flattens the trees by pointer jumping.
        The number of unconverged components at least halves every two rounds.
        """
        merged = self
        while True:
            cross_edges = merged.with_root(
                merged.with_root(edges, "low", "low"), "high", "high"
            ).where("low != high")
            directed = cross_edges.selectExpr(
                "greatest(low, high) AS node", "least(low, high) AS root"
            )
            parents = Components(
                *materialize_lookup(
                    directed.groupBy("node").agg(F.min("root").alias("root"))
                )
            )
            if not parents._size:
                return merged
            roots = (
                parents._roots.union(merged._roots) if merged._size else parents._roots
            )
            merged = Components(roots, parents._size + merged._size)._flattened()

    def _flattened(self) -> "Components":
        forest = self
        while True:
            updates = Observation()
            jumped = forest.with_root(forest._roots, "root", "next").observe(
                updates, expr("count_if(next != root) n")
            )
            forest = Components(
                *materialize_lookup(jumped.selectExpr("node", "next AS root"))
            )
            if not updates.get["n"]:
                return forest
