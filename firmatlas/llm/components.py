"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from firmatlas.llm.runtime import Steps


def connected_components(edges_df: DataFrame, steps: Steps) -> DataFrame:
    """Rewrite edges (``low`` < ``high``) until each ``high`` has one edge, to the minimum id in its component.

    In each iteration, a node keeps only its smallest neighbour and connects the others to it (hooking). Each edge
    is then redirected to its target's smallest neighbour (pointer jumping), which halves long chains. High-degree
    nodes only go through a partial aggregation and joins that Spark can split to handle skew.
    """
    while True:
        min_neighbours_df = steps.store(
            edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
        )
        hooked_df = edges_df.join(min_neighbours_df, "high").selectExpr(
            "if(low = smallest, high, low) AS node",
            "smallest AS target",
            "low != smallest AS moved",
        )
        shortcut_df = hooked_df.join(
            min_neighbours_df.toDF("target", "further"), "target", "left"
        ).selectExpr(
            "coalesce(further, target) AS low",
            "node AS high",
            "moved OR further IS NOT NULL AS moved",
        )
        edges_df = steps.store(
            shortcut_df.groupBy("low", "high").agg(bool_or("moved").alias("moved"))
        )
        if edges_df.where("moved").isEmpty():
            return edges_df.drop("moved")
