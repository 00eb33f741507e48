"""Connected components of a document graph, computed without collecting any component on one machine.

Alternating large-star and small-star steps rewrite the edges until every component is a star centred on its
minimum id (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Each step is a min aggregation
and a join, so a high-degree node is pre-aggregated and split like any other hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from larder.llm.tables import broadcast_if_small
from larder.sources.workspace import materialize_as_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id``, the minimum reachable id, for an edge list of two id columns.

    The document with the minimum id in each component is omitted. Duplicate edges, self-loops and edges with a
    null endpoint are ignored.
    """
    id_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*id_columns).alias("high"), least(*id_columns).alias("low")
    )
    edges = materialize_as_table(edges.filter(col("high") != col("low")))
    while not _is_star_forest(edges):
        edges = materialize_as_table(
            _small_star(materialize_as_table(_large_star(edges)))
        )
    return edges.toDF("doc_id", "component_id")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return broadcast_if_small(
        edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf of degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_leaf", "node"))
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("degree")
    )
    return node_stats.filter((col("is_leaf") == 1) & (col("degree") > 1)).isEmpty()
