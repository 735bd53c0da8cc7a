"""Connected components of an undirected graph."""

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
)

from leadline.cluster import materialize
from leadline.operators.joins import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``member`` to its ``component``, identified by its smallest node.

    The smallest node itself has no row. Large-star and small-star steps alternate until the edges form a
    star forest, which takes a number of rounds polylogarithmic in the component size (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014).
    """
    edges = materialize(_orient_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("member", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("one", "other").where(col("one") != col("other"))
    return endpoints.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return degrees.where((col("is_high") == 1) & (col("links") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return _orient_edges(
        join_lookup(edges, min_neighbours, ["low"], "left").select(
            "high", coalesce("smallest", "low")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    return _orient_edges(
        join_lookup(edges, min_neighbours, ["high"])
        .select("low", "smallest")
        .union(min_neighbours)
    )
