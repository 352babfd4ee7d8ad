"""Connected components of a graph, found by joins.

Edges are rewired in turn: every node's larger neighbours are tied to its
smallest neighbour, then every node's smaller neighbours are.  Long chains
fold up in a few rounds, until each component is a star around its smallest
id.  Each round is written to the shared folder; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.sinks.staged import materialise


def _rewire(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node ``u`` to the smallest node among them and ``u``.

    ``larger`` picks the neighbours above ``u`` (links in both directions),
    otherwise those below it (links from larger to smaller).
    """
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("mu"), F.least("mu", "m").alias("m"))
    joined = links.join(smallest, F.col("u") == F.col("mu"))
    if larger:
        tied = joined.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        tied = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            smallest.select(F.col("mu").alias("u"), F.col("m").alias("v"))
        )
    return tied.filter(F.col("u") != F.col("v")).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour and no larger one, or the other way round."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("v", F.lit(0), F.lit(1))
    )
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.filter(F.col("up") + F.col("down") > 1).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: (node, component), component being the smallest node reached.

    ``links`` has two long columns, in any order and direction; repeated links
    and links of a node to itself do no harm.  Nodes without a link to another
    are left out.
    """
    a, b = links.columns[:2]
    edges = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges = materialise(edges, "links")
    while not _all_stars(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = materialise(_rewire(_rewire(both, larger=True), larger=False), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
