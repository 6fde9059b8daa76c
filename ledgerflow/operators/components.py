"""Connected components of a graph held as a table of edges.

Alternating large-star and small-star rounds. A large-star round hangs every
larger neighbour of a node on the smallest node it knows; a small-star round
does the same with the smaller neighbours. Chains halve, so the number of
rounds follows the logarithm of the longest chain. Edges are stored after each
round, which keeps the plan flat and lets a lost executor read them again.

A hub with very many neighbours costs one partial minimum per partition; its
edges then meet a single row in a join, which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.tables import materialize


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Links (u, v) with the smallest of each u and its v beside them."""
    least = links.groupBy("u").agg(F.min("v").alias("_v"))
    least = least.select("u", F.least("u", "_v").alias("m"))
    return links.join(least, "u")


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for each node of ``edges`` (src, dst): the label is the
    smallest node of its component. Edges with a null end are ignored."""
    spark = edges.sparkSession
    edges = edges.where("src IS NOT NULL AND dst IS NOT NULL")
    pairs = materialize(
        spark,
        edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct(),
        "edges",
    )
    nodes = pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct()
    links, seen = pairs.where("u != v"), None
    while True:
        both = links.union(links.select("v", "u"))
        large = _hang_on_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hung = _hang_on_smallest(large)
        small = hung.select("u", F.col("m").alias("v")).union(hung.select("v", "m")).where("u != v")
        links = materialize(spark, small.distinct(), "edges")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    found = links.withColumnsRenamed({"u": "node", "v": "label"})
    return nodes.join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
