"""Clusters of accounts linked by transfers (connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.components import component_labels
from ledgerflow.sources.tables import materialize


def transfer_edges(legs: DataFrame) -> DataFrame:
    """Edges (src, dst) that connect the accounts of every matched transfer.

    Each debit of a transfer id meets each of its credits, so all their accounts
    are connected; one edge from each to the smallest of them says the same.
    """
    legs = legs.where("transfer_id IS NOT NULL AND account_id IS NOT NULL")
    hubs = legs.groupBy("transfer_id").agg(
        F.min("account_id").alias("dst"), F.count_distinct("leg").alias("_sides")
    )
    matched = hubs.where("_sides = 2").select("transfer_id", "dst")
    return legs.join(matched, "transfer_id").select(F.col("account_id").alias("src"), "dst")


def account_clusters(edges: DataFrame) -> DataFrame:
    """(account_id, component_id, component_size): component_id is the
    smallest account id (text order) of the account's component."""
    labels = materialize(edges.sparkSession, component_labels(edges), "clusters")
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("account_id"), F.col("label").alias("component_id"), "component_size"
    )
