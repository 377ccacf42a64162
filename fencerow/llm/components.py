"""Cluster near duplicates by finding the connected components of the similarity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, every, expr, greatest, least

from fencerow.sources.store import materialize_temp_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component_id``, the minimum reachable id.

    ``edges`` has two id columns. Each iteration hooks every node onto its smallest neighbour,
    applies pointer jumping, and moves the node's other edges to its parent to merge the trees they
    connect. Path lengths halve until every component is a star. No task ever holds all the edges
    of a node.
    """
    endpoints = greatest(*edges.columns).alias("high"), least(*edges.columns).alias(
        "low"
    )
    edges = edges.select(*endpoints).where("high != low")
    while True:
        parents = materialize_temp_table(
            edges.groupBy("high").agg(F.min("low").alias("high_parent"))
        )
        updated_edges = (
            edges.join(parents, "high")
            .join(parents.toDF("low", "low_parent"), "low", "left")
            .selectExpr(
                "if(low = high_parent, high, high_parent) AS one",
                "coalesce(low_parent, low) AS other",
                "low != high_parent OR low_parent IS NOT NULL AS moved",
            )
            .where("one != other")
            .selectExpr(
                "greatest(one, other) AS high", "least(one, other) AS low", "moved"
            )
        )
        edges = materialize_temp_table(
            updated_edges.groupBy("high", "low").agg(every("moved").alias("is_new"))
        )
        if edges.where("is_new").isEmpty():
            return edges.selectExpr("high AS node", "low AS component_id")


def assign_components(members: DataFrame, link_summaries: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to every row.

    ``members`` maps each row to its ``leader``, the representative searched on behalf of its exact
    duplicates, and to the size of that group (``copies``). ``link_summaries`` has one row per
    ``leader`` and search, with the minimum connected id in that search (``root``) and the number
    of matching rows (``n_links``).
    """
    components = connected_components(link_summaries.select("leader", "root"))
    link_counts = link_summaries.where("n_links > 0").select("leader", "n_links")
    roots_and_counts = components.toDF("leader", "root").unionByName(
        link_counts, allowMissingColumns=True
    )
    leader_stats = roots_and_counts.groupBy("leader").agg(
        F.min("root").alias("root"), F.sum("n_links").alias("found")
    )
    component_columns = {
        "n_links": expr("coalesce(found, 0) + copies - 1"),
        "component_id": coalesce("root", "leader"),
    }
    joined = members.join(materialize_temp_table(leader_stats), "leader", "left")
    return joined.withColumns(component_columns).drop(
        "leader", "copies", "root", "found"
    )
