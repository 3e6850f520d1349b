"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.scratch import keep


def _ranked(node: str, turn: int) -> Column:
    """A node with a random rank that changes every turn."""
    return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("rank"), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (a, b: long) with one member of their component.

    Randomised contraction: every node merges into the lowest-ranked node
    among itself and its neighbours, links move to the merged nodes, and the
    links left inside one node vanish. Ranks are drawn anew each turn, so long
    chains shrink by a constant share per turn. Every turn writes its merges
    and remaining links to the shared folder, and all joins are between stored
    tables, whose hot keys adaptive execution can split.

    Returns node, component: one row for each node that has a link to another
    node. Nulls and links of a node with itself are ignored; no links give no
    rows.
    """
    edges = keep(
        links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .where("a is not null and b is not null and a <> b")
        .distinct(),
        "links",
    )
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(merges)
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        merge = keep(
            both.groupBy("node")
            .agg(F.min(_ranked("other", turn)).alias("best"))
            .select("node", F.least("best", _ranked("node", turn))["node"].alias("into")),
            "merges",
        )
        merges.append(merge)
        edges = keep(
            edges.join(merge.toDF("a", "a_into"), "a")
            .join(merge.toDF("b", "b_into"), "b")
            .where("a_into <> b_into")
            .select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b"))
            .distinct(),
            "links",
        )
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = merges[0].toDF("node", "component")
    for merge in merges[1:]:
        labels = labels.join(merge.toDF("component", "into"), "component", "left").select(
            "node", F.coalesce("into", "component").alias("component")
        )
    return labels
