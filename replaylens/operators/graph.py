"""Connected components of a link table, and player communities built on them.

Every round hooks each component to the smallest component it touches and
then follows those hooks to their end by doubling, so the rounds grow with the
logarithm of the longest chain of links. Links inside one component leave the
table after each round. All steps are joins and partial aggregates over tables
in the shared checkpoint folder; nothing but two counters reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from replaylens.session import materialize


def _counted(df: DataFrame, what: F.Column, label: str) -> tuple[DataFrame, int]:
    """Write ``df`` once; also return how many of its rows satisfy ``what``."""
    seen = Observation()
    stored = materialize(df.observe(seen, F.count_if(what).alias("n")), label)
    return stored, seen.get["n"]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest id reachable from each node that has a link.

    ``links`` has two id columns of one type, whatever their names; nulls and
    links of a node to itself add nothing. An empty table gives no rows.
    """
    a, b = (links[c] for c in links.columns[:2])
    links, left = _counted(
        links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where(a != b).distinct(), F.lit(True), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while left:
        both = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                             F.struct(F.col("b").alias("node"), F.col("a").alias("other")))))
        hooks = materialize(both.groupBy("node").agg(F.min("other").alias("to")).where(F.col("to") < F.col("node")), "hooks")
        moved = 1
        while moved:
            onward = hooks.select(F.col("node").alias("to"), F.col("to").alias("further"))
            hooks, moved = _counted(
                hooks.join(onward, "to", "left").select("node", F.coalesce("further", "to").alias("to"),
                                                        F.col("further").isNotNull().alias("moved")),
                F.col("moved"), "hooks")
            hooks = hooks.select("node", "to")
        root = hooks.select(F.col("node").alias("component"), "to")
        labels = materialize(
            labels.join(root, "component", "left").select("node", F.coalesce("to", "component").alias("component")), "labels")
        ends = links
        for end in ("a", "b"):
            ends = ends.join(hooks.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to")), end, "left").withColumn(
                end, F.coalesce(f"{end}_to", end)).drop(f"{end}_to")
        links, left = _counted(
            ends.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
            F.lit(True), "links")
    return labels


def teammate_components(ticks: DataFrame) -> DataFrame:
    """(steamid, component = smallest id in its component, size).

    A replay's clan links all its players, stated as one link from each player
    to the smallest id of that clan, never as pairs of players.
    """
    clan = F.col("team_clan_name")
    known = ticks.where(F.col("steamid").isNotNull())
    member = materialize(known.where(clan.isNotNull() & (clan != ""))
                         .select("steamid", "demo_key", "team_clan_name").distinct(), "members")
    first = member.groupBy("demo_key", "team_clan_name").agg(F.min("steamid").alias("first"))
    linked = connected_components(member.join(first, ["demo_key", "team_clan_name"]).select("steamid", "first"))
    found = materialize(
        known.select("steamid").distinct().join(linked.withColumnRenamed("node", "steamid"), "steamid", "left")
        .select("steamid", F.coalesce("component", "steamid").alias("component")), "components")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").select("steamid", "component", F.col("size").cast("bigint").alias("size"))
