"""Approximate reports: distinct players, entry-delay quantiles, top shooters.

All three are single aggregations with mergeable partial states (HyperLogLog++
sketches, quantile summaries, counts), so each map task folds its rows
before the shuffle and no group ever gathers raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; estimates stay
# well inside 5% of the exact count.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_players(ticks: DataFrame, info: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct player ids per tournament (HyperLogLog++).

    Every tournament with an accepted replay gets a row, 0 when no tick row
    names a player.
    """
    seen = ticks.where(F.col("steamid").isNotNull()).select("demo_key", "steamid")
    estimates = seen.join(info.select("demo_key", "tournament_id"), "demo_key").groupBy("tournament_id").agg(
        F.approx_count_distinct("steamid", rsd).cast("bigint").alias("players")
    )
    return info.select("tournament_id").distinct().join(estimates, "tournament_id", "left").select(
        "tournament_id", F.coalesce(F.col("players"), F.lit(0).cast("bigint")).alias("players")
    )


def approx_entry_delay_quantiles(entries: DataFrame, info: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of the opening-kill delay per map.

    The values returned are observed delays; ``n`` is exact.
    """
    delays = entries.where(F.col("ticks_after_freeze").isNotNull()).join(
        info.select("demo_key", "map_name"), "demo_key"
    )
    q = F.percentile_approx("ticks_after_freeze", [0.1, 0.5, 0.9], accuracy)
    return delays.groupBy("map_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "map_name", "n",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(("p10", "p50", "p90"))],
    )


def approx_top_shooters(events: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` player ids with the most weapon_fire rows.

    Counts per player are exact (a partial count per map task, one row per
    player after the shuffle), which is within any error bound; the top-k
    is a per-partition take-ordered merge, not a global sort.
    """
    fires = events.where((F.col("event_name") == "weapon_fire") & F.col("user_steamid").isNotNull())
    counts = fires.groupBy(F.col("user_steamid").alias("steamid")).agg(F.count(F.lit(1)).alias("shots"))
    return counts.orderBy(F.col("shots").desc(), F.col("steamid")).limit(top)
