"""Reports on what players contribute to rounds and where they stand when they die.

Inputs are frames of accepted replays with verbatim repeats already removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylens.functions.columns import count_if, opposing
from replaylens.operators.stats import ANALYSIS_CTES

CONTRIBUTIONS = ("killed", "assisted", "died", "traded")


def player_kast(ticks: DataFrame, kills: DataFrame, trades: DataFrame) -> DataFrame:
    """Share of each player's rounds with a kill, an assist, survival or a traded death.

    ``trades`` marks the enemy kills that were answered (see ``trade_kills``).
    Every source gives (replay, round, player) rows that carry one flag, so a
    single aggregate with partial aggregation finds what happened in a round.
    """
    def rows(df: DataFrame, player: str, flag: str) -> DataFrame:
        return df.select("demo_key", "round_num", F.col(player).alias("steamid"), F.lit(flag).alias("flag"))

    parts = [
        rows(ticks, "steamid", "played"),
        rows(kills.where(opposing("attacker_side", "victim_side")), "attacker_steamid", "killed"),
        rows(kills.where(opposing("assister_side", "victim_side")), "assister_steamid", "assisted"),
        rows(kills, "victim_steamid", "died"),
        rows(trades.where("traded"), "victim_steamid", "traded"),
    ]
    known = reduce(DataFrame.unionByName, parts).where(F.col("round_num").isNotNull() & F.col("steamid").isNotNull())
    rounds = known.groupBy("demo_key", "round_num", "steamid").agg(
        *[F.bool_or(F.col("flag") == name).alias(name) for name in ("played", *CONTRIBUTIONS)]).where("played")
    return rounds.groupBy("steamid").agg(
        F.count(F.lit(1)).alias("rounds"),
        count_if(F.col("killed")).alias("kill_rounds"),
        count_if(F.col("assisted")).alias("assist_rounds"),
        count_if(~F.col("died")).alias("survived_rounds"),
        count_if(F.col("traded")).alias("traded_rounds"),
        count_if(F.col("killed") | F.col("assisted") | ~F.col("died") | F.col("traded")).alias("kast_rounds"),
    ).withColumn("kast", F.col("kast_rounds") / F.col("rounds"))


def death_isolation(kills: DataFrame, ticks: DataFrame) -> DataFrame:
    """Distance from each death to the nearest living team-mate.

    Positions are sampled, so a death looks at the latest sample of its round
    that is not after it. A round's sampled ticks are gathered in one row; a
    round lasts minutes, which bounds them.
    """
    where = ["demo_key", "round_num"]
    deaths = kills.select("demo_key", "seq", "round_num", "tick", "victim_steamid", "victim_side", "victim_X", "victim_Y", "victim_Z").dropna()
    sampled = ticks.groupBy(*where).agg(F.collect_set("tick").alias("sampled"))
    deaths = deaths.join(sampled, where, "left").withColumn("sample_tick", F.expr("array_max(filter(sampled, t -> t <= tick))")).drop("sampled", "tick")
    living = ticks.where(F.col("health") > 0).select(
        *where, F.col("tick").alias("sample_tick"), F.col("side").alias("victim_side"), F.col("steamid").alias("mate"), "X", "Y", "Z").dropna()
    distance = F.sqrt(sum((F.col(a) - F.col(f"victim_{a}")) ** 2 for a in "XYZ"))
    # Without a mate both fields are null, and aggregates skip the pair.
    near = F.when(F.col("mate") != F.col("victim_steamid"), F.struct(distance.alias("distance"), F.col("mate").alias("steamid")))
    return deaths.join(living, [*where, "sample_tick", "victim_side"], "left").withColumn("near", near).groupBy(
        "demo_key", "seq", "round_num", "victim_steamid", "sample_tick").agg(
        F.size(F.collect_set("near.steamid")).cast("bigint").alias("mates_alive"), F.min("near").alias("near")).select(
        "demo_key", "seq", "round_num", "victim_steamid", "sample_tick", "mates_alive",
        F.col("near.steamid").alias("nearest_steamid"), F.col("near.distance").alias("distance"))


PLAYER_KAST_SQL = f"""WITH {ANALYSIS_CTES},
played AS (SELECT DISTINCT demo_key, round_num, steamid FROM acc_ticks WHERE round_num IS NOT NULL AND steamid IS NOT NULL),
marked AS (SELECT p.*,
  EXISTS (SELECT 1 FROM enemy_kills k WHERE k.demo_key = p.demo_key AND k.round_num = p.round_num AND k.attacker_steamid = p.steamid) AS k,
  EXISTS (SELECT 1 FROM acc_kills k WHERE k.demo_key = p.demo_key AND k.round_num = p.round_num AND k.assister_steamid = p.steamid
            AND k.assister_side <> k.victim_side) AS a,
  NOT EXISTS (SELECT 1 FROM acc_kills k WHERE k.demo_key = p.demo_key AND k.round_num = p.round_num AND k.victim_steamid = p.steamid) AS s,
  EXISTS (SELECT 1 FROM enemy_kills k JOIN acc_kills t ON t.demo_key = k.demo_key AND t.round_num = k.round_num
            AND t.victim_steamid = k.attacker_steamid AND t.attacker_side = k.victim_side AND t.seq <> k.seq
            AND t.tick BETWEEN k.tick AND k.tick + 320
          WHERE k.demo_key = p.demo_key AND k.round_num = p.round_num AND k.victim_steamid = p.steamid) AS t
  FROM played p)
SELECT steamid, count(*) AS rounds, count(*) FILTER (WHERE k) AS kill_rounds, count(*) FILTER (WHERE a) AS assist_rounds,
       count(*) FILTER (WHERE s) AS survived_rounds, count(*) FILTER (WHERE t) AS traded_rounds,
       count(*) FILTER (WHERE k OR a OR s OR t) AS kast_rounds, count(*) FILTER (WHERE k OR a OR s OR t) / count(*) AS kast
FROM marked GROUP BY 1"""

DEATH_ISOLATION_SQL = f"""WITH {ANALYSIS_CTES},
deaths AS (SELECT k.*, (SELECT max(t.tick) FROM acc_ticks t WHERE t.demo_key = k.demo_key AND t.round_num = k.round_num
                          AND t.tick <= k.tick) AS sample_tick
  FROM acc_kills k WHERE round_num IS NOT NULL AND victim_steamid IS NOT NULL AND victim_side IS NOT NULL
    AND victim_X IS NOT NULL AND victim_Y IS NOT NULL AND victim_Z IS NOT NULL),
mates AS (SELECT d.demo_key, d.seq, t.steamid,
    sqrt((t.X - victim_X) ** 2 + (t.Y - victim_Y) ** 2 + (t.Z - victim_Z) ** 2) AS distance
  FROM deaths d JOIN acc_ticks t ON t.demo_key = d.demo_key AND t.round_num = d.round_num AND t.tick = d.sample_tick
    AND t.side = d.victim_side AND t.health > 0 AND t.steamid <> d.victim_steamid
  WHERE t.X IS NOT NULL AND t.Y IS NOT NULL AND t.Z IS NOT NULL),
nearest AS (SELECT demo_key, seq, count(DISTINCT steamid) AS n, first(steamid ORDER BY distance, steamid) AS mate, min(distance) AS distance
  FROM mates GROUP BY 1, 2)
SELECT d.demo_key, d.seq, d.round_num, d.victim_steamid, d.sample_tick, coalesce(n.n, 0) AS mates_alive, n.mate AS nearest_steamid, n.distance
FROM deaths d LEFT JOIN nearest n ON n.demo_key = d.demo_key AND n.seq = d.seq"""
