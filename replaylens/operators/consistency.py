"""Replays whose decoded tables contradict one another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylens.operators.matches import SCAN_REPLAYS_SQL


def replay_consistency(listed: DataFrame, rounds: DataFrame, ticks: DataFrame, kills: DataFrame, damages: DataFrame,
                       bomb: DataFrame, events: DataFrame) -> DataFrame:
    """(demo_key, problem, found) for each listed replay and each problem it has.

    * ``round_gap``: round numbers that are missing below the largest one.
    * ``hit_unmatched``: hits that only the damage table or only the event log has.
    * ``plant_unmatched``: ticks at which only the bomb events or only the rounds have a plant.
    * ``alive_after_death``: deaths of players who are alive later in that round.
    * ``outside_round``: events at ticks outside the round that they count themselves in.

    Inputs are raw tables; a row that is repeated verbatim counts once. Rows are counted per key
    before they are compared, so only sums per hit, plant or player get shuffled.
    """
    numbers = rounds.where("round_num >= 1").groupBy("demo_key").agg(
        (F.max("round_num") - F.countDistinct("round_num")).alias("found"))

    hit = ["demo_key", "tick", "attacker_steamid", "victim_steamid", "weapon", "dmg_health"]
    hurt = events.where("event_name = 'player_hurt'").withColumn("victim_steamid", F.col("user_steamid"))
    count = lambda rows, sign: rows.select("seq", *hit).groupBy(*hit).agg((F.countDistinct("seq") * sign).alias("n"))
    hits = count(damages, 1).unionByName(count(hurt, -1)).groupBy(*hit).agg(F.abs(F.sum("n")).alias("n")).groupBy("demo_key").agg(F.sum("n").alias("found"))

    planted = bomb.where("event = 'plant'").select("demo_key", "tick", F.lit(1).alias("source")).unionByName(
        rounds.where("bomb_plant IS NOT NULL").select("demo_key", F.col("bomb_plant").alias("tick"), F.lit(2).alias("source")))
    plants = planted.groupBy("demo_key", "tick").agg(F.min("source").alias("low"), F.max("source").alias("high")).groupBy("demo_key").agg(
        F.count_if(F.col("low") == F.col("high")).alias("found"))

    alive = ticks.where("health > 0").groupBy("demo_key", "round_num", F.col("steamid").alias("victim_steamid")).agg(F.max("tick").alias("last_alive"))
    deaths = kills.select("demo_key", "round_num", "victim_steamid", "tick", "seq").join(alive, ["demo_key", "round_num", "victim_steamid"]).where(
        "last_alive > tick").groupBy("demo_key").agg(F.countDistinct("seq").alias("found"))

    spans = rounds.where("start IS NOT NULL").select("demo_key", (F.col("round_num") - 1).alias("total_rounds_played"), "start", "official_end").alias("r")
    counted = events.where("total_rounds_played IS NOT NULL").select("demo_key", "event_name", "seq", "tick", "total_rounds_played").alias("e")
    inside = ((F.col("e.demo_key") == F.col("r.demo_key")) & (F.col("e.total_rounds_played") == F.col("r.total_rounds_played")) & (F.col("tick") >= F.col("start"))
              & (F.col("official_end").isNull() | (F.col("tick") <= F.col("official_end"))))
    outside = counted.join(spans, inside, "left_anti").select("demo_key", "event_name", "seq").distinct().groupBy("demo_key").agg(F.count(F.lit(1)).alias("found"))

    problems = {"round_gap": numbers, "hit_unmatched": hits, "plant_unmatched": plants, "alive_after_death": deaths, "outside_round": outside}
    found = reduce(DataFrame.unionByName, [df.select("demo_key", F.lit(name).alias("problem"), F.col("found").cast("bigint").alias("found"))
                                           for name, df in problems.items()])
    return found.where("found > 0").join(listed.select("demo_key"), "demo_key", "left_semi")


REPLAY_CONSISTENCY_SQL = f"""WITH replays AS ({SCAN_REPLAYS_SQL}),
r AS (SELECT DISTINCT * FROM raw_rounds), k AS (SELECT DISTINCT * FROM raw_kills), e AS (SELECT DISTINCT * FROM raw_game_events),
tops AS (SELECT demo_key, max(round_num) AS top FROM r GROUP BY 1),
gaps AS (SELECT demo_key, unnest(range(1, top + 1)) AS round_num FROM tops EXCEPT SELECT demo_key, round_num FROM r),
hits AS (SELECT DISTINCT demo_key, seq, tick, attacker_steamid AS a, victim_steamid AS v, weapon, dmg_health FROM raw_damages),
hurts AS (SELECT demo_key, seq, tick, attacker_steamid AS a, user_steamid AS v, weapon, dmg_health FROM e WHERE event_name = 'player_hurt'),
d AS (SELECT demo_key, tick, a, v, weapon, dmg_health FROM hits), h AS (SELECT demo_key, tick, a, v, weapon, dmg_health FROM hurts),
unpaired AS ((FROM d EXCEPT ALL FROM h) UNION ALL (FROM h EXCEPT ALL FROM d)),
events AS (SELECT DISTINCT demo_key, tick FROM raw_bomb WHERE event = 'plant'),
records AS (SELECT DISTINCT demo_key, bomb_plant AS tick FROM r WHERE bomb_plant IS NOT NULL),
plants AS ((FROM events EXCEPT FROM records) UNION ALL (FROM records EXCEPT FROM events)),
undead AS (SELECT demo_key FROM k WHERE EXISTS (SELECT 1 FROM raw_ticks t WHERE t.demo_key = k.demo_key AND t.round_num = k.round_num
  AND t.steamid = k.victim_steamid AND t.health > 0 AND t.tick > k.tick)),
outside AS (SELECT demo_key FROM e WHERE total_rounds_played IS NOT NULL AND NOT EXISTS (SELECT 1 FROM r WHERE r.demo_key = e.demo_key
  AND r.round_num = e.total_rounds_played + 1 AND r.start <= e.tick AND (r.official_end IS NULL OR e.tick <= r.official_end))),
problems AS (SELECT demo_key, 'round_gap' AS problem FROM gaps UNION ALL SELECT demo_key, 'hit_unmatched' FROM unpaired
  UNION ALL SELECT demo_key, 'plant_unmatched' FROM plants UNION ALL SELECT demo_key, 'alive_after_death' FROM undead
  UNION ALL SELECT demo_key, 'outside_round' FROM outside)
SELECT demo_key, problem, count(*) AS found FROM problems WHERE demo_key IN (SELECT demo_key FROM replays) GROUP BY 1, 2"""
