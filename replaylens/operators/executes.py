"""How terrorists take a bomb site: the grenades thrown before each plant."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylens.operators.stats import ANALYSIS_CTES

# 20 seconds of 64 ticks.
BEFORE_PLANT = 1280
KINDS = ("smokes", "fires", "flashes", "explosives")


def site_executes(rounds: DataFrame, sites: DataFrame, info: DataFrame, ticks: DataFrame, smokes: DataFrame, infernos: DataFrame,
                  events: DataFrame, before: int = BEFORE_PLANT) -> DataFrame:
    """Plants and rounds won per map, site and number of grenades that terrorists used up to ``before`` ticks earlier.

    ``rounds`` has one row for each round, ``sites`` is that of ``plant_sites`` and ``info`` has the map of each
    replay. A grenade counts by its tick, whatever round it names. Grenades and plants meet in bins of
    ``before`` ticks, two for each plant, so the grenades of a match aren't paired with all of its plants.
    """
    plants = rounds.where("bomb_plant IS NOT NULL").select("demo_key", "round_num", "bomb_plant", (F.col("winner").eqNullSafe("t")).alias("won"))
    cloud = lambda rows, kind: rows.select("demo_key", F.col("start_tick").alias("tick"), F.col("thrower_steamid").alias("steamid"), F.lit(kind).alias("kind"))
    blast = lambda name, kind: events.where(F.col("event_name") == name).select("demo_key", "tick", F.col("user_steamid").alias("steamid"), F.lit(kind).alias("kind"))
    thrown = reduce(DataFrame.unionByName, [cloud(smokes, "smokes"), cloud(infernos, "fires"), blast("flashbang_detonate", "flashes"), blast("hegrenade_detonate", "explosives")])

    last_bin = F.floor(F.col("bomb_plant") / before)
    near = plants.select("demo_key", "round_num", "bomb_plant", F.explode(F.array(last_bin - 1, last_bin)).alias("bin")).join(
        thrown.withColumn("bin", F.floor(F.col("tick") / before)), ["demo_key", "bin"]).where(F.col("tick").between(F.col("bomb_plant") - before, F.col("bomb_plant")))
    terrorists = ticks.where("side = 't'").select("demo_key", "round_num", "steamid")
    used = near.join(terrorists, ["demo_key", "round_num", "steamid"], "left_semi").groupBy("demo_key", "round_num").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS])

    executes = plants.join(used, ["demo_key", "round_num"], "left").join(sites, ["demo_key", "round_num"], "left").join(info.select("demo_key", "map_name"), "demo_key")
    counts = [F.coalesce(kind, F.lit(0).cast("bigint")).alias(kind) for kind in KINDS]
    return executes.groupBy("map_name", "bomb_site", *counts).agg(
        F.count(F.lit(1)).alias("plants"), F.count_if("won").alias("t_wins"), F.avg(F.col("won").cast("double")).alias("t_win_share"))


SITE_EXECUTES_SQL = f"""WITH {ANALYSIS_CTES},
plants AS (SELECT demo_key, round_num, bomb_plant, winner FROM last_rounds WHERE bomb_plant IS NOT NULL),
thrown AS (SELECT demo_key, start_tick AS tick, thrower_steamid AS steamid, 's' AS kind FROM acc_smokes
  UNION ALL SELECT demo_key, start_tick, thrower_steamid, 'f' FROM acc_infernos
  UNION ALL SELECT demo_key, tick, user_steamid, event_name FROM acc_game_events),
used AS (SELECT p.*, g.kind FROM plants p JOIN thrown g ON g.demo_key = p.demo_key AND g.tick BETWEEN p.bomb_plant - 1280 AND p.bomb_plant
  WHERE EXISTS (SELECT 1 FROM raw_ticks t WHERE t.demo_key = p.demo_key AND t.round_num = p.round_num AND t.side = 't' AND t.steamid = g.steamid)),
counts AS (SELECT p.demo_key, p.round_num, p.winner, count(*) FILTER (WHERE kind = 's') AS smokes, count(*) FILTER (WHERE kind = 'f') AS fires,
    count(*) FILTER (WHERE kind = 'flashbang_detonate') AS flashes, count(*) FILTER (WHERE kind = 'hegrenade_detonate') AS explosives
  FROM plants p LEFT JOIN used u USING (demo_key, round_num) GROUP BY 1, 2, 3)
SELECT map_name, bomb_site, smokes, fires, flashes, explosives, count(*) AS plants, count(*) FILTER (WHERE winner = 't') AS t_wins,
       count(*) FILTER (WHERE winner = 't') / count(*) AS t_win_share
FROM counts JOIN replay_info USING (demo_key) LEFT JOIN sites USING (demo_key, round_num) GROUP BY 1, 2, 3, 4, 5, 6"""
