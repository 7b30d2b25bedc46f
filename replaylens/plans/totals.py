"""A stored table of player totals that follows the replays as they are added and withdrawn.

Each run writes new folders and records itself last, in a single file:

* ``<store>/counts/load=<n>``: what each player did in each replay that the run added.
* ``<store>/replays/load=<n>``: every replay known so far and whether it counts.
* ``<store>/totals/load=<n>``: the totals of each player.
* ``<store>/runs/load=<n>``: a mark that the run is complete.

Readers and later runs see completed runs alone, so a stop at any point counts no replay twice.
Raw tables are read for added replays only. A replay that stops counting is taken off by its stored counts.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylens.functions.columns import opposing, ratio
from replaylens.operators import matches as M
from replaylens.operators.stats import rounds_per_replay
from replaylens.plans.batch import ReplayBatch
from replaylens.plans.store import newest_file
from replaylens.session import materialize

COUNTS = ("matches", "rounds", "kills", "headshot_kills", "deaths", "damage")
_REPLAYS = "demo_key string, match_id string, valid boolean, withdrawn boolean, counted boolean"
_INPUTS = ("raw_ticks", "raw_kills", "raw_damages", "raw_rounds")


def player_counts(ticks: DataFrame, kills: DataFrame, damages: DataFrame, rounds: DataFrame) -> DataFrame:
    """``COUNTS`` per replay and player; ``matches`` is 0 for one whom the ticks never show."""
    def part(rows: DataFrame, player: str, **values) -> DataFrame:
        return rows.select("demo_key", F.col(player).alias("steamid"), *[F.coalesce(values.get(c, F.lit(0)).cast("bigint"), F.lit(0)).alias(c) for c in COUNTS])

    seen = ticks.select("demo_key", "steamid").distinct().join(rounds_per_replay(rounds), "demo_key", "left")
    enemy, one = opposing("attacker_side", "victim_side"), F.lit(1)
    parts = [part(seen, "steamid", matches=one, rounds=F.col("rounds")), part(kills, "victim_steamid", deaths=one),
             part(kills.where(enemy), "attacker_steamid", kills=one, headshot_kills=F.col("headshot")),
             part(damages.where(enemy), "attacker_steamid", damage=F.col("dmg_health"))]
    return reduce(DataFrame.unionByName, parts).where("steamid IS NOT NULL").groupBy("demo_key", "steamid").agg(*[F.sum(c).alias(c) for c in COUNTS])


def _last_run(spark: SparkSession, store: str) -> int:
    done = newest_file(spark, f"{store}/runs")
    return int(done.split("/load=")[-1].split("/")[0]) if done else 0


def read_player_totals(spark: SparkSession, store: str) -> DataFrame:
    """The totals after the last completed run, in the columns of the career report."""
    run = _last_run(spark, store)
    if not run:
        raise ValueError(f"no run has stored player totals in {store}")
    totals = spark.read.parquet(f"{store}/totals/load={run}").where("matches > 0")
    return totals.select("steamid", *COUNTS, ratio(F.col("damage"), F.col("rounds")).alias("adr"), ratio(F.col("kills"), F.col("deaths")).alias("kd"))


def refresh_player_totals(batch: ReplayBatch, store: str, withdrawn: DataFrame | None = None) -> DataFrame:
    """Add the replays that ``batch`` lists for the first time, withdraw others, and return the new totals.

    ``withdrawn`` has a ``demo_key`` for each replay to withdraw, earlier or just added; unknown ones are ignored,
    and a withdrawn replay stays so when it is listed again. The totals are always those of all
    replays that were listed and not withdrawn: two that share a match id don't count,
    until one of them is withdrawn. A run that changes nothing writes nothing.
    """
    spark, store = batch.spark, store.rstrip("/")
    last = _last_run(spark, store)
    known = spark.read.parquet(f"{store}/replays/load={last}") if last else spark.createDataFrame([], _REPLAYS)
    gone = (known.where("false") if withdrawn is None else withdrawn).select("demo_key", F.lit(True).alias("gone")).distinct()
    new = materialize(batch.raw("replay_files").join(batch.listed, "demo_key", "left_semi").join(known, "demo_key", "left_anti"), "new-files")
    if last and new.isEmpty() and known.where("NOT withdrawn").join(gone, "demo_key", "left_semi").isEmpty():
        return read_player_totals(spark, store)

    run = max(time.time_ns() // 1000, last + 1)
    added = ReplayBatch(spark, tables={name: batch.raw(name).join(new, "demo_key", "left_semi") for name in _INPUTS} | {"replay_files": new}, pin_digits=batch.pin_digits)
    status = added.status.select("demo_key", "match_id", (F.col("accepted") | F.col(M.ID_COLLISION)).alias("valid"), F.lit(False).alias("withdrawn"), F.lit(False).alias("counted"))
    valid = added.only(status.where("valid"))
    player_counts(*[valid.accepted(name) for name in _INPUTS]).sortWithinPartitions("demo_key").write.parquet(f"{store}/counts/load={run}")

    replays = known.unionByName(status).join(gone, "demo_key", "left").withColumn("withdrawn", F.col("withdrawn") | F.col("gone").isNotNull()).drop("gone")
    single = replays.where("valid AND NOT withdrawn").groupBy("match_id").agg(F.count(F.lit(1)).alias("n")).where("n = 1")
    replays = replays.withColumnRenamed("counted", "before").join(single, "match_id", "left").withColumn(
        "counted", F.col("valid") & ~F.col("withdrawn") & F.col("n").isNotNull())
    replays = materialize(replays.drop("n"), "replays")
    replays.drop("before").write.parquet(f"{store}/replays/load={run}")

    # Counts of unfinished runs may lie beside the others.
    runs = spark.read.parquet(f"{store}/runs").select("load").distinct() if last else spark.createDataFrame([], "load bigint")
    runs = runs.unionByName(spark.range(1).select(F.lit(run).alias("load")))
    counts = spark.read.parquet(f"{store}/counts").join(F.broadcast(runs), "load", "left_semi")
    changed = replays.where("counted <> before").select("demo_key", F.when(F.col("counted"), 1).otherwise(-1).alias("sign"))
    totals = counts.join(changed, "demo_key").select("steamid", *[(F.col(c) * F.col("sign")).alias(c) for c in COUNTS])
    if last:
        totals = totals.unionByName(spark.read.parquet(f"{store}/totals/load={last}"))
    totals = totals.groupBy("steamid").agg(*[F.sum(c).alias(c) for c in COUNTS]).where(reduce(lambda a, b: a | b, [F.col(c) != 0 for c in COUNTS]))
    totals.write.parquet(f"{store}/totals/load={run}")
    spark.range(1).coalesce(1).write.parquet(f"{store}/runs/load={run}")
    return read_player_totals(spark, store)
