"""Taking over tables that were stored under random match ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylens.plans import store as ST
from replaylens.plans.batch import ReplayBatch
from replaylens.session import materialize

SET_ASIDE = "set_aside"


def find_replays_of(matches: DataFrame, status: DataFrame) -> DataFrame:
    """``matches`` with ``demo_key`` and ``new_id`` of the replay each came from, null where none or several fit.

    A replay fits if it was accepted and has the same tournament, map, date and two teams, in either order.
    """
    about = ["tournament_id", "map_name", "date", "_teams"]
    teams = F.array_sort(F.array("team1", "team2"))
    replays = status.where("accepted").withColumn("_teams", teams).groupBy(*about).agg(
        F.count(F.lit(1)).alias("_fit"), F.min("demo_key").alias("demo_key"), F.min("match_id").alias("new_id")).where("_fit = 1")
    return matches.withColumn("_teams", teams).join(replays, about, "left").select(*ST.MATCH_COLUMNS, "demo_key", "new_id")


def adopt_tables(batch: ReplayBatch, old: dict[str, DataFrame], store: str) -> DataFrame:
    """Store the matches of ``old``, all twelve tables by name, under the stable ids of their replays; returns the stored matches.

    ``batch`` lists the replays that the old tables were made from. Of several copies of a match, the one with
    the smallest old id is kept. Old matches without one certain replay are listed by ``matches_set_aside``.
    The old tables are only read. The matches are recorded after all other tables, in one step, and those that
    ``store`` has already are left out, so the job can run again after a stop.
    """
    spark = batch.spark
    found = materialize(find_replays_of(old["matches"], batch.status), "old-matches")
    held = ST.stored_records(spark, store)
    ids = materialize(found.where("demo_key IS NOT NULL").join(held, "demo_key", "left_anti").groupBy("demo_key", "new_id").agg(
        F.min("match_id").alias("match_id")), "adopted-ids")
    tables = {}
    for name in ST.MATCH_TABLES:
        columns = [F.col("new_id").alias(c) if c == "match_id" else F.col(f"`{c}`") for c in old[name].columns]
        tables[name] = old[name].join(ids.select("match_id", "new_id"), "match_id").select(*columns)
    tables[SET_ASIDE] = found.where("demo_key IS NULL").select(*ST.MATCH_COLUMNS)
    ST.write_tables(tables, store, ST.match_records(batch.status).join(ids, "demo_key", "left_semi"), checks=ST.replay_checks(batch.status))
    return ST.read_stored(spark, store, "matches")


def matches_set_aside(spark: SparkSession, store: str) -> DataFrame:
    """Old matches that were not taken over because none or several replays fit, in the columns of ``matches``."""
    return ST.rows_of_recorded_loads(spark, store, SET_ASIDE).distinct()
