"""Removing players who ask for it from stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylens.plans import store as ST
from replaylens.plans.batch import ROW_KEYS, ReplayBatch
from replaylens.session import materialize

PLAYER_NAMES = ("attacker_name", "victim_name", "assister_name", "user_name", "thrower_name", "name")
ERASED = "erased"


def player_names(batch: ReplayBatch) -> DataFrame:
    """(demo_key, steamid, name): every name that a raw row gives beside a player id, and null where it gives none."""
    found = []
    for table in ROW_KEYS:
        rows = batch.raw(table)
        for column in [c for c in rows.columns if c.endswith("steamid")]:
            name = column.removesuffix("steamid") + "name"
            found.append(rows.select("demo_key", F.col(column).alias("steamid"), F.col(name).alias("name")).where("steamid IS NOT NULL").distinct())
    return reduce(DataFrame.unionByName, found).distinct()


def erase_players(batch: ReplayBatch, store: str, target: str, players: DataFrame) -> DataFrame:
    """Copy a store to ``target`` without the names and ids of ``players`` (steamid); returns ``stored_players`` of the copy.

    In each match, every name that the raw tables of its replay give one of the players becomes ``erased``, also where someone
    else there bears it, and their ids become null. All else is copied as it is.

    No file of ``target`` ever holds an erased name. ``store`` stays as it is, for its owner to
    delete once the copy is complete, so a stop loses nothing: the copy has no rows until
    its load is recorded, and the job can run again. A stored match whose replay ``batch`` doesn't list is an error, since its names can't be known.
    """
    spark = batch.spark
    if not ST.stored_records(spark, target).isEmpty():
        raise ValueError(f"{target} already holds matches")
    records = materialize(ST.stored_records(spark, store).drop("load"), "records")
    unknown = records.join(batch.raw("replay_files"), "demo_key", "left_anti").select("demo_key").take(3)
    if unknown:
        raise ValueError(f"the names in some stored replays are not known: {[r.demo_key for r in unknown]}")
    # A match has few players, so their names and ids fit in its row. Names go as digests: no scratch file holds them in clear.
    erased = materialize(player_names(batch).join(players, "steamid", "left_semi").join(records, "demo_key").groupBy("match_id").agg(
        F.collect_set(F.sha2("name", 256)).alias("_names"), F.collect_set("steamid").alias("_ids")), "erased")

    tables = {}
    for table in ST.MATCH_TABLES:
        rows = ST.read_stored(spark, store, table)
        changes = {c: F.when(F.array_contains("_names", F.sha2(c, 256)), F.lit(ERASED)).otherwise(F.col(c)) for c in rows.columns if c in PLAYER_NAMES}
        changes |= {c: F.when(~F.coalesce(F.array_contains("_ids", F.col(c)), F.lit(False)), F.col(c)) for c in rows.columns if c.endswith("steamid")}
        tables[table] = rows.join(erased, "match_id", "left").select(*[changes.get(c, F.col(f"`{c}`")).alias(c) for c in rows.columns]) if changes else rows
    ST.write_tables(tables, target, records, checks=ST.stored_checks(spark, store))
    return stored_players(spark, target)


def stored_players(spark: SparkSession, store: str) -> DataFrame:
    """(match_id, table_name, column_name, value, rows): which player names and ids a store holds, and how often."""
    found = []
    for table in ST.MATCH_TABLES:
        rows = ST.read_stored(spark, store, table)
        values = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in rows.columns if c in (*PLAYER_NAMES, "steamid")]
        if values:
            found.append(rows.select("match_id", F.lit(table).alias("table_name"), F.inline(F.array(*values))).groupBy(
                "match_id", "table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, found)
