"""Building the twelve analysis tables and storing them.

A store only ever grows by loads. Each load has a number and writes its rows to
new folders, so nothing that is stored gets rewritten:

* ``<store>/<table>/load=<n>`` for the eleven per-match tables.
* ``<store>/checks/load=<n>``: every replay that the load checked, with its match
  id and the reasons to reject it.
* ``<store>/matches/load=<n>``: one row per match stored by the load and one per
  replay whose earlier rows no longer count. It is written last.

Readers keep the rows of loads that ``matches`` records. What an interrupted load
left is therefore never seen, and a match is added, replaced or removed in
one step. One writer at a time may load into a store. ``compact`` gathers what is
current in a single load. A table has the columns of its newest load; ``add_columns``
widens it by a load without rows.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from replaylens.operators import cleaning as C
from replaylens.operators import combat as K
from replaylens.operators import grenades as G
from replaylens.operators import matches as M
from replaylens.operators import rounds as R
from replaylens.plans.batch import ReplayBatch
from replaylens.session import materialize, scratch_folder
from replaylens.sources.decode import (PLAYER_PROPERTIES, Decoder, decode_replays, decoded_files, decoded_schema, find_replays, split_relations,
                                       stage_decoded)
from replaylens.sources.schemas import require_valid

MATCH_TABLES = (
    "rounds", "damages", "kills", "game_state", "bomb_events", "entry_kills",
    "shots", "he_grenades", "flashbangs", "infernos", "smokes",
)
ALL_TABLES = MATCH_TABLES + ("matches",)
MATCH_COLUMNS = ("match_id", "tournament_id", "date", "team1", "team2", "map_name")
_RECORDS = ("demo_key string, match_id string, tournament_id string, date timestamp_ntz, team1 string, team2 string, "
            "map_name string, removed boolean")


class SchemaMismatchError(ValueError):
    """A table to append does not have the stored table's columns and types."""


def per_replay_tables(batch: ReplayBatch, winner_method: str = "positions") -> dict[str, DataFrame]:
    """The eleven per-match tables keyed by ``demo_key``, for accepted replays.

    Raw relations are restricted to accepted replays before any join, so
    rejected replays cost no further work. Repeated raw rows stay as each
    table defines. ``winner_method`` is passed to ``enriched_rounds``.
    """
    def raw(name: str) -> DataFrame:
        return batch.accepted(name, once=False)

    rounds, kills, events = raw("raw_rounds"), raw("raw_kills"), raw("raw_game_events")
    plants = K.events_of(events, "bomb_planted")
    return {
        "rounds": R.enriched_rounds(rounds, batch.anchors, batch.equipment, plants,
                                    method=winner_method, ticks=raw("raw_ticks")),
        "damages": C.clean_damages(raw("raw_damages")),
        "kills": C.clean_kills(kills),
        "game_state": K.game_state(rounds, kills),
        "bomb_events": C.clean_bomb_events(raw("raw_bomb")),
        "entry_kills": K.entry_kills(kills, rounds),
        "shots": K.shots(events, raw("raw_player_state")),
        "he_grenades": G.he_grenades(events, raw("raw_smokes")),
        "flashbangs": G.flashbangs(events),
        "infernos": C.clean_infernos(raw("raw_infernos")),
        "smokes": C.clean_smokes(raw("raw_smokes")),
    }


def with_match_id(tables: dict[str, DataFrame], ids: DataFrame) -> dict[str, DataFrame]:
    """Stamp each table with ``match_id`` (last), dropping ``demo_key`` and ``seq``."""
    return {name: M.with_match_id(df, ids) for name, df in tables.items()}


def build_tables(batch: ReplayBatch, winner_method: str = "positions") -> dict[str, DataFrame]:
    """All twelve analysis tables for every accepted match, as lazy frames."""
    tables = with_match_id(per_replay_tables(batch, winner_method), batch.accepted_ids)
    tables["matches"] = batch.matches
    return tables


def newest_file(spark: SparkSession, path: str) -> str | None:
    """A file of the newest load that has finished writing to a table folder."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/load=*/*.parquet")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    files = [f.getPath() for f in found or ()]
    return max(files, key=lambda f: int(f.getParent().getName().removeprefix("load="))).toString() if files else None


def _all_loads(spark: SparkSession, store: str, name: str, *extra: F.Column) -> DataFrame | None:
    """All rows of a table with their ``load``, recorded or not; None before the first.

    Rows of earlier loads are null in columns that were added later. ``extra`` columns may
    use the metadata of the files.
    """
    path = f"{store.rstrip('/')}/{name}"
    newest = newest_file(spark, path)
    if newest is None:
        return None
    schema = spark.read.parquet(newest).schema
    rows = spark.read.schema(schema.add("load", LongType())).parquet(path)
    return rows.select("*", *extra)


def _log(spark: SparkSession, store: str) -> DataFrame:
    log = _all_loads(spark, store, "matches")
    return spark.createDataFrame([], f"{_RECORDS}, load bigint") if log is None else log


def stored_records(spark: SparkSession, store: str) -> DataFrame:
    """(demo_key, the columns of ``matches``, load) of every match that is stored now."""
    log = _log(spark, store)
    gone = log.where("removed").groupBy("demo_key").agg(F.max("load").alias("gone"))
    kept = log.where(~F.col("removed")).join(gone, "demo_key", "left").where(F.col("gone").isNull() | (F.col("load") >= F.col("gone")))
    return kept.select("demo_key", *MATCH_COLUMNS, "load")


def read_stored(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The current rows of a stored table."""
    records = stored_records(spark, store)
    if name == "matches":
        return records.select(*MATCH_COLUMNS)
    rows = _all_loads(spark, store, name)
    if rows is None:
        raise ValueError(f"no load has stored {name} in {store}")
    return rows.join(records.select("match_id", "load"), ["match_id", "load"], "left_semi").select(
        *[F.col(f"`{c}`") for c in rows.columns if c != "load"])


def rows_of_recorded_loads(spark: SparkSession, store: str, name: str) -> DataFrame:
    """All rows of a table that is kept beside the matches, from every load that was completed."""
    rows = _all_loads(spark, store, name)
    if rows is None:
        raise ValueError(f"no load has stored {name} in {store}")
    return rows.join(_log(spark, store).select("load").distinct(), "load", "left_semi").drop("load")


def stored_checks(spark: SparkSession, store: str) -> DataFrame:
    """(demo_key, match_id, reasons) of every replay checked so far, by its latest check."""
    checks = _all_loads(spark, store, "checks")
    if checks is None:
        return spark.createDataFrame([], "demo_key string, match_id string, reasons array<string>")
    checks = checks.join(_log(spark, store).select("load").distinct(), "load", "left_semi")
    latest = checks.groupBy("demo_key").agg(F.max("load").alias("load"))
    return checks.join(latest, ["demo_key", "load"], "left_semi").select("demo_key", "match_id", "reasons")


def stored_rejects(spark: SparkSession, store: str) -> DataFrame:
    """(demo_key, reason) of every replay that its latest check rejected."""
    return stored_checks(spark, store).select("demo_key", F.explode("reasons").alias("reason"))


def _aligned(df: DataFrame, schema, name: str) -> DataFrame:
    """``df`` with the stored column order, or an error if columns or types differ."""
    if schema is None:
        return df
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    have = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if sorted(have) != sorted(want):
        raise SchemaMismatchError(f"{name}: stored columns {want} differ from new columns {have}")
    return df.select(*[F.col(f"`{n}`") for n, _ in want])


def next_load(spark: SparkSession, store: str) -> int:
    """A load number above all recorded ones."""
    last = _log(spark, store).agg(F.max("load")).first()[0]
    return max(time.time_ns() // 1000, (last or 0) + 1)


def write_table(df: DataFrame, store: str, name: str, load: int) -> None:
    """Write the rows that a load adds to a table; they count once the load is recorded.

    Columns go by name and have to be those already stored. Rows are sorted by match
    within each file, so that reading one match can skip most row groups.
    """
    stored = _all_loads(df.sparkSession, store, name)
    df = _aligned(df, None if stored is None else stored.drop("load").schema, name)
    df.sortWithinPartitions("match_id").write.parquet(f"{store.rstrip('/')}/{name}/load={load}")


def write_tables(tables: dict[str, DataFrame], store: str, records: DataFrame,
                 removed: DataFrame | None = None, checks: DataFrame | None = None, log_files: int | None = None) -> None:
    """Store ``tables`` as one load and record it, in at most ``log_files`` files if given.

    ``records`` holds ``demo_key`` and the columns of ``matches`` for each match of the load.
    What earlier loads stored for each ``demo_key`` of ``removed`` stops counting in
    the same step. The tables are independent, so their write jobs are submitted
    together and share the cluster.
    """
    spark = records.sparkSession
    load = next_load(spark, store)
    tables = tables | ({} if checks is None else {"checks": checks})
    if tables:
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            for done in [pool.submit(write_table, df, store, name, load) for name, df in tables.items()]:
                done.result()
    # A row without a replay marks the load as complete, even if it stored no match.
    mark = spark.range(1).select(F.lit(None).cast("string").alias("demo_key"))
    ended = mark if removed is None else mark.unionByName(removed.select("demo_key").distinct())
    log = records.select("demo_key", *MATCH_COLUMNS).withColumn("removed", F.lit(False)).unionByName(
        ended.withColumn("removed", F.lit(True)), allowMissingColumns=True)
    (log.coalesce(log_files) if log_files else log).write.parquet(f"{store.rstrip('/')}/matches/load={load}")


def match_records(status: DataFrame) -> DataFrame:
    """``demo_key`` and the columns of ``matches`` for each accepted replay."""
    return status.where("accepted").select("demo_key", *MATCH_COLUMNS)


def replay_checks(status: DataFrame) -> DataFrame:
    """(demo_key, match_id, reasons) for each checked replay."""
    return status.select("demo_key", "match_id", M.reject_reasons().alias("reasons"))


def _prepare(batch: ReplayBatch) -> ReplayBatch:
    """Validate raw schemas, then compute the per-replay checks once.

    The status and the freeze-end equipment feed every table; reliable
    checkpoints keep them from being recomputed by each of the twelve
    writes.
    """
    require_valid(batch.raw_tables())
    return batch.checkpoint_shared()


def store_replays(batch: ReplayBatch, store: str, ids: DataFrame, winner_method: str = "positions",
                  removed: DataFrame | None = None, checks: DataFrame | None = None) -> DataFrame:
    """Build and store the tables of the replays in ``ids`` (demo_key, match_id); returns the stored matches."""
    tables = with_match_id(per_replay_tables(batch.only(ids), winner_method), ids)
    records = match_records(batch.status).join(ids, "demo_key", "left_semi")
    write_tables(tables, store, records, removed, replay_checks(batch.status) if checks is None else checks)
    return read_stored(batch.spark, store, "matches")


def run_batch(batch: ReplayBatch, store: str, winner_method: str = "positions") -> DataFrame:
    """All listed replays to the twelve stored tables, after what is there; returns the stored matches."""
    batch = _prepare(batch)
    return store_replays(batch, store, batch.accepted_ids, winner_method)


def load_replay_folder(spark: SparkSession, folder: str, store: str, decoder: Decoder, relations: dict[str, StructType],
                       properties: tuple[str, ...] = PLAYER_PROPERTIES, winner_method: str = "positions") -> DataFrame:
    """Decode the replay files found in ``folder`` and store their tables; returns the stored matches.

    ``relations`` gives the columns that ``decoder`` returns for each raw relation, and
    ``properties`` the player properties it is asked for. A file that is empty, unreadable or
    lacks a needed column is rejected as a decode error, and the rest load. Each
    file is decoded once; the raw rows stay in the checkpoint folder.
    """
    files = materialize(find_replays(spark, folder), "replay-files")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # given, so that a few large files aren't decoded in one task
    staged = scratch_folder(spark, "decoded")
    stage_decoded(decode_replays(files.repartition(tasks, "demo_key"), decoder, relations, properties), staged)
    decoded = spark.read.schema(decoded_schema(relations)).parquet(staged)
    tables = split_relations(decoded, relations) | {"replay_files": files.join(decoded_files(decoded), "demo_key")}
    return run_batch(ReplayBatch(spark, tables=tables), store, winner_method)


def incremental_load(batch: ReplayBatch, store: str, winner_method: str = "positions") -> DataFrame:
    """Bring a store up to date with a listing of all replays so far; safe to rerun after a stop.

    Replays that are stored under their match id stay as they are, new ones are
    added, and a stored one that no longer passes (a later file may share its
    match id) is removed.
    """
    batch = _prepare(batch)
    stored = stored_records(batch.spark, store).select("demo_key", "match_id")
    both = ["demo_key", "match_id"]
    new_ids = materialize(batch.accepted_ids.join(stored, both, "left_anti"), "new-ids")
    removed = stored.join(batch.accepted_ids, both, "left_anti").join(batch.status, "demo_key", "left_semi")
    return store_replays(batch, store, new_ids, winner_method, removed)


def reprocess_replays(batch: ReplayBatch, store: str, keys: list[str] | DataFrame,
                      winner_method: str = "positions") -> DataFrame:
    """Replace everything stored for chosen replays by what is computed now.

    That covers earlier match ids of a chosen replay and other replays stored
    under its present id. A chosen replay that is now rejected keeps no rows.
    Other matches are untouched. Running it twice gives the same tables.
    """
    batch = _prepare(batch)
    spark = batch.spark
    chosen = keys.select("demo_key") if isinstance(keys, DataFrame) else spark.createDataFrame([(k,) for k in keys], "demo_key string")
    status = batch.status.join(chosen, "demo_key", "left_semi")
    fresh_ids = materialize(status.where("accepted").select("demo_key", "match_id"), "fresh-ids")
    stored = stored_records(spark, store)
    removed = stored.join(chosen, "demo_key", "left_semi").unionByName(stored.join(status, "match_id", "left_semi"), allowMissingColumns=True)
    return store_replays(batch, store, fresh_ids, winner_method, removed)


def add_columns(spark: SparkSession, store: str, name: str, columns: dict[str, str]) -> None:
    """Add ``columns`` (name to SQL type) to a stored table, so that later loads can bring them.

    Stored rows are null in them and stay as they are. A column that is there with the
    same type changes nothing; one with another type, or another spelling of its
    name, is an error before anything is written.
    """
    stored = _all_loads(spark, store, name)
    if stored is None:
        raise ValueError(f"no load has stored {name} in {store}")
    held = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in stored.drop("load").schema}
    wanted = [f for c, kind in columns.items() for f in spark.createDataFrame([], f"`{c}` {kind}").schema]
    conflicts = [(f.name, f.dataType.simpleString()) for f in wanted if held.get(f.name.lower(), (f.name, f.dataType.simpleString())) != (f.name, f.dataType.simpleString())]
    if conflicts:
        raise SchemaMismatchError(f"{name}: the new columns {conflicts} are stored as {[held[c.lower()] for c, _ in conflicts]}")
    new = [f for f in wanted if f.name.lower() not in held]
    if new:
        order = [c for c in stored.columns if c not in ("load", "match_id")]
        wider = stored.where("false").select(*[F.col(f"`{c}`") for c in order], *[F.lit(None).cast(f.dataType).alias(f.name) for f in new], "match_id")
        wider.coalesce(1).write.parquet(f"{store.rstrip('/')}/{name}/load={next_load(spark, store)}")


def _rows_of_loads(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Rows of completed loads that no later load replaced, whether ``matches`` still has their match or not."""
    if name == "matches":
        return read_stored(spark, store, name)
    rows, log, checks = (_all_loads(spark, store, x) for x in (name, "matches", "checks"))
    if rows is None:
        return spark.createDataFrame([], "match_id string")
    gone = log.where("removed").groupBy("demo_key").agg(F.max("load").alias("gone"))
    keyed = log if checks is None else log.select("demo_key", "match_id", "load").unionByName(checks.select("demo_key", "match_id", "load"))
    replaced = keyed.join(gone, "demo_key").where("load < gone").select("match_id", "load")
    return rows.join(log.select("load").distinct(), "load", "left_semi").join(replaced, ["match_id", "load"], "left_anti").drop("load")


def verify(batch: ReplayBatch, store: str, winner_method: str = "positions") -> DataFrame:
    """(match_id, table_name, missing, extra) where the store differs from what the raw tables give now.

    Whole rows are compared, nulls being equal and order ignored: each distinct row
    counts up in the fresh tables and down in the store. Columns that only one side has are
    null on the other. The store is only read.
    """
    batch = _prepare(batch)
    found = []
    for name, fresh in build_tables(batch, winner_method).items():
        stored = _rows_of_loads(batch.spark, store, name)
        both = fresh.withColumn("_n", F.lit(1)).unionByName(stored.withColumn("_n", F.lit(-1)), allowMissingColumns=True)
        rows = both.groupBy(*[F.col(f"`{c}`") for c in both.columns if c != "_n"]).agg(F.sum("_n").alias("_n")).where("_n != 0")
        found.append(rows.groupBy("match_id").agg(F.sum(F.greatest("_n", F.lit(0))).alias("missing"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("extra")).select(
            "match_id", F.lit(name).alias("table_name"), "missing", "extra"))
    return reduce(DataFrame.unionByName, found)


# Size that files of a compacted table are meant to have; each is at least half as large.
FILE_BYTES = 128 << 20


def _current_files(spark: SparkSession, store: str, name: str) -> tuple[int, int, int, int]:
    """Current rows of a table, the files that hold them, the size of those files, and the part of it that is current."""
    places = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size")]
    rows = _all_loads(spark, store, name, *places)
    if rows is None:
        return 0, 0, 0, 0
    key = "demo_key" if name == "matches" else "match_id"
    current = stored_records(spark, store).select(key, "load", F.lit(True).alias("_current")).distinct()
    kept = F.col("_current") & (~F.col("removed") if name == "matches" else F.lit(True))
    files = rows.join(current, [key, "load"], "left").groupBy("_file", "_size").agg(F.count(F.lit(1)).alias("all"), F.count_if(kept).alias("rows")).where("rows > 0")
    return tuple(files.agg(*[F.coalesce(x, F.lit(0)).cast("bigint") for x in (
        F.sum("rows"), F.count(F.lit(1)), F.sum("_size"), F.sum(F.col("_size") * F.col("rows") / F.col("all")))]).first())


def compact(spark: SparkSession, store: str) -> DataFrame:
    """Gather the current rows of all tables in few large files, as one new load.

    Readers see the earlier loads until the new one is recorded, so a stop at any point changes
    nothing. Folders of earlier loads can then be deleted by their owner. Returns
    (table_name, rows, files_before, files_after, bytes_after) for each table.
    """
    before = {name: _current_files(spark, store, name) for name in ALL_TABLES}
    parts = {name: max(1, min(files, round(size / FILE_BYTES))) for name, (_, files, _, size) in before.items()}
    records = stored_records(spark, store)
    stored = [name for name in MATCH_TABLES if _all_loads(spark, store, name) is not None]
    tables = {name: read_stored(spark, store, name).repartitionByRange(parts[name], "match_id") for name in stored}
    write_tables(tables, store, records, removed=records, checks=stored_checks(spark, store).coalesce(parts["matches"]), log_files=parts["matches"])
    after = {name: _current_files(spark, store, name) for name in ALL_TABLES}
    return spark.createDataFrame([(name, after[name][0], before[name][1], after[name][1], after[name][2]) for name in ALL_TABLES],
                                 "table_name string, rows long, files_before long, files_after long, bytes_after long")
