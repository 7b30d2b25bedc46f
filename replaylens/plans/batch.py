"""A batch of decoded replays and the derived frames every job shares.

``ReplayBatch`` builds each derived frame once per batch object. The small
frames that nearly every job reads several times (the accept checks,
freeze-end equipment, the winner anchors, and the tick counts and tick rows
that these come from) are written once to the shared checkpoint folder on first
use and read back from there; otherwise each use inside one plan would
rescan the raw ticks. Everything else stays lazy, and nothing is collected
to the driver.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from replaylens.operators import matches as M
from replaylens.operators import rounds as R
from replaylens.session import materialize
from replaylens.sources.schemas import RAW_TABLES
from replaylens.sources.tables import read_table

# Relations the shared per-replay frames are computed from.
SHARED_INPUTS = ("replay_files", "raw_ticks", "raw_rounds")

# Shared per-replay frames already written in this application, keyed by the
# exact input files (path, size, modification time) they were computed from.
_WRITTEN: dict[tuple, DataFrame] = {}

# Columns that identify one raw row; rows equal in them are verbatim copies.
ROW_KEYS = {name: ("demo_key", "seq") for name in RAW_TABLES if name != "replay_files"}
ROW_KEYS["raw_game_events"] = ("demo_key", "event_name", "seq")


class ReplayBatch:
    """Raw relations of a folder (or given frames) with the shared derivations."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 tables: dict[str, DataFrame] | None = None, pin_digits: int = 4,
                 materialize_shared: bool = True):
        self.spark = spark
        self.folder = folder
        self.pin_digits = pin_digits
        self.materialize_shared = materialize_shared
        self._tables = dict(tables or {})
        self._given = set(self._tables)

    def raw(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.folder is None:
                raise KeyError(f"no frame for {name} and no folder to read it from")
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    def raw_tables(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in RAW_TABLES}

    def _input_version(self) -> tuple | None:
        """The input files the shared frames depend on, or None if a frame was given."""
        if self.folder is None or self._given & set(SHARED_INPUTS):
            return None
        sc = self.spark.sparkContext
        jvm, conf = sc._jvm, sc._jsc.hadoopConfiguration()
        files = []
        for name in SHARED_INPUTS:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder.rstrip('/')}/{name}.parquet")
            listing = path.getFileSystem(conf).listFiles(path, True)
            while listing.hasNext():
                status = listing.next()
                files.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        return (sc.applicationId, self.pin_digits, tuple(sorted(files)))

    def _shared(self, name: str, build) -> DataFrame:
        """A per-replay frame, written once and read back (see the module notes).

        Within one application, a batch over unchanged input files reuses the
        frame written by an earlier batch instead of rescanning the ticks.
        """
        if not self.materialize_shared:
            return build()
        version = self._input_version()
        if version is None:
            return materialize(build(), name)
        key = (version, name)
        if key not in _WRITTEN:
            _WRITTEN[key] = materialize(build(), name)
        return _WRITTEN[key]

    def checkpoint_shared(self) -> "ReplayBatch":
        """Compute the per-replay frames now (once) and cut their lineage.

        Used before writing many tables from one batch, so every write reads
        the stored frames instead of recomputing them from the raw ticks.
        """
        for name in ("tick_parts", "starting_ticks", "equipment", "anchors", "status"):
            frame = getattr(self, name)
            if not self.materialize_shared:
                self.__dict__[name] = materialize(frame, name)
        return self

    def with_status(self, status: DataFrame) -> "ReplayBatch":
        """This batch with per-replay checks decided elsewhere (e.g. over a longer listing)."""
        self.__dict__["status"] = status
        return self

    def restricted(self, replay_files: DataFrame) -> "ReplayBatch":
        """The same raw relations with another file listing."""
        tables = dict(self._tables)
        tables["replay_files"] = replay_files
        return ReplayBatch(self.spark, self.folder, tables, self.pin_digits, self.materialize_shared)

    def only(self, replays: DataFrame) -> "ReplayBatch":
        """The same batch, with raw rows of these accepted replays (demo_key) alone."""
        other = copy(self)
        other.__dict__["accepted_keys"] = replays.select("demo_key")
        return other

    # -- match identity -------------------------------------------------
    @cached_property
    def listed(self) -> DataFrame:
        return M.scan_replays(self.raw("replay_files"))

    @cached_property
    def tick_summary(self) -> DataFrame:
        return M.summary_of_parts(self.tick_parts)

    @cached_property
    def tick_parts(self) -> DataFrame:
        return self._shared("tick-parts", lambda: M.tick_parts(self.raw("raw_ticks")))

    @cached_property
    def starting_ticks(self) -> DataFrame:
        """The few tick rows that equipment, anchors and rosters are computed from."""
        return self._shared("starting-ticks", lambda: R.starting_ticks(self.raw("raw_ticks"), self.raw("raw_rounds"), self.tick_parts))

    @cached_property
    def tick_facts(self) -> DataFrame:
        return M.replay_tick_facts(self.tick_summary)

    @cached_property
    def teams(self) -> DataFrame:
        return M.discover_teams(self.tick_summary)

    @cached_property
    def equipment(self) -> DataFrame:
        return self._shared("equipment", lambda: M.freeze_equipment(self.starting_ticks, self.raw("raw_rounds")))

    @cached_property
    def status(self) -> DataFrame:
        """One row per listed replay with its id, metadata and reject flags."""
        return self._shared("status", lambda: M.replay_status(
            self.raw("replay_files"), self.tick_summary, self.equipment, self.pin_digits))

    @cached_property
    def match_ids(self) -> DataFrame:
        return self.status.select("demo_key", "match_id")

    @cached_property
    def rejects(self) -> DataFrame:
        return M.replay_rejects(self.status)

    @cached_property
    def accepted_keys(self) -> DataFrame:
        return M.accepted_keys(self.status)

    @cached_property
    def accepted_ids(self) -> DataFrame:
        """(demo_key, match_id) of accepted replays."""
        return self.status.where("accepted").select("demo_key", "match_id")

    @cached_property
    def matches(self) -> DataFrame:
        return M.matches(self.status)

    @cached_property
    def replay_info(self) -> DataFrame:
        """(demo_key, tournament_id, date, match_id, map_name, team1, team2) of accepted replays."""
        return self.status.where("accepted").select(
            "demo_key", "tournament_id", "date", "match_id", "map_name", "team1", "team2"
        )

    # -- accepted, deduplicated raw rows ---------------------------------
    def accepted(self, name: str, once: bool = True) -> DataFrame:
        """Raw rows of accepted replays; with ``once``, each raw row counted once."""
        df = self.raw(name).join(self.accepted_keys, "demo_key", "left_semi")
        return df.dropDuplicates(list(ROW_KEYS[name])) if once else df

    # -- round enrichment --------------------------------------------------
    @cached_property
    def anchors(self) -> DataFrame:
        return self._shared("anchors", lambda: R.winner_anchors(self.starting_ticks))

    def last_rounds(self, numbered: bool = True) -> DataFrame:
        """One raw round row per (replay, round_num): the one with the largest seq.

        Restored rounds appear twice; the later record is the one that counts.
        With ``numbered``, records without a round number are left out; else
        those of one replay count as one round.
        """
        from pyspark.sql import Window
        from pyspark.sql import functions as F

        rounds = self.accepted("raw_rounds", once=False)
        order = Window.partitionBy("demo_key", "round_num").orderBy(F.col("seq").desc())
        return (
            (rounds.where(F.col("round_num").isNotNull()) if numbered else rounds)
            .withColumn("_pos", F.row_number().over(order))
            .where(F.col("_pos") == 1)
            .drop("_pos")
        )
