"""Match identity: team discovery, match ids, rejected replays and metadata.

All functions work on every replay of a batch at once; every join and
group starts with ``demo_key``. The raw tick table is by far the largest
relation, so it is reduced once to a per-(replay, clan) summary with
map-side partial aggregation before anything else looks at it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaylens.functions.columns import match_pin, utc_wall_clock
from replaylens.session import materialize

INT16_MIN, INT16_MAX = -32768, 32767

# Words of 64 bits in the table that tells which ticks may be freeze ends.
BIT_WORDS = 1 << 18

# Reason codes of rejected replays.
DECODE_ERROR = "decode_error"
TEAMS_LT_2 = "teams_lt_2"
EQUIP_OVERFLOW = "equip_overflow"
TICKS_LT_8 = "ticks_lt_8"
SIDE_MISSING = "side_missing"
ID_COLLISION = "id_collision"


def scan_replays(replay_files: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Replay files to load: names ending in ``.dem`` (case-sensitive).

    ``tournament_id`` is the folder part of ``demo_key`` and ``date`` the
    file's modification time as UTC wall-clock time. Nothing is deduplicated.
    ``extra`` listing columns are carried along after the standard ones.
    """
    name = F.substring_index(F.col("path"), "/", -1)
    key = F.col("demo_key")
    return replay_files.where(name.endswith(".dem")).select(
        key.alias("demo_key"),
        F.col("path"),
        F.substring_index(key, "/", 1).alias("tournament_id"),
        F.expr("substr(demo_key, instr(demo_key, '/') + 1)").alias("file_name"),
        utc_wall_clock("modified_at").alias("date"),
        F.col("length"),
        *extra,
    )


def duplicate_replays(replay_files: DataFrame) -> DataFrame:
    """(demo_key, original_key, copies) of each replay to load.

    Files with the same content hash are copies; the one listed first is the
    original, ties going to the smaller key. A file without a hash has no copies.
    """
    files = scan_replays(replay_files, ("content_hash", "listed_at")).select("demo_key", "content_hash", "listed_at")
    originals = files.where(F.col("content_hash").isNotNull()).groupBy("content_hash").agg(
        F.min(F.struct("listed_at", "demo_key")).alias("first"), F.count(F.lit(1)).alias("copies"))
    return files.join(originals, "content_hash", "left").select(
        "demo_key", F.coalesce("first.demo_key", "demo_key").alias("original_key"), F.coalesce("copies", F.lit(1)).cast("bigint").alias("copies"))


DUPLICATE_REPLAYS_SQL = """
SELECT demo_key,
       CASE WHEN content_hash IS NULL THEN demo_key
            ELSE first_value(demo_key) OVER (PARTITION BY content_hash ORDER BY listed_at, demo_key) END AS original_key,
       CASE WHEN content_hash IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY content_hash) END AS copies
FROM replay_files WHERE path LIKE '%.dem'"""


def first_n_replays(listed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` listed files with the smallest paths, for a trial run.

    ``orderBy(...).limit(n)`` plans a per-partition top-n and a merge of
    ``n`` rows per partition, so it never sorts the whole listing.
    """
    return listed.orderBy("path").limit(n)


def tick_summary(ticks: DataFrame) -> DataFrame:
    """Per (replay, clan name): rows, first ``seq`` and whether a value overflows.

    Null and empty names are groups of their own, so summing ``rows`` over a
    replay gives its tick row count.
    """
    return _summed(ticks, "demo_key", "team_clan_name")


def _summed(ticks: DataFrame, *keys: str) -> DataFrame:
    value = F.col("current_equip_value")
    overflow = value.isNotNull() & ((value < INT16_MIN) | (value > INT16_MAX))
    return ticks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("seq").alias("first_seq"),
        F.max(overflow).alias("overflow"),
    )


def tick_parts(ticks: DataFrame, parts: int = 16) -> DataFrame:
    """``tick_summary`` with the rows of each replay dealt into ``parts`` parts by ``seq``.

    One reading of the ticks thus serves both the summary and ``rounds.opening_ends``.
    """
    dealt = ticks.withColumn("part", F.pmod(F.xxhash64("seq"), F.lit(parts)))
    return _summed(dealt, "demo_key", "team_clan_name", "part")


def summary_of_parts(parts: DataFrame) -> DataFrame:
    """``tick_summary`` from the rows of ``tick_parts``."""
    return parts.groupBy("demo_key", "team_clan_name").agg(
        F.sum("rows").alias("rows"), F.min("first_seq").alias("first_seq"), F.max("overflow").alias("overflow"))


def replay_summary(summary: DataFrame) -> DataFrame:
    """Per replay with tick rows: its two clans, row count and overflow flag.

    The clans are the first two distinct names by first appearance
    (smallest ``seq``), skipping null and empty names (a name of spaces
    counts); text is compared exactly. The ranking window and the aggregate
    share the ``demo_key`` partitioning, so this is one shuffle of the
    already small summary.
    """
    clan = F.col("team_clan_name")
    valid = clan.isNotNull() & (clan != "")
    order = Window.partitionBy("demo_key").orderBy(valid.desc(), F.col("first_seq"))
    ranked = summary.withColumn("valid", valid).withColumn("rank", F.row_number().over(order))
    return ranked.groupBy("demo_key").agg(
        F.max(F.when(F.col("valid") & (F.col("rank") == 1), clan)).alias("team1"),
        F.max(F.when(F.col("valid") & (F.col("rank") == 2), clan)).alias("team2"),
        F.sum("rows").alias("tick_rows"),
        F.max("overflow").alias("overflow"),
    )


def replay_tick_facts(summary: DataFrame) -> DataFrame:
    """Per replay with tick rows: row count and overflow flag."""
    return replay_summary(summary).select("demo_key", "tick_rows", "overflow")


def discover_teams(summary: DataFrame) -> DataFrame:
    """The first two distinct clan names of each replay; missing ones are null."""
    return replay_summary(summary).select("demo_key", "team1", "team2")


# Unicode's white space, as characters of a regular expression.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def plain_name(names: pd.Series) -> pd.Series:
    """Names in Unicode form NFKC and lower case, with single spaces between words."""
    return names.str.normalize("NFKC").str.lower().str.replace(f"[{_SPACES}]+", " ", regex=True).str.strip(" ")


def clan_aliases(summary: DataFrame) -> DataFrame:
    """(team, clan, matches, clan_matches) of each clan name in ``summary`` (demo_key, team_clan_name).

    Names that differ only in case, spaces or Unicode form belong to one clan, which
    goes by its most frequent name. Python sees each distinct name once.
    """
    team = F.col("team_clan_name")
    held = summary.where(team.isNotNull() & (team != "")).groupBy("demo_key", team.alias("team")).agg(F.lit(1))
    names = materialize(held.groupBy("team").agg(F.count(F.lit(1)).alias("matches")).withColumn("plain", F.pandas_udf(plain_name, "string")("team")), "clan-names")
    clans = names.groupBy("plain").agg(F.min(F.struct(-F.col("matches"), "team"))["team"].alias("clan"))
    together = held.join(names.select("team", "plain"), "team").select("plain", "demo_key").distinct().groupBy("plain").agg(F.count(F.lit(1)).alias("clan_matches"))
    return names.join(clans, "plain").join(together, "plain").select("team", "clan", "matches", "clan_matches")


def match_ids(listed: DataFrame, replay_files: DataFrame, teams: DataFrame, pin_digits: int = 4) -> DataFrame:
    """``{tournament}-{map}-{team1}-vs-{team2}-{pin}`` per listed replay.

    The pin derives from the replay key, so a re-run gives the same id.
    Null if any part is null.
    """
    maps = replay_files.select("demo_key", "map_name")
    return (
        listed.select("demo_key", "tournament_id")
        .join(maps, "demo_key", "left")
        .join(teams, "demo_key", "left")
        .select(
            "demo_key",
            F.concat(
                F.col("tournament_id"), F.lit("-"), F.col("map_name"), F.lit("-"),
                F.col("team1"), F.lit("-vs-"), F.col("team2"), F.lit("-"),
                match_pin("demo_key", pin_digits),
            ).alias("match_id"),
        )
    )


def freeze_ticks(rounds: DataFrame) -> DataFrame:
    """(demo_key, tick) of every round's freeze end."""
    return rounds.select("demo_key", F.col("freeze_end").alias("tick")).where(F.col("tick").isNotNull())


def freeze_tick_rows(ticks: DataFrame, rounds: DataFrame) -> DataFrame:
    """Tick rows on the freeze-end tick of any round of the same replay."""
    return ticks.join(freeze_ticks(rounds), ["demo_key", "tick"], "left_semi")


def near_freeze_end(ticks: DataFrame, rounds: DataFrame) -> DataFrame:
    """Tick rows that may lie on a freeze-end tick of their replay: all that do, and few others.

    Every freeze end sets one bit of a table that has at most ``64 * BIT_WORDS`` bits, so it
    can be sent to all tasks however many rounds there are. Most rows are thus left out
    before they are grouped or shuffled; an exact join has to follow.
    """
    table, word, near = freeze_end_bits(rounds)
    return ticks.join(F.broadcast(table), (word == F.col("_word")) & near, "left_semi")


def freeze_end_bits(rounds: DataFrame) -> tuple[DataFrame, Column, Column]:
    """``key_bits`` of the freeze ends, for tick rows."""
    return key_bits(freeze_ticks(rounds), "demo_key", F.col("tick").try_cast("bigint"))


def key_bits(keys: DataFrame, *columns: str | Column) -> tuple[DataFrame, Column, Column]:
    """A table with one bit set for each key, a row's ``_word`` in it, and whether the row's bit is set there.

    ``columns`` make up the key, in the rows of ``keys`` as in those to be looked up.
    """
    place = F.xxhash64(*columns)
    word, bit = F.pmod(F.shiftrightunsigned(place, 6), F.lit(BIT_WORDS)), place.bitwiseAND(63).cast("int")
    bits = keys.select(word.alias("_word"), bit.alias("_bit"))
    return bits.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")), word, F.getbit("_bits", bit) == 1


def freeze_equipment(ticks: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per (replay, tick-row round): each side's equipment total at freeze end.

    Null values count as 0; a side without rows is null. Sums are 64-bit.
    Null ``round_num`` is a group of its own (it matches no round later).
    Ticks near a freeze end are first summed per (replay, tick, round, side) with
    map-side partial aggregation, so the join with the freeze-end ticks moves
    about one row per side and tick instead of one per player.
    """
    value = F.coalesce(F.col("current_equip_value").cast("bigint"), F.lit(0).cast("bigint"))
    per_side = near_freeze_end(ticks, rounds).where(F.col("side").isin("ct", "t")).groupBy("demo_key", "tick", "round_num", "side").agg(
        F.sum(value).alias("value")
    )
    rows = per_side.join(freeze_ticks(rounds).distinct(), ["demo_key", "tick"])  # a semi join would be planned before the sums
    return rows.groupBy("demo_key", "round_num").agg(
        F.sum(F.when(F.col("side") == "ct", F.col("value"))).alias("ct_equip_value"),
        F.sum(F.when(F.col("side") == "t", F.col("value"))).alias("t_equip_value"),
    )


def _flag(name: str):
    """A boolean column that is false where missing."""
    return F.coalesce(F.col(name), F.lit(False))


REASONS = (DECODE_ERROR, TEAMS_LT_2, EQUIP_OVERFLOW, TICKS_LT_8, SIDE_MISSING, ID_COLLISION)


def replay_status(replay_files: DataFrame, summary: DataFrame, equipment: DataFrame,
                  pin_digits: int = 4) -> DataFrame:
    """One row per listed replay: identity, metadata and every reject flag.

    Built from per-replay aggregates joined on ``demo_key``: the tick
    summary (row count, overflow and the two clans, see ``replay_summary``),
    the freeze-end sides, and the file listing itself. ``accepted`` is true when no reason
    applies. Rejected replays are set aside instead of failing the batch.
    """
    per_replay = replay_summary(summary)
    sides = equipment.groupBy("demo_key").agg(
        F.max(F.col("ct_equip_value").isNotNull()).alias("has_ct"),
        F.max(F.col("t_equip_value").isNotNull()).alias("has_t"),
    )
    listed = scan_replays(replay_files, extra=("map_name", "decoder_error"))
    flags = listed.join(per_replay, "demo_key", "left").join(sides, "demo_key", "left").select(
        "demo_key", "path", "tournament_id", "file_name", "date", "length", "map_name", "team1", "team2",
        F.concat(
            F.col("tournament_id"), F.lit("-"), F.col("map_name"), F.lit("-"),
            F.col("team1"), F.lit("-vs-"), F.col("team2"), F.lit("-"),
            match_pin("demo_key", pin_digits),
        ).alias("match_id"),
        (F.col("decoder_error").isNotNull() | F.col("map_name").isNull()).alias(DECODE_ERROR),
        F.col("team2").isNull().alias(TEAMS_LT_2),
        _flag("overflow").alias(EQUIP_OVERFLOW),
        (F.coalesce(F.col("tick_rows"), F.lit(0)) < 8).alias(TICKS_LT_8),
        (~(_flag("has_ct") & _flag("has_t"))).alias(SIDE_MISSING),
    )
    return resolve_collisions(flags.select(
        "demo_key", "path", "tournament_id", "file_name", "date", "length",
        "map_name", "team1", "team2", "match_id", *REASONS[:-1],
    ))


def resolve_collisions(flags: DataFrame) -> DataFrame:
    """Add ``id_collision`` and ``accepted`` to per-replay flags.

    Among replays with no other reason, ids shared by two or more collide
    and all of them are rejected. An aggregate (partial, map-side) rather
    than a window keeps any one id from gathering its rows in one task.
    """
    clean = ~F.greatest(*[F.col(r) for r in REASONS[:-1]])
    shared = (
        flags.where(clean).groupBy("match_id").count()
        .where(F.col("count") > 1).select("match_id", F.lit(True).alias("shared"))
    )
    return (
        flags.join(shared, "match_id", "left")
        .withColumn(ID_COLLISION, clean & F.coalesce(F.col("shared"), F.lit(False)))
        .withColumn("accepted", ~F.greatest(*[F.col(r) for r in REASONS]))
        .select(
            "demo_key", "path", "tournament_id", "file_name", "date", "length",
            "map_name", "team1", "team2", "match_id", *REASONS, "accepted",
        )
    )


def reject_reasons() -> Column:
    """The reasons that apply to a replay, as an array of codes."""
    return F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in REASONS]))


def replay_rejects(status: DataFrame) -> DataFrame:
    """One row per (listed replay, reason) for every reason that applies."""
    return status.where(~F.col("accepted")).select("demo_key", F.explode(reject_reasons()).alias("reason"))


def accepted_keys(status: DataFrame) -> DataFrame:
    """Listed replays with no reject reason."""
    return status.where(F.col("accepted")).select("demo_key")


def matches(status: DataFrame) -> DataFrame:
    """One metadata row per accepted match."""
    return status.where(F.col("accepted")).select(
        "match_id", "tournament_id", "date", "team1", "team2", "map_name"
    )


def normalize_ticks(ticks: DataFrame, tick_facts: DataFrame) -> DataFrame:
    """Tick rows with equipment narrowed to 16 bits; overflowing replays left out."""
    bad = tick_facts.where(F.col("overflow")).select("demo_key")
    return ticks.join(bad, "demo_key", "left_anti").withColumn(
        "current_equip_value", F.col("current_equip_value").cast("smallint")
    )


def with_match_id(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep accepted replays only, drop ``demo_key``/``seq``, append ``match_id`` last.

    ``ids`` holds (demo_key, match_id) of accepted replays; the inner join
    removes every row of a rejected replay.
    """
    kept = [c for c in table.columns if c not in ("demo_key", "seq")]
    return table.join(ids, "demo_key").select(*[F.col(f"`{c}`") for c in kept], "match_id")


# Expected-result SQL (DuckDB) for the match-identity queries, over the raw tables
# registered as views under their own names. Tests compare the jobs with it.
# ``REPLAY_CTES`` is the shared WITH-list: listed files, teams, ids, rejects
# and accepted replays.
REPLAY_CTES = r"""
listed AS (
  SELECT demo_key, path, split_part(demo_key, '/', 1) AS tournament_id,
         substr(demo_key, instr(demo_key, '/') + 1) AS file_name,
         (modified_at AT TIME ZONE 'UTC') AS date, length
  FROM replay_files
  WHERE suffix(regexp_extract(path, '[^/]*$'), '.dem')
),
first_names AS (
  SELECT demo_key, team_clan_name AS clan, min(seq) AS first_seq
  FROM raw_ticks WHERE team_clan_name IS NOT NULL AND team_clan_name <> ''
  GROUP BY 1, 2
),
ranked_names AS (
  SELECT *, row_number() OVER (PARTITION BY demo_key ORDER BY first_seq) AS rn FROM first_names
),
teams AS (
  SELECT k.demo_key,
         max(CASE WHEN rn = 1 THEN clan END) AS team1,
         max(CASE WHEN rn = 2 THEN clan END) AS team2
  FROM (SELECT DISTINCT demo_key FROM raw_ticks) k LEFT JOIN ranked_names USING (demo_key)
  GROUP BY 1
),
ids AS (
  SELECT l.demo_key,
         l.tournament_id || '-' || f.map_name || '-' || t.team1 || '-vs-' || t.team2 || '-' ||
         lpad(CAST(CAST(('0x' || substr(sha256(l.demo_key), 1, 8)) AS UBIGINT) % 10000 AS VARCHAR), 4, '0') AS match_id
  FROM listed l LEFT JOIN replay_files f USING (demo_key) LEFT JOIN teams t USING (demo_key)
),
tick_facts AS (
  SELECT demo_key, count(*) AS n,
         bool_or(current_equip_value < -32768 OR current_equip_value > 32767) AS overflow
  FROM raw_ticks GROUP BY 1
),
freeze_sides AS (
  SELECT DISTINCT t.demo_key, t.side
  FROM raw_ticks t
  JOIN (SELECT DISTINCT demo_key, freeze_end FROM raw_rounds WHERE freeze_end IS NOT NULL) r
    ON t.demo_key = r.demo_key AND t.tick = r.freeze_end
),
flags AS (
  SELECT l.demo_key, i.match_id,
         (f.decoder_error IS NOT NULL OR f.map_name IS NULL) AS decode_error,
         (t.team2 IS NULL) AS teams_lt_2,
         coalesce(x.overflow, false) AS equip_overflow,
         (coalesce(x.n, 0) < 8) AS ticks_lt_8,
         NOT (l.demo_key IN (SELECT demo_key FROM freeze_sides WHERE side = 'ct')
              AND l.demo_key IN (SELECT demo_key FROM freeze_sides WHERE side = 't')) AS side_missing
  FROM listed l
  LEFT JOIN replay_files f USING (demo_key)
  LEFT JOIN teams t USING (demo_key)
  LEFT JOIN tick_facts x USING (demo_key)
  LEFT JOIN ids i USING (demo_key)
),
clean_flags AS (
  SELECT * FROM flags
  WHERE NOT (decode_error OR teams_lt_2 OR equip_overflow OR ticks_lt_8 OR side_missing)
),
rejects AS (
  SELECT demo_key, 'decode_error' AS reason FROM flags WHERE decode_error
  UNION ALL SELECT demo_key, 'teams_lt_2' FROM flags WHERE teams_lt_2
  UNION ALL SELECT demo_key, 'equip_overflow' FROM flags WHERE equip_overflow
  UNION ALL SELECT demo_key, 'ticks_lt_8' FROM flags WHERE ticks_lt_8
  UNION ALL SELECT demo_key, 'side_missing' FROM flags WHERE side_missing
  UNION ALL SELECT demo_key, 'id_collision' FROM clean_flags
    WHERE match_id IN (SELECT match_id FROM clean_flags GROUP BY 1 HAVING count(*) > 1)
),
accepted AS (
  SELECT demo_key FROM listed WHERE demo_key NOT IN (SELECT demo_key FROM rejects)
),
replay_info AS (
  SELECT l.demo_key, l.tournament_id, l.date, i.match_id, f.map_name, t.team1, t.team2
  FROM accepted a JOIN listed l USING (demo_key) JOIN ids i USING (demo_key)
  JOIN replay_files f USING (demo_key) JOIN teams t USING (demo_key)
)
"""

SCAN_REPLAYS_SQL = f"WITH {REPLAY_CTES} SELECT * FROM listed"
FIRST_N_REPLAYS_SQL = f"WITH {REPLAY_CTES} SELECT * FROM listed ORDER BY path LIMIT 10"
DISCOVER_TEAMS_SQL = f"WITH {REPLAY_CTES} SELECT demo_key, team1, team2 FROM teams"
MATCH_IDS_SQL = f"WITH {REPLAY_CTES} SELECT demo_key, match_id FROM ids"
REPLAY_REJECTS_SQL = f"WITH {REPLAY_CTES} SELECT demo_key, reason FROM rejects"
MATCHES_SQL = f"""WITH {REPLAY_CTES}
SELECT match_id, tournament_id, date, team1, team2, map_name FROM replay_info"""
NORMALIZE_TICKS_SQL = """
SELECT demo_key, seq, tick, round_num, side, name, steamid, team_clan_name,
       CAST(current_equip_value AS SMALLINT) AS current_equip_value, X, Y, Z, health
FROM raw_ticks
WHERE demo_key NOT IN (SELECT demo_key FROM raw_ticks
                       WHERE current_equip_value < -32768 OR current_equip_value > 32767)
"""
