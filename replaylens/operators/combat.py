"""Kill and shot tables: players alive, opening kills, shots with state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaylens.functions.columns import opposing
from replaylens.operators.matches import key_bits

TEAM_SIZE = 5

EVENT_TYPES = ("weapon_fire", "player_hurt", "hegrenade_detonate", "flashbang_detonate", "bomb_planted")
EVENT_COLUMNS = [
    "demo_key", "seq", "tick", "total_rounds_played", "user_name", "user_team_name",
    "user_side", "user_place", "attacker_name", "attacker_team_name", "weapon",
    "dmg_health", "x", "y", "z",
]

ENTRY_KILL_COLUMNS = [
    "demo_key", "round_num", "attacker_team_clan_name", "attacker_side", "attacker_name",
    "attacker_place", "attacker_X", "attacker_Y", "attacker_Z", "weapon", "victim_name",
    "victim_place", "victim_X", "victim_Y", "victim_Z", "tick",
]


def events_of(events: DataFrame, name: str) -> DataFrame:
    """Raw game-event rows of one type, all columns."""
    return events.where(F.col("event_name") == name)


def select_events(events: DataFrame, name: str = "player_hurt") -> DataFrame:
    """One event type with its properties; an absent type simply gives no rows."""
    if name not in EVENT_TYPES:
        raise ValueError(f"unknown event type {name!r}; expected one of {EVENT_TYPES}")
    return events_of(events, name).select(*EVENT_COLUMNS)


def kill_states(kills: DataFrame, team_size: int = TEAM_SIZE) -> DataFrame:
    """Players alive per side right after each kill row, in kill order.

    The running count advances row by row (a ROWS frame over tick, then
    seq), so two deaths on one tick give two rows; ``pos`` is the row's
    place in that order within its round. Other or null victim sides lower
    nothing; counts are not clamped.
    """
    running = (
        Window.partitionBy("demo_key", "round_num")
        .orderBy("tick", "seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    side = F.col("victim_side")

    def alive(code: str):
        died = F.sum(F.when(side == code, 1).otherwise(0)).over(running)
        return (F.lit(team_size) - died).cast("int")

    return kills.select(
        "demo_key",
        F.col("round_num").cast("bigint").alias("round_num"),
        F.col("tick").cast("bigint").alias("tick"),
        "seq",
        F.count(F.lit(1)).over(running).alias("pos"),
        alive("ct").alias("ct_alive"),
        alive("t").alias("t_alive"),
    )


def game_state(rounds: DataFrame, kills: DataFrame, team_size: int = TEAM_SIZE) -> DataFrame:
    """Players alive per side at each round start and after each death."""
    starts = rounds.select(
        "demo_key",
        F.col("round_num").cast("bigint").alias("round_num"),
        F.col("start").cast("bigint").alias("tick"),
        F.lit(team_size).alias("ct_alive"),
        F.lit(team_size).alias("t_alive"),
    )
    deaths = kill_states(kills, team_size).select("demo_key", "round_num", "tick", "ct_alive", "t_alive")
    return starts.unionByName(deaths)


def opening_kills(kills: DataFrame) -> DataFrame:
    """The earliest kill row of each (replay, round), ties to the smallest seq.

    Planned as a partial group limit before the shuffle, so a round never
    sends more than one row per map task.
    """
    order = Window.partitionBy("demo_key", "round_num").orderBy("tick", "seq")
    return kills.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") == 1).drop("_pos")


def entry_kills(kills: DataFrame, rounds: DataFrame) -> DataFrame:
    """First kill of each round and how many ticks after freeze end it came."""
    first = opening_kills(kills).select(*ENTRY_KILL_COLUMNS)
    freeze = rounds.select("demo_key", "round_num", "freeze_end")
    return first.join(freeze, ["demo_key", "round_num"], "left").select(
        *ENTRY_KILL_COLUMNS,
        "freeze_end",
        (F.col("tick") - F.col("freeze_end")).alias("ticks_after_freeze"),
    )


def player_state_at_shots(state: DataFrame, events: DataFrame) -> DataFrame:
    """Player state rows only on ticks where someone fired.

    There are far more state rows than ticks with a shot, so each task keeps
    its ticks in a hash table and lets the state rows pass by unsorted.
    """
    fire_ticks = events_of(events, "weapon_fire").select("demo_key", "tick").hint("shuffle_hash")
    return state.join(fire_ticks, ["demo_key", "tick"], "left_semi").select(
        "demo_key", "seq", "tick", "name", "accuracy_penalty", "flash_duration", "is_airborne"
    )


def enemy_damage(hurts: DataFrame, weapon: str | None = None) -> DataFrame:
    """Damage each attacker dealt to enemies, per (replay, tick, attacker name).

    A hit counts when both team names are known and differ. Summed before any
    join, so it fixes the grain of the later left joins.
    """
    hits = hurts.where(opposing("attacker_team_name", "user_team_name"))
    if weapon is not None:
        hits = hits.where(F.col("weapon") == weapon)
    return hits.groupBy("demo_key", "tick", F.col("attacker_name").alias("user_name")).agg(
        F.sum("dmg_health").cast("bigint").alias("damage_dealt")
    )


def shots(events: DataFrame, state: DataFrame) -> DataFrame:
    """Each shot with the shooter's state on that tick and same-tick enemy damage.

    Both lookups join on (replay, tick, name), so all three inputs are
    shuffled once on the same keys. Most states of players who did not fire are
    left out before that. No weapon filter: grenade damage on the tick counts, and
    two shots on one tick each get the full sum.
    """
    fires = events_of(events, "weapon_fire")
    shooter = state.select(
        "demo_key", "tick", F.col("name").alias("user_name"),
        "accuracy_penalty", "flash_duration", "is_airborne",
    )
    table, word, likely = key_bits(fires, "demo_key", F.col("tick").try_cast("bigint"), "user_name")
    shooter = shooter.join(F.broadcast(table), (word == F.col("_word")) & likely, "left_semi")
    damage = enemy_damage(events_of(events, "player_hurt"))
    return (
        fires.select("demo_key", "tick", "user_name", "total_rounds_played", "weapon")
        .join(shooter, ["demo_key", "tick", "user_name"], "left")
        .join(damage, ["demo_key", "tick", "user_name"], "left")
        .select(
            "demo_key",
            (F.col("total_rounds_played") + 1).alias("round_num"),
            "tick",
            "user_name",
            "accuracy_penalty",
            "flash_duration",
            F.col("is_airborne").alias("inair"),
            "weapon",
            F.coalesce(F.col("damage_dealt"), F.lit(0).cast("bigint")).alias("damage_dealt"),
        )
    )


# Expected-result SQL (DuckDB) for the kill and shot queries, over the raw tables.
GAME_STATE_SQL = """
SELECT demo_key, CAST(round_num AS BIGINT) AS round_num, CAST(start AS BIGINT) AS tick,
       5 AS ct_alive, 5 AS t_alive
FROM raw_rounds
UNION ALL
SELECT demo_key, round_num, tick,
       CAST(5 - sum(CASE WHEN victim_side = 'ct' THEN 1 ELSE 0 END) OVER w AS INTEGER),
       CAST(5 - sum(CASE WHEN victim_side = 't' THEN 1 ELSE 0 END) OVER w AS INTEGER)
FROM raw_kills
WINDOW w AS (PARTITION BY demo_key, round_num ORDER BY tick, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
ENTRY_KILLS_SQL = """
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY demo_key, round_num ORDER BY tick, seq) AS pos
    FROM raw_kills) WHERE pos = 1
)
SELECT k.demo_key, k.round_num, k.attacker_team_clan_name, k.attacker_side, k.attacker_name,
       k.attacker_place, k.attacker_X, k.attacker_Y, k.attacker_Z, k.weapon, k.victim_name,
       k.victim_place, k.victim_X, k.victim_Y, k.victim_Z, k.tick, r.freeze_end,
       k.tick - r.freeze_end AS ticks_after_freeze
FROM firsts k LEFT JOIN raw_rounds r ON k.demo_key = r.demo_key AND k.round_num = r.round_num
"""
SELECT_EVENTS_SQL = """
SELECT demo_key, seq, tick, total_rounds_played, user_name, user_team_name, user_side, user_place,
       attacker_name, attacker_team_name, weapon, dmg_health, x, y, z
FROM raw_game_events WHERE event_name = 'player_hurt'
"""
PLAYER_STATE_AT_SHOTS_SQL = """
SELECT demo_key, seq, tick, name, accuracy_penalty, flash_duration, is_airborne
FROM raw_player_state s
WHERE EXISTS (SELECT 1 FROM raw_game_events e
              WHERE e.event_name = 'weapon_fire' AND e.demo_key = s.demo_key AND e.tick = s.tick)
"""
SHOTS_SQL = """
WITH dmg AS (
  SELECT demo_key, tick, attacker_name, sum(dmg_health) AS damage
  FROM raw_game_events
  WHERE event_name = 'player_hurt' AND attacker_team_name IS NOT NULL
    AND user_team_name IS NOT NULL AND attacker_team_name <> user_team_name
  GROUP BY 1, 2, 3
)
SELECT f.demo_key, f.total_rounds_played + 1 AS round_num, f.tick, f.user_name,
       s.accuracy_penalty, s.flash_duration, s.is_airborne AS inair, f.weapon,
       CAST(coalesce(d.damage, 0) AS BIGINT) AS damage_dealt
FROM raw_game_events f
LEFT JOIN raw_player_state s ON s.demo_key = f.demo_key AND s.tick = f.tick AND s.name = f.user_name
LEFT JOIN dmg d ON d.demo_key = f.demo_key AND d.tick = f.tick AND d.attacker_name = f.user_name
WHERE f.event_name = 'weapon_fire'
"""
