"""Grenade tables: explosive grenades, smoke pops and flashbangs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylens.operators.combat import enemy_damage, events_of

SMOKE_RADIUS = 120.0
# Width of the time bins used to join explosions with live smokes. A smoke
# lasts about 1152 ticks, so it covers two or three bins.
SMOKE_BIN_TICKS = 1024


def smoke_pops(events: DataFrame, smokes: DataFrame, radius: float = SMOKE_RADIUS,
               bin_ticks: int = SMOKE_BIN_TICKS) -> DataFrame:
    """Distinct (replay, tick, thrower) of explosions inside a live smoke.

    Live means a known end tick and ``start_tick <= tick <= end_tick``;
    inside means strictly within ``radius`` in three dimensions. Rounds are
    not compared. This is a range join: each smoke is listed under every
    time bin it overlaps and explosions are equi-joined on (replay, bin), so
    an explosion is only tested against smokes alive near its tick instead
    of every smoke of its match.
    """
    blasts = events_of(events, "hegrenade_detonate").where(F.col("user_name").isNotNull()).select(
        "demo_key", "tick", "user_name", "x", "y", "z",
        F.floor(F.col("tick") / bin_ticks).cast("bigint").alias("bin"),
    )
    live = smokes.where(
        F.col("end_tick").isNotNull() & (F.col("end_tick") >= F.col("start_tick"))
    ).select(
        "demo_key",
        "start_tick",
        "end_tick",
        F.col("X").alias("smoke_x"),
        F.col("Y").alias("smoke_y"),
        F.col("Z").alias("smoke_z"),
        F.explode(
            F.sequence(
                F.floor(F.col("start_tick") / bin_ticks).cast("bigint"),
                F.floor(F.col("end_tick") / bin_ticks).cast("bigint"),
            )
        ).alias("bin"),
    )
    dx = F.col("x") - F.col("smoke_x")
    dy = F.col("y") - F.col("smoke_y")
    dz = F.col("z") - F.col("smoke_z")
    inside = (
        F.col("tick").between(F.col("start_tick"), F.col("end_tick"))
        & ((dx * dx + dy * dy + dz * dz) < F.lit(radius * radius))
    )
    return (
        blasts.join(live, ["demo_key", "bin"])
        .where(inside)
        .select("demo_key", "tick", "user_name")
        .distinct()
    )


def he_grenades(events: DataFrame, smokes: DataFrame, radius: float = SMOKE_RADIUS) -> DataFrame:
    """Each explosive grenade with its enemy damage and whether it popped a smoke.

    The smoke flag belongs to (replay, tick, thrower): detonations sharing
    that key share it, and a null thrower is never flagged.
    """
    damage = enemy_damage(events_of(events, "player_hurt"), weapon="hegrenade")
    popped = smoke_pops(events, smokes, radius).withColumn("smoke_popped", F.lit(True))
    return (
        events_of(events, "hegrenade_detonate")
        .select("demo_key", "tick", "user_name", "total_rounds_played", "x", "y", "z")
        .join(damage, ["demo_key", "tick", "user_name"], "left")
        .join(popped, ["demo_key", "tick", "user_name"], "left")
        .select(
            "demo_key",
            (F.col("total_rounds_played") + 1).alias("round_num"),
            "tick",
            F.col("user_name").alias("thrower_name"),
            F.coalesce(F.col("damage_dealt"), F.lit(0).cast("bigint")).alias("damage_dealt"),
            F.coalesce(F.col("smoke_popped"), F.lit(False)).alias("smoke_popped"),
            F.col("x").alias("detonation_x"),
            F.col("y").alias("detonation_y"),
            F.col("z").alias("detonation_z"),
        )
    )


def flashbangs(events: DataFrame) -> DataFrame:
    """Each flashbang explosion with its round, thrower and position."""
    return events_of(events, "flashbang_detonate").select(
        "demo_key",
        (F.col("total_rounds_played") + 1).alias("round_num"),
        "tick",
        F.col("user_name").alias("thrower_name"),
        F.col("x").alias("detonation_x"),
        F.col("y").alias("detonation_y"),
        F.col("z").alias("detonation_z"),
    )


# Expected-result SQL (DuckDB) for the grenade queries, over the raw tables. The
# smoke test is written as a plain theta join, the brute-force form.
SMOKE_POPS_SQL = """
SELECT DISTINCT h.demo_key, h.tick, h.user_name
FROM raw_game_events h JOIN raw_smokes s ON h.demo_key = s.demo_key
WHERE h.event_name = 'hegrenade_detonate' AND h.user_name IS NOT NULL
  AND s.end_tick IS NOT NULL AND h.tick BETWEEN s.start_tick AND s.end_tick
  AND (h.x - s.X) * (h.x - s.X) + (h.y - s.Y) * (h.y - s.Y) + (h.z - s.Z) * (h.z - s.Z) < 14400
"""
HE_GRENADES_SQL = f"""
WITH dmg AS (
  SELECT demo_key, tick, attacker_name, sum(dmg_health) AS damage
  FROM raw_game_events
  WHERE event_name = 'player_hurt' AND weapon = 'hegrenade' AND attacker_team_name IS NOT NULL
    AND user_team_name IS NOT NULL AND attacker_team_name <> user_team_name
  GROUP BY 1, 2, 3
),
pops AS ({SMOKE_POPS_SQL})
SELECT h.demo_key, h.total_rounds_played + 1 AS round_num, h.tick, h.user_name AS thrower_name,
       CAST(coalesce(d.damage, 0) AS BIGINT) AS damage_dealt, (p.tick IS NOT NULL) AS smoke_popped,
       h.x AS detonation_x, h.y AS detonation_y, h.z AS detonation_z
FROM raw_game_events h
LEFT JOIN dmg d ON d.demo_key = h.demo_key AND d.tick = h.tick AND d.attacker_name = h.user_name
LEFT JOIN pops p ON p.demo_key = h.demo_key AND p.tick = h.tick AND p.user_name = h.user_name
WHERE h.event_name = 'hegrenade_detonate'
"""
FLASHBANGS_SQL = """
SELECT demo_key, total_rounds_played + 1 AS round_num, tick, user_name AS thrower_name,
       x AS detonation_x, y AS detonation_y, z AS detonation_z
FROM raw_game_events WHERE event_name = 'flashbang_detonate'
"""
