"""Raw relation names, the columns the jobs need, and the drop lists.

A decoded replay is a set of relations keyed by ``demo_key`` (tournament
folder / file name) and ``seq`` (row position within the replay and
relation). Only the columns named here are required; any other decoder
column passes through the cleaned tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TABLES = (
    "replay_files",
    "raw_rounds",
    "raw_ticks",
    "raw_kills",
    "raw_damages",
    "raw_bomb",
    "raw_infernos",
    "raw_smokes",
    "raw_game_events",
    "raw_player_state",
)

# Columns removed before storing each event table (decoder bookkeeping and
# values the analysis tables never read).
KILLS_DROP = [
    "assister_X", "assister_Y", "assister_Z", "assister_health",
    "assister_place", "assister_team_clan_name",
    "assister_current_equip_value",
    "assister_steamid",
    "attacker_current_equip_value", "ct_side", "noreplay",
    "victim_current_equip_value", "weapon_fauxitemid", "weapon_itemid",
    "weapon_originalowner_xuid", "wipe", "attacker_steamid", "victim_steamid",
    "dominated", "revenge", "t_team_clan_name", "t_side", "ct_team_clan_name",
    "victim_side", "attacker_side", "assister_side",
]
DAMAGES_DROP = [
    "armor", "attacker_current_equip_value", "ct_side",
    "t_team_clan_name", "ct_team_clan_name", "t_side",
    "victim_current_equip_value", "attacker_steamid", "victim_steamid",
]
INFERNOS_DROP = ["thrower_current_equip_value", "thrower_health", "entity_id", "thrower_steamid"]
SMOKES_DROP = ["thrower_current_equip_value", "thrower_health", "thrower_steamid"]
# Configured for bomb events but deliberately not applied: steamid is kept.
BOMB_EVENTS_DROP: list[str] = []

# Type classes a required column may have.
INTEGER = "integer"
NUMERIC = "numeric"
TEXT = "text"
TIMESTAMP = "timestamp"
BOOLEAN = "boolean"
ANY = "any"

_TICK_FIELDS = {"seq": INTEGER, "tick": INTEGER, "round_num": INTEGER}

def _kind(column: str) -> str:
    """Type that a column which no job reads must still have: coordinates are numbers, names are text."""
    return NUMERIC if column.endswith(("_X", "_Y", "_Z")) else TEXT if column.endswith("_name") else ANY


REQUIRED: dict[str, dict[str, str]] = {
    "replay_files": {
        "demo_key": TEXT, "path": TEXT, "modified_at": TIMESTAMP,
        "map_name": TEXT, "decoder_error": TEXT,
    },
    "raw_rounds": {
        "round_num": INTEGER, "start": INTEGER, "freeze_end": INTEGER,
        "winner": TEXT, "bomb_plant": INTEGER, "bomb_site": TEXT,
    },
    "raw_ticks": {
        **_TICK_FIELDS, "side": TEXT, "name": TEXT, "team_clan_name": TEXT,
        "current_equip_value": INTEGER,
    },
    "raw_kills": {
        **_TICK_FIELDS, "weapon": TEXT,
        "attacker_name": TEXT, "attacker_side": TEXT, "attacker_team_clan_name": TEXT,
        "attacker_place": TEXT, "attacker_X": NUMERIC, "attacker_Y": NUMERIC, "attacker_Z": NUMERIC,
        "victim_name": TEXT, "victim_side": TEXT, "victim_place": TEXT,
        "victim_X": NUMERIC, "victim_Y": NUMERIC, "victim_Z": NUMERIC,
        **{c: _kind(c) for c in KILLS_DROP if c not in ("attacker_side", "victim_side")},
    },
    "raw_damages": {c: _kind(c) for c in DAMAGES_DROP},
    "raw_infernos": {c: _kind(c) for c in INFERNOS_DROP},
    "raw_smokes": {
        **{c: _kind(c) for c in SMOKES_DROP},
        "start_tick": INTEGER, "end_tick": INTEGER, "X": NUMERIC, "Y": NUMERIC, "Z": NUMERIC,
    },
    "raw_bomb": {},
    "raw_game_events": {
        "event_name": TEXT, "seq": INTEGER, "tick": INTEGER, "total_rounds_played": INTEGER,
        "user_name": TEXT, "user_team_name": TEXT, "user_side": TEXT, "user_place": TEXT,
        "attacker_name": TEXT, "attacker_team_name": TEXT, "weapon": TEXT,
        "dmg_health": INTEGER, "x": NUMERIC, "y": NUMERIC, "z": NUMERIC,
    },
    "raw_player_state": {
        "tick": INTEGER, "name": TEXT, "accuracy_penalty": NUMERIC,
        "flash_duration": NUMERIC, "is_airborne": ANY,
    },
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def _type_ok(dtype: T.DataType, kind: str) -> bool:
    if kind == INTEGER:
        return isinstance(dtype, _INTEGRAL)
    if kind == NUMERIC:
        return isinstance(dtype, _NUMERIC)
    if kind == TEXT:
        return isinstance(dtype, T.StringType)
    if kind == TIMESTAMP:
        return isinstance(dtype, (T.TimestampType, T.TimestampNTZType))
    if kind == BOOLEAN:
        return isinstance(dtype, T.BooleanType)
    return True


def schema_problems(schemas: dict[str, T.StructType]) -> list[tuple[str, str, str]]:
    """(table, column, 'missing' | 'type') for each unmet requirement.

    Works on schemas only, so it costs no Spark job. Names match exactly,
    case included.
    """
    problems = []
    for table, needed in REQUIRED.items():
        fields = {f.name: f.dataType for f in schemas[table].fields} if table in schemas else {}
        for column, kind in needed.items():
            if column not in fields:
                problems.append((table, column, "missing"))
            elif not _type_ok(fields[column], kind):
                problems.append((table, column, "type"))
    return problems


PROBLEM_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("problem", T.StringType()),
])


def validate_raw_schemas(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per required column missing from its table or of an unusable type."""
    rows = schema_problems({name: df.schema for name, df in tables.items()})
    # Built from literals on the JVM side: a Python-list frame would start
    # Python workers just to return a handful of rows.
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast("string").alias(f.name) for f in PROBLEM_SCHEMA.fields])
    structs = [F.struct(*[F.lit(v).alias(f.name) for v, f in zip(row, PROBLEM_SCHEMA.fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


class RawSchemaError(ValueError):
    """Raised before any work when a raw table lacks a required column."""


def require_valid(tables: dict[str, DataFrame]) -> None:
    problems = schema_problems({name: df.schema for name, df in tables.items()})
    if problems:
        listed = ", ".join(f"{t}.{c} ({p})" for t, c, p in problems)
        raise RawSchemaError(f"raw tables do not meet the required schema: {listed}")


def drop_strict(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop exactly these columns; a listed column that is absent is an error.

    Spark's ``drop`` silently ignores unknown names, so the check is explicit
    and compares names case-sensitively.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise RawSchemaError(f"columns to drop are missing: {missing}")
    gone = set(columns)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in gone])
