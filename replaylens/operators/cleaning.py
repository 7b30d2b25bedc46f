"""Cleaned event tables: raw relations minus the configured drop lists.

Drops are strict: a listed column missing from the input is an error raised
while the plan is built, before any Spark job runs. Unlisted decoder columns
pass through unchanged and verbatim repeats stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from replaylens.sources.schemas import (
    BOMB_EVENTS_DROP,
    DAMAGES_DROP,
    INFERNOS_DROP,
    KILLS_DROP,
    SMOKES_DROP,
    drop_strict,
)


def clean_kills(kills: DataFrame, drop: list[str] = KILLS_DROP) -> DataFrame:
    return drop_strict(kills, drop)


def clean_damages(damages: DataFrame, drop: list[str] = DAMAGES_DROP) -> DataFrame:
    return drop_strict(damages, drop)


def clean_infernos(infernos: DataFrame, drop: list[str] = INFERNOS_DROP) -> DataFrame:
    return drop_strict(infernos, drop)


def clean_smokes(smokes: DataFrame, drop: list[str] = SMOKES_DROP) -> DataFrame:
    """Smokes that never ended stay."""
    return drop_strict(smokes, drop)


def clean_bomb_events(bomb: DataFrame, drop: list[str] = BOMB_EVENTS_DROP) -> DataFrame:
    """Bomb events pass through; ``steamid`` stays unless a caller lists it."""
    return drop_strict(bomb, drop)


def _exclude_sql(table: str, columns: list[str]) -> str:
    if not columns:
        return f"SELECT * FROM {table}"
    return f"SELECT * EXCLUDE ({', '.join(columns)}) FROM {table}"


# Expected-result SQL (DuckDB) for the cleaned tables.
CLEAN_KILLS_SQL = _exclude_sql("raw_kills", KILLS_DROP)
CLEAN_DAMAGES_SQL = _exclude_sql("raw_damages", DAMAGES_DROP)
CLEAN_INFERNOS_SQL = _exclude_sql("raw_infernos", INFERNOS_DROP)
CLEAN_SMOKES_SQL = _exclude_sql("raw_smokes", SMOKES_DROP)
CLEAN_BOMB_EVENTS_SQL = _exclude_sql("raw_bomb", BOMB_EVENTS_DROP)
