"""A small hand-made match (made up for the tests) as raw relations.

Rows are given as CSV text; ``seq`` is the row position and every relation
gets the same ``demo_key`` unless another key is asked for. ``NULL`` is a
null and an empty field is the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KEY = "cup-1/golden.dem"

TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
         "double": T.DoubleType(), "boolean": T.BooleanType()}


def frame(spark: SparkSession, text: str, types: dict[str, str], key: str = KEY) -> DataFrame:
    lines = [line for line in text.strip().splitlines()]
    header = lines[0].split(",")
    fields = [T.StructField("demo_key", T.StringType()), T.StructField("seq", T.LongType())]
    fields += [T.StructField(c, TYPES[types[c]]) for c in header]
    rows = []
    for i, line in enumerate(lines[1:]):
        values = []
        for c, raw in zip(header, line.split(",")):
            kind = types[c]
            if raw == "NULL":
                values.append(None)
            elif kind in ("bigint", "int"):
                values.append(int(raw))
            elif kind == "double":
                values.append(float(raw))
            elif kind == "boolean":
                values.append(raw == "true")
            else:
                values.append(raw)
        rows.append((key, i, *values))
    return spark.createDataFrame(rows, T.StructType(fields))


TICKS = """tick,round_num,side,name,team_clan_name,current_equip_value
100,1,ct,a1,Alpha,800
100,1,ct,a2,Alpha,850
100,1,ct,a3,Alpha,700
100,1,ct,a4,Alpha,1000
100,1,ct,a5,Alpha,650
100,1,t,b1,Bravo,900
100,1,t,b2,Bravo,800
100,1,t,b3,Bravo,200
101,1,ct,a1,Alpha,9999
1100,12,ct,a1,Alpha,5000
1100,12,t,b1,Bravo,NULL
2100,13,t,a1,Alpha,4200
2101,13,ct,b1,,100
2102,13,ct,b2,NULL,100"""
TICK_TYPES = {"tick": "bigint", "round_num": "bigint", "side": "string", "name": "string",
              "team_clan_name": "string", "current_equip_value": "int"}

ROUNDS = """round_num,start,freeze_end,winner,bomb_plant,bomb_site
1,0,100,ct,500,stale
12,1000,1100,t,NULL,stale
13,2000,2100,t,2500,stale
14,3000,NULL,NULL,3500,stale"""
ROUND_TYPES = {"round_num": "bigint", "start": "bigint", "freeze_end": "bigint", "winner": "string",
               "bomb_plant": "bigint", "bomb_site": "string"}

KILLS = """round_num,tick,attacker_name,victim_name,victim_side
1,300,a1,b1,t
1,300,b2,a2,ct
1,400,a1,b2,t
12,1050,NULL,a3,ct
12,1200,b1,x9,NULL
14,3200,b1,a1,t"""
KILL_TYPES = {"round_num": "bigint", "tick": "bigint", "attacker_name": "string", "victim_name": "string",
              "victim_side": "string"}

# Game events, all with the same columns; absent values are null.
EVENT_COLUMNS = ["event_name", "tick", "total_rounds_played", "user_name", "user_team_name", "user_side",
                 "user_place", "attacker_name", "attacker_team_name", "weapon", "dmg_health", "x", "y", "z"]
EVENT_TYPES = {"event_name": "string", "tick": "bigint", "total_rounds_played": "bigint", "user_name": "string",
               "user_team_name": "string", "user_side": "string", "user_place": "string",
               "attacker_name": "string", "attacker_team_name": "string", "weapon": "string",
               "dmg_health": "bigint", "x": "double", "y": "double", "z": "double"}


def _event(name, tick, rounds="NULL", user="NULL", user_team="NULL", side="NULL", place="NULL",
           attacker="NULL", attacker_team="NULL", weapon="NULL", dmg="NULL", x="NULL", y="NULL", z="NULL"):
    return ",".join(str(v) for v in (name, tick, rounds, user, user_team, side, place, attacker,
                                     attacker_team, weapon, dmg, x, y, z))


EVENTS = "\n".join([",".join(EVENT_COLUMNS)] + [
    _event("bomb_planted", 500, side="t", place="BombsiteB"),
    _event("bomb_planted", 500, side="t", place="BombsiteB"),
    _event("bomb_planted", 500, side="t", place="BombsiteA"),
    _event("bomb_planted", 999, side="t", place="Mid"),
    _event("bomb_planted", 2500, side="t", place="BombsiteB"),
    _event("bomb_planted", 2500, side="t", place="BombsiteA"),
    _event("bomb_planted", 3500, side="ct", place="BombsiteA"),
    _event("weapon_fire", 300, 0, "a1", weapon="ak47"),
    _event("weapon_fire", 310, 0, "a1", weapon="ak47"),
    _event("weapon_fire", 320, 0, "b2", weapon="glock"),
    _event("weapon_fire", 600, 0, "a2", weapon="m4a1"),
    _event("player_hurt", 300, attacker="a1", attacker_team="ct", user_team="t", weapon="ak47", dmg=27),
    _event("player_hurt", 300, attacker="a1", attacker_team="ct", user_team="t", weapon="ak47", dmg=73),
    _event("player_hurt", 310, attacker="a1", attacker_team="ct", user_team="ct", weapon="ak47", dmg=11),
    _event("player_hurt", 320, attacker="b2", attacker_team="NULL", user_team="ct", weapon="glock", dmg=9),
    _event("player_hurt", 600, attacker="a2", attacker_team="ct", user_team="t", weapon="hegrenade", dmg=40),
    _event("player_hurt", 600, attacker="a2", attacker_team="ct", user_team="t", weapon="hegrenade", dmg=15),
    _event("player_hurt", 600, attacker="a2", attacker_team="ct", user_team="ct", weapon="hegrenade", dmg=8),
    _event("player_hurt", 700, attacker="a3", attacker_team="ct", user_team="t", weapon="inferno", dmg=5),
    _event("hegrenade_detonate", 600, 0, "a2", x=50.0, y=0.0, z=0.0),
    _event("hegrenade_detonate", 660, 0, "b2", x=0.0, y=0.0, z=0.0),
    _event("hegrenade_detonate", 660, 0, "b2", x=900.0, y=0.0, z=0.0),
    _event("hegrenade_detonate", 660, 0, "NULL", x=0.0, y=0.0, z=0.0),
    _event("hegrenade_detonate", 700, 0, "a3", x=0.0, y=0.0, z=119.0),
    _event("hegrenade_detonate", 700, 0, "a4", x=0.0, y=120.0, z=0.0),
    _event("hegrenade_detonate", 701, 0, "a5", x=0.0, y=0.0, z=0.0),
    _event("hegrenade_detonate", 850, 0, "b1", x=0.0, y=0.0, z=0.0),
    _event("flashbang_detonate", 1150, 11, "b3", x=1.5, y=2.5, z=3.5),
])

STATE = """tick,name,accuracy_penalty,flash_duration,is_airborne
300,a1,0.25,0.0,false
310,a1,0.5,1.5,true
600,a2,0.0,0.0,false"""
STATE_TYPES = {"tick": "bigint", "name": "string", "accuracy_penalty": "double", "flash_duration": "double",
               "is_airborne": "boolean"}

SMOKES = """start_tick,end_tick,X,Y,Z
590,650,10.0,0.0,0.0
600,700,0.0,0.0,0.0
800,NULL,0.0,0.0,0.0"""
SMOKE_TYPES = {"start_tick": "bigint", "end_tick": "bigint", "X": "double", "Y": "double", "Z": "double"}


# Kill columns the logic never reads, filled with nulls.
KILL_PADDING = {
    "attacker_team_clan_name": "string", "attacker_side": "string", "attacker_place": "string",
    "attacker_X": "double", "attacker_Y": "double", "attacker_Z": "double", "weapon": "string",
    "victim_place": "string", "victim_X": "double", "victim_Y": "double", "victim_Z": "double",
}


def pad(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    from pyspark.sql import functions as F

    for name, kind in columns.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(TYPES[kind]))
    return df


def golden(spark: SparkSession, key: str = KEY) -> dict[str, DataFrame]:
    return {
        "raw_ticks": frame(spark, TICKS, TICK_TYPES, key),
        "raw_rounds": frame(spark, ROUNDS, ROUND_TYPES, key),
        "raw_kills": pad(frame(spark, KILLS, KILL_TYPES, key), KILL_PADDING),
        "raw_game_events": frame(spark, EVENTS, EVENT_TYPES, key),
        "raw_player_state": frame(spark, STATE, STATE_TYPES, key),
        "raw_smokes": frame(spark, SMOKES, SMOKE_TYPES, key),
    }
