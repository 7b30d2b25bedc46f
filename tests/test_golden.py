"""The hand-made match: worked-out rows for each operator, and its variants."""

import pytest
from pyspark.sql import functions as F

from replaylens.operators import combat as K
from replaylens.operators import grenades as G
from replaylens.operators import matches as M
from replaylens.operators import rounds as R
from tests.golden import KEY, golden


@pytest.fixture(scope="module")
def g(spark):
    return golden(spark)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_teams(g):
    teams = M.discover_teams(M.tick_summary(g["raw_ticks"]))
    assert rows(teams, "team1", "team2") == [("Alpha", "Bravo")]


def test_rounds(g):
    ticks, rounds = g["raw_ticks"], g["raw_rounds"]
    plants = K.events_of(g["raw_game_events"], "bomb_planted")
    out = R.enriched_rounds(rounds, R.winner_anchors(ticks), M.freeze_equipment(ticks, rounds), plants)
    assert rows(out, "round_num", "winner_team_name", "ct_equip_value", "t_equip_value", "bomb_site") == sorted([
        (1, "Alpha", 4000, 1900, "BombsiteB"),
        (12, "Bravo", 5000, 0, None),
        (13, "Alpha", None, 4200, "BombsiteA"),
        (14, "Bravo", None, None, None),
    ], key=repr)


def test_entry_kills(g):
    out = K.entry_kills(g["raw_kills"], g["raw_rounds"])
    assert rows(out, "round_num", "attacker_name", "victim_name", "tick", "freeze_end", "ticks_after_freeze") == sorted([
        (1, "a1", "b1", 300, 100, 200),
        (12, None, "a3", 1050, 1100, -50),
        (14, "b1", "a1", 3200, None, None),
    ], key=repr)


def test_game_state_counts_row_by_row(g):
    out = K.game_state(g["raw_rounds"], g["raw_kills"])
    assert rows(out, "round_num", "tick", "ct_alive", "t_alive") == sorted([
        (1, 0, 5, 5), (1, 300, 5, 4), (1, 300, 4, 4), (1, 400, 4, 3),
        (12, 1000, 5, 5), (12, 1050, 4, 5), (12, 1200, 4, 5),
        (13, 2000, 5, 5), (14, 3000, 5, 5), (14, 3200, 5, 4),
    ], key=repr)


def test_shots(g):
    out = K.shots(g["raw_game_events"], g["raw_player_state"])
    assert rows(out, "round_num", "tick", "user_name", "accuracy_penalty", "flash_duration", "inair", "weapon",
                "damage_dealt") == sorted([
        (1, 300, "a1", 0.25, 0.0, False, "ak47", 100),
        (1, 310, "a1", 0.5, 1.5, True, "ak47", 0),
        (1, 320, "b2", None, None, None, "glock", 0),
        (1, 600, "a2", 0.0, 0.0, False, "m4a1", 55),
    ], key=repr)


def test_he_grenades_and_smoke_pops(g):
    out = G.he_grenades(g["raw_game_events"], g["raw_smokes"])
    assert rows(out, "round_num", "tick", "thrower_name", "damage_dealt", "smoke_popped", "detonation_x",
                "detonation_y", "detonation_z") == sorted([
        (1, 600, "a2", 55, True, 50.0, 0.0, 0.0),
        (1, 660, "b2", 0, True, 0.0, 0.0, 0.0),
        (1, 660, "b2", 0, True, 900.0, 0.0, 0.0),
        (1, 660, None, 0, False, 0.0, 0.0, 0.0),
        (1, 700, "a3", 0, True, 0.0, 0.0, 119.0),
        (1, 700, "a4", 0, False, 0.0, 120.0, 0.0),
        (1, 701, "a5", 0, False, 0.0, 0.0, 0.0),
        (1, 850, "b1", 0, False, 0.0, 0.0, 0.0),
    ], key=repr)


def test_flashbangs(g):
    out = G.flashbangs(g["raw_game_events"])
    assert rows(out, "round_num", "tick", "thrower_name", "detonation_x", "detonation_y", "detonation_z") == [
        (12, 1150, "b3", 1.5, 2.5, 3.5)]


# -- variants -------------------------------------------------------------------
def test_a_copy_under_another_key_gives_the_same_rows_per_key(spark, g):
    copy = golden(spark, "cup-2/golden.dem")
    both = {k: g[k].unionByName(copy[k]) for k in g}
    out = K.game_state(both["raw_rounds"], both["raw_kills"])
    alone = K.game_state(g["raw_rounds"], g["raw_kills"])
    for key in (KEY, "cup-2/golden.dem"):
        assert rows(out.where(F.col("demo_key") == key), "round_num", "tick", "ct_alive", "t_alive") == \
            rows(alone, "round_num", "tick", "ct_alive", "t_alive")
    pops = G.he_grenades(both["raw_game_events"], both["raw_smokes"])
    assert pops.where("smoke_popped").count() == 2 * 4


def test_without_smokes_nothing_is_popped(g):
    out = G.he_grenades(g["raw_game_events"], g["raw_smokes"].limit(0))
    assert out.where("smoke_popped").count() == 0 and out.count() == 8


def test_without_plant_events_sites_are_null(g):
    events = g["raw_game_events"].where(F.col("event_name") != "bomb_planted")
    sites = R.round_bomb_site(g["raw_rounds"], K.events_of(events, "bomb_planted"))
    assert {r.bomb_site for r in sites.collect()} == {None}


def test_a_repeated_state_row_repeats_the_shot(spark, g):
    state = g["raw_player_state"].unionByName(g["raw_player_state"].where(F.col("tick") == 300).withColumn("seq", F.lit(9).cast("bigint")))
    assert K.shots(g["raw_game_events"], state).where(F.col("tick") == 300).count() == 2


def test_six_deaths_go_below_zero(spark, g):
    extra = spark.createDataFrame(
        [(KEY, 100 + i, 1, 500 + i, "b1", f"a{i}", "ct") for i in range(6)],
        "demo_key string, seq bigint, round_num bigint, tick bigint, attacker_name string, victim_name string, victim_side string",
    )
    out = K.game_state(g["raw_rounds"], extra)
    assert min(r.ct_alive for r in out.collect()) == -1


@pytest.mark.parametrize("change, reason", [
    ("one_clan", M.TEAMS_LT_2), ("seven_rows", M.TICKS_LT_8),
    ("overflow", M.EQUIP_OVERFLOW), ("no_t_at_freeze", M.SIDE_MISSING), ("decoder", M.DECODE_ERROR),
])
def test_reject_reasons(spark, g, change, reason):
    ticks, files_error, map_name = g["raw_ticks"], None, "de_golden"
    if change == "one_clan":
        ticks = ticks.withColumn("team_clan_name", F.when(F.col("team_clan_name") == "Bravo", "Alpha").otherwise(F.col("team_clan_name")))
    elif change == "seven_rows":
        ticks = ticks.where(F.col("seq") < 7)
    elif change == "overflow":
        ticks = ticks.withColumn("current_equip_value", F.when(F.col("seq") == 3, 40000).otherwise(F.col("current_equip_value")))
    elif change == "no_t_at_freeze":
        at_freeze = (F.col("side") == "t") & F.col("tick").isin(100, 1100, 2100)
        ticks = ticks.withColumn("side", F.when(at_freeze, "ct").otherwise(F.col("side")))
    elif change == "decoder":
        files_error = "cannot read header"  # a made-up decoder message
    files = spark.createDataFrame(
        [(KEY, f"/replays/{KEY}", 10, map_name, files_error)],
        "demo_key string, path string, length bigint, map_name string, decoder_error string",
    ).withColumn("modified_at", F.current_timestamp())
    summary = M.tick_summary(ticks)
    status = M.replay_status(files, summary, M.freeze_equipment(ticks, g["raw_rounds"]))
    reasons = {r.reason for r in M.replay_rejects(status).collect()}
    assert reason in reasons
    if change != "seven_rows":
        assert reasons == {reason}


def test_roster_method_fixes_a_same_team_eighth_row(spark, g):
    # Eighth tick row moved onto Alpha: the positional rule then names Alpha for every round.
    ticks = g["raw_ticks"].withColumn(
        "team_clan_name", F.when(F.col("seq") == 7, "Alpha").otherwise(F.col("team_clan_name"))
    ).withColumn("side", F.when(F.col("seq") == 7, "ct").otherwise(F.col("side")))
    rounds = g["raw_rounds"]
    plants = K.events_of(g["raw_game_events"], "bomb_planted")
    equipment = M.freeze_equipment(ticks, rounds)
    positional = R.enriched_rounds(rounds, R.winner_anchors(ticks), equipment, plants)
    assert {r.winner_team_name for r in positional.collect()} == {"Alpha"}
    roster = R.enriched_rounds(rounds, R.winner_anchors(ticks), equipment, plants, method="roster", ticks=ticks)
    named = {r.round_num: r.winner_team_name for r in roster.collect()}
    assert named[1] == "Alpha" and named[12] == "Bravo" and named[13] == "Alpha" and named[14] is None
