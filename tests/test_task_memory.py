"""Tick rows are cut down before tasks group or sort them, and none that counts is lost."""

from pyspark.sql import functions as F

from replaylens.operators import combat as K
from replaylens.operators import matches as M
from replaylens.operators import rounds as R
from replaylens.plans import jobs
from replaylens.plans.batch import ReplayBatch
from tests.test_plans import plan_of


def ticks_and_rounds(spark):
    """Ten ticks with two rows each in 200 replays, of which tick 5 is a freeze end."""
    ticks = spark.range(4000).select(
        F.format_string("cup/%03d.dem", F.floor(F.col("id") / 20)).alias("demo_key"), (F.col("id") % 20 * 3).alias("seq"),
        F.floor(F.col("id") % 20 / 2).alias("tick"), F.lit(1).cast("bigint").alias("round_num"), F.when(F.col("id") % 2 == 0, "ct").otherwise("t").alias("side"),
        F.concat(F.lit("Clan "), F.col("id") % 2).alias("team_clan_name"), F.lit(100).alias("current_equip_value"))
    rounds = ticks.where("seq = 0").select("demo_key", "seq", "round_num", F.lit(5).cast("bigint").alias("freeze_end"), F.lit("t").alias("winner"))
    return ticks, rounds


def test_few_other_ticks_pass_as_freeze_ends(spark):
    ticks, rounds = ticks_and_rounds(spark)
    near = M.near_freeze_end(ticks, rounds)
    assert near.where("tick = 5").count() == 400
    assert near.where("tick != 5").count() < 40


def test_roster_winners_group_only_ticks_near_a_freeze_end(spark):
    ticks, rounds = ticks_and_rounds(spark)
    out = R.round_winner_roster(rounds, ticks)
    assert "getbit" in plan_of(out)
    assert out.groupBy("winner_team_name").count().collect() == [("Clan 1", 200)]


def test_state_rows_are_not_sorted_to_find_shots(spark):
    state = spark.range(100).selectExpr("'cup/a.dem' AS demo_key", "id AS seq", "id div 10 AS tick", "'x' AS name", "0D AS accuracy_penalty", "0D AS flash_duration", "false AS is_airborne")
    events = spark.range(4).selectExpr("'cup/a.dem' AS demo_key", "'weapon_fire' AS event_name", "id div 2 AS tick")
    out = K.player_state_at_shots(state, events)
    assert "ShuffledHashJoin" in plan_of(out) and "Sort " not in plan_of(out)
    assert out.count() == 20


def test_equipment_sums_only_ticks_near_a_freeze_end(spark):
    ticks, rounds = ticks_and_rounds(spark)
    out = M.freeze_equipment(ticks, rounds)
    assert "getbit" in plan_of(out)
    assert out.select("ct_equip_value", "t_equip_value").distinct().collect() == [(100, 100)]
    assert out.count() == 200


def test_only_the_first_ticks_of_a_replay_are_sorted(spark):
    ticks, _ = ticks_and_rounds(spark)
    long = ticks.withColumn("demo_key", F.lit("cup/a.dem")).withColumn("seq", F.monotonically_increasing_id())
    kept = R.opening_rows(long.unionByName(ticks.where("demo_key = 'cup/007.dem' and seq < 9")), 8)
    assert kept.where("demo_key = 'cup/a.dem'").count() < 100
    assert kept.where("demo_key = 'cup/007.dem'").count() == 3
    first = [r.seq for r in long.orderBy("seq").limit(8).collect()]
    assert kept.where(F.col("demo_key") == "cup/a.dem").where(F.col("seq").isin(first)).count() == 8


def test_stored_rounds_with_roster_winners_group_only_ticks_near_a_freeze_end(spark):
    ticks, rounds = ticks_and_rounds(spark)
    rounds = rounds.withColumn("bomb_plant", F.lit(None).cast("bigint"))
    plants = spark.createDataFrame([], "demo_key string, tick long, user_side string, user_place string")
    equipment = spark.createDataFrame([], "demo_key string, round_num long, ct_equip_value long, t_equip_value long")
    out = R.enriched_rounds(rounds, None, equipment, plants, method="roster", ticks=ticks)
    assert "getbit" in plan_of(out)
    assert out.groupBy("winner_team_name").count().collect() == [("Clan 1", 200)]


def test_clans_of_a_match_come_from_its_first_ticks_alone(spark):
    ticks, _ = ticks_and_rounds(spark)
    out = R.winner_anchors(ticks)
    assert "_last" in plan_of(out)
    assert out.groupBy("side1", "clan1", "clan2").count().collect() == [("ct", "Clan 0", "Clan 1", 200)]


def test_ticks_are_read_twice_for_all_checks_of_a_batch(spark):
    ticks, rounds = ticks_and_rounds(spark)
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        reads.add(1)
        yield from batches

    files = rounds.select("demo_key", F.concat(F.lit("/"), "demo_key").alias("path"), F.lit(1).cast("bigint").alias("length"), F.lit(0).cast("timestamp").alias("modified_at"),
                          F.lit("mill").alias("map_name"), F.lit(None).cast("string").alias("decoder_error"))
    batch = ReplayBatch(spark, tables={"raw_ticks": ticks.coalesce(1).mapInArrow(counted, ticks.schema), "raw_rounds": rounds, "replay_files": files}).checkpoint_shared()
    assert reads.value == 2
    assert batch.status.where("not (decode_error or teams_lt_2 or equip_overflow or ticks_lt_8 or side_missing)").count() == 200
    assert batch.equipment.exceptAll(M.freeze_equipment(ticks, rounds)).isEmpty() and batch.equipment.count() == 200
    assert batch.anchors.exceptAll(R.winner_anchors(ticks)).isEmpty() and batch.anchors.count() == 200


def test_states_of_players_who_did_not_fire_are_not_shuffled(spark):
    state = spark.range(1000).selectExpr("'cup/a.dem' AS demo_key", "id AS seq", "id div 10 AS tick", "concat('p', id % 10) AS name", "0.5D AS accuracy_penalty", "0D AS flash_duration", "false AS is_airborne")
    events = spark.range(40).selectExpr(
        "'cup/a.dem' AS demo_key", "id AS seq", "'weapon_fire' AS event_name", "id AS tick", "1L AS total_rounds_played", "'p3' AS user_name", "'ct' AS user_side", "'t' AS user_team_name",
        "'x' AS attacker_name", "'CT' AS attacker_team_name", "'rifle' AS weapon", "0L AS dmg_health")
    out = K.shots(events, state)
    assert "getbit" in plan_of(out)
    assert out.where("accuracy_penalty = 0.5").count() == out.count() == 40


def test_rounds_with_roster_winners_do_not_look_for_first_ticks(spark, tmp_path, monkeypatch):
    def unneeded(ticks):
        raise AssertionError("the roster names the winners")

    monkeypatch.setattr(R, "winner_anchors", unneeded)
    ticks, rounds = ticks_and_rounds(spark)
    events = spark.createDataFrame([], "demo_key string, seq long, event_name string, tick long, user_side string, user_place string")
    tables = {"raw_ticks": ticks, "raw_rounds": rounds.withColumn("bomb_plant", F.lit(None).cast("bigint")), "raw_game_events": events, "replay_files": rounds.select("demo_key")}
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    out = jobs.round_winner_roster_rounds(spark, str(tmp_path))
    assert out.groupBy("winner_team_name", "ct_equip_value").count().collect() == [("Clan 1", 100, 200)]
