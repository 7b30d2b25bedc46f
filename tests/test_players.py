"""Player reports, copies of replays and roster winners: expected SQL, and small rows worked by hand."""

import pytest

from replaylens.operators import matches, players, rounds, stats
from replaylens.plans import jobs
from tests.compare import assert_same, data_folder

EXPECTED = {
    "player_kast": players.PLAYER_KAST_SQL,
    "death_isolation": players.DEATH_ISOLATION_SQL,
    "duplicate_replays": matches.DUPLICATE_REPLAYS_SQL,
    "round_winner_roster_rounds": rounds.ROUND_WINNER_ROSTER_ROUNDS_SQL,
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_expected_sql(spark, name, scale):
    folder = data_folder(scale)
    assert_same(getattr(jobs, name)(spark, folder), folder, EXPECTED[name])


def test_kast_by_hand(spark):
    """Player 1 kills 2 and is killed back by 3; 4 assists and lives; 5 only watches and lives."""
    ticks = spark.createDataFrame([("a", 1, p) for p in (1, 2, 3, 4, 5, 5, None)] + [("a", None, 1)], "demo_key string, round_num long, steamid long")
    kills = spark.createDataFrame(
        [("a", 1, 1, 10, 1, "ct", 4, "ct", 2, "t"), ("a", 2, 1, 20, 3, "t", None, None, 1, "ct")],
        "demo_key string, seq long, round_num long, tick long, attacker_steamid long, attacker_side string, "
        "assister_steamid long, assister_side string, victim_steamid long, victim_side string")
    got = {r[0]: tuple(r[1:]) for r in players.player_kast(ticks, kills, stats.trade_kills(kills)).collect()}
    assert got == {1: (1, 1, 0, 0, 0, 1, 1.0), 2: (1, 0, 0, 0, 1, 1, 1.0), 3: (1, 1, 0, 1, 0, 1, 1.0),
                   4: (1, 0, 1, 1, 0, 1, 1.0), 5: (1, 0, 0, 1, 0, 1, 1.0)}


def test_records_without_a_number_count_as_one_round(spark):
    """Win rates and lengths take the last record of each round, numbered or not."""
    from replaylens.plans.batch import ReplayBatch

    batch = ReplayBatch(spark, data_folder("odd"))
    batch.__dict__["accepted_keys"] = spark.createDataFrame([("a",)], "demo_key string")
    batch._tables["raw_rounds"] = spark.createDataFrame(
        [("a", 1, None), ("a", 2, None), ("a", 3, 1), ("a", 4, 1), ("b", 1, 1)], "demo_key string, seq long, round_num long")
    assert sorted(r.seq for r in batch.last_rounds(numbered=False).collect()) == [2, 4]
    assert [r.seq for r in batch.last_rounds().collect()] == [4]
