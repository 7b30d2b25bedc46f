"""Physical plans: no pairwise joins, no row-at-a-time Python, filters reach the scans."""

import pytest

from replaylens.plans import jobs
from tests.compare import data_folder

BATCH_JOBS = [
    "scan_replays", "discover_teams", "match_ids", "replay_rejects", "matches", "normalize_ticks",
    "round_winner", "round_winner_roster", "round_equipment", "round_bomb_site", "enriched_rounds",
    "game_state", "entry_kills", "shots", "smoke_pops", "he_grenades", "flashbangs", "select_events",
    "player_state_at_shots", "side_win_rates", "player_match_stats", "player_career_stats",
    "opening_duels", "entry_kill_conversion", "match_scores", "team_map_results", "team_rosters",
    "player_identity", "pistol_round_conversion", "man_advantage_conversion", "clutch_situations",
    "trade_kills", "utility_usage", "shot_profile", "shot_outliers", "match_timeline",
    "approx_distinct_players", "approx_entry_delay_quantiles", "approx_top_shooters", "build_tables",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_pairwise_join_or_python_rows(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_folder("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_event_filter_and_columns_reach_the_scan(spark):
    plan = plan_of(jobs.shots(spark, data_folder("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "raw_game_events" in line]
    assert any("EqualTo(event_name,weapon_fire)" in s for s in scans)
    assert all("hitgroup" not in s.split("]")[0] for s in scans)


def test_first_row_per_group_is_limited_before_the_shuffle(spark):
    plan = jobs.entry_kills(spark, data_folder("sf0.001"))._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "WindowGroupLimit" in text


def test_smoke_range_join_is_an_equi_join_on_time_bins(spark):
    text = plan_of(jobs.smoke_pops(spark, data_folder("sf0.001")))
    assert ("SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text)
    assert "bin" in text and "BroadcastNestedLoopJoin" not in text
