"""Each report job equals its expected-result SQL on the shared tables and the odd copy."""

import pytest

from replaylens.operators import stats
from replaylens.plans import jobs
from tests.compare import assert_same, data_folder

REPORTS = [
    "side_win_rates", "round_duration_stats", "daily_match_counts", "damage_by_hitgroup",
    "weapon_kill_counts", "kill_position_grid", "friendly_fire", "multi_kill_rounds",
    "player_match_stats", "player_career_stats", "opening_duels", "entry_kill_conversion",
    "tournament_summary", "match_scores", "team_map_results", "team_rosters", "player_identity",
    "economy_round_outcomes", "bomb_site_preference", "pistol_round_conversion",
    "man_advantage_conversion", "clutch_situations", "trade_kills", "smoke_pop_rate",
    "utility_usage", "shot_profile", "shot_outliers", "match_timeline",
    "economy_buy_types", "weapon_engagement_distance",
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_expected_sql(spark, name, scale):
    folder = data_folder(scale)
    sql = getattr(stats, f"{name.upper()}_SQL")
    assert_same(getattr(jobs, name)(spark, folder), folder, sql)
