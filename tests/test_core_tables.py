"""Each core job equals its expected-result SQL on the shared tables and the odd copy."""

import pytest

from replaylens.operators import cleaning, combat, grenades, matches, rounds
from replaylens.plans import jobs
from tests.compare import assert_same, data_folder

CASES = {
    "scan_replays": matches.SCAN_REPLAYS_SQL,
    "first_n_replays": matches.FIRST_N_REPLAYS_SQL,
    "discover_teams": matches.DISCOVER_TEAMS_SQL,
    "match_ids": matches.MATCH_IDS_SQL,
    "replay_rejects": matches.REPLAY_REJECTS_SQL,
    "matches": matches.MATCHES_SQL,
    "normalize_ticks": matches.NORMALIZE_TICKS_SQL,
    "round_winner": rounds.ROUND_WINNER_SQL,
    "round_winner_roster": rounds.ROUND_WINNER_ROSTER_SQL,
    "round_equipment": rounds.ROUND_EQUIPMENT_SQL,
    "round_bomb_site": rounds.ROUND_BOMB_SITE_SQL,
    "enriched_rounds": rounds.ENRICHED_ROUNDS_SQL,
    "game_state": combat.GAME_STATE_SQL,
    "entry_kills": combat.ENTRY_KILLS_SQL,
    "select_events": combat.SELECT_EVENTS_SQL,
    "player_state_at_shots": combat.PLAYER_STATE_AT_SHOTS_SQL,
    "shots": combat.SHOTS_SQL,
    "smoke_pops": grenades.SMOKE_POPS_SQL,
    "he_grenades": grenades.HE_GRENADES_SQL,
    "flashbangs": grenades.FLASHBANGS_SQL,
    "clean_kills": cleaning.CLEAN_KILLS_SQL,
    "clean_damages": cleaning.CLEAN_DAMAGES_SQL,
    "clean_infernos": cleaning.CLEAN_INFERNOS_SQL,
    "clean_smokes": cleaning.CLEAN_SMOKES_SQL,
    "clean_bomb_events": cleaning.CLEAN_BOMB_EVENTS_SQL,
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, scale):
    folder = data_folder(scale)
    assert_same(getattr(jobs, name)(spark, folder), folder, CASES[name])
