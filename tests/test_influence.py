"""Duels, blinding, win chances, line-ups and clan names: expected SQL, and plain Python where SQL can't say it."""

import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from replaylens.operators import influence as I
from replaylens.operators.matches import clan_aliases
from replaylens.operators.stats import ANALYSIS_CTES
from replaylens.plans import jobs
from tests.compare import assert_same, data_folder, duck_rows

EXPECTED = {"flash_effects": I.FLASH_EFFECTS_SQL, "player_win_impact": I.PLAYER_WIN_IMPACT_SQL, "lineup_results": I.LINEUP_RESULTS_SQL}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_expected_sql(spark, name, scale):
    folder = data_folder(scale)
    assert_same(getattr(jobs, name)(spark, folder), folder, EXPECTED[name])


def solved(duels):
    """Scores from a dense system of equations over (killer, victim) pairs."""
    players = sorted({p for pair in duels for p in pair})
    at = {p: i for i, p in enumerate(players)}
    n, deaths = len(players), Counter(v for _, v in duels)
    system = np.zeros((n, n))
    for k, v in duels:
        system[at[k], at[v]] += 0.85 / deaths[v]
    for p in players:
        if not deaths[p]:
            system[:, at[p]] += 0.85 / n
    return dict(zip(players, np.linalg.solve(np.eye(n) - system, np.full(n, 0.15 / n)), strict=True))


def assert_scores(rows, duels):
    want = solved(duels)
    assert {r.steamid for r in rows} == set(want)
    assert all(abs(r.score / want[r.steamid] - 1) < 1e-6 for r in rows) and abs(sum(r.score for r in rows) - 1) < 1e-9
    assert {(r.steamid, r.kills, r.deaths) for r in rows} == {(p, sum(k == p for k, _ in duels), sum(v == p for _, v in duels)) for p in want}


def test_duel_scores_solve_the_equations(spark):
    folder = data_folder("odd")
    _, duels = duck_rows(folder, f"""WITH {ANALYSIS_CTES} SELECT attacker_steamid, victim_steamid FROM enemy_kills
        WHERE attacker_steamid <> victim_steamid""")
    assert_scores(jobs.player_duel_rank(spark, folder).collect(), duels)


def test_duel_scores_of_a_chain_a_ring_and_nobody(spark):
    """Duels made up for the test: 1 beats 2 beats 3, two who only meet each other, and rows that are no duel."""
    duels = [(1, 2), (1, 2), (2, 3), (8, 9), (9, 8)]
    rows = [(k, v, "ct", "t") for k, v in duels] + [(4, 4, "ct", "t"), (5, 6, "t", "t"), (None, 1, "ct", "t"), (5, 6, None, "t")]
    kills = spark.createDataFrame(rows, "attacker_steamid long, victim_steamid long, attacker_side string, victim_side string")
    assert_scores(I.player_duel_rank(kills).collect(), duels)
    assert I.player_duel_rank(kills.where("false")).collect() == []


def test_clan_names(spark):
    """Names made up for the test differ in case, spaces and Unicode form."""
    names = {"a": ["Otters", "Foxes"], "b": ["otters ", "OTTERS"], "c": ["　Ｏｔｔｅｒｓ", " "], "d": ["Otters", "  ", "", None],
             "e": ["Café  One", "Cafe One"], "f": ["Café\tone", "İx"], "g": ["Fox es"]}
    rows = [(k, t) for k, teams in names.items() for t in teams for _ in range(2)]
    got = {r.team: tuple(r[1:]) for r in clan_aliases(spark.createDataFrame(rows, "demo_key string, team_clan_name string")).collect()}
    groups = defaultdict(lambda: defaultdict(set))
    for key, team in rows:
        if team:
            groups[" ".join(unicodedata.normalize("NFKC", team).lower().split())][team].add(key)
    want = {}
    for teams in groups.values():
        clan = min(teams, key=lambda t: (-len(teams[t]), t))
        want |= {t: (clan, len(keys), len(set.union(*teams.values()))) for t, keys in teams.items()}
    assert got == want and got["OTTERS"] == ("Otters", 1, 4)
    assert jobs.clan_aliases(spark, data_folder("odd")).count() > 0
