"""Values of players against a dense solution of the same least squares."""

from collections import defaultdict

import numpy as np

from replaylens.operators.plus_minus import player_plus_minus
from replaylens.operators.stats import ANALYSIS_CTES
from replaylens.plans import jobs
from tests.compare import data_folder, duck_rows


def solved(rows):
    """{player: (rounds, value)} from (round, won by ct, player, side) rows."""
    rounds = defaultdict(lambda: defaultdict(set))
    for key, won, player, side in rows:
        rounds[key, won][player].add(side)
    at = {p: i for i, p in enumerate(sorted({r[2] for r in rows}))}
    x, y = np.zeros((len(rounds), len(at) + 1)), np.array([won for _, won in rounds], dtype=float)
    x[:, -1] = 1
    for i, players in enumerate(rounds.values()):
        for p, sides in players.items():
            x[i, at[p]] = ("ct" in sides) - ("t" in sides)
    penalty = np.diag([100.0] * len(at) + [0.0])
    values = np.linalg.solve(x.T @ x + penalty, x.T @ y)
    return {p: (sum(p in players for players in rounds.values()), values[i]) for p, i in at.items()}


def assert_solved(df, rows):
    got, want = {r.steamid: (r.rounds, r.plus_minus) for r in df.collect()}, solved(rows)
    assert got.keys() == want.keys()
    assert all(got[p][0] == want[p][0] and abs(got[p][1] - want[p][1]) < 1e-6 for p in want)


def test_values_solve_the_least_squares(spark):
    for scale in ("odd", "sf0.01"):
        folder = data_folder(scale)
        _, rows = duck_rows(folder, f"""WITH {ANALYSIS_CTES} SELECT (demo_key, round_num)::TEXT, winner = 'ct', steamid, side
            FROM last_rounds r JOIN acc_ticks t USING (demo_key, round_num)
            WHERE t.tick = r.freeze_end AND winner IN ('ct', 't') AND side IN ('ct', 't') AND steamid IS NOT NULL""")
        assert_solved(jobs.player_plus_minus(spark, folder), rows)


def test_player_on_both_sides_and_no_rounds(spark):
    """Rounds made up for the test: player 3 is seen on both sides of the first."""
    seen = [(1, 1, "ct"), (1, 2, "t"), (1, 3, "ct"), (1, 3, "t"), (2, 1, "t"), (2, 3, "ct"), (3, 1, "ct"), (4, 9, "ct"), (1, None, "ct"), (2, 5, "CT")]
    winners = {1: "ct", 2: "t", 3: "ct", 4: "T", 5: "t"}
    rounds = spark.createDataFrame([("a", n, 10 * n, w) for n, w in winners.items()], "demo_key string, round_num long, freeze_end long, winner string")
    ticks = spark.createDataFrame([("a", n, 10 * n, p, s) for n, p, s in seen], "demo_key string, round_num long, tick long, steamid long, side string")
    rows = [(n, winners[n] == "ct", p, s) for n, p, s in seen if p and s in ("ct", "t") and winners[n] in ("ct", "t")]
    assert_solved(player_plus_minus(rounds, ticks), rows)
    assert player_plus_minus(rounds.where("false"), ticks).collect() == []
