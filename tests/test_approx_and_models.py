"""Approximate, learned and iterative reports, checked against exact brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from replaylens.operators.stats import ANALYSIS_CTES
from replaylens.plans import jobs
from tests.compare import data_folder, duck_rows


def exact(folder, body):
    cols, rows = duck_rows(folder, f"WITH {ANALYSIS_CTES}\n{body}")
    return pd.DataFrame(rows, columns=cols)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_players_within_five_percent(spark, scale):
    folder = data_folder(scale)
    got = jobs.approx_distinct_players(spark, folder).toPandas().set_index("tournament_id")
    want = exact(folder, """SELECT i.tournament_id, count(DISTINCT t.steamid) AS players
        FROM raw_ticks t JOIN replay_info i USING (demo_key) WHERE t.steamid IS NOT NULL GROUP BY 1""")
    want = want.set_index("tournament_id")
    assert set(got.index) == set(want.index)
    for key, row in want.iterrows():
        assert abs(got.loc[key, "players"] - row["players"]) <= 0.05 * row["players"]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_entry_delay_quantile_ranks(spark, scale):
    folder = data_folder(scale)
    got = jobs.approx_entry_delay_quantiles(spark, folder).toPandas()
    delays = exact(folder, """SELECT i.map_name, k.tick - r.freeze_end AS d FROM (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY demo_key, round_num ORDER BY tick, seq) AS pos
                         FROM raw_kills WHERE demo_key IN (SELECT demo_key FROM accepted)) WHERE pos = 1) k
        JOIN raw_rounds r ON k.demo_key = r.demo_key AND k.round_num = r.round_num
        JOIN replay_info i ON i.demo_key = k.demo_key WHERE r.freeze_end IS NOT NULL""")
    assert set(got.map_name) == set(delays.map_name)
    for _, row in got.iterrows():
        values = np.sort(delays[delays.map_name == row.map_name].d.values)
        n = len(values)
        assert row.n == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            ranks = np.nonzero(values == row[col])[0] + 1
            assert len(ranks) and min(abs(ranks - q * n)) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_top_shooters_are_the_heaviest(spark, scale):
    folder = data_folder(scale)
    got = jobs.approx_top_shooters(spark, folder).toPandas()
    counts = exact(folder, """SELECT user_steamid AS steamid, count(*) AS shots FROM acc_game_events
        WHERE event_name = 'weapon_fire' AND user_steamid IS NOT NULL GROUP BY 1 ORDER BY 2 DESC""")
    n = counts.shots.sum()
    assert len(got) == min(20, len(counts))
    exact_counts = dict(zip(counts.steamid, counts.shots))
    for _, row in got.iterrows():
        assert abs(row.shots - exact_counts[row.steamid]) <= 0.001 * n
    if len(counts) >= 20:
        cutoff = counts.shots.iloc[19]
        must = set(counts[counts.shots > cutoff + 0.002 * n].steamid)
        assert must <= set(got.steamid)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_hotspots_are_a_kmeans_fixed_point(spark, scale):
    folder = data_folder(scale)
    got = jobs.death_hotspot_clusters(spark, folder).toPandas()
    pts = exact(folder, """SELECT i.map_name, k.victim_X AS x, k.victim_Y AS y FROM acc_kills k
        JOIN replay_info i USING (demo_key) WHERE k.victim_X IS NOT NULL AND k.victim_Y IS NOT NULL""")
    assert set(got.map_name) == set(pts.map_name)
    for map_name, p in pts.groupby("map_name"):
        c = got[got.map_name == map_name].sort_values("cluster_id")
        k = min(8, len(p[["x", "y"]].drop_duplicates()))
        assert list(c.cluster_id) == list(range(k))
        xy = p[["x", "y"]].values
        cen = c[["centroid_x", "centroid_y"]].values
        d = ((xy[:, None, :] - cen[None, :, :]) ** 2).sum(axis=2)
        nearest = d.argmin(axis=1)
        for j in range(k):
            mine = xy[nearest == j]
            assert len(mine) == c.deaths.iloc[j] > 0
            assert np.allclose(mine.mean(axis=0), cen[j], rtol=1e-6, atol=1e-6)
        assert c.deaths.sum() == len(p)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_teammate_components_match_union_find(spark, scale):
    folder = data_folder(scale)
    got = jobs.teammate_components(spark, folder).toPandas().set_index("steamid")
    rows = exact(folder, """SELECT DISTINCT t.steamid, t.demo_key, t.team_clan_name FROM raw_ticks t
        WHERE t.demo_key IN (SELECT demo_key FROM accepted) AND t.steamid IS NOT NULL""")
    parent = {s: s for s in rows.steamid}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    valid = rows[rows.team_clan_name.notna() & (rows.team_clan_name != "")]
    for _, g in valid.groupby(["demo_key", "team_clan_name"]):
        ids = list(g.steamid)
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {s: find(s) for s in parent}
    members = pd.Series(comp)
    assert set(got.index) == set(members.index)
    mins = members.groupby(members).apply(lambda s: min(s.index))
    sizes = members.value_counts()
    for s, root in comp.items():
        assert got.loc[s, "component"] == mins[root]
        assert got.loc[s, "size"] == sizes[root]


def test_round_win_model_quality(spark):
    folder = data_folder("sf0.1")
    # Metrics observed earlier in a session must not get into the model's tasks.
    seen = Observation()
    assert spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).count() == seen.get["n"]
    pred = jobs.round_win_model(spark, folder).toPandas()
    labels = exact(folder, """SELECT l.demo_key, l.round_num, (l.winner = 'ct') AS y,
          CAST(substr(i.match_id, -4) AS INTEGER) AS pin
        FROM last_rounds l JOIN equipment e USING (demo_key, round_num) JOIN replay_info i USING (demo_key)
        WHERE l.winner IN ('ct', 't') AND e.ct_equip_value IS NOT NULL AND e.t_equip_value IS NOT NULL""")
    test = labels[labels.pin >= 8000]
    merged = test.merge(pred, on=["demo_key", "round_num"], how="left")
    assert len(pred) == len(test) and merged.p_ct.notna().all()
    assert pred.p_ct.between(0, 1).all()
    if len(test) >= 200:
        y, p = merged.y.astype(float).values, merged.p_ct.values
        ranks = pd.Series(p).rank().values
        n1, n0 = y.sum(), len(y) - y.sum()
        auc = (ranks[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
        loss = -np.mean(y * np.log(np.clip(p, 1e-15, 1)) + (1 - y) * np.log(np.clip(1 - p, 1e-15, 1)))
        assert auc >= 0.65 and loss <= 0.67


def test_hotspots_that_do_not_settle_raise(spark):
    from replaylens.operators.models import death_hotspot_clusters

    kills = spark.createDataFrame([("m", float(i * i % 97), float(i * 7 % 31)) for i in range(60)], "demo_key string, victim_X double, victim_Y double")
    info = spark.createDataFrame([("m", "map")], "demo_key string, map_name string")
    with pytest.raises(RuntimeError):
        death_hotspot_clusters(spark, kills, info, max_iterations=1)
