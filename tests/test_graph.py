"""Components of links that need many steps to follow."""

import random

from replaylens.operators.graph import connected_components, teammate_components


def test_long_chain_and_stars_are_one_component_each(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1999, 1000 + i) for i in range(50)]
    links = chain + star + [(5000, 5000), (None, 7), (6001, 6000), (6000, 6001)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    want = dict.fromkeys(range(301), 0) | dict.fromkeys([*range(1000, 1050), 1999], 1000) | {6000: 6000, 6001: 6000}
    assert got == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long")).collect() == []


def test_chain_of_three_hundred_team_mates(spark):
    rows = [(p, f"m{i}", "clan") for i in range(299) for p in (i, i + 1)] + [(900, "m0", ""), (None, "m0", "clan")]
    got = teammate_components(spark.createDataFrame(rows, "steamid long, demo_key string, team_clan_name string")).collect()
    assert {(r.component, r.size) for r in got if r.steamid != 900} == {(0, 300)}
    assert [(r.component, r.size) for r in got if r.steamid == 900] == [(900, 1)]
