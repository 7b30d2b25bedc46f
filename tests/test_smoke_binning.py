"""The binned range join for smoke pops equals the brute-force pairwise test."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from replaylens.operators.grenades import smoke_pops

KEY = "cup-9/random.dem"
BIN = 64  # small bins so intervals cross many bin edges

ticks = st.integers(min_value=-300, max_value=300)
coords = st.sampled_from([0.0, 30.0, 60.0, 90.0, 119.0, 120.0, -120.0, 200.0])
names = st.sampled_from(["a", "b", None])
blasts = st.lists(st.tuples(ticks, names, coords, coords, coords), min_size=0, max_size=12)
clouds = st.lists(st.tuples(ticks, st.one_of(st.none(), ticks), coords, coords, coords), min_size=0, max_size=8)


def brute(b, s):
    out = set()
    for tick, name, x, y, z in b:
        if name is None:
            continue
        for start, end, sx, sy, sz in s:
            if end is None or not (start <= tick <= end):
                continue
            if (x - sx) ** 2 + (y - sy) ** 2 + (z - sz) ** 2 < 120.0 ** 2:
                out.add((KEY, tick, name))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(b=blasts, s=clouds)
def test_binned_join_matches_brute_force(spark, b, s):
    events = spark.createDataFrame(
        [(KEY, i, "hegrenade_detonate", t, n, x, y, z) for i, (t, n, x, y, z) in enumerate(b)],
        "demo_key string, seq bigint, event_name string, tick bigint, user_name string, x double, y double, z double",
    )
    smokes = spark.createDataFrame(
        [(KEY, i, st_, en, x, y, z) for i, (st_, en, x, y, z) in enumerate(s)],
        "demo_key string, seq bigint, start_tick bigint, end_tick bigint, X double, Y double, Z double",
    )
    got = {tuple(r) for r in smoke_pops(events, smokes, bin_ticks=BIN).collect()}
    assert got == brute(b, s)
