"""Properties that hold on any input: match isolation, repartitioning, row counts."""

import pytest
from pyspark.sql import functions as F

from replaylens.operators import combat as K
from replaylens.operators import grenades as G
from replaylens.plans.batch import ReplayBatch
from tests.compare import data_folder, normalize


def rows(df):
    return normalize(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def raw(spark):
    return ReplayBatch(spark, data_folder("odd")).raw_tables()


OPERATORS = {
    "game_state": lambda t: K.game_state(t["raw_rounds"], t["raw_kills"]),
    "entry_kills": lambda t: K.entry_kills(t["raw_kills"], t["raw_rounds"]),
    "shots": lambda t: K.shots(t["raw_game_events"], t["raw_player_state"]),
    "he_grenades": lambda t: G.he_grenades(t["raw_game_events"], t["raw_smokes"]),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_results_survive_repartitioning(raw, name):
    shuffled = {k: v.repartition(7) for k, v in raw.items()}
    assert rows(OPERATORS[name](shuffled)) == rows(OPERATORS[name](raw))


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_each_match_alone_equals_all_together(raw, name):
    keys = [r.demo_key for r in raw["raw_kills"].select("demo_key").distinct().collect()]
    together = rows(OPERATORS[name](raw))
    alone = sum((rows(OPERATORS[name]({k: v.where(F.col("demo_key") == key) for k, v in raw.items()}))
                 for key in keys), start=type(together)())
    assert alone == together


def test_row_count_identities(raw):
    assert K.game_state(raw["raw_rounds"], raw["raw_kills"]).count() == raw["raw_rounds"].count() + raw["raw_kills"].count()
    detonations = raw["raw_game_events"].where(F.col("event_name") == "hegrenade_detonate").count()
    assert G.he_grenades(raw["raw_game_events"], raw["raw_smokes"]).count() == detonations
    fires = raw["raw_game_events"].where(F.col("event_name") == "weapon_fire")
    assert K.shots(raw["raw_game_events"], raw["raw_player_state"]).count() >= fires.count()
    per_round = K.opening_kills(raw["raw_kills"]).groupBy("demo_key", "round_num").count()
    assert per_round.where(F.col("count") > 1).count() == 0
