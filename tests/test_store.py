"""Stored tables: contents, append by name, schema checks, reruns and upserts."""

import pytest
from pyspark.sql import functions as F

from replaylens.plans import jobs
from replaylens.plans import store as ST
from replaylens.plans.batch import ReplayBatch
from replaylens.session import scratch_folder
from tests.compare import data_folder, normalize

EXPECTED = {
    "rounds": jobs.enriched_rounds, "damages": jobs.clean_damages, "kills": jobs.clean_kills,
    "game_state": jobs.game_state, "bomb_events": jobs.clean_bomb_events, "entry_kills": jobs.entry_kills,
    "shots": jobs.shots, "he_grenades": jobs.he_grenades, "flashbangs": jobs.flashbangs,
    "infernos": jobs.clean_infernos, "smokes": jobs.clean_smokes,
}


def rows(df):
    return normalize(tuple(r) for r in df.collect())


def expected_table(spark, folder, name):
    b = ReplayBatch(spark, folder)
    query = EXPECTED[name](spark, folder)
    kept = [c for c in query.columns if c not in ("demo_key", "seq")]
    return query.join(b.accepted_ids, "demo_key").select(*kept, "match_id")


def assert_store_equals_fresh_run(spark, folder, store):
    for name in ST.MATCH_TABLES:
        stored = ST.read_stored(spark, store, name)
        want = expected_table(spark, folder, name)
        assert stored.columns == want.columns, name
        assert rows(stored) == rows(want), name
    assert rows(ST.read_stored(spark, store, "matches")) == rows(jobs.matches(spark, folder))


@pytest.fixture(scope="module")
def folder():
    return data_folder("odd")


def test_run_batch_stores_exactly_the_query_rows(spark, folder):
    store = scratch_folder(spark, "test-store")
    matches = ST.run_batch(ReplayBatch(spark, folder), store)
    assert matches.columns == ["match_id", "tournament_id", "date", "team1", "team2", "map_name"]
    assert_store_equals_fresh_run(spark, folder, store)
    rejected = {r.demo_key for r in jobs.replay_rejects(spark, folder).collect()}
    stored_ids = {r.match_id for r in matches.collect()}
    ids = {r.demo_key: r.match_id for r in jobs.match_ids(spark, folder).collect()}
    assert not {ids[k] for k in rejected if ids.get(k)} & stored_ids
    assert rows(ST.stored_rejects(spark, store)) == rows(jobs.replay_rejects(spark, folder))


def test_append_matches_columns_by_name_and_rejects_other_schemas(spark, folder):
    store = scratch_folder(spark, "test-store")
    kills = expected_table(spark, folder, "kills")
    records = ST.match_records(ReplayBatch(spark, folder).status)
    ST.write_tables({"kills": kills}, store, records)
    ST.write_tables({"kills": kills.select(*reversed(kills.columns))}, store, records)
    assert ST.read_stored(spark, store, "kills").count() == 2 * kills.count()
    with pytest.raises(ST.SchemaMismatchError):
        ST.write_table(kills.withColumn("tick", F.col("tick").cast("string")), store, "kills", 1)
    with pytest.raises(ST.SchemaMismatchError):
        ST.write_table(kills.drop("weapon"), store, "kills", 1)


def test_incremental_load_completes_interrupted_runs_without_doubling(spark, folder):
    store = scratch_folder(spark, "test-store")
    batch = ReplayBatch(spark, folder)
    files = batch.raw("replay_files")
    first = files.orderBy("listed_at").limit(3)
    ST.run_batch(batch.restricted(first), store)
    stored = ST.read_stored(spark, store, "matches").select("match_id")
    interrupted = ST.build_tables(ReplayBatch(spark, folder).checkpoint_shared())
    load = ST.next_load(spark, store)
    for name in ("rounds", "kills", "shots"):
        ST.write_table(interrupted[name].join(stored, "match_id", "left_anti"), store, name, load)
    ST.incremental_load(ReplayBatch(spark, folder), store)
    assert_store_equals_fresh_run(spark, folder, store)
    ST.incremental_load(ReplayBatch(spark, folder), store)
    assert_store_equals_fresh_run(spark, folder, store)


def test_reprocess_replaces_rows_and_is_idempotent(spark, folder):
    store = scratch_folder(spark, "test-store")
    stale_tables = ReplayBatch(spark, folder).raw_tables()
    stale_tables["raw_kills"] = stale_tables["raw_kills"].withColumn("weapon", F.lit("unknown"))
    ST.run_batch(ReplayBatch(spark, folder, stale_tables), store)
    keys = [r.demo_key for r in ReplayBatch(spark, folder).listed.collect()]
    ST.reprocess_replays(ReplayBatch(spark, folder), store, keys)
    assert_store_equals_fresh_run(spark, folder, store)
    ST.reprocess_replays(ReplayBatch(spark, folder), store, keys)
    assert_store_equals_fresh_run(spark, folder, store)


def test_reprocess_removes_replays_that_are_now_rejected(spark, folder):
    store = scratch_folder(spark, "test-store")
    ST.run_batch(ReplayBatch(spark, folder), store)
    first = ST.read_stored(spark, store, "matches").orderBy("match_id").first().match_id
    status = ReplayBatch(spark, folder).status
    key = status.where(F.col("match_id") == first).first().demo_key
    # A later decoder reports an error for this replay (made up for the test).
    files = ReplayBatch(spark, folder).raw("replay_files").withColumn(
        "decoder_error", F.when(F.col("demo_key") == key, F.lit("bad header")).otherwise(F.col("decoder_error"))
    )
    ST.reprocess_replays(ReplayBatch(spark, folder).restricted(files), store, [key])
    assert ST.read_stored(spark, store, "matches").where(F.col("match_id") == first).count() == 0
    for name in ST.MATCH_TABLES:
        assert ST.read_stored(spark, store, name).where(F.col("match_id") == first).count() == 0


def changed(spark, folder, name, change):
    tables = ReplayBatch(spark, folder).raw_tables()
    return ReplayBatch(spark, folder, tables | {name: change(tables[name])})


def test_reprocess_empties_a_table_and_follows_a_new_id(spark, folder):
    store = scratch_folder(spark, "test-store")
    ST.run_batch(ReplayBatch(spark, folder), store)
    first = ST.stored_records(spark, store).orderBy("match_id").first()
    mine = F.col("demo_key") == first.demo_key
    ST.reprocess_replays(changed(spark, folder, "raw_kills", lambda df: df.where(~mine)), store, [first.demo_key])
    assert ST.read_stored(spark, store, "kills").where(F.col("match_id") == first.match_id).count() == 0
    # The decoder now reads another map name, made up for the test.
    renamed = changed(spark, folder, "replay_files", lambda df: df.withColumn("map_name", F.when(mine, "de_new").otherwise(F.col("map_name"))))
    ST.reprocess_replays(renamed, store, [first.demo_key])
    assert first.match_id not in {r.match_id for r in ST.read_stored(spark, store, "matches").collect()}
    assert "de_new" in ST.stored_records(spark, store).where(mine).first().match_id
    ST.reprocess_replays(ReplayBatch(spark, folder), store, [first.demo_key])
    ST.compact(spark, store)
    assert_store_equals_fresh_run(spark, folder, store)


def test_first_load_without_matches_and_very_long_names(spark, folder):
    store = scratch_folder(spark, "test-store")
    nothing = changed(spark, folder, "replay_files", lambda df: df.withColumn("decoder_error", F.lit("bad header")))
    assert ST.run_batch(nothing, store).count() == 0
    long_names = changed(spark, folder, "raw_ticks", lambda df: df.withColumn("team_clan_name", F.rpad("team_clan_name", 90, "\u0416")))
    assert ST.incremental_load(long_names, store).where(F.length("match_id") > 180).count() > 0
    assert ST.read_stored(spark, store, "kills").count() > 0


def test_a_later_replay_with_the_same_id_removes_the_stored_one(spark, folder):
    store = scratch_folder(spark, "test-store")
    batch = ReplayBatch(spark, folder)
    ST.run_batch(batch, store)
    gone = ST.stored_records(spark, store).orderBy("match_id").first()
    clash = batch.status.withColumn("id_collision", F.col("demo_key") == gone.demo_key).withColumn(
        "accepted", F.col("accepted") & ~F.col("id_collision"))
    left = ST.incremental_load(ReplayBatch(spark, folder).with_status(clash), store)
    assert gone.match_id not in {r.match_id for r in left.collect()}
    assert ST.read_stored(spark, store, "rounds").where(F.col("match_id") == gone.match_id).count() == 0
