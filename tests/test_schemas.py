"""Schema checks: missing and mistyped columns are reported, and stop a load before it writes."""

import os

import pytest
from pyspark.sql import functions as F

from replaylens.plans import store as ST
from replaylens.plans.batch import ReplayBatch
from replaylens.session import scratch_folder
from replaylens.sources.schemas import RawSchemaError, validate_raw_schemas
from tests.compare import data_folder


def test_clean_tables_pass(spark):
    tables = ReplayBatch(spark, data_folder("sf0.001")).raw_tables()
    assert validate_raw_schemas(spark, tables).count() == 0


def test_missing_and_mistyped_columns_are_reported(spark):
    tables = ReplayBatch(spark, data_folder("sf0.001")).raw_tables()
    tables["raw_kills"] = tables["raw_kills"].drop("victim_place")
    tables["raw_ticks"] = tables["raw_ticks"].withColumn("tick", F.col("tick").cast("string"))
    tables["raw_smokes"] = tables["raw_smokes"].withColumnRenamed("X", "x_pos")
    got = {tuple(r) for r in validate_raw_schemas(spark, tables).collect()}
    assert got == {("raw_kills", "victim_place", "missing"), ("raw_ticks", "tick", "type"),
                   ("raw_smokes", "X", "missing")}


def test_a_load_with_a_bad_schema_writes_nothing(spark):
    folder = data_folder("sf0.001")
    tables = ReplayBatch(spark, folder).raw_tables()
    tables["raw_damages"] = tables["raw_damages"].drop("armor")
    store = scratch_folder(spark, "bad-schema-store")
    with pytest.raises(RawSchemaError):
        ST.run_batch(ReplayBatch(spark, folder, tables), store)
    local = store[len("file:"):] if store.startswith("file:") else store
    assert not os.path.exists(local)


def test_unread_columns_have_usable_types(spark):
    tables = ReplayBatch(spark, data_folder("sf0.001")).raw_tables()
    tables["raw_kills"] = tables["raw_kills"].withColumn("assister_X", F.lit("here")).withColumn("assister_team_clan_name", F.lit(1))
    assert {tuple(r) for r in validate_raw_schemas(spark, tables).collect()} == {
        ("raw_kills", "assister_X", "type"), ("raw_kills", "assister_team_clan_name", "type")}
