"""The whole corpus pipeline over a small table."""

import os

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_pipeline_ends_in_pieces(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    out = run(spark, folder).collect()
    assert 0.5 * docs.count() < len(out) < docs.count()
    assert all(r.n_tokens == len(r.ids or []) for r in out)


def stored(docs, folder, tables):
    """A folder with ``docs`` as documents, and the benchmark table of ``tables``."""
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.sparkSession.read.parquet(f"{tables}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_nulls_repeated_rows_and_an_empty_table(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "en", "x", 0), (-2, "  ", None, None, None)], docs.schema)
    twice = docs.unionByName(docs).unionByName(odd).withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.col("lang")))
    out = run(spark, stored(twice, tmp_path / "odd", tables)).collect()
    ids = [r.doc_id for r in out]
    # One of each two equal rows stays, and rows without a letter go.
    assert len(set(ids)) == len(ids) > 0.5 * docs.count() and min(ids) >= 0
    assert run(spark, stored(docs.where("false"), tmp_path / "empty", tables)).collect() == []
    with pytest.raises(ValueError, match="language"):
        run(spark, stored(docs.withColumn("lang", F.lit(None).cast("string")), tmp_path / "unlabelled", tables))
