"""Continuous loading of replays as their files are listed.

The listing is a stream; each micro-batch of newly listed files becomes one load
of the store inside ``foreachBatch``. Spark's checkpoint records which files were
handled, so after a stop the stream resumes with the next file. A micro-batch that
runs again replaces what its first run stored.

Two replays that share a match id are both rejected, also when they arrive in
different micro-batches. Only the new ids are looked up among the earlier checks;
nothing stored is written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from replaylens.operators import matches as M
from replaylens.plans import store as ST
from replaylens.plans.batch import ReplayBatch
from replaylens.session import materialize
from replaylens.sources.schemas import RAW_TABLES, require_valid
from replaylens.sources.tables import read_table


def load_new_files(spark: SparkSession, raw_folder: str, store: str, files: DataFrame) -> None:
    """Load the replays of one micro-batch of newly listed files into ``store``."""
    low, high = files.agg(F.min("demo_key"), F.max("demo_key")).first()
    if low is None:
        return
    # The range lets Parquet skip row groups; the join keeps the exact replays.
    tables = {
        name: read_table(spark, raw_folder, name).where(F.col("demo_key").between(low, high)).join(files, "demo_key", "left_semi")
        for name in RAW_TABLES if name != "replay_files"
    }
    tables["replay_files"] = files
    require_valid(tables)
    batch = ReplayBatch(spark, raw_folder, tables).checkpoint_shared()

    status = batch.status
    no_other_reason = F.size(F.array_remove("reasons", M.ID_COLLISION)) == 0
    sharing = status.where(F.col("accepted") | F.col(M.ID_COLLISION))
    rivals = materialize(ST.stored_checks(spark, store).where(no_other_reason).join(sharing, "match_id", "left_semi").join(
        status, "demo_key", "left_anti").select("demo_key", "match_id"), "rivals")
    taken = rivals.select("match_id", F.lit(True).alias("taken")).distinct()
    clash = F.coalesce("taken", F.lit(False)) & F.col("accepted")
    batch.with_status(materialize(status.join(taken, "match_id", "left").withColumn(M.ID_COLLISION, F.col(M.ID_COLLISION) | clash).withColumn(
        "accepted", F.col("accepted") & ~clash).drop("taken"), "status"))

    removed = files.select("demo_key").unionByName(rivals.select("demo_key"))
    removed = ST.stored_records(spark, store).join(removed, "demo_key", "left_semi")
    checks = ST.replay_checks(batch.status).unionByName(rivals.withColumn("reasons", F.array(F.lit(M.ID_COLLISION))))
    ST.store_replays(batch, store, batch.accepted_ids, removed=removed, checks=checks)


def start_ingest(spark: SparkSession, listing: DataFrame, raw_folder: str, store: str,
                 checkpoint: str) -> StreamingQuery:
    """Start loading every file that appears in the ``listing`` stream."""
    def handle(files: DataFrame, _epoch: int) -> None:
        load_new_files(spark, raw_folder, store, files)

    return listing.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).start()
