"""Streaming operators over decoded events and the replay file listing.

Each function takes a streaming DataFrame and returns the transformed
stream, or starts a query writing to a folder with a checkpoint so a
restart resumes exactly where it stopped. State lives in Spark's state
store, partitioned by key, so no key's history sits in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from replaylens.functions.columns import opposing
from replaylens.session import materialize

# Files whose modification time lies more than this before the latest one
# seen so far arrive too late to be counted.
LATE_AFTER = timedelta(days=2)
WINDOW = "1 day"


def dedup_events(stream: DataFrame) -> DataFrame:
    """Each (demo_key, event_name, seq) once, however far apart its copies arrive.

    Without an event-time bound every key seen must be remembered, so the
    state grows with distinct events; it is spread over the state store's
    partitions by key.
    """
    return stream.dropDuplicates(["demo_key", "event_name", "seq"])


def player_leaderboard(kills: DataFrame) -> DataFrame:
    """Running enemy kills and headshots per attacker id, counting each kill row once."""
    once = kills.dropDuplicates(["demo_key", "seq"])
    enemy = once.where(F.col("attacker_steamid").isNotNull() & opposing("attacker_side", "victim_side"))
    return enemy.groupBy("attacker_steamid").agg(
        F.count(F.lit(1)).alias("kills"),
        F.sum(F.when(F.col("headshot"), 1).otherwise(0)).cast("bigint").alias("headshots"),
    )


@dataclass(frozen=True)
class Seen:
    """What all earlier micro-batches held, in microseconds: the last listing time, the latest modification time, and the latest of files listed before that last time."""

    listed: int
    latest: int
    before: int | None


def with_latest_before(files: DataFrame, seen: Seen | None) -> DataFrame:
    """``files`` with ``listed``, ``modified`` and ``earlier``, the latest modification time among files listed strictly earlier.

    The running maximum is taken within each day of listing and over the days before,
    so no task holds more than the listing times of one day, or one row for each day.
    """
    files = files.withColumns({"listed": F.unix_micros("listed_at"), "modified": F.unix_micros("modified_at")})
    times = files.groupBy("listed").agg(F.max("modified").alias("top")).withColumn("day", F.floor(F.col("listed") / (24 * 3600 * 10 ** 6)))
    upto = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    days = times.groupBy("day").agg(F.max("top").alias("day_top")).select(
        "day", F.max("day_top").over(upto(Window.partitionBy(F.lit(0)).orderBy("day"))).alias("days_before"))
    carried = F.lit(None).cast("bigint") if seen is None else F.when(F.col("listed") > seen.listed, F.lit(seen.latest)).otherwise(F.lit(seen.before).cast("bigint"))
    earlier = F.greatest(F.max("top").over(upto(Window.partitionBy("day").orderBy("listed"))), "days_before", carried)
    return files.join(times.join(days, "day").select("listed", earlier.alias("earlier")), "listed")


def daily_counts(files: DataFrame, window: str = WINDOW) -> DataFrame:
    """Files per tournament and UTC day of modification."""
    return files.groupBy("tournament_id", F.window("modified_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("files")
    ).select("tournament_id", F.col("w.start").alias("window_start"), "files")


def write_stream(stream: DataFrame, path: str, checkpoint: str, mode: str = "append",
                 trigger_once: bool = False) -> StreamingQuery:
    """Start a query appending to Parquet at ``path`` with its own checkpoint."""
    writer = stream.writeStream.format("parquet").option("path", path).option(
        "checkpointLocation", checkpoint).outputMode(mode)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_snapshots(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Keep ``path`` equal to the full current result of an aggregating stream.

    Each micro-batch of a complete-mode aggregate holds the whole result,
    which replaces the previous snapshot.
    """
    def save(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint) \
        .foreachBatch(save).start()


def count_arrivals(listing: DataFrame, path: str, checkpoint: str, late_after: timedelta = LATE_AFTER, window: str = WINDOW) -> StreamingQuery:
    """Count listed replay files per tournament and day, without those that arrive too late.

    ``listing`` delivers files in the order of ``listed_at``. A file is late if its modification time lies
    more than ``late_after`` before the latest one of any file listed earlier, in this micro-batch or
    another, so the result does not depend on how the stream is cut.

    Each micro-batch writes its counts and what the stream has seen so far under its epoch, so the
    next one reads that alone. One that runs again after a stop starts from the epoch before it
    and rewrites its own.
    """
    def save(batch: DataFrame, epoch: int) -> None:
        spark, seen = batch.sparkSession, None
        if epoch:
            last = spark.read.schema("listed long, latest long, before long").parquet(f"{path}/seen/epoch={epoch - 1}").first()
            seen = None if last["listed"] is None else Seen(last["listed"], last["latest"], last["before"])
        files = batch.where(F.substring_index("path", "/", -1).endswith(".dem")).select(
            "listed_at", "modified_at", F.substring_index("demo_key", "/", 1).alias("tournament_id"))
        files = materialize(with_latest_before(files, seen), "arrivals")
        on_time = F.col("earlier").isNull() | (F.col("modified") >= F.col("earlier") - late_after // timedelta(microseconds=1))
        listed, latest, before = (F.lit(seen and getattr(seen, x)).cast("bigint") for x in ("listed", "latest", "before"))
        now = files.agg(F.coalesce(F.max("listed"), listed).alias("listed"), F.greatest(F.max("modified"), latest).alias("latest"),
                        F.coalesce(F.max_by("earlier", "listed"), before).alias("before"))
        for name, df in (("counts", daily_counts(files.where(on_time), window)), ("seen", now)):
            df.write.mode("overwrite").parquet(f"{path}/{name}/epoch={epoch}")

    return listing.writeStream.option("checkpointLocation", checkpoint).foreachBatch(save).start()


def read_batch_counts(spark, path: str) -> DataFrame:
    """Files per (tournament, window start) over all epochs written so far."""
    return spark.read.parquet(f"{path}/counts").groupBy("tournament_id", "window_start").agg(
        F.sum("files").cast("bigint").alias("files")
    )
