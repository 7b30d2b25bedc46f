"""Spark session settings suited to the replay jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app_name: str = "replaylens") -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time.

    Adaptive execution re-plans joins and coalesces shuffle partitions from
    runtime sizes and splits skewed join partitions; the session zone only
    affects how zoned timestamps print.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster configures, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir() or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a folder, and return it.

    Uses the folder already set on the context, else the session's
    ``spark.checkpoint.dir``. When neither is set, a local session gets a fresh
    local folder; a cluster gets an error, since its machines would each write
    to a disk that the others cannot read.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        import tempfile

        configured = tempfile.mkdtemp(prefix="replaylens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run's outputs, under the checkpoint folder.

    The checkpoint folder is the shared storage a cluster names for
    intermediate data, so every executor can read what is written here.
    """
    import uuid

    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str = "frame"):
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Cuts the lineage like a reliable checkpoint, but computes the frame in a
    single job (a checkpoint first counts, then recomputes to write).
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
