"""Decoding replay files into raw relations with a caller-supplied decoder.

The binary replay format belongs to a third-party decoder, so the decoder is
an argument: ``decoder(content, properties) -> (map name, {relation: pyarrow.Table})``,
where ``properties`` names the player properties wanted in the tick rows. It is
called once per file inside ``mapInArrow``. Input batches carry only the
file key and path; each task reads one file's bytes at a time through
``pyarrow.fs`` (local disk, HDFS or object stores alike), so batch sizes and
the 2 GiB limit of in-row binary content never apply.

The output is one long frame: ``demo_key``, ``relation``, ``seq`` (row
position within the replay and relation), ``error``, ``map_name`` and one nullable
struct column per relation. Each file has one row without a relation, which holds its
map name or error. ``split_relations`` turns it back into one
frame per relation; staging it as Parquet partitioned by ``relation`` lets
later jobs read each relation with column pruning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from replaylens.sources.schemas import REQUIRED

Decoder = Callable[[bytes, tuple[str, ...]], tuple[str | None, dict[str, pa.Table]]]

#: Player properties that the tick rows need.
PLAYER_PROPERTIES = ("X", "Y", "Z", "name", "team_clan_name", "current_equip_value")


def list_replay_files(spark: SparkSession, folder: str) -> DataFrame:
    """Replay files with content under ``folder`` (one level of tournament folders).

    Only names ending in ``.dem`` are kept; ``demo_key`` is
    ``<tournament folder>/<file name>``. File contents are not read here. Spark's
    listing leaves out empty files; ``find_replays`` has them too.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.dem")
        .option("recursiveFileLookup", "true").load(folder)
        .select("path", "modificationTime", "length")
    )
    parts = F.split(F.col("path"), "/")
    return files.select(
        F.concat_ws("/", F.element_at(parts, -2), F.element_at(parts, -1)).alias("demo_key"),
        "path", F.col("modificationTime").alias("modified_at"), "length",
    )


def decoded_schema(relations: dict[str, T.StructType]) -> T.StructType:
    return T.StructType(
        [
            T.StructField("demo_key", T.StringType()),
            T.StructField("relation", T.StringType()),
            T.StructField("seq", T.LongType()),
            T.StructField("error", T.StringType()),
            T.StructField("map_name", T.StringType()),
        ]
        + [T.StructField(name, schema) for name, schema in relations.items()]
    )


def _filesystem(path: str):
    from pyarrow import fs

    if path.startswith("file:") and not path.startswith("file://"):
        path = path[len("file:"):]
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _read_bytes(path: str) -> bytes:
    filesystem, inner = _filesystem(path)
    with filesystem.open_input_stream(inner) as stream:
        return stream.read()


def find_replays(spark: SparkSession, folder: str) -> DataFrame:
    """(demo_key, path, modified_at, length) of every ``.dem`` file one level below ``folder``, empty ones included.

    The driver lists the tournament folders, and tasks list the files in them.
    """
    from pyarrow import fs

    root = folder.rstrip("/")
    filesystem, inner = _filesystem(root)
    names = [x.base_name for x in filesystem.get_file_info(fs.FileSelector(inner)) if x.type == fs.FileType.Directory]

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("tournament").to_pylist():
                filesystem, inner = _filesystem(f"{root}/{name}")
                found = [x for x in filesystem.get_file_info(fs.FileSelector(inner)) if x.is_file and x.base_name.endswith(".dem")]
                keys = [f"{name}/{x.base_name}" for x in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.string()), pa.array([f"{root}/{key}" for key in keys], pa.string()),
                     pa.array([x.mtime_ns // 1000 for x in found], pa.timestamp("us", "UTC")), pa.array([x.size for x in found], pa.int64())],
                    names=["demo_key", "path", "modified_at", "length"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return spark.createDataFrame([(x,) for x in names], "tournament string").repartition(tasks, "tournament").mapInArrow(
        files, "demo_key string, path string, modified_at timestamp, length long")


def decode_replays(files: DataFrame, decoder: Decoder, relations: dict[str, T.StructType],
                   properties: tuple[str, ...] = PLAYER_PROPERTIES) -> DataFrame:
    """Decode every file of ``files`` (demo_key, path) into the long relation frame.

    A file that cannot be read or decoded, or lacks a column that the tables need, yields
    one row with its error message and no relation rows, so one bad file never
    fails the job. Other columns that a file lacks are null.
    """
    schema = decoded_schema(relations)
    arrow_schema = to_arrow_schema(schema)
    names = list(relations)

    def rows_of(key: str, name: str, table: pa.Table) -> pa.RecordBatch:
        n = table.num_rows
        fields = list(arrow_schema.field(name).type)
        missing = {f.name for f in fields} - set(table.column_names)
        if needed := sorted(missing & set(REQUIRED.get(name, ()))):
            raise KeyError(f"{name} lacks {', '.join(needed)}")
        values = [pa.nulls(n, f.type) if f.name in missing else table[f.name].cast(f.type).combine_chunks() for f in fields]
        columns = [pa.repeat(key, n), pa.repeat(name, n), pa.array(np.arange(n)), pa.nulls(n, pa.string()), pa.nulls(n, pa.string())]
        columns += [pa.StructArray.from_arrays(values, fields=fields) if other == name else pa.nulls(n, arrow_schema.field(other).type) for other in names]
        return pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    def header(key: str, map_name: str | None, error: str | None) -> pa.RecordBatch:
        columns = [pa.array([key], pa.string()), pa.nulls(1, pa.string()), pa.nulls(1, pa.int64()), pa.array([error], pa.string()), pa.array([map_name], pa.string())]
        return pa.RecordBatch.from_arrays(columns + [pa.nulls(1, arrow_schema.field(n).type) for n in names], schema=arrow_schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, path in zip(batch.column("demo_key").to_pylist(), batch.column("path").to_pylist()):
                try:
                    map_name, decoded = decoder(_read_bytes(path), properties)
                    # All relations are converted before any is passed on: a file counts whole or not at all.
                    rows = [header(key, map_name, None), *(rows_of(key, name, decoded[name]) for name in names if name in decoded)]
                except Exception as exc:
                    rows = [header(key, None, f"{type(exc).__name__}: {exc}")]
                yield from rows

    return files.select("demo_key", "path").mapInArrow(decode, schema)


def decoded_files(decoded: DataFrame) -> DataFrame:
    """(demo_key, map_name, decoder_error) of every decoded file."""
    return decoded.where(F.col("relation").isNull()).select("demo_key", "map_name", F.col("error").alias("decoder_error"))


def split_relations(decoded: DataFrame, relations: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """One frame per relation: ``demo_key``, ``seq`` and the relation's columns."""
    return {
        name: decoded.where(F.col("relation") == name).select("demo_key", "seq", f"{name}.*")
        for name in relations
    }


def decode_errors(decoded: DataFrame) -> DataFrame:
    """(demo_key, error) of files the decoder could not read."""
    return decoded.where(F.col("error").isNotNull()).select("demo_key", "error")


def stage_decoded(decoded: DataFrame, folder: str) -> None:
    """Write the decoded rows once, partitioned by relation, for later jobs."""
    decoded.write.mode("overwrite").partitionBy("relation").parquet(folder)
