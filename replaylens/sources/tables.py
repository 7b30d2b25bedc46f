"""Reading decoded replay relations stored as Parquet.

A folder holds one ``<relation>.parquet`` dataset per raw relation (see
``schemas.RAW_TABLES``). Reads are lazy; Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replaylens.sources.schemas import RAW_TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored relation, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw_tables(spark: SparkSession, folder: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """All raw relations of a folder, by name."""
    return {name: read_table(spark, folder, name) for name in names}
