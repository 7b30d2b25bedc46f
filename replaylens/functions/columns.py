"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark SQL functions, so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The two side codes a decoded replay uses, lower case.
SIDES = ("ct", "t")


def utc_wall_clock(col: str | Column) -> Column:
    """A zoned timestamp as its UTC wall-clock time, without zone.

    Adding epoch microseconds to the NTZ epoch is independent of the
    session time zone, unlike a plain cast.
    """
    c = F.col(col) if isinstance(col, str) else col
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch)


def match_pin(key: str | Column, digits: int = 4) -> Column:
    """Stable numeric pin for a replay key.

    The first 8 hex digits of SHA-256 of the key's UTF-8 bytes, read as an
    unsigned integer, modulo ``10**digits``, zero padded.
    """
    if not 1 <= digits <= 9:
        raise ValueError("digits must lie in 1..9")
    k = F.col(key) if isinstance(key, str) else key
    head = F.conv(F.substring(F.sha2(k, 256), 1, 8), 16, 10).cast("bigint")
    return F.lpad((head % F.lit(10**digits)).cast("string"), digits, "0")


def opposing(a: str | Column, b: str | Column) -> Column:
    """True when both values are non-null and differ (an enemy pairing)."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return ca.isNotNull() & cb.isNotNull() & (ca != cb)


def count_if(cond: Column) -> Column:
    """Count of rows where ``cond`` is true, as a 64-bit integer (0 if none)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the divisor is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def once_per_row(df: DataFrame, *keys: str) -> DataFrame:
    """Drop verbatim repeats: rows equal in ``keys`` are copies of one row."""
    return df.dropDuplicates(list(keys))
