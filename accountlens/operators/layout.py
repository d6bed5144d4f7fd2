"""A file layout in which looking up a run and looking up an account both skip most files.

Rows are sorted along a space-filling curve over runs and accounts: the bits of both places are
interleaved, so each file holds a block of some runs and some accounts. Parquet's statistics then
let a filter on either column skip the other blocks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each column is cut into 2^BITS parts of about equal size.
BITS = 5


def _places(df: DataFrame, columns: list[str]) -> list[Column]:
    """Which part of its column a value lies in, from 0. The borders between parts are quantiles."""
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    borders = df.agg(*(F.percentile_approx(c, shares).alias(c) for c in columns)).first()
    return [reduce(Column.__add__, ((F.col(c) > x).cast("int") for x in borders[c] or []), F.lit(0)) for c in columns]


def along_curve(df: DataFrame, columns: list[str]) -> Column:
    """The place of a row on the curve through all ``columns``."""
    places = _places(df, columns)
    bits = [
        F.shiftleft(F.shiftright(place, bit).bitwiseAND(F.lit(1)), bit * len(places) + i) for bit in range(BITS) for i, place in enumerate(places)
    ]
    return reduce(Column.bitwiseOR, bits)


def clustered(df: DataFrame, columns: list[str], files: int) -> DataFrame:
    """The rows dealt out to ``files`` tasks of about equal size along the curve, sorted for small row groups."""
    placed = df.withColumn("__curve", F.coalesce(along_curve(df, columns), F.lit(0)))
    return placed.repartitionByRange(files, "__curve", *columns).sortWithinPartitions("__curve", *columns).drop("__curve")


def lookup_shares(stored: DataFrame, column: str) -> DataFrame:
    """How many files a lookup by ``column`` has to read: the mean share of files that hold rows of one value."""
    placed = stored.select(F.col(column).alias("key"), F.col("_metadata.file_path").alias("file"))
    held = placed.groupBy("key", "file").agg(F.count(F.lit(1)).alias("rows"))
    per_key = held.groupBy("key").agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"))
    files = placed.agg(F.count_distinct("file").cast("int")).scalar()
    return per_key.agg(
        F.count(F.lit(1)).alias("keys"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), files.alias("files"), (F.avg("files") / files).alias("mean_share")
    ).select(F.lit(column).alias("lookup"), "keys", "rows", "files", "mean_share")
