"""Streaming readers of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountlens.config import ensure_utc
from accountlens.schemas import TABLES


def stream_path(tables_dir: str, name: str) -> str:
    """A glob matching the table's file or folder; a file stream source needs a pattern
    (or a folder), not a single file path."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream of the rows of ``name`` with its fixed schema; new files are new rows."""
    ensure_utc(spark)
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(stream_path(tables_dir, name))
