"""Tables that a job writes in order to read them more than once, in the session's shared folder.

A written table cuts the lineage, so a lost executor costs a reread and not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountlens.config import scratch_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint folder and read it back."""
    path = scratch_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")
