"""Writers of the stored tables, run reports and exports.

Tables are written as Parquet under ``<folder>/<name>.parquet``, so an output folder
can be read back with the same readers. Per-run tables are split by run; rewriting
runs replaces only those runs' partitions (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from accountlens.sources.tables import current_path, table_path, version_paths

JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """The frame's columns in the schema's order and types (a value that does not fit fails the job)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, tables_dir: str, name: str, schema: StructType | None = None) -> str:
    """Write a whole table to a location that is not read by the same job."""
    path = table_path(tables_dir, name)
    (conform(df, schema) if schema is not None else df).write.mode("errorifexists").parquet(path)
    return path


def write_version(df: DataFrame, tables_dir: str, name: str, schema: StructType) -> str:
    """Write a whole table beside its earlier versions, if there are any; readers take the newest."""
    path = version_paths(df.sparkSession, tables_dir, name)[1]
    conform(df, schema).write.mode("errorifexists").parquet(path)
    return path


def write_by_run(
    df: DataFrame,
    tables_dir: str,
    name: str,
    run_column: str,
    schema: StructType | None = None,
    cluster_by: list[str] | None = None,
) -> str:
    """Write a per-run table split by ``run_column``, replacing only the runs present in ``df``.

    ``cluster_by`` range-partitions the rows first, so each run is spread over few,
    sorted files (cheap point lookups by those keys through Parquet statistics).
    """
    path = table_path(tables_dir, name)
    out = conform(df, schema) if schema is not None else df
    if cluster_by:
        out = out.repartitionByRange(*[F.col(c) for c in [run_column, *cluster_by]])
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(run_column)
        .parquet(path)
    )
    return path


def read_written(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(current_path(spark, tables_dir, name))


def write_json_export(df: DataFrame, path: str) -> None:
    """JSON lines with UTC times with offset, and decimals as text, which no reader rounds."""
    exact = [F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, DecimalType) else F.col(f.name) for f in df.schema.fields]
    (
        df.select(exact).write.mode("errorifexists")
        .option("timestampFormat", JSON_TIME_FORMAT)
        .option("timeZone", "UTC")
        .option("ignoreNullFields", "false")
        .json(path)
    )


def read_json_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("timestampFormat", JSON_TIME_FORMAT)
        .option("timeZone", "UTC")
        .option("mode", "FAILFAST")
        .json(path)
    )


def write_reports(summary: DataFrame, details: DataFrame, path: str) -> None:
    """One report folder per run, named by its time stamp, holding both sections.

    Rows of both sections go to
    ``<path>/timestamp_str=<stamp>/session_id=<run>/section=<summary|details>``;
    writing a run again replaces its folder and leaves other reports alone.
    """
    both = summary.withColumn("section", F.lit("summary")).unionByName(
        details.withColumn("section", F.lit("details")), allowMissingColumns=True
    )
    (
        both.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("timestampFormat", JSON_TIME_FORMAT)
        .option("timeZone", "UTC")
        .partitionBy("timestamp_str", "session_id", "section")
        .json(path)
    )
