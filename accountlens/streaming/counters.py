"""Live per-run input counters from the landing input lists.

Repeated rows are dropped by a streaming deduplication on (session_id, input_pos), whose
state is kept in the checkpoint, so a copy that lands in a later batch or after a
restart is not counted again. The per-run aggregate (one row per run) is emitted in
complete mode; each batch's result is written under its batch id, so a replayed batch
rewrites only its own folder and readers take the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import scratch_location
from accountlens.streaming.sources import read_stream

COUNTERS = "session_id bigint, inputs bigint, first_parsed_at timestamp, last_parsed_at timestamp, batch bigint"


def live_counters(accounts: DataFrame) -> DataFrame:
    return accounts.dropDuplicates(["session_id", "input_pos"]).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("inputs"),
        F.min("parsed_at").alias("first_parsed_at"),
        F.max("parsed_at").alias("last_parsed_at"),
    )


def run_counters_stream(spark: SparkSession, tables_dir: str, state_dir: str, max_files: int | None = None) -> str:
    """Process everything landed so far (available-now trigger) and return the output folder."""
    out = f"{state_dir.rstrip('/')}/counters"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(out)
        )

    query = (
        live_counters(read_stream(spark, tables_dir, "accounts", max_files))
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out


def latest_counters(spark: SparkSession, out: str) -> DataFrame:
    written = spark.read.schema(COUNTERS).parquet(out)
    newest = written.agg(F.max("batch")).scalar()
    return written.filter(F.col("batch") == newest).drop("batch")


def stream_session_counters(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Inputs landed per run, from the input lists read as a stream."""
    state = state_dir or scratch_location(spark, "stream-counters")
    return latest_counters(spark, run_counters_stream(spark, tables_dir, state))
