"""Incremental ingest: each run is ingested when its manifest lands.

The manifests table is read as a stream with a checkpoint, so a restart resumes after
the last committed batch. A manifest is only written after its run has fully landed,
so each batch reads its runs' inputs and replies in full, in batch mode, and ingests
them exactly as the batch job does. No watermark or state store is needed.

Every batch writes a complete new version of the history (sessions, profiles and
snapshots) into its own folder and then appends (batch id, folder) to a version log.
The next batch starts from the newest logged version, so a batch that fails before its
log entry is simply redone from the same starting point, and a manifest seen again
changes nothing: upserts keep the latest (session_id, input_pos) writer and replace a
run's rows by the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import ensure_utc, scratch_location
from accountlens.operators import maintain as M
from accountlens.plans.ingest import ingest, stored_sessions
from accountlens.sources.tables import Tables, table_exists
from accountlens.streaming.sources import read_stream

VERSIONS = "batch bigint, folder string"


def _versions_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/versions"


def current_version(spark: SparkSession, state_dir: str) -> str | None:
    """Folder of the newest committed history version, or None before the first batch."""
    path = _versions_path(state_dir)
    if not table_exists(spark, path):
        return None
    log = spark.read.schema(VERSIONS).parquet(path)
    newest = log.orderBy(F.col("batch").desc()).select("folder").limit(1).collect()
    return newest[0]["folder"] if newest else None


def ingest_batch(spark: SparkSession, landing_dir: str, state_dir: str, manifests: DataFrame, batch_id: int) -> None:
    """Ingest the runs of one batch of manifests on top of the newest history version."""
    ensure_utc(spark)
    runs = M.manifested_runs(manifests)
    base = current_version(spark, state_dir) or landing_dir
    landing = Tables(spark, landing_dir)
    history = Tables(spark, base)
    tables = landing.replace(
        parse_sessions=history.parse_sessions, profiles=history.profiles, profile_snapshots=history.profile_snapshots
    )
    folder = f"{state_dir.rstrip('/')}/history/{batch_id}-{uuid.uuid4().hex}"
    ingest(spark, tables, folder, runs=runs)
    spark.createDataFrame([(batch_id, folder)], VERSIONS).write.mode("append").parquet(_versions_path(state_dir))


def run_incremental_ingest(
    spark: SparkSession, landing_dir: str, state_dir: str, max_files: int | None = None
) -> str | None:
    """Ingest every manifest landed so far (available-now trigger); returns the newest version."""
    manifests = read_stream(spark, landing_dir, "manifests", max_files)
    query = (
        manifests.writeStream.foreachBatch(
            lambda batch, batch_id: ingest_batch(spark, landing_dir, state_dir, batch, batch_id)
        )
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_version(spark, state_dir)


def incremental_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep the history current from the manifest stream; returns the sessions table."""
    state = state_dir or scratch_location(spark, "incremental")
    folder = run_incremental_ingest(spark, tables_dir, state) or tables_dir
    if folder == tables_dir:
        return stored_sessions(spark, tables_dir)
    return stored_sessions(spark, folder)
