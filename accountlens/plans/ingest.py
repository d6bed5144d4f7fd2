"""Ingest of landed runs into the stored history, and the writers built on it.

One ingest covers every run with a manifest at once:

  manifests, accounts, responses  -> attempts (built once, written, read back)
  attempts                        -> quarantine of failed inputs (written)
  profiles + successes            -> profiles (new location)
  snapshots + successes           -> snapshots (split by run; runs without a success
                                     are copied as stored, without a shuffle)
  sessions + counters             -> sessions (split by run, written last)
  attempts                        -> one report per run with a success

All outputs are functions of the inputs only (run time taken from the manifests, new
ids numbered deterministically), so running it again on the same tables writes the
same rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from accountlens.config import ensure_utc, scratch_location
from accountlens.functions.dates import stamp_time
from accountlens.operators import attempts as A
from accountlens.operators import maintain as M
from accountlens.operators import reports as R
from accountlens.schemas import (
    ACCOUNTS,
    GAME_PRICE,
    ITEM_PRICE,
    PARSE_SESSIONS,
    PROFILE_SNAPSHOTS,
    PROFILES,
    SESSIONS_OUT,
)
from accountlens.sources import sinks
from accountlens.sources.tables import Tables, table_exists, table_path

ATTEMPTS = StructType(
    [
        StructField("session_id", ACCOUNTS["session_id"].dataType),
        StructField("input_pos", ACCOUNTS["input_pos"].dataType),
        StructField("input", StringType()),
        StructField("success", BooleanType()),
        StructField("error", StringType()),
        *[PROFILES[c] for c in ("steam_id", "nickname", "country", "avatar_url", "steam_level")],
        PROFILE_SNAPSHOTS["games_count"],
        PROFILE_SNAPSHOTS["library_value"],
        PROFILE_SNAPSHOTS["inventory_value"],
        PROFILES["profile_url"],
        ACCOUNTS["parsed_at"],
    ]
)

QUARANTINE = StructType(
    [ACCOUNTS["session_id"], ACCOUNTS["input_pos"], StructField("account", StringType()), StructField("error", StringType())]
)


@dataclass
class IngestOutput:
    """Where one ingest wrote its tables; ``folder`` is itself a readable tables folder."""

    folder: str
    reports: str


def landed_runs(t: Tables) -> DataFrame:
    return M.manifested_runs(t.manifests)


def manifested_attempts(
    t: Tables, runs: DataFrame, game_price: str | Decimal = GAME_PRICE, item_price: str | Decimal = ITEM_PRICE
) -> DataFrame:
    """Attempts of the manifested runs only; other runs' inputs and replies are not read."""
    ids = runs.select("session_id")
    accounts = t.accounts.join(ids, "session_id", "left_semi")
    responses = t.responses.join(ids, "session_id", "left_semi")
    return A.build_attempts(accounts, responses, game_price, item_price)


def written_attempts(
    spark: SparkSession,
    t: Tables,
    runs: DataFrame,
    out_dir: str,
    game_price: str | Decimal = GAME_PRICE,
    item_price: str | Decimal = ITEM_PRICE,
) -> DataFrame:
    """Build the attempts of ``runs`` once, write them split by run and read them back.

    Every later step reads the written attempts, so the replies are decoded once and a
    lost executor recomputes from the written files, not from the raw replies.
    """
    return write_attempts(spark, manifested_attempts(t, runs, game_price, item_price), out_dir)


def write_attempts(spark: SparkSession, attempts: DataFrame, out_dir: str) -> DataFrame:
    """Write attempts split by run and read them back."""
    sinks.write_by_run(attempts, out_dir, "attempts", "session_id", ATTEMPTS)
    return sinks.read_written(spark, out_dir, "attempts", ATTEMPTS)


def default_run_time(runs: DataFrame) -> Column:
    """The time an ingest stamps on changed rows: the latest landing time of its runs."""
    return runs.agg(F.max("landed_at")).scalar()


def next_sessions(t: Tables, runs: DataFrame, counters: DataFrame, run_time: Column) -> DataFrame:
    """Sessions after ingest: landed runs take the manifest's time and their counters."""
    opened = M.open_sessions(t.parse_sessions, runs)
    closed = M.close_sessions(opened, runs, counters, take_run_times=True)
    return M.touch_updated_at(closed, run_time)


def ingest(
    spark: SparkSession,
    t: Tables,
    out_dir: str,
    run_time: Column | None = None,
    game_price: str | Decimal = GAME_PRICE,
    item_price: str | Decimal = ITEM_PRICE,
    runs: DataFrame | None = None,
) -> IngestOutput:
    """Ingest the manifested runs of ``t`` (or the given ``runs``) and write every output."""
    ensure_utc(spark)
    runs = landed_runs(t) if runs is None else runs
    run_time = default_run_time(runs) if run_time is None else run_time

    attempts = written_attempts(spark, t, runs, out_dir, game_price, item_price)
    sinks.write_by_run(A.failures(attempts), out_dir, "quarantine", "session_id", QUARANTINE)

    successes = A.successes(attempts)
    sinks.write_version(M.upsert_profiles(t.profiles, successes), out_dir, "profiles", PROFILES)
    profiles_after = sinks.read_written(spark, out_dir, "profiles", PROFILES)

    untouched, touched = M.snapshot_upsert_parts(t.profile_snapshots, profiles_after, successes)
    sinks.write_by_run(not_yet_written(untouched, out_dir, "profile_snapshots", "session_id"), out_dir, "profile_snapshots", "session_id", PROFILE_SNAPSHOTS)
    sinks.write_by_run(touched, out_dir, "profile_snapshots", "session_id", PROFILE_SNAPSHOTS, cluster_by=["profile_id"])

    reports = f"{out_dir.rstrip('/')}/reports"
    write_run_reports(attempts, runs, reports)

    sessions = next_sessions(t, runs, A.session_counters(attempts), run_time)
    others = not_yet_written(sessions.filter(~F.col("touched")), out_dir, "parse_sessions", "id")
    sinks.write_by_run(sessions.filter("touched").unionByName(others), out_dir, "parse_sessions", "id", PARSE_SESSIONS)
    return IngestOutput(out_dir, reports)


def not_yet_written(rows: DataFrame, out_dir: str, name: str, run_column: str) -> DataFrame:
    """Stored rows of runs that the output lacks. A folder that is written again has them, perhaps newer."""
    path = table_path(out_dir, name)
    if not table_exists(rows.sparkSession, path):
        return rows
    # The runs are the names of the table's parts, so no data is read.
    written = rows.sparkSession.read.parquet(path).select(F.col(run_column).cast("bigint").alias(run_column)).distinct()
    return rows.join(written, run_column, "left_anti").select(rows.columns)


def write_run_reports(attempts: DataFrame, runs: DataFrame, path: str) -> None:
    """One report per run with at least one success, named by the run's time stamp."""
    stamps = runs.select("session_id", stamp_time(F.col("parse_time")).alias("timestamp_str"))
    summary = R.report_summary(attempts, runs).join(stamps, "session_id")
    details = R.report_details(attempts, runs).join(stamps, "session_id")
    sinks.write_reports(summary, details, path)


def stored_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The sessions table of an ingest output with the derived run date."""
    s = sinks.read_written(spark, folder, "parse_sessions", PARSE_SESSIONS)
    return s.select(*[F.to_date("parse_time").alias(f.name) if f.name == "parse_date" else F.col(f.name) for f in SESSIONS_OUT.fields])


def ingest_session(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every fully landed run and return the sessions table after the job."""
    t = Tables(spark, tables_dir, verify=True)
    out = ingest(spark, t, out_dir or scratch_location(spark, "ingest"))
    return stored_sessions(spark, out.folder)


def sink_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Persist the three tables of an ingest and count what reads back per table and run."""
    t = Tables(spark, tables_dir, verify=True)
    out = ingest(spark, t, out_dir or scratch_location(spark, "sink"))
    sessions = sinks.read_written(spark, out.folder, "parse_sessions", PARSE_SESSIONS)
    snapshots = sinks.read_written(spark, out.folder, "profile_snapshots", PROFILE_SNAPSHOTS)
    profiles = sinks.read_written(spark, out.folder, "profiles", PROFILES)

    def counted(df: DataFrame, table: str, run: str) -> DataFrame:
        return df.groupBy(F.col(run).alias("session_id")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "session_id", "rows"
        )

    return (
        counted(sessions, "parse_sessions", "id")
        .unionByName(counted(profiles, "profiles", "last_session_id"))
        .unionByName(counted(snapshots, "profile_snapshots", "session_id"))
    )


def sink_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one report per manifested run with a success and list what was written."""
    ensure_utc(spark)
    t = Tables(spark, tables_dir, verify=True)
    runs = landed_runs(t)
    path = out_dir or scratch_location(spark, "reports")
    write_run_reports(written_attempts(spark, t, runs, scratch_location(spark, "attempts")), runs, path)
    written = spark.read.schema("accounts int, timestamp_str string, session_id bigint, section string").json(path)
    per_report = written.groupBy("session_id", "timestamp_str").agg(
        F.max(F.when(F.col("section") == "summary", F.col("accounts"))).alias("accounts"),
        F.count_if(F.col("section") == "details").cast("int").alias("detail_rows"),
    )
    return per_report.select("session_id", "timestamp_str", "accounts", "detail_rows")
