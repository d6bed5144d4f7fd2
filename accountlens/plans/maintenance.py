"""Table maintenance jobs: session bookkeeping, upserts, deletes, checks and the catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import checkpoint_root, ensure_utc, keyed_location, scratch_location
from accountlens.functions.numbers import money_total
from accountlens.operators import attempts as A
from accountlens.operators import maintain as M
from accountlens.operators import summary as S
from accountlens.plans.ingest import landed_runs, manifested_attempts, write_attempts, written_attempts
from accountlens.schemas import PARSE_SESSIONS, PROFILE_SNAPSHOTS, STORED_TABLES, TABLES
from accountlens.sources import sinks
from accountlens.sources.tables import Tables, read_table, table_exists, table_path

SESSION_VIEW = "session_summary"


def open_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sessions plus a pending row for each landed run not yet stored."""
    t = Tables(spark, tables_dir)
    return M.open_sessions(t.parse_sessions, landed_runs(t)).select(*M.SESSION_COLUMNS)


def _closed(t: Tables) -> DataFrame:
    runs = landed_runs(t)
    counters = A.session_counters(manifested_attempts(t, runs))
    return M.close_sessions(M.open_sessions(t.parse_sessions, runs), runs, counters)


def close_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with each landed run's counters and final status set from its attempts."""
    return _closed(Tables(spark, tables_dir)).select(*M.SESSION_COLUMNS)


def touch_updated_at(spark: SparkSession, tables_dir: str, run_time: str | None = None) -> DataFrame:
    """Which session rows an ingest changed, with their creation and update stamps.

    ``run_time`` defaults to the latest landing time of the manifests.
    """
    t = Tables(spark, tables_dir)
    stamp = F.lit(run_time).cast("timestamp") if run_time else landed_runs(t).agg(F.max("landed_at")).scalar()
    return M.touch_updated_at(_closed(t), stamp).select("id", "touched", "created_at", "updated_at")


def upsert_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles after the successful attempts of the manifested runs, last write winning.

    The attempts are written once: both the numbering of new accounts and the result read them.
    """
    t = Tables(spark, tables_dir)
    attempts = written_attempts(spark, t, landed_runs(t), scratch_location(spark, "upsert"))
    return M.upsert_profiles(t.profiles, A.successes(attempts))


def upsert_snapshots(spark: SparkSession, tables_dir: str, attempts: DataFrame | None = None) -> DataFrame:
    """Snapshots after the successful attempts of the manifested runs.

    The attempts and the profiles after the upsert are each written once and read back,
    so the snapshot step reads fixed ids instead of recomputing the upsert. ``attempts`` are
    those of the manifested runs, if the caller has built them already.
    """
    t = Tables(spark, tables_dir)
    folder = scratch_location(spark, "upsert")
    attempts = manifested_attempts(t, landed_runs(t)) if attempts is None else attempts
    successes = A.successes(write_attempts(spark, attempts, folder))
    sinks.write_table(M.upsert_profiles(t.profiles, successes), folder, "profiles", TABLES["profiles"])
    profiles_after = sinks.read_written(spark, folder, "profiles", TABLES["profiles"])
    return M.upsert_snapshots(t.profile_snapshots, profiles_after, successes)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows that break the declared unique, not-null, reference, status and length rules."""
    t = Tables(spark, tables_dir)
    return M.check_constraints(t.parse_sessions, t.profiles, t.profile_snapshots, t.games)


def repair_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the stored tables so that they keep the declared rules; return rows read, kept and refused.

    The kept tables go to ``out_dir``, which ``check_constraints`` finds clean. The refused rows go to
    its ``quarantine`` folder, each with a rule that it broke and its number of copies. A snapshot whose
    run or account is refused goes with it. The source tables are only read.
    """
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    out = (out_dir or scratch_location(spark, "repair")).rstrip("/")
    counts = []
    for name in ("parse_sessions", "profiles", "games", "profile_snapshots"):
        parents = None
        if name == "profile_snapshots":
            parents = {"session_id": read_table(spark, out, "parse_sessions"), "profile_id": read_table(spark, out, "profiles")}
        path = sinks.write_table(M.judge_rows(getattr(t, name), name, parents), f"{out}/judged", name)
        judged = spark.read.parquet(path)
        kept, refused = F.col("rule").isNull(), F.col("copies") - F.col("rule").isNull().cast("int")
        rows = judged.filter(kept)
        if parents:
            rows = rows.withColumn("total_value", money_total(F.col("library_value"), F.col("inventory_value")))
        sinks.write_table(rows, out, name, TABLES[name])
        set_aside = judged.withColumn("copies", refused).filter("copies > 0").withColumn("rule", F.coalesce("rule", F.lit("unique")))
        sinks.write_table(set_aside, f"{out}/quarantine", name)
        counts.append(judged.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"), F.count_if(kept).alias("rows_kept"),
            F.coalesce(F.sum(refused), F.lit(0)).alias("rows_refused"),
        ).select(F.lit(name).alias("table_name"), "rows_read", "rows_kept", "rows_refused"))
    return reduce(DataFrame.unionByName, counts)


def delete_session(
    spark: SparkSession,
    tables_dir: str,
    session_id: int | None = None,
    profile_id: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Remove one run (by default the oldest stored run) and its snapshots; return what remains.

    With ``profile_id`` the account and all its snapshots are removed instead. The
    tables without the removed rows are written to ``out_dir``.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or scratch_location(spark, "delete")
    if profile_id is not None:
        profiles, snapshots = M.delete_profile(t.profiles, t.profile_snapshots, F.lit(profile_id).cast("bigint"))
        sinks.write_table(profiles, out, "profiles", TABLES["profiles"])
        sinks.write_table(t.parse_sessions, out, "parse_sessions", PARSE_SESSIONS)
    else:
        target = F.lit(session_id).cast("bigint") if session_id is not None else t.parse_sessions.agg(F.min("id")).scalar()
        sessions, snapshots = M.delete_session(t.parse_sessions, t.profile_snapshots, target)
        sinks.write_by_run(sessions, out, "parse_sessions", "id", PARSE_SESSIONS)
        sinks.write_table(t.profiles, out, "profiles", TABLES["profiles"])
    sinks.write_by_run(snapshots, out, "profile_snapshots", "session_id", PROFILE_SNAPSHOTS)
    remaining = sinks.read_written(spark, out, "profile_snapshots", PROFILE_SNAPSHOTS)
    return remaining.select(
        "session_id", "profile_id", "steam_level", "games_count", "library_value", "inventory_value",
        money_total(F.col("library_value"), F.col("inventory_value")).alias("total_value"),
        "parsed_at", "status", "error_message",
    )


def create_tables(spark: SparkSession, tables_dir: str, create_in: str | None = None) -> DataFrame:
    """Create each missing stored table empty, keep present ones, register the summary view.

    Tables are looked up in ``tables_dir`` and then in ``create_in``, where missing ones
    are created. Pass ``create_in=tables_dir`` to complete a folder in place; by default
    they go to a folder under the checkpoint folder that is fixed for ``tables_dir``, so
    the source folder is only read and a second run finds what the first created.
    Present tables are never rewritten. Returns (table_name, existed, rows).
    """
    ensure_utc(spark)
    target = create_in or keyed_location(spark, "created-tables", tables_dir)
    rows, found = [], {}
    for name in STORED_TABLES:
        here = table_path(tables_dir, name)
        there = table_path(target, name)
        if table_exists(spark, here):
            location, existed = tables_dir, True
        elif table_exists(spark, there):
            location, existed = target, True
        else:
            spark.createDataFrame([], TABLES[name]).write.mode("errorifexists").parquet(there)
            location, existed = target, False
        found[name] = read_table(spark, location, name)
        rows.append((name, existed, found[name].count()))
    S.session_summary(found["parse_sessions"], found["profile_snapshots"], found["profiles"]).createOrReplaceTempView(SESSION_VIEW)
    return spark.createDataFrame(rows, "table_name string, existed boolean, rows bigint")


def scan_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stored tables with their fixed schemas (failing on a mismatch) and count rows."""
    t = Tables(spark, tables_dir, verify=True)
    counts = [
        getattr(t, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in ("parse_sessions", "profiles", "profile_snapshots", "games")
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
