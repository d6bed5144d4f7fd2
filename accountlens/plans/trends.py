"""Jobs on how accounts change over time: outages, shifts, charts, retention, overlap and past countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import scratch_location
from accountlens.operators import account_series as S
from accountlens.operators import attempts as A
from accountlens.operators import cohorts as C
from accountlens.operators import countries
from accountlens.operators import history as H
from accountlens.operators import lookup_reports as L
from accountlens.plans.landed import manifested_lookups, written_lookups
from accountlens.plans.maintenance import upsert_snapshots
from accountlens.sources import sinks
from accountlens.sources.tables import Tables

FILLED_COLUMNS = ["session_id", "profile_id", *S.VALUES, "total_value", "filled_from"]


def fill_outages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the snapshot history with failed lookups filled in to a new location, and return it."""
    t = Tables(spark, tables_dir)
    filled = S.fill_outages(t.profile_snapshots, t.parse_sessions).select(*FILLED_COLUMNS)
    path = sinks.write_table(filled, out_dir or scratch_location(spark, "filled"), "profile_snapshots")
    return spark.read.schema(filled.schema).parquet(path)


def account_shifts(spark: SparkSession, tables_dir: str, min_runs: int = 3) -> DataFrame:
    """Lasting changes in each account's level, games and value, with outages filled."""
    t = Tables(spark, tables_dir)
    return S.account_shifts(S.fill_outages(t.profile_snapshots, t.parse_sessions), min_runs)


def history_thumbnails(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Each account's value history as a chart of at most ``n`` points."""
    t = Tables(spark, tables_dir)
    return S.history_thumbnails(H.profile_history(t.profile_snapshots, t.parse_sessions), n)


def account_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the accounts that joined in each run, how many are present in each later run."""
    t = Tables(spark, tables_dir)
    return C.account_retention(t.parse_sessions, t.profile_snapshots)


def shared_accounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accounts that any two months of runs have in common, estimated from a stored sketch of each run."""
    t = Tables(spark, tables_dir)
    path = sinks.write_table(C.account_sketches(t.profile_snapshots), out_dir or scratch_location(spark, "sketches"), "account_sketches")
    sketches = spark.read.schema("session_id bigint, accounts binary").parquet(path)
    months = t.parse_sessions.select(F.trunc("parse_time", "month").alias("period"), F.col("id").alias("session_id"))
    periods = C.period_sketches(months, sketches)
    first, second = (periods.select(*(F.col(c).alias(f"{side}_{c}") for c in periods.columns)) for side in ("first", "second"))
    found = C.shared_accounts(first, second, F.col("first_period") < F.col("second_period"))
    return found.withColumnsRenamed({"first_period": "first_month", "second_period": "second_month"})


def countries_at_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts of each run by the country they had at that time.

    The replies are decoded once, both for the countries and for the snapshots.
    """
    _, accounts, vanity, replies = manifested_lookups(spark, tables_dir)
    inputs = A.identified_inputs(accounts, vanity)
    found = written_lookups(spark, inputs, replies)
    seen = L.observed_details(found)
    present = upsert_snapshots(spark, tables_dir, A.judge_inputs(inputs, found)).where("steam_id is not null").select("session_id", "steam_id")
    return countries.countries_at_run(present, countries.country_observations(seen, Tables(spark, tables_dir).profiles))
