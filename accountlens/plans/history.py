"""Jobs over the stored history: run summaries, drill-downs and account histories.

Every job takes the session and the folder holding the tables, reads them with their
fixed schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.functions.dates import run_date
from accountlens.functions.numbers import money_total
from accountlens.operators import history as H
from accountlens.operators import summary as S
from accountlens.sources.tables import Tables


def _summary(t: Tables, **kw) -> DataFrame:
    return S.session_summary(t.parse_sessions, t.profile_snapshots, t.profiles, **kw)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored run with its counters and snapshot measures; zeros for empty runs."""
    return _summary(Tables(spark, tables_dir))


def session_summary_nullable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run summary with NULL sums and mean for runs without snapshots."""
    return _summary(Tables(spark, tables_dir), empty_as_zero=False)


def approx_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run summary with a HyperLogLog sketch count of countries (about 1.6% error).

    The exact distinct count needs an extra aggregation level keyed by (run, country);
    the sketch is one mergeable buffer per run, combined map-side in a single
    aggregation, and stays compact however many rows a run has.
    """
    return _summary(Tables(spark, tables_dir), approximate_countries=True)


def global_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals over the whole history: profiles, runs, snapshots, last run, games, value."""
    t = Tables(spark, tables_dir)
    return S.global_stats(t.parse_sessions, t.profile_snapshots, t.profiles)


def session_profiles(spark: SparkSession, tables_dir: str, session_id: int | None = None) -> DataFrame:
    """A run's accounts (or every run's) with current attributes, snapshot values and value rank."""
    t = Tables(spark, tables_dir)
    return H.rank_by_value(H.session_profile_rows(t.profile_snapshots, t.profiles, session_id))


def country_distribution(spark: SparkSession, tables_dir: str, session_id: int | None = None) -> DataFrame:
    """Accounts per current country in a run; NULL and '' merge into the unknown label."""
    t = Tables(spark, tables_dir)
    return S.country_distribution(H.session_profile_rows(t.profile_snapshots, t.profiles, session_id))


def session_by_id(spark: SparkSession, tables_dir: str, session_id: int | None = None) -> DataFrame:
    """The summary row of one run (by default the run with the greatest id)."""
    t = Tables(spark, tables_dir)
    wanted = F.lit(session_id) if session_id is not None else t.parse_sessions.agg(F.max("id")).scalar()
    return _summary(t).filter(F.col("session_id") == wanted)


def profile_history(spark: SparkSession, tables_dir: str, profile_id: int | None = None) -> DataFrame:
    """Every stored snapshot of an account (or of all accounts) with its run's time."""
    t = Tables(spark, tables_dir)
    return H.profile_history(t.profile_snapshots, t.parse_sessions, profile_id)


def profile_history_topk(
    spark: SparkSession, tables_dir: str, k: int = 50, profile_id: int | None = None
) -> DataFrame:
    """Each account's newest k snapshots by run time, with rank."""
    t = Tables(spark, tables_dir)
    return H.newest_per_profile(H.profile_history(t.profile_snapshots, t.parse_sessions, profile_id), k)


def recent_sessions(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The newest k run summaries, newest first, with rank."""
    t = Tables(spark, tables_dir)
    return S.newest_summaries(t.parse_sessions, t.profile_snapshots, t.profiles, k)


def session_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run against the run before it: change in successes, games and total value.

    The window runs over the summary, one row per run, which is small however large the
    snapshot history grows.
    """
    summary = _summary(Tables(spark, tables_dir))
    w = Window.orderBy(F.col("parse_time").asc_nulls_first(), F.col("session_id").asc_nulls_first())

    def prev(c: str):
        return F.lag(c).over(w)

    return summary.select(
        "session_id",
        prev("session_id").alias("prev_session_id"),
        (F.col("successful_profiles") - prev("successful_profiles")).alias("successful_change"),
        (F.col("total_games") - prev("total_games")).alias("games_change"),
        (F.col("grand_total_value") - prev("grand_total_value")).alias("value_change"),
    )


def account_changes(spark: SparkSession, tables_dir: str, profile_id: int | None = None) -> DataFrame:
    """Each stored snapshot against the account's previous one: change in level, games and value."""
    t = Tables(spark, tables_dir)
    return H.account_changes(H.profile_history(t.profile_snapshots, t.parse_sessions, profile_id))


def value_quantiles(spark: SparkSession, tables_dir: str, session_id: int | None = None) -> DataFrame:
    """The spread of account values in each run (or in one): quartiles and top decile of the total value."""
    t = Tables(spark, tables_dir)
    sessions = t.parse_sessions if session_id is None else t.parse_sessions.filter(F.col("id") == F.lit(session_id))
    rows = H.session_profile_rows(t.profile_snapshots, t.profiles, session_id)
    return H.value_quantiles(rows, sessions, {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9})


def portfolio_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What all tracked accounts are worth now (the latest run's row), and were worth at each run."""
    t = Tables(spark, tables_dir)
    return H.portfolio_value(t.parse_sessions, t.profile_snapshots)


def stale_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored account's last run with a snapshot and the number of stored runs since."""
    t = Tables(spark, tables_dir)
    return H.stale_profiles(t.profiles, t.profile_snapshots, t.parse_sessions)


def derived_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot's total value from its parts, and its run's UTC date."""
    t = Tables(spark, tables_dir)
    runs = t.parse_sessions.select(F.col("id").alias("session_id"), run_date(F.col("parse_time")).alias("parse_date"))
    return t.profile_snapshots.join(runs, "session_id", "left").select(
        "session_id", "profile_id", "library_value", "inventory_value",
        money_total(F.col("library_value"), F.col("inventory_value")).alias("total_value"), "parse_date",
    )
