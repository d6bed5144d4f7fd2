"""Chart data and display tables of the dashboard, as DataFrames (nothing is drawn)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.operators import charts as C
from accountlens.operators import history as H
from accountlens.operators import summary as S
from accountlens.sources.tables import Tables


def _rows(spark: SparkSession, tables_dir: str, session_id: int | None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return H.session_profile_rows(t.profile_snapshots, t.profiles, session_id)


def _topk(spark: SparkSession, tables_dir: str, k: int, profile_id: int | None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return H.newest_per_profile(H.profile_history(t.profile_snapshots, t.parse_sessions, profile_id), k)


def _recent(spark: SparkSession, tables_dir: str, k: int) -> DataFrame:
    t = Tables(spark, tables_dir)
    return S.newest_summaries(t.parse_sessions, t.profile_snapshots, t.profiles, k)


def value_by_account(spark: SparkSession, tables_dir: str, session_id: int | None = None) -> DataFrame:
    """Library and inventory value per account of a run, as two series."""
    return C.value_points(_rows(spark, tables_dir, session_id))


def games_by_account(spark: SparkSession, tables_dir: str, session_id: int | None = None) -> DataFrame:
    """Game count per account of a run."""
    return _rows(spark, tables_dir, session_id).select("session_id", "steam_id", "nickname", "games_count")


def level_series(spark: SparkSession, tables_dir: str, k: int = 50, profile_id: int | None = None) -> DataFrame:
    """An account's level over its newest k runs."""
    return _topk(spark, tables_dir, k, profile_id).select("profile_id", "session_id", "parse_time", "steam_level")


def games_series(spark: SparkSession, tables_dir: str, k: int = 50, profile_id: int | None = None) -> DataFrame:
    """An account's game count over its newest k runs."""
    return _topk(spark, tables_dir, k, profile_id).select("profile_id", "session_id", "parse_time", "games_count")


def value_series(spark: SparkSession, tables_dir: str, k: int = 50, profile_id: int | None = None) -> DataFrame:
    """An account's library, inventory and total value over its newest k runs."""
    return C.series_points(_topk(spark, tables_dir, k, profile_id))


def value_trend(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Grand total value of the latest k runs over time."""
    return _recent(spark, tables_dir, k).select("session_id", "rank", "parse_time", "grand_total_value")


def history_table(spark: SparkSession, tables_dir: str, profile_id: int | None = None) -> DataFrame:
    """An account's history as run time, level, games and the three values."""
    t = Tables(spark, tables_dir)
    return H.profile_history(t.profile_snapshots, t.parse_sessions, profile_id).select(
        "profile_id", "session_id", "parse_time_display", "steam_level", "games_count", "library_value",
        "inventory_value", "total_value",
    )


def sessions_table(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The all-runs table: the latest k runs with mean level and total value as text."""
    return C.table_columns(_recent(spark, tables_dir, k))


def profile_cards(spark: SparkSession, tables_dir: str, session_id: int | None = None) -> DataFrame:
    """Per-account cards of a run: name, avatar, level, country, id, games, amounts, link."""
    return C.card_columns(_rows(spark, tables_dir, session_id))


def session_labels(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Picker labels of the latest k runs, home-page labels of the first five, and the count."""
    return C.label_columns(_recent(spark, tables_dir, k))


def session_kpis(spark: SparkSession, tables_dir: str, session_id: int | None = None) -> DataFrame:
    """Five headline figures per run (or of one run): inputs, successes, games, mean level, value."""
    t = Tables(spark, tables_dir)
    summary = S.session_summary(t.parse_sessions, t.profile_snapshots, t.profiles)
    if session_id is not None:
        summary = summary.filter(F.col("session_id") == F.lit(session_id))
    return C.kpi_columns(summary)
