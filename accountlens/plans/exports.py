"""Exports and the dashboard rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import ensure_utc, scratch_location
from accountlens.operators import history as H
from accountlens.operators import summary as S
from accountlens.operators import charts as C
from accountlens.plans import history
from accountlens.sources import sinks
from accountlens.sources.tables import Tables


def export_sessions_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the run summaries as JSON lines (exact decimals, UTC times) and read them back."""
    ensure_utc(spark)
    summary = history.session_summary(spark, tables_dir)
    path = out_dir or scratch_location(spark, "sessions-json")
    sinks.write_json_export(summary, path)
    return sinks.read_json_export(spark, path, summary.schema)


def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild every dashboard dataset from one read of the stored tables.

    The three tables are opened once and every dataset is derived from those frames, so
    all of them see the same file listing. The shared intermediates (run summary,
    drill-down rows, account histories) are written once and read back, and each
    dataset is written under ``<out>/<name>``. Returns (dataset, rows).
    """
    ensure_utc(spark)
    t = Tables(spark, tables_dir)
    out = (out_dir or scratch_location(spark, "dashboard")).rstrip("/")

    def staged(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/_stage/{name}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    summary = staged("summary", S.session_summary(t.parse_sessions, t.profile_snapshots, t.profiles))
    rows = staged("session_rows", H.session_profile_rows(t.profile_snapshots, t.profiles))
    topk = H.newest_per_profile(H.profile_history(t.profile_snapshots, t.parse_sessions), 50)
    recent100 = H.newest_runs(summary, 100)
    recent50 = H.newest_runs(summary, 50)

    datasets = {
        "session_summary": summary,
        "recent_sessions": recent100,
        "session_profiles": H.rank_by_value(rows),
        "country_distribution": S.country_distribution(rows),
        "value_by_account": C.value_points(rows),
        "games_by_account": rows.select("session_id", "steam_id", "nickname", "games_count"),
        "profile_cards": C.card_columns(rows),
        "profile_history_topk": topk,
        "value_series": C.series_points(topk),
        "value_trend": recent100.select("session_id", "rank", "parse_time", "grand_total_value"),
        "session_labels": C.label_columns(recent50),
        "session_kpis": C.kpi_columns(summary),
        "global_stats": S.global_stats(t.parse_sessions, t.profile_snapshots, t.profiles),
    }
    counts = []
    for name, df in datasets.items():
        path = f"{out}/{name}"
        df.write.mode("errorifexists").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
