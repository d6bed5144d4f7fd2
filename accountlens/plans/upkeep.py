"""Jobs that keep derived and stored tables in good shape: saved summaries and the layout of the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import ensure_utc, scratch_location
from accountlens.operators import layout
from accountlens.operators import summary_store as S
from accountlens.plans.history import session_summary
from accountlens.plans.ingest import ingest
from accountlens.schemas import PROFILE_SNAPSHOTS
from accountlens.sources import sinks
from accountlens.sources.tables import Tables, table_exists


def save_summaries(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Bring the summaries saved in ``store`` up to those of ``tables_dir``; return the changes that it wrote.

    Unchanged runs are neither rewritten nor returned. Removed runs have only their id and ``change``.
    """
    current = session_summary(spark, tables_dir)
    found = table_exists(spark, store)
    log = spark.read.parquet(store) if found else spark.createDataFrame([], current.schema.add("change", "string").add("refresh", "long"))
    number = (log.agg(F.max("refresh")).first()[0] or 0) + 1
    changes = S.summary_changes(S.saved_summaries(log), current)
    changes.coalesce(1).withColumn("refresh", F.lit(number).cast("bigint")).write.mode("append").parquet(store)
    return spark.read.parquet(store).where(F.col("refresh") == number).drop("refresh")


def refresh_summaries(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Ingest the landed runs and refresh the saved summaries: the runs that were added or changed.

    An older run can change too, as its number of countries follows its accounts' current countries.
    A new ``store`` first takes the summaries from before the ingest.
    """
    ensure_utc(spark)
    store = store or scratch_location(spark, "summaries")
    if not table_exists(spark, store):
        save_summaries(spark, tables_dir, store)
    after = ingest(spark, Tables(spark, tables_dir), scratch_location(spark, "refresh")).folder
    return save_summaries(spark, after, store).where(F.col("change") != S.REMOVED)


def cluster_history(spark: SparkSession, tables_dir: str, files: int = 16, out_dir: str | None = None) -> DataFrame:
    """Write the snapshots so that reading one run and reading one account both skip most files.

    Returns, for both lookups, the share of the files that hold rows of one key.
    """
    t = Tables(spark, tables_dir)
    columns = ["session_id", "profile_id"]
    path = sinks.write_table(
        layout.clustered(t.profile_snapshots, columns, files), out_dir or scratch_location(spark, "clustered"), "profile_snapshots", PROFILE_SNAPSHOTS
    )
    stored = spark.read.schema(PROFILE_SNAPSHOTS).parquet(path)
    by_run, by_account = (layout.lookup_shares(stored, c) for c in columns)
    return by_run.union(by_account)
