"""accountlens: account-history analytics on Spark.

The library turns landed run inputs (account lists and raw web-API replies) into a
current profile table and a per-run snapshot history, and derives run summaries,
account histories, chart datasets and run reports from that history.

Layout:
  sources/    fixed-schema readers and writers of the stored and landed tables
  functions/  Column-level helpers (identification, time formats, numbers, JSON checks)
  operators/  DataFrame -> DataFrame building blocks (decode, upsert, summarise, rank)
  plans/      runnable jobs of (spark, tables_dir) that read tables and compose operators
  streaming/  Structured Streaming forms of ingest and live counters
"""

from accountlens.config import build_session, ensure_utc

__all__ = ["build_session", "ensure_utc"]
