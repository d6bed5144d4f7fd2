"""Landed run inputs and API replies.

Replies can be retried, repeated or landed late, so every consumer reads the latest
reply per (run, endpoint, request key). The choice is an aggregation, not a window:
the partial aggregate keeps one candidate per key and map task, so a key that holds a
large share of all replies is reduced before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.schemas import ENDPOINTS


def distinct_accounts(accounts: DataFrame) -> DataFrame:
    """One row per listed input.

    Rows equal in (session_id, input_pos) are copies, so a distinct over the whole row
    gives one row per key; it runs as a hash aggregation on the row itself, without the
    sort that picking one row per key would need.
    """
    return accounts.select("session_id", "input_pos", "input", "parsed_at").distinct()


def reply_order() -> Column:
    """Ordering struct whose minimum is the reply to keep.

    Greatest fetched_at first, then smallest http_status, then smallest body in
    code-point order (UTF-8 byte order), with a NULL body last.
    """
    return F.struct(
        (-F.unix_micros("fetched_at")).alias("newest_first"),
        F.col("http_status"),
        F.col("body").isNull().alias("no_body"),
        F.col("body"),
        F.col("fetched_at"),
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """The kept reply per (session_id, endpoint, request_key)."""
    return (
        responses.groupBy("session_id", "endpoint", "request_key")
        .agg(F.min(reply_order()).alias("reply"))
        .select("session_id", "endpoint", "request_key", "reply.http_status", "reply.body", "reply.fetched_at")
    )


def replies_by_key(responses: DataFrame, endpoints: tuple[str, ...] = ENDPOINTS) -> DataFrame:
    """One row per (session_id, request_key) with the kept reply of each endpoint.

    Each endpoint column is a struct (http_status, body, fetched_at, ...) or NULL when
    that endpoint has no reply for the key. One aggregation serves every endpoint.
    """
    order = reply_order()
    aggregates = [F.min(F.when(F.col("endpoint") == e, order)).alias(e) for e in endpoints]
    return (
        responses.filter(F.col("endpoint").isin(*endpoints))
        .groupBy("session_id", "request_key")
        .agg(*aggregates)
    )
