"""Each landed run reported once: when all of its lookups are answered, or when the wait for them is over.

Manifests, inputs and replies are one stream. Each batch adds what it holds to the state: runs, the keys
that their inputs ask for, and the first answer to each lookup, without the reply bodies. Then the runs not
yet reported are looked at again, which reads their part of the state only. A complete run is reported as
soon as replies fetched later have landed too (less ``late``, by how much replies may land out of order),
and an incomplete one when that time has passed its deadline. When the input ends, all waits are over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import ensure_utc, scratch_location
from accountlens.operators import completeness as C
from accountlens.streaming.follow import State, follow
from accountlens.streaming.sources import read_stream

REPORTS = "session_id bigint, lookups bigint, settled bigint, outcome string, closed_at timestamp"
RUNS = "session_id bigint, landed_at timestamp"
KEYS = "session_id bigint, kind string, account_key string"
ANSWERS = "session_id bigint, endpoint string, request_key string, fetched_at timestamp, body string"
CLOCK = "seen timestamp"


def landed_events(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Rows of the three landed tables as one stream, each as the column named for its table.

    A batch is read several times, so it holds what counts of each reply and not the bodies, which are
    nearly all of the input.
    """
    columns = {
        "manifests": ["session_id", "landed_at"], "accounts": ["session_id", "input"],
        "responses": ["session_id", "endpoint", "request_key", "fetched_at", *C.answer_facts(F.col("body"), F.col("endpoint"))],
    }
    streams = [read_stream(spark, tables_dir, table, max_files).select(F.struct(*names).alias(table)) for table, names in columns.items()]
    first, second, third = streams
    return first.unionByName(second, allowMissingColumns=True).unionByName(third, allowMissingColumns=True)


def run_completeness_stream(
    spark: SparkSession, tables_dir: str, state_dir: str, wait: str = "24 hours", late: str = "1 hour", max_files: int | None = None
) -> DataFrame:
    """Follow everything landed so far and return all reports, those of earlier starts included."""
    state = State(spark, state_dir)

    def report(step: int, clock: Column | None) -> None:
        open_runs = state.read("runs", RUNS).join(state.read("reports", REPORTS).where(F.col("step") < step), "session_id", "left_anti")
        # One row per run that is still open; their ids let the reads skip the folders of all other runs.
        runs = open_runs.groupBy("session_id").agg(F.min("landed_at").alias("landed_at"))
        ids = [r.session_id for r in runs.select("session_id").collect()]
        keys, answers = (state.read(name, schema).where(F.col("session_id").isin(ids)).drop("step") for name, schema in (("keys", KEYS), ("answers", ANSWERS)))
        found = C.run_completeness(runs, keys.distinct(), C.earliest(answers), wait)
        found = found if clock is None else C.decided(found, clock - F.expr(f"interval {late}"))
        state.report("reports", REPORTS, found.drop("deadline"), ["session_id"], step)

    def take(batch: DataFrame, step: int) -> None:
        rows = lambda table: batch.where(F.col(table).isNotNull()).select(f"{table}.*")
        batch.persist()
        state.write("runs", rows("manifests").distinct(), step)
        state.write("keys", C.asked_keys(rows("accounts")), step, ("session_id",))
        state.write("answers", C.first_answers(rows("responses")), step, ("session_id",))
        state.write("clock", batch.agg(F.greatest(F.max("manifests.landed_at"), F.max("responses.fetched_at")).alias("seen")), step)
        batch.unpersist()
        report(step, state.read("clock", CLOCK).agg(F.max("seen")).scalar())

    follow(landed_events(spark, tables_dir, max_files), state, take, lambda step: report(step, None))
    return state.read("reports", REPORTS).drop("step")


def run_completeness(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each landed run once: its lookups, how many were settled in time, and when it was closed."""
    ensure_utc(spark)
    return run_completeness_stream(spark, tables_dir, state_dir or scratch_location(spark, "completeness"))
