"""Incremental ingest equals one batch ingest whatever the batches, order and restarts;
live counters count repeated rows once across batches."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from accountlens.plans.ingest import ingest_session
from accountlens.schemas import TABLES
from accountlens.streaming.alerts import account_alerts, account_alerts_stream
from accountlens.streaming.completeness import landed_events, run_completeness, run_completeness_stream
from accountlens.streaming.counters import latest_counters, run_counters_stream
from accountlens.streaming.incremental import incremental_ingest, run_incremental_ingest
from comparison import data_dir
from helpers import ts, write_tables


def _split_landing(spark, source: str, table: str, parts: list) -> str:
    """A landing folder whose ``table`` is split into several files (one per part), the
    other tables linked as they are."""
    folder = tempfile.mkdtemp(prefix="accountlens-landing-")
    for name in TABLES:
        src = os.path.join(source, f"{name}.parquet")
        if name != table and os.path.exists(src):
            os.symlink(src, os.path.join(folder, f"{name}.parquet"))
    target = os.path.join(folder, f"{table}.parquet")
    os.makedirs(target)
    staging = tempfile.mkdtemp(prefix="accountlens-parts-")
    df = spark.read.schema(TABLES[table]).parquet(os.path.join(source, f"{table}.parquet"))
    for i, cond in enumerate(parts):
        part_dir = os.path.join(staging, str(i))
        df.filter(cond).coalesce(1).write.parquet(part_dir)
        (written,) = [f for f in os.listdir(part_dir) if f.endswith(".parquet")]
        shutil.copy(os.path.join(part_dir, written), os.path.join(target, f"part-{i:05d}.parquet"))
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_equals_batch_in_any_order_with_restarts(spark):
    source = data_dir("sf0.001")
    expected = _rows(ingest_session(spark, source))
    # Newer runs land first, an older run's manifest lands last, and one manifest twice.
    session = F.col("session_id")
    landing = _split_landing(spark, source, "manifests", [session >= 50, (session >= 44) & (session < 50), session < 44, session == 45])
    state = tempfile.mkdtemp(prefix="accountlens-state-")
    manifest_parts = sorted(os.listdir(os.path.join(landing, "manifests.parquet")))
    # First start sees one part file at a time and stops; a restart picks up the rest.
    run_incremental_ingest(spark, landing, state, max_files=1)
    got = _rows(incremental_ingest(spark, landing, state))
    assert manifest_parts and got == expected


def test_stream_counters_count_copies_once(spark):
    source = data_dir("odd")
    session = F.col("session_id")
    landing = _split_landing(spark, source, "accounts", [session % 2 == 0, session % 2 == 1, session % 3 == 0])
    state = tempfile.mkdtemp(prefix="accountlens-state-")
    out = run_counters_stream(spark, landing, state, max_files=1)
    run_counters_stream(spark, landing, state)
    got = {r["session_id"]: r for r in latest_counters(spark, out).collect()}
    accounts = spark.read.schema(TABLES["accounts"]).parquet(os.path.join(source, "accounts.parquet"))
    want = accounts.dropDuplicates(["session_id", "input_pos"]).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("inputs"), F.min("parsed_at").alias("a"), F.max("parsed_at").alias("b")
    ).collect()
    assert len(got) == len(want)
    for r in want:
        g = got[r["session_id"]]
        assert (g["inputs"], g["first_parsed_at"], g["last_parsed_at"]) == (r["inputs"], r["a"], r["b"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_are_raised_once_in_any_batches(spark, scale):
    source = data_dir(scale)
    expected = _rows(account_alerts(spark, source))
    assert "silent" in {r[2] for r in expected}
    # Snapshots land in order of time but for a few days, and the newest third only after a restart.
    at = F.col("parsed_at")
    week = F.floor(F.unix_seconds(at) / 604800) + F.col("profile_id") % 2
    landing = _split_landing(spark, source, "profile_snapshots", [week <= 2885, (week > 2885) & (week <= 2900), week > 2900])
    table = os.path.join(landing, "profile_snapshots.parquet")
    last = sorted(os.listdir(table))[-1]
    waiting = tempfile.mkdtemp(prefix="accountlens-waiting-")
    shutil.copy(os.path.join(table, last), waiting)
    first = _split_landing(spark, source, "profile_snapshots", [week <= 2885, (week > 2885) & (week <= 2900)])
    state = tempfile.mkdtemp(prefix="accountlens-state-")
    early = _rows(account_alerts_stream(spark, first, state, late="14 days", max_files=1))
    assert _rows(account_alerts_stream(spark, first, state, late="14 days", max_files=1)) == early
    shutil.copy(os.path.join(waiting, last), os.path.join(first, "profile_snapshots.parquet", "part-00009.parquet"))
    found = _rows(account_alerts_stream(spark, first, state, late="14 days", max_files=1))
    # An account that had been silent when the input first ended stays reported, and nothing comes twice.
    assert set(early) <= set(found) and len({r[:3] for r in found}) == len(found)
    assert set(expected) == set(found)


def test_runs_are_reported_once_in_any_batches(spark):
    source = data_dir("sf0.001")
    expected = _rows(run_completeness(spark, source))
    assert {r[3] for r in expected} == {"complete", "timed_out"}
    part = F.xxhash64("session_id", "request_key", "fetched_at") % 3
    landing = _split_landing(spark, source, "responses", [part == i for i in range(-2, 3)])
    state = tempfile.mkdtemp(prefix="accountlens-state-")
    # Replies land in no order at all, so nothing is certain before the end.
    found = _rows(run_completeness_stream(spark, landing, state, late="1000 days", max_files=1))
    assert found == expected
    assert _rows(run_completeness_stream(spark, landing, state)) == expected


def test_a_complete_run_is_reported_before_its_deadline(spark):
    # Made-up landings: run 1 is answered within minutes, run 2 never; later replies of run 3 move the clock.
    def reply(run: int, endpoint: str, minutes: float) -> tuple:
        return (run, endpoint, "7", 200, "{}", ts(minutes))

    full = [reply(1, e, i) for i, e in enumerate(("summary", "level", "games", "inventory"))]
    tables = write_tables(
        spark, manifests=[(1, ts(), ts(10)), (2, ts(), ts(10)), (3, ts(), ts(300))], accounts=[(i, 0, "7", ts()) for i in (1, 2, 3)],
        responses=[*full, reply(2, "level", 5), reply(3, "level", 400)],
    )
    state = tempfile.mkdtemp(prefix="accountlens-state-")
    rows = {r.session_id: r for r in run_completeness_stream(spark, tables, state).collect()}
    assert (rows[1].outcome, rows[1].closed_at, rows[1].lookups, rows[1].settled) == ("complete", ts(10), 4, 4)
    assert [(rows[i].outcome, rows[i].closed_at, rows[i].settled) for i in (2, 3)] == [("timed_out", ts(1450), 1), ("timed_out", ts(1740), 1)]
    steps = {r.session_id: r.step for r in spark.read.parquet(f"{state}/reports").collect()}
    assert steps[1] < steps[2] == steps[3]


def test_batches_of_landed_events_hold_no_long_bodies(spark):
    # Made-up replies: one long, one cut off in the middle, and one that names an account.
    named = '{"response": {"success": 1, "steamid": "7"}}'
    bodies = {"games": '{"x": "' + "y" * 100_000 + '"}', "level": '{"x": ', "vanity": named}
    tables = write_tables(spark, responses=[(1, endpoint, "7", 200, body, ts()) for endpoint, body in bodies.items()])
    out = tempfile.mkdtemp(prefix="accountlens-events-")
    stream = landed_events(spark, tables).writeStream.option("checkpointLocation", f"{out}/state").trigger(availableNow=True)
    stream.start(f"{out}/rows", format="parquet").awaitTermination()
    rows = [r.responses for r in spark.read.parquet(f"{out}/rows").collect()]
    assert {r.endpoint: (r.valid, r.body) for r in rows} == {"games": (True, None), "level": (False, None), "vanity": (True, named)}
