"""Properties of whole jobs: closed-run counters, deletes, and independence from partitioning."""

from __future__ import annotations

import os
import tempfile

import pytest

from accountlens.plans import history, ingest, landed, maintenance
from accountlens.sources.tables import read_table
from comparison import data_dir, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_closed_runs_count_every_input(spark, scale):
    tables = data_dir(scale)
    sessions = ingest.ingest_session(spark, tables).collect()
    landed_ids = {r[0] for r in read_table(spark, tables, "manifests").select("session_id").collect()}
    closed = [r for r in sessions if r["id"] in landed_ids]
    assert len(closed) == len(landed_ids)
    for r in closed:
        assert r["total_profiles"] == r["successful_profiles"] + r["failed_profiles"]
        assert r["status"] == ("success" if r["successful_profiles"] > 0 else "failed")


def test_delete_leaves_no_orphans(spark):
    tables = data_dir("sf0.01")
    sessions = read_table(spark, tables, "parse_sessions")
    target = sessions.agg({"id": "max"}).collect()[0][0]
    out = tempfile.mkdtemp(prefix="accountlens-delete-")
    remaining = maintenance.delete_session(spark, tables, session_id=target, out_dir=os.path.join(out, "runs"))
    kept_sessions = {r[0] for r in read_table(spark, os.path.join(out, "runs"), "parse_sessions").select("id").collect()}
    assert target not in kept_sessions
    assert all(r["session_id"] in kept_sessions for r in remaining.select("session_id").collect())
    before = read_table(spark, tables, "profile_snapshots")
    assert remaining.count() == before.filter(before.session_id != target).count()

    profile = read_table(spark, tables, "profiles").agg({"id": "min"}).collect()[0][0]
    left = maintenance.delete_session(spark, tables, profile_id=profile, out_dir=os.path.join(out, "account"))
    kept_profiles = {r[0] for r in read_table(spark, os.path.join(out, "account"), "profiles").select("id").collect()}
    assert profile not in kept_profiles
    assert left.filter(left.profile_id == profile).count() == 0
    assert left.count() == before.filter(before.profile_id != profile).count()


PARTITION_SENSITIVE = [
    history.session_profiles,
    landed.report_details,
    landed.parse_accounts,
    maintenance.upsert_profiles,
    history.profile_history_topk,
]


@pytest.mark.parametrize("job", PARTITION_SENSITIVE, ids=lambda f: f.__name__)
def test_results_do_not_depend_on_partitioning(spark, job):
    tables = data_dir("sf0.01")
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            results.append(rows_of_spark(job(spark, tables)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert results[0] == results[1]
