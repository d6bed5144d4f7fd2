"""Writers: reruns are idempotent, exports round-trip, reports land one folder per run."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accountlens.config import ensure_utc
from accountlens.functions.payloads import as_int, member, parse_body
from accountlens.plans import exports, history, ingest, maintenance
from accountlens.schemas import PROFILE_SNAPSHOTS
from accountlens.sources import sinks
from accountlens.sources.tables import SchemaMismatch, read_table
from comparison import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_rerun_on_its_own_output_changes_nothing(spark):
    source = data_dir("sf0.001")
    first_dir = tempfile.mkdtemp(prefix="accountlens-out-")
    first = _rows(ingest.ingest_session(spark, source, os.path.join(first_dir, "a")))
    again = _rows(ingest.ingest_session(spark, source, os.path.join(first_dir, "b")))
    assert first == again
    # The output has the stored tables; the landed ones and the catalogue come from the source.
    written = os.path.join(first_dir, "a")
    for name in ("manifests", "accounts", "responses", "games"):
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(written, f"{name}.parquet"))
    _rows(ingest.ingest_session(spark, written, os.path.join(first_dir, "c")))
    for name in ("profiles", "profile_snapshots"):
        assert _rows(read_table(spark, written, name)) == _rows(read_table(spark, os.path.join(first_dir, "c"), name))
    assert {r["table_name"] for r in maintenance.scan_tables(spark, written).collect()} >= {"profiles", "games"}


def test_sink_tables_counts_match_tables(spark):
    source = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="accountlens-out-"), "t")
    counts = {(r["table_name"], r["session_id"]): r["rows"] for r in ingest.sink_tables(spark, source, out).collect()}
    snaps = read_table(spark, out, "profile_snapshots")
    assert sum(v for (t, _), v in counts.items() if t == "profile_snapshots") == snaps.count()
    assert sum(v for (t, _), v in counts.items() if t == "parse_sessions") == read_table(spark, out, "parse_sessions").count()


def test_sinks_can_write_the_same_folder_again(spark):
    source = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="accountlens-out-"), "t")
    first = _rows(ingest.sink_tables(spark, source, out))
    tables = {name: _rows(read_table(spark, out, name)) for name in ("profiles", "profile_snapshots")}
    assert _rows(ingest.sink_tables(spark, source, out)) == first
    assert {name: _rows(read_table(spark, out, name)) for name in tables} == tables

    # An ingest of a single run leaves the snapshots of the other landed runs alone.
    one = tempfile.mkdtemp(prefix="accountlens-one-run-")
    for name in os.listdir(source):
        if name != "manifests.parquet":
            os.symlink(os.path.join(source, name), os.path.join(one, name))
    manifests = read_table(spark, source, "manifests")
    run = manifests.agg(F.max("session_id")).first()[0]
    manifests.where(F.col("session_id") == run).write.parquet(os.path.join(one, "manifests.parquet"))
    ingest.sink_tables(spark, one, out)
    others = _rows(read_table(spark, out, "profile_snapshots").where(F.col("session_id") != run))
    assert others == [r for r in tables["profile_snapshots"] if r[-1] != run]


def test_reports_one_folder_per_run(spark):
    source = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="accountlens-out-"), "r")
    rows = ingest.sink_report(spark, source, out).collect()
    folders = sorted(p for p in os.listdir(out) if p.startswith("timestamp_str="))
    assert len(folders) == len(rows) and all(r["accounts"] == r["detail_rows"] for r in rows)
    for folder in folders:
        runs = os.listdir(os.path.join(out, folder))
        assert all(sorted(os.listdir(os.path.join(out, folder, r))) == ["section=details", "section=summary"] for r in runs)


def test_delete_keeps_stored_rows_without_a_run(spark):
    source = _partial_source(spark)
    snapshots = read_table(spark, source, "profile_snapshots")
    loose = snapshots.limit(1).withColumn("session_id", F.lit(None).cast("bigint"))
    loose.write.mode("append").parquet(os.path.join(source, "profile_snapshots.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="accountlens-out-"), "d")
    maintenance.delete_session(spark, source, out_dir=out)
    assert read_table(spark, out, "profile_snapshots").where("session_id is null").count() == 1


def test_large_totals_are_stored_and_misfits_fail(spark):
    out = tempfile.mkdtemp(prefix="accountlens-out-")
    one = StructType([PROFILE_SNAPSHOTS["total_value"]])
    total = spark.sql("select cast(150000000.25 as decimal(11,2)) as total_value")
    sinks.write_table(total, out, "a", one)
    assert str(sinks.read_written(spark, out, "a", one).first()[0]) == "150000000.25"
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE|CAST_OVERFLOW"):
        sinks.write_table(spark.sql("select cast(15000000000.25 as decimal(14,2)) as total_value"), out, "b", one)


def test_only_whole_json_bodies_are_valid(spark):
    ensure_utc(spark)
    bodies = ['{"a":7}', '{"a":7} <html>', '{"a":6,"a":7}', "7,8", "", None, "[1", ' {"a":7}\n']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = [r[0] for r in rows.orderBy("i").select(as_int(member(parse_body(F.col("body")), "$.a"))).collect()]
    assert got == [7, None, 7, None, None, None, None, 7]


def test_json_export_round_trip(spark):
    source = data_dir("odd")
    out = os.path.join(tempfile.mkdtemp(prefix="accountlens-out-"), "j")
    assert _rows(exports.export_sessions_json(spark, source, out)) == _rows(history.session_summary(spark, source))


def _partial_source(spark) -> str:
    """A folder holding three of the stored tables, copied from the smallest test tables."""
    folder = tempfile.mkdtemp(prefix="accountlens-partial-")
    for name in ("parse_sessions", "profiles", "profile_snapshots"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_create_tables_twice(spark):
    source = _partial_source(spark)
    target = tempfile.mkdtemp(prefix="accountlens-tables-")
    first = {r["table_name"]: (r["existed"], r["rows"]) for r in maintenance.create_tables(spark, source, target).collect()}
    second = {r["table_name"]: (r["existed"], r["rows"]) for r in maintenance.create_tables(spark, source, target).collect()}
    assert first["profile_games"] == (False, 0) and first["games"] == (False, 0) and first["profiles"][0] is True
    assert all(existed for existed, _ in second.values())
    assert {k: v[1] for k, v in first.items()} == {k: v[1] for k, v in second.items()}
    assert spark.sql("SELECT count(*) FROM session_summary").collect()[0][0] > 0


def test_create_tables_leaves_the_source_folder_alone(spark):
    source = _partial_source(spark)
    before = sorted(os.listdir(source))
    first = {r["table_name"]: r["existed"] for r in maintenance.create_tables(spark, source).collect()}
    second = {r["table_name"]: r["existed"] for r in maintenance.create_tables(spark, source).collect()}
    assert sorted(os.listdir(source)) == before
    assert first["games"] is False and all(second.values())


def test_schema_mismatch_is_reported(spark):
    folder = tempfile.mkdtemp(prefix="accountlens-bad-")
    spark.createDataFrame([(1, "x")], "id string, steam_id string").write.parquet(os.path.join(folder, "profiles.parquet"))
    try:
        read_table(spark, folder, "profiles", verify=True)
    except SchemaMismatch:
        return
    raise AssertionError("a mismatching table was read")


def test_dashboard_counts_equal_the_jobs(spark):
    source = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="accountlens-out-"), "d")
    counts = {r["dataset"]: r["rows"] for r in exports.dashboard_refresh(spark, source, out).collect()}
    assert counts["session_summary"] == history.session_summary(spark, source).count()
    assert counts["recent_sessions"] == history.recent_sessions(spark, source).count()
    assert counts["value_series"] == 3 * history.profile_history_topk(spark, source).count()
    assert len(counts) == 13
