"""Plan properties: no Python UDFs, filters and column pruning reach the scans, bounded top-k."""

from __future__ import annotations

import contextlib
import io
import json

import pytest

from accountlens.plans import display, history, landed, maintenance
from accountlens.schemas import TABLES
from comparison import data_dir


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "job", [history.session_summary, history.session_profiles, landed.parse_accounts, display.session_labels]
)
def test_no_python_udf(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_run_filter_is_pushed_to_the_scan(spark):
    plan = plan_of(display.games_by_account(spark, data_dir("sf0.001"), session_id=3))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert any("EqualTo(session_id,3)" in line for line in pushed)


def test_only_needed_columns_are_read(spark):
    plan = plan_of(display.games_by_account(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and not any("error_message" in s or "inventory_value" in s for s in schemas)


def test_history_topk_is_limited_per_task(spark):
    plan = plan_of(history.profile_history_topk(spark, data_dir("sf0.001"), k=5))
    assert "WindowGroupLimit" in plan


# Inputs of one row per run: the run tables, and aggregates grouped by run. A window without
# partitions over them stays small.
PER_RUN = "per-run aggregate"
RUN_TABLES = {"parse_sessions", "manifests", PER_RUN}


def _per_run(node) -> bool:
    keys = node.get("groupingExpressions", [])
    return len(keys) == 1 and keys[0][0].get("name") == "session_id"


def _table_of(node) -> str:
    names = {attr[0]["name"] for attr in node.get("output", [])}
    for table, schema in TABLES.items():
        if names == set(schema.fieldNames()):
            return table
    return "unknown"


def unbounded_global_windows(df) -> list[set[str]]:
    """Tables read under each window that has no partition key and no limit below it."""
    nodes = json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())

    def build(i):
        kids, j = [], i + 1
        for _ in range(nodes[i]["num-children"]):
            kid, j = build(j)
            kids.append(kid)
        return (nodes[i], kids), j

    def below(tree):
        yield tree[0]
        if tree[0]["class"].endswith("logical.Aggregate") and _per_run(tree[0]):
            return
        for kid in tree[1]:
            yield from below(kid)

    found = []

    def walk(tree):
        node, kids = tree
        if node["class"].endswith("logical.Window") and not node.get("partitionSpec"):
            under = list(below(tree))
            if not any(n["class"].endswith("GlobalLimit") for n in under):
                found.append({
                    PER_RUN if n["class"].endswith("logical.Aggregate") else _table_of(n)
                    for n in under
                    if n["class"].endswith("LogicalRelation")
                    or (n["class"].endswith("logical.Aggregate") and _per_run(n))
                })
        for kid in kids:
            walk(kid)

    walk(build(0)[0])
    return found


@pytest.mark.parametrize(
    "job",
    [
        history.session_profiles, history.profile_history_topk, history.recent_sessions,
        history.session_comparison, history.account_changes, history.stale_profiles,
        display.value_series, display.session_labels, display.sessions_table, display.value_trend,
        landed.report_details, landed.roster_changes, landed.error_breakdown, landed.parse_accounts,
        maintenance.upsert_profiles, maintenance.upsert_snapshots,
    ],
    ids=lambda f: f.__name__,
)
def test_no_global_window_over_a_large_table(spark, job):
    for tables in unbounded_global_windows(job(spark, data_dir("sf0.001"))):
        assert tables <= RUN_TABLES, tables


def test_global_window_over_snapshots_is_found(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from accountlens.sources.tables import read_table

    snapshots = read_table(spark, data_dir("sf0.001"), "profile_snapshots")
    numbered = snapshots.withColumn("n", F.row_number().over(Window.orderBy("session_id", "profile_id")))
    assert unbounded_global_windows(numbered) == [{"profile_snapshots"}]


@pytest.mark.parametrize(
    "job, partial",
    [
        (landed.scan_responses, "partial_min(struct(newest_first"),
        (landed.parse_accounts, "partial_min(CASE WHEN (endpoint"),
        (maintenance.upsert_profiles, "partial_max(struct(sid"),
        (maintenance.upsert_snapshots, "partial_max(struct(pos"),
        (history.session_summary, "partial_sum"),
        (landed.error_breakdown, "partial_count"),
    ],
    ids=lambda x: getattr(x, "__name__", "partial"),
)
def test_hot_keys_are_reduced_before_the_shuffle(spark, job, partial):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert partial in plan
