"""Run drill-downs and account histories over the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountlens.functions.numbers import money_total
from accountlens.operators.numbering import number_rows

PROFILE_COLUMNS = [
    "id", "steam_id", "nickname", "country", "avatar_url", "steam_level", "profile_url", "first_seen", "last_updated",
]

HISTORY_COLUMNS = [
    "profile_id", "session_id", "parse_time", "parse_time_display", "steam_level", "games_count", "library_value",
    "inventory_value", "total_value", "parsed_at", "status", "error_message",
]


def session_profile_rows(snapshots: DataFrame, profiles: DataFrame, session_id: int | None = None) -> DataFrame:
    """A run's snapshots with the accounts' current attributes (snapshots without a profile drop)."""
    snaps = snapshots if session_id is None else snapshots.filter(F.col("session_id") == F.lit(session_id))
    snaps = snaps.select(
        "session_id",
        F.col("profile_id").alias("id"),
        F.col("steam_level").alias("snapshot_level"),
        "games_count",
        "library_value",
        "inventory_value",
        money_total(F.col("library_value"), F.col("inventory_value")).alias("total_value"),
        "parsed_at",
        F.col("status").alias("snapshot_status"),
        "error_message",
    )
    return snaps.join(profiles.select(*PROFILE_COLUMNS), "id", "inner").select(
        "session_id", *PROFILE_COLUMNS, "snapshot_level", "games_count", "library_value", "inventory_value",
        "total_value", "parsed_at", "snapshot_status", "error_message",
    )


def rank_by_value(rows: DataFrame) -> DataFrame:
    """value_rank within each run: total_value descending, NULL first, then steam_id."""
    order = [F.col("total_value").desc_nulls_first(), F.col("steam_id").asc_nulls_last(), F.col("id").asc_nulls_last()]
    ranked = number_rows(rows, ["session_id"], order, name="value_rank")
    return ranked.withColumn("value_rank", F.col("value_rank").cast("int"))


def profile_history(snapshots: DataFrame, sessions: DataFrame, profile_id: int | None = None) -> DataFrame:
    """Every snapshot of an account (or of all) whose run is stored, with the run's time."""
    snaps = snapshots if profile_id is None else snapshots.filter(F.col("profile_id") == F.lit(profile_id))
    runs = sessions.select(F.col("id").alias("session_id"), "parse_time", "parse_time_display")
    return snaps.join(runs, "session_id", "inner").select(
        "profile_id", "session_id", "parse_time", "parse_time_display", "steam_level", "games_count",
        "library_value", "inventory_value",
        money_total(F.col("library_value"), F.col("inventory_value")).alias("total_value"),
        "parsed_at", "status", "error_message",
    )


def newest_per_profile(history: DataFrame, k: int) -> DataFrame:
    """Each account's newest k history rows by run time (NULL first), ties by run id.

    A row_number filter on a profile window is planned with a per-task group limit
    before the shuffle, so no more than k rows per account and task move.
    """
    w = Window.partitionBy("profile_id").orderBy(
        F.col("parse_time").desc_nulls_first(), F.col("session_id").desc_nulls_last()
    )
    return history.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def newest_runs(summary: DataFrame, k: int) -> DataFrame:
    """The newest k run summaries with rank 1..k (parse_time descending, NULL first).

    The top-k is taken first (one bounded sort per task), so the rank window only sees k rows.
    """
    order = [F.col("parse_time").desc_nulls_first(), F.col("session_id").desc_nulls_last()]
    top = summary.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def account_changes(history: DataFrame) -> DataFrame:
    """Each snapshot against the same account's previous snapshot, by run time.

    An account has at most one snapshot per run, so a window per account holds at most
    as many rows as there are runs, however many accounts the history grows to.
    """
    w = Window.partitionBy("profile_id").orderBy(F.col("parse_time").asc_nulls_first(), F.col("session_id").asc())

    def change(c: str) -> Column:
        # NULL rather than a failed job if a difference leaves its type's range
        return F.try_subtract(F.col(c), F.lag(c).over(w))

    return history.select(
        "profile_id", "session_id", "parse_time", F.lag("session_id").over(w).alias("prev_session_id"),
        change("steam_level").alias("level_change"), change("games_count").alias("games_change"),
        change("total_value").alias("value_change"),
    )


def stale_profiles(profiles: DataFrame, snapshots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each stored account's last run with a snapshot and how many stored runs came after it.

    Runs are numbered in (parse_time, id) order by a window over the run table, one row per
    run. The snapshots are reduced to one row per account before they meet the profiles;
    an account without a snapshot has missed every run.
    """
    w = Window.orderBy(F.col("parse_time").asc_nulls_first(), F.col("id").asc())
    runs = sessions.select(F.col("id").alias("session_id"), "parse_time", F.row_number().over(w).alias("run_no"))
    last = (
        snapshots.join(runs, "session_id")
        .groupBy(F.col("profile_id").alias("id"))
        .agg(F.max(F.struct("run_no", "session_id", "parse_time")).alias("last"))
    )
    newest = runs.agg(F.coalesce(F.max("run_no"), F.lit(0)).alias("n")).scalar()
    return profiles.select("id", "steam_id", "nickname").join(last, "id", "left").select(
        F.col("id").alias("profile_id"), "steam_id", "nickname",
        F.col("last.session_id").alias("last_session_id"), F.col("last.parse_time").alias("last_parse_time"),
        (newest - F.coalesce(F.col("last.run_no"), F.lit(0))).cast("int").alias("runs_missed"),
    )


def value_quantiles(rows: DataFrame, sessions: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Exact quantiles of total_value per stored run, interpolated between the two nearest values.

    ``rows`` is ``session_profile_rows`` output and ``shares`` names the quantiles. The values are
    numbered over many tasks, so a run of any size is never sorted in one.
    """
    values = rows.filter(F.col("total_value").isNotNull()).select("session_id", "total_value")
    placed = number_rows(values, ["session_id"], [F.col("total_value").asc()], name="place")
    counts = placed.groupBy("session_id").agg(F.count(F.lit(1)).alias("accounts"))

    def value_at(place: Column) -> Column:
        return F.max(F.when(F.col("place") == place, F.col("total_value").cast("double")))

    spread = []
    for name, share in shares.items():
        at = (F.col("accounts") - 1) * F.lit(share) + 1
        low = value_at(F.floor(at))
        spread.append((low + F.max(at - F.floor(at)) * (value_at(F.ceil(at)) - low)).alias(name))
    found = placed.join(counts, "session_id").groupBy("session_id").agg(F.max("accounts").alias("accounts"), *spread)
    return sessions.select(F.col("id").alias("session_id")).join(found, "session_id", "left").fillna(0, ["accounts"])


def portfolio_value(sessions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """What all accounts were worth at each run, each counted at its latest snapshot up to then.

    A snapshot adds its difference from the account's previous one to its run, and the totals are
    running sums over the runs (one row each). So no snapshot is copied to the later runs.
    """
    in_time = Window.orderBy(F.col("parse_time").asc_nulls_first(), F.col("id").asc())
    runs = sessions.select(F.col("id").alias("session_id"), "parse_time", F.row_number().over(in_time).alias("run_no"))
    total = money_total(F.col("library_value"), F.col("inventory_value"))
    held = snapshots.select(
        "session_id", "profile_id", F.col("games_count").cast("bigint").alias("total_games"), "library_value", "inventory_value",
        total.alias("total_value"),
    ).join(runs.select("session_id", "run_no"), "session_id")
    by_run = Window.partitionBy("profile_id").orderBy("run_no")
    sums = {
        "total_games": "bigint", "library_value": "decimal(20,2)", "inventory_value": "decimal(20,2)", "total_value": "decimal(21,2)",
    }

    def known(c: Column) -> Column:
        return F.coalesce(c, F.lit(0))

    before = F.lag("run_no").over(by_run)
    steps = held.select(
        "session_id", before.isNull().cast("int").alias("accounts"), (~before.eqNullSafe(F.col("run_no"))).cast("int").alias("present"),
        *((known(F.col(c)) - known(F.lag(c).over(by_run))).alias(c) for c in sums),
    )
    per_run = steps.groupBy("session_id").agg(*(F.sum(c).alias(c) for c in ("accounts", "present", *sums)))
    so_far = Window.orderBy("run_no").rowsBetween(Window.unboundedPreceding, 0)
    accounts = known(F.sum("accounts").over(so_far))
    return runs.join(per_run, "session_id", "left").select(
        "session_id", "parse_time", accounts.alias("accounts"), (accounts - known(F.col("present"))).alias("carried_accounts"),
        *(known(F.sum(c).over(so_far)).cast(kind).alias(c) for c, kind in sums.items()),
    )
