"""Table maintenance as pure functions from the current tables to the next state.

Parquet tables have no UPDATE or MERGE, so each step is a join that picks, per key,
either the stored row or the new one; the result is written to a new location.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.functions.dates import display_time, run_date, stamp_time
from accountlens.functions.numbers import money_total
from accountlens.operators.numbering import number_rows
from accountlens.schemas import LENGTH_LIMITS, SESSION_STATUSES

SESSION_COLUMNS = [
    "id", "parse_time", "parse_date", "parse_time_display", "timestamp_str", "total_profiles",
    "successful_profiles", "failed_profiles", "status",
]

PROFILE_OUT_COLUMNS = [
    "id", "steam_id", "nickname", "country", "avatar_url", "steam_level", "profile_url", "first_seen",
    "last_updated", "last_session_id", "last_input_pos",
]

SNAPSHOT_OUT_COLUMNS = [
    "session_id", "profile_id", "steam_id", "steam_level", "games_count", "library_value", "inventory_value",
    "total_value", "parsed_at", "status", "error_message",
]

_LONG_MIN = -(2**63)


def snapshot_defaults() -> dict[str, Column]:
    """Defaults of snapshot record fields that an attempt may omit."""
    return {
        "steam_level": F.lit(0),
        "games_count": F.lit(0),
        "library_value": F.lit(0).cast("decimal(10,2)"),
        "inventory_value": F.lit(0).cast("decimal(10,2)"),
        "status": F.lit("success"),
        "error_message": F.lit(None).cast("string"),
    }


def with_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Adds each omitted column with its default; present columns keep their values (NULL too)."""
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def manifested_runs(manifests: DataFrame) -> DataFrame:
    """One row per landed run; repeated manifests are copies."""
    return manifests.dropDuplicates(["session_id"])


def open_sessions(sessions: DataFrame, runs: DataFrame) -> DataFrame:
    """Stored session rows unchanged, plus a pending row for each landed run not yet stored.

    Carries ``created_at``, ``updated_at`` and an ``added`` flag for the later steps.
    """
    stored = sessions.select(
        "id", "parse_time", run_date(F.col("parse_time")).alias("parse_date"), "parse_time_display",
        "timestamp_str", "total_profiles", "successful_profiles", "failed_profiles", "status",
        "created_at", "updated_at", F.lit(False).alias("added"),
    )
    fresh = runs.join(sessions.select(F.col("id").alias("session_id")), "session_id", "left_anti").select(
        F.col("session_id").alias("id"), "parse_time", run_date(F.col("parse_time")).alias("parse_date"),
        display_time(F.col("parse_time")).alias("parse_time_display"),
        stamp_time(F.col("parse_time")).alias("timestamp_str"),
        F.lit(0).alias("total_profiles"), F.lit(0).alias("successful_profiles"), F.lit(0).alias("failed_profiles"),
        F.lit("pending").alias("status"),
        F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(True).alias("added"),
    )
    return stored.unionByName(fresh)


def close_sessions(opened: DataFrame, runs: DataFrame, counters: DataFrame, take_run_times: bool = False) -> DataFrame:
    """Sets each landed run's counters and final status; other rows stay as they are.

    ``take_run_times`` also replaces the run's time and its two formatted forms with the
    manifest's, as a full ingest does. Adds a ``touched`` flag.
    """
    landed = runs.select(F.col("session_id").alias("id"), F.col("parse_time").alias("_run_time")).join(
        counters.withColumnRenamed("session_id", "id"), "id", "left"
    ).select(
        "id", "_run_time", F.lit(True).alias("touched"),
        F.coalesce(F.col("total_profiles"), F.lit(0)).alias("_total"),
        F.coalesce(F.col("successful_profiles"), F.lit(0)).alias("_ok"),
        F.coalesce(F.col("failed_profiles"), F.lit(0)).alias("_failed"),
    )
    j = opened.join(landed, "id", "left").withColumn("touched", F.coalesce(F.col("touched"), F.lit(False)))
    touched = F.col("touched")

    def pick(new: Column, name: str) -> Column:
        return F.when(touched, new).otherwise(F.col(name)).alias(name)

    status = F.when(F.col("_ok") >= 1, F.lit("success")).otherwise(F.lit("failed"))
    if take_run_times:
        times = [
            pick(F.col("_run_time"), "parse_time"),
            pick(run_date(F.col("_run_time")), "parse_date"),
            pick(display_time(F.col("_run_time")), "parse_time_display"),
            pick(stamp_time(F.col("_run_time")), "timestamp_str"),
        ]
    else:
        times = [F.col(c) for c in ("parse_time", "parse_date", "parse_time_display", "timestamp_str")]
    return j.select(
        "id", *times,
        pick(F.col("_total").cast("int"), "total_profiles"),
        pick(F.col("_ok").cast("int"), "successful_profiles"),
        pick(F.col("_failed").cast("int"), "failed_profiles"),
        pick(status, "status"),
        "created_at", "updated_at", "added", "touched",
    )


def touch_updated_at(closed: DataFrame, run_time: Column) -> DataFrame:
    """Stamps rows that were added or changed with ``run_time``; others keep their stamps."""
    touched = F.col("added") | F.col("touched")
    return closed.withColumn("touched", touched).withColumn(
        "created_at", F.when(F.col("added"), run_time).otherwise(F.col("created_at"))
    ).withColumn("updated_at", F.when(touched, run_time).otherwise(F.col("updated_at")))


def upsert_profiles(profiles: DataFrame, successes: DataFrame) -> DataFrame:
    """Profiles after applying successful attempts, the latest (session_id, input_pos) winning.

    A stored row is overwritten only by a later writer than the one recorded on it, so a
    replayed or late run cannot replace newer attributes; ``first_seen`` is the earliest
    time the account was seen. New accounts get ids above every stored id, numbered in
    account-id order.
    """
    winners = successes.groupBy("steam_id").agg(
        F.max(F.struct(
            F.col("session_id").alias("sid"), F.col("input_pos").alias("pos"), "nickname", "country",
            "avatar_url", "steam_level", "profile_url", "parsed_at",
        )).alias("w"),
        F.min("parsed_at").alias("first_success"),
    )
    j = profiles.alias("p").join(winners.alias("n"), "steam_id", "full_outer")
    stored_sid = F.coalesce(F.col("p.last_session_id"), F.lit(_LONG_MIN))
    stored_pos = F.coalesce(F.col("p.last_input_pos"), F.lit(_LONG_MIN))
    has_new = F.col("n.w").isNotNull()
    later = has_new & (
        (F.col("n.w.sid") > stored_sid) | ((F.col("n.w.sid") == stored_sid) & (F.col("n.w.pos") > stored_pos))
    )

    def pick(field: str, stored: str) -> Column:
        return F.when(later, F.col(f"n.w.{field}")).otherwise(F.col(f"p.{stored}")).alias(stored)

    merged = j.select(
        F.col("p.id").alias("id"), "steam_id",
        pick("nickname", "nickname"), pick("country", "country"), pick("avatar_url", "avatar_url"),
        pick("steam_level", "steam_level"), pick("profile_url", "profile_url"),
        F.least(F.col("p.first_seen"), F.col("n.first_success")).alias("first_seen"),
        pick("parsed_at", "last_updated"), pick("sid", "last_session_id"), pick("pos", "last_input_pos"),
    )
    known = merged.filter(F.col("id").isNotNull())
    fresh = merged.filter(F.col("id").isNull())
    top = profiles.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    numbered = number_rows(fresh.drop("id"), [], [F.col("steam_id").asc()], name="_n")
    fresh = numbered.withColumn("id", top + F.col("_n")).drop("_n")
    return known.unionByName(fresh).select(*PROFILE_OUT_COLUMNS)


def snapshot_upsert_parts(
    snapshots: DataFrame, profiles_after: DataFrame, successes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The snapshots after applying successful attempts, as (untouched runs, touched runs).

    Per (run, account) the last input wins and replaces the stored row of that key; stored
    rows of other keys stay. Only runs with a successful attempt can change, so stored
    runs are first split on the touched run ids (one row per run): untouched runs pass
    through without a shuffle, and only touched runs meet the new rows. Both parts have
    the stored columns, ``total_value`` recomputed from its parts, and no ``steam_id``.
    """
    latest = successes.groupBy("session_id", "steam_id").agg(
        F.max(F.struct(
            F.col("input_pos").alias("pos"), "steam_level", "games_count", "library_value", "inventory_value",
            "parsed_at",
        )).alias("w")
    )
    ids = profiles_after.select("steam_id", F.col("id").alias("profile_id"))
    fresh = latest.join(ids, "steam_id", "inner").select(
        "session_id", "profile_id", "w.steam_level", "w.games_count", "w.library_value",
        "w.inventory_value", "w.parsed_at", F.lit("success").alias("status"),
        F.lit(None).cast("string").alias("error_message"),
    )
    touched_runs = successes.select("session_id").distinct()
    stored = snapshots.select(*fresh.columns)
    untouched = stored.join(touched_runs, "session_id", "left_anti")
    kept = stored.join(touched_runs, "session_id", "left_semi").join(
        fresh.select("session_id", "profile_id"), ["session_id", "profile_id"], "left_anti"
    )

    def totalled(df: DataFrame) -> DataFrame:
        return df.withColumn("total_value", money_total(F.col("library_value"), F.col("inventory_value")))

    return totalled(untouched), totalled(kept.unionByName(fresh))


def upsert_snapshots(snapshots: DataFrame, profiles_after: DataFrame, successes: DataFrame) -> DataFrame:
    """Snapshots after applying successful attempts, with each row's account id.

    ``steam_id`` comes from ``profiles_after`` by profile id (NULL for a stored row whose
    profile is missing).
    """
    untouched, touched = snapshot_upsert_parts(snapshots, profiles_after, successes)
    ids = profiles_after.select("steam_id", F.col("id").alias("profile_id"))
    return untouched.unionByName(touched).join(ids, "profile_id", "left").select(*SNAPSHOT_OUT_COLUMNS)


#: Columns that must hold a value, and the keys of which no two rows may hold the same.
REQUIRED = {"profiles": ["steam_id"], "games": ["app_id", "name"]}
UNIQUE_KEYS = {
    "parse_sessions": [["id"]],
    "profiles": [["id"], ["steam_id"]],
    "games": [["id"], ["app_id"]],
    "profile_snapshots": [["session_id", "profile_id"]],
}


def broken_row_rules(table: str) -> Column:
    """The rules that a row breaks by itself, as an array: not_null, status and length."""
    rules = {"not_null": [F.col(c).isNull() for c in REQUIRED.get(table, [])]}
    if table == "parse_sessions":
        rules["status"] = [~F.coalesce(F.col("status").isin(*SESSION_STATUSES), F.lit(False))]
    rules["length"] = [F.char_length(F.col(c)) > most for (t, c), most in LENGTH_LIMITS.items() if t == table]
    found = [F.when(reduce(lambda a, b: a | b, [F.coalesce(x, F.lit(False)) for x in tests]), F.lit(rule)) for rule, tests in rules.items() if tests]
    return F.array_compact(F.array(*found).cast("array<string>"))


def check_constraints(sessions: DataFrame, profiles: DataFrame, snapshots: DataFrame, games: DataFrame) -> DataFrame:
    """Rows breaking the declared unique, not-null, reference, status and length rules.

    Output (table_name, rule, row_key), one row per distinct triple.
    """
    parts: list[DataFrame] = []

    def add(df: DataFrame, table: str, rule: str, key: Column) -> None:
        parts.append(df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key.cast("string").alias("row_key")))

    def repeats(df: DataFrame, table: str, cols: list[str], key: Column) -> None:
        dup = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])).groupBy(*cols).count()
        add(dup.filter(F.col("count") > 1), table, "unique", key)

    snap_key = F.concat_ws(":", F.col("session_id").cast("string"), F.col("profile_id").cast("string"))
    tables = {"parse_sessions": sessions, "profiles": profiles, "games": games, "profile_snapshots": snapshots}
    for table, keys in UNIQUE_KEYS.items():
        for key in keys:
            repeats(tables[table], table, key, snap_key if len(key) > 1 else F.col(key[0]))
    for table in ("parse_sessions", "profiles", "games"):
        broken = tables[table].select("id", F.explode(broken_row_rules(table)).alias("rule"))
        parts.append(broken.select(F.lit(table).alias("table_name"), "rule", F.col("id").cast("string").alias("row_key")))

    orphan_run = snapshots.filter(F.col("session_id").isNotNull()).join(
        sessions.select(F.col("id").alias("session_id")), "session_id", "left_anti"
    )
    orphan_profile = snapshots.filter(F.col("profile_id").isNotNull()).join(
        profiles.select(F.col("id").alias("profile_id")), "profile_id", "left_anti"
    )
    add(orphan_run, "profile_snapshots", "foreign_key", snap_key)
    add(orphan_profile, "profile_snapshots", "foreign_key", snap_key)

    return reduce(DataFrame.unionByName, parts).distinct()


def judge_rows(rows: DataFrame, table: str, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Each distinct row with its number of ``copies`` and the ``rule`` for which it is refused, NULL if it is kept.

    Valid rows are taken by their first column (the id; a hash of the row settles ties), and one that
    repeats a unique value of a row already kept is refused. ``parents`` maps a column to the kept table
    whose id it must name. Copies of a row beyond the first repeat its unique values.
    """
    columns = rows.columns
    judged = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    judged = judged.withColumn("rule", F.get(broken_row_rules(table), F.lit(0)))
    for column, kept in (parents or {}).items():
        known = kept.select(F.col("id").alias(column), F.lit(True).alias("known"))
        orphan = F.col(column).isNotNull() & F.col("known").isNull()
        judged = judged.join(known, column, "left").withColumn("rule", F.coalesce("rule", F.when(orphan, F.lit("foreign_key")))).drop("known")
    return settle_unique(judged, UNIQUE_KEYS[table], F.struct(F.col(columns[0]).alias("first"), F.xxhash64(*columns).alias("row"))).select(*columns, "copies", "rule")


def settle_unique(judged: DataFrame, keys: list[list[str]], place: Column) -> DataFrame:
    """``judged`` with the rule ``unique`` for valid rows that share a value of a key with a kept row before them.

    In each round the open rows that come first for all of their values are kept, and those that share a
    value with them are refused. With one key that settles every row. With more, a row can be open because
    of one that is refused itself, so rounds go on until none is open; all but a few rows need one.
    """
    judged = judged.withColumn("kept", F.lit(False))
    is_open = F.col("rule").isNull() & ~F.col("kept")

    def marked(rows: DataFrame, chosen: Column, name: str) -> DataFrame:
        """Adds, for each key, the first of the ``chosen`` rows with the same values."""
        for i, key in enumerate(keys):
            rows = rows.join(rows.where(chosen).groupBy(*key).agg(F.min(place).alias(f"{name}{i}")), key, "left")
        return rows

    while True:
        first = marked(judged, is_open, "first")
        firsts = reduce(lambda a, b: a & b, (F.coalesce(F.col(f"first{i}") == place, F.lit(True)) for i in range(len(keys))))
        if len(keys) == 1:
            return first.withColumn("rule", F.when(is_open & ~firsts, F.lit("unique")).otherwise(F.col("rule"))).drop("kept", "first0")
        chosen = first.withColumn("kept", F.col("kept") | (is_open & firsts)).select(judged.columns)
        taken = marked(chosen, F.col("kept"), "taken")
        repeats = reduce(lambda a, b: a | b, (F.col(f"taken{i}").isNotNull() for i in range(len(keys))))
        judged = taken.withColumn("rule", F.when(is_open & repeats, F.lit("unique")).otherwise(F.col("rule"))).select(judged.columns)
        judged = judged.checkpoint()
        if judged.where(is_open).isEmpty():
            return judged.drop("kept")


def delete_session(sessions: DataFrame, snapshots: DataFrame, session_id: Column) -> tuple[DataFrame, DataFrame]:
    """Sessions and snapshots without one run; profiles are not touched."""
    return (
        sessions.filter(~F.col("id").eqNullSafe(session_id)),
        snapshots.filter(F.col("session_id").isNull() | (F.col("session_id") != session_id)),
    )


def delete_profile(profiles: DataFrame, snapshots: DataFrame, profile_id: Column) -> tuple[DataFrame, DataFrame]:
    """Profiles and snapshots without one account and all of its snapshots."""
    return (
        profiles.filter(~F.col("id").eqNullSafe(profile_id)),
        snapshots.filter(F.col("profile_id").isNull() | (F.col("profile_id") != profile_id)),
    )
