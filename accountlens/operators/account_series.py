"""What an account's snapshots tell as a series: outages filled, lasting shifts found, few points kept for a chart.

An account has one snapshot per run, so its whole series is a small group however many accounts there are.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountlens.functions.numbers import money_total

MEASURES = {"level": "steam_level", "games": "games_count", "value": "total_value"}
VALUES = ["steam_level", "games_count", "library_value", "inventory_value"]


def fill_outages(snapshots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Snapshots of stored runs, in which failed lookups between two good ones take the values from before.

    A failed lookup leaves level 10 and zeros. Such a row is filled from the latest earlier run with real
    values (``filled_from``) if a later run has real values too. An account that is private throughout,
    or from some run on, stays as it is.
    """
    as_failed = [F.col(c) == (10 if c == "steam_level" else 0) for c in VALUES]
    placeholder = F.coalesce(reduce(and_, as_failed), F.lit(False))
    real = F.when(~placeholder, F.struct("session_id", *VALUES))
    by_run = Window.partitionBy("profile_id").orderBy("parse_time", "session_id")
    before = F.last(real, ignorenulls=True).over(by_run.rowsBetween(Window.unboundedPreceding, -1))
    after = F.count(real).over(by_run.rowsBetween(1, Window.unboundedFollowing))
    runs = sessions.select(F.col("id").alias("session_id"), "parse_time")
    rows = snapshots.select("session_id", "profile_id", *VALUES).join(runs, "session_id").select(
        "*", F.when(placeholder & (after > 0), before).alias("source")
    )
    filled = rows.select(
        "session_id", "profile_id", *(F.when(F.col("source").isNotNull(), F.col(f"source.{c}")).otherwise(F.col(c)).alias(c) for c in VALUES),
        F.col("source.session_id").alias("filled_from"), "parse_time",
    )
    return filled.withColumn("total_value", money_total(F.col("library_value"), F.col("inventory_value")))


def segment_starts(values: list[float], least: int) -> list[int]:
    """Where the segments of the cheapest division begin.

    A division costs the squared deviations from each segment's mean, and 2 ln(n) times the variance of
    the series for each segment. Of equal costs the fewest segments win, then the earliest cuts.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    x = np.asarray(values, dtype=np.float64)
    x = x - x.mean()
    spread = float(x @ x)
    if spread <= 1e-18 * max(float(np.square(values).sum()), 1e-300):
        return [0]
    x /= math.sqrt(spread)
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    penalty = 2 * math.log(n) / n
    cost, parts, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[n] = 0
    for i in range(n - least, -1, -1):
        ends = np.arange(i + least, n + 1)
        deviation = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = deviation + penalty + cost[ends]
        equal = ends[total <= total.min() + 1e-9]
        best = equal[np.argmin(parts[equal])]  # the first of the fewest
        cost[i], parts[i], cut[i] = total[best - i - least], parts[best] + 1, best
    starts = [0]
    while cut[starts[-1]] < n:
        starts.append(int(cut[starts[-1]]))
    return starts


def account_shifts(filled: DataFrame, min_runs: int = 3) -> DataFrame:
    """When an account's level, games or value moved to a new height and stayed there for ``min_runs`` runs.

    ``filled`` is ``fill_outages`` output, so an outage is no shift. One row per segment of each series.
    """
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), F.col(c).cast("double").alias("value")) for name, c in MEASURES.items()))).alias("x")
    series = filled.select("profile_id", "parse_time", "session_id", each).where("x.value is not null").groupBy("profile_id", "x.measure").agg(
        F.sort_array(F.collect_list(F.struct("parse_time", "session_id", "x.value"))).alias("points")
    )

    @F.arrow_udf("array<int>")
    def starts(values: pa.Array) -> pa.Array:
        return pa.array([segment_starts(x, min_runs) for x in values.to_pylist()], pa.list_(pa.int32()))

    cut = series.withColumn("starts", starts(F.col("points.value"))).select("profile_id", "measure", "points", "starts", F.posexplode("starts").alias("place", "start"))
    part = F.slice("points", F.col("start") + 1, F.coalesce(F.get("starts", F.col("place") + 1), F.size("points")) - F.col("start"))
    found = cut.select("profile_id", "measure", (F.col("place") + 1).alias("segment"), part.alias("part"))
    return found.select(
        "profile_id", "measure", "segment", F.col("part")[0]["session_id"].alias("first_session_id"),
        F.element_at("part", -1)["session_id"].alias("last_session_id"), F.size("part").alias("runs"),
        (F.aggregate("part.value", F.lit(0.0), lambda a, b: a + b) / F.size("part")).alias("mean"),
    )


def kept_points(times: list[int], values: list[int], n: int) -> list[int]:
    """The places of at most ``n`` points that keep the shape of a line: both ends, and of each group between
    them the point that spans the largest triangle with the last kept point and the next group's mean."""
    m = len(times)
    if m <= n:
        return list(range(m))
    bounds = [g * (m - 2) // (n - 2) + 1 for g in range(n - 1)] + [m]
    kept = [0]
    for g in range(n - 2):
        following = range(bounds[g + 1], bounds[g + 2])
        k, t, v = len(following), sum(times[i] for i in following), sum(values[i] for i in following)
        last_t, last_v = times[kept[-1]], values[kept[-1]]

        def area(i: int) -> int:
            """In whole numbers, so equal areas are equal: ``k`` times twice the triangle's."""
            return abs((last_t * k - t) * (values[i] - last_v) - (last_t - times[i]) * (v - last_v * k))

        kept.append(max(range(bounds[g], bounds[g + 1]), key=area))
    return [*kept, m - 1]


def history_thumbnails(history: DataFrame, n: int = 20) -> DataFrame:
    """Each account's value history as at most ``n`` points, which keep its peaks and drops.

    ``history`` is ``profile_history`` output. Snapshots without a total value are left out.
    """
    if n < 3:
        raise ValueError("a chart needs at least 3 points")
    cents = (F.col("total_value") * 100).cast("bigint")
    series = history.where("total_value is not null").groupBy("profile_id").agg(
        F.sort_array(F.collect_list(F.struct("parse_time", "session_id", "total_value", F.unix_micros("parse_time").alias("time"), cents.alias("cents")))).alias("points")
    )

    @F.arrow_udf("array<int>")
    def places(times: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array([kept_points(t, v, n) for t, v in zip(times.to_pylist(), values.to_pylist(), strict=True)], pa.list_(pa.int32()))

    kept = series.select("profile_id", "points", F.posexplode(places(F.col("points.time"), F.col("points.cents"))).alias("point", "place"))
    row = F.get("points", F.col("place"))
    return kept.select("profile_id", row["session_id"].alias("session_id"), (F.col("point") + 1).alias("point"), row["parse_time"].alias("parse_time"), row["total_value"].alias("total_value"))
