"""The game catalogue and account ownership, from the listed games of owned-games replies.

Replies are exploded into one row per listed game. Per game (or per account and game)
the wanted element is chosen with an aggregation over an ordering struct, so a game
listed by most accounts is reduced map-side before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountlens.functions import payloads as J
from accountlens.operators import decode as D
from accountlens.sources.landed import replies_by_key


def _usable_replies(successes: DataFrame, responses: DataFrame) -> DataFrame:
    """The kept games reply (``v``) of each successful account of a run, when its state is 'ok'."""
    accounts = successes.groupBy("session_id", "steam_id").agg(F.min("parsed_at").alias("first_parsed_at"))
    replies = replies_by_key(responses, ("games",)).select(
        "session_id", F.col("request_key").alias("steam_id"), F.col("games.fetched_at").alias("fetched_at"),
        J.parse_body(F.col("games.body")).alias("v"),
    )
    ok = replies.filter(D.games_fields(F.col("v"))["games_state"] == D.STATE_OK)
    return accounts.join(ok, ["session_id", "steam_id"], "inner")


def _games(v: Column) -> Column:
    return J.elements(J.member(v, "$.response.games"))


def listed_games(successes: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per (run, account, listed game) from the kept games reply of each successful
    account, when the reply's state is 'ok'; elements without a numeric appid are skipped.

    Columns: session_id, steam_id, fetched_at, pos, app_id, name, playtime_forever,
    playtime_2weeks, rtime_last_played, first_parsed_at (earliest success of the account
    in that run).
    """
    exploded = _usable_replies(successes, responses).select(
        "session_id", "steam_id", "fetched_at", "first_parsed_at", F.posexplode(_games(F.col("v"))).alias("pos", "game"),
    )
    game = F.col("game")
    appid = J.member(game, "$.appid")
    return exploded.filter(J.is_number(appid)).select(
        "session_id", "steam_id", "fetched_at", "first_parsed_at", "pos",
        J.as_int(appid).alias("app_id"),
        J.as_text(J.member(game, "$.name")).alias("name"),
        J.as_int(J.member(game, "$.playtime_forever")).alias("playtime_forever"),
        J.as_int(J.member(game, "$.playtime_2weeks")).alias("playtime_2weeks"),
        J.as_long(J.member(game, "$.rtime_last_played")).alias("rtime_last_played"),
    ).filter(F.col("app_id").isNotNull())


def upsert_game_catalog(games: DataFrame, listed: DataFrame) -> DataFrame:
    """The catalogue plus each app not yet in it, named by its latest listing.

    Latest is the greatest fetched_at, ties by the smallest name; listings without a name
    are not used. A new app's id is the greatest stored id plus its app id's distance
    from the smallest new app id, plus one: above every stored id, unique and the same on
    every rerun, computed without numbering rows.
    """
    named = listed.filter(F.col("name").isNotNull())
    latest = named.groupBy("app_id").agg(
        F.min(F.struct((-F.unix_micros("fetched_at")).alias("newest_first"), "name", "fetched_at")).alias("w")
    )
    fresh = latest.join(games.select("app_id"), "app_id", "left_anti")
    top = games.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    low = fresh.agg(F.min("app_id")).scalar()
    added = fresh.select(
        (top + 1 + (F.col("app_id").cast("bigint") - low)).alias("id"), "app_id",
        F.col("w.name").alias("name"), F.col("w.fetched_at").alias("created_at"),
    )
    return games.select("id", "app_id", "name", "created_at").unionByName(added)


def upsert_profile_games(listed: DataFrame) -> DataFrame:
    """Ownership per (account, app): playtimes and last play time from the reply of the
    account's greatest run that lists the app (its first element), first seen as the
    earliest success whose reply lists it."""
    first_in_reply = listed.groupBy("session_id", "steam_id", "app_id").agg(
        F.min(F.struct("pos", "playtime_forever", "playtime_2weeks", "rtime_last_played")).alias("e"),
        F.min("first_parsed_at").alias("first_parsed_at"),
    )
    owned = first_in_reply.groupBy("steam_id", "app_id").agg(
        F.max(F.struct(F.col("session_id"), F.col("e"))).alias("w"),
        F.min("first_parsed_at").alias("first_seen"),
    )
    last = F.col("w.e.rtime_last_played")
    return owned.select(
        "steam_id", "app_id",
        F.coalesce(F.col("w.e.playtime_forever"), F.lit(0)).alias("playtime_forever"),
        F.coalesce(F.col("w.e.playtime_2weeks"), F.lit(0)).alias("playtime_2weeks"),
        "first_seen",
        F.when(last.isNotNull() & (last != 0), F.timestamp_seconds(last)).alias("last_played"),
    )


def ownership_table(
    account_games: DataFrame, profiles: DataFrame, catalogue: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """The ownership table keyed by (profile_id, game_id).

    ``account_games`` is ``upsert_profile_games`` output; profile and game ids come from
    the profiles and catalogue after their upserts. An app that the catalogue lacks (it
    was never listed with a name) has no game id and no row here. Stored rows of keys
    that the new rows do not cover are kept.
    """
    keyed = (
        account_games.join(profiles.select("steam_id", F.col("id").alias("profile_id")), "steam_id")
        .join(catalogue.select("app_id", F.col("id").alias("game_id")), "app_id")
        .select("profile_id", "game_id", "playtime_forever", "playtime_2weeks", "first_seen", "last_played")
    )
    if stored is None:
        return keyed
    kept = stored.join(keyed.select("profile_id", "game_id"), ["profile_id", "game_id"], "left_anti")
    return kept.select(*keyed.columns).unionByName(keyed)


def playtime_leaders(account_games: DataFrame, catalogue: DataFrame, k: int) -> DataFrame:
    """The k games with the most total playtime over all accounts, with owners and names.

    Sums and counts per app combine map-side, so a game owned by most accounts is one
    row per task before the shuffle; the top k is a bounded sort per task. Ties go to the
    smaller app id. ``name`` is NULL for an app the catalogue lacks.
    """
    per_app = account_games.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("owners"),
        F.sum("playtime_forever").alias("total_playtime"),
        F.sum("playtime_2weeks").alias("recent_playtime"),
    )
    order = [F.col("total_playtime").desc(), F.col("app_id").asc()]
    top = per_app.orderBy(*order).limit(k)
    named = top.join(catalogue.select("app_id", "name"), "app_id", "left")
    return named.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "app_id", "name", "owners", "total_playtime", "recent_playtime",
    )


def playtime_trend(successes: DataFrame, responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Total and two-week playtime of each account in each run, from that run's games reply.

    Of several elements with one app id the first counts; those without a numeric one are
    skipped. A reply that lists no games gives zeros; without a usable reply there is no row.
    """
    game = F.col("game")
    appid = J.member(game, "$.appid")
    minutes = [J.as_long(J.member(game, f"$.{c}")).alias(c) for c in ("playtime_forever", "playtime_2weeks")]
    listed = _usable_replies(successes, responses).select(
        "session_id", "steam_id", F.posexplode_outer(_games(F.col("v"))).alias("pos", "game")
    ).select("session_id", "steam_id", "pos", F.when(J.is_number(appid), J.as_long(appid)).alias("app_id"), *minutes)
    first = listed.groupBy("session_id", "steam_id", "app_id").agg(
        F.min(F.struct("pos", "playtime_forever", "playtime_2weeks")).alias("e")
    )
    total = [
        F.coalesce(F.sum(F.when(F.col("app_id").isNotNull(), F.col(f"e.{c}"))), F.lit(0).cast("bigint")).alias(c)
        for c in ("playtime_forever", "playtime_2weeks")
    ]
    return first.groupBy("session_id", "steam_id").agg(*total).join(runs.select("session_id", "parse_time"), "session_id").select(
        "session_id", "steam_id", "parse_time", "playtime_forever", "playtime_2weeks"
    )


def library_changes(listed: DataFrame) -> DataFrame:
    """Games that an account's reply lists and its previous one doesn't, or the other way round.

    ``listed`` is ``listed_games`` output, so replies without games are passed over. Each listed game
    is held against the account's neighbouring replies by a window over (account, game): no two lists
    are joined.
    """
    apps = listed.groupBy("session_id", "steam_id", "app_id").agg(F.min(F.struct("pos", "name")).alias("first"))
    by_reply = Window.partitionBy("steam_id").orderBy("session_id")
    replies = listed.select("session_id", "steam_id").distinct().select(
        "session_id", "steam_id", F.lag("session_id").over(by_reply).alias("before"), F.lead("session_id").over(by_reply).alias("after")
    )
    by_app = Window.partitionBy("steam_id", "app_id").orderBy("session_id")
    held = apps.join(replies, ["session_id", "steam_id"]).select(
        "session_id", "steam_id", "app_id", "before", "after", F.col("first.name").alias("name"),
        F.lag("session_id").over(by_app).alias("held_before"), F.lead("session_id").over(by_app).alias("held_after"),
    )
    added = F.when(F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.col("held_before")), F.struct(
        F.col("session_id"), F.col("before").alias("prev_session_id"), F.lit("added").alias("change")
    ))
    removed = F.when(F.col("after").isNotNull() & ~F.col("after").eqNullSafe(F.col("held_after")), F.struct(
        F.col("after").alias("session_id"), F.col("session_id").alias("prev_session_id"), F.lit("removed").alias("change")
    ))
    changes = held.select("steam_id", "app_id", "name", F.explode(F.array_compact(F.array(added, removed))).alias("x"))
    return changes.select("x.session_id", "x.prev_session_id", "steam_id", "app_id", "x.change", "name")


def games_owned_together(account_games: DataFrame, min_share: float, min_owners: int = 3) -> DataFrame:
    """Sets of two or more games that at least ``min_share`` of all accounts own in full, and ``min_owners``.

    ``account_games`` is ``upsert_profile_games`` output. Frequent sets are mined from one list of games per
    account by pattern growth, which shares out the work by game. ``lift`` tells how much more often the set is
    owned than its games' shares would give by chance.
    """
    baskets = account_games.groupBy("steam_id").agg(F.sort_array(F.collect_set("app_id")).alias("items"))
    accounts = baskets.count()
    least = max(min_owners, math.ceil(min_share * accounts - 1e-9))
    if accounts < least:
        return baskets.sparkSession.createDataFrame([], "app_ids array<int>, owners bigint, share double, lift double")
    # Half an owner less keeps rounding from raising the bound; the exact one follows.
    mined = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / accounts).fit(baskets).freqItemsets
    sets = mined.where(F.col("freq") >= least).select(F.sort_array("items").alias("app_ids"), F.col("freq").alias("owners")).persist()
    # No more single games can be frequent than the mean library holds, divided by the least share.
    shares = sets.where(F.size("app_ids") == 1).agg(F.map_from_entries(F.collect_list(F.struct(F.col("app_ids")[0], F.col("owners") / accounts)))).scalar()
    by_chance = F.aggregate("app_ids", F.lit(1.0), lambda product, game: product * F.element_at(F.col("shares"), game))
    share = F.col("owners") / accounts
    return sets.where(F.size("app_ids") > 1).withColumn("shares", shares).select("app_ids", "owners", share.alias("share"), (share / by_chance).alias("lift"))
