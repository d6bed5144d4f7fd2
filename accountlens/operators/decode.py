"""Decoding and valuation of one account's replies.

Every function takes the parsed body of one endpoint's kept reply (a VARIANT column,
NULL when no reply landed or it is not JSON) and returns Columns, so the decoding runs
inside whole-stage codegen on one row per (run, account) rather than per listed input.
Bodies are parsed once, in a projection before the decoders, and shared by all of them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountlens.functions import payloads as J
from accountlens.functions.strings import placeholder_name, profile_link
from accountlens.schemas import DEFAULT_LEVEL, GAME_PRICE, ITEM_PRICE, PLACEHOLDER_COUNTRY, UNKNOWN_LABEL

OUTCOME_PLAYER = "player"
OUTCOME_NO_PLAYER = "no_player"
OUTCOME_PLACEHOLDER = "placeholder"

STATE_OK = "ok"
STATE_DEFAULT = "default"
STATE_BAD = "bad_payload"


def _null_text() -> Column:
    return F.lit(None).cast("string")


def _price(value: str | Decimal) -> Column:
    return F.lit(Decimal(str(value))).cast("decimal(10,2)")


def _priced(count: Column, price: str | Decimal) -> Column:
    """count x price, exact, as decimal(10,2); NULL on overflow."""
    return (count.cast("decimal(10,0)") * _price(price)).try_cast("decimal(10,2)")


def summary_fields(v: Column, http_status: Column, account_id: Column) -> dict[str, Column]:
    """Player summary: the first player of an HTTP 200 reply, or a placeholder.

    An empty first player (null or {}) is 'no_player'. Absent keys take defaults, JSON
    null stays NULL.
    """
    players = J.elements(J.member(v, "$.response.players"))
    answered = F.coalesce((http_status == 200) & (F.size(players) > 0), F.lit(False))
    first = F.try_element_at(players, F.lit(1))
    empty = first.isNull() | J.is_json_null(first) | F.coalesce(J.key_count(first) == 0, F.lit(False))
    outcome = (
        F.when(~answered, F.lit(OUTCOME_PLACEHOLDER))
        .when(empty, F.lit(OUTCOME_NO_PLAYER))
        .otherwise(F.lit(OUTCOME_PLAYER))
    )
    default_url = profile_link(account_id)

    def pick(player_value: Column, placeholder_value: Column) -> Column:
        return (
            F.when(outcome == OUTCOME_PLAYER, player_value)
            .when(outcome == OUTCOME_PLACEHOLDER, placeholder_value)
            .otherwise(_null_text())
        )

    return {
        "outcome": outcome,
        "nickname": pick(J.text_field(first, "personaname", F.lit(UNKNOWN_LABEL)), placeholder_name(account_id)),
        "country": pick(J.text_field(first, "loccountrycode", F.lit(UNKNOWN_LABEL)), F.lit(PLACEHOLDER_COUNTRY)),
        "avatar_url": pick(J.text_field(first, "avatarfull", F.lit("")), F.lit("")),
        "profile_url": pick(J.text_field(first, "profileurl", default_url), default_url),
    }


def level_field(v: Column) -> Column:
    """response.player_level when the key is present (JSON null gives NULL), else 10."""
    level = J.member(v, "$.response.player_level")
    present = J.is_object(v) & J.is_object(J.member(v, "$.response")) & level.isNotNull()
    return (
        F.when(~F.coalesce(present, F.lit(False)), F.lit(DEFAULT_LEVEL))
        .when(J.is_json_null(level), F.lit(None).cast("int"))
        .otherwise(J.as_int(level))
    )


def games_fields(v: Column, game_price: str | Decimal = GAME_PRICE) -> dict[str, Column]:
    """Owned games: reported count, listed games and the library value.

    'default' (no reply, not JSON, no 'response' key): count 0, no games, value 0.
    'bad_payload' ('response' null or not an object): everything NULL.
    'ok': game_count (0 if absent, NULL if null) and the length of the games list.
    """
    response = J.member(v, "$.response")
    state = (
        F.when(response.isNull(), F.lit(STATE_DEFAULT))
        .when(J.is_json_null(response) | ~J.is_object(response), F.lit(STATE_BAD))
        .otherwise(F.lit(STATE_OK))
    )
    count = J.member(v, "$.response.game_count")
    reported_ok = F.when(count.isNull(), F.lit(0)).when(J.is_json_null(count), F.lit(None).cast("int")).otherwise(J.as_int(count))
    listed_ok = F.coalesce(J.array_length(J.member(v, "$.response.games")), F.lit(0))

    def by_state(ok: Column, default: Column) -> Column:
        return F.when(state == STATE_OK, ok).when(state == STATE_DEFAULT, default)

    listed = by_state(listed_ok, F.lit(0))
    return {
        "games_state": state,
        "reported_count": by_state(reported_ok, F.lit(0)),
        "listed_games": listed,
        "library_value": _priced(listed, game_price),
    }


def inventory_value(v: Column, http_status: Column, item_price: str | Decimal = ITEM_PRICE) -> Column:
    """item_price per element of 'assets' in an HTTP 200 object reply, otherwise 0.00."""
    assets = F.when(http_status == 200, F.when(J.is_object(v), J.array_length(J.member(v, "$.assets"))))
    return _priced(F.coalesce(assets, F.lit(0)), item_price)
