"""Fixed schemas of the landed and stored tables, and the constants that define them."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(10, 2)
# A total of two amounts can be one digit longer.
TOTAL = DecimalType(11, 2)

# Landed runs, as delivered.
MANIFESTS = _schema(("session_id", LongType()), ("parse_time", TimestampType()), ("landed_at", TimestampType()))

ACCOUNTS = _schema(
    ("session_id", LongType()),
    ("input_pos", LongType()),
    ("input", StringType()),
    ("parsed_at", TimestampType()),
)

RESPONSES = _schema(
    ("session_id", LongType()),
    ("endpoint", StringType()),
    ("request_key", StringType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
    ("fetched_at", TimestampType()),
)

# Stored history.
PARSE_SESSIONS = _schema(
    ("id", LongType()),
    ("parse_time", TimestampType()),
    ("parse_time_display", StringType()),
    ("timestamp_str", StringType()),
    ("total_profiles", IntegerType()),
    ("successful_profiles", IntegerType()),
    ("failed_profiles", IntegerType()),
    ("status", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

PROFILES = _schema(
    ("id", LongType()),
    ("steam_id", StringType()),
    ("nickname", StringType()),
    ("country", StringType()),
    ("avatar_url", StringType()),
    ("steam_level", IntegerType()),
    ("profile_url", StringType()),
    ("first_seen", TimestampType()),
    ("last_updated", TimestampType()),
    ("last_session_id", LongType()),
    ("last_input_pos", LongType()),
)

PROFILE_SNAPSHOTS = _schema(
    ("session_id", LongType()),
    ("profile_id", LongType()),
    ("steam_level", IntegerType()),
    ("games_count", IntegerType()),
    ("library_value", MONEY),
    ("inventory_value", MONEY),
    ("total_value", TOTAL),
    ("parsed_at", TimestampType()),
    ("status", StringType()),
    ("error_message", StringType()),
)

GAMES = _schema(("id", LongType()), ("app_id", IntegerType()), ("name", StringType()), ("created_at", TimestampType()))

PROFILE_GAMES = _schema(
    ("profile_id", LongType()),
    ("game_id", LongType()),
    ("playtime_forever", IntegerType()),
    ("playtime_2weeks", IntegerType()),
    ("first_seen", TimestampType()),
    ("last_played", TimestampType()),
)

TABLES: dict[str, StructType] = {
    "manifests": MANIFESTS,
    "accounts": ACCOUNTS,
    "responses": RESPONSES,
    "parse_sessions": PARSE_SESSIONS,
    "profiles": PROFILES,
    "profile_snapshots": PROFILE_SNAPSHOTS,
    "games": GAMES,
    "profile_games": PROFILE_GAMES,
}

STORED_TABLES = ("parse_sessions", "profiles", "profile_snapshots", "games", "profile_games")

# The sessions table as ingest writes it: the stored columns plus the derived run date.
SESSIONS_OUT = _schema(
    ("id", LongType()),
    ("parse_time", TimestampType()),
    ("parse_date", DateType()),
    ("parse_time_display", StringType()),
    ("timestamp_str", StringType()),
    ("total_profiles", IntegerType()),
    ("successful_profiles", IntegerType()),
    ("failed_profiles", IntegerType()),
    ("status", StringType()),
)

# Session status domain.
SESSION_STATUSES = ("success", "failed", "pending")

# Column length limits declared for the stored tables (characters).
LENGTH_LIMITS = {
    ("profiles", "steam_id"): 50,
    ("profiles", "nickname"): 255,
    ("profiles", "country"): 10,
    ("parse_sessions", "parse_time_display"): 50,
    ("parse_sessions", "timestamp_str"): 20,
}

# Error codes of failed inputs.
ERROR_NO_ID = "no_id"
ERROR_NO_PLAYER = "no_player"
ERROR_BAD_PAYLOAD = "bad_payload"
ERROR_CONSTRAINT = "constraint"

# API endpoints whose replies are landed: the vanity-name resolution, and the four
# per-account lookups.
VANITY_ENDPOINT = "vanity"
LOOKUP_ENDPOINTS = ("summary", "level", "games", "inventory")
ENDPOINTS = (VANITY_ENDPOINT, *LOOKUP_ENDPOINTS)

# Default unit prices of the valuation, in dollars.
GAME_PRICE = "10.00"
ITEM_PRICE = "5.00"

# Fallback values: level of an account whose level is unknown, the label of an
# unknown country or name, and the country of a placeholder profile.
DEFAULT_LEVEL = 10
UNKNOWN_LABEL = "Неизвестно"
PLACEHOLDER_COUNTRY = "Unknown"
PLACEHOLDER_PREFIX = "User_"
PROFILE_URL_PREFIX = "https://steamcommunity.com/profiles/"

BOOLEAN = BooleanType()
