"""The Column helpers applied to whole tables, so each can be checked on real rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions import payloads as J
from accountlens.functions.dates import display_time, iso_time, parse_display, run_date, stamp_time, whole_second
from accountlens.functions.numbers import currency, money_total, one_decimal, ratio_4dp, whole_number
from accountlens.functions.strings import all_digits, first_chars, last_chars, link_token, placeholder_name, profile_link
from accountlens.sources.landed import distinct_accounts, latest_responses
from accountlens.sources.tables import Tables


def scalar_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identification and label string functions over every distinct listed input."""
    text = F.col("input")
    return distinct_accounts(Tables(spark, tables_dir).accounts).select(
        "session_id", "input_pos",
        all_digits(text).alias("all_digits"),
        link_token(text).alias("token"),
        last_chars(text, 8).alias("last8"),
        first_chars(text, 50).alias("first50"),
        placeholder_name(text).alias("placeholder"),
        profile_link(text).alias("profile_link"),
    )


def scalar_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run time formats and dates over every stored run, in UTC."""
    ts = F.col("parse_time")
    return Tables(spark, tables_dir).parse_sessions.select(
        "id",
        display_time(ts).alias("display"),
        stamp_time(ts).alias("stamp"),
        iso_time(ts).alias("iso"),
        run_date(ts).alias("parse_date"),
        whole_second(ts).alias("parse_second"),
        parse_display(display_time(ts)).alias("parsed_back"),
    )


def scalar_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money arithmetic and number text over every stored snapshot."""
    total = money_total(F.col("library_value"), F.col("inventory_value"))
    return Tables(spark, tables_dir).profile_snapshots.select(
        "session_id", "profile_id",
        total.alias("total_value"),
        currency(total).alias("total_text"),
        whole_number(total).alias("whole_text"),
        one_decimal(F.col("steam_level")).alias("level_text"),
        ratio_4dp(F.col("inventory_value"), total).alias("inventory_share"),
    )


def scalar_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON validity, key presence, nulls and list lengths over every kept reply."""
    replies = latest_responses(Tables(spark, tables_dir).responses).select(
        "session_id", "endpoint", "request_key", J.parse_body(F.col("body")).alias("v")
    )
    v = F.col("v")
    response = J.member(v, "$.response")
    endpoint = F.col("endpoint")
    listed = (
        F.when(endpoint == "summary", J.member(v, "$.response.players"))
        .when(endpoint == "games", J.member(v, "$.response.games"))
        .when(endpoint == "inventory", J.member(v, "$.assets"))
    )
    first_player = F.try_element_at(J.elements(J.member(v, "$.response.players")), F.lit(1))
    return replies.select(
        "session_id", "endpoint", "request_key",
        v.isNotNull().alias("parses"),
        (J.is_object(v) & response.isNotNull()).alias("has_response"),
        J.is_json_null(response).alias("response_null"),
        J.array_length(listed).alias("list_len"),
        F.when(endpoint == "summary", J.key_count(first_player)).alias("first_keys"),
    )
