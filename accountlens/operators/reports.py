"""Run report datasets: the headline summary and the numbered entries of each run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.functions.dates import display_time, iso_time
from accountlens.functions.numbers import currency, money_total, one_decimal
from accountlens.operators.numbering import number_rows


def _report_dates(runs: DataFrame) -> DataFrame:
    return runs.select("session_id", display_time(F.col("parse_time")).alias("report_date"))


def report_summary(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run with a success: count, games, total and mean level, total value, as text too.

    Repeated inputs of one account count each time; the mean is over non-NULL levels.
    """
    agg = attempts.filter(F.col("success")).groupBy("session_id").agg(
        F.count(F.lit(1)).cast("int").alias("accounts"),
        F.sum("games_count").cast("bigint").alias("total_games"),
        F.coalesce(F.sum("steam_level"), F.lit(0)).cast("bigint").alias("total_level"),
        F.count("steam_level").alias("_levels"),
        F.sum(money_total(F.col("library_value"), F.col("inventory_value"))).alias("total_value"),
    )
    mean = F.when(F.col("_levels") > 0, F.col("total_level") / F.col("_levels")).otherwise(F.lit(0.0))
    return agg.join(_report_dates(runs), "session_id", "inner").select(
        "session_id", "report_date", "accounts", "total_games", "total_level",
        mean.alias("avg_level"), one_decimal(mean).alias("avg_level_text"),
        "total_value", currency(F.col("total_value")).alias("total_value_text"),
    )


def report_details(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """One numbered entry per successful input of a run, numbered by input position."""
    entries = attempts.filter(F.col("success")).join(_report_dates(runs), "session_id", "inner")
    numbered = number_rows(entries, ["session_id"], [F.col("input_pos").asc()], name="number")
    return numbered.select(
        "session_id", F.col("number").cast("int").alias("number"), "input_pos", "nickname", "steam_id", "country", "steam_level",
        iso_time(F.col("parsed_at")).alias("parsed_text"), "games_count",
        currency(F.col("library_value")).alias("library_text"),
        currency(F.col("inventory_value")).alias("inventory_text"),
        "profile_url", "report_date",
    )
