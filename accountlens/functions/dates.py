"""Time formats of runs. Sessions run in UTC (see ``accountlens.config.ensure_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display time of a run, file-name stamp of a run, and the report's time of a record.
DISPLAY_FORMAT = "dd.MM.yyyy HH:mm:ss"
STAMP_FORMAT = "yyyyMMdd_HHmmss"
ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"


def display_time(ts: Column) -> Column:
    return F.date_format(ts, DISPLAY_FORMAT)


def stamp_time(ts: Column) -> Column:
    return F.date_format(ts, STAMP_FORMAT)


def iso_time(ts: Column) -> Column:
    return F.date_format(ts, ISO_FORMAT)


def run_date(ts: Column) -> Column:
    return F.to_date(ts)


def whole_second(ts: Column) -> Column:
    return F.date_trunc("second", ts)


def parse_display(text: Column) -> Column:
    """Inverse of ``display_time``; malformed text gives NULL."""
    return F.try_to_timestamp(text, F.lit(DISPLAY_FORMAT))
