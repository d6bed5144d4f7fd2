"""Builders of small tables for hand-worked cases."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from accountlens.schemas import TABLES

T0 = dt.datetime(2025, 3, 3, 3, 0, 0)


def ts(minutes: float = 0.0) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def write_tables(spark, **tables) -> str:
    """Write the given rows as tables of a fresh folder; missing tables are written empty."""
    folder = tempfile.mkdtemp(prefix="accountlens-case-")
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
