"""Display text of many generated amounts against Python's own float formatting."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from accountlens.functions.numbers import currency, one_decimal, whole_number


def test_generated_amounts_format_like_python(spark):
    rng = random.Random(3)
    values = [Decimal("0.00"), Decimal("0.05"), Decimal("0.25"), Decimal("2.50"), Decimal("-1234.50")]
    for _ in range(5000):
        digits = rng.randint(1, 12)
        cents = rng.randint(-(10**digits), 10**digits)
        values.append(Decimal(cents).scaleb(-2))
    df = spark.createDataFrame([(v,) for v in values], "x decimal(20,2)")
    got = df.select("x", currency(F.col("x")), one_decimal(F.col("x")), whole_number(F.col("x"))).collect()
    bad = []
    for x, cur, one, whole in got:
        want = ("$" + f"{float(x):,.2f}", f"{float(x):.1f}", f"{float(x):,.0f}")
        if (cur, one, whole) != want:
            bad.append((x, (cur, one, whole), want))
    assert not bad, bad[:5]


def test_generated_means_round_half_away_from_zero(spark):
    from decimal import ROUND_HALF_UP

    from accountlens.functions.numbers import mean_2dp

    rng = random.Random(9)
    pairs = [(51, 101), (201, 200), (1, 8), (-1, 8), (0, 3)]
    for _ in range(5000):
        count = rng.randint(1, 10**rng.randint(1, 9))
        pairs.append((rng.randint(-500 * count, 500 * count), count))
    df = spark.createDataFrame(pairs, "total bigint, n bigint")
    got = df.select("total", "n", mean_2dp(F.col("total"), F.col("n")).alias("m")).collect()
    bad = [
        (t, n, m) for t, n, m in got
        if m != (Decimal(t) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    ]
    assert not bad, bad[:5]
