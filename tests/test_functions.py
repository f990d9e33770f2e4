"""Column rules against Python's exact decimal arithmetic."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tillroll.functions import month_index, month_start, ntz_literal, round_ratio, truncated_percent


def test_round_ratio_is_exact_half_up(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(2000):
        num = Decimal(rng.randint(-10**9, 10**9)) / 1000
        den = rng.randint(1, 5000)
        rows.append((num, den))
    # Exact halves, where double arithmetic would be at risk.
    rows += [(Decimal("2.500"), 1), (Decimal("-2.500"), 1), (Decimal("0.005"), 1), (Decimal("1.000"), 8),
             (Decimal("3.000"), 8), (Decimal("-0.125"), 1), (Decimal("7.000"), 2)]
    df = spark.createDataFrame(rows, "num decimal(15,3), den long")
    got = df.select(
        "num", "den",
        round_ratio(F.col("num"), F.col("den"), 0, num_scale=3).alias("r0"),
        round_ratio(F.col("num"), F.col("den"), 2, num_scale=3).alias("r2"),
    ).collect()
    for r in got:
        q = r["num"] / Decimal(r["den"])
        assert r["r0"] == int(q.quantize(Decimal(1), rounding=ROUND_HALF_UP))
        assert r["r2"] == float(q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_truncated_percent(spark):
    rng = random.Random(11)
    rows = [(rng.randint(0, 1000), rng.randint(0, 1000)) for _ in range(1000)] + [(2, 3), (0, 0), (5, 0)]
    got = spark.createDataFrame(rows, "part long, whole long").select(
        "part", "whole", truncated_percent("part", "whole").alias("p")
    ).collect()
    for r in got:
        assert r["p"] == (100 * r["part"] // r["whole"] if r["whole"] else None)


def test_month_index_and_start(spark):
    stamps = [dt.datetime(2010, 11, 30, 23, 59), dt.datetime(2010, 12, 1, 0, 0), dt.datetime(2011, 1, 31, 23, 59),
              dt.datetime(2011, 12, 9, 12, 0), dt.datetime(2012, 1, 1, 0, 0), dt.datetime(2013, 3, 3, 3, 3), None]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp_ntz")
    got = df.select("t", month_index("t").alias("m"), month_start("t").alias("s")).collect()
    for r in got:
        t = r["t"]
        if t is None:
            assert r["m"] is None and r["s"] is None
            continue
        assert r["m"] == max(0, (t.year - 2010) * 12 + t.month - 12)
        assert r["s"] == dt.datetime(t.year, t.month, 1)


def test_zone_less_literal_is_not_shifted(spark):
    t = dt.datetime(2010, 12, 31, 0, 0)
    got = spark.range(1).select(ntz_literal(t).alias("t")).first()["t"]
    assert got == t
