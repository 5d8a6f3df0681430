"""Bucketed series operators give exactly the unsplit window's answer."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from forecourt.operators.series import with_previous, with_running_max


def _rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    base = dt.datetime(2026, 7, 1)
    rows = []
    for i in range(n):
        key = rng.choice(["17", "17", "17", "1", "2", None])  # one hot key, one NULL key
        ts = base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 6))
        rows.append((key, i, ts, rng.choice([None, 1, 2, 3, 5])))
    return rows


def test_with_previous_matches_plain_lag(spark):
    df = spark.createDataFrame(_rows(1), "k string, id int, ts timestamp, v int")
    day = F.floor(F.unix_seconds("ts") / 86400)
    got = with_previous(df, ["k"], ["ts", "id"], ["ts", "v"], bucket=day)
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("*", F.lag("ts").over(w).alias("previous_ts"),
                     F.lag("v").over(w).alias("previous_v"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_with_running_max_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(2), "k string, id int, ts timestamp, v int")
    day = F.floor(F.unix_seconds("ts") / 86400)
    got = with_running_max(df, ["k"], ["ts", "id"], "v", bucket=day, name="m")
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("*", F.max("v").over(w).alias("m"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
