"""Range-bucketed numbering and leads equal the single-window results."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from vaultkit.operators.ordering import dense_number, next_within


def _rows(n, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # Made-up rows with many ties, NULLs and a hot key.
        key = None if i % 17 == 0 else ("hot" if i % 3 == 0 else str(rnd.randint(1, 40)))
        ts = None if i % 13 == 0 else dt.datetime(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 5))
        amount = None if i % 11 == 0 else Decimal(rnd.randint(0, 99)) / 10
        out.append((key, ts, amount, i))
    return out


SCHEMA = "k string, ts timestamp_ntz, amount decimal(18,4), id int"


def test_dense_number_matches_global_row_number(spark):
    df = spark.createDataFrame(_rows(3000), SCHEMA)
    order = ["ts", "k", "amount", "id"]
    got = dense_number(df, order, "n", rows_per_bucket=97)
    want = df.withColumn("n", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_last() for c in order])))
    assert sorted(map(tuple, got.select("id", "n").collect())) == sorted(map(tuple, want.select("id", "n").collect()))
    numbers = [r[0] for r in got.select("n").collect()]
    assert sorted(numbers) == list(range(1, 3001))


def test_next_within_matches_lead_over_key(spark):
    df = spark.createDataFrame(_rows(2500, seed=3), SCHEMA)
    got = next_within(df, "k", ["ts", "id"], ["ts"], rows_per_bucket=50)
    w = Window.partitionBy("k").orderBy(F.col("ts").asc_nulls_last(), "id")
    want = df.withColumn("next_ts", F.lead("ts").over(w))
    assert sorted(map(tuple, got.select("id", "next_ts").collect()), key=str) == \
        sorted(map(tuple, want.select("id", "next_ts").collect()), key=str)


def test_single_bucket_path(spark):
    df = spark.createDataFrame(_rows(50), SCHEMA)
    got = dense_number(df, ["id"], "n")
    assert [r[0] for r in got.orderBy("id").select("n").collect()] == list(range(1, 51))


def test_max_before_matches_running_window(spark):
    from vaultkit.operators.ordering import max_before
    df = spark.createDataFrame(_rows(2500, seed=5), SCHEMA)
    got = max_before(df, "k", ["id"], "amount", "prev_max", rows_per_bucket=40)
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prev_max", F.max("amount").over(w))
    assert sorted(map(tuple, got.select("id", "prev_max").collect())) == \
        sorted(map(tuple, want.select("id", "prev_max").collect()))


def test_over_a_thousand_buckets(spark):
    df = spark.createDataFrame(_rows(3000, seed=9), SCHEMA)
    got = dense_number(df, ["ts", "id"], "n", rows_per_bucket=2)
    want = df.withColumn("n", F.row_number().over(Window.orderBy(F.col("ts").asc_nulls_last(), "id")))
    assert sorted(map(tuple, got.select("id", "n").collect())) == sorted(map(tuple, want.select("id", "n").collect()))
