"""Incremental merges on small made-up rows: NULL keys, reruns, late versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.helpers import same_bag, spark_rows
from vaultkit.operators import merge, vault
from vaultkit.session import scratch_dir

T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 5)
HUB = "k string, k_id string, load_dts timestamp_ntz, rec_src string"


def test_insert_new_keys_skips_present_keys_and_the_null_key_once(spark):
    path = scratch_dir(spark, "hub-test")
    first = spark.createDataFrame([("1", "1", T1, "s"), (None, None, T1, "s")], HUB)
    merge.insert_new_keys(spark, path, first, "k")
    batch = spark.createDataFrame([("1", "1", T2, "s"), ("2", "2", T2, "s"), (None, None, T2, "s")], HUB)
    assert merge.insert_new_keys(spark, path, batch, "k") == 1
    assert merge.insert_new_keys(spark, path, batch, "k") == 0
    got = {(r["k"], r["load_dts"]) for r in spark.read.parquet(path).collect()}
    assert got == {("1", T1), (None, T1), ("2", T2)}


def test_null_key_is_inserted_when_absent(spark):
    path = scratch_dir(spark, "hub-test")
    merge.insert_new_keys(spark, path, spark.createDataFrame([("1", "1", T1, "s")], HUB), "k")
    merge.insert_new_keys(spark, path, spark.createDataFrame([(None, None, T2, "s")], HUB), "k")
    assert spark.read.parquet(path).where("k IS NULL").count() == 1


SAT = "k string, load_dts timestamp_ntz, effective_ts timestamp_ntz, amount decimal(18,4)"


@pytest.mark.parametrize("granularity", ["month", "day"])
def test_upsert_versions_equals_building_from_all_rows(spark, granularity):
    old = spark.createDataFrame([("a", T1, T1, Decimal(1)), ("b", T1, None, None)], SAT)
    new = spark.createDataFrame([
        ("a", T3, T1, Decimal(1)),        # same version delivered again later
        ("a", T3, T2, Decimal(2)),        # new version
        ("c", T3, dt.datetime(2023, 5, 1), Decimal(5)),  # late, back-dated version
        ("b", T3, None, None),            # NULL time, NULL amount
    ], SAT)
    path = scratch_dir(spark, "sat-test")
    cols = ["k", "load_dts", "effective_ts", "amount", "rec_src"]
    merge.write_satellite(vault.satellite(old, "k", ["amount"]), path, granularity=granularity)
    for _ in range(2):
        merge.upsert_versions(spark, path, vault.satellite(new, "k", ["amount"]), ["k", "effective_ts", "amount"],
                              granularity=granularity)
    want = vault.satellite(old.unionByName(new), "k", ["amount"])
    ok, extra, missing = same_bag(spark_rows(merge.read_satellite(spark, path, cols)), spark_rows(want, cols))
    assert ok, (extra, missing)
