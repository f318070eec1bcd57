"""Written tables refuse NULLs where none are allowed; rows are stamped with load time and source."""

from __future__ import annotations

import datetime as dt

import pytest

from vaultkit.functions.keys import with_audit
from vaultkit.sources.publish import materialize


def test_null_in_a_declared_column_stops_the_write(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string")
    assert materialize(rows, f"{tmp_path}/free", not_null=["id"]).count() == 2
    with pytest.raises(Exception, match="NULL value in NOT NULL column name"):
        materialize(rows, f"{tmp_path}/strict", not_null=["name"])


def test_rows_are_stamped_with_one_run_time_or_a_given_one(spark):
    rows = spark.range(3)
    stamped = with_audit(rows, "shop").collect()
    assert {r.rec_src for r in stamped} == {"shop"} and len({r.load_dts for r in stamped}) == 1
    given = dt.datetime(2024, 1, 2, 3)
    assert {r.load_dts for r in with_audit(rows, "shop", given).collect()} == {given}
