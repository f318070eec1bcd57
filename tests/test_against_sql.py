"""Every job with DuckDB SQL returns the same bag of rows as DuckDB does."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.helpers import duckdb_rows, same_bag, spark_rows
from vaultkit.plans import jobs
from vaultkit.plans.sql import ORACLE_SQL, RUN_TIME_QUERIES

# The run-time column: compared only for holding one value per result.
RUN_TIME = "load_dts"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_duckdb_sql(spark, name, folder):
    root = f"{data_dir()}/{folder}"
    df = getattr(jobs, name)(spark, root)
    columns = [c for c in df.columns if not (name in RUN_TIME_QUERIES and c == RUN_TIME)]
    got = spark_rows(df, columns)
    want = duckdb_rows(root, ORACLE_SQL[name], columns)
    ok, extra, missing = same_bag(got, want)
    assert ok, f"{name}: {len(got)} rows vs {len(want)}; only in Spark {extra}; only in SQL {missing}"
    if name in RUN_TIME_QUERIES:
        assert df.select(RUN_TIME).distinct().count() <= 1
