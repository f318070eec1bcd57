"""The shop model with tiny range buckets (many per dimension) still matches the SQL."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.helpers import duckdb_rows, same_bag, spark_rows
from vaultkit.plans import reports
from vaultkit.plans.model import ShopVault
from vaultkit.plans.sql import ORACLE_SQL

SMALL_BUCKETS = {"rows_per_bucket": 60}

CASES = {
    "product_main_sb": lambda v: v.object("product_main_sb"),
    "sales_context_sb": lambda v: v.object("sales_context_sb"),
    "product_version_intervals": lambda v: v.intervals("product_main_sb"),
    "sales_context_intervals": lambda v: v.intervals("sales_context_sb"),
    "product_subcategory_effectivity": lambda v: v.product_subcategory_effectivity(),
    "subcategory_quarterly_revenue": lambda v: reports.subcategory_quarterly_revenue(v),
    "online_revenue_by_year": lambda v: reports.online_revenue_by_year(v),
    "late_arrival_report": lambda v: reports.late_arrival_report(v),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_buckets_match_duckdb_sql(spark, name):
    root = f"{data_dir()}/sf0.01"
    v = ShopVault.from_root(spark, root, bucket_options=SMALL_BUCKETS)
    df = CASES[name](v)
    ok, extra, missing = same_bag(spark_rows(df), duckdb_rows(root, ORACLE_SQL[name], df.columns))
    assert ok, (extra, missing)
