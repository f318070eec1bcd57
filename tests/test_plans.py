"""Plan checks: every job plans without Python UDFs, nested-loop joins or cartesian products.

Single-partition exchanges are allowed only below a window over the bucket
table (one row per bucket) or in the one-bucket case, which the
operators choose only for inputs of at most ``rows_per_bucket`` rows.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vaultkit.plans import jobs
from vaultkit.plans.model import FIELDS
from vaultkit.sources.feeds import parse_feed, read_feed, stage

BATCH_JOBS = [
    "stage_order_line", "feed_validation", "landing_jsonl_scan", "sales_orderline_measures_s", "product_main_sb",
    "sales_context_sb", "product_subcategory_effectivity", "sales_orderline_product_vp",
    "sales_orderline_product_subcategory_vp", "sales_orderline_product_subcategory_vp_temporal",
    "sales_orderline_sales_context_vp_temporal", "subcategory_quarterly_revenue", "online_revenue_by_year",
    "monthly_line_revenue", "enriched_order_lines", "orphan_order_lines", "null_key_report",
    "duplicate_delivery_report", "late_arrival_report", "current_product", "current_order_lines",
    "product_snapshot_asof", "same_time_versions",
]
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_slow_operators(spark, name):
    df = getattr(jobs, name)(spark, f"{data_dir()}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_feed_scan_reads_only_needed_columns(spark):
    df = jobs.sales_orderline_h(spark, f"{data_dir()}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<delivered_at:timestamp_ntz,line:string>" in plan


def test_staging_parses_each_line_once(spark):
    df = jobs.stage_order_line(spark, f"{data_dir()}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(concat([") == 1


def test_delivery_time_filter_reaches_the_scan(spark):
    feed = read_feed(spark, f"{data_dir()}/sf0.001", "order_line_feed").where(
        F.col("delivered_at") >= F.lit("2024-01-01").cast("timestamp_ntz"))
    plan = stage(parse_feed(feed), FIELDS["order_line_feed"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(delivered_at), GreaterThanOrEqual(delivered_at," in plan
