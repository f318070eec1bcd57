"""The layered refresh writes what the SQL states, and mappings build the model's objects."""

from __future__ import annotations

from tests.conftest import data_dir
from tests.helpers import duckdb_rows, same_bag, spark_rows
from vaultkit.plans import jobs, mappings
from vaultkit.plans.model import FEED_NAMES, RAW_VAULT, ShopVault
from vaultkit.plans.refresh import refresh
from vaultkit.plans.sql import ORACLE_SQL
from vaultkit.session import scratch_dir
from vaultkit.sources.feeds import read_feed

CHECKED = ["product_main_sb", "sales_context_sb", "product_subcategory_effectivity",
           "sales_orderline_product_subcategory_vp_temporal", "sales_orderline_sales_context_vp"]


def test_refresh_layers_match_duckdb_sql(spark):
    root = f"{data_dir()}/sf0.01"
    warehouse = scratch_dir(spark, "refresh-test")
    summary = refresh(spark, {f: read_feed(spark, root, f) for f in FEED_NAMES}, warehouse,
                      load_dts="2024-01-01 00:00:00")
    written = {r["object"]: r["row_count"] for r in summary.collect()}
    assert set(RAW_VAULT) <= set(written) and written["date_ref"] == 20000
    for name in CHECKED:
        df = spark.table(name)
        cols = [c for c in df.columns if c != "load_dts" or not name.startswith("sales_orderline_")]
        ok, extra, missing = same_bag(spark_rows(df, cols), duckdb_rows(root, ORACLE_SQL[name], cols))
        assert ok, (name, extra, missing)


def test_mappings_build_the_same_raw_vault(spark):
    root = f"{data_dir()}/odd"
    v = ShopVault.from_root(spark, root)
    built = mappings.build_vault(mappings.SHOP_TARGETS, mappings.SHOP_TABLE_MAPPINGS,
                                 mappings.SHOP_COLUMN_MAPPINGS, {f: v.staged(f) for f in FEED_NAMES})
    assert set(built) == set(RAW_VAULT)
    for name, df in built.items():
        want = v.object(name)
        ok, extra, missing = same_bag(spark_rows(df, want.columns), spark_rows(want))
        assert ok, (name, extra, missing)


def test_disabled_targets_and_source_filters(spark):
    root = f"{data_dir()}/sf0.001"
    v = ShopVault.from_root(spark, root)
    targets = [mappings.Target("product_h"), mappings.Target("sales_h", enabled=False)]
    tables = [mappings.TableMapping("product_feed", "product_h", "product_key IS NOT NULL")]
    built = mappings.build_vault(targets, tables, mappings.SHOP_COLUMN_MAPPINGS, {"product_feed": v.staged("product_feed")})
    assert list(built) == ["product_h"]
    assert built["product_h"].where("product_key IS NULL").count() == 0


def test_point_in_time_table_is_partitioned_by_snapshot(spark):
    df = jobs.product_pit_monthly(spark, f"{data_dir()}/sf0.001")
    files = df.inputFiles()
    assert files and all("snapshot_ts=" in f for f in files)
    assert df.schema["snapshot_ts"].dataType.simpleString() == "timestamp_ntz"
    assert df.select("snapshot_ts").distinct().count() <= 73


def test_rejected_lines_are_written_to_quarantine(spark, tmp_path):
    from collections import Counter

    from vaultkit.plans import jobs

    root = f"{data_dir()}/sf0.001"
    jobs.feed_validation(spark, root, f"{tmp_path}/quarantine")
    written = Counter(map(tuple, spark.read.parquet(f"{tmp_path}/quarantine").collect()))
    assert written == Counter(map(tuple, ShopVault.from_root(spark, root).feed_validation().collect())) and written
