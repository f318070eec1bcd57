"""Rebuild and publish the whole vault from the feeds, or load new deliveries into its raw tables.

Order: landing (documents and quarantine) -> raw vault (hubs, links,
satellites) -> business vault (numbered dimensions, intervals, effectivity)
-> bridges and date pointer -> calendars.  Each layer is written as Parquet
under the warehouse folder and the next layer reads the written tables, which
cuts the lineage between layers, lets every object be computed once, and makes
dimensions and pointers come from the same build (version numbers are only
stable within one build).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.functions.calendar import calendar
from vaultkit.operators import merge
from vaultkit.operators.vault import union_sources
from vaultkit.plans.model import BUSINESS_SATELLITES, FEED_NAMES, RAW_VAULT, SATELLITES, ShopVault
from vaultkit.sources.landing import documents, quarantined
from vaultkit.sources.feeds import parse_feed
from vaultkit.sources.publish import materialize, publish

BRIDGES = {
    "sales_orderline_product_vp": ("product", False),
    "sales_orderline_sales_context_vp": ("sales_context", False),
    "sales_orderline_product_subcategory_vp": ("product_subcategory", False),
    "sales_orderline_product_vp_temporal": ("product", True),
    "sales_orderline_sales_context_vp_temporal": ("sales_context", True),
    "sales_orderline_product_subcategory_vp_temporal": ("product_subcategory", True),
}
INTERVALS = {
    "product_version_intervals": "product_main_sb",
    "subcategory_version_intervals": "product_subcategory_sb",
    "sales_context_intervals": "sales_context_sb",
}
CALENDARS = {"date_ref": "dv", "date_d": "analytics"}


def load_new(v: ShopVault, tables: str) -> DataFrame:
    """Merge a delivery into the 14 raw vault tables below the folder ``tables``.

    ``v`` holds the newly delivered feed rows only; missing tables are created.
    Hubs and links get the keys that they lack, satellites new versions and
    later load times; nothing is removed, and the same delivery changes nothing
    a second time.  Returns ``object, rows_before, inserted, updated,
    rows_after`` for each table.
    """
    spark, counts = v.spark, []
    for name in RAW_VAULT:
        path, rows = f"{tables.rstrip('/')}/{name}", v.object(name)
        table = merge.read_table(spark, path)
        before = table.count() if table is not None else 0
        if name in SATELLITES:
            inserted, updated = merge.upsert_versions(spark, path, rows, [c for c in rows.columns if c not in ("load_dts", "rec_src")])
        else:
            inserted, updated = merge.insert_new_keys(spark, path, rows, rows.columns[0]), 0
        counts.append((name, before, inserted, updated, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "object string, rows_before bigint, inserted bigint, updated bigint, rows_after bigint")


def read_object(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A table that :func:`load_new` maintains, without the column that it is partitioned by."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}").drop(merge.MONTH_COLUMN)


def refresh(spark: SparkSession, feeds: dict, warehouse: str, *, load_dts=None,
            calendar_start: str = "2000-01-01", calendar_days: int = 20000) -> DataFrame:
    """Rebuild every layer under ``warehouse`` and return ``layer, object, row_count``.

    ``feeds`` maps each feed name to its raw rows.  Objects are also published
    as temporary views under their names.
    """
    base = warehouse.rstrip("/")
    written: list[tuple[str, str, str]] = []

    def write(layer: str, name: str, df: DataFrame, **options) -> DataFrame:
        path = f"{base}/{layer}/{name}"
        out = publish(materialize(df, path, **options), name)
        written.append((layer, name, path))
        return out

    for feed in FEED_NAMES:
        parsed = parse_feed(feeds[feed])
        write("quarantine", f"{feed}_not_json", quarantined(feed, parsed))
        write("landing", feed, documents(parsed))

    # Staging reads the delivered lines, as a landed document no longer has a number's exact text.
    v = ShopVault(spark, feeds, load_dts=load_dts, stage_once=True)
    write("quarantine", "staging_bad_value", union_sources(*[
        v.rejected(f).where(F.col("reason") == "bad_value") for f in FEED_NAMES]))
    for name in RAW_VAULT:
        v.use(name, write("raw_vault", name, v.object(name)))
    for name in BUSINESS_SATELLITES:
        v.use(name, write("business_vault", name, v.object(name)))
    for name, sb in INTERVALS.items():
        # Versions with their end time feed the intervals and every as-of bridge.
        v.use(f"versions:{sb}", write("business_vault", f"{sb}_versions", v.versions(sb)))
        write("business_vault", name, v.intervals(sb))
    v.use("effectivity", write("business_vault", "product_subcategory_effectivity",
                               v.product_subcategory_effectivity()))
    for name, (kind, temporal_hops) in BRIDGES.items():
        write("bridges", name, v.bridge(kind, temporal_hops))
    write("bridges", "sales_orderline_date_p", v.date_pointer())
    for name, layer in CALENDARS.items():
        cal = calendar(spark, calendar_start, calendar_days)
        write(layer, name, cal, not_null=cal.columns)

    return union_sources(*[
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("object"), "row_count")
        for layer, name, path in written])
