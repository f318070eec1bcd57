"""Ready-made jobs over a folder of delivered feeds.

Every function takes ``(spark, root)``, where ``root`` holds
``subcategory_feed.parquet``, ``product_feed.parquet``,
``order_header_feed.parquet`` and ``order_line_feed.parquet``, and returns a
lazy DataFrame.  Vault objects are also published as temporary views under
their own names, so SQL users can query them directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.plans import analysis, mappings, reports
from vaultkit.plans.model import (
    BUSINESS_SATELLITES, FEED_NAMES, HUBS, LINKS, ORDER_HEADER, ORDER_LINE, PRODUCT, SATELLITES, SUBCATEGORY,
    ShopVault,
)
from vaultkit.plans.refresh import refresh
from vaultkit.plans.star import publish_star
from vaultkit.session import scratch_dir
from vaultkit.sources.feeds import read_feed
from vaultkit.sources.publish import materialize, publish


def _vault(spark: SparkSession, root: str) -> ShopVault:
    return ShopVault.from_root(spark, root)


def _shared_vault(spark: SparkSession, root: str) -> ShopVault:
    """For jobs that build several objects from one feed: stage each feed once."""
    return ShopVault.from_root(spark, root, stage_once=True)


def _object(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return publish(_vault(spark, root).object(name), name)
    job.__name__ = name
    job.__doc__ = f"Build and publish the vault object ``{name}``."
    return job


# Raw and business vault objects, one job each.
sales_h = _object("sales_h")
sales_orderline_h = _object("sales_orderline_h")
product_h = _object("product_h")
product_subcategory_h = _object("product_subcategory_h")
sales_sales_orderline_l = _object("sales_sales_orderline_l")
sales_orderline_product_l = _object("sales_orderline_product_l")
product_product_subcategory_l = _object("product_product_subcategory_l")
sales_main_s = _object("sales_main_s")
sales_context_s = _object("sales_context_s")
sales_measures_s = _object("sales_measures_s")
sales_orderline_measures_s = _object("sales_orderline_measures_s")
product_main_s = _object("product_main_s")
product_subcategory_s = _object("product_subcategory_s")
product_product_subcategory_l_s = _object("product_product_subcategory_l_s")
product_main_sb = _object("product_main_sb")
product_subcategory_sb = _object("product_subcategory_sb")
sales_context_sb = _object("sales_context_sb")

assert set(HUBS) | set(LINKS) | set(SATELLITES) | set(BUSINESS_SATELLITES) <= set(globals())


def _staging(feed: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return _vault(spark, root).staged(feed)
    job.__name__ = f"stage_{feed}"
    job.__doc__ = f"Typed staging of every valid document of ``{feed}``."
    return job


stage_product = _staging(PRODUCT)
stage_product_subcategory = _staging(SUBCATEGORY)
stage_order_header = _staging(ORDER_HEADER)
stage_order_line = _staging(ORDER_LINE)


def feed_validation(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Write every rejected line of the four feeds with its reason to a quarantine table, and read it.

    ``quarantine`` is the table's folder; by default it is a new one below the checkpoint folder.
    """
    return materialize(_vault(spark, root).feed_validation(), quarantine or scratch_dir(spark, "quarantine"), mode="errorifexists")


def landing_jsonl_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank, parseable line of the four feeds as one document."""
    return reports.landing_scan(_vault(spark, root))


def product_version_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Validity interval of every product version, for as-of lookups."""
    return _vault(spark, root).intervals("product_main_sb")


def subcategory_version_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Validity interval of every subcategory name version."""
    return _vault(spark, root).intervals("product_subcategory_sb")


def sales_context_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Validity interval of every order context version."""
    return _vault(spark, root).intervals("sales_context_sb")


def product_subcategory_effectivity(spark: SparkSession, root: str) -> DataFrame:
    """Product-to-subcategory assignments with validity intervals driven by the product."""
    return _vault(spark, root).product_subcategory_effectivity()


def _bridge(kind: str, temporal_hops: bool, name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return publish(_shared_vault(spark, root).bridge(kind, temporal_hops), name)
    job.__name__ = name
    job.__doc__ = (f"Bridge ``{name}``: each order line version to its {kind.replace('_', ' ')} "
                   f"version{'s' if not temporal_hops else ''}, "
                   f"{'every hop tested at the line time' if temporal_hops else 'as shipped'}.")
    return job


sales_orderline_product_vp = _bridge("product", False, "sales_orderline_product_vp")
sales_orderline_sales_context_vp = _bridge("sales_context", False, "sales_orderline_sales_context_vp")
sales_orderline_product_subcategory_vp = _bridge(
    "product_subcategory", False, "sales_orderline_product_subcategory_vp")
sales_orderline_product_vp_temporal = _bridge("product", True, "sales_orderline_product_vp_temporal")
sales_orderline_sales_context_vp_temporal = _bridge(
    "sales_context", True, "sales_orderline_sales_context_vp_temporal")
sales_orderline_product_subcategory_vp_temporal = _bridge(
    "product_subcategory", True, "sales_orderline_product_subcategory_vp_temporal")


def sales_orderline_date_p(spark: SparkSession, root: str) -> DataFrame:
    """Date pointer: the calendar day of each order line version."""
    return publish(_vault(spark, root).date_pointer(), "sales_orderline_date_p")


def subcategory_quarterly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The main report: quarterly revenue by subcategory, every hop tested at the sale."""
    return reports.subcategory_quarterly_revenue(_shared_vault(spark, root), temporal_hops=True)


def subcategory_quarterly_revenue_as_shipped(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly subcategory revenue through the bridge that tests time on the last hop only."""
    return reports.subcategory_quarterly_revenue(_shared_vault(spark, root), temporal_hops=False)


def online_revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue per year, split by the order's online flag at the line's time."""
    return reports.online_revenue_by_year(_shared_vault(spark, root))


def monthly_line_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Line versions and revenue per calendar month (from 2000-01-01)."""
    return reports.monthly_line_revenue(_vault(spark, root))


def enriched_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line versions with product and subcategory attributes as they were at the line's time."""
    return reports.enriched_order_lines(_shared_vault(spark, root))


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order line links whose product or order was never delivered."""
    return reports.orphan_order_lines(_shared_vault(spark, root))


def null_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULL-key rows of each of the 14 raw vault objects."""
    return reports.null_key_report(_shared_vault(spark, root))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: rows, files, lines appended twice and documents delivered more than once."""
    return reports.duplicate_delivery_report(_vault(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Staged documents that arrived after a newer version of their key."""
    return reports.late_arrival_report(_shared_vault(spark, root))


def same_time_versions(spark: SparkSession, root: str) -> DataFrame:
    """Keys with several versions at one effective time, per satellite."""
    return reports.same_time_versions(_shared_vault(spark, root))


def current_product(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every product (type-1 view)."""
    return reports.current_product(_vault(spark, root))


def product_snapshot_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each product's version and subcategory as of 2023-01-01 00:00:00."""
    return reports.product_snapshot_asof(_shared_vault(spark, root))


def current_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every order line with its order and product."""
    return reports.current_order_lines(_vault(spark, root))


def source_filter(spark: SparkSession, root: str) -> DataFrame:
    """The product hub built only from product documents that carry a product id and a delivery time.

    The filters apply before staging: Spark tests the delivery time in the scan,
    and documents without an id are never typed.
    """
    v = ShopVault.from_root(spark, root, delivered={PRODUCT: "delivered_at IS NOT NULL"},
                            where={PRODUCT: "try_variant_get(doc, '$.ProductID', 'string') IS NOT NULL"})
    return publish(v.object("product_h"), "product_h_filtered")


def product_pit_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly point-in-time table of product versions, written partitioned by snapshot.

    The table is written under the session's shared checkpoint folder and read back.
    """
    path = scratch_dir(spark, "product_pit_monthly")
    table = reports.product_pit_monthly(_vault(spark, root))
    written = materialize(table, path, partition_by=["snapshot_ts"])
    return written.select(F.col("snapshot_ts").cast("timestamp_ntz").alias("snapshot_ts"), "product_key",
                          "product_main_s_key")


def vault_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every layer of the vault under a fresh warehouse folder; one row per object."""
    feeds = {name: read_feed(spark, root, name) for name in FEED_NAMES}
    return refresh(spark, feeds, scratch_dir(spark, "vault_refresh"))


def vault_from_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Build the 14 raw vault objects from the shop's declarative mappings.

    Returns ``object, kind, row_count, null_key_rows`` for each object built.
    """
    v = _shared_vault(spark, root)
    staged = {feed: v.staged(feed) for feed in FEED_NAMES}
    built = mappings.build_vault(mappings.SHOP_TARGETS, mappings.SHOP_TABLE_MAPPINGS,
                                 mappings.SHOP_COLUMN_MAPPINGS, staged)
    parts = []
    for name, df in built.items():
        publish(df, name)
        key = df.columns[0]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.count(F.when(F.col(key).isNull(), 1)).alias("null_key_rows")).select(
            F.lit(name).alias("object"), F.lit(mappings.kind_of(name)).alias("kind"), "row_count", "null_key_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose header subtotal disagrees with the sum of their current order lines."""
    return reports.order_total_mismatch(_shared_vault(spark, root))


def feed_delivery_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and delivery day: files, lines, blank and rejected lines."""
    return reports.feed_delivery_daily(_vault(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For every product the ten products most often sold in the same orders."""
    return analysis.products_bought_together(_shared_vault(spark, root))


def monthly_revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each month as known at its close and as known now."""
    return analysis.monthly_revenue_restatement(_vault(spark, root))


def product_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every attribute that changed from one product version to the next."""
    return analysis.product_change_log(_vault(spark, root))


def product_bitemporal_history(spark: SparkSession, root: str) -> DataFrame:
    """Which product version was valid when, and when that was known."""
    return analysis.product_bitemporal_history(_shared_vault(spark, root))


def feed_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Types, different values and delivery times of every field that documents have."""
    return analysis.feed_field_profile(_vault(spark, root))


def product_margin_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost and margin of every product and quarter."""
    return analysis.product_margin_quarterly(_shared_vault(spark, root))


def order_status_durations(spark: SparkSession, root: str) -> DataFrame:
    """How long orders stay in each status before the next one, by month."""
    return analysis.order_status_durations(_vault(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new customers that order again in later months."""
    return analysis.customer_cohort_retention(_vault(spark, root))


def sales_star_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish order lines and their dimensions in the namespace ``analytics``; returns the order lines."""
    return publish_star(_shared_vault(spark, root), scratch_dir(spark, "sales_star"))
