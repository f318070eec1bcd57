"""The analytics star: order lines as facts, beside the dimensions that they point to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.functions.calendar import DEFAULT_CALENDAR_DAYS, DEFAULT_CALENDAR_START, calendar, valid_at
from vaultkit.operators.temporal import timeline
from vaultkit.plans.model import BUSINESS_SATELLITES, PPSL_KEY, ShopVault
from vaultkit.plans.reports import current_order_lines
from vaultkit.sources.landing import ensure_namespace
from vaultkit.sources.publish import materialize

DIMENSIONS = {"product_main_sb": "product_d", "product_subcategory_sb": "product_subcategory_d", "sales_context_sb": "sales_context_d"}
FACT = "sales_orderline_f"


def _pointer(facts: DataFrame, versions: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``columns`` of the version of ``key`` valid at the fact's ``effective_ts``, NULL where there is none."""
    f, d = facts.alias("_f"), versions.alias("_d")
    valid = valid_at("_f.effective_ts", "_d.effective_ts", "_d.effective_ts_end")
    return f.join(d, (F.col(f"_f.{key}") == F.col(f"_d.{key}")) & valid, "left").select("_f.*", *[f"_d.{c}" for c in columns])


def sales_facts(v: ShopVault, dates: DataFrame) -> DataFrame:
    """One row per current order line with its date and the versions of its dimensions valid at its time.

    A pointer is NULL where nothing is valid, so no line is lost.  ``dates`` is
    the published calendar, whose size is fixed.
    """
    versions = v.object("product_main_sb").select(
        "product_key", "effective_ts", "product_main_s_key", F.col("product_main_s_key").alias("version"))
    assignments = v.object("product_product_subcategory_l_s").join(v.object("product_product_subcategory_l"), PPSL_KEY).select(
        "product_key", "effective_ts", PPSL_KEY, "product_subcategory_key")
    products = timeline("product_key", [(versions, "product_main_s_key"), (assignments, PPSL_KEY)], **v.bucket_options)
    facts = _pointer(current_order_lines(v), products, "product_key", ["version", "product_subcategory_key"])
    facts = _pointer(facts, v.intervals("product_subcategory_sb"), "product_subcategory_key", ["product_subcategory_s_key"])
    facts = _pointer(facts, v.intervals("sales_context_sb"), "sales_key", ["sales_s_key"])
    facts = facts.withColumn("_day", F.to_date("effective_ts")).join(
        F.broadcast(dates.select("date_key")), F.col("_day") == F.col("date_key"), "left")
    return facts.select("sales_orderline_key", "date_key", F.col("version").alias("product_main_s_key"), "product_subcategory_s_key",
                        "sales_s_key", "line_total", "order_qty", "unit_price", "unit_price_discount")


def publish_star(v: ShopVault, location: str, *, namespace: str = "analytics", start: str = DEFAULT_CALENDAR_START,
                 days: int = DEFAULT_CALENDAR_DAYS) -> DataFrame:
    """Build dimensions and facts in the new folder ``location`` and publish them in ``namespace``; returns the facts.

    The written dimensions are what the facts are built from, so every pointer
    exists in them.  The tables' names are moved to the new data when all of it
    is there; readers of the data published before are not disturbed.
    """
    spark, base = v.spark, location.rstrip("/")
    for name, table in DIMENSIONS.items():
        _, key, number = BUSINESS_SATELLITES[name]
        written = materialize(v.versions(name), f"{base}/{table}", not_null=[number], mode="errorifexists")
        v.use(f"versions:{name}", written)
        v.use(name, written.drop("effective_ts_end"))
    dates = calendar(spark, start, days)
    dates = materialize(dates, f"{base}/date_d", not_null=dates.columns, mode="errorifexists")
    facts = materialize(sales_facts(v, dates), f"{base}/{FACT}", mode="errorifexists")
    ensure_namespace(spark, namespace)
    for table in (*DIMENSIONS.values(), "date_d", FACT):
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{table}`")  # its data has a folder of its own, which stays
        spark.catalog.createTable(f"`{namespace}`.`{table}`", path=f"{base}/{table}", source="parquet")
    return facts
