"""Reports and data-quality checks over the shop's vault.

Each function takes a :class:`~vaultkit.plans.model.ShopVault` and returns a
lazy DataFrame.  Aggregations are plain ``groupBy`` aggregates, so Spark
combines rows map-side before the shuffle; the calendar joined to facts has a
fixed, known size (its ``days`` parameter) and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.functions.calendar import calendar, valid_at
from vaultkit.functions.documents import field_count
from vaultkit.functions.keys import nulls_last_key, where_computed
from vaultkit.operators.ordering import max_before
from vaultkit.operators.temporal import timeline
from vaultkit.operators.vault import union_sources
from vaultkit.plans.model import (
    FEED_NAMES, ORDER_HEADER, ORDER_LINE, PPSL_KEY, PRODUCT, PRODUCT_ATTRIBUTE_COLUMNS,
    RAW_VAULT, ShopVault,
)

REPORT_CALENDAR_START = "1995-01-01"
CALENDAR_DAYS = 20000


def _revenue(rows: DataFrame, groups) -> DataFrame:
    return rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("line_total").cast("bigint").alias("revenue"))


def _with_calendar(rows: DataFrame, start: str, days: int = CALENDAR_DAYS) -> DataFrame:
    # The calendar has exactly ``days`` rows: a proven bound for the broadcast.
    cal = calendar(rows.sparkSession, start, days).select("date_key", "year_quarter", "year_month")
    return rows.withColumn("date_key", F.to_date("t")).join(F.broadcast(cal), "date_key")


def subcategory_quarterly_revenue(v: ShopVault, *, temporal_hops: bool = True,
                                  calendar_start: str = REPORT_CALENDAR_START) -> DataFrame:
    """Revenue per quarter by subcategory name as classified and named on the day of sale."""
    rows = _with_calendar(v.subcategory_path(temporal_hops), calendar_start)
    return _revenue(rows, ["name", "year_quarter"])


def online_revenue_by_year(v: ShopVault) -> DataFrame:
    """Line revenue per year of the line's time, split by the order's channel at that time."""
    rows = v.order_context_path(True).withColumn("year", F.year("t"))
    return _revenue(rows, ["year", "onlineorderflag"])


def monthly_line_revenue(v: ShopVault) -> DataFrame:
    """Line versions and revenue per calendar month, through the date pointer and date_ref."""
    rows = v.line_versions().where(F.col("t").isNotNull())
    rows = _with_calendar(rows, "2000-01-01")
    return _revenue(rows, ["year_month"])


def enriched_order_lines(v: ShopVault) -> DataFrame:
    """Line versions with product and subcategory attributes as they were at the line's time."""
    lines = v.object("sales_orderline_measures_s").select(
        "sales_orderline_key", F.col("effective_ts").alias("t"), "line_total", "order_qty")
    links = v.object("sales_orderline_product_l").select("sales_orderline_key", "product_key")
    base = lines.join(links, "sales_orderline_key")
    versions = v.object("product_main_sb").select(
        "product_key", "effective_ts", "product_main_s_key", F.col("name").alias("product_name"), "list_price")
    assignments = v.object("product_product_subcategory_l_s").join(
        v.object("product_product_subcategory_l"), PPSL_KEY).select(
        "product_key", "effective_ts", PPSL_KEY, "product_subcategory_key")
    # One timeline of both, so lines meet their product in one join, which Spark can split for a hot product.
    products = timeline("product_key", [(versions, "product_main_s_key"), (assignments, PPSL_KEY)], **v.bucket_options)
    names = v.versions("product_subcategory_sb").select(
        "product_subcategory_key", F.col("name").alias("subcategory_name"), "effective_ts", "effective_ts_end")

    def left_as_of(facts, versions, key, cols):
        f, d = facts.alias("_f"), versions.alias("_d")
        cond = (F.col(f"_f.{key}") == F.col(f"_d.{key}")) & valid_at(
            F.col("_f.t"), F.col("_d.effective_ts"), F.col("_d.effective_ts_end"))
        return f.join(d, cond, "left").select("_f.*", *[F.col(f"_d.{c}") for c in cols])

    out = left_as_of(base, products, "product_key", ["product_name", "list_price", "product_subcategory_key"])
    out = left_as_of(out, names, "product_subcategory_key", ["subcategory_name"])
    return out.select("sales_orderline_key", F.col("t").alias("effective_ts"), "line_total", "order_qty",
                      "product_key", "product_name", "list_price", "product_subcategory_key", "subcategory_name")


def orphan_order_lines(v: ShopVault) -> DataFrame:
    """Order line links whose product or order was never delivered (or is NULL)."""
    products = v.object("product_h").select("product_key").where(F.col("product_key").isNotNull())
    orders = v.object("sales_h").select("sales_key").where(F.col("sales_key").isNotNull())
    by_product = v.object("sales_orderline_product_l").join(products, "product_key", "left_anti").select(
        F.lit("sales_orderline_product_l").alias("link"), F.col("sales_orderline_product_l_key").alias("link_key"),
        "sales_orderline_key", F.col("product_key").alias("missing_key"))
    by_order = v.object("sales_sales_orderline_l").join(orders, "sales_key", "left_anti").select(
        F.lit("sales_sales_orderline_l").alias("link"), F.col("sales_sales_orderline_l_key").alias("link_key"),
        "sales_orderline_key", F.col("sales_key").alias("missing_key"))
    return by_product.unionByName(by_order)


def null_key_report(v: ShopVault) -> DataFrame:
    """Rows and NULL-key rows (first column) of each of the 14 raw vault objects."""
    parts = []
    for name in RAW_VAULT:
        df = v.object(name)
        key = df.columns[0]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.count(F.when(F.col(key).isNull(), 1)).alias("null_key_rows"))
                     .select(F.lit(name).alias("object"), "row_count", "null_key_rows"))
    return union_sources(*parts)


def duplicate_delivery_report(v: ShopVault) -> DataFrame:
    """Per feed: rows, files, rows appended twice and documents delivered more than once.

    Distinct counts are exact: rows are grouped on the full text, and copies
    collapse in the map-side partial aggregate before the shuffle.  Each
    measure is one aggregate; they are combined by a final group-by on the feed.
    """
    blank = F.col("line").rlike(r"(?U)^\s*$")
    parts = []
    for feed in FEED_NAMES:
        raw = v.sources[feed]
        counts = raw.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(~blank, 1)).alias("non_blank"))
        measures = [
            counts.select(F.col("rows").alias("value"), F.lit("rows").alias("measure")),
            counts.select(F.col("non_blank").alias("value"), F.lit("non_blank").alias("measure")),
            raw.select("file_name").distinct().agg(F.count(F.lit(1)).alias("value"))
            .withColumn("measure", F.lit("files")),
            raw.select("file_name", "line_no").distinct().agg(F.count(F.lit(1)).alias("value"))
            .withColumn("measure", F.lit("positions")),
            raw.where(~blank).select("line").distinct().agg(F.count(F.lit(1)).alias("value"))
            .withColumn("measure", F.lit("texts")),
        ]
        parts += [m.withColumn("feed", F.lit(feed)) for m in measures]

    def pick(measure):
        return F.sum(F.when(F.col("measure") == measure, F.col("value")))

    return union_sources(*parts).groupBy("feed").agg(
        pick("rows").alias("row_count"), pick("files").alias("file_count"),
        (pick("rows") - pick("positions")).alias("repeated_rows"),
        (pick("non_blank") - pick("texts")).alias("repeated_documents"))


_LATE_KEYS = {PRODUCT: "product_key", ORDER_HEADER: "sales_key", ORDER_LINE: "sales_orderline_key"}


def late_arrival_report(v: ShopVault) -> DataFrame:
    """Staged rows that arrived after a newer version of their key had been delivered.

    Rows are first reduced to one per ``(key, load_dts)`` with the greatest
    ``effective_ts``, so copies and re-sends shrink before any ordering; then
    each delivery takes the greatest time among strictly earlier deliveries
    of its key (range-bucketed, so a hot key is not one task).
    """
    parts = []
    for feed, key in _LATE_KEYS.items():
        rows = v.staged(feed).where(F.col(key).isNotNull() & F.col("effective_ts").isNotNull()).select(
            F.col(key).alias("business_key"), "effective_ts", "load_dts")
        per_load = rows.groupBy("business_key", "load_dts").agg(F.max("effective_ts").alias("_latest"))
        newest_before = max_before(per_load, "business_key", ["load_dts"], "_latest", "newer_effective_ts",
                                   **v.bucket_options).drop("_latest")
        late = rows.join(newest_before, ["business_key", "load_dts"]).where(
            F.col("newer_effective_ts") > F.col("effective_ts"))
        parts.append(late.select(F.lit(feed).alias("feed"), "business_key", "effective_ts", "load_dts",
                                 "newer_effective_ts"))
    return union_sources(*parts)


def same_time_versions(v: ShopVault) -> DataFrame:
    """Keys with more than one version at one effective time, per satellite."""
    parts = []
    for name, key in (("product_main_s", "product_key"), ("product_subcategory_s", "product_subcategory_key"),
                      ("sales_context_s", "sales_key")):
        parts.append(
            v.object(name).where(F.col("effective_ts").isNotNull())
            .groupBy(key, "effective_ts").agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1)
            .select(F.lit(name).alias("object"), F.col(key).alias("business_key"), "effective_ts", "versions"))
    return union_sources(*parts)


def current_product(v: ShopVault) -> DataFrame:
    """Type-1 view: the open version of each product (the latest timed one).

    Among versions with a time, the open interval belongs to the greatest
    ``(effective_ts, product_main_s_key)``; a product without timed versions
    takes its highest number.  One aggregate, so a hot key is combined map-side.
    """
    sb = v.object("product_main_sb")
    cols = ["product_main_s_key", "product_key", "effective_ts", *PRODUCT_ATTRIBUTE_COLUMNS]
    best = sb.groupBy("product_key").agg(F.max(F.struct(
        F.col("effective_ts").isNotNull().alias("_timed"), F.col("effective_ts").alias("_ts"),
        F.col("product_main_s_key").alias("_n"), F.struct(*cols).alias("_row"))).alias("_best"))
    return best.select("_best._row.*")


def product_snapshot_asof(v: ShopVault, at: str = "2023-01-01 00:00:00") -> DataFrame:
    """Each product's version and subcategory as of time ``at``."""
    t = F.lit(at).cast("timestamp_ntz")
    versions = v.versions("product_main_sb").where(valid_at(t, "effective_ts", "effective_ts_end")).select(
        "product_key", "product_main_s_key", "name", "list_price")
    assigned = v.product_subcategory_effectivity().where(
        valid_at(t, "effective_ts", "effective_ts_end")).select("product_key", "product_subcategory_key")
    return versions.join(assigned, "product_key", "left").select(
        "product_key", "product_main_s_key", "name", "list_price", "product_subcategory_key")


def product_pit_monthly(v: ShopVault, first: str = "2019-01-01", last: str = "2025-01-01") -> DataFrame:
    """Which product version was in force at 00:00 on the first of each month.

    Each version interval expands to the month starts it covers (at most one
    per month in ``[first, last]``) with ``sequence``; no cross join.
    """
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    iv = v.intervals("product_main_sb").where(F.col("effective_ts").isNotNull())
    start_month = F.trunc(F.to_date("effective_ts"), "MM")
    m0 = F.when(start_month.cast("timestamp_ntz") < F.col("effective_ts"), F.add_months(start_month, 1)) \
        .otherwise(start_month)
    end_month = F.trunc(F.to_date("effective_ts_end"), "MM")
    m1 = F.when(end_month.cast("timestamp_ntz") >= F.col("effective_ts_end"), F.add_months(end_month, -1)) \
        .otherwise(end_month)
    m0, m1 = F.greatest(m0, lo), F.least(m1, hi)
    months = iv.select("product_key", "product_main_s_key", m0.alias("_m0"), m1.alias("_m1")).where(
        F.col("_m0") <= F.col("_m1"))
    snapshots = months.select(
        "product_key", "product_main_s_key",
        F.explode(F.sequence("_m0", "_m1", F.expr("interval 1 month"))).alias("_month"))
    return snapshots.select(F.col("_month").cast("timestamp_ntz").alias("snapshot_ts"), "product_key",
                            "product_main_s_key")


def current_order_lines(v: ShopVault) -> DataFrame:
    """The latest version of each order line with its order and product.

    Two aggregates: per version, the latest staged row gives ``sales_key`` and
    ``product_key``; per line, the greatest ``(effective_ts, load_dts,
    amounts)`` is the current version (NULLs lowest, as in struct ordering).
    """
    staged = v.staged(ORDER_LINE)
    version_cols = ["sales_orderline_key", "effective_ts", "line_total", "order_qty", "unit_price",
                    "unit_price_discount"]
    # Copies shrink in a hash aggregate before structs are compared, which sorts.
    loads = staged.groupBy(*version_cols, "sales_key", "product_key").agg(F.max("load_dts").alias("load_dts"))
    per_version = loads.groupBy(*version_cols).agg(F.max(F.struct(
        F.col("load_dts"), F.col("sales_key"), F.col("product_key"))).alias("_latest"))
    best = per_version.groupBy("sales_orderline_key").agg(F.max(F.struct(
        F.col("effective_ts"), F.col("_latest.load_dts").alias("load_dts"), F.col("line_total"),
        F.col("order_qty"), F.col("unit_price"), F.col("unit_price_discount"),
        F.col("_latest.sales_key").alias("sales_key"), F.col("_latest.product_key").alias("product_key"),
    )).alias("_best"))
    return best.select("sales_orderline_key", "_best.effective_ts", "_best.line_total", "_best.order_qty",
                       "_best.unit_price", "_best.unit_price_discount", "_best.sales_key", "_best.product_key")


def landing_scan(v: ShopVault) -> DataFrame:
    """One row per non-blank, parseable line of every feed, with its JSON kind and size."""
    parts = []
    for feed in FEED_NAMES:
        parsed = where_computed(v.parsed(feed), F.col("parsed"))
        parts.append(parsed.select(F.lit(feed).alias("feed"), "file_name", "line_no", "delivered_at", "kind",
                                   field_count("doc", "kind").alias("field_count")))
    return union_sources(*parts)



def lines_as_ordered(v: ShopVault) -> DataFrame:
    """Each order line's first version (earliest ``effective_ts``, NULLs last) with its order.

    Ties at the earliest time go to the earliest load, then the smallest
    amounts, NULLs last; the order comes from the latest staged row of that
    version, as in :func:`current_order_lines`.
    """
    staged = v.staged(ORDER_LINE)
    version_cols = ["sales_orderline_key", "effective_ts", "line_total", "order_qty", "unit_price",
                    "unit_price_discount"]
    per_version = staged.groupBy(*version_cols).agg(
        F.max(F.struct("load_dts", "sales_key")).alias("_latest"),
        F.min("load_dts").alias("_first_load"))
    order = nulls_last_key(["effective_ts", "_first_load", "line_total", "order_qty", "unit_price",
                            "unit_price_discount"], prefix="o")
    first = per_version.groupBy("sales_orderline_key").agg(F.min(F.struct(
        order.alias("o"), F.col("order_qty"), F.col("unit_price"), F.col("unit_price_discount"),
        F.col("_latest.sales_key").alias("sales_key"))).alias("_f"))
    return first.select("sales_orderline_key", "_f.sales_key", "_f.order_qty", "_f.unit_price",
                        "_f.unit_price_discount")


def order_total_mismatch(v: ShopVault, tolerance: str = "0.01") -> DataFrame:
    """Orders whose current header subtotal differs from the sum of their lines as ordered.

    The header's current version is its greatest ``(effective_ts, load_dts)``
    in ``sales_measures_s``; each line contributes ``unit_price * order_qty *
    (1 - unit_price_discount)`` of its first version, since later corrections
    of a line are not carried into the header.  Orders differing by more than
    ``tolerance`` are listed, including orders without any line.
    """
    headers = v.object("sales_measures_s").where(F.col("sales_key").isNotNull())
    current = headers.groupBy("sales_key").agg(F.max(F.struct(
        F.col("effective_ts"), F.col("load_dts"), F.col("subtotal"), F.col("freight"), F.col("taxamt"),
        F.col("totaldue"))).alias("_h")).select("sales_key", F.col("_h.subtotal").alias("header_subtotal"))
    lines = lines_as_ordered(v).where(F.col("sales_key").isNotNull())
    amount = F.col("unit_price") * F.col("order_qty") * (F.lit(1) - F.col("unit_price_discount"))
    sums = lines.groupBy("sales_key").agg(
        F.sum(amount).cast("decimal(24,4)").alias("line_subtotal"), F.count(F.lit(1)).alias("line_count"))
    joined = current.join(sums, "sales_key", "left").withColumn(
        "line_count", F.coalesce("line_count", F.lit(0).cast("bigint")))
    diff = F.col("header_subtotal") - F.coalesce(F.col("line_subtotal"), F.lit(0))
    return joined.select("sales_key", "header_subtotal", "line_subtotal", "line_count",
                         diff.cast("decimal(24,4)").alias("difference")).where(
        F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(24,4)"))


def feed_delivery_daily(v: ShopVault) -> DataFrame:
    """Per feed and delivery day: files, lines, blank lines and rejected lines by reason."""
    parts = []
    for feed in FEED_NAMES:
        raw = v.sources[feed].select("file_name", "delivered_at", F.col("line").rlike(r"(?U)^\s*$").alias("_blank"))
        days = raw.groupBy(F.to_date("delivered_at").alias("delivery_date")).agg(
            F.countDistinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("_blank"), 1)).alias("blank_lines"))
        rejected = v.rejected(feed).groupBy(F.to_date("delivered_at").alias("delivery_date")).agg(
            F.count(F.when(F.col("reason") == "not_json", 1)).alias("not_json_lines"),
            F.count(F.when(F.col("reason") == "bad_value", 1)).alias("bad_value_lines"))
        zero = F.lit(0).cast("bigint")
        parts.append(days.join(rejected, "delivery_date", "left").select(
            F.lit(feed).alias("feed"), "delivery_date", "files", "lines", "blank_lines",
            F.coalesce("not_json_lines", zero).alias("not_json_lines"),
            F.coalesce("bad_value_lines", zero).alias("bad_value_lines")))
    return union_sources(*parts)
