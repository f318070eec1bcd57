"""The shop's Data Vault: field mappings of the four feeds and every vault object.

``ShopVault`` turns the delivered feeds (``subcategory_feed``, ``product_feed``,
``order_header_feed``, ``order_line_feed``) into typed staging, the raw vault
(4 hubs, 3 links, 7 satellites), the business vault (3 numbered dimensions),
validity intervals and the bridges that resolve each order line version to the
dimension versions valid when it happened.

Every object is a lazy DataFrame built once per instance.  Numbered dimensions
and intervals checkpoint their input and run two small jobs when first built
(a count and a key sample, see :mod:`vaultkit.operators.ordering`);
everything else is planned lazily and optimised by Catalyst as one query.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.functions.keys import composite_key
from vaultkit.operators import temporal, vault
from vaultkit.operators.ordering import cut_lineage
from vaultkit.sources.feeds import FieldSpec, parse_feed, read_feed, rejections, stage

SUBCATEGORY = "subcategory_feed"
PRODUCT = "product_feed"
ORDER_HEADER = "order_header_feed"
ORDER_LINE = "order_line_feed"
FEED_NAMES = (SUBCATEGORY, PRODUCT, ORDER_HEADER, ORDER_LINE)

REC_SRC = "sales"

# Product attributes in satellite order, each read from the PascalCase field.
PRODUCT_ATTRIBUTES = [
    ("name", "Name", "string"),
    ("class", "Class", "string"),
    ("color", "Color", "string"),
    ("days_to_manufacture", "DaysToManufacture", "bigint"),
    ("discontinued_date", "DiscontinuedDate", "timestamp"),
    ("finished_goods_flag", "FinishedGoodsFlag", "string"),
    ("list_price", "ListPrice", "decimal"),
    ("make_flag", "MakeFlag", "string"),
    ("product_line", "ProductLine", "string"),
    ("product_number", "ProductNumber", "string"),
    ("reorder_point", "ReorderPoint", "bigint"),
    ("safety_stock_level", "SafetyStockLevel", "bigint"),
    ("sell_end_date", "SellEndDate", "timestamp"),
    ("sell_start_date", "SellStartDate", "timestamp"),
    ("size", "Size", "string"),
    ("size_unit_measure_code", "SizeUnitMeasureCode", "string"),
    ("standard_cost", "StandardCost", "decimal"),
    ("style", "Style", "string"),
    ("weight", "Weight", "decimal"),
    ("weight_unit_measure_code", "WeightUnitMeasureCode", "string"),
]

FIELDS = {
    SUBCATEGORY: [
        FieldSpec("product_subcategory_key", "ProductSubcategoryID", "string"),
        FieldSpec("product_subcategory_id", "ProductSubcategoryID", "string"),
        FieldSpec("effective_ts", "ModifiedDate", "timestamp"),
        FieldSpec("name", "Name", "string"),
    ],
    PRODUCT: [
        FieldSpec("product_key", "ProductID", "string"),
        FieldSpec("product_id", "ProductID", "string"),
        FieldSpec("product_subcategory_key", "ProductSubcategoryID", "string"),
        FieldSpec("effective_ts", "ModifiedDate", "timestamp"),
        *[FieldSpec(*a) for a in PRODUCT_ATTRIBUTES],
    ],
    ORDER_HEADER: [
        FieldSpec("sales_key", "SalesOrderID", "string"),
        FieldSpec("sales_id", "SalesOrderID", "string"),
        FieldSpec("effective_ts", "ModifiedDate", "timestamp"),
        FieldSpec("orderdate", "OrderDate", "date"),
        FieldSpec("freight", "Freight", "decimal"),
        FieldSpec("onlineorderflag", "OnlineOrderFlag", "boolean"),
        FieldSpec("status", "Status", "string"),
        FieldSpec("subtotal", "SubTotal", "decimal"),
        FieldSpec("taxamt", "TaxAmt", "decimal"),
        FieldSpec("totaldue", "TotalDue", "decimal"),
        FieldSpec("duedate", "DueDate", "date"),
    ],
    ORDER_LINE: [
        FieldSpec("sales_orderline_key", "SalesOrderDetailID", "string"),
        FieldSpec("sales_orderline_id", "SalesOrderDetailID", "string"),
        FieldSpec("sales_key", "SalesOrderID", "string"),
        FieldSpec("product_key", "ProductID", "string"),
        FieldSpec("effective_ts", "ModifiedDate", "timestamp"),
        FieldSpec("line_total", "LineTotal", "bigint"),
        FieldSpec("order_qty", "OrderQty", "decimal"),
        FieldSpec("unit_price", "UnitPrice", "decimal"),
        FieldSpec("unit_price_discount", "UnitPriceDiscount", "decimal"),
    ],
}

PRODUCT_ATTRIBUTE_COLUMNS = [a[0] for a in PRODUCT_ATTRIBUTES]
SALES_MAIN_ATTRIBUTES = ["orderdate", "freight", "onlineorderflag", "status", "subtotal", "taxamt",
                         "totaldue", "duedate"]
SALES_CONTEXT_ATTRIBUTES = ["orderdate", "onlineorderflag", "status", "duedate"]
SALES_MEASURE_ATTRIBUTES = ["freight", "subtotal", "taxamt", "totaldue"]
ORDERLINE_MEASURE_ATTRIBUTES = ["line_total", "order_qty", "unit_price", "unit_price_discount"]

# Hubs: name -> (feeds, key column, id column).
HUBS = {
    "sales_h": ((ORDER_HEADER,), "sales_key", "sales_id"),
    "sales_orderline_h": ((ORDER_LINE,), "sales_orderline_key", "sales_orderline_id"),
    "product_h": ((PRODUCT,), "product_key", "product_id"),
    "product_subcategory_h": ((PRODUCT, SUBCATEGORY), "product_subcategory_key", "product_subcategory_id"),
}
# Links: name -> (feed, parts in key order).
LINKS = {
    "sales_sales_orderline_l": (ORDER_LINE, ["sales_key", "sales_orderline_key"]),
    "sales_orderline_product_l": (ORDER_LINE, ["sales_orderline_key", "product_key"]),
    "product_product_subcategory_l": (PRODUCT, ["product_key", "product_subcategory_key"]),
}
# Satellites: name -> (feed, key column, attributes).
SATELLITES = {
    "sales_main_s": (ORDER_HEADER, "sales_key", SALES_MAIN_ATTRIBUTES),
    "sales_context_s": (ORDER_HEADER, "sales_key", SALES_CONTEXT_ATTRIBUTES),
    "sales_measures_s": (ORDER_HEADER, "sales_key", SALES_MEASURE_ATTRIBUTES),
    "sales_orderline_measures_s": (ORDER_LINE, "sales_orderline_key", ORDERLINE_MEASURE_ATTRIBUTES),
    "product_main_s": (PRODUCT, "product_key", PRODUCT_ATTRIBUTE_COLUMNS),
    "product_subcategory_s": (SUBCATEGORY, "product_subcategory_key", ["name"]),
    "product_product_subcategory_l_s": (PRODUCT, "product_product_subcategory_l_key", []),
}
# Business satellites: name -> (satellite, key column, version number column).
BUSINESS_SATELLITES = {
    "product_main_sb": ("product_main_s", "product_key", "product_main_s_key"),
    "product_subcategory_sb": ("product_subcategory_s", "product_subcategory_key", "product_subcategory_s_key"),
    "sales_context_sb": ("sales_context_s", "sales_key", "sales_s_key"),
}
RAW_VAULT = (*HUBS, *LINKS, *SATELLITES)

PPSL_KEY = "product_product_subcategory_l_key"


class ShopVault:
    """All vault objects of the shop, built lazily from the four delivered feeds.

    ``sources`` maps each feed name to its raw DataFrame (``file_name, line_no,
    delivered_at, line``); use :meth:`from_root` to read them from Parquet.
    Two optional filters apply before staging, each by feed name: ``delivered``
    tests the delivery columns and reaches the scan, ``where`` tests the parsed
    document ``doc``.  ``load_dts`` fixes the run time stamped on pointers (default: the
    query's local time).  With ``stage_once`` each feed's typed staging is
    written once as Parquet under the shared checkpoint folder when first used,
    so a job that builds several objects from one feed parses its JSON once.
    """

    def __init__(self, spark: SparkSession, sources: dict, *, where: dict | None = None, delivered: dict | None = None,
                 load_dts=None, bucket_options: dict | None = None, stage_once: bool = False):
        self.spark = spark
        self.sources = {feed: rows.where(delivered[feed]) if feed in (delivered or {}) else rows
                        for feed, rows in sources.items()}
        self.where = dict(where or {})
        self.load_dts = load_dts
        self.bucket_options = dict(bucket_options or {})
        self.stage_once = stage_once
        self._objects: dict[str, DataFrame] = {}

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, **options) -> "ShopVault":
        return cls(spark, {name: read_feed(spark, root, name) for name in FEED_NAMES}, **options)

    # ---------------------------------------------------------------- staging
    def parsed(self, feed: str) -> DataFrame:
        return parse_feed(self.sources[feed])

    def staged(self, feed: str) -> DataFrame:
        key = f"stage:{feed}"
        if key not in self._objects:
            staged = stage(self.parsed(feed), FIELDS[feed], self.where.get(feed))
            self._objects[key] = cut_lineage(staged) if self.stage_once else staged
        return self._objects[key]

    def rejected(self, feed: str) -> DataFrame:
        return rejections(feed, self.parsed(feed), FIELDS[feed])

    def feed_validation(self) -> DataFrame:
        return vault.union_sources(*[self.rejected(f) for f in FEED_NAMES])

    # -------------------------------------------------------------- raw vault
    def _link_source(self, feed: str) -> DataFrame:
        staged = self.staged(feed)
        if feed == PRODUCT:
            staged = staged.withColumn(PPSL_KEY, composite_key("product_key", "product_subcategory_key"))
        return staged

    def object(self, name: str) -> DataFrame:
        """Any raw or business vault object by name."""
        if name in self._objects:
            return self._objects[name]
        if name in HUBS:
            feeds, key, id_col = HUBS[name]
            df = vault.hub([self.staged(f) for f in feeds], key, id_col, rec_src=REC_SRC)
        elif name in LINKS:
            feed, parts = LINKS[name]
            df = vault.link(self.staged(feed), f"{name}_key", parts, rec_src=REC_SRC)
        elif name in SATELLITES:
            feed, key, attrs = SATELLITES[name]
            df = vault.satellite(self._link_source(feed), key, attrs, rec_src=REC_SRC)
        elif name in BUSINESS_SATELLITES:
            sat, key, number = BUSINESS_SATELLITES[name]
            df = vault.business_satellite(self.object(sat), key, number, **self.bucket_options)
        else:
            raise KeyError(f"unknown vault object {name!r}")
        self._objects[name] = df
        return df

    def use(self, name: str, df: DataFrame) -> None:
        """Replace an object by a materialised copy (for example a written table)."""
        self._objects[name] = df

    # -------------------------------------------------------------- intervals
    def versions(self, sb_name: str) -> DataFrame:
        """A business satellite with ``effective_ts_end`` added to every version."""
        key = f"versions:{sb_name}"
        if key not in self._objects:
            _, bkey, number = BUSINESS_SATELLITES[sb_name]
            self._objects[key] = temporal.end_date(self.object(sb_name), bkey, number,
                                                   **self.bucket_options)
        return self._objects[key]

    def intervals(self, sb_name: str) -> DataFrame:
        _, bkey, number = BUSINESS_SATELLITES[sb_name]
        return self.versions(sb_name).select(number, bkey, "effective_ts", "effective_ts_end")

    def product_subcategory_effectivity(self) -> DataFrame:
        key = "effectivity"
        if key not in self._objects:
            self._objects[key] = temporal.link_effectivity(
                self.object("product_product_subcategory_l"), self.object("product_product_subcategory_l_s"),
                PPSL_KEY, "product_key", "product_subcategory_key", **self.bucket_options)
        return self._objects[key]

    # ---------------------------------------------------------------- bridges
    def _stamp(self):
        if self.load_dts is None:
            return F.localtimestamp()
        return F.lit(self.load_dts).cast("timestamp_ntz")

    def line_versions(self) -> DataFrame:
        """Order line versions: ``sales_orderline_key, t, line_total``."""
        return self.object("sales_orderline_measures_s").select(
            "sales_orderline_key", F.col("effective_ts").alias("t"), "line_total")

    def lines_with_product(self) -> DataFrame:
        return temporal.follow(self.line_versions(), self.object("sales_orderline_product_l"),
                               "sales_orderline_key", "product_key")

    def lines_with_order(self) -> DataFrame:
        return temporal.follow(self.line_versions(), self.object("sales_sales_orderline_l"),
                               "sales_orderline_key", "sales_key")

    def product_path(self, temporal_hops: bool) -> DataFrame:
        """Line versions with product versions: all of them, or the one valid at ``t``."""
        lines = self.lines_with_product()
        if not temporal_hops:
            return temporal.version_pointer(lines, self.object("product_main_sb"), "product_key",
                                            "product_main_s_key")
        return temporal.version_pointer(lines, self.intervals("product_main_sb"), "product_key",
                                        "product_main_s_key", at="t")

    def order_context_path(self, temporal_hops: bool) -> DataFrame:
        lines = self.lines_with_order()
        if not temporal_hops:
            versions = self.object("sales_context_sb").select("sales_key", "sales_s_key", "onlineorderflag")
            return lines.join(versions, "sales_key")
        versions = self.versions("sales_context_sb").select(
            "sales_key", "sales_s_key", "onlineorderflag", "effective_ts", "effective_ts_end")
        return temporal.as_of_join(lines, versions, "sales_key", "t").select(
            "_f.*", "_v.sales_s_key", "_v.onlineorderflag")

    def subcategory_path(self, temporal_hops: bool) -> DataFrame:
        """Line versions resolved to the subcategory name version valid at ``t``.

        As shipped, only the last hop (subcategory name version) is tested at
        ``t``: every product link, every subcategory link of the product and
        every link satellite row of that link take part.  With every hop
        temporal, the product's subcategory assignment must be valid at ``t``.
        """
        lines = self.lines_with_product()
        if temporal_hops:
            assignments = self.product_subcategory_effectivity().select(
                "product_key", "product_subcategory_key", "effective_ts", "effective_ts_end")
            resolved = temporal.as_of_join(lines, assignments, "product_key", "t").select(
                "_f.*", "_v.product_subcategory_key")
        else:
            resolved = temporal.follow_path(lines, [
                (self.object("product_product_subcategory_l"), "product_key", ["product_subcategory_key", PPSL_KEY]),
                (self.object("product_product_subcategory_l_s"), PPSL_KEY, []),
            ]).drop(PPSL_KEY)
        names = self.versions("product_subcategory_sb").select(
            "product_subcategory_key", "product_subcategory_s_key", "name", "effective_ts", "effective_ts_end")
        return temporal.as_of_join(resolved, names, "product_subcategory_key", "t").select(
            "_f.*", "_v.product_subcategory_s_key", "_v.name")

    def bridge(self, kind: str, temporal_hops: bool) -> DataFrame:
        """Version pointer ``(sales_orderline_key, <dimension>_key, load_dts)``."""
        path, column = {
            "product": (self.product_path, "product_main_s_key"),
            "sales_context": (self.order_context_path, "sales_s_key"),
            "product_subcategory": (self.subcategory_path, "product_subcategory_s_key"),
        }[kind]
        return path(temporal_hops).select("sales_orderline_key", column, self._stamp().alias("load_dts"))

    def date_pointer(self) -> DataFrame:
        return temporal.date_pointer(self.object("sales_orderline_measures_s"), "sales_orderline_key",
                                     load_dts=self.load_dts)
