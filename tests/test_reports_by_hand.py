"""Reports over small made-up deliveries, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from vaultkit.plans import reports
from vaultkit.plans.model import FEED_NAMES, ORDER_HEADER, ORDER_LINE, PRODUCT, SUBCATEGORY, ShopVault

SCHEMA = "file_name string, line_no bigint, delivered_at timestamp_ntz, line string"


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def shop(spark, feeds: dict, **options) -> ShopVault:
    """A vault over ``{feed: [(delivery day, document or line)]}``; each day delivers one file."""
    sources = {}
    for feed in FEED_NAMES:
        rows = [(f"{feed}-{n}.jsonl.gz", i, day(n), doc if isinstance(doc, str) else json.dumps(doc))
                for i, (n, doc) in enumerate(feeds.get(feed, []), 1)]
        sources[feed] = spark.createDataFrame(rows, SCHEMA)
    return ShopVault(spark, sources, **options)


def product(key, n, subcategory="A", name="wheel"):
    return {"ProductID": key, "ModifiedDate": str(day(n)), "ProductSubcategoryID": subcategory, "Name": name, "ListPrice": 5}


def line(key, n, order="10", item="1", total=8, qty=2, price=4):
    return {"SalesOrderDetailID": key, "SalesOrderID": order, "ProductID": item, "ModifiedDate": str(day(n)),
            "LineTotal": total, "OrderQty": qty, "UnitPrice": price, "UnitPriceDiscount": 0}


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_late_arrivals_are_older_than_an_earlier_delivery(spark):
    v = shop(spark, {PRODUCT: [(6, product("1", 5)), (7, product("1", 3)), (7, product("2", 3)), (8, product("1", 5))]})
    assert rows(reports.late_arrival_report(v)) == [(PRODUCT, "1", day(3), day(7), day(5))]


def test_current_line_ties_go_to_the_latest_load_then_the_greatest_amounts(spark):
    v = shop(spark, {ORDER_LINE: [(5, line("1", 4, total=9)), (6, line("1", 4, total=7)), (6, line("1", 4, total=8)),
                                  (5, line("2", 4, item="1")), (6, line("2", 4, item="3")), (7, line("2", 3, item="4"))]})
    assert rows(reports.current_order_lines(v), "sales_orderline_key", "line_total", "product_key") == [("1", 8, "1"), ("2", 8, "3")]


MOVED = {  # a wheel that moves from subcategory A to B and is renamed later
    PRODUCT: [(2, product("1", 2)), (6, product("1", 6, "B")), (9, product("1", 9, "B", "big wheel"))],
    SUBCATEGORY: [(1, {"ProductSubcategoryID": s, "Name": f"name {s}", "ModifiedDate": str(day(1))}) for s in "AB"],
    ORDER_LINE: [(n, line(str(n), n)) for n in (1, 2, 7, 9)] + [(9, line("none", 9, item="5"))],
}


def test_lines_as_shipped_meet_every_subcategory_of_their_product(spark):
    v = shop(spark, MOVED)
    # One assignment to A and two versions of that to B, for each of the four lines of the product.
    names = [r[1] for r in rows(v.subcategory_path(False), "sales_orderline_key", "name")]
    assert (names.count("name A"), names.count("name B")) == (4, 8)
    assert rows(v.subcategory_path(True), "sales_orderline_key", "name") == [("2", "name A"), ("7", "name B"), ("9", "name B")]


def test_enriched_lines_show_product_and_subcategory_of_their_time(spark):
    for options in ({}, {"bucket_options": {"rows_per_bucket": 1}}):
        found = reports.enriched_order_lines(shop(spark, MOVED, **options))
        assert rows(found, "sales_orderline_key", "product_name", "subcategory_name") == [
            ("1", None, None), ("2", "wheel", "name A"), ("7", "wheel", "name B"), ("9", "big wheel", "name B"), ("none", None, None)]


def test_lines_meet_their_product_in_one_join(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = reports.enriched_order_lines(shop(spark, MOVED))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum("Join [product_key#" in row for row in plan.splitlines()) == 1


def test_orders_whose_lines_do_not_add_up(spark):
    header = {"ModifiedDate": str(day(1)), "Freight": 1, "TaxAmt": 1}
    v = shop(spark, {
        ORDER_HEADER: [(1, {**header, "SalesOrderID": key, "SubTotal": total}) for key, total in (("10", 16), ("11", 20), ("12", 3))],
        ORDER_LINE: [(1, line("1", 1)), (1, line("2", 1)), (5, line("2", 5, qty=9)), (1, line("3", 1, order="11"))]})
    assert rows(reports.order_total_mismatch(v), "sales_key", "line_subtotal", "line_count", "difference") == [
        ("11", Decimal(8), 1, Decimal(12)), ("12", None, 0, Decimal(3))]


def test_daily_deliveries(spark):
    # Made-up lines for the test: a blank one, a truncated one and one with an impossible date.
    v = shop(spark, {PRODUCT: [(1, product("1", 1)), (1, " "), (1, "{"), (2, {**product("1", 1), "ModifiedDate": "2024-02-31"})]})
    assert rows(reports.feed_delivery_daily(v)) == [
        (PRODUCT, dt.date(2024, 1, 1), 1, 3, 1, 1, 0), (PRODUCT, dt.date(2024, 1, 2), 1, 1, 0, 0, 1)]


def test_source_filters_apply_before_staging(spark):
    feeds = {PRODUCT: [(1, product("1", 1)), (2, product("2", 1)), (2, {**product("3", 1), "Extra": "x"})]}
    v = shop(spark, feeds, delivered={PRODUCT: "delivered_at >= '2024-01-02'"},
             where={PRODUCT: "try_variant_get(doc, '$.Extra', 'string') IS NULL"})
    assert rows(v.object("product_h"), "product_key") == [("2",)]
