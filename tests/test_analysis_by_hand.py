"""Analyses over small made-up deliveries, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_reports_by_hand import MOVED, product, rows, shop
from vaultkit.operators.bitemporal import END, restated_ends
from vaultkit.plans.star import publish_star


@given(st.dictionaries(st.integers(0, 30), st.integers(0, 8), max_size=12))
def test_restated_ends_equal_the_intervals_of_every_time(known):
    found = list(restated_ends((None, start, first) for start, first in sorted(known.items())))
    for k in range(9):
        starts = sorted(start for start, first in known.items() if first <= k)
        assert sorted((start, end) for _, start, end, since, until in found if since <= k < until) == list(zip(starts, [*starts[1:], END]))
    assert len(found) <= 2 * len(known)


def test_star_keeps_every_line_and_its_pointers_exist(spark, tmp_path):
    for run in ("first", "second"):  # publishing again moves the names to the new tables
        facts = publish_star(shop(spark, MOVED), f"{tmp_path}/{run}", namespace="star_test")
    names = spark.table("star_test.product_subcategory_d").select("product_subcategory_s_key", "name")
    products = spark.table("star_test.product_d").select("product_main_s_key", F.col("name").alias("product"))
    joined = spark.table("star_test.sales_orderline_f").join(names, "product_subcategory_s_key", "left").join(products, "product_main_s_key", "left")
    assert rows(joined, "sales_orderline_key", "product", "name") == [
        ("1", None, None), ("2", "wheel", "name A"), ("7", "wheel", "name B"), ("9", "big wheel", "name B"), ("none", None, None)]
    assert facts.count() == 5 and facts.where("date_key is null").count() == 0
