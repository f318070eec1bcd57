"""Hub, link and satellite rules on small made-up rows."""

from __future__ import annotations

import datetime as dt

import duckdb

from vaultkit.functions.calendar import calendar
from vaultkit.functions.keys import composite_key
from vaultkit.operators import temporal, vault

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def test_composite_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("1", "2"), ("1", None), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(composite_key("a", "b")).collect()] == ["1|2", None, None]


def test_hub_keeps_first_load_and_satellite_last_load(spark):
    rows = spark.createDataFrame([("1", T1, T1, "x"), ("1", T2, T1, "x"), (None, T2, T1, "y")],
                                 "k string, load_dts timestamp_ntz, effective_ts timestamp_ntz, a string")
    hub = {r["k"]: r["load_dts"] for r in vault.hub(rows, "k", "k_id").collect()}
    assert hub == {"1": T1, None: T2}
    sat = vault.satellite(rows, "k", ["a"]).collect()
    assert {(r["k"], r["load_dts"]) for r in sat} == {("1", T2), (None, T2)}


def test_same_attributes_at_two_times_are_two_versions(spark):
    rows = spark.createDataFrame([("1", T1, T1, "x"), ("1", T1, T2, "x")],
                                 "k string, load_dts timestamp_ntz, effective_ts timestamp_ntz, a string")
    assert vault.satellite(rows, "k", ["a"]).count() == 2


def test_link_with_null_parts_collapses_to_one_deterministic_row(spark):
    rows = spark.createDataFrame([("2", None, T1), ("1", None, T1)],
                                 "p string, s string, load_dts timestamp_ntz")
    out = vault.link(rows, "l_key", ["p", "s"]).collect()
    assert len(out) == 1 and out[0]["l_key"] is None and out[0]["p"] == "1"


def test_version_numbers_order_keys_as_text_with_null_times_last(spark):
    rows = spark.createDataFrame([("2", T1, T1), ("10", T1, T1), ("1", T1, None)],
                                 "k string, load_dts timestamp_ntz, effective_ts timestamp_ntz")
    sat = vault.satellite(rows, "k")
    numbered = {r["k"]: r["n"] for r in vault.business_satellite(sat, "k", "n").collect()}
    assert numbered == {"10": 1, "2": 2, "1": 3}


def test_end_dates_and_as_of_join(spark):
    versions = spark.createDataFrame([("p", 1, T1), ("p", 2, T2)], "k string, n bigint, effective_ts timestamp_ntz")
    ended = temporal.end_date(versions, "k", "n").orderBy("n").collect()
    assert [r["effective_ts_end"] for r in ended] == [T2, dt.datetime(9999, 12, 31)]
    facts = spark.createDataFrame([("p", dt.datetime(2023, 12, 31)), ("p", T1), ("p", T2)],
                                  "k string, t timestamp_ntz")
    iv = temporal.end_date(versions, "k", "n")
    joined = temporal.as_of_join(facts, iv, "k", "t").select("_f.t", "_v.n").orderBy("t").collect()
    assert [(r["t"], r["n"]) for r in joined] == [(T1, 1), (T2, 2)]


def test_effectivity_a_to_b_to_a_gives_two_links_three_intervals(spark):
    t3 = dt.datetime(2024, 3, 1)
    sat = spark.createDataFrame([("p|A", T1), ("p|B", T2), ("p|A", t3)], "l string, effective_ts timestamp_ntz")
    link = spark.createDataFrame([("p|A", "p", "A"), ("p|B", "p", "B")], "l string, p string, s string")
    out = temporal.link_effectivity(link, sat, "l", "p", "s").orderBy("effective_ts").collect()
    assert [(r["s"], r["effective_ts_end"]) for r in out] == [("A", T2), ("B", t3), ("A", dt.datetime(9999, 12, 31))]


def test_calendar_first_day(spark):
    row = calendar(spark, "2000-01-01", 3).orderBy("date_key").first()
    assert tuple(row)[1:] == ("2000-Q1", "2000-01", "2000-V52", 2000, 1, "Jan", 1, "6", 52, 1)


def test_calendar_matches_duckdb_for_every_day(spark):
    got = [tuple(r) for r in calendar(spark).collect()]
    want = duckdb.connect().execute("""
        SELECT d, year(d) || '-Q' || quarter(d), year(d) || '-' || lpad(CAST(month(d) AS VARCHAR), 2, '0'),
               year(d) || '-V' || lpad(CAST(weekofyear(d) AS VARCHAR), 2, '0'), year(d), month(d),
               strftime(d, '%b'), day(d), CAST(isodow(d) AS VARCHAR), weekofyear(d), dayofyear(d)
        FROM (SELECT CAST(DATE '2000-01-01' + INTERVAL (i) DAY AS DATE) AS d FROM range(20000) t(i))""").fetchall()
    assert sorted(got) == sorted(want)
    assert max(r[0] for r in got) == dt.date(2054, 10, 3)
    # The calendar year paired with the ISO week differs from the ISO year on some days.
    assert sum(1 for r in got if (r[9] >= 52 and r[5] == 1) or (r[9] == 1 and r[5] == 12)) == 93
