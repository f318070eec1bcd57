"""The vault operators on a second schema: the events table (users, event types, JSON props)."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import same_bag, spark_rows
from vaultkit.operators import temporal, vault
from vaultkit.sources.feeds import FieldSpec, parse_feed, stage


def _events(spark, folder):
    return spark.read.parquet(f"{data_dir()}/{folder}/events.parquet")


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{data_dir()}/{folder}/events.parquet')")
    return con.execute(sql).fetchall()


def test_hub_and_satellite_over_events(spark):
    rows = _events(spark, "sf0.01").select(
        F.col("user_id").cast("string").alias("user_key"), F.col("ts").alias("load_dts"),
        F.col("ts").alias("effective_ts"), "event_type")
    hub = vault.hub(rows, "user_key", "user_id")
    want = _duck("sf0.01", "SELECT CAST(user_id AS VARCHAR), CAST(user_id AS VARCHAR), min(ts), 'sales' "
                           "FROM events GROUP BY user_id")
    assert same_bag(spark_rows(hub), want)[0]
    sat = vault.satellite(rows, "user_key", ["event_type"])
    want = _duck("sf0.01", "SELECT CAST(user_id AS VARCHAR), max(ts), ts, event_type, 'sales' "
                           "FROM events GROUP BY user_id, ts, event_type")
    assert same_bag(spark_rows(sat), want)[0]


def test_numbering_and_intervals_over_events(spark):
    rows = _events(spark, "sf0.01").select(
        F.col("user_id").cast("string").alias("user_key"), F.col("ts").alias("effective_ts"),
        F.col("ts").alias("load_dts"), "event_type")
    sat = vault.satellite(rows, "user_key", ["event_type"])
    numbered = vault.business_satellite(sat, "user_key", "n", rows_per_bucket=500)
    ended = temporal.end_date(numbered, "user_key", "n", rows_per_bucket=500)
    want = _duck("sf0.01", """
        WITH s AS (SELECT CAST(user_id AS VARCHAR) AS user_key, max(ts) AS load_dts, ts AS effective_ts,
                          event_type, 'sales' AS rec_src FROM events GROUP BY user_id, ts, event_type),
             b AS (SELECT row_number() OVER (ORDER BY effective_ts NULLS LAST, user_key NULLS LAST,
                          load_dts NULLS LAST, event_type NULLS LAST, rec_src) AS n, * FROM s)
        SELECT n, user_key, effective_ts, coalesce(lead(effective_ts) OVER (PARTITION BY user_key
               ORDER BY effective_ts NULLS LAST, n), TIMESTAMP '9999-12-31') FROM b""")
    ok, extra, missing = same_bag(spark_rows(ended, ["n", "user_key", "effective_ts", "effective_ts_end"]), want)
    assert ok, (extra, missing)


def test_typed_staging_of_json_props(spark):
    # The props column holds small JSON objects such as {"k": 69}.
    events = _events(spark, "odd").select(
        F.lit("events").alias("file_name"), F.col("event_id").alias("line_no"), F.col("ts").alias("delivered_at"),
        F.coalesce(F.col("props"), F.lit("")).alias("line"))
    staged = stage(parse_feed(events), [FieldSpec("k", "k", "bigint")])
    got = sorted(r[0] for r in staged.select("k").collect() if r[0] is not None)
    want = sorted(r[0] for r in _duck("odd", "SELECT CAST(json_extract(props, '$.k') AS BIGINT) FROM events "
                                             "WHERE json_valid(props) AND json_extract(props, '$.k') IS NOT NULL"))
    assert got == want
