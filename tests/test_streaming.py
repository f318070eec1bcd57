"""Streaming landing and hub on small made-up files: copies, re-sends, restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from vaultkit.operators import vault
from vaultkit.session import scratch_dir
from vaultkit.sources.feeds import FieldSpec
from vaultkit.streaming import feeds as streams

SCHEMA = "file_name string, line_no bigint, delivered_at timestamp_ntz, line string"
FIELDS = [FieldSpec("k", "K", "string"), FieldSpec("effective_ts", "T", "timestamp")]
D1, D2, D3 = dt.datetime(2024, 1, 1, 3), dt.datetime(2024, 1, 2, 3), dt.datetime(2024, 1, 9, 3)


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_landing_and_hub_streams_survive_restarts(spark):
    # Made-up deliveries for the test, including a truncated line and an impossible date.
    base = scratch_dir(spark, "stream-test")
    src = f"{base}/incoming"
    first = [("a.jsonl.gz", 1, D1, '{"K":"1","T":"2024-01-01"}'),
             ("a.jsonl.gz", 2, D1, '{"K":"2","T":"2024-01-01"}'),
             ("a.jsonl.gz", 3, D1, "   ")]
    _arrive(spark, src, first + first)  # the same file appended twice
    runs = []
    for _ in range(2):  # a stop and a restart with nothing new
        streams.land_stream(spark, src, f"{base}/landing", f"{base}/ck1", f"{base}/q1", fields=FIELDS)
        streams.hub_stream(spark, src, f"{base}/hub", f"{base}/ck2", f"{base}/q2", fields=FIELDS, key="k",
                           id_col="k_id", source_name="feed")
        runs.append(streams.read_landing(spark, f"{base}/landing").count())
    assert runs == [2, 2]
    _arrive(spark, src, [("a-resent.jsonl.gz", 1, D3, '{"K":"1","T":"2024-01-01"}'),
                         ("b.jsonl.gz", 1, D2, '{"K":"3","T":"2024-02-31"}'),
                         ("b.jsonl.gz", 2, D2, '{"K":"4"')])
    streams.land_stream(spark, src, f"{base}/landing", f"{base}/ck1", f"{base}/q1", fields=FIELDS)
    streams.hub_stream(spark, src, f"{base}/hub", f"{base}/ck2", f"{base}/q2", fields=FIELDS, key="k",
                       id_col="k_id", source_name="feed")
    landed = sorted((r["file_name"], r["line_no"]) for r in streams.read_landing(spark, f"{base}/landing").collect())
    assert landed == [("a-resent.jsonl.gz", 1), ("a.jsonl.gz", 1), ("a.jsonl.gz", 2), ("b.jsonl.gz", 1)]
    hub = {r["k"]: r["load_dts"] for r in spark.read.parquet(f"{base}/hub").collect()}
    assert hub == {"1": D1, "2": D1}
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{base}/q1").collect())
    assert reasons == ["bad_value", "not_json"]


def test_landing_many_delivery_days_writes_few_files(spark):
    # Made-up deliveries for the test: one file a day for 120 days, all arriving at once, then again with one line more.
    base = scratch_dir(spark, "stream-days")
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(i) for i in range(120)]
    rows = [(f"{day:%Y%m%d}.jsonl.gz", n, day, '{"K":"1"}' if n < 9 else '{"K"') for day in days for n in range(10)]
    for arrived in (rows, [*rows, ("new.jsonl.gz", 1, days[0], "1")]):
        _arrive(spark, f"{base}/incoming", arrived)
        streams.land_stream(spark, f"{base}/incoming", f"{base}/landing", f"{base}/ck", f"{base}/rejected", fields=FIELDS)
    landed, rejected = streams.read_landing(spark, f"{base}/landing"), spark.read.parquet(f"{base}/rejected")
    assert (landed.count(), rejected.count()) == (120 * 9 + 1, 120)
    assert len(landed.inputFiles()) <= 2 * 4 and len(rejected.inputFiles()) <= 4


def _hub_stream(spark, base):
    streams.hub_stream(spark, f"{base}/incoming", f"{base}/table", f"{base}/ck", f"{base}/rejected", fields=FIELDS, key="k",
                       id_col="k_id", source_name="feed")


def _satellite_stream(spark, base):
    streams.satellite_stream(spark, f"{base}/incoming", f"{base}/table", f"{base}/ck", f"{base}/rejected", fields=FIELDS, key="k",
                             attributes=[], source_name="feed")


TABLE_STREAMS = {"hub": (_hub_stream, lambda staged: vault.hub(staged, "k", "k_id")),
                 "satellite": (_satellite_stream, lambda staged: vault.satellite(staged, "k"))}
# Made-up lines for the test: copies, empty and null texts, null and missing keys, numbers as keys, and rejects of both kinds.
ODD_LINES = ['{"K":"1","T":"2024-01-01"}', '{"K":"1","T":"2024-01-01"}', '{"K":12.50,"T":"2024-02-01"}', '{"K":null,"T":null}', "{}", "[1]",
             "  ", "", None, '{"K":"5","T":"2024-02-31"}', '{"K":{"a":1}}', '{"K":"6"', "7 8"]


@pytest.mark.parametrize("kind", sorted(TABLE_STREAMS))
def test_table_and_quarantine_read_lines_that_are_typed_once(spark, kind, monkeypatch):
    plans = []

    def planned(function, position):
        def call(*args, **options):
            plans.append(args[position]._jdf.queryExecution().optimizedPlan().toString())
            return function(*args, **options)
        return call

    for module, name, position in ((streams.merge, "insert_new_keys", 2), (streams.merge, "upsert_versions", 2), (streams, "_append_new_rows", 1)):
        monkeypatch.setattr(module, name, planned(getattr(module, name), position))
    base = scratch_dir(spark, "stream-plan")
    _arrive(spark, f"{base}/incoming", [("a", 1, D1, '{"K":"1","T":"2024-01-01"}')])
    TABLE_STREAMS[kind][0](spark, base)
    assert len(plans) == 2
    for plan in plans:
        above, stored = plan.split("InMemoryRelation", 1)
        assert "parseJson" in stored and "parseJson" not in above and "variant" not in above


def test_landing_reads_a_parsed_batch_once_for_each_table(spark, monkeypatch):
    # Made-up deliveries for the test: the second has a copy of the first file, a new line and a rejected one.
    base, parsed_batches = scratch_dir(spark, "stream-scans"), []
    cut = streams.cut_lineage

    def counted(df):
        parsed_batches.append(cut(df))
        return parsed_batches[-1]

    def no_more_scans(*args):
        raise AssertionError("the stored batch is aggregated again")

    monkeypatch.setattr(streams, "cut_lineage", counted)
    monkeypatch.setattr(type(spark.range(1)), "agg", no_more_scans)
    first = [("a", 1, D1, '{"K":"1"}'), ("a", 2, D1, '{"K":')]
    for arrived in (first, [*first, ("b", 1, D3, '{"K":"2"}'), ("c", 1, dt.datetime(2024, 2, 1), "1 2")]):
        _arrive(spark, f"{base}/incoming", arrived)
        streams.land_stream(spark, f"{base}/incoming", f"{base}/landing", f"{base}/ck", f"{base}/rejected", fields=FIELDS)
    assert len(parsed_batches) == 2
    assert sorted(r["file_name"] for r in streams.read_landing(spark, f"{base}/landing").collect()) == ["a", "b"]
    assert sorted(r["file_name"] for r in spark.read.parquet(f"{base}/rejected").collect()) == ["a", "c"]
