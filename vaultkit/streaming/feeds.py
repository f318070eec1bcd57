"""Structured Streaming jobs that keep landing and vault tables current.

Each job reads newly arrived feed files from a directory: Parquet files of feed
rows (``file_name, line_no, delivered_at, line``) or, with ``raw``, JSON Lines
files as delivered (``*.jsonl.gz``).  It processes each
micro-batch with ``foreachBatch`` and records progress in a checkpoint, so a
stopped job resumes with the files it has not seen.

Every batch write is idempotent, which makes the sinks exactly-once even when a
batch is replayed after a failure between writing and committing:

* landing appends only ``(file_name, line_no)`` pairs not yet landed, checked
  against the partitions of the batch's delivery months only;
* the hub inserts only keys not yet present (NULL-safe);
* the satellite merges versions (insert, or move ``load_dts`` forward).

Rejected lines go to a quarantine table, each ``(file_name, line_no)`` once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultkit.operators import merge, vault
from vaultkit.operators.ordering import cut_lineage
from vaultkit.sources import raw_files
from vaultkit.sources.feeds import check_fields, parse_feed, stage
from vaultkit.sources.landing import SPLIT_COLUMN, documents, number_lines, quarantined, raw_lines

FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])
DATE_COLUMN = "delivered_date"  # partitions of landing and quarantine: the first day of the month of delivery
BATCH_COLUMN = "batch"


def feed_stream(spark: SparkSession, source_dir: str, *, raw: bool = False,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed files arriving in ``source_dir``; lines of ``raw`` files are numbered in each batch."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return raw_lines(reader.option("recursiveFileLookup", "true").text(source_dir)) if raw else reader.schema(FEED_SCHEMA).parquet(source_dir)


def _extent() -> list[Column]:
    """Aggregates of a batch that bound where its copies can lie: delivery months, a small list, and range of file names."""
    return [F.collect_set(F.trunc("delivered_at", "month")).alias("months"), F.min("file_name").alias("low"), F.max("file_name").alias("high")]


def _append_new_rows(spark: SparkSession, rows: DataFrame, extent: dict, path: str, keys) -> None:
    """Append rows whose ``keys``, ``file_name`` among them, are new.

    Only the ``extent`` of the batch from which ``rows`` come is looked at.  A month's
    rows go to one task, or to a few if they are many, since each task writes a
    file of its own for every month.
    """
    existing = merge.read_table(spark, path)
    if existing is not None:
        if not extent["months"]:
            return
        # Tables may also have partitions of single days.
        existing = existing.where(F.trunc(DATE_COLUMN, "month").isin(extent["months"]) & F.col("file_name").between(extent["low"], extent["high"]))
        rows = rows.join(existing.select(*keys), list(keys), "left_anti")
    rows.withColumn(DATE_COLUMN, F.trunc("delivered_at", "month")).hint("rebalance", F.col(DATE_COLUMN)).write.mode("append").partitionBy(
        DATE_COLUMN).parquet(path)


def _put_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch as a partition of its own, which it replaces when it is run again."""
    rows.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        BATCH_COLUMN).parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool, *, wait: bool = True):
    def handle(batch: DataFrame, batch_id: int) -> None:
        handler(number_lines(batch) if SPLIT_COLUMN in batch.columns else batch, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now and wait:
        query.awaitTermination()
    return query


def land_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str, quarantine: str, *,
                source_name: str = "order_line_feed", fields=None, raw: bool = False, available_now: bool = True,
                max_files_per_trigger: int | None = None):
    """Land each newly arrived file once into the landing table at ``target``.

    Copies of a ``(file_name, line_no)`` seen before add nothing; a re-sent file
    under a new name lands again.  Rejected lines go to ``quarantine``
    (``fields`` adds ``bad_value`` rejections).  With ``available_now`` the job processes
    everything that has arrived and stops; otherwise it runs every minute.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        extent = Observation()  # seen while the batch is parsed, once for both tables
        parsed = cut_lineage(parse_feed(batch.dropDuplicates(["file_name", "line_no"])).observe(extent, *_extent()))
        _append_new_rows(spark, documents(parsed), extent.get, target, ["file_name", "line_no"])
        _append_new_rows(spark, quarantined(source_name, parsed, fields), extent.get, quarantine, ["file_name", "line_no"])

    return _run(feed_stream(spark, source_dir, raw=raw, max_files_per_trigger=max_files_per_trigger), handle,
                checkpoint, available_now)


def land_file_streams(spark: SparkSession, manifest: DataFrame, root: str, tables: str, *,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> list:
    """Land each new raw file of every source that ``manifest`` (column ``table``) lists, once and side by side.

    Files lie below ``root/<source>``, as in :mod:`vaultkit.sources.raw_files`.
    Below ``tables`` each source has its own ``landing``, ``quarantine`` and
    ``checkpoint``, so one source can stop or fall behind without the others.
    A file is numbered and parsed within one batch, and a batch that is run again
    replaces what it wrote, so tables and checkpoint belong together.  With ``available_now`` all files that
    have arrived are landed before this returns.
    """
    def handler(source: str):
        base = f"{tables.rstrip('/')}/{source}"

        def handle(batch: DataFrame, batch_id: int) -> None:
            parsed = raw_files.parse_files(batch)
            _put_batch(raw_files.landed(parsed), f"{base}/landing", batch_id)
            _put_batch(raw_files.quarantined(parsed, source), f"{base}/quarantine", batch_id)

        return handle, f"{base}/checkpoint"

    running = []
    for source in sorted({r["table"] for r in manifest.select("table").collect()}):
        stream = feed_stream(spark, f"{root.rstrip('/')}/{source}", raw=True, max_files_per_trigger=max_files_per_trigger)
        running.append(_run(stream, *handler(source), available_now, wait=False))
    if available_now:
        for query in running:
            query.awaitTermination()
    return running


def _quarantine_rejected(spark: SparkSession, source_name: str, parsed: DataFrame, fields, quarantine: str):
    rejected = quarantined(source_name, parsed, fields).dropDuplicates(["file_name", "line_no"])
    _append_new_rows(spark, rejected, parsed.agg(*_extent()).first().asDict(), quarantine, ["file_name", "line_no"])


def hub_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str, quarantine: str, *,
               fields, key: str, id_col: str, source_name: str, rec_src: str = "sales",
               raw: bool = False, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep a hub table current: each key is inserted once, with its first load time.

    The stream must deliver files in delivery order (as files arrive), so the
    first batch holding a key also holds its earliest load.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = check_fields(parse_feed(batch), fields, [key]).persist()  # parsed and typed once for both tables
        rows = vault.hub(stage(checked, fields), key, id_col, rec_src=rec_src)
        merge.insert_new_keys(spark, target, rows, key)
        _quarantine_rejected(spark, source_name, checked, fields, quarantine)
        checked.unpersist()

    return _run(feed_stream(spark, source_dir, raw=raw, max_files_per_trigger=max_files_per_trigger), handle,
                checkpoint, available_now)


def satellite_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str, quarantine: str, *,
                     fields, key: str, attributes, source_name: str, rec_src: str = "sales",
                     granularity: str = "month", raw: bool = False, available_now: bool = True,
                     max_files_per_trigger: int | None = None):
    """Keep a satellite table current: new versions inserted, known ones re-stamped.

    Late, back-dated versions are inserted like any other; nothing is dropped.
    ``granularity`` (``month`` or ``day``) sets the partitions a batch rewrites.
    """
    version_cols = [key, "effective_ts", *attributes]

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = check_fields(parse_feed(batch), fields, version_cols).persist()  # parsed and typed once for both tables
        versions = vault.satellite(stage(checked, fields), key, attributes, rec_src=rec_src)
        merge.upsert_versions(spark, target, versions, version_cols, granularity=granularity)
        _quarantine_rejected(spark, source_name, checked, fields, quarantine)
        checked.unpersist()

    return _run(feed_stream(spark, source_dir, raw=raw, max_files_per_trigger=max_files_per_trigger), handle,
                checkpoint, available_now)


def read_landing(spark: SparkSession, target: str) -> DataFrame:
    """The streamed landing table without its partition column."""
    return spark.read.parquet(target).drop(DATE_COLUMN)
