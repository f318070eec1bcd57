"""Incremental loads into existing vault tables stored as Parquet.

* Hubs and links are insert-only: rows whose key is already present (compared
  NULL-safely, so the NULL key is a key too) are skipped, the rest appended.
  Re-running the same batch appends nothing.
* Hubs and links first semi-join the existing keys to the batch, so only the
  overlap is shuffled (a small batch is broadcast and the table is streamed).
* Satellites are upserts: a new version is inserted, an existing one only moves
  its ``load_dts`` to the latest value.  The table is partitioned by the month
  (or, for large streaming tables, the day) of ``effective_ts`` (a version's
  period never changes), so a batch rewrites only the periods it touches, with
  dynamic partition overwrite.  The merged
  months are checkpointed first, so the rewrite never reads the files it
  replaces.  Re-running the same batch rewrites identical rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Partition column and its text format for each granularity of business time.
PERIODS = {"month": ("effective_month", "yyyy-MM"), "day": ("effective_day", "yyyy-MM-dd")}
MONTH_COLUMN = PERIODS["month"][0]


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def new_keys(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is absent from ``existing`` (the NULL key is a key too).

    Existing keys are first semi-joined to the batch's keys, so only the keys
    the batch shares with the table cross the shuffle (Spark's runtime Bloom
    filter prunes the table scan by the batch's keys when the batch is small);
    the batch is then anti-joined to that small result.
    """
    batch_keys = rows.select(key).where(F.col(key).isNotNull())
    present = existing.select(key).where(F.col(key).isNotNull()).join(batch_keys, key, "left_semi")
    fresh = rows.where(F.col(key).isNotNull()).join(present, key, "left_anti")
    if existing.where(F.col(key).isNull()).limit(1).count():
        return fresh
    return fresh.unionByName(rows.where(F.col(key).isNull()))


def insert_new_keys(spark: SparkSession, path: str, rows: DataFrame, key: str) -> int:
    """Append the rows of ``rows`` whose ``key`` is not yet in the table at ``path``.

    ``rows`` must already hold one row per key (a hub or link built from the
    new batch).  Returns the number of rows appended.
    """
    existing = read_table(spark, path)
    new = rows if existing is None else new_keys(rows, existing, key)
    # Cut the lineage to the table before appending to it.
    new = new.checkpoint()
    count = new.count()
    if count or existing is None:
        new.write.mode("append").parquet(path)
    return count


def _period(granularity: str):
    column, fmt = PERIODS[granularity]
    return column, F.date_format(F.col("effective_ts"), fmt)


def write_satellite(sat: DataFrame, path: str, *, granularity: str = "month") -> None:
    """Write a satellite as a new table partitioned by the month (or day) of ``effective_ts``."""
    column, period = _period(granularity)
    sat.withColumn(column, period).write.mode("overwrite").partitionBy(column).parquet(path)


def read_satellite(spark: SparkSession, path: str, columns) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def upsert_versions(spark: SparkSession, path: str, versions: DataFrame, version_cols, *,
                    granularity: str = "month") -> tuple[int, int]:
    """Merge satellite ``versions`` into the table at ``path``; returns how many were inserted and updated.

    ``version_cols`` identify a version (every column except ``load_dts``).  A
    version present in both keeps the later ``load_dts``; no version is ever
    removed.  Only the periods (months, or days for large streaming tables) in
    which ``versions`` change something are rewritten; ``granularity`` must
    match the one the table was written with.
    """
    version_cols = list(version_cols)
    column, period = _period(granularity)
    batch = versions.withColumn(column, period)
    existing = read_table(spark, path)
    if existing is None:
        inserted = Observation()
        batch.observe(inserted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").partitionBy(column).parquet(path)
        return inserted.get["rows"], 0
    touched = [r[0] for r in batch.select(column).distinct().collect()]
    if not touched:
        return 0, 0
    current = existing.where(_in_periods(touched, column)).select(*batch.columns)
    others = [c for c in batch.columns if c not in version_cols and c not in ("load_dts", column)]
    known = F.lit(None).cast("timestamp_ntz")
    merged = current.withColumn("_known", F.col("load_dts")).unionByName(batch.withColumn("_known", known)).groupBy(
        *version_cols, column).agg(F.max("load_dts").alias("load_dts"), F.max("_known").alias("_known"),
                                   *[F.max(c).alias(c) for c in others]).checkpoint()
    inserted, moved = F.col("_known").isNull(), F.col("load_dts") > F.col("_known")
    # One row for each period that gets new versions or later load times.
    changed = merged.groupBy(column).agg(F.count(F.when(inserted, 1)).alias("inserted"), F.count(F.when(moved, 1)).alias("moved")).where(
        "inserted + moved > 0").collect()
    if changed:
        (merged.where(_in_periods([r[column] for r in changed], column)).select(*batch.columns).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))
    return sum(r["inserted"] for r in changed), sum(r["moved"] for r in changed)


def _in_periods(periods: list, column: str) -> Column:
    """Condition for ``periods`` (at most one per month or day of business time), of which one may be None."""
    named = F.col(column).isin([p for p in periods if p is not None])
    return named | F.col(column).isNull() if None in periods else named
