"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultkit.session import scratch_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    This cuts the lineage: later steps read the table again, also after an
    executor is lost, instead of repeating the work behind it.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(df: DataFrame, *columns: str) -> Column:
    """A hash of ``columns`` that also tells which of them are null; a plain hash skips nulls."""
    return F.xxhash64(*[part for c in columns for part in (df[c].isNull(), df[c])])


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, the same ones in every run: those whose ``key`` has the smallest hashes."""
    keys = df.select(key).where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(rows)
    return df.join(F.broadcast(keys.distinct()), key, "left_semi")


def number_within(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps inside each ``group``.

    A plain window would bring a large group into one task.  Here each group is
    dealt into parts by a hash of ``order``; rows are numbered inside a part, and
    the sizes of the earlier parts are added.  ``df`` is read twice, so it should
    be a stored table.  Rows that are equal in ``order`` may swap their numbers.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    inside = Window.partitionBy(group, "_part").orderBy(*order)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        group, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    numbered = dealt.withColumn("_rank", F.row_number().over(inside) - 1)
    return numbered.join(starts, [group, "_part"]).select(
        *df.columns, (F.col("_start") + F.col("_rank")).alias(name))
