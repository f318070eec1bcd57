"""Order-dependent operators that stay parallel on skewed and very large inputs.

A plain ``row_number()`` over an unpartitioned window, or ``lead()`` over a
window partitioned by a hot key, runs in one task.  The operators here first
deal the rows into ranges of the *whole* sort order, so that a single hot key or
a single popular timestamp is spread over many ranges.  The dealt table is
written with its range number as a column: every later read sees the same
ranges, also after an executor is lost.  The number of ranges follows from the
number of rows and has no upper limit.  Work inside a range is an ordinary
window; the glue between ranges is a table with one row per range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultkit.functions.keys import nulls_last_key
from vaultkit.session import scratch_dir

DEFAULT_ROWS_PER_BUCKET = 2_000_000


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    The bucketed operators read their input several times; without this each
    read would recompute the whole lineage, JSON parsing included.  Parquet
    keeps the rereads columnar.
    """
    path = scratch_dir(df.sparkSession, "lineage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ascending(order_cols) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order_cols]


def range_buckets(df: DataFrame, order_cols, *, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> tuple[DataFrame, int]:
    """Store ``df`` with a column ``_bucket``; returns it and the number of buckets.

    Buckets are numbered in ascending order of ``order_cols`` (NULLs last) and
    hold about ``rows_per_bucket`` rows each.
    """
    df = cut_lineage(df)
    buckets = max(1, math.ceil(df.count() / max(1, rows_per_bucket)))
    if buckets == 1:
        return df.withColumn("_bucket", F.lit(0)), 1
    dealt = df.repartitionByRange(buckets, *_ascending(order_cols)).withColumn("_bucket", F.spark_partition_id())
    return cut_lineage(dealt), buckets


def dense_number(df: DataFrame, order_cols, name: str, *,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Put a gap-free global number ``1..N`` first, in ``order_cols`` order.

    Equivalent to ``row_number() OVER (ORDER BY order_cols ASC NULLS LAST)``
    but computed per range bucket plus a running offset per bucket, so no
    single task sees the whole table.  ``order_cols`` should make the order
    total; ties are numbered in an unspecified order.
    """
    with_bucket, count = range_buckets(df, order_cols, rows_per_bucket=rows_per_bucket)
    columns = df.columns
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    numbered = with_bucket.withColumn("_rn", F.row_number().over(within))
    if count == 1:
        return numbered.select(F.col("_rn").cast("bigint").alias(name), *columns)
    sizes = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return (
        numbered.join(offsets, "_bucket")
        .select((F.col("_offset") + F.col("_rn")).cast("bigint").alias(name), *columns)
    )


def next_within(df: DataFrame, by, order_cols, values, *, prefix: str = "next_",
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``lead(value)`` within groups ``by`` ordered by ``order_cols`` (NULLs last).

    Same result as ``lead(v) OVER (PARTITION BY by ORDER BY order_cols)``
    (NULL groups form one group), but a hot group is spread over several range
    buckets: each bucket computes its own leads, and its last row takes the
    first row of the next non-empty bucket.
    """
    by = [by] if isinstance(by, str) else list(by)
    values = [values] if isinstance(values, str) else list(values)
    full_order = by + [c for c in order_cols if c not in by]
    with_bucket, count = range_buckets(df, full_order, rows_per_bucket=rows_per_bucket)
    row_key = nulls_last_key(full_order)
    payload = F.struct(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(by)],
                       *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)])
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_last() for c in full_order])
    staged = with_bucket.withColumn("_next", F.lead(payload).over(within))
    if count > 1:
        firsts = with_bucket.groupBy("_bucket").agg(
            F.min(F.struct(row_key.alias("k"), payload.alias("p"))).alias("_first"))
        following = firsts.select(
            "_bucket", F.lead(F.col("_first.p")).over(Window.orderBy("_bucket")).alias("_carry"))
        staged = staged.join(following, "_bucket", "left").withColumn(
            "_next", F.coalesce("_next", "_carry"))
    same_group = F.lit(True)
    for i, c in enumerate(by):
        same_group = same_group & F.col(f"_next._g{i}").eqNullSafe(F.col(c))
    same_group = F.col("_next").isNotNull() & same_group
    out = staged
    for i, v in enumerate(values):
        out = out.withColumn(f"{prefix}{v}", F.when(same_group, F.col(f"_next._v{i}")))
    return out.drop("_bucket", "_next", "_carry")


def max_before(df: DataFrame, by, order_cols, value: str, name: str, *,
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``name``: the greatest ``value`` among earlier rows of the same group.

    Same result as ``max(value) OVER (PARTITION BY by ORDER BY order_cols ROWS
    BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)`` (NULL groups form one
    group; ``order_cols`` should be unique within a group).  A hot group is
    spread over range buckets: each bucket keeps its own running maximum, and
    the maxima of the group's earlier buckets (at most one row per bucket and
    group) are carried in with a join.
    """
    by = [by] if isinstance(by, str) else list(by)
    full_order = by + [c for c in order_cols if c not in by]
    with_bucket, count = range_buckets(df, full_order, rows_per_bucket=rows_per_bucket)
    earlier = (Window.partitionBy("_bucket", *by).orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
               .rowsBetween(Window.unboundedPreceding, -1))
    local = with_bucket.withColumn(name, F.max(value).over(earlier))
    if count == 1:
        return local.drop("_bucket")
    group_key = [F.col(c).alias(f"_by{i}") for i, c in enumerate(by)]
    per_bucket = with_bucket.groupBy("_bucket", *group_key).agg(F.max(value).alias("_bmax"))
    before = (Window.partitionBy(*[f"_by{i}" for i in range(len(by))]).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.select("_bucket", *[f"_by{i}" for i in range(len(by))],
                                F.max("_bmax").over(before).alias("_carry"))
    cond = [F.col("_bucket") == F.col("_cb")] + [
        F.col(c).eqNullSafe(F.col(f"_by{i}")) for i, c in enumerate(by)]
    joined = local.join(carried.withColumnRenamed("_bucket", "_cb"), cond, "left")
    return joined.withColumn(name, F.greatest(F.col(name), F.col("_carry"))).drop(
        "_bucket", "_cb", "_carry", *[f"_by{i}" for i in range(len(by))])
