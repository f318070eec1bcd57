"""Business and link keys, audit columns and NULLs-last ordering helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(*parts) -> Column:
    """Join string parts with ``|`` in order, without trimming, escaping or hashing.

    The key is NULL when any part is NULL (``concat`` semantics, unlike
    ``concat_ws`` which would skip NULL parts).  One part is its own key.
    """
    cols = [_col(p).cast("string") for p in parts]
    if len(cols) == 1:
        return cols[0]
    pieces = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(KEY_SEPARATOR))
        pieces.append(c)
    return F.concat(*pieces)


def with_audit(df, rec_src: str, load_dts=None):
    """Stamp ``load_dts`` (a column, a literal or, by default, the run time) and ``rec_src``."""
    ts = F.localtimestamp() if load_dts is None else (
        _col(load_dts) if isinstance(load_dts, (str, Column)) else F.lit(load_dts).cast("timestamp_ntz")
    )
    return df.withColumn("load_dts", ts).withColumn("rec_src", F.lit(rec_src))


def nulls_last_key(cols, prefix: str = "k") -> Column:
    """A struct that sorts like ``ORDER BY c1 ASC NULLS LAST, c2 ASC NULLS LAST, ...``.

    Each column is preceded by its NULL flag, so ``min``/``max`` and comparisons
    over the struct follow the NULLs-last order.  Strings compare by code point.
    """
    fields = []
    for i, c in enumerate(cols):
        col = _col(c)
        fields.append(col.isNull().alias(f"{prefix}{i}_null"))
        fields.append(col.alias(f"{prefix}{i}"))
    return F.struct(*fields)


def asc_nulls_last(cols) -> list[Column]:
    """Sort expressions for ascending order with NULLs last."""
    return [_col(c).asc_nulls_last() for c in cols]


def where_computed(df, condition):
    """Filter on computed columns without Catalyst copying their expressions.

    Catalyst pushes a filter below the projection that computes the columns it
    tests, substituting the expressions, so an expensive parse would run once
    in the filter and again in the projection.  ``spark_partition_id()`` is
    non-deterministic, so a projection holding it stops the push: the filter
    stays above and reads the computed columns.  The extra column is dropped.
    """
    fenced = df.withColumn("_fence", F.spark_partition_id())
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return fenced.where(cond & (F.col("_fence") >= 0)).drop("_fence")
