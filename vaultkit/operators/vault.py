"""Raw vault operators: hubs, links and satellites, generic over any staged DataFrame.

All three are single aggregations, so Spark computes them with a partial
(map-side) aggregate before the shuffle: a key that holds a third of all rows
shrinks to one row per input partition before it reaches its reducer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.functions.keys import composite_key, nulls_last_key, with_audit
from vaultkit.operators.ordering import dense_number

DEFAULT_REC_SRC = "sales"


def union_sources(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` of staged sources that feed one target, matched by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def _as_list(sources) -> list[DataFrame]:
    return [sources] if isinstance(sources, DataFrame) else list(sources)


def first_seen(df: DataFrame, key, order_cols, columns=None) -> DataFrame:
    """One row per ``key``: the row that comes first in ``order_cols`` (ascending, NULLs last).

    ``columns`` (default: every column) are taken from that row.  A single
    aggregate of a NULLs-last struct, so a hot key is reduced map-side; the
    order should be total within a key for a deterministic pick.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = [c for c in (columns or df.columns) if c not in keys]
    order = nulls_last_key(order_cols, prefix="o")
    picked = df.groupBy(*keys).agg(
        F.min(F.struct(order.alias("_o"), *[F.col(c) for c in columns])).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])


def collapse(df: DataFrame, latest: str = "load_dts") -> DataFrame:
    """Distinct rows over every column except ``latest``, keeping its maximum.

    NULLs group together.  This is how satellites drop copies and re-sends.
    """
    rest = [c for c in df.columns if c != latest]
    return df.groupBy(*rest).agg(F.max(latest).alias(latest)).select(*df.columns)


def hub(sources, key: str, id_col: str | None = None, *, business_key: str | None = None,
        load_dts: str = "load_dts", rec_src: str = DEFAULT_REC_SRC) -> DataFrame:
    """Distinct business keys with the earliest load time (first seen wins).

    ``sources`` are DataFrames holding ``business_key`` (default ``key``) and
    ``load_dts``.  Keys compare as exact text; a NULL key is one row.  Output:
    ``key, id_col, load_dts, rec_src``.
    """
    id_col = id_col or key.replace("_key", "_id")
    business_key = business_key or key
    rows = union_sources(*[
        s.select(F.col(business_key).cast("string").alias(key), F.col(load_dts).alias("load_dts"))
        for s in _as_list(sources)
    ])
    first = rows.groupBy(key).agg(F.min("load_dts").alias("load_dts"))
    return with_audit(first.select(key, F.col(key).alias(id_col), "load_dts"), rec_src, "load_dts")


def link(sources, key: str, parts, *, load_dts: str = "load_dts",
         rec_src: str = DEFAULT_REC_SRC) -> DataFrame:
    """Distinct relationships, one row per composite link key.

    The link key joins ``parts`` with ``|`` and is NULL if any part is NULL (all
    NULL keys form one row).  Each row takes its parts and ``load_dts`` from the
    source row with the earliest ``load_dts``, ties broken by the parts in
    order, ascending, NULLs last.  Output: ``key, *parts, load_dts, rec_src``.
    """
    parts = list(parts)
    rows = union_sources(*[
        s.select(*[F.col(p).cast("string").alias(p) for p in parts], F.col(load_dts).alias("load_dts"))
        for s in _as_list(sources)
    ])
    # Plain columns and a minimum are hashed, so copies shrink before any row is sorted.
    rows = rows.groupBy(*parts).agg(F.min("load_dts").alias("load_dts")).withColumn(key, composite_key(*parts))
    first = first_seen(rows, key, ["load_dts", *parts], [*parts, "load_dts"])
    return with_audit(first.select(key, *parts, "load_dts"), rec_src, "load_dts")


def satellite(sources, key: str, attributes=(), *, effective_ts: str = "effective_ts",
              load_dts: str = "load_dts", rec_src: str = DEFAULT_REC_SRC) -> DataFrame:
    """Distinct versions ``(key, effective_ts, *attributes)`` with the latest load time.

    There is no change detection: equal attributes at a new ``effective_ts``
    are a new version.  With no attributes this is a link satellite.  NULLs
    group together.  Output: ``key, load_dts, effective_ts, *attributes, rec_src``.
    """
    attributes = list(attributes)
    rows = union_sources(*[
        s.select(F.col(key), F.col(load_dts).alias("load_dts"), F.col(effective_ts).alias("effective_ts"),
                 *[F.col(a) for a in attributes])
        for s in _as_list(sources)
    ])
    return with_audit(collapse(rows).select(key, "load_dts", "effective_ts", *attributes), rec_src, "load_dts")


def business_satellite(sat: DataFrame, key: str, name: str, *, effective_ts: str = "effective_ts",
                       **bucket_options) -> DataFrame:
    """Put a gap-free global version number ``name`` before all satellite columns.

    Order: ``effective_ts`` then ``key`` (as text, so ``'10'`` precedes
    ``'2'``), then every remaining column in output order; all ascending,
    NULLs last.  Numbers hold within one build only: a back-dated version shifts
    every later number, so dimensions and pointers must come from one build.
    """
    rest = [c for c in sat.columns if c not in (effective_ts, key)]
    return dense_number(sat, [effective_ts, key, *rest], name, **bucket_options)
