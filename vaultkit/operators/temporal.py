"""Temporal operators: validity intervals, link effectivity, as-of joins and pointers.

A version is valid at ``t`` when ``effective_ts <= t < effective_ts_end``.
Intervals come from :func:`vaultkit.operators.ordering.next_within`, so a key
with very many versions is still spread over several tasks.  As-of joins are
equi-joins on the key with the interval test as a residual condition, which
Spark runs as a sort-merge or hash join (never a nested loop); adaptive query
execution splits a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.functions.calendar import end_of_time, valid_at
from vaultkit.operators.ordering import max_before, next_within


def end_date(df: DataFrame, by, version_key: str, *, start: str = "effective_ts",
             end: str = "effective_ts_end", **bucket_options) -> DataFrame:
    """Add ``end``: the next version's ``start`` within ``by``, or 9999-12-31.

    Versions are ordered by ``start`` ascending, NULLs last, ties by
    ``version_key``; an open end, or a next version without a time, gives the
    sentinel.  Ties thus leave the lower version an empty interval.
    """
    by = [by] if isinstance(by, str) else list(by)
    led = next_within(df, by, [start, version_key], [start], prefix="_next_", **bucket_options)
    return led.withColumn(end, F.coalesce(F.col(f"_next_{start}"), end_of_time())).drop(f"_next_{start}")


def version_intervals(versioned: DataFrame, version_key: str, key: str, *,
                      start: str = "effective_ts", **bucket_options) -> DataFrame:
    """``version_key, key, effective_ts, effective_ts_end`` for each dimension version."""
    slim = versioned.select(version_key, key, start)
    return end_date(slim, key, version_key, start=start, **bucket_options).select(
        version_key, key, start, "effective_ts_end")


def link_effectivity(link: DataFrame, link_sat: DataFrame, link_key: str, driving_key: str,
                     other_key: str, *, start: str = "effective_ts", **bucket_options) -> DataFrame:
    """Validity intervals of a link's assignments, driven by ``driving_key``.

    The link satellite is joined to the link on the link key (a NULL link key
    matches nothing), then ordered within the driving key by time and link key:
    a new assignment closes the previous one.
    """
    joined = link_sat.select(link_key, start).join(
        link.select(link_key, driving_key, other_key), link_key, "inner")
    ended = end_date(joined, driving_key, link_key, start=start, **bucket_options)
    return ended.select(link_key, driving_key, other_key, start, "effective_ts_end")


def timeline(key: str, tables, *, start: str = "effective_ts", **bucket_options) -> DataFrame:
    """Merge the versions of several tables into one series of intervals per ``key``.

    ``tables`` holds pairs of a table and the column that orders its versions of
    equal ``start``, the last of which is valid.  Each interval runs to the next
    change in any table and has all their other columns; those of a table without
    a version yet are NULL.  Rows without a key or a time are left out.
    """
    changes = []
    for i, (table, order) in enumerate(tables):
        kept = [c for c in table.columns if c not in (key, start, order)]
        version = F.struct(F.col(start).alias("_start"), F.col(order).alias("_order"), *kept)
        changes.append(table.where(F.col(key).isNotNull() & F.col(start).isNotNull()).select(key, start, version.alias(f"_t{i}")))
    rows = changes[0]
    for more in changes[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    states = [f"_t{i}" for i in range(len(changes))]
    points = rows.groupBy(key, start).agg(*[F.max(s).alias(s) for s in states])
    for s in states:
        points = max_before(points, key, [start], s, "_before", **bucket_options).withColumn(
            s, F.coalesce(s, "_before")).drop("_before")
    ended = next_within(points, key, [start], [start], prefix="_next_", **bucket_options)
    columns = [F.col(f"{s}.{c}") for s, table in zip(states, changes) for c in table.schema[s].dataType.names[2:]]
    return ended.select(key, start, F.coalesce(f"_next_{start}", end_of_time()).alias(f"{start}_end"), *columns)


def as_of_join(facts: DataFrame, versions: DataFrame, on, at: str, *, start: str = "effective_ts",
               end: str = "effective_ts_end", how: str = "inner") -> DataFrame:
    """Join each fact to the version of its key valid at the fact's time ``at``.

    ``on`` names the key column(s), present in both inputs.  The join is an
    equality on ``on`` with ``start <= at < end`` as a residual condition;
    NULL keys and NULL times never match.  ``how`` may be ``inner`` or ``left``.
    """
    on = [on] if isinstance(on, str) else list(on)
    f, v = facts.alias("_f"), versions.alias("_v")
    cond = [F.col(f"_f.{k}") == F.col(f"_v.{k}") for k in on]
    cond.append(valid_at(F.col(f"_f.{at}"), F.col(f"_v.{start}"), F.col(f"_v.{end}")))
    return f.join(v, cond, how)


def follow(df: DataFrame, link: DataFrame, on: str, take) -> DataFrame:
    """Equi-join rows to a link on ``on`` to pick up the related key(s) ``take``.

    Inner join: rows without a link, and NULL keys, drop out; a row with
    several links gives one row per link.
    """
    take = [take] if isinstance(take, str) else list(take)
    return df.join(link.select(on, *[c for c in take if c != on]), on, "inner")


def follow_path(df: DataFrame, hops) -> DataFrame:
    """Walk several links in turn; ``hops`` are ``(link, on, take)`` triples.

    Multiplicities multiply: every combination of links along the path is a row.
    """
    for link, on, take in hops:
        df = follow(df, link, on, take)
    return df


def version_pointer(facts: DataFrame, versions: DataFrame, key: str, version_key: str, *,
                    at: str | None = None, start: str = "effective_ts",
                    end: str = "effective_ts_end") -> DataFrame:
    """Attach dimension version numbers to facts that carry the dimension's ``key``.

    With ``at`` (a time column of the facts), only the version valid at that
    time matches (``versions`` must carry ``start`` and ``end``); without it
    every version of the key matches.  Fact columns come first.
    """
    if at is None:
        return facts.join(versions.select(key, version_key), key, "inner")
    return as_of_join(facts, versions.select(key, version_key, start, end), key, at,
                      start=start, end=end).select("_f.*", f"_v.{version_key}")


def date_pointer(fact: DataFrame, key: str, *, ts: str = "effective_ts", load_dts=None) -> DataFrame:
    """One ``(key, date_key, load_dts)`` per fact row: the calendar day of ``ts``."""
    stamp = F.localtimestamp() if load_dts is None else F.lit(load_dts).cast("timestamp_ntz")
    return fact.select(key, F.to_date(ts).alias("date_key"), stamp.alias("load_dts"))
