"""Validity over two times: when a version holds, and when that was known.

A version ends where the next one begins, so each late delivery may shorten an
interval that was reported before.  Every such state is kept, with the time from
which and to which it was what the deliveries said.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vaultkit.functions.calendar import end_of_time

END = 253_402_214_400_000_000  # 9999-12-31 in microseconds
CHUNK = 10_000


def restated_ends(points: Iterable[tuple]) -> Iterator[tuple]:
    """``(key, start, end, known_from, known_to)`` for ``(key, start, known)`` sorted by key and start.

    ``known`` is when a start was first delivered; starts differ within a key.
    Starts wait until one that follows them was known no later.  Those that wait
    were known one after the other, so there is at most one per delivery time.
    """
    waiting: list[tuple] = []
    current = None
    for key, start, known in points:
        if key != current:
            yield from ((current, at, END, first, until) for at, first, until in waiting)
            waiting, current = [], key
        while waiting:
            at, first, until = waiting.pop()
            since = max(known, first)
            if since < until:
                yield key, at, start, since, until
            if first < known:
                waiting.append((at, first, min(since, until)))
                break
        waiting.append((start, known, END))
    yield from ((current, at, END, first, until) for at, first, until in waiting)


def known_intervals(points: DataFrame, key: str, *, start: str = "effective_ts", known: str = "known_from") -> DataFrame:
    """Every interval that a start of ``key`` ever had: ``key, start, start_end, known_from, known_to``.

    ``points`` has different ``(key, start)`` rows, without NULL starts, and when
    each was first known; a NULL key is a key like any other.  A key's rows pass
    through one task in order, which keeps only those that can still change.
    """
    columns = [key, start, known]
    kind = points.schema[key].dataType
    key_type = to_arrow_type(kind)

    def ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (row for batch in batches for row in zip(
            batch.column(0).to_pylist(), *(batch.column(i).cast(pa.int64()).to_pylist() for i in (1, 2))))
        found = restated_ends(read)
        while chunk := list(islice(found, CHUNK)):
            keys, *times = zip(*chunk)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, key_type), *[pa.array(t, pa.timestamp("us")) for t in times]],
                [key, start, f"{start}_end", "known_from", "known_to"])

    ordered = points.select(*columns).repartition(key).sortWithinPartitions(key, start)
    return ordered.mapInArrow(ended, f"{key} {kind.simpleString()}, {start} timestamp_ntz, {start}_end timestamp_ntz, "
                                     "known_from timestamp_ntz, known_to timestamp_ntz")


def known_winners(candidates: DataFrame, by, winner: str, *, known: str = "known_from") -> DataFrame:
    """Periods in which ``winner`` stayed the same: ``by``, ``winner``, ``known_from`` and ``known_to``.

    ``candidates`` has one row for each group and delivery time, so a group has no more rows than there are deliveries.
    """
    order = Window.partitionBy(*by).orderBy(known)
    changed = candidates.withColumn("_before", F.lag(winner).over(order)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col(winner)))
    return changed.select(*by, winner, F.col(known).alias("known_from"),
                          F.coalesce(F.lead(known).over(order), end_of_time()).alias("known_to"))
