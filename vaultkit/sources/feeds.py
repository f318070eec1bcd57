"""Delivered feeds: raw JSON Lines rows, parsed documents and typed staging.

A feed table holds one row per delivered line: ``file_name, line_no,
delivered_at, line``.  Parsing keeps every row's provenance, so a rejected line
can always be traced to its file and line number.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.functions import documents as D
from vaultkit.functions.keys import where_computed

FEED_COLUMNS = ("file_name", "line_no", "delivered_at", "line")
CHECKED_COLUMN = "_bad_value"  # rows of check_fields() have it


SMALL_SCAN_BYTES = 1 << 30


def spread(df: DataFrame) -> DataFrame:
    """Let every core parse a small table.

    A table of few bytes may be one Parquet row group, which Spark cannot split;
    its rows are dealt out to all cores.  One above ``SMALL_SCAN_BYTES`` has
    enough splits and is returned as it is, so its text is never shuffled here.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if size < SMALL_SCAN_BYTES else df


def read_feed(spark: SparkSession, root: str, name: str, files: str = "{table}.parquet") -> DataFrame:
    """Read feed ``name`` from the Parquet path ``files`` below ``root`` (only the four feed columns)."""
    return spread(spark.read.parquet(f"{root.rstrip('/')}/{files.format(table=name)}").select(*FEED_COLUMNS))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add ``blank``, ``parsed`` (exactly one JSON value), ``doc`` (variant) and ``kind``."""
    wrapped = feed.withColumn("_wrapped", D.wrap_line("line"))
    checked = wrapped.withColumn("blank", D.is_blank("line")).withColumn(
        "_single", D.single_value("line", "_wrapped"))
    return checked.select(
        *feed.columns, "blank",
        (F.col("_single") & ~F.col("blank")).alias("parsed"),
        D.unwrap("_wrapped", "_single").alias("doc"),
        F.when(F.col("_single"), D.json_kind("line")).alias("kind"),
    )


@dataclass(frozen=True)
class FieldSpec:
    """Target column ``column`` read from JSON field ``source`` as ``kind``.

    ``kind`` is one of ``string``, ``bigint``, ``decimal``, ``boolean``,
    ``timestamp`` and ``date`` (see :mod:`vaultkit.functions.documents`).  A
    value that cannot be cast rejects its document, or is NULL if not ``strict``.
    """

    column: str
    source: str
    kind: str
    strict: bool = True


def with_typed_fields(parsed: DataFrame, fields, keep) -> DataFrame:
    """Select ``keep`` columns, the typed ``fields`` of ``doc`` and ``bad_value``.

    Rows of :func:`check_fields` are not typed again; they give the typed columns that they hold.

    Three projections: the field values as variants (each field read once even
    if it feeds several columns), their type names and texts, then the casts.
    A string column takes a number's text as delivered (``12.50``, ``1e3``).  For
    that, rows with such a number are parsed again from ``line``, if it is there.
    """
    keep = list(keep)
    if CHECKED_COLUMN in parsed.columns:
        held = [spec.column for spec in fields if spec.column in parsed.columns]
        return parsed.select(*keep, *held, F.col(CHECKED_COLUMN).alias("bad_value"))
    line = [F.col("line").alias("_line")] if "line" in parsed.columns else []
    sources = list(dict.fromkeys(spec.source for spec in fields))
    slot = {src: i for i, src in enumerate(sources)}
    values = parsed.select(*keep, *line, *[D.field("doc", src).alias(f"_v{i}") for i, src in enumerate(sources)])
    described = values.select(
        *keep, *["_line" for _ in line],
        *[D.value_type(f"_v{i}").alias(f"_t{i}") for i in range(len(sources))],
        *[D.value_text(f"_v{i}").alias(f"_x{i}") for i in range(len(sources))])
    texts = {i for i, src in enumerate(sources) if any(f.source == src and f.kind == "string" for f in fields)}
    if line and texts:
        odd = {i: D.changes_number_text(f"_t{i}", f"_x{i}", "_line") for i in texts}
        quoted = F.when(reduce(Column.__or__, odd.values()), D.with_quoted_numbers("_line"))
        described = described.withColumn("_quoted", quoted).withColumns({
            f"_s{i}": F.when(odd[i], F.try_variant_get(D.field("_quoted", sources[i]), "$", "string")).otherwise(F.col(f"_x{i}"))
            for i in texts})
    cols, bad = [], F.lit(False)
    for spec in fields:
        i = slot[spec.source]
        text = f"_s{i}" if line and spec.kind == "string" else f"_x{i}"
        value, failed = D.READERS[spec.kind](F.col(f"_t{i}"), F.col(text))
        cols.append(value.alias(spec.column))
        bad = bad | failed if spec.strict else bad
    return described.select(*keep, *cols, bad.alias("bad_value"))


def check_fields(parsed: DataFrame, fields, columns) -> DataFrame:
    """Type each parsed row once, for rows that are stored and then read several times.

    :func:`stage` and :func:`rejections` take the result in place of the parsed
    rows.  It holds the typed ``columns`` and each row's provenance, and the
    text of rejected lines only, so it is smaller than the feed.
    """
    typed = with_typed_fields(parsed, fields, ["file_name", "line_no", "delivered_at", "blank", "parsed", "line"])
    return typed.select(
        "file_name", "line_no", "delivered_at", "blank", "parsed", F.when(_reason().isNotNull(), F.col("line")).alias("line"),
        *columns, F.col("bad_value").alias(CHECKED_COLUMN))


def _reason() -> Column:
    """Why a typed row is rejected, or NULL."""
    return F.when(~F.col("blank") & ~F.col("parsed"), F.lit("not_json")).when(
        F.col("parsed") & F.col("bad_value"), F.lit("bad_value"))


def stage_with_flags(parsed: DataFrame, fields, where=None) -> DataFrame:
    """Typed staging of every parsed row, plus ``bad_value`` for failed casts.

    Columns: ``file_name, line_no, load_dts`` (the delivery time), the typed
    fields in order, and ``bad_value``.  Blank and unparseable rows are dropped,
    and so are those that fail ``where`` (see :func:`stage`).
    """
    wanted = F.lit(True) if where is None else F.expr(where) if isinstance(where, str) else where
    rows = where_computed(parsed, F.col("parsed") & wanted).withColumnRenamed("delivered_at", "load_dts")
    return with_typed_fields(rows, fields, ["file_name", "line_no", "load_dts"])


def stage(parsed: DataFrame, fields, where=None) -> DataFrame:
    """Typed staging of every valid document (parsed and all casts succeeded).

    ``where`` is an optional row filter (a SQL string or Column) over the parsed
    rows, so it can test any field of ``doc``.  Only rows that pass are typed.
    """
    return where_computed(stage_with_flags(parsed, fields, where), ~F.col("bad_value")).drop("bad_value")


def rejections(feed_name: str, parsed: DataFrame, fields, *, with_line: bool = False) -> DataFrame:
    """Rejected rows of one feed with their reason (``not_json`` or ``bad_value``).

    ``with_line`` keeps the raw text as a last column ``line``.
    """
    extra = ["line"] if with_line else []
    typed = with_typed_fields(parsed, fields, ["file_name", "line_no", "delivered_at", "blank", "parsed", *extra])
    out = typed.select(
        F.lit(feed_name).alias("feed"), "file_name", "line_no", "delivered_at", _reason().alias("reason"), *extra)
    return where_computed(out, F.col("reason").isNotNull())
