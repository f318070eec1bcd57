"""Exact duplicates through an extendible-hash index kept in shared files.

Texts are compared after every run of ASCII white space has become one space.
The index has one entry per different text.  Its directory is addressed by the
leading bits of a 64-bit key: as long as a bucket holds too many keys, the
directory doubles and the bucket splits by one more bit.  The directory sends
each text to its bucket, where texts that share a key are chained and told apart
by their bytes; rows find their entry the same way.  The index is written in
ranges of bucket and key.

Texts whose key occurs once are not moved.  A bitmap of fixed size tells them
from the others; with tens of millions of repeated keys it fills up, and then
most texts move.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultkit.llm.common import stored

# Runs of ASCII white space, except for a single space, which stays as it is.
SPACES = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
BUCKET_KEYS = 50_000
MAX_DEPTH = 24
BITMAP_WORDS = 1 << 18


def normalised(text: str) -> Column:
    """The text as it is compared; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, " ")


def directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> tuple[DataFrame, int]:
    """Buckets of an extendible hash over the column ``key``: ``(slot, bucket)`` rows and the depth.

    A slot is one value of the ``depth`` leading bits.  ``bucket`` holds the
    leading bits that its keys share, as text.  Every bucket has at most
    ``bucket_keys`` keys, unless the directory has reached ``MAX_DEPTH``.
    """
    depth = min(MAX_DEPTH, max(1, math.ceil(math.log2(max(1, keys.count()) / bucket_keys)) + 3))
    slots = keys.groupBy(F.shiftrightunsigned("key", 64 - depth).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits")).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(slot, {depth} - bits)"))
    fitting = levels.groupBy("bits", "prefix").agg(F.sum("n").alias("n")).where(
        (F.col("n") <= bucket_keys) | (F.col("bits") == depth))
    bits = levels.join(fitting.drop("n"), ["bits", "prefix"], "left_semi").groupBy("slot").agg(F.min("bits").alias("bits"))
    return bits.select("slot", F.expr(f"left(lpad(bin(slot), {depth}, '0'), bits)").alias("bucket")), depth


def _repeated_keys(keys: DataFrame) -> DataFrame:
    """A bitmap of the keys that occur more than once: ``word`` and ``bits``, at most ``BITMAP_WORDS`` rows.

    Keys that share a bit with a repeated one count as repeated too.
    """
    word, bit = _bit("key")
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").groupBy(word.alias("word")).agg(
        F.bit_or(bit).alias("bits"))


def _bit(key: str) -> tuple[Column, Column]:
    """The word of the bitmap that holds a key's bit, and the bit."""
    return F.shiftrightunsigned(key, 6) % BITMAP_WORDS, F.expr(f"shiftleft(1L, cast({key} & 63 AS int))")


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                key=F.xxhash64, bucket_keys: int = BUCKET_KEYS) -> tuple[DataFrame, DataFrame]:
    """Index the texts of ``docs``; returns ``(entries, index)``.

    ``entries`` has each row's ``doc_id``, ``raw`` (a hash of the text as it is), ``bucket``, ``key`` and ``text_sha256``.
    ``index`` has one row per different text: ``bucket``, ``key``, ``place`` in
    the chain of texts with that key, ``text_sha256``, ``keep_id`` (the smallest
    id) and ``group_size``.  ``key`` maps a text column to a 64-bit number.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("raw"), normalised(text_col).alias("text"))
    entries = stored(rows.select("doc_id", "raw", key("text").alias("key"), F.sha2("text", 256).alias("text_sha256")), "text-keys")
    slots, depth = directory(entries.select("key").distinct(), bucket_keys)
    slots = stored(slots, "text-directory")
    bitmap = F.broadcast(stored(_repeated_keys(entries), "text-bitmap"))
    word, bit = _bit("key")
    marked = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))

    def in_bucket(keyed: DataFrame) -> DataFrame:
        return keyed.withColumn("slot", F.shiftrightunsigned("key", 64 - depth)).join(slots, "slot").drop("slot")

    entries = in_bucket(entries)
    alone = entries.join(bitmap, word == F.col("word"), "left").where(~marked).select(
        "bucket", "key", "text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    # Texts whose key repeats go to their bucket.  Grouping by the text itself compares the bytes, first where the copies lie.
    moved = rows.select("doc_id", key("text").alias("key"), "text").join(bitmap, word == F.col("word")).where(marked)
    compared = in_bucket(moved).groupBy("bucket", "key", "text").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).select(
        "bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    chained = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    index = alone.unionByName(compared).repartitionByRange("bucket", "key").select(
        "bucket", "key", F.row_number().over(chained).alias("place"), "text_sha256", "keep_id", "group_size")
    return entries, stored(index, "text-index")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """For every row: which row of its group of equal texts stays.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    The row with the smallest id stays.  Rows that share an id are one document,
    so they stay or go together.  A row without an id goes if a copy has one;
    if none has, all stay.  Other columns of ``docs`` are ignored.
    """
    return _judged(docs, id_col, text_col, **options).drop("raw")


def _judged(docs: DataFrame, id_col: str, text_col: str, **options) -> DataFrame:
    entries, index = build_index(docs, id_col, text_col, **options)
    return entries.join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "raw")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`find_copies` keeps, with all their columns."""
    gone = _judged(docs, id_col, text_col, **options).where(~F.col("kept")).select(
        F.col("doc_id").alias("_gone"), F.col("raw").alias("_raw"))
    same = docs[id_col].eqNullSafe(gone["_gone"]) & (F.xxhash64(docs[text_col]) == gone["_raw"])
    return docs.join(gone, same, "left_anti")
