"""Credentials in documents, weighed by who owns the documents they occur in.

Patterns find candidates in the whole text.  Across the corpus, each candidate's
hash is counted by different repositories and owners.  One that several owners
have is a copied example; one with a single owner looks live.  Long mixed tokens
that no pattern names are reported only if they look live.  Values leave the
scan as hashes only.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.common import row_key, stored

# In the order in which spans with the same start are listed: pattern, group of the value, its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
HINTS = ("pass", "secret", "token", "api")
MIXED = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}")
KINDS = (*PATTERNS, "mixed")
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, hash of the value)`` of all candidates; ``kind`` is a place in ``KINDS``.

    Offsets count code points.  Matches of one kind do not overlap.  A mixed
    token needs a digit and letters of either case, and lies outside all other spans.
    """
    found, low = [], text.lower()
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        if kind == 0 and not any(hint in low for hint in HINTS):
            continue
        found += [(m.start(), kind, m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    named = [(start, end) for start, _, end, _ in found]
    for m in MIXED.finditer(text):
        value = m[0]
        if value.lower() != value != value.upper() and not any(a < m.end() and m.start() < b for a, b in named):
            found.append((m.start(), len(PATTERNS), m.end(), value))
    return sorted((start, kind, end, sha256(value.encode()).hexdigest()) for start, kind, end, value in found)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, owner: Column | None = None,
                 repository: Column | None = None, copied_by: int = 2) -> DataFrame:
    """Every row with its credentials.

    Columns: ``doc_id`` and ``spans``, an array of ``start``, ``kind`` (a place in
    ``KINDS``), ``end``, ``value`` (SHA-256), ``owners``, ``repositories`` and
    ``live``, sorted by start and kind.  A value is live if fewer than
    ``copied_by`` owners have it.  ``owner`` and ``repository`` default to the
    column ``source``; null is an owner of its own.  A null text has no spans.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([find_spans(text) for text in texts], dtype=object)

    owner = F.col("source") if owner is None else owner
    rows = docs.select(
        row_key(docs, id_col, text_col).alias("row_key"), F.col(id_col).alias("doc_id"), owner.cast("string").alias("owner"),
        (owner if repository is None else repository).cast("string").alias("repository"),
        spans(F.coalesce(F.col(text_col), F.lit(""))).alias("found"))
    rows = stored(rows, "candidates")
    each = rows.where(F.size("found") > 0).select("row_key", "owner", "repository", F.explode("found").alias("span"))
    owned = each.select(F.col("span.value").alias("value"), "owner", "repository").distinct().groupBy("value", "owner").agg(
        F.count(F.lit(1)).alias("repositories")).groupBy("value").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    judged = each.withColumn("value", F.col("span.value")).join(owned, "value").withColumn("live", F.col("owners") < copied_by)
    kept = judged.where(F.col("live") | (F.col("span.kind") < len(PATTERNS))).groupBy("row_key").agg(F.array_sort(F.collect_set(
        F.struct("span.start", "span.kind", "span.end", "value", "owners", "repositories", "live"))).alias("spans"))
    return rows.select("row_key", "doc_id").join(kept, "row_key", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(kept.schema["spans"].dataType)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")
