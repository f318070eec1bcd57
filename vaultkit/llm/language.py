"""Language of web pages by Bayesian fusion of evidence.

Four kinds of evidence are combined: the likelihood of the visible text under
character trigram models, the language that the markup declares, the suffix of
the address, and what the other pages of the host are written in.  Host priors
come from grouped sums and are smoothed level by level: a host leans on its
domain, a domain on its suffix, and a suffix on all pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.common import stored
from vaultkit.llm.url_filter import parts

SLOTS = 1 << 14
TRAINING_DOCUMENTS = 500  # for each language
TEXT_WEIGHT = 40  # a text counts as much as this many independent trigrams at most
DECLARED = 0.8  # how often the declared language is right
SMOOTHING = 5.0  # pages that the level above counts as
# An unclosed script or comment runs to the end, and a tag ends before the next one, so no text is searched twice.
MARKUP = r"(?is)<(script|style)\b.*?(?:</\1[^<>]*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
DECLARATION = r"(?is)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]+)"


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of the text in lower case; digits and white space count as spaces."""
    data = np.frombuffer(" ".join(text.lower().translate(NO_DIGITS).split()).encode(), np.uint8).astype(np.int64)
    return (data[:-2] * 961 + data[1:-1] * 31 * 7 + data[2:]) * 2654435761 % 2 ** 32 >> 18


NO_DIGITS = str.maketrans("0123456789", " " * 10)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", *,
          max_documents: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """Log-probabilities of trigrams by language, from at most ``max_documents`` different documents of each language.

    Hashes deal a language's documents into ``max_documents`` slots, and the smallest hash of each slot is taken, so
    every language is learned, however rare it is.
    """
    known = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null").withColumn("hash", F.xxhash64("doc_id", "text"))
    taken = known.groupBy("lang", F.pmod("hash", F.lit(max_documents)).alias("slot")).agg(F.min("hash").alias("hash"))
    sample = known.join(F.broadcast(taken.drop("slot")), ["lang", "hash"], "left_semi").dropDuplicates(["lang", "hash"]).select(
        "lang", "text").repartition(8)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                sums[lang] = sums.get(lang, 0) + np.bincount(trigrams(text), minlength=SLOTS)
        yield pd.DataFrame({"lang": list(sums), "counts": [c.astype(np.int64).tobytes() for c in sums.values()]})

    totals: dict[str, np.ndarray] = {}
    for r in sample.mapInPandas(counted, "lang string, counts binary").collect():  # at most 8 rows for each language
        totals[r["lang"]] = totals.get(r["lang"], 0) + np.frombuffer(r["counts"], np.int64)
    return {lang: np.log((totals[lang] + 0.5) / (totals[lang] + 0.5).sum()) for lang in sorted(totals)}


def _normalised(values: list[Column]) -> list[Column]:
    total = sum(values[1:], values[0])
    return [value / total for value in values]


def identify(pages: DataFrame, model: dict[str, np.ndarray], id_col: str = "page_id", url_col: str = "url",
             html_col: str = "html") -> DataFrame:
    """The most probable language of every row.

    Columns: ``page_id``, ``lang``, ``probability``, ``text_lang`` (by the text
    alone), ``declared_lang`` and ``host``.  Missing evidence is left out; a page
    without any gets the most common language.  Ties go to the first language in
    alphabetical order.  Without a trained language, ``lang`` is null.
    """
    langs = list(model)
    if not langs:
        host, _ = parts(url_col)
        return pages.select(F.col(id_col).alias("page_id"), *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("lang", "string"), ("probability", "double"), ("text_lang", "string"))],
            F.lit(None).cast("string").alias("declared_lang"), host.alias("host"))
    table = np.stack([model[lang] for lang in langs], axis=1).astype(np.float32)

    @F.pandas_udf("array<double>")
    def likelihoods(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            found = trigrams(text)
            score = table[found].sum(0, dtype=float) * min(1, TEXT_WEIGHT / max(len(found), 1))
            score = np.exp(score - score.max())
            out.append(score / score.sum())
        return pd.Series(out, dtype=object)

    html = F.coalesce(F.col(html_col), F.lit(""))
    host, _ = parts(url_col)
    read = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), F.lower(F.regexp_extract(html, DECLARATION, 1)).alias("declared_lang"),
                        likelihoods(F.regexp_replace(html, MARKUP, " ")).alias("text"))
    declared = [F.when(~F.col("declared_lang").isin(langs), 1.0).when(F.col("declared_lang") == lang, DECLARED).otherwise(
        (1 - DECLARED) / max(len(langs) - 1, 1)) for lang in langs]
    own = [f"own{i}" for i in range(len(langs))]
    first = read.select("page_id", "host", "declared_lang", "text", *[
        (F.col("text")[i] * declared[i]).alias(f"w{i}") for i in range(len(langs))])
    shares = _normalised([F.col(f"w{i}") for i in range(len(langs))])
    first = stored(first.select(
        "page_id", "host", "declared_lang", "text", *[share.alias(name) for share, name in zip(shares, own)]), "evidence")

    # Sums for each host, then for each domain, suffix and all pages.
    levels = first.groupBy("host").agg(F.count(F.lit(1)).alias("n0"), *[F.sum(c).alias(f"{c}_0") for c in own])
    levels = levels.withColumn("k1", F.substring_index("host", ".", -2)).withColumn("k2", F.substring_index("host", ".", -1))
    for level in (1, 2):
        above = levels.groupBy(f"k{level}").agg(F.sum("n0").alias(f"n{level}"), *[F.sum(f"{c}_0").alias(f"{c}_{level}") for c in own])
        levels = levels.join(above, f"k{level}")
    whole = first.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in own]).first()  # one row
    prior = [F.lit(((whole[c] or 0) + 1) / (whole["n"] + len(langs))) for c in own]
    for level in (2, 1):
        prior = [(F.col(f"{c}_{level}") + SMOOTHING * p) / (F.col(f"n{level}") + SMOOTHING) for c, p in zip(own, prior)]
    priors = levels.select("host", F.col("n0").alias("pages"), *[F.col(f"{c}_0").alias(f"{c}_sum") for c in own],
                           *[p.alias(f"{c}_prior") for c, p in zip(own, prior)])
    priors = stored(priors, "host-priors")  # a table of its own, so that Spark can split the join on a large host
    # A page's own share is taken out of its host's sum, so that it does not count twice.
    fused = [F.col(c) * (F.col(f"{c}_sum") - F.col(c) + SMOOTHING * F.col(f"{c}_prior")) / (F.col("pages") - 1 + SMOOTHING) for c in own]
    fused = first.join(priors, "host").select("page_id", "declared_lang", "text", "host", F.array(*fused).alias("weights"))
    names, best = F.array(*map(F.lit, langs)), F.array_max("weights")
    return fused.select(
        "page_id", names[F.array_position("weights", best).cast("int") - 1].alias("lang"),
        (best / F.aggregate("weights", F.lit(0.0), lambda a, b: a + b)).alias("probability"),
        names[F.array_position("text", F.array_max("text")).cast("int") - 1].alias("text_lang"),
        F.when(F.col("declared_lang") != "", F.col("declared_lang")).alias("declared_lang"), "host")
