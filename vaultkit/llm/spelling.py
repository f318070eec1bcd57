"""Spelling variants: words one edit apart, and the frequent form of each rare one.

Letters are hashed to a few symbols, which makes all words that are one edit apart
equal or one edit apart in their reduced form too.  The neighbourhood of a reduced
word, all that one edit can make of it, is small, as there are few symbols.  It is
joined with the reduced vocabulary, and the pairs found are verified on the words
themselves.  Each edit is tried from one of its two sides.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.common import stored

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH, MIN_COUNT = 7, 2
RATIO = 10  # how many times as frequent a form must be
SYMBOLS = 8
BASE = 0x9E3779B97F4A7C15  # of the numbers that stand for reduced words; any large odd number will do
MAX_REDUCED = 40  # the neighbourhoods of longer words are too large; their halves are compared


def count_words(docs: DataFrame, text_col: str = "text", *, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences, of all words of at least ``min_length`` letters that occur ``min_count`` times.

    A word is a maximal run of Latin letters; only ``A-Z`` are put in lower case.  A null text has no words.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{min_length},}}"), 0)
    words = docs.select(F.explode(runs).alias("word")).select(F.when(
        F.octet_length("word") == F.length("word"), F.lower("word")).otherwise(F.translate("word", UPPER, LOWER)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def reduced_keys(words: list[str]) -> list[np.ndarray]:
    """For each word its reduced form, then all forms made by one deletion or by raising one symbol, as 64-bit numbers.

    A form is the value of its symbols as digits.  The other half of a
    neighbourhood, insertions and lowered symbols, is what makes the other word
    of a pair reach this one.
    """
    out: list[np.ndarray] = [np.array([], np.int64)] * len(words)
    sizes = np.array([len(word) for word in words])
    for size in np.unique(sizes):
        some = np.flatnonzero(sizes == size)
        letters = np.frombuffer("".join(words[i] for i in some).encode("utf-32-le"), "<u4").reshape(-1, size)
        symbols = (letters % SYMBOLS + 1).astype(np.uint64)
        place = np.array([pow(BASE, int(size) - 1 - i, 2 ** 64) for i in range(size)], np.uint64)
        own = (symbols * place).sum(1, dtype=np.uint64)
        before = np.zeros(symbols.shape, np.uint64)  # the value of the symbols before each one, one place lower
        before[:, 1:] = np.cumsum(symbols * np.append(place[1:], np.uint64(0)), axis=1, dtype=np.uint64)[:, :-1]
        after = own[:, None] - np.cumsum(symbols * place, axis=1, dtype=np.uint64)
        deleted = before + after
        new = np.ones(symbols.shape, bool)
        new[:, 1:] = symbols[:, 1:] != symbols[:, :-1]  # deleting either of two equal symbols gives the same form
        raised = [own[:, None] + np.uint64(step) * place for step in range(1, SYMBOLS)]
        fits = [symbols + np.uint64(step) <= SYMBOLS for step in range(1, SYMBOLS)]
        keys = np.hstack([own[:, None], deleted, *raised]).view(np.int64)
        kept = np.hstack([np.ones((len(some), 1), bool), new, *fits])
        for i, row, mask in zip(some, keys, kept):
            out[i] = row[mask]
    return out


def halves(word: str) -> Column:
    """Keys that long words share if they are one edit apart: one edit leaves the first or the last half as it is.

    The halves are those of the shorter word, so each word has them for its own length and for one letter less.
    """
    size = F.length(word)
    keys = []
    for less in (0, 1):
        short, middle = size - less, F.floor((size - less) / 2).cast("int")
        keys += [F.xxhash64(F.lit("first"), short, F.substring(word, F.lit(1), middle)),
                 F.xxhash64(F.lit("last"), short, F.substring(word, size - (short - middle) + 1, size))]
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """Ordered pairs ``word``, ``near`` that differ by exactly one edit, with the columns ``n`` and ``near_n``."""

    @F.pandas_udf("array<bigint>")
    def around(texts: pd.Series) -> pd.Series:
        return pd.Series(reduced_keys(list(texts)), dtype=object)

    short = words.where(F.length("word") <= MAX_REDUCED).select("word", "n", around("word").alias("keys"))
    edited = short.select("word", "n", F.posexplode("keys").alias("place", "key"))
    vocabulary = short.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("keys")[0].alias("key"))
    near = edited.join(vocabulary, "key").where("place > 0 or word < near").select("word", "n", "near", "near_n")
    long = words.where(F.length("word") >= MAX_REDUCED).select("word", "n", F.explode(halves("word")).alias("key"))
    beyond = long.join(long.toDF("near", "near_n", "key"), "key").where(
        (F.greatest(F.length("word"), F.length("near")) > MAX_REDUCED) & (F.col("word") < F.col("near")))
    one_edit = F.levenshtein("word", "near", 1) == 1
    pairs = near.where(one_edit).union(beyond.select(*near.columns).where(one_edit).distinct())
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def spelling_variants(words: DataFrame, *, ratio: int = RATIO) -> DataFrame:
    """For every word: how many words are one edit away, its form, and the root that forms lead to.

    ``words`` has different words and their counts ``n``.  Columns: ``word``,
    ``n``, ``n_near``, ``form``, ``form_n`` and ``root``.  The form is the most
    frequent near word (of equally frequent ones the first in code-point order),
    if it is ``ratio`` times as frequent as the word; else null.  A word without
    a form is its own root.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form_n = -F.col("best.less")
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form_n >= ratio * F.col("n"), F.col("best.near")).alias("form"),
        F.when(form_n >= ratio * F.col("n"), form_n).alias("form_n"))
    judged = stored(judged, "forms")
    # Counts grow by the ratio from form to form, which bounds the way to the root; each round doubles the steps.
    most = judged.agg(F.max("form_n")).first()[0] or 1
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(2, math.log(most, ratio) + 1)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")), "roots")
    return judged.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
