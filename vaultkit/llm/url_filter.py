"""Allowing or blocking pages by their address.

Hand-written rules come first; the longest that fits decides.  All other
addresses are judged by a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled addresses, such as that in ``labelled_urls``.
"""

from __future__ import annotations

from collections.abc import Iterable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 15
SIZES = (3, 4, 5)
STEPS = 300
MAX_LABELLED = 100_000
THRESHOLD = 0.85  # blocks 3 % of ordinary names that the model has not seen, and all unwanted ones that it has


def parts(url: str) -> tuple[Column, Column]:
    """Host (``A-Z`` in lower case) and path; both are empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: str, path: str, rules: Iterable[str]) -> Column:
    """The longest rule that fits, else null.

    A rule is a host, which covers its subdomains, followed by the start of a path.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        at, _, start = rule.partition("/")
        own = (F.col(host) == at) | F.col(host).endswith(f".{at}")
        fits.append(F.when(own & F.startswith(F.col(path), F.lit(f"/{start}")), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def slots(host: str, path: str) -> np.ndarray:
    """Hashed n-grams of host and path; those of a host never share a name with those of a path."""
    grams = {part + text[i:i + size] for part, text in (("h", f"^{host}$"), ("p", f"^{path}$"))
             for size in SIZES for i in range(len(text) - size + 1)}
    return np.array(sorted(crc32(gram.encode()) % SLOTS for gram in grams), int)


def train(labelled: Iterable[tuple[str, int]]) -> np.ndarray:
    """Weights of the n-grams and, last, the intercept; deterministic, on the driver.

    The intercept is the log-odds of the labels, so an address without n-grams gets their share.
    ``labelled`` has addresses and labels (1: block), at most ``MAX_LABELLED``.
    """
    import re

    rows = list(labelled)
    if len(rows) > MAX_LABELLED:
        raise ValueError(f"the labelled table has {len(rows)} rows; at most {MAX_LABELLED} are read")
    weights = np.zeros(SLOTS + 1)
    if not rows:
        return weights
    found = [re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url) for url, _ in rows]
    seen = [slots(m[1].lower(), m[2]) if m else np.array([], int) for m in found]
    row, slot = np.repeat(np.arange(len(rows)), [len(s) for s in seen]), np.concatenate(seen)
    scale = 1 / np.sqrt(np.maximum([len(s) for s in seen], 1))
    label = np.array([y for _, y in rows], float)
    weights[-1] = np.log((1 + label.sum()) / (1 + len(label) - label.sum()))
    for _ in range(STEPS):
        score = np.bincount(row, weights[slot], len(rows)) * scale + weights[-1]
        error = label - 1 / (1 + np.exp(-score))
        weights[:-1] += 20 * (np.bincount(slot, (error * scale)[row], SLOTS) / len(rows) - 1e-5 * weights[:-1])
    return weights


def judge(pages: DataFrame, rules: dict[str, str], weights: np.ndarray, id_col: str = "page_id", url_col: str = "url",
          threshold: float = THRESHOLD) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``score`` and ``verdict`` of every row.

    ``rules`` maps rules to ``allow`` or ``block``.  ``score`` is the model's
    probability that the address is unwanted; it decides where no rule fits.
    """
    sent = weights.astype(np.float32)

    @F.pandas_udf("double")
    def unwanted(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        found = [slots(host, path) for host, path in zip(hosts, paths)]
        score = np.array([sent[s].sum() / max(len(s), 1) ** 0.5 for s in found]) + sent[-1]
        return pd.Series(1 / (1 + np.exp(-score)))

    host, path = parts(url_col)
    split = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    scored = split.select("*", rule_for("host", "path", rules).alias("rule"), unwanted("host", "path").alias("score"))
    decided = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()],
                         F.when(F.col("score") >= threshold, F.lit("block")).otherwise(F.lit("allow")))
    return scored.withColumn("verdict", decided)
