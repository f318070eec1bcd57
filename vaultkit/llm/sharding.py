"""Balanced shards by vector bin packing.

Bytes, tokens and rows are balanced together.  Equal texts form a group and go
to one shard.  Small groups are packed in bundles, so that the plan stays small;
a group above a 64th of a shard is placed by itself.  The largest parts are placed
first, each where the dot product of its sizes with the remaining capacity is
highest.  A group is split by document only if no shard can hold it, or if the
shards would be uneven otherwise; then the largest groups are split first.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.common import number_within, stored

SHARDS = 8
BUNDLES = 4096
LARGE = 1 / 64  # share of a shard above which a group is placed by itself
SPLITS = 64
SIZES = ("size", "tokens", "rows")
UNEVEN = np.array([0.05, 0.1, 0.1])  # by what share a shard may exceed its part of each size before groups are split


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each bundle; ``sizes`` has a row for each bundle and a column for each resource.

    All resources count as shares of one shard's capacity.  A bundle goes where
    its dot product with the residual capacity is highest.
    """
    share = sizes / np.maximum(sizes.sum(0), 1) * shards
    left, out = np.ones((shards, sizes.shape[1])), np.zeros(len(sizes), int)
    for i in np.argsort(-share.max(1), kind="stable"):
        out[i] = np.argmax(left @ share[i])
        left[out[i]] -= share[i]
    return out


def divide(sizes: np.ndarray, group: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each part, and whether its group was split.

    ``sizes`` has a row for each part.  Parts with the same ``group`` (0 or above)
    stay together unless the group is split; those with -1 stand alone.
    """
    share = sizes / np.maximum(sizes.sum(0), 1) * shards
    whole = np.zeros((group.max(initial=-1) + 1, sizes.shape[1]))
    np.add.at(whole, group[group >= 0], share[group >= 0])
    largest, plans = np.argsort(-whole.max(1), kind="stable"), []
    count = int((whole.max(1) > 1).sum())
    while True:
        split = np.isin(group, [-1, *largest[:count]])
        units = np.where(split, len(whole) + np.arange(len(group)), group)
        names, unit = np.unique(units, return_inverse=True)
        total = np.zeros((len(names), sizes.shape[1]))
        np.add.at(total, unit, sizes)
        shard = place(total, shards)[unit]
        filled = np.zeros((shards, sizes.shape[1]))
        np.add.at(filled, shard, share)
        plans.append((((filled - 1) / UNEVEN).max(), shard, split))
        if count >= len(whole) or plans[-1][0] <= 1:
            break
        count = min(max(1, 2 * count), len(whole))
    best = min(excess for excess, _, _ in plans)  # splitting may not help, as with one huge document
    return next((shard, split) for excess, shard, split in plans if excess <= max(best, 0) + 1)


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """Columns ``doc_id``, ``size``, ``tokens``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 1 for its end, ``tokens`` the
    number of its parts between white space; a null text counts as empty.  ``slot`` numbers the rows of
    a shard from 0 without gaps, in a fixed, shuffled order.  Rows with equal texts
    share a shard, unless no shard can hold them or the shards would be uneven.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "doc_id", (F.octet_length("text") + 1).cast("bigint").alias("size"),
        F.size(F.split("text", r"[\x20\x09-\x0D]+")).cast("bigint").alias("tokens"), F.crc32("text").alias("text_crc32"),
        F.xxhash64("text").alias("group"), F.pmod(F.xxhash64("doc_id"), F.lit(SPLITS)).alias("split"))
    rows = stored(rows.withColumn("bundle", F.pmod("group", F.lit(BUNDLES))), "sizes")
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    whole = rows.groupBy("bundle").agg(*sums).toPandas()  # at most BUNDLES rows
    room = whole[list(SIZES)].sum() / shards
    # Only a large bundle can hold a large group.  Of those there are at most 64 a shard for each resource.
    full = whole.bundle[(whole[list(SIZES)] > LARGE * room).any(axis=1)].tolist()
    above = [F.col(name) > float(LARGE * room[name]) for name in SIZES]
    large = rows.where(F.col("bundle").isin(full)).groupBy("group").agg(*sums).where(above[0] | above[1] | above[2])
    alone = spark.createDataFrame(large.select("group").toPandas(), "group bigint").withColumn("alone", F.lit(True))
    rows = rows.join(F.broadcast(alone), "group", "left").withColumns({
        "bundle": F.when(F.col("alone"), F.col("group")).otherwise(F.col("bundle")),
        "split": F.when(F.col("alone"), F.col("split")).otherwise(-1)})
    parts = rows.groupBy("bundle", "split").agg(*sums).orderBy("bundle", "split").toPandas()
    group = np.full(len(parts), -1)
    group[parts.split >= 0] = np.unique(parts.bundle[parts.split >= 0], return_inverse=True)[1]
    parts["shard"], _ = divide(parts[list(SIZES)].to_numpy(float), group, shards)
    plan = spark.createDataFrame(parts[["bundle", "split", "shard"]], "bundle bigint, split bigint, shard int")
    placed = rows.join(F.broadcast(plan), ["bundle", "split"]).select("doc_id", "size", "tokens", "text_crc32", "shard")
    return number_within(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
