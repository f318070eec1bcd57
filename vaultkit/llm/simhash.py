"""Near duplicates by SimHash fingerprints, compared through pivot distances.

Documents with equal fingerprints are one node.  Two nodes link if their
fingerprints differ in few bits.  Such a pair agrees in some of the blocks that a
fingerprint is cut into, which brings it together in a join.  Each fingerprint
carries its precomputed distances to reference fingerprints, the pivots.  By the
triangle inequality a pair within the limit has nearly the same distances, so a
pair is discarded if they differ too much for any pivot; only the others are
compared bit by bit.  Linked nodes form components.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.common import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCKS = 6
SEED = 42
PIVOT_WORDS = 2  # each packs the distances to seven pivots, eight bits for each
LANES = 7
ONES = sum(1 << 8 * lane for lane in range(LANES))
HIGH = ONES << 7


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in over half of the XXH64 hashes of the text's shingles.

    ``A-Z`` count as lower case and words end at ASCII white space.  A text of
    fewer words than ``size`` is one shingle; one without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(size, len(words)))))
    hashes = np.fromiter((xxh64_intdigest(b" ".join(shingle), SEED) for shingle in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (as a signed 64-bit number) and ``raw``, a hash of the text as it is, of every row.

    Null texts have no words.
    """

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, size) for text in texts], np.uint64).view(np.int64))

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).alias("doc_id"), hashed(text).alias("fingerprint"), F.xxhash64(text_col).alias("raw"))


def pivot_table(bits: str) -> list[Column]:
    """Distances of a fingerprint to the pivots, packed into ``PIVOT_WORDS`` numbers."""
    pivots = np.random.default_rng(SEED).integers(-2 ** 63, 2 ** 63, (PIVOT_WORDS, LANES)).tolist()
    return [sum((F.shiftleft(F.bit_count(F.col(bits).bitwiseXOR(F.lit(pivot))).cast("bigint"), 8 * lane)
                 for lane, pivot in enumerate(row)), F.lit(0)).alias(f"pivots{i}") for i, row in enumerate(pivots)]


def _close(a: Column, b: Column, limit: int) -> Column:
    """Whether no packed distance of ``b`` exceeds that of ``a`` by more than ``limit``.

    Each lane of ``a`` gets its high bit and ``limit``; the bit is lost only
    where ``b`` is larger than that allows.
    """
    return (a.bitwiseOR(F.lit(HIGH)) + F.lit(limit * ONES) - b).bitwiseAND(F.lit(HIGH)) == F.lit(HIGH)


def links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints that differ in at most ``max_bits`` bits, each once.

    ``nodes`` has a column ``fingerprint`` without repeats.
    """
    edges = np.linspace(0, 64, BLOCKS + 1).astype(int).tolist()
    blocks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [sum(some) - (sum(some) >> 63 << 64) for some in combinations(blocks, BLOCKS - max_bits)]
    keyed = nodes.select("fingerprint", *pivot_table("fingerprint")).select("*", F.posexplode(
        F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks])).alias("part", "block"))
    a, b = keyed.alias("a"), keyed.alias("b")
    near = F.col("a.fingerprint") < F.col("b.fingerprint")
    for i in range(PIVOT_WORDS):
        one, other = F.col(f"a.pivots{i}"), F.col(f"b.pivots{i}")
        near = near & _close(one, other, max_bits) & _close(other, one, max_bits)
    exact = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    same_block = (F.col("a.part") == F.col("b.part")) & (F.col("a.block") == F.col("b.block"))
    return a.join(b, same_block & near & exact).select(
        F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes in pairs ``(a, b)``.

    In turn, every node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows, until each component is a star around its root.
    The number of rounds grows with the logarithm of the longest chain.
    """
    stars = stored(pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")), "stars")
    while True:
        both = stars.union(stars.select("root", "node")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("node"), F.col("m").alias("root")).distinct()
        large = stored(large, "stars")
        lowest = large.groupBy("node").agg(F.min("root").alias("m"))
        joined = large.join(lowest, "node")
        small = joined.where("root > m").select(F.col("root").alias("node"), F.col("m").alias("root")).union(
            joined.select("node", F.col("m").alias("root"))).distinct()
        after = stored(small, "stars")
        # A star forest has one root per node, and no root is a node.
        settled = after.groupBy("node").count().where("count > 1").isEmpty() and after.join(
            after.select(F.col("root").alias("node")), "node", "left_semi").isEmpty()
        stars = after
        if settled:
            return stars.union(stars.select("root", "root").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, size: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id that can be reached over links, a row's
    own included.  Rows without words all have fingerprint 0 and so are linked.
    Null ids are never the smallest; a component without ids has none.
    """
    return _grouped(docs, id_col, text_col, size=size, max_bits=max_bits).select("doc_id", "fingerprint", "component_id")


def _grouped(docs: DataFrame, id_col: str, text_col: str, *, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    rows = stored(fingerprints(docs, id_col, text_col, size), "fingerprints")
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "nodes")
    pairs = stored(links(nodes, max_bits), "links")
    rooted = nodes.join(components(pairs).withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    rooted = stored(rooted, "roots")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"), "components")
    return rows.join(named, "fingerprint")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of every component, that with the smallest id, with all its columns.

    Among rows with that id, or in a component without ids, the text with the
    smallest hash stays.  Rows equal in id and text stay or go together.
    """
    rows = stored(_grouped(docs, id_col, text_col, **options), "grouped")
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    several = rows.where(first).groupBy("root").agg(F.min("raw").alias("least"), F.max("raw").alias("most")).where("least < most")
    others = rows.where(first).join(several, "root").where("raw > least")
    gone = rows.where(~first).select("doc_id", "raw").union(others.select("doc_id", "raw")).toDF("_gone", "_raw")
    same = docs[id_col].eqNullSafe(gone["_gone"]) & (F.xxhash64(docs[text_col]) == gone["_raw"])
    return docs.join(gone, same, "left_anti")
