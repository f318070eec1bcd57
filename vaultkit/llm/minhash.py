"""Near duplicates by SuperMinHash signatures, confirmed on whole shingle sets.

A signature slot holds the smallest rank that an element of the set takes there.
An element's ranks in all slots are one random permutation plus random fractions,
so they are correlated, which lowers the variance of the estimated similarity.
Rank by rank, elements fill slots until none is empty: later ranks are larger, so
the work stops early.

Bands of slots bring similar sets together.  Documents with equal sets are one
node.  In a group of many near copies each node is first compared with one other,
then with a few members of the component that it shares bands with.  The nodes
left outside are compared with all nodes that also share one of their rarest
shingles, as every similar set does.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.common import stored
from vaultkit.llm.simhash import components

SHINGLE_WORDS = 2
SIMILARITY = 80  # per cent
BANDS, BAND_SLOTS = 50, 5
LEAST_BANDS = 3  # that a pair must share; one of similarity 0.8 shares fewer once in a million times
TURNS, TRIES = 2, 8  # comparisons of each node with a component that it may belong to, before all pairs left are compared
SLOTS = BANDS * BAND_SLOTS
PARITY_WORDS = 16  # of 64 bits
SEED = 42
BLOCK = 100_000  # elements whose ranks are drawn together
EMPTY = np.uint64(2 ** 64 - 1)


def shingle_set(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted XXH64 hashes of the different shingles of a text.

    ``A-Z`` count as lower case and words end at ASCII white space.  A text of
    fewer words than ``size`` is one shingle; one without words has none.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return np.array([], np.uint64)
    shingles = zip(*(words[i:] for i in range(min(size, len(words)))))
    return np.unique(np.fromiter((xxh64_intdigest(b" ".join(shingle), SEED) for shingle in shingles), np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads 64-bit numbers like random ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures (sets x slots) of sets that are not empty."""
    out = np.full((len(sets), slots), EMPTY)
    flat = out.reshape(-1)
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = None  # of the slots that each element has yet to take
    for rank in range(slots):
        drawn = mixed(elements + np.uint64(0x9E3779B97F4A7C15 * (rank + 1) % 2 ** 64))
        pick = (rank + ((drawn >> np.uint64(32)) * np.uint64(slots - rank) >> np.uint64(32)).astype(np.int64))
        row = np.arange(len(elements))
        slot = pick if order is None else order[row, pick].astype(np.int64)
        value = np.uint64(rank << 32) | (drawn & np.uint64(0xFFFFFFFF))
        np.minimum.at(flat, owner * slots + slot, value)
        going = (out == EMPTY).any(1)[owner]
        if not going.any():
            break
        if order is None:
            order, row = np.tile(np.arange(slots, dtype=np.uint16), (going.sum(), 1)), np.arange(going.sum())
            pick = pick[going]
            order[row, pick] = 0
        else:
            order[row, pick] = order[row, rank]
            order = order[going] if not going.all() else order
        elements, owner = elements[going], owner[going]
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature; different bands never share keys by design."""
    grouped = signature.reshape(len(signature), BANDS, BAND_SLOTS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), grouped.shape[:2])
    for i in range(BAND_SLOTS):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + grouped[:, :, i])
    return key.view(np.int64)


def describe(texts: list[bytes], size: int) -> pd.DataFrame:
    """Size, digest and band keys of the shingle sets of texts; an empty set has neither digest nor keys."""
    sets, keys = [shingle_set(text, size) for text in texts], [None] * len(texts)
    block, elements = [], 0
    for i, found in enumerate(sets):
        if len(found):
            block.append(i)
            elements += len(found)
        if block and (elements >= BLOCK or i == len(sets) - 1):
            for at, row in zip(block, band_keys(signatures([sets[k] for k in block]))):
                keys[at] = row
            block, elements = [], 0
    return pd.DataFrame({"n_shingles": [len(s) for s in sets], "bands": pd.Series(keys, dtype=object),
                         "digest": [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]})


def parity(elements: np.ndarray) -> np.ndarray:
    """An odd sketch of a set: a bit is 1 if an odd number of elements fall on it.  Sketches differ in no more bits than sets in elements."""
    odd = np.bincount((elements % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shared_bands(nodes: DataFrame) -> DataFrame:
    """``key``, ``node``, ``n_shingles`` and the smallest node (``lead``) for every band that several nodes have in common."""
    keyed = nodes.select(F.explode("bands").alias("key"), "node", "n_shingles")
    common = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("nodes"), F.min("node").alias("lead")).where("nodes > 1")
    return keyed.join(common.drop("nodes"), "key")


def undecided(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """``key``, ``node``, ``n_shingles``, ``root`` and the largest component (``main``) of bands with several components."""
    named = shared.join(roots, "node", "left").select("key", "node", "n_shingles", F.coalesce("root", "node").alias("root"))
    largest = named.groupBy("key", "root").agg(F.count(F.lit(1)).alias("nodes")).groupBy("key").agg(
        F.count(F.lit(1)).alias("roots"), F.max(F.struct("nodes", "root")).alias("largest")).where("roots > 1")
    return named.join(largest.select("key", F.col("largest.root").alias("main")), "key")


def voted(pairs: DataFrame, *by: str) -> DataFrame:
    """Pairs that share at least ``LEAST_BANDS`` bands, and how many (``votes``)."""
    return pairs.groupBy("a", "b", *by).agg(F.count(F.lit(1)).alias("votes")).where(F.col("votes") >= LEAST_BANDS)


def likeliest(pairs: DataFrame, *by: str) -> DataFrame:
    """For each node ``a`` the pair with the most votes."""
    best = pairs.groupBy("a", *by).agg(F.max(F.struct("votes", "b")).alias("best"))
    return best.select("a", F.col("best.b").alias("b")).distinct()


def some_across(bands: DataFrame, turn: int) -> DataFrame:
    """Each node outside the largest component of its bands, with up to ``TRIES`` nodes inside.

    Every try orders the nodes in another random way, in which the first one of a band stands for its component.
    """
    first = [F.min(F.struct(F.xxhash64("node", F.lit(turn * TRIES + i)).alias("place"), "node"))["node"] for i in range(TRIES)]
    inside = bands.where("root = main").groupBy("key").agg(F.array(*first).alias("inside"))
    tried = bands.where("root != main").join(inside, "key").select(F.col("node").alias("a"), F.posexplode("inside").alias("try", "b"))
    return likeliest(voted(tried, "try"), "try")


def rarest(sets: DataFrame, similarity: int) -> DataFrame:
    """``node``, ``n_shingles``, ``shingle`` and its ``place`` from 0 for the rarest shingles of each set.

    Two sets in the same order of shingles that have ``common`` in common also
    share one among the first ``n_shingles - common + 1`` of each.  So many are
    kept as a pair of ``similarity`` may need, without those of one set only.
    """
    each = sets.select("node", F.explode("shingles").alias("shingle"))
    counted = each.join(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")), "shingle")
    ordered = counted.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("ordered"))
    size = F.size("ordered")
    needed = F.ceil(similarity * size / 100).cast("int")
    first = ordered.select("node", size.alias("n_shingles"), F.posexplode(F.slice("ordered", 1, size - needed + 1)).alias("place", "one"))
    return first.where("one.times > 1").select("node", "n_shingles", "place", "one.shingle")


def all_across(bands: DataFrame, nodes: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Every pair of nodes in different components that may reach ``similarity`` and shares ``LEAST_BANDS`` bands.

    Members of a large group of near copies share bands with all others.  They
    meet here only over shingles that are rare in the group, such as those of a
    common edit, and only if their odd sketches allow it, so that few pairs are
    formed that do not link.
    """
    placed = bands.groupBy("node").agg(F.first("root").alias("root"), F.max(F.col("root") != F.col("main")).alias("outside"))
    members = sets.join(placed, "node").select("node", "shingles", "parity", "root", "outside")
    rare = stored(rarest(members, similarity).join(members.drop("shingles"), "node"), "rare-shingles")
    a, b = rare.where("outside").alias("a"), rare.alias("b")
    # Similar sets have at least similarity / (100 + similarity) of their summed sizes in common.
    total = F.col("a.n_shingles") + F.col("b.n_shingles")
    early = [similarity * total <= (100 + similarity) * (F.col(f"{side}.n_shingles") - F.col(f"{side}.place")) for side in "ab"]
    differing = sum((F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    alike = early[0] & early[1] & ((100 + similarity) * differing <= (100 - similarity) * total)
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.root") != F.col("b.root")) & alike)
    pairs = met.select(F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b")).distinct()
    one, other = nodes.select(F.col("node").alias("a"), F.col("bands").alias("bands_a")), nodes.select(
        F.col("node").alias("b"), F.col("bands").alias("bands_b"))
    return pairs.join(one, "a").join(other, "b").where(F.size(F.array_intersect("bands_a", "bands_b")) >= LEAST_BANDS).select("a", "b")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs whose whole sets reach ``similarity``."""
    sets = sets.select("node", "shingles")
    one, other = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    both = pairs.select("a", "b").join(one, "a").join(other, "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= similarity * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, size: int = SHINGLE_WORDS,
                    similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Documents link if their sets of ``size``-word shingles have at least
    ``similarity`` per cent in common (intersection over union).
    ``component_id`` is the smallest id that can be reached over links, a row's
    own included.  A row without words is linked with nothing.  Null ids are
    never the smallest; a component without ids has none.
    """

    @F.pandas_udf("n_shingles bigint, bands array<bigint>, digest binary")
    def described(texts: pd.Series) -> pd.DataFrame:
        return describe(list(texts), size)

    @F.pandas_udf("shingles array<bigint>, parity array<bigint>")
    def whole(texts: pd.Series) -> pd.DataFrame:
        found = [shingle_set(text, size) for text in texts]
        return pd.DataFrame({"shingles": pd.Series([s.view(np.int64) for s in found], dtype=object),
                             "parity": pd.Series([parity(s) for s in found], dtype=object)})

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), F.md5(text).alias("raw"), described(text).alias("set")).select(
        "doc_id", "raw", "set.*"), "shingle-sets")
    nodes = rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.min("raw").alias("raw"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands")).withColumn("node", F.monotonically_increasing_id())
    nodes = stored(nodes, "nodes")
    shared = stored(shared_bands(nodes), "bands")

    # Whole sets are needed for nodes that share a band only, from one document of each.
    wanted = nodes.join(shared.select("node").distinct(), "node", "left_semi").select("node", "raw")
    one_each = docs.select(F.md5(text).alias("raw"), text.alias("text")).join(wanted, "raw").dropDuplicates(["node"])
    sets = stored(one_each.select("node", whole("text").alias("set")).select("node", "set.*"), "sets")

    stars = voted(shared.where("node != lead").select(F.col("node").alias("a"), F.col("lead").alias("b")))
    links = stored(confirmed(likeliest(stars), sets, similarity), "links")
    roots = components(links)
    for turn in range(TURNS + 1):
        bands = stored(undecided(shared, roots), "undecided")
        if bands.isEmpty():
            break
        pairs = some_across(bands, turn) if turn < TURNS else all_across(bands, nodes, sets, similarity)
        links = stored(links.union(confirmed(pairs, sets, similarity)), "links")
        roots = components(links)

    rooted = nodes.select("digest", "node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("digest", "component_id", F.lit(True).alias("linked"))
    return rows.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
