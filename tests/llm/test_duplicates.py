"""Exact and near duplicates against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.rows import ODD, SCHEMA, documents, sentences
from vaultkit.llm import exact_dedup, simhash


def expected_copies(texts):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    groups = defaultdict(list)
    for i, text in enumerate(plain):
        groups[text].append(i)
    return {i: (groups[text][0], len(groups[text]), i == groups[text][0], sha256(text.encode()).hexdigest())
            for i, text in enumerate(plain)}


@pytest.mark.parametrize("options", [{}, {"key": lambda text: (F.length(text) % 3).cast("bigint"), "bucket_keys": 1}])
def test_copies_equal_brute_force_also_when_keys_collide(spark, options):
    texts = ODD + sentences(1, 40) * 2 + ["hot  text"] * 60 + ["hot\ntext"] * 40
    found = exact_dedup.find_copies(documents(spark, texts), **options).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected_copies(texts)
    assert len(found) == len(texts)


def test_kept_rows_have_all_columns_and_repeated_ids_stay_together(spark):
    docs = documents(spark, ["a", "a", "b", "b", None, ""], ids=[5, 5, 7, None, None, None])
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text or "") for r in kept.collect()) == [(-1, ""), (-1, ""), (5, "a"), (5, "a"), (7, "b")]


def test_overfull_buckets_split(spark):
    keys = spark.range(1000).select(F.xxhash64("id").alias("key"))
    slots, depth = exact_dedup.directory(keys, 50)
    sizes = keys.withColumn("slot", F.shiftrightunsigned("key", 64 - depth)).join(slots, "slot").groupBy("bucket").count().collect()
    assert sum(r["count"] for r in sizes) == 1000 and max(r["count"] for r in sizes) <= 50
    names = [r.bucket for r in sizes]
    assert not any(a != b and b.startswith(a) for a in names for b in names)


def test_every_text_is_filed_in_the_bucket_of_its_key(spark):
    texts = sentences(5, 300) + ["hot"] * 200 + ["a  b", "a b"]
    entries, index = exact_dedup.build_index(documents(spark, texts), bucket_keys=20)
    found = index.collect()
    assert len(found) == 302 and all(f"{r.key % 2 ** 64:064b}".startswith(r.bucket) and r.place == 1 for r in found)
    assert max(Counter(r.bucket for r in found).values()) <= 20
    assert {(r.bucket, r.key) for r in entries.collect()} == {(r.bucket, r.key) for r in found}


def test_only_repeated_keys_are_in_the_bitmap(spark):
    keys = spark.createDataFrame([(k,) for k in (5, 5, 70, -1, -1, 9)], "key bigint")
    bits = {r.word: r.bits for r in exact_dedup._repeated_keys(keys).collect()}
    assert bits == {0: 1 << 5, exact_dedup.BITMAP_WORDS - 1: -2 ** 63}


def plain_fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", words) if w]
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_components_equal_brute_force(spark):
    base = sentences(2, 12, 300)
    texts = ODD + base + [" ".join(text.split()[i:]) for text in base for i in range(1, 8)] + ["Hot text here"] * 30
    prints = [plain_fingerprint(text) for text in texts]
    roots = list(range(len(texts)))
    while True:
        lower = [min(roots[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2) for a in prints]
        if lower == roots:
            break
        roots = lower
    found = simhash.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in found} == dict(enumerate(zip(prints, roots)))
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots))


def test_near_copies_without_or_with_shared_ids(spark):
    one, two, clean = sentences(11, 3, 50)
    texts = [one, one.upper(), two, two.upper(), clean]
    kept = simhash.drop_near_duplicates(documents(spark, texts, ids=[None, None, 1, 2, 2])).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, one), (1, two), (2, clean)]


def test_long_chains_become_one_component(spark):
    pairs = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a bigint, b bigint")
    found = {r.node: r.root for r in simhash.components(pairs).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_links_miss_no_pair(spark):
    import random

    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(20)}
    for value in list(values):
        values |= {value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(15)}
    values = sorted(v - (v >> 63 << 64) for v in values)
    expected = {(a, b) for a in values for b in values if a < b and (a % 2 ** 64 ^ b % 2 ** 64).bit_count() <= 2}
    nodes = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    assert {tuple(r) for r in simhash.links(nodes).collect()} == expected


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.find_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == simhash.drop_near_duplicates(empty).count() == 0
