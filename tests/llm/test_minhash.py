"""Documents with similar shingle sets against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from tests.llm.rows import ODD, SCHEMA, documents, sentences
from vaultkit.llm import minhash, queries


def plain_set(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [word for word in re.split(r"[\x20\x09-\x0D]+", lower) if word]
    return {tuple(words)} if len(words) == 1 else set(zip(words, words[1:]))


def expected(texts):
    sets = [plain_set(text) for text in texts]
    roots = list(range(len(sets)))
    links = [[j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 80 * len(a | b)] or [i] for i, a in enumerate(sets)]
    while True:
        lower = [min(roots[j] for j in near) for near in links]
        if lower == roots:
            return {i: (len(s), root, i == root) for i, (s, root) in enumerate(zip(sets, roots))}
        roots = lower


def changed(rng, text, words):
    parts = text.split()
    for at in rng.sample(range(len(parts)), words):
        parts[at] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(parts)


def test_query_equals_brute_force(spark, tmp_path):
    rng, base = random.Random(6), sentences(21, 8, 60)
    texts = [None, "", " ", "one", "One", "two words", "Two  words", "a a a a", "a a", "é one", "word " * 3_000] + base
    for text in base:
        far = text
        for _ in range(6):  # a chain: neighbours are similar, ends are not
            far = changed(rng, far, 2)
            texts.append(far)
        texts += [changed(rng, text, n) for n in (1, 2, 3, 4, 5, 6, 7)] + [text.upper()]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.similar_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected(texts)


def test_large_group_of_near_copies_is_one_component(spark):
    rng, (text, other) = random.Random(8), sentences(22, 2, 200)
    texts = [changed(rng, text, 6) for _ in range(400)] + [other]
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(documents(spark, texts)).collect()}
    assert found == {**dict.fromkeys(range(400), 0), 400: 400}


def test_few_pairs_are_compared_in_a_group_with_edited_members_that_link_to_none(spark, monkeypatch):
    rng, (text,) = random.Random(9), sentences(24, 1, 120)
    words = len(text.split())
    texts = [changed(rng, text, 1) for _ in range(150)] + [changed(rng, text, words // 11) for _ in range(60)]
    compared, confirmed = [], minhash.confirmed

    def counted(pairs, *others):
        compared.append(pairs.count())
        return confirmed(pairs, *others)

    monkeypatch.setattr(minhash, "confirmed", counted)
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: root for i, (_, root, _) in expected(texts).items()}
    assert len(set(found.values())) > 50 and max(compared) < 10 * len(texts)


def test_odd_sketches_never_differ_more_than_their_sets():
    pool = np.random.default_rng(3).integers(0, 2 ** 63, 3_000, np.uint64)
    for a, b in ((pool[:1_000], pool[40:1_040]), (pool[:5], pool[5:9]), (pool[:2_000], pool[1_000:]), (pool[:7], pool[:7])):
        differing = sum(int(word).bit_count() for word in (minhash.parity(a) ^ minhash.parity(b)).view(np.uint64))
        assert differing <= len(np.setxor1d(a, b)) and differing % 2 == len(np.setxor1d(a, b)) % 2


def test_rows_without_or_with_shared_ids(spark):
    one, two = sentences(23, 2)
    found = minhash.near_duplicates(documents(spark, [one, one, two, two, None, ODD[7]], ids=[None, 4, None, None, None, 4])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1)] * 3 + [(-1, 4), (4, 4), (4, 4)]


def test_signatures_estimate_similarity_and_do_not_depend_on_their_block():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2 ** 63, 3_000, np.uint64)
    sets = [pool[:2_000], pool[500:2_500], pool[:1], pool[:30], pool[10:40]]
    found = minhash.signatures(sets)
    assert all((minhash.signatures([s])[0] == row).all() for s, row in zip(sets, found))
    assert abs((found[0] == found[1]).mean() - 0.6) < 0.12 and abs((found[3] == found[4]).mean() - 0.5) < 0.12


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
