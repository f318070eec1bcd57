"""Places in sequences and shards: nothing lost, no gaps, near the least number."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.rows import ODD, SCHEMA, documents, sentences
from vaultkit.llm import packing, sharding


def best_fit(counts, capacity):
    """How many sequences best-fit decreasing fills when it places one piece after the other."""
    room = []
    for length in sorted((length for length, n in counts.items() for _ in range(n)), reverse=True):
        fitting = [(r, i) for i, r in enumerate(room) if r >= length]
        if fitting:
            room[min(fitting)[1]] -= length
        else:
            room.append(capacity - length)
    return len(room)


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 50), min_size=1), st.just(32))
def test_plan_places_every_rank_without_gaps(counts, capacity):
    filled, ranks = defaultdict(list), defaultdict(list)
    for length, first, last, sequences, start, offset in packing.plan_best_fit(counts, capacity):
        for rank in range(first, last + 1):
            ranks[length].append(rank)
            turn = rank - first
            filled[start + turn % sequences].append((offset + turn // sequences * length, length))
    assert {length: sorted(r) for length, r in ranks.items()} == {length: list(range(n)) for length, n in counts.items()}
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(filled) <= best_fit(counts, capacity)


def test_packed_tokens_give_back_every_text(spark):
    texts = ODD + sentences(6, 30) + ["<|endoftext|> it's ½ ² ok\u2003  x", "a <|endoftext|> b", "東京 <|endoftext|><|endoftext|>\n"]
    found = defaultdict(list)
    places = defaultdict(int)
    for r in packing.pack_documents(documents(spark, texts), capacity=256).collect():
        assert r.length == len(r.ids) // 4 <= 256 and r.offset + r.length <= 256
        found[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        places[r.sequence_id] = max(places[r.sequence_id], r.offset + r.length)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        pieces = sorted(found[i])
        joined = [token for _, _, ids in pieces for token in ids]
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
        assert [piece for piece, _, _ in pieces] == list(range(len(pieces)))
        assert [start for _, start, _ in pieces] == [sum(len(ids) for _, _, ids in pieces[:k]) for k in range(len(pieces))]
        assert all(len(ids) == 256 for _, _, ids in pieces[1:])
    assert sum(places.values()) == sum(len(ids) for pieces in found.values() for _, _, ids in pieces)


def test_shards_are_balanced_although_one_text_fills_a_third(spark):
    texts = sentences(7, 400) + ["the same text again and again " * 5] * 200 + ODD[:5]
    rows = sharding.assign_shards(documents(spark, texts), shards=4).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts)))
    assert [rows["size"][rows.doc_id == i].item() for i in (0, 400, 600)] == [len(texts[0]) + 1, 151, 1]
    by = rows.groupby("shard")
    assert by["size"].sum().max() <= 1.05 * by["size"].sum().min() and by.size().max() <= 1.1 * by.size().min()
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in by)
    others = rows[rows.doc_id < 400].assign(text=lambda d: d.doc_id.map(texts.__getitem__))
    assert (others.groupby("text").shard.nunique() == 1).all()


def test_copies_share_a_shard_if_it_can_hold_them(spark):
    texts = sentences(8, 100) * 3 + ["a text with many copies " * 10] * 50 + sentences(9, 100)
    rows = sharding.assign_shards(documents(spark, texts), shards=4).toPandas()
    assert len(rows) == len(texts)
    assert (rows.assign(text=rows.doc_id.map(texts.__getitem__)).groupby("text").shard.nunique() == 1).all()
    assert rows.groupby("shard")["size"].sum().max() <= 1.1 * rows.groupby("shard")["size"].sum().min()


def test_large_groups_are_split_where_they_leave_shards_uneven(spark):
    texts = [text for text in sentences(10, 13) for _ in range(60)] + sentences(11, 20)
    rows = sharding.assign_shards(documents(spark, texts), shards=8).toPandas()
    by = rows.groupby("shard")
    assert by["size"].sum().max() <= 1.05 * rows["size"].sum() / 8 and by.size().max() <= 1.05 * len(texts) / 8
    assert by["size"].sum().min() >= 0.95 * rows["size"].sum() / 8


def test_groups_stay_whole_where_splitting_does_not_help():
    sizes = np.array([[90.0] * 3, [5.0] * 3, [5.0] * 3, [3.0] * 3, [3.0] * 3])  # one document holds most bytes
    shard, split = sharding.divide(sizes, np.array([-1, 0, 0, 1, 1]), 2)
    assert shard[1] == shard[2] and shard[3] == shard[4] and split.tolist() == [True, False, False, False, False]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(empty).count() == sharding.assign_shards(empty).count() == 0
