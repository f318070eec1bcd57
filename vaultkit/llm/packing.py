"""Packing token sequences of fixed capacity with as few sequences as possible.

Best-fit packing is planned over a histogram of lengths, not over documents: the
plan says how many pieces of each length go to which place of which sequences.
Its size depends on the capacity alone.  Pieces then take the planned places by
their rank among the pieces of equal length.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.common import number_within, stored

CAPACITY = 1024
END_OF_TEXT = 2
CACHED_WORDS = 400_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same split for texts of ASCII and Latin letters only, for Python's faster re module.
LATIN_SPLIT = re.compile(r""" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
BEYOND_LATIN = re.compile("[^\t\n\r\x20-\x7eÀ-ſ]")
PIECES = "doc_id {}, piece int, start bigint, length bigint, ids binary"


def added_tokens(path: str) -> dict[str, int]:
    """Ids of the tokens that the tokenizer file beside a vocabulary adds to it; none without such a file."""
    beside = f"{os.path.splitext(path)[0]}.json"
    if not os.path.exists(beside):
        return {}
    with open(beside, encoding="utf-8") as file:
        added = json.load(file)["added_tokens"]
    if any(token[rule] for token in added for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{beside} has added tokens that depend on the text around them")
    return {token["content"]: token["id"] for token in added}


class Vocabulary(dict):
    """Token ids of words as little-endian 32-bit bytes, filled as words occur.

    Added tokens are found first; the texts between them are split into words.
    """

    def __init__(self, path: str):
        import base64

        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.added = {token: np.array([number], "<u4").tobytes() for token, number in added_tokens(path).items()}
        self.find_added = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)").finditer

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.encoding.encode_ordinary(word), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        out, at = [], 0
        for found in self.find_added(text):
            out += [self.encode_plain(text[at:found.start()]), self.added[found[0]]]
            at = found.end()
        return b"".join([*out, self.encode_plain(text[at:])])

    def encode_plain(self, text: str) -> bytes:
        if BEYOND_LATIN.search(text):
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        return b"".join(map(self.__getitem__, LATIN_SPLIT.findall(text)))


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of a document; only the first may be shorter than ``capacity``."""
    if length <= capacity:
        return [(0, length)]
    first = length % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, vocabulary_path: str | None = None,
                 end_id: int = END_OF_TEXT, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole texts, close each with ``end_id`` and cut those longer than ``capacity``.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (unsigned 32-bit little-endian).  A null text is
    empty, so it is one piece with ``end_id`` alone.
    """
    path = vocabulary_path or default_vocabulary()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary(path).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, out = batch.slice(at, 1000), []
                for row, text in enumerate(part.column("text")):
                    ids = encode(text.as_py()) + end
                    out += [(row, k, start, n, ids[4 * start:4 * (start + n)])
                            for k, (start, n) in enumerate(cut(len(ids) // 4, capacity))]
                row, piece, start, length, ids = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return rows.mapInArrow(pieces, PIECES.format(rows.schema["doc_id"].dataType.simpleString()))


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``{length: number of pieces}``.

    Sequences that are filled alike form one run, so a step places any number of
    pieces.  Returns ``(length, first_rank, last_rank, sequences, first_sequence,
    offset)``: the pieces of that length with these ranks are dealt in turn to
    ``sequences`` sequences, one after the other from ``offset``.
    """
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: (first sequence, how many)
    plan, used = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = next((r for r in range(length, capacity + 1) if free[r]), 0)
            if room:
                first, many = free[room].pop()
            else:
                room, first, many = capacity, used, -(-left // (capacity // length))
                used += many
            each = min(room // length, left)  # a sequence that took one stays the tightest until it is full
            filled = min(many, left // each)
            plan.append((length, rank, rank + filled * each - 1, filled, first, capacity - room))
            rank, left = rank + filled * each, left - filled * each
            free[room - each * length].append((first, filled))
            if many > filled:
                free[room].append((first + filled, many - filled))
    return plan


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``pieces`` should be a stored table, as it is read several times; ``order``
    names columns that identify a piece.  Sequences are filled without gaps from
    offset 0.  The other columns stay as they are.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = spark.createDataFrame(
        plan_best_fit(counts, capacity),
        "length bigint, first_rank bigint, last_rank bigint, sequences bigint, first_sequence bigint, first_offset bigint")
    turn = F.col("_rank") - F.col("first_rank")
    return number_within(pieces, "length", order, "_rank").join(F.broadcast(plan), "length").where(
        F.col("_rank").between(F.col("first_rank"), F.col("last_rank"))).select(
        *pieces.columns, (F.col("first_sequence") + turn % F.col("sequences")).alias("sequence_id"),
        (F.col("first_offset") + F.floor(turn / F.col("sequences")) * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, capacity: int = CAPACITY,
                   **options) -> DataFrame:
    """Tokenized pieces of all documents with their places: the columns of :func:`token_pieces` and :func:`pack`."""
    pieces = stored(token_pieces(docs, id_col, text_col, capacity=capacity, **options), "pieces")
    return pack(pieces, ["doc_id", "piece"], capacity)
