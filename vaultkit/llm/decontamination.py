"""Finding and removing benchmark passages in training documents.

A benchmark item is cut into windows of consecutive words.  Each window is filed
under its anchor: its two adjacent words with the most letters, which are likely to
be rare together.  The anchors' hashes are broadcast as a bitmap of limited size: one
scan tests every pair of document words against it and keeps the words around a hit.
Only there are windows compared, word for word, so a document is marked only for a
passage that it really has.  A benchmark too large for the bitmap only costs more comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.common import row_key, stored

WINDOW = 10
BITMAP_WORDS = 1 << 18  # of 64 bits each, at most; enough for 260,000 anchors at one bit in 64
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = BETWEEN.replace("[", "[^")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """The words of a text as an array; null has none."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), BETWEEN), "")


def _passage(array: Column) -> Column:
    return F.translate(F.array_join(array, " "), UPPER, LOWER)


def _pair(array: str, i: Column) -> Column:
    """The word at place ``i`` and the next one, if there is one."""
    return F.array_join(F.transform(F.slice(array, i + 1, 2), F.lower), " ")


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """The windows of all items: ``passage``, ``length``, ``anchor``, ``place`` of the anchor in it, and ``item_id``.

    An item of fewer than ``size`` words is one window; an item without words has none.
    """
    split = items.select(F.col(id_col).alias("item_id"), words(text_col).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(size))
    cut = split.select("item_id", length.alias("length"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - length + 1), lambda i: F.slice("w", i, length))).alias("w"))
    longest = F.array_max(F.transform(F.sequence(F.lit(0), F.greatest(F.size("w") - 2, F.lit(0))), lambda i: F.struct(
        F.length(_pair("w", i)), _pair("w", i).alias("anchor"), i.alias("place"))))
    return stored(cut.select(_passage(F.col("w")).alias("passage"), "length", longest.alias("at"), "item_id").select(
        "passage", "length", "at.anchor", "at.place", "item_id").distinct(), "windows")


def _hashes(words_: Column) -> Column:
    return F.transform(words_, lambda word: F.xxhash64(F.lower(word)))


# Hashes of an anchor of two words, and of one that is a single word.
PAIR, ALONE = "({0} ^ shiftrightunsigned({1}, 1))", "(~{0})"
START = "({0} & 131071)"  # of an anchor's first word; few values, so that a list of them stays small


def anchor_bitmap(anchors: DataFrame, most: int = BITMAP_WORDS) -> list[int]:
    """A Bloom filter of the column ``anchor``: at most ``most`` numbers, in which each hash sets two bits of one number."""
    words_ = min(most, 1 << max(anchors.count() - 1, 0).bit_length())
    hashed = anchors.select(_hashes(F.split("anchor", " ")).alias("h")).select(F.expr(
        f"if(size(h) > 1, {PAIR.format('h[0]', 'get(h, 1)')}, {ALONE.format('h[0]')})").alias("hash"))
    at, mask = _place("hash", words_)
    found = hashed.groupBy(F.expr(at).alias("at")).agg(F.bit_or(F.expr(mask)).alias("bits")).collect()  # at most ``most`` rows
    out = [0] * words_
    for r in found:
        out[r["at"]] = r["bits"]
    return out


def _place(key: str, words_: int) -> tuple[str, str]:
    """Which number of a bitmap of ``words_`` numbers has a hash's bits, and those bits."""
    bits = [f"shiftleft(1L, CAST(shiftrightunsigned({key}, {skip}) & 63 AS int))" for skip in (0, 6)]
    return f"CAST(shiftrightunsigned({key}, 12) & {words_ - 1} AS int)", f"({' | '.join(bits)})"


def anchor_starts(anchors: DataFrame) -> list[int]:
    """Short hashes of the anchors' first words, at most 131,072."""
    first = F.expr(START.format("h[0]")).alias("start")
    return sorted(r["start"] for r in anchors.select(_hashes(F.split("anchor", " ")).alias("h")).select(first).distinct().collect())


def _scan(rows: DataFrame, starts: list[int], bitmap: list[int], reach: int) -> DataFrame:
    """``row_key``, ``doc_id``, ``n_words`` and ``near``: where anchors may stand, with ``reach`` words on either side."""
    split = rows.select("row_key", "doc_id", words("text").alias("w")).withColumn("h", _hashes(F.col("w")))
    bits = f"CAST(split('{','.join(map(str, bitmap))}', ',') AS array<bigint>)"  # folded into one constant

    def has(kind: str) -> str:
        at, mask = _place(kind.format("x", "get(h, i + 1)"), len(bitmap))
        return f"get({bits}, {at}) & {mask} = {mask}"

    near = F.expr(f"""transform(h, (x, i) -> CASE WHEN {START.format("x")} IN ({", ".join(map(str, starts or [-1]))}) AND ({has(PAIR)} OR {has(ALONE)})
        THEN named_struct('at', i, 'first', greatest(i - {reach}, 0),
                          'words', slice(w, greatest(i - {reach}, 0) + 1, {2 * reach + 1}),
                          'anchors', array_distinct(array(concat_ws(' ', lower(w[i]), lower(get(w, i + 1))), lower(w[i])))) END)""")
    return split.select("row_key", "doc_id", F.size("w").cast("bigint").alias("n_words"), F.array_compact(near).alias("near"))


def find_passages(docs: DataFrame, windows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its benchmark passages.

    Columns: ``row_key``, ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    passage), ``items`` (sorted ids as strings) and ``spans`` (first word and
    number of words of each matching window).  ``row_key`` identifies the row by
    its id and text, so null and repeated ids are safe, and equal rows get equal
    results.  Other columns of ``docs`` are ignored.
    """
    rows = docs.select(row_key(docs, id_col, text_col).alias("row_key"), F.col(id_col).alias("doc_id"),
                       F.col(text_col).alias("text"))
    reach = (windows.agg(F.max("length")).first()[0] or 1) - 1
    anchors = windows.select("anchor").distinct()
    scan = stored(_scan(rows, anchor_starts(anchors), anchor_bitmap(anchors), reach), "scan")
    places = scan.select("row_key", F.explode("near").alias("near")).distinct().select(
        "row_key", "near.*", F.explode("near.anchors").alias("anchor"))
    found = places.join(windows, "anchor").where("at >= place").withColumn("start", F.col("at") - F.col("place")).where(
        _passage(F.slice("words", F.col("start") - F.col("first") + 1, F.col("length"))) == F.col("passage"))
    spans = found.groupBy("row_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    covered = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    hits = spans.select("row_key", "spans", "items", F.size(covered).cast("bigint").alias("n_hit"))
    return scan.select("row_key", "doc_id", "n_words").join(hits, "row_key", "left").select(
        "row_key", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")).alias("spans"))


def drop_contaminated(docs: DataFrame, windows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns."""
    hit = find_passages(docs, windows, id_col, text_col).where("n_hit > 0").select(F.col("row_key").alias("_hit"))
    return docs.join(hit, row_key(docs, id_col, text_col) == hit["_hit"], "left_anti")


def cut_passages(docs: DataFrame, windows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows of ``docs``, with the words of benchmark passages cut out of the text.

    The characters before a removed word go with it.  Texts without a hit stay as they are.
    """
    hit = find_passages(docs, windows, id_col, text_col).where("n_hit > 0").select(
        F.col("row_key").alias("_hit"), F.col("spans").alias("_spans")).dropDuplicates(["_hit"])
    pieces = F.regexp_extract_all(docs[text_col], F.lit(f"(?s).*?{WORD}|.+$"), F.lit(0))
    shorter = F.array_join(F.filter(pieces, lambda piece, i: ~F.exists(
        hit["_spans"], lambda s: (i >= s["start"]) & (i < s["start"] + s["length"]))), "")
    text = F.when(hit["_hit"].isNull(), docs[text_col]).otherwise(shorter).alias(text_col)
    return docs.join(hit, row_key(docs, id_col, text_col) == hit["_hit"], "left").select(
        *[text if column == text_col else docs[column] for column in docs.columns])
