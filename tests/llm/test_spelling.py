"""Spelling variants against brute force over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.rows import ODD, SCHEMA, documents
from vaultkit.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def variants(rng, word, letters="abcdeé"):
    at = rng.randrange(len(word))
    return rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice(letters) + word[at:], word[:at] + rng.choice(letters) + word[at + 1:]])


def test_equals_brute_force(spark):
    rng, counts = random.Random(4), Counter()
    for size in [7] * 8 + [10] * 5 + [38, 39, 40, 41, 42, 90]:
        word = "".join(rng.choices("abcdeéÿ", k=size))
        counts[word] += 1000
        for _ in range(12):
            near = variants(rng, word)
            counts[near] += rng.choice([2, 30, 1000])
            counts[variants(rng, near)] += 2
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n bigint, form string")
    found = spelling.spelling_variants(words).collect()
    assert len(found) == len(counts)
    assert {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected(counts)


def test_words_are_counted_in_whole_texts(spark):
    texts = ODD + ["Straßen Élégance élégance ELEGANCE_elegance", "letters1letters", "x" * 50_000 + " " + "x" * 50_000]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    found = {r.word: r.n for r in spelling.count_words(documents(spark, texts)).collect()}
    assert found == {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def test_empty_table(spark):
    words = spelling.count_words(spark.createDataFrame([], SCHEMA))
    assert spelling.spelling_variants(words).count() == 0
