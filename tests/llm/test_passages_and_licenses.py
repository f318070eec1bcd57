"""Benchmark passages and licence sentences."""

from __future__ import annotations

import re
import textwrap

import pytest

from tests.llm.rows import ODD, SCHEMA, documents, sentences
from vaultkit.llm import decontamination, licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in WORD.findall(text or "")]


def expected_hits(texts, items):
    windows = {}
    for item, text in items:
        words = plain_words(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    out = {}
    for i, text in enumerate(texts):
        words, hit, found = plain_words(text), set(), set()
        for size in range(1, 11):
            for at in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[at:at + size])):
                    hit |= set(range(at, at + size))
                    found |= items_here
        out[i] = (len(words), len(hit), sorted(map(str, found)))
    return out


@pytest.mark.parametrize("numbers", [decontamination.BITMAP_WORDS, 1])
def test_passages_equal_brute_force(spark, monkeypatch, numbers):
    monkeypatch.setattr(decontamination.anchor_bitmap, "__defaults__", (numbers,))
    passages = sentences(4, 6, 25)
    items = [*enumerate(passages), (6, passages[0]), (7, "Short ITEM é"), (8, "東京"), (9, None), (10, "?!"), (11, "of of of of of of of of of of of")]
    filler = sentences(5, 10)
    texts = [*ODD, *filler, *(f"{a}. {b.upper()}! {a}" for a, b in zip(filler, passages)), "a short item É", "short, item é", "in 東京",
             " ".join(passages[1].split()[3:13]), " ".join(passages[1].split()[3:12]), "of " * 30]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    windows = decontamination.item_windows(bench)
    found = decontamination.find_passages(documents(spark, texts), windows).collect()
    expected = expected_hits(texts, items)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
    kept = decontamination.drop_contaminated(documents(spark, texts), windows)
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, hit, _) in expected.items() if not hit}


def test_passages_are_cut_out_of_the_text(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = documents(spark, [f"Before, {item.upper()}; after!", "Clean text.", None, item])
    windows = decontamination.item_windows(spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    cut = decontamination.cut_passages(docs, windows)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {0: "Before; after!", 1: "Clean text.", 2: None, 3: ""}


def test_a_text_is_not_taken_for_an_id(spark):
    docs = spark.createDataFrame([("alpha beta", None), (None, "alpha beta")], "doc_id string, text string")
    windows = decontamination.item_windows(spark.createDataFrame([(1, "alpha beta")], "item_id int, text string"))
    found = {r.doc_id: (r.n_words, r.n_hit) for r in decontamination.find_passages(docs, windows).collect()}
    assert found == {"alpha beta": (0, 0), None: (2, 2)}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, windows).collect()] == ["alpha beta"]


def test_empty_benchmark_and_documents(spark):
    none = decontamination.item_windows(spark.createDataFrame([], "item_id bigint, text string"))
    assert [r.n_hit for r in decontamination.find_passages(documents(spark, ["a b", None]), none).collect()] == [0, 0]
    assert decontamination.find_passages(spark.createDataFrame([], SCHEMA), none).count() == 0


def test_licenses_follow_ordered_rules(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
    end = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. More text."""
    texts = [mit + end, end + mit, "Some words.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.", "The MIT License is short.", None, ""]
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert found == {0: ["MIT"], 1: [], 2: ["MIT", "CC-BY-NC-4.0"], 3: [], 4: [], 5: []}


WARRANTY = """
This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""
TERMS = """you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
CREATIVE_COMMONS = """This work is licensed under {} Creative Commons Attribution{} 4.0 International License.
To view a copy of this license, visit http://creativecommons.org/licenses/."""
NOTICES = [
    ("GPL-3.0-or-later", f"""This program is free software: {TERMS}, either version 3 of the License, or
(at your option) any later version.
{WARRANTY}"""),
    ("GPL-3.0-or-later", f"""Shop is free software; {TERMS}; either version 3 of the License, or
(at your option) any later version.
{WARRANTY.replace("This program", "Shop")}"""),
    ("GPL-2.0-or-later", f"""This program is free software; {TERMS}; either version 2 of the License, or
(at your option) any later version.
{WARRANTY}"""),
    ("GPL-3.0-only", f"This program is free software: {TERMS}, version 3.\n{WARRANTY}"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", f"""{BSD}
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""),
    *[(name, CREATIVE_COMMONS.format(article, kind)) for article in ("a", "the") for name, kind in (
        ("CC-BY-4.0", ""), ("CC-BY-SA-4.0", "-ShareAlike"), ("CC-BY-NC-4.0", "-NonCommercial"))],
    *[(name, f"""This library is free software; {TERMS.replace("GNU", f"GNU {kind}")}; either version {version} of the License, or
(at your option) any later version.
{WARRANTY}""") for name, kind, version in (
        ("LGPL-3.0-or-later", "Lesser", "3"), ("LGPL-2.1-or-later", "Lesser", "2.1"), ("AGPL-3.0-or-later", "Affero", "3"))],
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("ISC", """Permission to use, copy, modify, and distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("CC0-1.0", """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain worldwide."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it."),
]


def test_standard_notices_are_recognised(spark):
    found = licenses.scan_licenses(documents(spark, [f"Copyright 2024 A. Author\n\n{text}" for _, text in NOTICES])).collect()
    assert {r.doc_id: r.licenses for r in found} == {i: [name] for i, (name, _) in enumerate(NOTICES)}
    assert {name for name, _ in NOTICES} | {"MIT"} == {name for name, needed in licenses.RULES if not needed[0].startswith("tag-")}


@pytest.mark.parametrize("width", [24, 37, 60])
def test_notices_may_be_wrapped_anywhere(spark, width):
    def wrapped(text):
        return "\n\n".join(textwrap.fill(part, width, break_on_hyphens=False, break_long_words=False) for part in re.split(r"\n\s*\n", text))

    found = licenses.scan_licenses(documents(spark, [f"Some words first.\n{wrapped(text)}\nMore" for _, text in NOTICES])).collect()
    assert {r.doc_id: r.licenses for r in found} == {i: [name] for i, (name, _) in enumerate(NOTICES)}


def test_short_statements_and_tags(spark):
    texts = ["Licensed under the Apache\nLicense, Version 2.0.", "Released under the MIT\nLicense\nCopyright Somebody", "x = 1\n" * 300,
             "// SPDX-License-Identifier: MIT\n#include <a.h>", "/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */ int x;",
             "# SPDX-License-Identifier: Something-Else\nimport os", "Released\n" * 500, "Released under\nThe\nmit. License"]
    found = licenses.scan_licenses(documents(spark, texts)).collect()
    assert {r.doc_id: r.licenses for r in found} == {0: ["Apache-2.0"], 1: ["MIT"], 2: [], 3: ["MIT"], 4: ["GPL-2.0-only"], 5: [], 6: [], 7: []}
