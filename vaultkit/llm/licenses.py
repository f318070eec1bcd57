"""Licences of documents, recognised sentence by sentence.

Every sentence is normalised and looked up among known licence sentences.  The
identifiers found, in order, are matched against rules: a rule names the
sentences that make up a licence, and the first rule that fits wins.  Notices are
often wrapped, so a sentence may run over several lines, whatever they start with.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences by identifier, as :func:`sentences` returns them: a notice is also cut at colons and semicolons.
SENTENCES = {
    "apache2-short": "licensed under the apache license version 2 0",
    "apache2-may": "licensed under the apache license version 2 0 the license",
    "apache2-comply": "you may not use this file except in compliance with the license",
    "apache2-basis": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mit-short": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "gpl3-short": "this work is licensed under the gnu general public license version 3",
    "gpl-redistribute-3": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-redistribute-2": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-hope": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "gpl-terms-3": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-terms-2": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-terms-only-3": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 3",
    "gpl-later-3": "either version 3 of the license or at your option any later version",
    "gpl-later-2": "either version 2 of the license or at your option any later version",
    "gpl-implied": "without even the implied warranty of merchantability or fitness for a particular purpose",
    "gpl-later-2-1": "either version 2 1 of the license or at your option any later version",
    "lgpl-terms": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    "lgpl-terms-3": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "lgpl-terms-2-1": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "agpl-terms": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation",
    "agpl-terms-3": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "mpl2-subject": "this source code form is subject to the terms of the mozilla public license v",
    "mpl2-version": "2 0",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "cc0-dedicated": "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "unlicense-free": "this is free and unencumbered software released into the public domain",
    "bsd-redistribution": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "cc-by-4": "licensed under cc by 4 0",
    "cc-by-sa-4": "licensed under cc by sa 4 0",
    "cc-by-nc-4-the": "this work is licensed under the creative commons attribution noncommercial 4 0 international license",
    "cc-by-nc-4-a": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-4-the": "this work is licensed under the creative commons attribution 4 0 international license",
    "cc-by-4-a": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-sa-4-the": "this work is licensed under the creative commons attribution sharealike 4 0 international license",
    "cc-by-sa-4-a": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
}
# The GPL's notice names the program in its first words, so its terms and warranty tell it.  Its punctuation varies.
GPL_LATER = [(f"GPL-{n}.0-or-later", [*terms, warranty]) for n in (3, 2)
             for terms in ([f"gpl-redistribute-{n}"], [f"gpl-terms-{n}"], ["gpl-terms", f"gpl-later-{n}"])
             for warranty in ("gpl-hope", "gpl-implied")]
LESSER_AND_AFFERO = [(name, terms) for name, kind, version in (
    ("LGPL-3.0-or-later", "lgpl", "3"), ("LGPL-2.1-or-later", "lgpl", "2-1"), ("AGPL-3.0-or-later", "agpl", "3"))
                     for terms in ([f"{kind}-terms-{version}"], [f"{kind}-terms", f"gpl-later-{version}"])]
# Licence and the sentences that it needs, in this order; others may stand between them.
RULES = [
    ("Apache-2.0", ["apache2-may", "apache2-comply", "apache2-basis"]),
    ("Apache-2.0", ["apache2-short"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    *GPL_LATER,
    ("GPL-3.0-only", ["gpl-terms-only-3", "gpl-implied"]),
    ("GPL-3.0-only", ["gpl3-short"]),
    ("BSD-3-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    *[(name, [f"{name.lower().removesuffix('.0')}-{article}"]) for name in ("CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC-BY-4.0")
      for article in ("the", "a")],
    *LESSER_AND_AFFERO,
    ("MPL-2.0", ["mpl2-subject", "mpl2-version"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("CC0-1.0", ["cc0-dedicated"]),
    ("Unlicense", ["unlicense-free"]),
]
# Source files name their licence in a tag of its own line.
TAGGED = [*dict.fromkeys(name for name, _ in RULES), "GPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "AGPL-3.0-only"]
SENTENCES |= {f"tag-{name}": f"spdx license identifier {re.sub('[^a-z0-9]+', ' ', name.lower())}" for name in TAGGED}
RULES += [(name, [f"tag-{name}"]) for name in TAGGED]
TAG = r"SPDX-License-Identifier:[ \t(]*([\w.+-]+)"
# A sentence ends at punctuation before white space and at an empty line.
SENTENCE_END = r"[.:;!?]\s+|\n\s*\n"
# Here a line may start a new sentence, or go on with the last.
LINE_START = r"\n(?=\s*[A-Z][a-z])"


def sentences(text: str, known: Collection[str]) -> Column:
    """The ``known`` sentences of a text, in order of their start.

    They are in lower case, with everything but ASCII letters and digits as single
    spaces.  A sentence takes up one or more whole lines; where several that start
    together are known, only the longest counts.
    """
    starts = sorted({sentence.split(" ")[0] for sentence in known})
    lengths, most = sorted({len(sentence) for sentence in known}), max(sentence.count(" ") + 1 for sentence in known)
    table = F.array(*map(F.lit, sorted(known)))

    def from_line(lines: Column, i: Column) -> Column:
        # Every line but the first has a word, so a known sentence has at most ``most`` lines.
        runs = F.transform(F.sequence(F.lit(1), F.least(F.size(lines) - i, F.lit(most))),
                           lambda n: F.array_join(F.slice(lines, i + 1, n), " "))
        return F.try_element_at(F.filter(runs, lambda s: F.length(s).isin(lengths) & F.array_contains(table, s)), F.lit(-1))

    def in_part(part: Column) -> Column:
        lines = F.transform(F.split(part, LINE_START), lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))
        return F.transform(lines, lambda line, i: F.when(F.substring_index(line, " ", 1).isin(starts), from_line(lines, i)))

    apart = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), TAG, "\n\nSPDX-License-Identifier $1\n\n")
    return F.array_compact(F.flatten(F.transform(F.split(apart, SENTENCE_END), in_part)))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, known: dict[str, str] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Columns ``doc_id``, ``sentences`` (identifiers in order of occurrence) and ``licenses``.

    ``licenses`` has each licence of which a rule fits, in the order of the rules.
    A rule's sentences count for that rule only: where a longer rule fits, later
    rules that need a part of its sentences do not.  A null text has none.
    """
    names = F.create_map(*[F.lit(x) for name, sentence in known.items() for x in (sentence, name)])
    found = docs.select(F.col(id_col).alias("doc_id"), sentences(text_col, known.values()).alias("s")).select(
        "doc_id", F.transform("s", lambda s: F.element_at(names, s)).alias("sentences"))
    # The rules are one constant, so that a filter on the result stays small when Spark moves it to the scan.
    patterns = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(_pattern(needed)).alias("fits"), F.array(*[
        F.lit(_pattern(other)) for _, other in rules[:i] if set(needed) < set(other)]).cast("array<string>").alias("longer"))
        for i, (name, needed) in enumerate(rules)])
    line = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    fitting = F.filter(patterns, lambda rule: F.rlike(line, rule["fits"]) & ~F.exists(rule["longer"], lambda p: F.rlike(line, p)))
    return found.select("doc_id", "sentences", F.array_distinct(F.when(
        F.size("sentences") > 0, F.transform(fitting, lambda rule: rule["name"])).otherwise(F.array().cast("array<string>"))).alias("licenses"))


def _pattern(needed: list[str]) -> str:
    return ".*".join(f" {name} " for name in needed)
