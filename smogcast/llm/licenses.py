"""Find licence notices in texts by comparing passages with licence templates.

Texts and templates are reduced to lower-case words.  A passage is as similar to a
template as the Dice coefficient of their word-pair counts.  With n pairs in a
template, a passage can reach a threshold t only if it has between t/(2-t) n and
(2-t)/t n pairs, and at least t/(2-t) n of them must be the template's: templates
that fail these bounds are dropped before any passage is compared.

Notices of related licences differ in a few words only, such as a version number,
"Lesser" or "ShareAlike".  A passage must have the words that tell its licence from
the others, however similar it is to the template.

Null and empty texts have no notices.  Where notices overlap, the most similar one
is kept, then the longer template, then the one listed first.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
GNU_VERSIONS = ["GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def gnu_notices(name: str) -> list[str]:
    family, version = name.split("-")
    number = version.removesuffix(".0")
    kinds = [GNU[family]] + ["Library General"] * (name == "LGPL-2.0")
    free = f"This {'library' if family == 'LGPL' else 'program'} is free software: you can redistribute it and/or modify it under the terms of the GNU"
    foundation = "as published by the Free Software Foundation"
    return [notice for kind in kinds for notice in (
        f"This work is licensed under the GNU {kind} Public License, version {number}.",
        f"{free} {kind} Public License {foundation}, either version {number} of the License, or (at your option) any later version.",
        f"{free} {kind} Public License {foundation}; version {number} of the License.",
        f"{free} {kind} Public License version {number} {foundation}.")]


BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: This "
    "product includes software developed by the organization."
)
BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
ZERO_BSD = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

# Notices as projects print them in files and at the foot of pages.
TEMPLATES = {
    "all-rights-reserved": ["All rights reserved."],
    "0BSD": [f"{ZERO_BSD}."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": [BSD_2],
    "BSD-3-Clause": [f"{BSD_2} 3. {BSD_ENDORSEMENT}"],
    "BSD-4-Clause": [f"{BSD_2} 3. {BSD_ADVERTISING} 4. {BSD_ENDORSEMENT}"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    **{f"CC-{code}-{version}": [
        f"Licensed under CC {code} {version}.", f"This work is licensed under a Creative Commons {title} {version} {kind} License."]
       for code, title in CREATIVE_COMMONS.items() for version, kind in CREATIVE_COMMONS_VERSIONS.items()},
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "This work is marked with CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    **{name: gnu_notices(name) for name in GNU_VERSIONS},
    "ISC": [f"{ZERO_BSD}, provided that the above copyright notice and this permission notice appear in all copies."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
        "this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "MPL-1.1": [
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions",
    ],
}


def identifier_notices(name: str) -> list[str]:
    """The one-line tags of source files; GNU licences also say whether later versions apply."""
    return [f"SPDX-License-Identifier: {name}{more}" for more in (["", "-only", "-or-later"] if name in GNU_VERSIONS else [""])]


TEMPLATES |= {name: notices + identifier_notices(name) for name, notices in TEMPLATES.items() if name != "all-rights-reserved"}


def creative_commons_words(code: str, version: str) -> str:
    """Pattern of a licence's short or long name and version."""
    titles = {"BY": "attribution", "SA": "share ?alike", "ND": "no ?deriv(?:ative)?s?(?: works)?", "NC": "non ?commercial"}
    parts = code.split("-")
    return rf"\b(?:{' '.join(parts).lower()}|{' '.join(titles[p] for p in parts)}) {version.replace('.', ' ')}\b"


# Words that a passage must have, as patterns over its lower-case words and, after a bar, the ten words that follow it.
DISTINCTIVE = {
    "0BSD": r"^(?!.*\| provided that)",
    "Apache-2.0": r"\bapache license [^|]*\b2\b",
    "BSD-2-Clause": r"^(?!.*(?:neither the name|the names? of|all advertising))",
    "BSD-3-Clause": r"^(?!.*all advertising).*\bendorse\b",
    "BSD-4-Clause": r"\ball advertising\b",
    "BSL-1.0": r"\bboost\b",
    **{f"CC-{code}-{version}": creative_commons_words(code, version) for code in CREATIVE_COMMONS for version in CREATIVE_COMMONS_VERSIONS},
    "CC0-1.0": r"\bcc0 1 0\b|\bwaived\b",
    "EPL-1.0": r"\beclipse public license (?:v|version )?1\b",
    "EPL-2.0": r"\beclipse public license (?:v|version )?2\b",
    "GPL-1.0": r"\bgnu general [^|]*\bversion 1\b",
    "GPL-2.0": r"\bgnu general [^|]*\bversion 2\b",
    "GPL-3.0": r"\bgnu general [^|]*\bversion 3\b",
    "LGPL-2.0": r"\bgnu (?:lesser|library) [^|]*\bversion 2\b(?! (?:\| )?1\b)",
    "LGPL-2.1": r"\bgnu lesser [^|]*\bversion 2 1\b",
    "LGPL-3.0": r"\bgnu lesser [^|]*\bversion 3\b",
    "AGPL-3.0": r"\bgnu affero [^|]*\bversion 3\b",
    "MIT": r"\bmit\b|\bpermission\b",
    "MPL-1.1": r"\bmozilla [^|]*\b1 1\b",
    "MPL-2.0": r"\bmozilla [^|]*\b2 0\b",
}
SIMILARITY = 0.8
WORD = re.compile(r"[^\W_]+")
FOUND_TYPE = "array<struct<license:string,similarity:double,start:int,end:int>>"


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


class LicenseFinder:
    def __init__(self, templates: dict[str, list[str]] = TEMPLATES, similarity: float = SIMILARITY):
        self.similarity = similarity
        self.templates = []
        for name, notices in templates.items():
            for notice in notices:
                words = words_of(notice)
                self.templates.append((name, Counter(zip(words, words[1:]))))
        # A tag must have the licence's own identifier, and other passages the words that set it apart.
        self.distinctive = {name: re.compile(rf"\bidentifier {' '.join(words_of(name))}\b|^(?![^|]*\bidentifier ).*?(?:{DISTINCTIVE.get(name, '')})")
                            for name in templates}
        self.pairs: dict[tuple[str, str], list[int]] = {}
        for rank, (_, counts) in enumerate(self.templates):
            for pair in counts:
                self.pairs.setdefault(pair, []).append(rank)
        self.first_words = {a for a, _ in self.pairs}

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """(licence, similarity, first character, end) of each notice, in text order."""
        words = words_of(text)
        first, pairs = self.first_words, self.pairs
        hits = [i for i, w in enumerate(words[:-1]) if w in first and (w, words[i + 1]) in pairs]
        if not hits:
            return []
        by_template: dict[int, list[int]] = {}
        for i in hits:
            for rank in pairs[words[i], words[i + 1]]:
                by_template.setdefault(rank, []).append(i)
        found = []
        for rank, own in by_template.items():
            name, counts = self.templates[rank]
            for score, start, end in self.passages(words, own, counts, self.distinctive[name]):
                found.append((-score, -sum(counts.values()), rank, start, end, name))
        kept: list[tuple[int, int, str, float]] = []  # in text order
        for score, _, _, start, end, name in sorted(found):
            i = bisect_left(kept, (start,))
            if (i == 0 or kept[i - 1][1] <= start) and (i == len(kept) or end <= kept[i][0]):
                kept.insert(i, (start, end, name, -score))
        if not kept:
            return []
        # Lower-casing can change a text's length, so offsets come from the text itself.
        at = [m.span() for m in WORD.finditer(text)]
        if len(at) != len(words):
            at = [m.span() for m in WORD.finditer(text.lower())]
        return [(name, score, at[a][0], at[b - 1][1]) for a, b, name, score in kept]

    def passages(self, words: list[str], own: list[int], counts: Counter, distinctive: re.Pattern) -> list[tuple[float, int, int]]:
        """The most similar passages, which don't overlap, as (similarity, first word, end)."""
        n, t = sum(counts.values()), self.similarity
        least, most = t / (2 - t) * n - 1e-9, (2 - t) / t * n + 1e-9
        out: list[tuple[float, int, int]] = []
        for k, start in enumerate(own):
            stop = bisect_left(own, start + most, k)
            if stop - k < least:
                continue
            left, shared, best = counts.copy(), 0, (0.0, 0, 0)
            for i in own[k:stop]:
                pair = (words[i], words[i + 1])
                if left[pair] > 0:
                    left[pair] -= 1
                    shared += 1
                    best = max(best, (2 * shared / (n + i - start + 1), start, i + 2))
            if best[0] < t or not distinctive.search(" ".join([*words[start:best[2]], "|", *words[best[2]:best[2] + 10]])):
                continue
            if out and start < out[-1][2]:
                out[-1] = max(out[-1], best, key=lambda x: x[0])
            else:
                out.append(best)
        return out


def license_notices(text: Column, templates: dict[str, list[str]] = TEMPLATES, similarity: float = SIMILARITY) -> Column:
    """Notices in a text column, with character offsets."""

    @F.arrow_udf(FOUND_TYPE)
    def notices(texts: pa.Array) -> pa.Array:
        finder = LicenseFinder(templates, similarity)
        kind = pa.list_(pa.struct([("license", pa.string()), ("similarity", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
        keys = ("license", "similarity", "start", "end")
        return pa.array([[dict(zip(keys, x)) for x in finder.find(t.as_py() or "")] for t in texts], kind)

    return notices(text)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", F.explode(license_notices(F.col("text"))).alias("notice"))
    return found.select("doc_id", "notice.*")
