"""Licence notices in documents, found by patience alignment.

Words that occur once in both a stretch of text and a notice anchor the
alignment, as far as they come in the same order: the longest increasing
subsequence of their positions. The gaps between anchors are aligned in the
same way, and equal words next to an anchor are taken along. A notice's
coverage is the share of its words that found their partner.

Similar licences differ in a few words: a name, a variant, a version. A match
must hold all those words of its notice, and no name or variant besides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.tables import read

#: Public licence notices, as their licences ask for them or as they are commonly shortened.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License '
        "for the specific language governing permissions and limitations under the License."
    ),
    "CC-BY-4.0": "Licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "Licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
        "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public "
        "License for more details."
    ),
    "MIT": "Released under the MIT License.",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ),
}


def _short_notices() -> dict[str, str]:
    """One-line notices of further licences, and other common wordings."""
    out = {"CC-BY-4.0 short": "Licensed under CC BY 4.0.", "CC0-1.0": "Licensed under CC0 1.0.", "CC0-1.0 name": "Licensed under CC0 1.0 Universal."}
    for code, name in CREATIVE_COMMONS.items():
        out.setdefault(f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.")
        out[f"CC-{code}-4.0 name"] = f"Licensed under a Creative Commons {name} 4.0 International License."
    for code, kind, versions in (("GPL", "General", "2"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")):
        for version in versions:
            out[f"{code}-{version}.0"] = f"Licensed under the GNU {kind} Public License, version {version}."
    out["LGPL-2.1"] = "Licensed under the GNU Lesser General Public License, version 2.1."
    out["LGPL-2.0"] = "Licensed under the GNU Library General Public License, version 2."
    for version in ("1.1", "2.0"):
        out[f"MPL-{version}"] = f"Licensed under the Mozilla Public License, version {version}."
        out[f"EPL-{version[0]}.0"] = f"Licensed under the Eclipse Public License, version {version[0]}.0."
    for version in ("1.2", "1.3"):
        out[f"GFDL-{version}"] = f"Licensed under the GNU Free Documentation License, version {version}."
    names = {"BSD": "BSD", "BSD-2-Clause": "BSD 2-Clause", "BSD-3-Clause": "BSD 3-Clause", "BSD-4-Clause": "BSD 4-Clause", "ISC": "ISC", "Zlib": "zlib"}
    out |= {key: f"Released under the {name} License." for key, name in names.items()}
    return out | {"Unlicense": "Released under the Unlicense.", "OFL-1.1": "Licensed under the SIL Open Font License, Version 1.1."}


def _headers() -> dict[str, str]:
    """File headers of the GNU licences that are worded like that of GPL-3.0."""
    gpl, out = NOTICES["GPL-3.0 header"], {}
    for name, kind, version in (("GPL-2.0", "General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")):
        out[f"{name} header"] = gpl.replace("General", kind).replace("version 3", f"version {version}")
    return out


def _full_texts() -> dict[str, str]:
    """Whole licences; some are worded like another but for title and a few clauses."""
    out = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in files(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")}
    out["AGPL-3.0"] = out["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("29 June", "19 November")
    for code, name in CREATIVE_COMMONS.items():
        out[f"CC-{code}-4.0"] = out["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", name)
    start, disclaimer = out["BSD-2-Clause"].split("THIS SOFTWARE IS", 1)
    endorse = (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission. "
    )
    advertise = (
        "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
        "This product includes software developed by the organization. "
    )
    out["BSD-3-Clause"] = f"{start} 3. {endorse} THIS SOFTWARE IS{disclaimer}"
    out["BSD-4-Clause"] = f"{start} 3. {advertise} 4. {endorse} THIS SOFTWARE IS{disclaimer}"
    return {f"{name} text": text for name, text in sorted(out.items())}


def _identifiers(names: set[str]) -> dict[str, str]:
    """SPDX tags of the licences ``names``, and short names as prose gives them."""
    out = {}
    for name in sorted(names):
        out[f"{name} tag"] = f"SPDX-License-Identifier: {name}"
        if re.search(r"\d", name):  # others, such as MIT, are words of their own
            out[f"{name} id"] = f"under {name}"
        if "GPL" in name:
            out[f"{name} only"] = f"SPDX-License-Identifier: {name}-only"
            out[f"{name} later"] = f"SPDX-License-Identifier: {name}-or-later"
        if re.match("Apache|MPL|A?GPL|LGPL", name):
            family, version = name.split("-")
            out[f"{name} brief"] = f"under {family} {version}"
            out[f"{name} joined"] = f"under {family}v{version.removesuffix('.0')}"
    return out


CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
NOTICES = _short_notices() | _headers() | _full_texts() | NOTICES
NOTICES |= _identifiers({name.split()[0] for name in NOTICES})
WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: Parts of a version that are often left out: v3, 3.0 and 3 are the same.
LOOSE = re.compile(r"\bv(?=\d)|(?<=\d)\.0\b")
#: Words of one-line notices that tell no licence from another.
FILLER = frozenset("this work is licensed released under the a license version international universal".split())
#: Names and variants of licences, and words of clauses that only some variants have.
VARIANT = re.compile(
    r"apache|mit|bsd|isc|zlib|mozilla|eclipse|general|lesser|affero|unlicense|cc0|nc|sa|nd|noncommercial|sharealike|noderivatives|noderivs"
    r"|endorse|advertising|attribution|\d-clause|(?:cc-)?(?:by|attribution)(?:-[\w.]+)+"
)
NUMBER = re.compile(r"\d+(?:\.\d+)*")
#: Notices of up to so many words are one line. Longer ones than the second
#: number name their licence in the title, the first words.
LINE, LONG, TITLE = 20, 400, 8


def split(text: str) -> list[str]:
    return WORD.findall(LOOSE.sub("", text.lower()))


def is_variant(words: list[str], at: int) -> bool:
    """Whether a word names a licence or variant, as "Library" does before "General"."""
    return bool(VARIANT.fullmatch(words[at])) or words[at] == "library" and words[at + 1 : at + 2] == ["general"]


def deciding(notice: list[str]) -> list[int]:
    """Positions of the words that a match of ``notice`` must hold."""
    if len(notice) <= LINE:
        return [i for i, word in enumerate(notice) if word not in FILLER]
    title = range(TITLE if len(notice) > LONG else len(notice))
    # Numbers of clauses are often left out; those after "version" are not.
    return [i for i in title if is_variant(notice, i) or NUMBER.fullmatch(notice[i]) and notice[i - 1] in ("version", "international", "cc0") or notice[i] == "4" and i < 3]


def decided(text: list[str], first: int, pairs: list[tuple[int, int]], notice: list[str], needed: list[int]) -> bool:
    """Whether aligned ``pairs`` hold the ``needed`` words and no variant besides."""
    partner = {c: a for a, c in pairs}
    if any(i not in partner for i in needed):
        return False
    size = TITLE if len(notice) > LONG else len(notice)
    within = [(a, c) for a, c in pairs if c < size]
    if not within:
        return True
    # Words that take the place of the notice's first or last ones count too.
    start, end = within[0][0] - within[0][1], within[-1][0] + size - within[-1][1]
    taken = {a for a, _ in within}
    return not any(is_variant(text, at) for at in range(max(0, first + start), min(len(text), first + end)) if at - first not in taken)


def align(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, rising in both ``text`` and ``notice``."""
    out, open_ = [], [(0, len(text), 0, len(notice))]
    while open_:
        a, b, c, d = open_.pop()
        while a < b and c < d and text[a] == notice[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(notice[c:d])
        place = {word: i for i, word in enumerate(notice[c:d], c)}
        shared = [(i, place[w]) for i, w in enumerate(text[a:b], a) if here[w] == 1 and there[w] == 1]
        anchors = longest_rise(shared)
        if not anchors:
            continue
        out.extend(anchors)
        edges = [(a - 1, c - 1), *anchors, (b, d)]
        open_.extend((i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]))
    return sorted(out)


def longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second numbers rise, by patience sorting."""
    tops, piles, below = [], [], {}
    for pair in pairs:
        pile = bisect_left(tops, pair[1])
        below[pair] = piles[pile - 1] if pile else None
        tops[pile : pile + 1], piles[pile : pile + 1] = [pair[1]], [pair]
    out, pair = [], piles[-1] if piles else None
    while pair:
        out.append(pair)
        pair = below[pair]
    return out[::-1]


def find_notice(text: list[str], places: dict[str, list[int]], notice: list[str], least: float, needed: list[int]) -> tuple[float, int, int] | None:
    """Coverage, first and last word of the best match of a notice in a text.

    A match holds all ``needed`` words, so it is enough to look around the
    rarest. Without any, a match may lack only so many of the notice's words
    that it holds at least one of any larger choice of them.
    """
    spare = len(notice) - -int(-least * len(notice) // 1)
    rarest = sorted(needed or range(len(notice)), key=lambda i: len(places.get(notice[i], ())))[: 1 if needed else spare + 1]
    slack = spare + 2
    starts = sorted({at - i for i in rarest for at in places.get(notice[i], ())})
    if len(notice) > LONG:
        # Wider stretches cover the starts next to theirs.
        starts, near, slack = [], starts, 2 * slack
        for start in near:
            if not starts or start > starts[-1] + slack // 2:
                starts.append(start)
    best = None
    for start in starts:
        # The close stretch keeps words of a neighbouring notice out.
        for room in (0, slack):
            first = max(0, start - room)
            pairs = align(text[first : max(0, start + len(notice) + room)], notice)
            if len(pairs) >= least * len(notice) and decided(text, first, pairs, notice, needed):
                found = (len(pairs) / len(notice), -(first + pairs[0][0]), first + pairs[-1][0])
                best = max(best or found, found)
    return (best[0], -best[1], best[2]) if best else None


def licence_notices(docs: DataFrame, notices: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """Find ``notices`` in the texts of ``docs`` (doc_id, text), whatever the case of letters.

    Returns doc_id, licence, coverage (``least`` or more), first_word and
    last_word of the best match of each notice that a document holds; the first
    of equally good ones counts. A document without any comes once, with nulls;
    so do null and empty texts. Rows that repeat or lack an id are scanned like
    any other. Other columns are ignored; an empty table gives no rows.
    """
    known = {name: split(text) for name, text in (NOTICES if notices is None else notices).items()}
    needed = {name: deciding(words) for name, words in known.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = {name: Counter(words) for name, words in known.items()}
        names = {name: {known[name][i] for i in own} for name, own in needed.items()}
        every = set().union(*wanted.values()) if wanted else set()
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = split(text.as_py() or "")
                common, found = every.intersection(words), False
                near = [n for n, c in wanted.items() if names[n] <= common and sum(c[w] for w in common & c.keys()) >= least * len(known[n]) > 0]
                if near:
                    places: dict[str, list[int]] = {}
                    for i, word in enumerate(words):
                        if word in common:
                            places.setdefault(word, []).append(i)
                for name in near:
                    if match := find_notice(words, places, known[name], least, needed[name]):
                        out.append((doc, name, *match))
                        found = True
                if not found:
                    out.append((doc, None, None, None, None))
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "licence", "coverage", "first_word", "last_word"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, licence string, coverage double, first_word long, last_word long"
    )


def document_licences(spark: SparkSession, location: str) -> DataFrame:
    """Licence notices of all documents, with where they stand."""
    return licence_notices(read(spark, location, "documents"))
