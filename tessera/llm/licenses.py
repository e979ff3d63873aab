"""License notices in documents, found by patience alignment with known templates.

An alignment anchors on the words that occur once in both the text and the
template, keeps the longest run of anchors in the same order, and aligns the
gaps between them the same way.  The share of the template's words that find
their place is the notice's coverage; words put in between don't lower it.  Only
the neighbourhood of a template's telling words is aligned, at every place where
they occur, so a notice is found anywhere in a text and any number of times.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib import resources
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

MIT_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files, to deal in the Software without restriction, including without "
             "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
             "of the Software")
GNU_GRANT = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
             "published by the Free Software Foundation, either version {} of the License, or any later version.")
#: Names of licenses by SPDX identifier, each with the words that tell it apart from others.
NAMES = [
    ("MIT", "MIT License", "mit license"),
    ("Apache-2.0", "Apache License, Version 2.0", "apache 2.0"),
    ("Apache-2.0", "Apache 2.0 License", "apache 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License", "bsd 2-clause"),
    ("BSD-2-Clause", "2-Clause BSD License", "bsd 2-clause"),
    ("BSD-3-Clause", "BSD 3-Clause License", "bsd 3-clause"),
    ("BSD-3-Clause", "3-Clause BSD License", "bsd 3-clause"),
    ("ISC", "ISC License", "isc license"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0", "mozilla 2.0"),
    ("MPL-2.0", "terms of the Mozilla Public License, v. 2.0", "mozilla 2.0"),
    *[(f"{short}-{version}{end}", f"GNU {kind}General Public License, version {number}{later}",
       f"general public {number} {kind.lower()}{later and 'later'}")
      for short, kind, versions in (("GPL", "", "23"), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", "3"))
      for number in versions for version in [number if "." in number else f"{number}.0"]
      for end, later in (("-only", ""), ("-or-later", " or later"), ("-or-later", " or any later version"))],
    *[(f"CC-{short}-4.0", name, telling) for short, long in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for name, telling in ((f"CC {short} 4.0", f"{short} cc 4.0"), (f"CC-{short}-4.0", f"CC-{short}-4.0"),
                            (f"Creative Commons {long} 4.0 International License", f"{long} 4.0"))],
]
#: Notices by SPDX identifier, with the words that must be there.
TEMPLATES = [
    ("MIT", "Released under the MIT License.", "mit license"),
    ("MIT", MIT_GRANT, ""),
    *[(f"{short}-{version}-or-later", GNU_GRANT.format(name, number), f"general public {number} later {telling}")
      for short, name, telling, versions in (
          ("GPL", "General Public License", "", "23"), ("LGPL", "Lesser General Public License", "lesser", ("2.1", "3")),
          ("AGPL", "Affero General Public License", "affero", "3"))
      for number in versions for version in [number if "." in number else f"{number}.0"]],
    *[(license, f"{before} {name}", telling) for license, name, telling in NAMES
      for before in ("under", "or", "Licensed under", "Licensed under the", "Released under the",
                     "This work is licensed under the", "This work is licensed under a")],
    *[(license, f"SPDX-License-Identifier: {license}", f"{license} spdx-license-identifier")
      for license in dict.fromkeys(name[0] for name in NAMES)],
]
#: Words that make a notice another license's when they are put in, by the beginning of its identifier.
BARRED = {"GPL": {"lesser", "affero"}, "BSD-2": {"endorse"},
          "CC": {"noncommercial", "non-commercial", "commercial", "sharealike", "share-alike", "alike", "noderivatives",
                 "noderivs", "derivatives", "nc", "sa", "nd"}}
#: Words that must be there in whole license texts, where others are alike.
TEXT_TELLING = {"BSD-3-Clause": "endorse", "ISC": "appear"}
WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: Words that may be put into a notice on either side of a telling word; in long texts a quarter of their length.
INSERTED = 12
#: Words in a row by which templates without telling words are looked up.
BLOCK = 4
FOUND = "doc_id long, license string, coverage double, start long, end long"


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions (text, template), rising on both sides, by patience alignment."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a >= b or c >= d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {word: i for i, word in enumerate(template[c:d], c) if there[word] == 1}
        anchors = [(i, place[word]) for i, word in enumerate(text[a:b], a) if here[word] == 1 and word in place]
        anchors = longest_rising(anchors)
        pairs += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def longest_rising(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of anchors whose template positions rise, by patience sorting."""
    tops: list[int] = []
    last: list[int] = []
    before = []
    for n, (_, j) in enumerate(anchors):
        pile = bisect_left(tops, j)
        before.append(last[pile - 1] if pile else -1)
        tops[pile:pile + 1], last[pile:pile + 1] = [j], [n]
    out, n = [], last[-1] if last else -1
    while n >= 0:
        out.append(anchors[n])
        n = before[n]
    return out[::-1]


def slack(length: int) -> int:
    """Words that may be put into a template of ``length`` words on either side of where its alignment starts."""
    return max(INSERTED, length // 4)


def align_around(text: list[str], template: list[str], at: int, place: int) -> list[tuple[int, int]]:
    """Pairs as from ``align``, with text[at] on template[place]; each side is aligned from there outwards."""
    further = slack(len(template))
    before = align(text[max(0, at - place - further):at][::-1], template[:place][::-1])
    after = align(text[at + 1:at + len(template) - place + further], template[place + 1:])
    return [*((at - 1 - i, place - 1 - j) for i, j in reversed(before)), (at, place),
            *((at + 1 + i, place + 1 + j) for i, j in after)]


def license_texts() -> list[tuple[str, str, str]]:
    """The whole texts of common licenses, as templates."""
    files = sorted((resources.files(__package__) / "license_texts").iterdir(), key=lambda f: f.name)
    names = [f.name.removesuffix(".txt") for f in files]
    return [(name, f.read_text("utf-8"), TEXT_TELLING.get(name, "")) for name, f in zip(names, files)]


class LicenseScanner:
    """Finds the notices of a list of (license, template, telling words) in one text at a time.

    The telling words, apart by spaces, must all align; they may be left out.
    """

    def __init__(self, templates: list[tuple[str, ...]], coverage: float):
        self.coverage = coverage
        self.templates = []
        self.by_word: dict[str, list[tuple[int, int]]] = {}
        self.whole: list[tuple[int, Counter[str]]] = []
        self.by_block: dict[tuple[str, ...], list[tuple[int, int]]] = {}
        for number, (name, text, *telling) in enumerate(templates):
            words = WORD.findall(text.lower())
            needed = " ".join(telling).lower().split()
            barred = set().union(*(b for start, b in BARRED.items() if name.startswith(start))).difference(words)
            self.templates.append((name, words, frozenset(needed), barred))
            if needed:
                self.by_word.setdefault(needed[0], []).append((number, words.index(needed[0])))
            else:
                self.whole.append((number, Counter(words)))
                for i in range(0, len(words), BLOCK):
                    self.by_block.setdefault(tuple(words[i:i + BLOCK]), []).append((number, i))

    def places(self, words: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Where to align: (template, position in it, position in the text, the same word or block before and after)."""
        known, at_word = set(words), {}
        for word in known.intersection(self.by_word):
            open_ones = [(n, place) for n, place in self.by_word[word] if self.templates[n][2] <= known]
            if open_ones:
                at_word[word] = open_ones, []
        if at_word:
            for at, word in enumerate(words):
                if word in at_word:
                    at_word[word][1].append(at)
        for open_ones, ats in at_word.values():
            for (number, place), (before, at, after) in product(open_ones, zip([-1, *ats], ats, [*ats[1:], len(words)])):
                yield number, place, at, before, after
        yield from self.regions(words, known)

    def regions(self, words: list[str], known: set[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """One place for each template without telling words and each region where it may stand.

        Shared blocks whose template would begin at about the same word make a region; the
        beginning that most of them agree on is aligned.  A region that doesn't hold enough of the
        template's words, whatever their order, is left out.
        """
        possible = {}
        for number, vocabulary in self.whole:
            missed = vocabulary.total() * (1 - self.coverage) + 1e-9
            if len(words) >= vocabulary.total() - missed and len(vocabulary.keys() - known) <= missed:
                possible[number] = vocabulary
        if not possible:
            return
        begins: dict[tuple[int, int], dict[int, list[int]]] = {}
        for at, block in enumerate(zip(*(words[i:] for i in range(BLOCK)))):
            for number, place in self.by_block.get(block, ()):
                if number in possible:
                    region = number, (at - place) // slack(len(self.templates[number][1]))
                    begins.setdefault(region, {}).setdefault(at - place, []).append(at)
        for (number, _), ats in begins.items():
            begin = max(ats, key=lambda b: (len(ats[b]), -b))
            at, length = ats[begin][len(ats[begin]) // 2], len(self.templates[number][1])
            here = Counter(words[max(0, begin - slack(length)):max(0, begin + length + slack(length))])
            if (here & possible[number]).total() >= self.coverage * length - 1e-9:
                yield number, at - begin, at, -1, len(words)

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(license, coverage, start, end) of each notice, in characters, by start; the fullest of those that overlap."""
        if not text:
            return []
        same_length = len(lowered := text.lower()) == len(text)
        words = WORD.findall(lowered) if same_length else [w.lower() for w in WORD.findall(text)]
        found, seen = [], set()
        for number, place, at, before, after in self.places(words):
            if (number, at, place) in seen:
                continue
            name, template, needed, barred = self.templates[number]
            further = slack(len(template))
            # Repeated notices stand between each other's telling words; one notice may also name its word twice.
            for low, high in dict.fromkeys([(before + 1, after), (0, len(words))]):
                low, high = max(low, at - place - further), min(high, at + len(template) - place + further)
                if not needed.issubset(words[low:high]):
                    continue
                pairs = align_around(words[low:high], template, at - low, place)
                seen.update((number, low + i, j) for i, j in pairs)
                first, last = low + pairs[0][0], low + pairs[-1][0]
                if (len(pairs) >= self.coverage * len(template) - 1e-9 and needed <= {template[j] for _, j in pairs}
                        and barred.isdisjoint(words[first:last + 1])):
                    found.append((2 * len(pairs) - len(template), len(pairs) / len(template), name, first, last))
                    break
        if not found:
            return []
        spans = [m.span() for m in WORD.finditer(lowered if same_length else text)]
        kept: list[tuple[str, float, int, int]] = []
        taken: set[int] = set()
        for _, share, name, first, last in sorted(found, key=lambda f: (-f[0], -f[1], f[4] - f[3], f[3], f[2])):
            if taken.isdisjoint(range(first, last + 1)):
                taken.update(range(first, last + 1))
                kept.append((name, share, spans[first][0], spans[last][1]))
        return sorted(kept, key=lambda k: k[2])


def scan_licenses(docs: DataFrame, templates: list[tuple[str, ...]] | None = None,
                  coverage: float = 0.8) -> DataFrame:
    """One row for each license notice in a document: (doc_id, license, coverage, start, end).

    A notice counts when at least ``coverage`` of its template's words align, and
    with them all words that tell the license apart, such as its version.
    NULL and empty texts have none; repeated rows report theirs each; other
    columns of ``docs`` are ignored.
    """
    scanner = LicenseScanner(templates or TEMPLATES + license_texts(), coverage)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, *notice) for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for notice in scanner.scan(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "start", "end"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, FOUND)


def license_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All license notices in the documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
