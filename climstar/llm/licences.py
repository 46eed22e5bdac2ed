"""Licence notices in running text, by MinHash bands over text windows.

Every text is covered by overlapping windows about as long as the templates.
A window and a template that share enough word shingles agree in at least one
band of their MinHash signatures with a stated probability, which sets the
number of bands. Windows retrieved that way are verified: the share of the
template's shingles that really stand there decides.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climstar.llm.storage import table

GNU = [("GPL", "General", "1.0"), ("GPL", "General", "2.0"), ("GPL", "General", "3.0"),
       ("LGPL", "Library General", "2.0"), ("LGPL", "Lesser General", "2.1"),
       ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0")]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def gnu_notices() -> list[tuple[str, str]]:
    """Notices of the GNU licences; a name without a number leaves it open."""
    notices = []
    for name, title, number in GNU:
        version = number.removesuffix(".0")
        terms = (f"you can redistribute it and/or modify it under the terms of the GNU {title}"
                 " Public License as published by the Free Software Foundation")
        notices += [(f"{name}-{number}", notice) for notice in (
            f"This work is licensed under the GNU {title} Public License, version {version}",
            f"licensed under the GNU {title} Public License, version {version}",
            f"licensed under the GNU {title} Public License v{number}",
            f"{terms}, either version {version}", f"{terms}, version {version}")]
    for name, title in dict.fromkeys((name, title) for name, title, _ in GNU):
        notices += [(name, f"{verb} under the {terms}GNU {title} Public License")
                    for verb, terms in (("licensed", ""), ("modify it", "terms of the "))]
    return notices


#: Licences and the notices that declare them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License."
     " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"
     " of this software and associated documentation files"),
    *gnu_notices(),
    ("BSD", "Redistribution and use in source and binary forms, with or without"
     " modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose"
     " with or without fee is hereby granted, provided that the above copyright notice and"
     " this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any"
     " purpose with or without fee is hereby granted"),
    ("ISC", "Licensed under the ISC License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License,"
     " v. 2.0"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version"
     " 1.1"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    *[(f"CC-{code}-{number}", notice) for code, title in CREATIVE_COMMONS.items()
      for number, area in (("4.0", "International"), ("3.0", "Unported"))
      for notice in (f"Licensed under CC {code} {number}",
                     f"licensed under a Creative Commons {title} {number} {area} License",
                     f"This work is licensed under a Creative Commons {title} {number}"
                     f" {area} License")],
    ("All-Rights-Reserved", "All rights reserved"),
]
WORD = re.compile(r"[^\W_]+")
MIX = np.uint64(0x9E3779B97F4A7C15)


def band_count(similarity: float, probability: float) -> int:
    """One-row bands needed to meet with ``probability`` at ``similarity``."""
    return math.ceil(math.log(1 - probability) / math.log(1 - similarity))


class WordHashes(dict):
    """Word to 64-bit hash; remembers up to ``limit`` words."""

    limit = 300_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, given the words' hashes."""
    n = max(0, len(codes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = (out ^ codes[i:i + n]) * MIX
        out ^= out >> np.uint64(29)
    return out


def window_minima(minima: np.ndarray, wide: int) -> np.ndarray:
    """Minima over windows of ``wide`` columns, a power of two, in each row.

    Windows at the end are shorter.
    """
    reach = 1
    while reach < wide:
        minima = minima.copy()
        np.minimum(minima[:, :-reach], minima[:, reach:], out=minima[:, :-reach])
        reach *= 2
    return minima


@dataclass
class Template:
    name: str
    shingles: np.ndarray
    window: int
    size: int  # words in a shingle
    order: dict[int, int]  # places of the shingles that it has only once
    #: What sets it apart from each template of another licence that is nearly
    #: the same: one shingle at least of every array has to be there.
    telling: list[np.ndarray] = field(default_factory=list)


def notice_runs(shingles: np.ndarray, template: Template) -> Iterator[np.ndarray]:
    """Places of the template's shingles, parted into single notices.

    A notice ends at a gap longer than the template, or where the template
    starts again: at the last step back in it before a shingle repeats.
    """
    hits = np.flatnonzero(np.isin(shingles, template.shingles))
    start, back, before, seen = 0, 0, -1, {}
    for k, at in enumerate(hits):
        if k > start and at - hits[k - 1] > len(template.shingles):
            yield hits[start:k]
            start = k
        place = template.order.get(int(shingles[at]))
        if place is None:
            continue
        if place <= before:
            back = k
        if seen.get(place, -1) >= start:
            yield hits[start:back]
            start = back
        seen[place], before = k, place
    if len(hits):
        yield hits[start:]


class Scanner:
    """Finds templates in texts; see ``find_notices`` for the parameters."""

    def __init__(self, notices: list[tuple[str, str]], shingle: int,
                 containment: float, probability: float):
        self.shingle, self.containment = shingle, containment
        self.hashes = WordHashes()
        self.templates = []
        for name, text in notices:
            codes = self.codes(self.words(text)[0])
            if size := min(shingle, len(codes)):
                found, order, times = np.unique(shingle_hashes(codes, size),
                                                return_index=True, return_counts=True)
                self.templates.append(
                    Template(name, found, 1 << (len(found) - 1).bit_length(), size,
                             dict(zip(found[times == 1].tolist(), order[times == 1].tolist()))))
        sets = [(t.name, set(t.shingles.tolist())) for t in self.templates]
        for template, (name, own) in zip(self.templates, sets):
            for other, shingles in sets:
                if other != name and containment <= len(own & shingles) / len(own) < 1:
                    template.telling.append(np.array(list(own - shingles), np.uint64))
        # A window is less than twice as long as its template and may miss an
        # eighth of it: this is the least similarity of a true pair.
        least = containment * 7 / 8 / 2
        rng = np.random.default_rng(1)
        self.keys = rng.integers(1, 1 << 63, band_count(least, probability),
                                 np.uint64) | np.uint64(1)
        self.bands: dict[int, list[dict[int, list[int]]]] = {}
        self.quick: dict[int, np.ndarray] = {}
        #: Templates too short for a full shingle, by their number of words.
        self.short: dict[int, list[int]] = {}
        for i, template in enumerate(self.templates):
            if template.size < shingle:
                self.short.setdefault(template.size, []).append(i)
                continue
            bands = self.bands.setdefault(template.window, [{} for _ in self.keys])
            quick = self.quick.setdefault(
                template.window, np.zeros((len(self.keys), 1 << 16), bool))
            for band, key in enumerate(self.keys):
                low = int((template.shingles * key).min())
                bands[band].setdefault(low, []).append(i)
                quick[band, low & 0xFFFF] = True

    def codes(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))

    @staticmethod
    def words(text: str) -> tuple[list[str], list[tuple[int, int]]]:
        spans = [m.span() for m in WORD.finditer(text)]
        return [text[a:b].lower() for a, b in spans], spans

    def candidates(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(template, first, last shingle) of windows that share a band."""
        signed = shingles * self.keys[:, None]
        row = np.arange(len(self.keys))[:, None]
        for window, bands in self.bands.items():
            step = max(1, window // 8)
            starts = np.arange(0, len(shingles), step)
            minima = window_minima(
                np.minimum.reduceat(signed, starts, axis=1) if step > 1 else signed,
                window // step)
            hits = self.quick[window][row, minima & np.uint64(0xFFFF)]
            for band, i in zip(*np.nonzero(hits)):
                for template in bands[band].get(int(minima[band, i]), ()):
                    yield template, int(i) * step, int(i) * step + window

    def regions(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(template, begin, end) of candidates with what is around them, merged."""
        i, end = -1, 0
        for template, first, last in sorted(set(self.candidates(shingles))):
            around = self.templates[template].window
            if template != i or first - around > end:
                if i >= 0:
                    yield i, begin, end
                i, begin = template, max(0, first - around)
            end = last + around
        if i >= 0:
            yield i, begin, end

    def scan(self, text: str) -> list[tuple[str, int, int, float]]:
        """(licence, start, end, containment) of each notice, in text order."""
        codes = self.codes(WORD.findall(text.lower()))
        shingles = shingle_hashes(codes, self.shingle)
        found: dict[tuple[int, int, int], tuple[float, np.ndarray]] = {}
        for size, short in self.short.items():
            runs = shingle_hashes(codes, size)
            for i in short:
                for at in np.flatnonzero(runs == self.templates[i].shingles[0]):
                    found[i, int(at), int(at)] = 1.0, at + np.arange(1)
        for i, begin, end in self.regions(shingles) if len(shingles) else ():
            template = self.templates[i]
            near = shingles[begin:end]
            for run in notice_runs(near, template):
                share = len(np.unique(near[run])) / len(template.shingles)
                if share >= self.containment and all(
                        np.isin(telling, near[run]).any() for telling in template.telling):
                    found[i, begin + int(run[0]), begin + int(run[-1])] = share, begin + run
        if not found:
            return []
        _, spans = self.words(text)
        rows = {(self.templates[i].name, spans[a][0],
                 spans[b + self.templates[i].size - 1][1], share)
                for (i, a, b), share in self.best(found).items()}
        return sorted(rows, key=lambda r: (r[1], r[2], r[0]))

    def best(self, found: dict[tuple[int, int, int], tuple[float, np.ndarray]]
             ) -> dict[tuple[int, int, int], float]:
        """Of the matches at the same place, the one that fits best.

        That is the one with most words in place, then with the highest
        containment: a notice that names a version fits better than the part
        of it that names none. A match is at the same place as a better one
        when most of its shingles are.
        """
        kept: dict[tuple[int, int, int], float] = {}
        taken: set[int] = set()
        for key, (share, places) in sorted(
                found.items(), key=lambda f: (-len(f[1][1]) - self.templates[f[0][0]].size,
                                              -f[1][0], f[0])):
            places = set(places.tolist())
            if 2 * len(places & taken) <= len(places):
                kept[key] = share
                taken |= places
        return kept


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 notices: list[tuple[str, str]] | None = None, shingle: int = 5,
                 containment: float = 0.8, probability: float = 0.999) -> DataFrame:
    """Licence notices in texts: id, licence, start, end and containment.

    A notice counts where at least ``containment`` of a template's shingles of
    ``shingle`` words stand together; windows with that much are retrieved
    with ``probability`` at least. A template with fewer words than a shingle
    has to stand there in full, and where licences have nearly the same notice,
    so has a part that tells them apart. Of several at one place the best
    counts. Case and punctuation don't matter. One row
    per notice; start and end are characters of the text. A null or empty text
    has none, and repeated rows each give theirs.
    """
    templates = notices if notices is not None else NOTICES
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, shingle, containment, probability)
        for batch in batches:
            rows = [(i, *hit) for i, text in enumerate(batch.column("text"))
                    for hit in scanner.scan(text.as_py())]
            if rows:
                at, names, starts, ends, shares = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(at)), pa.array(names),
                     pa.array(starts, pa.int64()), pa.array(ends, pa.int64()),
                     pa.array(shares)], ["id", "licence", "start", "end", "containment"])

    return (docs.select(docs[id_col].alias("id"),
                        F.coalesce(docs[text_col], F.lit("")).alias("text"))
            .mapInArrow(scan, f"id {id_type}, licence string, start long, end long,"
                              " containment double")
            .withColumnRenamed("id", id_col))


def licence_notices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place."""
    return find_notices(table(spark, source_dir, "documents"))
