"""Finds licence notices in texts by comparing text windows with templates.

Templates and texts are sets of five-word shingles. For a template of n shingles, each text is cut into
windows of 2n shingles that start every n, so that each whole notice lies inside some window and makes
up at least half of it. Each of the MinHash bands then picks the same shingle from the window and the
template with a chance of at least one half, and all bands miss a notice once in 65,000 times. A template
of one shingle is looked up directly; one of fewer than five words is a single shingle of its own length.

Whole licences are found by their passages: each body is cut into templates of one size, and passages that follow
each other in a text, as they do in the licence, make one notice.

Windows that share a band with a template only tell where to look. The text around them is searched for the
stretches that hold most of the template's shingles. That share, the exact containment, must reach the threshold.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import map_texts
from fleetpulse.llm.words import PLAIN, mixed, shingles, word_hashes
from fleetpulse.sources.tables import read_table

SHINGLE_WORDS, BANDS, LEAST_CONTAINMENT = 5, 16, 0.8
#: Words of a passage of a whole licence, and the most characters between passages of one notice.
PASSAGE_WORDS, PASSAGE_GAP = 40, 400

#: Notices by which texts and files state their licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("All-Rights-Reserved", "All rights reserved"),
    ("MIT", "under the MIT License"),
    ("MIT", "under an MIT License"),
    ("MIT", "under MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "under the Apache 2.0 License"),
    ("Apache-2.0", "under Apache 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License v3"),
    ("GPL-3.0", "GNU GPL v3"),
    ("GPL-3.0", "under the GPLv3"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License v2"),
    ("GPL-2.0", "GNU GPL v2"),
    ("GPL-2.0", "under the GPLv2"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "GNU Lesser General Public License v3"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", "GNU Lesser General Public License v2.1"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "GNU Affero General Public License v3"),
    # file headers that name the version, if any, only after more text
    ("GPL", "GNU General Public License as published"),
    ("LGPL", "GNU Lesser General Public License as published"),
    ("AGPL", "GNU Affero General Public License as published"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "2-Clause BSD License"),
    ("BSD-2-Clause", "Simplified BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "3-Clause BSD License"),
    ("ISC", "under the ISC License"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("CC-BY-4.0", "under CC BY 4.0"),
    ("CC-BY-SA-4.0", "under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    *((name, f"SPDX-License-Identifier: {name}") for name in """MIT Apache-2.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 AGPL-3.0
      BSD-2-Clause BSD-3-Clause ISC MPL-2.0 Unlicense CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0""".split()),
]


def license_bodies() -> list[tuple[str, str]]:
    """(licence, text) of the whole licences that come with this package."""
    folder = files("fleetpulse.llm") / "licenses"
    return sorted((file.name.removesuffix(".txt"), file.read_text()) for file in folder.iterdir())


def passages(bodies: list[tuple[str, str]]) -> list[tuple[str, str, int]]:
    """(licence, text, number) of the passages of each body; those that an earlier body has too are left out."""
    out, met = [], set()
    for name, body in bodies:
        words = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", body)
        own = [" ".join(words[i:i + PASSAGE_WORDS]) for i in range(0, len(words) - PASSAGE_WORDS + 1, PASSAGE_WORDS)]
        out += [(name, text, i) for i, text in enumerate(own) if text.lower() not in met]
        met.update(text.lower() for text in own)
    return out


def bands_of(hashes: np.ndarray, band: int) -> np.ndarray:
    """The order in which a band prefers shingles; the smallest value wins."""
    return mixed(hashes + np.uint64((band + 1) * 0xD1342543DE82EF95 % (1 << 64)))


@dataclass
class Template:
    """``passage`` is the number of a passage in its licence, or none for a notice of its own."""

    name: str
    hashes: np.ndarray
    best: list[int]
    passage: int | None = None


def best_stretches(places: list[int], hashes: list[int], size: int, least: float) -> list[tuple[int, int, float]]:
    """(first, last, containment) of the stretches that hold enough of a template of ``size`` shingles.

    ``places`` and ``hashes`` are the text's shingles that the template has too. A stretch is at most twice
    as long as the template. The fullest come first, then the shortest, and none share a shingle.
    """
    def fullest(i: int, limit: int) -> None:
        seen, last = set(), places[i]
        for j in range(i, len(places)):
            if places[j] >= min(limit, places[i] + 2 * size):
                break
            if hashes[j] not in seen:
                seen.add(hashes[j])
                last = places[j]
        if len(seen) >= least * size:
            heapq.heappush(waiting, (-len(seen), last - places[i], i, last))

    waiting, taken, out = [], set(), []
    for i in range(len(places)):
        fullest(i, places[-1] + 1)
    while waiting:
        found, _, i, last = heapq.heappop(waiting)
        stretch = range(places[i], last + 1)
        limit = next((place for place in stretch if place in taken), None)
        if limit is None:
            taken.update(stretch)
            out.append((places[i], last, -found / size))
        elif limit > places[i]:
            fullest(i, limit)
    return out


def joined_passages(found: list[tuple[str, int, int, float, int]]) -> list[tuple[str, int, int, float]]:
    """One match for passages that follow each other as in their licence; its containment counts those missing between."""
    runs: dict[str, list] = defaultdict(list)
    for name, start, end, share, number in sorted(found, key=lambda m: (m[1], m[4])):
        own = runs[name]
        if own and own[-1][-1][4] < number and start <= own[-1][-1][2] + PASSAGE_GAP:
            own[-1].append((name, start, end, share, number))
        else:
            own.append([(name, start, end, share, number)])
    return [(name, run[0][1], max(x[2] for x in run), sum(x[3] for x in run) / (run[-1][4] - run[0][4] + 1))
            for name, own in runs.items() for run in own]


def whole_notices(found: list[tuple[str, int, int, float]]) -> list[tuple[str, int, int, float]]:
    """The matches by start; of those of one licence that overlap, the longest."""
    kept: dict[str, list] = defaultdict(list)
    for match in sorted(found, key=lambda m: (m[1], -m[2])):
        own = kept[match[0]]
        if not own or own[-1][2] <= match[1]:
            own.append(match)
        elif match[2] - match[1] > own[-1][2] - own[-1][1]:
            own[-1] = match
    return sorted((match for own in kept.values() for match in own), key=lambda m: (m[1], m[0]))


class Matcher:
    """Templates by the words in a shingle and the number of shingles, with what each band picks from them."""

    def __init__(self, templates: list[tuple[str, str]], bodies: list[tuple[str, str]] = ()):
        self.by_words: dict[int, dict[int, list[Template]]] = defaultdict(lambda: defaultdict(list))
        for name, text, passage in [*((name, text, None) for name, text in templates), *passages(bodies)]:
            words = word_hashes(text.encode().lower(), PLAIN)[0]
            if not len(words):
                raise ValueError(f"the template of {name} has no words")
            n_words = min(SHINGLE_WORDS, len(words))
            found = np.unique(shingles(words, n_words))
            template = Template(name, found, [int(bands_of(found, b).min()) for b in range(BANDS)], passage)
            self.by_words[n_words][len(found)].append(template)
        self.by_words = {n_words: dict(by_size) for n_words, by_size in self.by_words.items()}

    def find(self, texts: list[str], least: float) -> list[list[tuple[str, int, int, float]]]:
        """Per text: (template, start, end, containment) of each notice; code points, end exclusive."""
        data = [text.encode() for text in texts]
        joined = b"\n".join(data).lower()
        begins = np.cumsum([0, *(len(x) + 1 for x in data)])
        words, starts, ends = word_hashes(joined, PLAIN)
        owner = np.searchsorted(begins, starts, "right") - 1
        out, parts = [[] for _ in texts], [[] for _ in texts]
        for n_words, by_size in self.by_words.items():
            runs = shingles(words, n_words)
            # a run over two texts belongs to neither
            whole = np.flatnonzero(owner[:len(runs)] == owner[n_words - 1:])
            runs, own = runs[whole], owner[whole]
            for template, first, last, share in self._matches(by_size, runs, own, least):
                text = own[first]
                a, b = starts[whole[first]] - begins[text], ends[whole[last] + n_words - 1] - begins[text]
                start = len(data[text][:a].decode())
                match = template.name, start, start + len(data[text][a:b].decode()), share
                if template.passage is None:
                    out[text].append(match)
                else:
                    parts[text].append((*match, template.passage))
        return [whole_notices(x + joined_passages(y)) for x, y in zip(out, parts, strict=True)]

    @staticmethod
    def _matches(by_size: dict[int, list[Template]], runs: np.ndarray, own: np.ndarray,
                 least: float) -> Iterator[tuple[Template, int, int, float]]:
        """(template, first run, last run, containment) of every notice; ``own`` is each run's text."""
        if not len(runs):
            return
        begin = np.flatnonzero(np.diff(own, prepend=-1))
        length = np.diff(begin, append=len(own))
        begin, end = np.repeat(begin, length), np.repeat(begin + length, length)
        picked = [bands_of(runs, band) for band in range(BANDS)] if max(by_size) > 1 else []
        for size, templates in by_size.items():
            if size == 1:
                for i in np.flatnonzero(np.isin(runs, np.concatenate([t.hashes for t in templates]))).tolist():
                    yield from ((t, i, i, 1.0) for t in templates if t.hashes[0] == runs[i])
                continue
            cells = np.flatnonzero((np.arange(len(runs)) - begin) % size == 0)
            followed = np.append(own[cells[1:]] == own[cells[:-1]], False)
            near = defaultdict(set)
            for band, order in enumerate(picked):
                least_of = np.minimum.reduceat(order, cells)
                window = np.where(followed, np.minimum(least_of, np.append(least_of[1:], least_of[-1])), least_of)
                for i in np.flatnonzero(np.isin(window, np.array([t.best[band] for t in templates], np.uint64))).tolist():
                    for k, template in enumerate(templates):
                        if window[i] == template.best[band]:
                            near[k].add(int(cells[i]))
            for k, places in near.items():
                areas = []
                for place in sorted(places):
                    # a notice that the window holds a part of lies in here as a whole
                    a, b = max(int(begin[place]), place - 2 * size), min(int(end[place]), place + 4 * size)
                    if areas and a < areas[-1][1]:
                        areas[-1][1] = b
                    else:
                        areas.append([a, b])
                for a, b in areas:
                    hits = a + np.flatnonzero(np.isin(runs[a:b], templates[k].hashes))
                    for found in best_stretches(hits.tolist(), runs[hits].tolist(), size, least):
                        yield templates[k], *found


def find_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_CONTAINMENT,
                 id_col: str = "doc_id", text_col: str = "text", bodies: list[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, license, start, end, containment): one row per notice found in each whole text.

    Offsets count code points, the end is exclusive. Null, empty and unlicensed texts have no rows;
    rows that repeat in ``docs`` repeat here. ``bodies`` are whole licences, by default those of ``license_bodies``.
    """
    matcher = docs.sparkSession.sparkContext.broadcast(Matcher(templates, license_bodies() if bodies is None else bodies))
    kind = pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("containment", pa.float64())])

    def notices(texts: list[str]) -> list[pa.Array]:
        found = [[dict(zip(kind.names, x, strict=True)) for x in each] for each in matcher.value.find(texts, least)]
        return [pa.array(found, pa.list_(kind))]

    return (map_texts(docs, id_col, text_col, notices,
                      "found array<struct<license:string,start:int,end:int,containment:double>>")
            .select("doc_id", F.explode("found").alias("found")).select("doc_id", "found.*"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in every document, with its place and how much of the template it holds."""
    return find_notices(read_table(spark, data_dir, "documents"))
