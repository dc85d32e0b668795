"""License notices in whole texts, found by MinHash bands over windows and verified by containment.

A notice counts as found where a stretch of text holds at least three quarters of its word shingles.
Each text is covered by overlapping windows half again as long as a notice, so that every occurrence
lies whole in one of them.  A window and a notice are compared by minimum hashes, each a band of its
own: with a similarity of a quarter or more, as the window sizes ensure, they agree in at least one of
64 bands with a chance of over 0.99999998.  Only windows that agree are checked shingle by shingle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from .words import SHINGLE_WORDS, mix, slices, split_words, window_hashes

BANDS = 64
CONTAINMENT = 0.75
MOST_NOTICES = 10_000
EDGE = b".,;:()[]\"'*#/<>"

# Sentences that state under which terms a text may be used, by SPDX name where there is one.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
            "published by the Free Software Foundation"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("reserved", "All rights reserved."),
    *((f"{name}GPL", f"you can redistribute it and/or modify it under the terms of the GNU {kind} General Public License "
                     "as published by the Free Software Foundation")
      for name, kind in (("L", "Lesser"), ("L", "Library"), ("A", "Affero"))),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software."),
    ("MIT", "The software is provided \"as is\", without warranty of any kind, express or implied, including but not "
            "limited to the warranties of merchantability"),
    ("BSD", "This software is provided by the copyright holders and contributors \"as is\" and any express or implied "
            "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
            "particular purpose are disclaimed."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License "
                   "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
                   "implied."),
    ("GPL", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
            "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."),
]

# What licenses are called in sentences such as "Licensed under the MIT License".
NAMES = {
    "MIT": ["MIT License", "MIT licence", "MIT"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache License v2.0", "Apache 2.0 License",
                   "Apache-2.0 License", "Apache 2.0", "Apache-2.0"],
    "BSD": ["BSD License", "BSD-style license", "BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0",
                "MPL 2.0", "MPL-2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero"],
    "GFDL": ["GNU Free Documentation License", "GFDL"],
    "EUPL-1.2": ["EUPL", "EUPL 1.2", "EUPL v1.2", "EUPL, Version 1.2", "EUPL-1.2", "European Union Public Licence",
                 "European Union Public Licence 1.2", "European Union Public Licence v. 1.2"],
}
for _short, _long in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL", "Affero ")):
    NAMES[_short] = [f"GNU {_long}General Public License", f"GNU {_short}", _short]
    for _version in {"GPL": ("2", "3"), "LGPL": ("2.1", "3"), "AGPL": ("3",)}[_short]:
        NAMES[f"{_short}-{_version if '.' in _version else _version + '.0'}"] = [
            *(f"GNU {_long}General Public License{between}{_version}" for between in (" version ", " v")),
            *(f"{start}{_short}{between}{_version}" for start in ("", "GNU ") for between in ("v", " v", "-", " version "))]
for _short, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version, _area in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        NAMES[f"CC-{_short}-{_version}"] = [
            f"CC {_short} {_version}", f"CC-{_short} {_version}", f"CC-{_short}-{_version}",
            *(f"Creative Commons {_long} {_version}{end}" for end in ("", " License", f" {_area} License"))]
NOTICES += [(license, f"{verb} under {link}{name}") for license, names in NAMES.items() for name in names
            for verb in ("licensed", "released", "distributed", "available", "published", "provided")
            for link in ("", "a " if name.startswith("C") else "the terms of the ", "the ")]
# Tags of source files such as "SPDX-License-Identifier: MIT", and "This project is MIT licensed".
NOTICES += [(license, f"SPDX-License-Identifier: {license}{end}") for license in NAMES
            for end in (("", "-only", "-or-later") if "GPL-" in license or license == "GFDL" else ("",))]
NOTICES += [(license, f"is {name} licensed") for license, names in NAMES.items() for name in names if " " not in name]


class Notice(NamedTuple):
    place: int
    license: str
    size: int
    shingles: np.ndarray


def _hashes(texts: pa.Array):
    """Word hashes that ignore the case of A-Z and punctuation around a word."""
    words = split_words(texts, lower=True)
    own = np.fromiter((xxhash.xxh3_64_intdigest(w.strip(EDGE)) for w in words.vocab.to_pylist()), np.uint64,
                      len(words.vocab))
    return words, own[words.codes] if len(words.codes) else np.zeros(0, np.uint64)


def _minima(hashes: np.ndarray, starts: np.ndarray, band: int) -> np.ndarray:
    """The least value of each block under the band's own order of all shingles."""
    a, b = mix(np.array([2 * band + 1, 2 * band + 2], np.uint64)).astype(np.uint32)
    return np.minimum.reduceat(hashes * (a | np.uint32(1)) + b, starts)


class Scanner:
    """Finds notices in batches of texts.  Those of similar length and equal shingle size are sought together."""

    def __init__(self, notices: list[tuple[str, str]]):
        if len(notices) > MOST_NOTICES:
            raise ValueError(f"at most {MOST_NOTICES} notices can be sought at a time")
        self.classes: dict[tuple[int, int], list[Notice]] = {}
        words, hashes = _hashes(pa.array([text for _, text in notices], pa.string()))
        for place, (name, _) in enumerate(notices):
            own = hashes[words.starts[place]:words.starts[place + 1]]
            if len(own):
                size = min(SHINGLE_WORDS, len(own))
                shingles = np.unique(window_hashes(own, size))
                reach = 1 << (len(own) - size).bit_length()  # a power of two, no less than the shingles
                self.classes.setdefault((size, reach), []).append(Notice(place, name, size, shingles))
        self.minima, self.marks = {}, {}
        for key, own in self.classes.items():
            shingles = np.concatenate([notice.shingles for notice in own])
            starts = np.cumsum([0, *(len(notice.shingles) for notice in own[:-1])])
            self.marks[key] = np.zeros(1 << 20, bool)
            self.marks[key][shingles >> np.uint64(44)] = True
            self.minima[key] = []
            for band in range(BANDS if key[1] > 1 else 1):  # single shingles agree in every band or in none
                places: dict[int, list[int]] = {}
                for n, least in enumerate(_minima((shingles >> np.uint64(32)).astype(np.uint32), starts, band).tolist()):
                    places.setdefault(least, []).append(n)
                self.minima[key].append((np.array(sorted(places), np.uint32), places))

    def find(self, texts: pa.Array) -> list[tuple[int, Notice, float, int, int]]:
        """Text, notice, containment, first word and number of words of every occurrence."""
        words, hashes = _hashes(texts)
        found, by_size = [], {}
        for (size, reach), notices in self.classes.items():
            if size not in by_size:
                runs = window_hashes(hashes, size)
                owner = np.repeat(np.arange(len(texts)), np.diff(words.starts))[:len(runs)]
                last = words.starts[owner + 1] - size if len(runs) else np.zeros(0, np.int64)
                valid = np.flatnonzero(np.arange(len(runs)) <= last)
                runs, owner = runs[valid], owner[valid]
                by_size[size] = runs, owner, valid, np.arange(len(runs)) - np.searchsorted(owner, owner)
            runs, owner, valid, behind = by_size[size]
            if not len(valid):
                continue
            step, width = max(reach // 2, 1), 1 if reach == 1 else 3
            blocks = np.flatnonzero(behind % step == 0)
            for k, notice in self._candidates(runs, owner, blocks, width, (size, reach)):
                a = blocks[k]
                b = min(a + step * width, np.searchsorted(owner, owner[a], side="right"))
                hits = np.flatnonzero(np.isin(runs[a:b], notice.shingles))
                for x, y, share in _stretches(hits.tolist(), runs[a:b][hits].tolist(), len(notice.shingles)):
                    first = int(valid[a + x] - words.starts[owner[a]])
                    found.append((int(owner[a]), notice, share, first, y - x + size))
        return self._joined(found)

    def _candidates(self, runs, owner, blocks, width, key):
        """Windows, by their first block, that agree with a notice in some band.

        Only blocks near a shingle of some notice are compared: no other can agree.
        """
        near = np.flatnonzero(self.marks[key][runs >> np.uint64(44)])
        near = np.unique(np.searchsorted(blocks, near, side="right") - 1)
        near = np.unique(np.concatenate([near + k for k in range(1 - width, width)]))
        near = near[(near >= 0) & (near < len(blocks))]
        if not len(near):
            return []
        ends = np.append(blocks[1:], len(runs))[near]
        sizes = ends - blocks[near]
        starts = np.cumsum(sizes) - sizes
        narrow = (runs[np.arange(sizes.sum()) + np.repeat(blocks[near] - starts, sizes)] >> np.uint64(32)).astype(np.uint32)
        texts = owner[blocks[near]]
        same = [(texts[k:] == texts[:len(near) - k]) & (near[k:] == near[:len(near) - k] + k) for k in range(width)]
        pairs = set()
        for band, (values, places) in enumerate(self.minima[key]):
            least = _minima(narrow, starts, band)
            window = least.copy()
            for k in range(1, min(width, len(near))):
                part = window[:len(least) - k]
                window[:len(least) - k] = np.where(same[k], np.minimum(part, least[k:]), part)
            at = np.minimum(np.searchsorted(values, window), len(values) - 1)
            for k in np.flatnonzero(values[at] == window).tolist():
                pairs.update((int(near[k]), n) for n in places[int(window[k])])
        return [(k, self.classes[key][n]) for k, n in sorted(pairs)]

    @staticmethod
    def _joined(found):
        """Of overlapping finds in one text the one with most words in place counts, then the fullest, then the first."""
        best: dict[int, list] = {}
        for row in sorted(found, key=lambda r: (-round(r[2] * len(r[1].shingles)) - r[1].size, -r[2], r[3], r[4], r[1].place)):
            own = best.setdefault(row[0], [])
            if all(row[3] >= other[3] + other[4] or other[3] >= row[3] + row[4] for other in own):
                own.append(row)
        return sorted((row for own in best.values() for row in own), key=lambda r: (r[0], r[3]))


def _stretches(places: list[int], shingles: list[int], total: int) -> list[tuple[int, int, float]]:
    """First and last place and containment of the shortest stretch with most shingles, and of those beside it."""
    waiting, found = [(0, len(places))], []
    while waiting:
        a, b = waiting.pop()
        most = len(set(shingles[a:b]))
        if most < CONTAINMENT * total:
            continue
        last, best = {}, None
        for k in range(a, b):
            last.pop(shingles[k], None)
            last[shingles[k]] = k  # in the order of their last places
            start = next(iter(last.values()))
            if len(last) == most and (best is None or places[k] - places[start] < places[best[1]] - places[best[0]]):
                best = start, k
        found.append((places[best[0]], places[best[1]], most / total))
        waiting += [(a, best[0]), (best[1] + 1, b)]
    return found


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per occurrence: ``doc_id, license, notice, containment, first_word, n_words``.

    notices: pairs of license name and text, at most 10,000, by default ``NOTICES``; notice is the
    place in that list.  Where notices overlap, the one with most words in place counts.  Those of fewer
    than five words are sought as one shingle of their length.  Texts that are null or too short hold no notice and
    give no row; repeated rows give theirs each.  An empty table gives no rows.
    """
    notices = NOTICES if notices is None else notices

    def scan(batches):
        scanner = Scanner(notices)
        for batch in slices(batches):
            found = scanner.find(batch.column("text"))
            if found:
                row, notice, share, first, size = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array([n.license for n in notice]),
                     pa.array([n.place for n in notice]), pa.array(share), pa.array(first), pa.array(size)],
                    ["doc_id", "license", "notice", "containment", "first_word", "n_words"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, license string, notice long, containment double, first_word long, n_words long")
