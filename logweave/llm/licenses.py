"""Licence notices in documents.

Texts and licence templates are reduced to lower-case words.  Every stretch of
text that shares enough word pairs with a template is compared with it by the
Dice coefficient of their pairs, so notices are found singly even where they
follow one another without a break.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the *distribution")
_BSD_NAMES = ("*Neither the name* of the copyright holder nor the names of its contributors may be used to endorse or "
              "promote products derived from this software without specific prior written permission")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to *deal in* the Software without restriction")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "*hereby granted")


def _gnu(name: str, version: str) -> list[str]:
    """The notices of a GNU licence; all of them have the same wordings."""
    short = {"General": "GPL", "Lesser": "LGPL", "Library": "LGPL", "Affero": "AGPL"}[
        next(w for w in ("Lesser", "Library", "Affero", "General") if w in name)]
    free = f"This program is free software: you can redistribute it and/or modify it under the terms of the {name}"
    return [
        f"This work is licensed under the {name}, *version {version}*.",
        f"Licensed under the {name}, *version {version}*.",
        f"Licensed under the {name} *v{version}*.",
        *[f"Licensed under the {gnu}*{short}{form}*." for gnu in ("", "GNU ") for form in (f" v{version}", f"v{version}", f" {version}")],
        f"{free} as published by the Free Software Foundation, either *version {version}* of the License",
        f"{free} *version {version}* as published by the Free Software Foundation",
    ]


def _creative_commons() -> dict[str, list[str]]:
    parts = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    found = {}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version, scope in (("4*.0", "International"), ("3*.0", "Unported"), ("2.5*", "Generic"), ("2*.0", "Generic")):
            name = "-".join(parts[p] for p in kind.split("-"))
            found[f"CC-{kind}-{version.replace('*', '')}"] = [
                f"Licensed under *CC {kind} {version}.",
                f"This work is licensed under a Creative Commons *{name} {version} {scope} License."]
    return found


#: Usual wordings of licence notices by SPDX identifier.  A notice must have the
#: words between asterisks, which tell the licence from others with like wordings.
#: ``LicenseRef-`` names stand for a family where a notice leaves the version open.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the *Apache* License, *Version 2*.0.",
        "This software is released under the *Apache* License, *Version 2*.0.",
        "Licensed under the *Apache License 2*.0.", "Licensed under the *Apache 2*.0 License.",
        "Licensed under the *Apache* License, *Version 2*.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": ["Released under the *MIT* License.", "This project is licensed under the *MIT* License.", _MIT],
    "MIT OR LicenseRef-GPL": ["Dual licensed under the *MIT and GPL* licenses.", "Dual licensed under the *MIT or GPL* licenses."],
    "MIT OR Apache-2.0": ["Dual licensed under the *MIT and Apache 2*.0 licenses.",
                          "Licensed under either of *Apache License Version 2*.0 or *MIT license* at your option."],
    "MIT-0": [f"{_MIT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
              "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
              "to *do so. THE SOFTWARE* IS PROVIDED"],
    "NCSA": [_MIT.replace("deal in", "deal with")],
    "ISC": ["Released under the *ISC* License.", "This project is licensed under the *ISC* License.",
            f"{_ISC}, provided* that the above copyright notice and this permission notice appear in all copies"],
    "0BSD": [f"{_ISC}. THE SOFTWARE* IS PROVIDED"],
    "BSD-2-Clause": ["Released under the *2-Clause* BSD License.", "Released under the BSD *2-Clause* License.",
                     "This project is licensed under the BSD *2-Clause* License.", f"{_BSD}. THIS SOFTWARE* IS PROVIDED"],
    "BSD-3-Clause": ["Released under the *3-Clause* BSD License.", "Released under the BSD *3-Clause* License.",
                     "This project is licensed under the BSD *3-Clause* License.", f"{_BSD}*. 3. {_BSD_NAMES}"],
    "BSD-4-Clause": [f"{_BSD}*. 3. All *advertising materials* mentioning features or use of this software must display "
                     f"the following acknowledgement: This product includes software developed by the. 4. {_BSD_NAMES}"],
    "LicenseRef-BSD": ["Released under the *BSD* License.", "This project is licensed under the *BSD* License.",
                       _BSD.partition(":")[0]],
    "GPL-1.0": _gnu("*GNU General* Public License", "1"),
    "GPL-2.0": _gnu("*GNU General* Public License", "2"),
    "GPL-3.0": _gnu("*GNU General* Public License", "3"),
    "LicenseRef-GPL": ["This work is licensed under the *GNU General* Public License.", "Licensed under the *GPL*.",
                       "Licensed under the GNU *GPL*."],
    "LGPL-2.0": _gnu("GNU *Library* General Public License", "2") + _gnu("GNU *Lesser* General Public License", "2"),
    "LGPL-2.1": _gnu("GNU *Lesser* General Public License", "2.1"),
    "LGPL-3.0": _gnu("GNU *Lesser* General Public License", "3"),
    "LicenseRef-LGPL": ["This work is licensed under the GNU *Lesser* General Public License."],
    "AGPL-3.0": _gnu("GNU *Affero* General Public License", "3"),
    "LicenseRef-AGPL": ["This work is licensed under the GNU *Affero* General Public License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the *Mozilla* Public License, v. *2*.0.",
                "Licensed under the *Mozilla* Public License, version *2*.0."],
    "MPL-1.1": ["The contents of this file are subject to the *Mozilla* Public License Version *1.1* (the \"License\"); you "
                "may not use this file except in compliance with the License"],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the *Eclipse* Public "
                "License *v1*.0"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the *Eclipse* Public "
                "License *2*.0"],
    "BSL-1.0": ["Distributed under the *Boost* Software License, Version *1*.0.",
                "Permission is hereby granted, free of charge, to any *person or organization* obtaining a copy of the software "
                "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
                "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to "
                "permit third-parties to whom the Software is furnished to do so, all subject to the following"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    **_creative_commons(),
    "CC0-1.0": ["Released under *CC0* 1.0.", "To the extent possible under law, the author has waived all copyright"],
}

#: A tag names one licence or an expression of several.
_ID = r"\(*[A-Za-z0-9.+-]*[A-Za-z0-9+]\)*"
_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)")
_TAGGED = re.compile(r"(?<![^\s(])(?<!WITH )(?!(?:AND|OR|WITH)\s)([A-Za-z0-9.-]+?)(?:-only|-or-later|\+)?(?=[\s()]|$)")
_WORD = re.compile(r"[^\W_]+")
_MARKED = re.compile(r"\*([^*]+)\*")


def _flat(words: list[str]) -> str:
    return f" {' '.join(words)} "


class _Index:
    """The templates' word pairs, and which templates have them."""

    def __init__(self, templates: Mapping[str, list[str]]) -> None:
        self.known: list[tuple[str, int, Counter, list[str]]] = []
        self.by_pair: dict[tuple[str, str], list[int]] = defaultdict(list)
        for name, wordings in templates.items():
            for wording in wordings:
                words = _WORD.findall(wording.lower())
                pairs = Counter(zip(words, words[1:], strict=False))
                for pair in pairs:
                    self.by_pair[pair].append(len(self.known))
                marked = [_flat(_WORD.findall(m)) for m in _MARKED.findall(wording.lower())]
                self.known.append((name, len(words) - 1, pairs, marked))
        self.first_words = {a for a, _ in self.by_pair}


def _stretches(words: list[str], at: list[int], size: int, pairs: Counter,
               least: float) -> Iterator[list[tuple[float, float, int, int]]]:
    """For each hit, the stretches from it on that are similar enough: weight, similarity, first and last word."""
    # 2 min(x, y) / (x + y) bounds the coefficient of sets of x and y pairs.
    fewest, longest = least * size / (2 - least) - 1e-9, size * (2 - least) / least + 1e-9
    needed = max(int(-(-fewest // 1)), 1)
    for i in range(len(at) - needed + 1):
        if at[i + needed - 1] - at[i] + 1 > longest:
            continue
        own, shared, found = Counter(), 0, []
        for k in at[i:]:
            span = k - at[i] + 1
            if span > longest:
                break
            pair = (words[k], words[k + 1])
            own[pair] += 1
            if own[pair] <= pairs[pair]:
                shared += 1
                dice = 2 * shared / (size + span)
                if dice >= least:
                    found.append((shared * dice, dice, at[i], k + 1))
        if found:
            yield found


def scan_text(text: str, index: _Index, least: float) -> list[tuple[str, float, int, int]]:
    """Notices in one text: licence, similarity, and start and length in characters.

    Of notices that overlap, the one with the largest product of shared pairs
    and similarity stays, so a whole licence text outweighs a sentence in it;
    of equal ones, the first by name.  What lies between notices is then
    searched again by itself.
    """
    places = list(_WORD.finditer(text))
    words = [m[0].lower() for m in places]
    hits = defaultdict(list)
    for k, word in enumerate(words[:-1]):
        if word in index.first_words:
            for t in index.by_pair.get((word, words[k + 1]), ()):
                hits[t].append(k)
    hits = {t: at for t, at in hits.items() if len(at) * (2 - least) >= least * index.known[t][1] - 1e-9}
    if not hits:
        return []
    flat = _flat(words)
    offsets = [0, *accumulate(len(w) + 1 for w in words)]
    kept, taken, left = [], bytearray(len(words)), [(0, len(words))]
    while left:
        low, high = left.pop()
        found = []
        for t, at in hits.items():
            name, size, pairs, marked = index.known[t]
            for options in _stretches(words, at[bisect_left(at, low):bisect_left(at, high - 1)], size, pairs, least):
                for weight, dice, start, end in sorted(options, reverse=True):
                    if all(flat.find(m, offsets[start], offsets[end + 1] + 1) >= 0 for m in marked):
                        found.append((-weight, name, start, end, dice))
                        break
        ends = []
        for _, name, start, end, dice in sorted(found):
            if taken.find(1, start, end + 1) < 0:
                taken[start:end + 1] = b"\1" * (end + 1 - start)
                kept.append((start, end, name, dice))
                ends.append((start, end + 1))
        if ends:
            edges = [low, *(e for pair in sorted(ends) for e in pair), high]
            left += [(a, b) for a, b in zip(edges[::2], edges[1::2], strict=True) if b - a > 1]
    return [(name, dice, places[s].start(), places[e].end() - places[s].start()) for s, e, name, dice in sorted(kept)]


def scan_tags(text: str) -> list[tuple[str, float, int, int]]:
    """Licences that SPDX tags name, in the form of :func:`scan_text`; exceptions aren't licences."""
    return [(m[1], 1.0, tag.start(1) + m.start(), m.end() - m.start())
            for tag in _TAG.finditer(text) for m in _TAGGED.finditer(tag[1])]


def find_licenses(text: Column, templates: Mapping[str, list[str]] = TEMPLATES, least: float = 0.8) -> Column:
    """Find licence notices anywhere in a text column.

    Returns an array of ``license``, ``similarity`` (``least`` to 1), ``start``
    and ``length`` (characters), in text order; empty for a null text.  Words
    between asterisks in a template must be in its notices.  SPDX tags count
    with a similarity of 1, whether or not there is a template for them.
    """
    index = _Index(templates)
    kind = pa.list_(pa.struct([("license", pa.string()), ("similarity", pa.float64()), ("start", pa.int32()),
                               ("length", pa.int32())]))

    @F.arrow_udf("array<struct<license string, similarity double, start int, length int>>")
    def scan(texts: pa.Array) -> pa.Array:
        names = ("license", "similarity", "start", "length")
        found = [sorted(scan_text(t, index, least) + scan_tags(t), key=lambda n: n[2]) for t in (t.as_py() or "" for t in texts)]
        return pa.array([[dict(zip(names, n, strict=True)) for n in notices] for notices in found], kind)

    return scan(text)
