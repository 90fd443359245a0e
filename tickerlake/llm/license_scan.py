"""License notices inside documents.

Every license template is cut into overlapping shingles of words, of which winnowing keeps
one per window as its fingerprint. An inverted index from fingerprint to template and place
picks candidates; any stretch that a text shares with a template and that is at least a window
and a shingle long is certain to hit it. Each candidate is then aligned with its template word
by word in a band around the hit, which tolerates changed, added and missing words, and
reported when enough of the template is covered. Words that tell licenses apart, such as names,
versions and conditions, must be the same in both.

The index is built from the templates alone, so its size doesn't depend on the corpus and
every task holds it whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# GNU licenses: identifier, the name's special part, version.
GNU_LICENSES = (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"),
                ("AGPL-3.0", "Affero ", "3"))
# Creative Commons conditions, as short and as written out in two spellings.
COMMONS_LICENSES = (
    ("BY", "Attribution", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike", "Attribution-Share-Alike"),
    ("BY-NC", "Attribution-NonCommercial", "Attribution-Non-Commercial"),
    ("BY-ND", "Attribution-NoDerivatives", "Attribution-NoDerivs"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share-Alike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"),
)
COMMONS_VERSIONS = (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))

# Notices by which texts state their license, and the opening terms of the licenses themselves.
LICENSE_TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-1.1", "Licensed under the Apache Software License, Version 1.1"),
    *((name, f"Released under the {name} License") for name in ("MIT", "ISC", "BSD", "Zlib")),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "Licensed under the Creative Commons CC0 1.0 Universal Public Domain Dedication"),
    *((name, text) for name, kind, version in GNU_LICENSES for text in (
        f"This work is licensed under the GNU {kind}General Public License, version {version}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General "
        f"Public License as published by the Free Software Foundation, either version {version} of the License, or any later version",
        f"GNU {kind}General Public License Version {version}")),
    *((f"CC-{short}-{version}", text) for short, *names in COMMONS_LICENSES for version, area in COMMONS_VERSIONS for text in (
        f"Licensed under CC {short} {version}",
        *(f"Licensed under a Creative Commons {name} {version} {area} License" for name in dict.fromkeys(names)))),
)
# Words by which otherwise equal notices differ.
TELLING_WORDS = frozenset({
    "affero", "alike", "apache", "boost", "bsd", "cc0", "commercial", "eclipse", "isc", "lesser", "mit", "mozilla", "nc", "nd",
    "noncommercial", "noderivatives", "noderivs", "sa", "sharealike", "zlib"})
VERSION_WORDS = frozenset({"0", "1", "2", "3", "4", "5", "v1", "v2", "v3"})
WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class ScanRules:
    """``shingle`` words make a fingerprint, one is kept of every ``window``; ``band`` words
    may be added or missing in an alignment; ``coverage`` of the template must match."""

    shingle: int = 3
    window: int = 2
    band: int = 8
    coverage: float = 0.8
    templates: tuple[tuple[str, str], ...] = field(default=LICENSE_TEMPLATES)


def _shingles(ids: np.ndarray, size: int, base: int) -> np.ndarray:
    """One number per run of ``size`` word ids; different runs never share one."""
    n = max(0, len(ids) - size + 1)
    codes = np.zeros(n, dtype=np.int64)
    for i in range(size):
        codes = codes * base + ids[i : i + n]
    return codes


class TemplateIndex:
    """Winnowed fingerprints of the templates, with the templates as word ids.

    Words that no template has get id 0, so a text is fingerprinted by its known words only.
    """

    def __init__(self, rules: ScanRules):
        self.rules = rules
        words = [WORD.findall(text.lower()) for _, text in rules.templates]
        self.ids = {word: i + 1 for i, word in enumerate(sorted(TELLING_WORDS.union(VERSION_WORDS, *words)))}
        self.templates = [np.array([self.ids[w] for w in ws]) for ws in words]
        names, versions = ({self.ids[w] for w in words} for words in (TELLING_WORDS, VERSION_WORDS))
        # Numbers matter only to notices that name a version.
        self.telling = [names | versions if versions & set(ids.tolist()) else names for ids in self.templates]
        self.told = [self.tells(t, ids) for t, ids in enumerate(self.templates)]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for t, ids in enumerate(self.templates):
            codes = _shingles(ids, rules.shingle, len(self.ids) + 1)
            mixed = codes * 0x9E3779B1 % 2**32
            ends = range(max(1, len(codes) - rules.window + 1))
            for at in {start + int(np.argmin(mixed[start : start + rules.window])) for start in ends if len(codes)}:
                self.places[int(codes[at])].append((t, at))
        self.codes = np.array(sorted(self.places), dtype=np.int64)

    def tells(self, template: int, ids: np.ndarray) -> list[int]:
        """The words among ``ids`` that tell the template's license from others, in order."""
        return [i for i in ids.tolist() if i in self.telling[template]]

    def candidates(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """``(template, place where it would start)``, neighbouring starts given once."""
        codes = _shingles(ids, self.rules.shingle, len(self.ids) + 1)
        starts = sorted({(t, int(at) - place) for at in np.flatnonzero(np.isin(codes, self.codes))
                         for t, place in self.places[int(codes[at])]})
        last = None
        for t, start in starts:
            if last is None or last[0] != t or start - last[1] > self.rules.band:
                yield t, start
                last = t, start


def align(template: np.ndarray, text: np.ndarray, start: int, band: int) -> list[int]:
    """Places in ``text`` of the words matched in the best alignment within the band.

    Word i of the template may stand up to ``band`` words away from ``start + i``.
    """
    width = 2 * band + 1
    best = np.zeros((len(template) + 1, width + 2), dtype=np.int32)
    for i in range(len(template) - 1, -1, -1):
        for k in range(width - 1, -1, -1):
            at = start + i + k - band
            same = 0 <= at < len(text) and text[at] == template[i]
            # Skipping a template word moves one diagonal down, skipping a text word one up.
            best[i, k] = max(best[i + 1, k] + same, best[i + 1, k - 1] if k else 0, best[i, k + 1])
    places, i, k = [], 0, int(np.argmax(best[0, :width]))
    while i < len(template) and k < width:
        at = start + i + k - band
        if 0 <= at < len(text) and text[at] == template[i] and best[i, k] == best[i + 1, k] + 1:
            places.append(at)
            i += 1
        elif best[i, k] == best[i, k + 1]:
            k += 1
        elif k and best[i, k] == best[i + 1, k - 1]:
            i, k = i + 1, k - 1
        else:
            i += 1
    return places


def find_notices(text: str, index: TemplateIndex) -> list[tuple[str, int, int, float]]:
    """``(license, start, end, coverage)`` of the notices in a text, in code points.

    Where notices overlap, the one with more matched words is reported.
    """
    words = [word.lower() for word in WORD.findall(text)]
    ids = np.fromiter(map(index.ids.get, words, [0] * len(words)), dtype=np.int64, count=len(words))
    found = []
    for t, start in index.candidates(ids):
        near = ids[max(0, start - index.rules.band) : max(0, start + len(index.templates[t]) + index.rules.band)]
        if not set(index.told[t]) <= set(near.tolist()):
            continue
        places = align(index.templates[t], ids, start, index.rules.band)
        coverage = len(places) / len(index.templates[t])
        if places and coverage >= index.rules.coverage and index.tells(t, ids[places[0] : places[-1] + 1]) == index.told[t]:
            found.append((len(places), coverage, places[0], places[-1], index.rules.templates[t][0]))
    if not found:
        return []
    spans = [m.span() for m in WORD.finditer(text)]
    taken, kept = [], []
    for _, coverage, first, last, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2])):
        if all(last < a or first > b for a, b in taken):
            taken.append((first, last))
            kept.append((name, spans[first][0], spans[last][1], coverage))
    return sorted(kept, key=lambda notice: notice[1])


def _scan(batches: Iterable[pd.DataFrame], rules: ScanRules) -> Iterator[pd.DataFrame]:
    index = TemplateIndex(rules)
    for batch in batches:
        rows = [(key, *notice) for key, text in zip(batch["key"], batch["text"]) for notice in find_notices(text, index)]
        yield pd.DataFrame(rows, columns=["key", "license", "start", "end", "coverage"])


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: ScanRules = ScanRules()) -> DataFrame:
    """One row per license notice in each whole text: key, ``license``, ``start``, ``end``
    (code points, end exclusive) and ``coverage``, the matched share of the template.

    Null and empty texts and an empty table give no rows; repeated rows give repeated
    notices. Other input columns are left out.
    """
    named = docs.where(F.col(f"`{text}`").isNotNull()).select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    schema = f"key {named.schema['key'].dataType.simpleString()}, license string, start long, end long, coverage double"
    return named.mapInPandas(partial(_scan, rules=rules), schema).withColumnRenamed("key", key)
