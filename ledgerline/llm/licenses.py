"""License notices in texts, with the matched share of each notice and its place.

Notices and texts are compared word by word, without case and outer punctuation.
Winnowing picks fingerprints from the runs of ``RUN`` words: the smallest hash of
every ``WINDOW`` neighbouring runs.  An inverted index from fingerprints to places
in the notices finds candidates.  A sequence alignment within a band around each
candidate's diagonal then tells how many words of the notice the text really has.
Related licenses differ in a word or two, such as the version: those must match.

SPDX tags state a license in a fixed form, so their expression is read as it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerline.llm.words import run_hashes

RUN, WINDOW = 3, 2

# Words that may be missing or added within a notice.
BAND = 6
MIN_COVERAGE = 0.8

OUTER = b"".join(bytes([b]) for b in range(33, 127) if not bytes([b]).isalnum())

GNU_PROGRAM = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
GNU_TEXT = "GNU {} Version {} Copyright (C) {} Free Software Foundation, Inc."


def gnu_notices(title: str, version: str, dated: str, years: str) -> list[str]:
    """The short notice, with the version as ``3`` and ``3.0``, a program's notice and the head of the license itself."""
    spellings = [version] if "." in version else [version, f"{version}.0"]
    short = [f"This work is licensed under the GNU {title}, version {v}." for v in spellings]
    head = GNU_TEXT.format(title, f"{version}, {dated}", years)
    return [*short, GNU_PROGRAM.format(title, version), head, head[: head.index(" Copyright")]]


def creative_commons_notices() -> dict[str, list[str]]:
    terms = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    return {
        f"CC-{kind}-{version}": [
            f"Licensed under CC {kind} {version}.",
            f"This work is licensed under a Creative Commons {'-'.join(terms[k] for k in kind.split('-'))} {version} {scope} License.",
        ]
        for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
        for version, scope in (("4.0", "International"), ("3.0", "Unported"))
    }


BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer."
)
BSD_BINARY = (
    " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_ADVERTISING = (
    " All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
BSD_END = ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'

# Usual notices by which texts state their license, and the starts of license texts, by SPDX expression.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, "
        "AND DISTRIBUTION",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "GPL-2.0": gnu_notices("General Public License", "2", "June 1991", "1989, 1991"),
    "GPL-3.0": gnu_notices("General Public License", "3", "29 June 2007", "2007"),
    "LGPL-2.0": gnu_notices("Library General Public License", "2", "June 1991", "1991"),
    "LGPL-2.1": gnu_notices("Lesser General Public License", "2.1", "February 1999", "1991, 1999"),
    "LGPL-3.0": gnu_notices("Lesser General Public License", "3", "29 June 2007", "2007"),
    "AGPL-3.0": gnu_notices("Affero General Public License", "3", "19 November 2007", "2007"),
    **creative_commons_notices(),
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    # The start alone does not tell how many clauses follow.
    "BSD-2-Clause OR BSD-3-Clause": [BSD_START],
    "BSD-2-Clause": [BSD_START + BSD_BINARY + BSD_END],
    "BSD-3-Clause": [BSD_START + BSD_BINARY + BSD_NAMES],
    "BSD-4-Clause": [BSD_START + BSD_BINARY + BSD_ADVERTISING + BSD_NAMES],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."
    ],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
        "this file except in compliance with the License."
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0 1. Definitions",
    ],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software."
    ],
}

# Short names that follow "licensed under", by SPDX expression.
SHORT_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License 2.0", "Apache 2.0"],
    "MPL-2.0": ["the Mozilla Public License 2.0", "MPL 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "GPL-2.0": ["GPLv2", "the GPL, version 2"],
    "GPL-3.0": ["GPLv3", "the GPL, version 3"],
    "LGPL-2.1": ["LGPLv2.1", "the LGPL, version 2.1"],
    "LGPL-3.0": ["LGPLv3", "the LGPL, version 3"],
    "AGPL-3.0": ["AGPLv3", "the AGPL, version 3"],
    **{
        f"CC-{kind}-{version}": [f"CC-{kind} {version}"]
        for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
        for version in ("4.0", "3.0")
    },
}
for expression, names in SHORT_NAMES.items():
    for name in names:
        NOTICES[expression] += [f"Licensed under {name}.", f"Licensed under the terms of {name}."]

# A license tag: identifiers joined by operators, with or without parentheses.
SPDX_ID = rb"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
SPDX_TAG = re.compile(rb"SPDX-License-Identifier:[ \t]*(" + SPDX_ID + rb"(?:[ \t]+(?:AND|OR|WITH)[ \t]+" + SPDX_ID + rb")*)")

# Words that tell related licenses apart: a text must have those of the notice, and also the word after "version".
TELLING = (
    "apache mit isc gnu mozilla eclipse boost cc cc0 by by-sa by-nc by-nd by-nc-sa by-nc-nd attribution attribution-sharealike "
    "attribution-noncommercial attribution-noderivatives attribution-noncommercial-sharealike "
    "attribution-noncommercial-noderivatives advertising neither endorse express 1.0 v1.0 1.1 2.0 2.1 3.0 4.0 "
    "mpl gpl lgpl agpl gplv2 gplv3 lgplv2.1 lgplv3 agplv3 2-clause 3-clause "
    "cc-by cc-by-sa cc-by-nc cc-by-nd cc-by-nc-sa cc-by-nc-nd"
)
# Words that make another license of a notice when they are added to it.
ADDED = "lesser library affero"


def plain_words(text: bytes) -> np.ndarray:
    """Hashes of the words of a text, without ASCII case and punctuation around them."""
    words = text.lower().split()
    return np.fromiter((xxh3_64_intdigest(w.strip(OUTER)) for w in words), np.uint64, len(words))


def winnowed(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the fingerprints of a sequence of words."""
    if len(words) < RUN:
        return np.array([], np.int64), np.array([], np.uint64)
    runs = run_hashes(words, RUN)
    if len(runs) <= WINDOW:
        places = np.array([runs.argmin()])
    else:
        windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
        places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return places, runs[places]


@lru_cache(maxsize=1)
def telling_hashes() -> tuple[set[int], set[int], int]:
    """Hashes of the words of ``TELLING``, of ``ADDED`` and of "version"."""
    hashes = lambda words: set(plain_words(words.encode()).tolist())
    return hashes(TELLING), hashes(ADDED), hashes("version").pop()


def same_license(notice: np.ndarray, passage: np.ndarray) -> bool:
    """Whether a passage has all words that tell the notice's license from related ones, and none of another's."""
    telling, added, version = telling_hashes()
    notice_words, words = notice.tolist(), passage.tolist()
    versions = lambda of: {after for word, after in zip(of, of[1:]) if word == version}
    return (
        telling & set(notice_words) <= set(words)
        and added & set(notice_words) == added & set(words)
        and versions(notice_words) <= versions(words)
    )


@lru_cache(maxsize=1)
def notice_index() -> tuple[list[tuple[str, np.ndarray]], np.ndarray, dict[int, list[tuple[int, int]]]]:
    """The notices as words, all their fingerprints in order, and where each fingerprint stands."""
    notices = [(name, plain_words(text.encode())) for name, texts in NOTICES.items() for text in texts]
    index: dict[int, list[tuple[int, int]]] = {}
    for number, (_, words) in enumerate(notices):
        for place, run in zip(*winnowed(words)):
            index.setdefault(int(run), []).append((number, int(place)))
    return notices, np.array(sorted(index), np.uint64), index


def aligned(notice: np.ndarray, text: np.ndarray, diagonal: int) -> tuple[int, int, int]:
    """The most words of ``notice`` found in order in ``text`` near a diagonal, and the first and last of their places."""
    # For each place of the band: (words matched, minus the first place, minus the last place), the largest is best.
    nothing = (0, 0, 0)
    best = [nothing] * (2 * BAND + 2)
    for i, word in enumerate(notice):
        row = [nothing] * (2 * BAND + 2)
        for b in range(2 * BAND + 1):
            at = diagonal + i + b - BAND
            # Within the band, the word before in the notice is one place to the right.
            row[b] = max(best[b + 1], row[b - 1] if b else nothing)
            if 0 <= at < len(text) and text[at] == word:
                matched, first, _ = best[b]
                row[b] = max(row[b], (matched + 1, first if matched else -at, -at))
        best = row
    matched, first, last = max(best)
    return matched, -first, -last


def notices_in(text: bytes) -> list[tuple[str, float, int, int]]:
    """Name, covered share, first and last word of each notice in a text; of overlapping ones the one with most words."""
    notices, known, index = notice_index()
    words = plain_words(text)
    places, runs = winnowed(words)
    hits = np.flatnonzero(np.isin(runs, known))
    diagonals = sorted({(n, int(places[h]) - at) for h in hits for n, at in index[int(runs[h])]})
    found, last_tried = [], (-1, 0)
    for number, diagonal in diagonals:
        if number == last_tried[0] and diagonal - last_tried[1] <= BAND // 2:
            continue
        last_tried = (number, diagonal)
        name, notice = notices[number]
        # No more words can match than stand in reach of the band.
        within = words[max(0, diagonal - BAND) : max(0, diagonal + len(notice) + BAND)]
        if np.isin(notice, within).sum() < MIN_COVERAGE * len(notice):
            continue
        matched, first, last = aligned(notice, words, diagonal)
        if matched >= MIN_COVERAGE * len(notice) and same_license(notice, words[first : last + 1]):
            found.append((matched, matched / len(notice), name, first, last))
    kept: list[tuple[str, float, int, int]] = []
    for _, share, name, first, last in sorted(found, reverse=True):
        if all(last < other[2] or first > other[3] for other in kept):
            kept.append((name, share, first, last))
    return sorted(kept, key=lambda match: match[2])


def tags_in(text: bytes) -> list[tuple[str, int, int]]:
    """The license expression of each SPDX tag in a text, with the tag's first and last byte."""
    tags = []
    for tag in SPDX_TAG.finditer(text):
        expression = tag[1].rstrip(b".:")
        while expression.count(b")") > expression.count(b"("):
            expression = expression[: expression.rindex(b")")] + expression[expression.rindex(b")") + 1 :]
        tags.append((b" ".join(expression.split()).decode(), tag.start(), tag.start(1) + len(expression)))
    return tags


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every license notice in the texts: the document, ``license``, ``coverage``, ``start`` and ``end`` in code points.

    SPDX tags are covered whole and may name several licenses in one expression.  Whole
    texts are read, however long.  The identifier comes as ``doc_id``, null ones too.  Texts without a notice, null
    and empty ones have no row; repeated rows have a row each.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, matches = [], []
            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or b""
                found = [(start, end, name, 1.0) for name, start, end in tags_in(text)]
                if notices := notices_in(text):
                    spans = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)]
                    found += [(spans[first][0], spans[last][1], name, share) for name, share, first, last in notices]
                length = lambda end: len(text[:end].decode("utf-8", "replace"))
                for start, end, name, share in sorted(found):
                    rows.append(row)
                    matches.append((name, share, length(start), length(end)))
            names, shares, starts, ends = zip(*matches) if matches else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(names, pa.string()),
                    pa.array(shares, pa.float64()),
                    pa.array(starts, pa.int64()),
                    pa.array(ends, pa.int64()),
                ],
                names=["doc_id", "license", "coverage", "start", "end"],
            )

    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary"))
    return rows.mapInArrow(scan, f"doc_id {id_type}, license string, coverage double, start long, end long")
