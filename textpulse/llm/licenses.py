"""Find licenses in documents: whole texts, single passages of them, notices, and references by name.

Notices are cut into passages, and an index leads from each word shingle to the passages that hold it.
A text holds a passage if most of its shingles lie near each other. Licenses share passages, so every
stretch of a text counts for the notice that explains most of it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cache
from importlib import resources

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

from textpulse.llm.shingles import mix

PASSAGE_WORDS = 50
SHINGLE_WORDS = 5
CONTAINED = 0.8
# Notices below this many words are names. They are looked up by pairs of words and must be whole.
NAME_WORDS = 10
_SLOTS = 1 << 20

# Notices that refer to a license, and the names that references in any wording hold.
NOTICES = {
    "Apache-2.0 notice": "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                         "http://www.apache.org/licenses/LICENSE-2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
           "as published by the Free Software Foundation",
    "MPL-2.0 notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "EPL-2.0 notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "MIT reference": "MIT License",
    "Apache-2.0 reference": "Apache License, Version 2.0",
    "Apache-2.0 short reference": "Apache License 2.0",
    "BSD reference": "BSD License",
    "BSD-2-Clause reference": "BSD 2-Clause",
    "BSD-3-Clause reference": "BSD 3-Clause",
    "BSD-2-Clause name": "2-Clause BSD",
    "BSD-3-Clause name": "3-Clause BSD",
    "GPL reference": "GNU General Public License",
    "GPL-2.0 reference": "GNU General Public License, version 2",
    "GPL-3.0 reference": "GNU General Public License, version 3",
    "LGPL reference": "GNU Lesser General Public License",
    "AGPL reference": "GNU Affero General Public License",
    "MPL reference": "Mozilla Public License",
    "EPL reference": "Eclipse Public License",
    "ISC reference": "ISC License",
    "Unlicense reference": "the Unlicense",
    "CC0-1.0 reference": "CC0 1.0",
    "CC-BY-4.0 reference": "CC BY 4.0",
    "CC-BY-SA-4.0 reference": "CC BY-SA 4.0",
    "CC-BY-NC-4.0 reference": "CC BY-NC 4.0",
    "CC-BY-4.0 name": "Creative Commons Attribution 4.0",
    "CC-BY-SA-4.0 name": "Creative Commons Attribution-ShareAlike 4.0",
    "CC-BY-NC-4.0 name": "Creative Commons Attribution-NonCommercial 4.0",
} | {f"{name} identifier": f"SPDX-License-Identifier: {name}" for name in (
    "MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "EPL-2.0", "ISC", "Unlicense", "CC0-1.0")}


@cache
def all_notices() -> dict[str, str]:
    """``NOTICES`` and the whole license texts of this package by name."""
    files = sorted((f for f in (resources.files("textpulse.llm") / "license_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return NOTICES | {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in files}


# Punctuation separates words, so "BY-NC 4.0." has the words by, nc, 4 and 0.
_SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class PlainWords(dict):
    """Hash of each word between spaces, remembered up to a fixed number of words."""

    LIMIT = 300_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def plain_words(text: str | None, hashes: PlainWords) -> np.ndarray:
    """Hashes of the lower-case words without punctuation."""
    words = (text or "").encode("utf-8").lower().translate(_SPACED).split()
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def plain_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """32-bit hashes of the runs of ``size`` words, in text order."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        out = mix(out + words[k:k + len(out)])
    return (out >> np.uint64(32)).astype(np.uint32)


class PassageIndex:
    """Passages by their shingles of one size. ``passages``: (notice, distinct shingles, how many a text needs)."""

    def __init__(self, size: int, passages: list[tuple[int, np.ndarray, int]]):
        self.size, self.notice = size, [k for k, _, _ in passages]
        self.length, self.needed = np.array([len(s) for _, s, _ in passages]), np.array([n for _, _, n in passages])
        every, owner = np.concatenate([s for _, s, _ in passages]), np.repeat(np.arange(len(passages)), self.length)
        order = np.argsort(every, kind="stable")
        self.owner, (self.known, self.first, self.count) = owner[order], np.unique(every[order], return_index=True, return_counts=True)
        self.marked = np.zeros(_SLOTS, bool)
        self.marked[self.known & np.uint32(_SLOTS - 1)] = True

    def held(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(notice, places, shingles) of every passage that a text holds within four times its length."""
        found = plain_shingles(words, self.size)
        place = np.flatnonzero(self.marked[found & np.uint32(_SLOTS - 1)])
        shingle = np.minimum(np.searchsorted(self.known, found[place]), len(self.known) - 1)
        same = self.known[shingle] == found[place]
        place, shingle = place[same], shingle[same]
        if not len(place):
            return
        count = self.count[shingle]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        owner = self.owner[np.repeat(self.first[shingle], count) + nth]
        often = np.bincount(owner, minlength=len(self.needed)) >= self.needed
        kept = often[owner]
        owner, place, shingle = owner[kept], np.repeat(place, count)[kept], np.repeat(shingle, count)[kept]
        order = np.argsort(owner, kind="stable")
        starts = np.flatnonzero(np.diff(owner[order], prepend=-1))
        for rows in np.split(order, starts[1:]) if len(order) else []:
            k, at, which, n = owner[rows[0]], place[rows], shingle[rows], len(self.known)
            block = at // (2 * self.length[k])  # a window is a block and the next one
            windows, distinct = np.unique(np.unique(np.concatenate([block, block - 1]) * n + np.tile(which, 2)) // n, return_counts=True)
            good = windows[distinct >= self.needed[k]]
            inside = np.isin(block, good) | np.isin(block - 1, good)
            if inside.any():
                yield self.notice[k], at[inside], which[inside]


class NoticeIndex:
    """All notices, cut into passages."""

    def __init__(self, notices: Mapping[str, str]):
        hashes, passages = PlainWords(), {2: [], SHINGLE_WORDS: []}
        self.names, self.total = list(notices), []
        for k, text in enumerate(notices.values()):
            words = plain_words(text, hashes)
            if len(words) < 2:
                raise ValueError(f"notices need at least two words: {self.names[k]}")
            size = 2 if len(words) < NAME_WORDS else SHINGLE_WORDS
            found = plain_shingles(words, size)
            self.total.append(len(np.unique(found)))
            for part in np.array_split(found, max(1, len(found) // PASSAGE_WORDS)):
                own = np.unique(part)
                passages[size].append((k, own, len(own) if size == 2 else int(np.ceil(CONTAINED * len(own)))))
        self.indexes = [PassageIndex(size, found) for size, found in passages.items() if found]

    def matches(self, words: np.ndarray) -> dict[int, tuple[float, int]]:
        """Share of its shingles and first word for every notice that a text holds."""
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        covers: dict[int, np.ndarray] = {}
        for index in self.indexes:
            for k, place, shingle in index.held(words):
                held.setdefault(k, []).append((place, shingle))
                covers.setdefault(k, np.zeros(len(words), bool))[(place[:, None] + np.arange(index.size)).ravel()] = True
        best, free = {}, np.ones(len(words), bool)
        for k in sorted(covers, key=lambda k: (-covers[k].sum(), k)):
            if 2 * (covers[k] & free).sum() > covers[k].sum():
                shingle = np.unique(np.concatenate([s for _, s in held[k]]))
                best[k] = len(shingle) / self.total[k], int(np.flatnonzero(covers[k] & free)[0])
                free &= ~covers[k]
        return best


def find_notices(docs: DataFrame, notices: Mapping[str, str] | None = None) -> DataFrame:
    """One row per document and notice it holds: doc_id, notice, containment (share of the notice's shingles) and near_word.

    One passage of a license is enough, so containment is small where a text quotes a part. near_word
    is the first word of the match. Without ``notices``, ``all_notices()`` are looked for. Repeated rows repeat.
    """
    notices = dict(all_notices() if notices is None else notices)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, hashes = NoticeIndex(notices), PlainWords()
        for batch in batches:
            rows = [(doc_id, index.names[k], share, place) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for k, (share, place) in sorted(index.matches(plain_words(text, hashes)).items())]
            yield pd.DataFrame(rows, columns=["doc_id", "notice", "containment", "near_word"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(scan, "doc_id long, notice string, containment double, near_word long")


def document_licenses(spark, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
