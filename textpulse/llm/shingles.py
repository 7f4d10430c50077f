"""Words and word shingles of a text as 64-bit hashes.

Words are runs of characters other than ASCII white space, compared with A-Z in lower case. A
shingle is a run of ``size`` words; a text with fewer words is one shingle of all its words, and a
text without words has none. The hashes depend on the words alone, so all tasks agree.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hash of each word, remembered up to a fixed number of words."""

    LIMIT = 300_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


def word_list(text: str | None) -> list[bytes]:
    return text.encode("utf-8").lower().split() if text else []


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Hashes of the shingles in text order, repeats included."""
    words = word_list(text)
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    taken = min(size, len(words))
    out = np.full(len(words) - taken + 1, taken, np.uint64)
    for k in range(taken):
        out = mix(out + each[k:k + len(out)])
    return out
