"""Words and word shingles of whole texts, as 64-bit hashes in numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; only the letters A-Z are folded to lower case.
``bytes.lower`` and ``bytes.split`` follow exactly these two rules on UTF-8.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Words whose hashes a Python worker remembers; the memory is emptied beyond it.
REMEMBERED_WORDS = 200_000

# Odd 64-bit constant that makes a shingle's hash depend on the order of its words.
ORDER_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words of ``text``; none for a missing text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class WordHashes(dict):
    """Hash of each word, computed when it is first asked for."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words.

    A text with fewer words counts as one run; a text without words has none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    last = len(words) - size + 1
    total = words[:last].copy()
    for k in range(1, size):
        total = mix(total) * ORDER_MULTIPLIER + words[k:last + k]
    return np.unique(mix(total + np.uint64(size)))
