"""Token ids of whole texts, with a memory of the words met before.

The tokenizer is any file of the ``tokenizers`` library whose pre-tokenizer
never joins characters across white space, so a text's ids are its words' ids
in order. Each worker encodes a word once and afterwards copies its ids.
"""

from __future__ import annotations

import functools
import os

import numpy as np
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Words whose ids a Python worker remembers; the memory is emptied beyond it.
REMEMBERED_WORDS = 1_000_000

# New words are encoded many at a time, as one text with this mark between them.
MARK = "|"
WORDS_PER_TEXT = 1_000


def default_tokenizer_file() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class WordEncoder:
    """Encodes texts to little-endian ids of 2 bytes, or 4 for large vocabularies."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = id_type(self.tokenizer.get_vocab_size())
        self.known: dict[bytes, bytes] = {}
        self.mark = self._ids([MARK])[0]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Words are encoded one by one when the mark occurs in any of
        them, or has more than one id."""
        joined = self._ids([f" {MARK} ".join(words)])[0]
        marks = np.flatnonzero(joined == self.mark[0]) if len(self.mark) == 1 else ()
        if len(marks) != len(words) - 1:
            return [ids.tobytes() for ids in self._ids(words)]
        data, size = joined.tobytes(), self.dtype.itemsize
        ends = (marks * size).tolist() + [len(data)]
        starts = [0] + [end + size for end in ends[:-1]]
        return [data[start:end] for start, end in zip(starts, ends)]

    def _learn(self, words: set[bytes]) -> None:
        # A word that ends in commas or full stops is its letters plus that ending.
        split = {w: w.rstrip(b",.") for w in words}
        split = {w: s if s and s[-1:].isalnum() else w for w, s in split.items()}
        parts = {p for w, s in split.items() for p in (s, w[len(s):]) if p and p not in self.known}
        parts = list(parts)
        for low in range(0, len(parts), WORDS_PER_TEXT):
            some = parts[low:low + WORDS_PER_TEXT]
            self.known.update(zip(some, self._word_ids([p.decode("utf-8", "replace") for p in some])))
        for word, stem in split.items():
            if word not in self.known:
                self.known[word] = self.known[stem] + self.known[word[len(stem):]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text; none for a missing or empty one."""
        split = [t.encode("utf-8", "replace").split() if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process and tokenizer."""
    return WordEncoder(tokenizer_json)
