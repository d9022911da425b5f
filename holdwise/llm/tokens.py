"""Token ids of texts under a tokenizer that never joins tokens across ASCII white space.

Texts repeat words far more than they bring new ones, so each distinct word is
encoded once and later found in a table. The table is bounded: when full, the half
that came last, mostly rare words, is dropped. What it holds changes the speed, never
the ids.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 1_000_000
_ENDINGS = {b".", b","}
# Words that the tokenizer gets at once, parted by spaces.
_JOINED = 200


class WordEncoder:
    """Encodes texts word by word, remembering the ids of every word seen."""

    def __init__(self, path: str, max_words: int = CACHED_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.max_words = max_words
        vocabulary = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word
        self.is_last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.index: dict[bytes, int] = {}
        self.starts, self.sizes, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _drop_newest(self) -> None:
        keep = min(len(self.index), self.max_words // 2)
        self.index = dict(islice(self.index.items(), keep))
        self.starts, self.sizes = self.starts[:keep].copy(), self.sizes[:keep].copy()
        self.pool = self.pool[: self.starts[-1] + self.sizes[-1] if keep else 0].copy()

    def _add(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        """Remember words whose ids lie end to end."""
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(words)]
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words)), strict=True))
        self.starts = np.concatenate([self.starts, starts + len(self.pool)])
        self.sizes = np.concatenate([self.sizes, ends - starts])
        self.pool = np.concatenate([self.pool, ids.astype(np.uint32)])

    def _ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of known words end to end, and where each word ends."""
        codes = np.array([self.index[w] for w in words], np.int64)
        sizes = self.sizes[codes]
        ends = np.cumsum(sizes)
        return self.pool[np.repeat(self.starts[codes] - ends + sizes, sizes) + np.arange(sizes.sum())], ends

    def _learn(self, words: set[bytes]) -> None:
        """A full stop or comma after an ASCII letter or digit is always a token of its own."""
        ended = [w for w in words if w[-1:] in _ENDINGS and w[-2:-1].isalnum()]
        plain = words.difference(ended).union(w[:-1] for w in ended).union(w[-1:] for w in ended).difference(self.index)
        texts = {w: w.decode() for w in plain}
        simple, odd = [w for w in plain if texts[w].isalpha()], [w for w in plain if not texts[w].isalpha()]
        parts = [" ".join(texts[w] for w in simple[k : k + _JOINED]) for k in range(0, len(simple), _JOINED)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int64)
        ends = np.flatnonzero(self.is_last[ids]) + 1
        if len(ends) == len(simple):
            self._add(simple, ids, ends)
        else:  # the tokenizer parts some of them, so each needs its own call
            odd += simple
        found = [e.ids for e in self.tokenizer.encode_batch_fast([texts[w] for w in odd], add_special_tokens=False)]
        self._add(odd, np.concatenate([np.zeros(0, np.int64), *found]), np.cumsum([len(x) for x in found], dtype=np.int64))
        if ended:
            ids, ends = self._ids([part for w in ended for part in (w[:-1], w[-1:])])
            self._add(ended, ids, ends[1::2])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' ids end to end, and the offsets of each text in them; null counts as empty."""
        words: list[bytes] = []
        bounds = [0]
        for text in texts:
            data = (text or "").encode()
            if b"\xcc" not in data and b"\xcd" not in data:  # no combining marks, which could compose with a small letter only
                data = data.lower()
            words += data.split()
            bounds.append(len(words))
        unseen = set(words).difference(self.index)
        if len(self.index) + 2 * len(unseen) > self.max_words:
            self._drop_newest()
            unseen = set(words).difference(self.index)
        if unseen:
            self._learn(unseen)
        ids, ends = self._ids(words)
        return ids, np.concatenate([[0], ends])[bounds]
