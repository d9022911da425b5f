"""Quality rules on repetition inside a document, read off a suffix array of its words.

Suffixes of all documents in a batch are sorted together by prefix doubling,
each word tagged with its document so that matches stay inside one text. The
longest-common-prefix values between neighbours delimit the intervals whose
prefixes are the maximal repeated substrings. Their spans are united; a document
is rejected when the united spans cover too much of it or one repeat is too long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdwise.llm.words import SPACE, RollingHash, count_in_rows, lines_of, repeats_in_rows, text_bytes, text_slices, words_of

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class RepetitionLimits:
    """When repetition makes a document unfit.

    A text of under ``min_words`` words fails the base rule, as does one with over
    ``window_share`` of its words in repeated windows of ``window_words`` words.
    Among the others, repeats of fewer than ``repeat_words`` words are ordinary
    language. A text with over ``covered_share`` of its words inside longer
    repeats is rejected, and one that holds a repeat of over ``longest_words`` words.
    """

    min_words: int = 50
    window_words: int = 3
    window_share: float = 0.5
    repeat_words: int = 8
    covered_share: float = 0.45
    longest_words: int = 100


def longest_repeats(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each word, the length in words of the longest string that starts there and starts elsewhere in its row too.

    ``rows`` is ascending. Prefix doubling sorts only suffixes that are still
    tied; the classes of every level are kept to measure common prefixes.
    """
    n = len(codes)
    if n < 2:
        return np.zeros(n, np.int64)
    order = np.lexsort((codes, rows))
    new = np.ones(n, bool)
    new[1:] = (rows[order][1:] != rows[order][:-1]) | (codes[order][1:] != codes[order][:-1])
    heads = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = heads, -1
    levels, step = [rank[:n].copy()], 1
    while True:
        tied = ~new
        tied[:-1] |= ~new[1:]
        places = np.flatnonzero(tied)  # in suffix order, whole tied groups
        if not len(places):
            break
        own = order[places]
        after = np.minimum(own + step, n)
        # a suffix that ends first comes first; no other row can follow, as its words rank elsewhere
        key = rank[own] * (n + 1) + rank[after] + 1
        by = np.argsort(key, kind="stable")
        own, key = own[by], key[by]
        order[places] = own
        fresh = np.ones(len(own), bool)
        fresh[1:] = key[1:] != key[:-1]
        new[places] = fresh
        rank[own] = np.maximum.accumulate(np.where(fresh, places, 0))
        levels.append(rank[:n].copy())
        step *= 2
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = np.flatnonzero((left < n) & (right < n))
        equal = inside[levels[k][left[inside]] == levels[k][right[inside]]]
        common[equal] += 1 << k
        left[equal] += 1 << k
        right[equal] += 1 << k
    longest = np.zeros(n, np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def covered(lengths: np.ndarray) -> np.ndarray:
    """Marks positions inside the union of the spans [i, i + lengths[i])."""
    reach = np.arange(len(lengths)) + lengths
    return np.maximum.accumulate(reach) > np.arange(len(lengths)) if len(lengths) else np.zeros(0, bool)


def measure(texts: pa.Array, limits: RepetitionLimits) -> dict[str, np.ndarray]:
    """Counts, repetition measures and verdict of each text."""
    data, offsets = text_bytes(texts)
    words, hashes = words_of(data, offsets), RollingHash(data)
    n_words, rows = words.counts, words.rows

    def in_rows(marks: np.ndarray) -> np.ndarray:
        return count_in_rows(np.flatnonzero(marks), words.bounds)

    longest = longest_repeats(rows, hashes.of(words.starts, words.ends))
    window = limits.window_words
    n_repeat = in_rows(covered(np.where(longest >= window, window, 0)))
    spans = np.where(longest >= limits.repeat_words, longest, 0)
    n_covered = in_rows(covered(spans))
    filled = np.flatnonzero(n_words)
    top = np.zeros(len(n_words), np.int64)
    if len(filled):
        top[filled] = np.maximum.reduceat(spans, words.bounds[:-1][filled])

    lines = lines_of(data, offsets)
    worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    again = repeats_in_rows(lines.rows, hashes.of(lines.starts, lines.ends)) & worded

    failed = (n_words < limits.min_words) | (n_repeat > limits.window_share * n_words)
    fit = (n_covered <= limits.covered_share * n_words) & (top <= limits.longest_words)
    return {
        "n_words": n_words,
        "word_chars": count_in_rows(np.flatnonzero(~SPACE[data] & ((data & 0xC0) != 0x80)), offsets),
        "n_symbols": count_in_rows(np.flatnonzero(SYMBOLS[data]), offsets),
        "n_dup_lines": count_in_rows(np.flatnonzero(again), lines.bounds),
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "kept": ~failed & fit,
        "n_covered_words": n_covered,
        "longest_repeat_words": top,
    }


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_covered_words long, longest_repeat_words long"
)


def repetition_measures(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """One row per document (``doc_id``, ``text``) with its counts, repetition measures and verdict.

    A null or empty text has no words and fails the base rule. Repeated rows get
    equal verdicts; columns other than the two named are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = measure(part.column("text"), limits)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(v) for v in found.values())], ["doc_id", *found]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, {MEASURES}")


def without_repetitive(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The documents, all columns, that the rules keep."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.filter(pa.array(measure(part.column("text"), limits)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
