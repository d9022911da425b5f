"""Packs token sequences of a fixed length from documents, by repeated length combinations.

Documents over the window are cut at its length. In each block of documents the
remaining lengths form a histogram. Shallow combinations of lengths that fill the
window exactly are enumerated, and non-negative least squares finds how often to
repeat each so that together they use up the histogram. Rounded counts become
sequences of whole documents. What is left is laid end to end, longest first, and
cut where a window ends; the last part of a task's rows is cut into powers of two,
which need no padding.

A block is a bounded number of tokens in one task, so packing needs no shuffle, and
a lost task repeats with the same result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from holdwise.llm.tokens import WordEncoder
from holdwise.llm.words import text_slices

WINDOW = 2048
END_ID = 1
BLOCK_TOKENS = 8_000_000
COLUMNS = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def combinations(histogram: np.ndarray, window: int, partners: int = 16) -> np.ndarray:
    """Rows of up to four lengths that sum to ``window``; 0 stands for none.

    Two lengths are enumerated fully. For three and four, one or two come from
    the quantiles of the lengths at hand. Only lengths that occur are used.
    """
    present = np.flatnonzero(histogram)
    common = np.unique(np.repeat(present, histogram[present])[:: max(1, histogram.sum() // partners)])
    rows = [np.stack([present, *[np.zeros_like(present)] * 2], axis=1)]
    one = np.stack(np.meshgrid(present, common, indexing="ij"), axis=-1).reshape(-1, 2)
    rows.append(np.column_stack([one, np.zeros(len(one), np.int64)]))
    few = common[:: max(1, len(common) // 8)]
    two = np.stack(np.meshgrid(present, few, few, indexing="ij"), axis=-1).reshape(-1, 3)
    rows.append(two[two[:, 1] <= two[:, 2]])
    parts = np.concatenate(rows)
    last = window - parts.sum(axis=1)
    fits = (last > 0) & (last < window)
    parts, last = parts[fits], last[fits]
    full = np.column_stack([parts, last])[histogram[last] > 0]
    return np.unique(np.sort(full, axis=1), axis=0)


def repeat_counts(histogram: np.ndarray, combos: np.ndarray, steps: int = 60) -> np.ndarray:
    """Non-negative least squares by multiplicative steps: counts whose lengths add up to the histogram."""
    target = histogram.astype(float).copy()
    target[0] = 0
    counts = np.full(len(combos), target.sum() / max(1, combos.size))
    wanted = target[combos].sum(axis=1)
    for _ in range(steps):
        used = np.bincount(combos.ravel(), np.repeat(counts, combos.shape[1]), len(target))
        used[0] = 0
        counts *= wanted / np.maximum(used[combos].sum(axis=1), 1e-9)
    return counts


def whole_sequences(lengths: np.ndarray, window: int) -> list[list[int]]:
    """Sequences of whole pieces (their places in ``lengths``) that fill the window exactly."""
    histogram = np.bincount(lengths, minlength=window + 1)
    stacks = [list(x) for x in np.split(np.argsort(lengths, kind="stable"), np.cumsum(histogram)[:-1])]
    found = [[int(i)] for i in stacks[window]]
    histogram[window] = 0
    if not histogram.sum():
        return found
    combos = combinations(histogram, window)
    if not len(combos):
        return found
    counts = repeat_counts(histogram, combos)
    for k in np.argsort(-counts, kind="stable"):
        if counts[k] < 0.02:
            break
        parts = [int(x) for x in combos[k] if x]
        for _ in range(max(1, round(counts[k]))):
            if any(len(stacks[x]) < parts.count(x) for x in parts):
                break
            found.append([int(stacks[x].pop()) for x in parts])
    return found


def tail_windows(size: int, window: int, last: bool) -> np.ndarray:
    """Ends of the sequences that ``size`` tokens laid end to end are cut into; a last rest is cut at powers of two."""
    ends = list(range(window, size + 1, window))
    rest = size % window
    if last:
        for bit in reversed(range(window.bit_length())):
            if rest >> bit & 1:
                ends.append((ends[-1] if ends else 0) + (1 << bit))
    return np.array(ends, np.int64)


class _Packer:
    """Collects a task's documents in blocks and yields their packed pieces."""

    def __init__(self, window: int, first_id: int):
        self.window, self.next_id = window, first_id
        self.ids: list[np.ndarray] = []
        self.docs: list = []
        self.spans: list[tuple[int, int]] = []  # start in its document, document's tokens
        self.size = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self.window):
            piece = ids[start : start + self.window]
            self._keep(doc_id, piece, start, len(ids))

    def _keep(self, doc_id, piece: np.ndarray, start: int, total: int) -> None:
        self.docs.append(doc_id)
        self.ids.append(piece)
        self.spans.append((start, total))
        self.size += len(piece)

    def pack(self, last: bool) -> dict[str, list]:
        """Rows of this block; unless it is the last, a rest under one window stays for the next."""
        docs, ids, spans = self.docs, self.ids, self.spans
        self.docs, self.ids, self.spans, self.size = [], [], [], 0
        out: dict[str, list] = {k: [] for k in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")}

        def put(i: int, a: int, b: int, offset: int) -> None:
            values = (docs[i], spans[i][0] + a, b - a, zlib.crc32(ids[i][a:b].astype("<u4").tobytes()), spans[i][1], self.next_id, offset)
            for column, value in zip(out.values(), values, strict=True):
                column.append(value)

        lengths = np.array([len(x) for x in ids], np.int64)
        rest = np.ones(len(ids), bool)
        for members in whole_sequences(lengths, self.window):
            offset = 0
            for i in members:
                put(i, 0, len(ids[i]), offset)
                offset += len(ids[i])
            rest[members] = False
            self.next_id += 1

        order = np.flatnonzero(rest)
        order = order[np.argsort(-lengths[order], kind="stable")]
        ends = tail_windows(int(lengths[order].sum()), self.window, last)
        begin = position = at = 0
        for i in order.tolist():
            a = 0
            while a < len(ids[i]) and at < len(ends):
                b = min(len(ids[i]), a + int(ends[at]) - position)
                put(i, a, b, position - begin)
                position, a = position + b - a, b
                if position == ends[at]:
                    begin, at, self.next_id = position, at + 1, self.next_id + 1
            if a < len(ids[i]):
                self._keep(docs[i], ids[i][a:], spans[i][0] + a, spans[i][1])
        return out


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per packed piece of a document, with its place in a sequence of ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read. A
    null or empty text is its end id alone. Repeated rows are packed as often as
    they occur. Every id lies in exactly one piece, and sequences have no gaps.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(tokenizer), _Packer(window, TaskContext.get().partitionId() << 36)

        def rows(last: bool) -> pa.RecordBatch:
            found = packer.pack(last)
            return pa.RecordBatch.from_arrays(
                [pa.array(v, id_arrow if k == "doc_id" else pa.int64()) for k, v in found.items()], [*found]
            )

        id_arrow = pa.int64()
        for part in text_slices(batches):
            id_arrow = part.column("doc_id").type
            ids, offsets = encoder.encode(part.column("text").to_pylist())
            for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
                packer.add(doc_id, np.append(ids[offsets[k] : offsets[k + 1]], np.uint32(end_id)))
            if packer.size >= BLOCK_TOKENS:
                yield rows(last=False)
        if packer.size:
            yield rows(last=True)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {id_type}, {COLUMNS}")
