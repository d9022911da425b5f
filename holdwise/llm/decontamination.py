"""Finds benchmark items in documents, reworded ones included, by latent semantic retrieval.

Benchmark items are cut into passages and weighted by TF-IDF, with document
frequencies counted over the whole corpus. A randomised singular value decomposition
of these vectors, each pass over them a Spark job, gives a latent space in which every
window of every document is compared with the passages. An item is left out of this
only where so few of its rarest words are near that it could not pass with them.
Windows with a high cosine are candidates. A candidate counts if the longest common
subsequence of words covers most of the item, up to a third of its words being
replaced, and most words of its answer (its end, if no answer is given) are there too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.words import LOWER, RollingHash, text_bytes, text_slices, words_of
from holdwise.sources.workspace import run_dir

CODE_BITS = 16
SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class RetrievalSettings:
    window: int = 16
    stride: int = 8
    dimensions: int = 96
    power_steps: int = 2
    least_cosine: float = 0.4
    least_common: float = 0.65
    least_words: int = 8  # in common at least; shorter items must be there in full
    least_answer: float = 0.5
    ending: int = 8  # words that stand for the answer of an item without one, at least
    telling: float = 0.2  # share of an item's words, beyond those it may lack, that the search looks for
    max_items: int = 100_000


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and where each text's first one stands."""
    data, offsets = text_bytes(texts)
    words = words_of(data, offsets)
    return RollingHash(LOWER[data]).of(words.starts, words.ends), words.bounds


def _short(codes: np.ndarray) -> np.ndarray:
    return (codes & np.uint64((1 << CODE_BITS) - 1)).astype(np.int64)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Log inverse document frequency of every word code, over all documents; above zero for words that all of them hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, n_docs = np.zeros((1 << CODE_BITS) + 1, np.int64), 0
        for part in text_slices(batches):
            codes, bounds = word_codes(part.column("text"))
            rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            pairs = np.sort(rows << CODE_BITS | _short(codes))
            once = pairs[np.diff(pairs, prepend=-1) > 0] & ((1 << CODE_BITS) - 1)
            totals[:-1] += np.bincount(once, minlength=1 << CODE_BITS)
            n_docs += part.num_rows
        totals[-1] = n_docs
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["code", "n"])

    counts = docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros((1 << CODE_BITS) + 1)
    totals[counts["code"]] = counts["n"]
    return np.log1p((1 + totals[-1]) / (1 + totals[:-1]))


def windows_of(bounds: np.ndarray, size: int, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word of the windows that cover each row, and their rows; none for a row without words."""
    counts = np.diff(bounds)
    n = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - size) // stride)), 0)
    rows = np.repeat(np.arange(len(counts)), n)
    first = bounds[rows] + stride * (np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n))
    return first, np.minimum(first + size, bounds[rows + 1]), rows


def latent_basis(passages: DataFrame, weights: np.ndarray, dimensions: int, power_steps: int) -> np.ndarray:
    """Right singular vectors (terms, dimensions) of the passages' unit TF-IDF vectors, by randomised range finding.

    ``passages`` has ``terms``, a list of places in ``weights``. Each step sends the basis
    out and adds up one product per partition; its size depends on the vocabulary,
    not on the number of passages.
    """

    def product(basis: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for terms in batch.column("terms"):
                    own, times = np.unique(terms.values.to_numpy(), return_counts=True)
                    vector = times * weights[own]
                    vector = vector / max(np.linalg.norm(vector), 1e-9)
                    total[own] += np.outer(vector, vector @ basis[own])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

        parts = passages.mapInArrow(multiply, "total binary").collect()
        return sum((np.frombuffer(row["total"]).reshape(basis.shape) for row in parts), np.zeros_like(basis))

    basis = np.random.default_rng(7).standard_normal((len(weights), min(dimensions + 8, len(weights))))
    for _ in range(power_steps):
        basis = np.linalg.qr(product(basis))[0]
    values, rotation = np.linalg.eigh(basis.T @ product(basis))
    order = np.argsort(-values)[:dimensions]
    return basis @ rotation[:, order[values[order] > 1e-6]]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def common_subsequence(item: list[int], region: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for k, code in enumerate(item):
        places[code] = places.get(code, 0) | 1 << k
    full = open_bits = (1 << len(item)) - 1
    for code in region:
        if hit := open_bits & places.get(code, 0):
            open_bits = ((open_bits + hit) | (open_bits - hit)) & full
    return len(item) - open_bits.bit_count()


@dataclass
class BenchmarkIndex:
    """Benchmark passages in latent space, with the words of their items for the exact checks."""

    settings: RetrievalSettings
    weights: np.ndarray
    row_of: np.ndarray  # of a code in ``vectors``; 0, a row of zeros, for codes outside the benchmark
    vectors: np.ndarray  # latent, times the word's weight
    passages: np.ndarray  # unit latent vectors
    item_of: np.ndarray
    item_ids: list
    items: list[list[int]]
    answers: list[set[int]]

    def __post_init__(self) -> None:
        self.vocabularies = [set(words) for words in self.items]
        self.least_common = [
            max(math.ceil(self.settings.least_common * len(words) - 1e-9), min(len(words), self.settings.least_words)) for words in self.items
        ]
        self.least_found = [
            len(own) - len(words) + least for own, words, least in zip(self.vocabularies, self.items, self.least_common, strict=True)
        ]
        self.sizes = np.array([len(words) for words in self.items], np.int64)
        spare = [max(1, int(self.settings.telling * len(words))) for words in self.items]
        self.least_told = np.array(spare, np.int64)
        telling = [(code, item) for item in range(len(self.items)) for code in self._telling(item, spare[item])]
        codes, self.told = np.array(sorted(telling), np.int64).reshape(-1, 2).T
        self.told_from = np.searchsorted(codes, np.arange((1 << CODE_BITS) + 1))

    def _telling(self, item: int, spare: int) -> set[int]:
        """Codes of an item's rarest words, ``spare`` more than it may lack: a text that holds the item has ``spare`` of them."""
        short = _short(np.array(self.items[item], np.uint64))
        lacking = len(short) - self.least_common[item]
        return set(short[np.argsort(-self.weights[short], kind="stable")[: lacking + spare]].tolist())

    def _told_together(self, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of telling words and their items, where enough of an item's stand close enough to count."""
        n = self.told_from[short + 1] - self.told_from[short]
        places = np.repeat(np.arange(len(short)), n)
        items = self.told[np.repeat(self.told_from[short] - np.cumsum(n) + n, n) + np.arange(len(places))]
        hits = np.sort(items * len(short) + places)
        items, places = np.divmod(hits, max(len(short), 1))
        ends = np.arange(len(hits)) + self.least_told[items] - 1
        reach = items * len(short) + np.minimum(places + 2 * self.sizes[items] + self.settings.window, len(short))
        starts = np.flatnonzero((ends < len(hits)) & (hits[np.minimum(ends, len(hits) - 1)] < reach))
        change = np.bincount(starts, minlength=len(hits) + 1) - np.bincount(ends[starts] + 1, minlength=len(hits) + 1)
        together = np.cumsum(change[: len(hits)]) > 0
        return places[together], items[together]

    def _within_reach(self, short: np.ndarray, bounds: np.ndarray, first: np.ndarray, last: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Ascending ``window * items + item`` for the windows that have enough telling words of the item near."""
        places, items = self._told_together(short)
        row = np.searchsorted(bounds, places, "right") - 1
        start = np.maximum(np.searchsorted(last, places - self.sizes[items], "right"), np.searchsorted(rows, row))
        end = np.minimum(np.searchsorted(first, places + self.sizes[items], "right"), np.searchsorted(rows, row, "right"))
        n = np.maximum(end - start, 0)
        windows = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        pairs, told = np.unique(windows * len(self.items) + np.repeat(items, n), return_counts=True)
        return pairs[told >= self.least_told[pairs % max(len(self.items), 1)]]

    def _cosines(self, latent: np.ndarray, windows: np.ndarray, items: np.ndarray) -> np.ndarray:
        """The highest cosine of each window with a passage of the item beside it."""
        start, end = np.searchsorted(self.item_of, items), np.searchsorted(self.item_of, items, "right")
        n = end - start
        heads = np.cumsum(n) - n
        passages = np.repeat(start - heads, n) + np.arange(n.sum())
        return np.maximum.reduceat(np.einsum("ij,ij->i", latent[np.repeat(windows, n)], self.passages[passages]), heads)

    def matches(self, texts: pa.Array) -> list[tuple[int, int, float, float, float]]:
        """(row, item, cosine, share of the item in common, share of its answer) of every item found, best window first."""
        s = self.settings
        codes, bounds = word_codes(texts)
        first, last, rows = windows_of(bounds, s.window, s.stride)
        short = _short(codes)
        pairs = self._within_reach(short, bounds, first, last, rows)
        if not len(pairs):
            return []
        windows, items = np.divmod(pairs, len(self.items))
        near, place = np.unique(windows, return_inverse=True)
        sums = np.zeros((len(near), self.vectors.shape[1]), np.float32)
        for k in range(s.window):
            at = first[near] + k
            inside = at < last[near]
            sums[inside] += self.vectors[self.row_of[short[at[inside]]]]
        latent = _unit(sums)
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        for at in range(0, len(pairs), 1 << 14):
            cosines = self._cosines(latent, place[at : at + (1 << 14)], items[at : at + (1 << 14)])
            for k in np.flatnonzero(cosines >= s.least_cosine):
                window, item = windows[at + k], int(items[at + k])
                key, cosine = (int(rows[window]), item), float(cosines[k])
                if key in found and found[key][1] == 1.0:
                    continue
                words, answer = self.items[item], self.answers[item]
                start = max(bounds[key[0]], first[window] - len(words))
                region = codes[start : min(bounds[key[0] + 1], last[window] + len(words))].tolist()
                if len(self.vocabularies[item].intersection(region)) < self.least_found[item]:
                    continue  # too few of the item's words are there, in any order
                common = common_subsequence(words, region)
                if common >= self.least_common[item]:
                    answered = len(answer.intersection(region)) / len(answer)
                    if answered >= s.least_answer:
                        found[key] = max(found.get(key, (0.0, 0.0, 0.0)), (cosine, common / len(words), answered), key=lambda x: x[1:])
        return [(*key, *values) for key, values in found.items()]


def ending_of(text: str, least_words: int) -> str:
    """The last sentences of a text, as few as have ``least_words`` words together; all of a shorter text."""
    sentences = re.split(r"(?<=[.?!])\s+", text.strip())
    ending = sentences.pop()
    while sentences and len(ending.split()) < least_words:
        ending = f"{sentences.pop()} {ending}"
    return ending


def index_benchmark(docs: DataFrame, benchmark: DataFrame, settings: RetrievalSettings = RetrievalSettings()) -> BenchmarkIndex:
    """Index ``benchmark`` (``item_id``, ``text`` and optionally ``answer``) with word weights from ``docs``.

    Items without words are left out. The index is sent to every task, so a benchmark
    of over ``max_items`` items is refused; index it in parts.
    """
    spark = docs.sparkSession
    columns = ["item_id", "text", *(["answer"] if "answer" in benchmark.columns else [])]
    rows = benchmark.select(*columns).filter(F.col("text").rlike("[^ \t-\r]")).limit(settings.max_items + 1).collect()
    if len(rows) > settings.max_items:
        raise ValueError(f"the benchmark has over {settings.max_items} items; index it in parts")
    weights = inverse_frequencies(docs)
    codes, bounds = word_codes(pa.array([r["text"] for r in rows], pa.string()))
    endings = [(r["answer"] if "answer" in columns else None) or ending_of(r["text"], settings.ending) for r in rows]
    answer_codes, answer_bounds = word_codes(pa.array(endings, pa.string()))
    items = [x.tolist() for x in np.split(codes, bounds[1:-1])] if rows else []
    answers = [x.tolist() for x in np.split(answer_codes, answer_bounds[1:-1])] if rows else []

    first, last, item_of = windows_of(bounds, settings.window, settings.stride)
    used, terms = np.unique(_short(codes), return_inverse=True)
    row_of = np.zeros(1 << CODE_BITS, np.int32)
    row_of[used] = 1 + np.arange(len(used))
    if len(used):
        location = run_dir(spark, "benchmark-passages")
        passages = [(terms[a:b].tolist(),) for a, b in zip(first, last, strict=True)]
        spark.createDataFrame(passages, "terms array<long>").coalesce(4).write.parquet(location)
        basis = latent_basis(spark.read.parquet(location), weights[used], settings.dimensions, settings.power_steps)
    else:
        basis = np.zeros((0, 1))
    vectors = np.concatenate([np.zeros((1, basis.shape[1])), basis * weights[used, None]]).astype(np.float32)
    sums = [vectors[1 + terms[a:b]].sum(axis=0) for a, b in zip(first, last, strict=True)]
    latent = _unit(np.array(sums).reshape(len(first), basis.shape[1]))
    return BenchmarkIndex(
        settings, weights, row_of, vectors, latent, item_of, [r["item_id"] for r in rows], items, [set(a) or {0} for a in answers]
    )


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, settings: RetrievalSettings = RetrievalSettings()) -> DataFrame:
    """One row per document and benchmark item found in it, with the measures of the best window.

    Null and empty texts match nothing; repeated rows are found as often as they occur.
    An empty benchmark gives an empty result.
    """
    index = docs.sparkSession.sparkContext.broadcast(index_benchmark(docs, benchmark, settings))
    measures = ("cosine", "common_share", "answer_share")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            if found := index.value.matches(part.column("text")):
                rows, items, *values = zip(*found, strict=True)
                named = pa.array([index.value.item_ids[i] for i in items])
                columns = [part.column("doc_id").take(pa.array(rows)), named, *(pa.array(v, pa.float64()) for v in values)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", *measures])

    types = [frame.schema[c].dataType.simpleString() for frame, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {types[0]}, item_id {types[1]}, " + ", ".join(f"{m} double" for m in measures)
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, settings: RetrievalSettings = RetrievalSettings()) -> DataFrame:
    """The documents, all columns, in which no benchmark item is found."""
    index = docs.sparkSession.sparkContext.broadcast(index_benchmark(docs, benchmark, settings))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            keep = np.ones(part.num_rows, bool)
            keep[[row for row, *_ in index.value.matches(part.column("text"))]] = False
            yield part.filter(pa.array(keep))

    return docs.mapInArrow(clean, docs.schema)
