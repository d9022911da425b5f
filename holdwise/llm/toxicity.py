"""Toxicity scores from a learned lexicon, matched with spelling errors and read in context.

The lexicon holds words that mark toxic documents in the training labels. Its trie
is intersected with Levenshtein automata for one edit: the reachable sets of (trie
node, edits so far) become the states of one table-driven automaton, which all words
of a batch run through together, letter by letter. Each hit is weighed by its
context: inside quotation marks, or near words of reporting, it counts as a
quotation rather than abuse. An additive model turns hits and quotations into a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.additive_model import AdditiveModel, fit_additive
from holdwise.llm.labelled import fold, training_labels
from holdwise.llm.words import text_slices

TRAINING_ROWS = 20_000
FOLDS, HELD_OUT = 5, 0
LEXICON_WORDS = 400
# Shorter words have too many neighbours to be matched with an error.
ERROR_LENGTH = 5
CONTEXT_WORDS = 6
REPORTING = ("said", "says", "called", "wrote", "quote", "quoted", "word", "term", "insult")

WORD = r"\p{L}+"


def toxic_lexicon(labelled: DataFrame, max_words: int = LEXICON_WORDS, least_documents: int = 3) -> list[str]:
    """Words of toxic documents that clean ones hardly hold, the most frequent first.

    ``labelled`` has ``text`` and ``label``. A word counts once per document; it is
    taken if its share among toxic documents is at least 20 times that among clean ones.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    found = labelled.select("label", F.explode(words).alias("word")).filter(F.length("word") > 2)
    sizes = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return []
    counted = found.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    marked = counted.filter(
        (F.col("toxic") >= least_documents) & (F.col("toxic") / sizes[1] >= 20 * (F.col("clean") + 0.5) / sizes[0])
    )
    return [r["word"] for r in marked.orderBy(F.desc("toxic"), "word").limit(max_words).collect()]


class LexiconAutomaton:
    """The trie of a lexicon, met with the automata that allow one edit to each of its words.

    A state is a set of (trie node, edits so far); state 0 is dead and state 1 the start.
    A transition is worked out when a text first needs it, so the table holds what
    occurs in texts rather than every misspelling of every word.
    """

    def __init__(self, lexicon: list[str], error_length: int = ERROR_LENGTH):
        self.error_length = error_length
        self.nodes: list[dict[str, int]] = [{}]
        self.final: dict[int, int] = {}
        self.reach: dict[int, int] = {0: 0}  # the longest word through a node
        for word in lexicon:
            node = 0
            self.reach[0] = max(self.reach[0], len(word))
            for letter in word:
                if letter not in self.nodes[node]:
                    self.nodes[node][letter] = len(self.nodes)
                    self.nodes.append({})
                node = self.nodes[node][letter]
                self.reach[node] = max(self.reach.get(node, 0), len(word))
            self.final[node] = len(word)
        self.alphabet = sorted({letter for node in self.nodes for letter in node})
        # letter classes of code points below its size; the last class stands for all others
        self.classes = np.full(max(map(ord, self.alphabet), default=0) + 2, len(self.alphabet), np.int32)
        self.classes[[ord(a) for a in self.alphabet]] = np.arange(len(self.alphabet))
        self.states: list[frozenset[tuple[int, int]]] = []
        self.numbers: dict[frozenset[tuple[int, int]], int] = {}
        self.table = np.full((2, len(self.alphabet) + 1), -1, np.int32)  # -1: not worked out yet
        self.verdict = np.zeros(2, np.int8)  # 0 no word of the lexicon, 1 exact, 2 with one edit
        self._number(frozenset())
        self._number(self._closed({(0, 0)}))

    def _closed(self, pairs: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Adds nodes reached by leaving out a letter; an exact path makes its erroneous twin superfluous."""
        full = pairs | {(child, 1) for node, edits in pairs if edits == 0 for child in self.nodes[node].values()}
        return frozenset(
            p for p in full if self.reach[p[0]] >= self.error_length * p[1] and (p[1] == 0 or (p[0], 0) not in full)
        )

    def _after(self, pairs: frozenset[tuple[int, int]], letter: str | None) -> frozenset[tuple[int, int]]:
        out = {(self.nodes[node][letter], edits) for node, edits in pairs if letter in self.nodes[node]}
        for node, edits in pairs:
            if edits == 0:
                out.add((node, 1))  # a letter too many
                out |= {(child, 1) for child in self.nodes[node].values()}  # another letter
        return self._closed(out)

    def _number(self, pairs: frozenset[tuple[int, int]]) -> int:
        if pairs not in self.numbers:
            k = self.numbers[pairs] = len(self.states)
            self.states.append(pairs)
            if k == len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
                self.verdict = np.concatenate([self.verdict, np.zeros_like(self.verdict)])
            edits = [e for node, e in pairs if node in self.final and self.final[node] >= self.error_length * e]
            self.verdict[k] = 1 + min(edits) if edits else 0
        return self.numbers[pairs]

    def match(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Verdict of each word, given as a range of code points."""
        state, at = np.ones(len(starts), np.int32), starts.copy()
        alive = np.flatnonzero(at < ends)
        while len(alive):
            kinds = self.classes[np.minimum(letters[at[alive]], len(self.classes) - 1)]
            after = self.table[state[alive], kinds]
            unknown = after < 0
            if unknown.any():
                width = len(self.alphabet) + 1
                for pair in np.unique(state[alive][unknown].astype(np.int64) * width + kinds[unknown]).tolist():
                    k, kind = divmod(pair, width)
                    reached = self._after(self.states[k], self.alphabet[kind] if kind < width - 1 else None)
                    number = self._number(reached)  # may replace the table by a longer one
                    self.table[k, kind] = number
                after = self.table[state[alive], kinds]
            state[alive] = after
            at[alive] += 1
            alive = alive[(after > 0) & (at[alive] < ends[alive])]
        return self.verdict[state]


FEATURES = ("exact", "misspelled", "quoted", "hits_per_word")
_QUOTES = np.array([ord(q) for q in "\"“”„«»"], np.uint32)
_LETTER = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool)  # as in the lexicon's words


def context_features(texts: pa.Array, automaton: LexiconAutomaton, reporting: tuple[str, ...] = REPORTING) -> np.ndarray:
    """Per text: log counts of exact, misspelled and quoted hits, and hits by word; zeros without any."""
    lowered = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
    sizes = np.array([len(t) for t in lowered], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
    letters = np.frombuffer(" ".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = _LETTER[letters]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    verdict = automaton.match(letters, starts, ends)
    hits = np.flatnonzero(verdict)
    rows = np.searchsorted(offsets, starts[hits], side="right") - 1

    marks = np.flatnonzero(np.isin(letters, _QUOTES))
    before = np.searchsorted(marks, starts[hits]) - np.searchsorted(marks, offsets[rows])
    after = np.searchsorted(marks, offsets[rows + 1]) > np.searchsorted(marks, ends[hits])
    quoted = (before % 2 == 1) & after
    for k, hit in enumerate(hits.tolist()):
        if not quoted[k]:
            first = max(starts[max(hit - CONTEXT_WORDS, 0)], offsets[rows[k]]) - offsets[rows[k]]
            near = lowered[rows[k]][first : starts[hit] - offsets[rows[k]]].split()
            quoted[k] = any(word in reporting for word in near)

    def count(use: np.ndarray) -> np.ndarray:
        return np.bincount(rows[use], minlength=len(texts)).astype(float)

    exact, wrong = count((verdict[hits] == 1) & ~quoted), count((verdict[hits] == 2) & ~quoted)
    n_words = np.diff(np.searchsorted(starts, offsets))
    return np.stack([np.log1p(exact), np.log1p(wrong), np.log1p(count(quoted)), (exact + wrong) / np.maximum(n_words, 1)], axis=1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> tuple[LexiconAutomaton, AdditiveModel]:
    """Learn lexicon and model from at most ``max_rows`` labelled documents outside the held-out fold."""
    chosen = training_labels(labels, label, FOLDS, HELD_OUT, max_rows)  # bounded, so it may be broadcast
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    automaton = LexiconAutomaton(toxic_lexicon(labelled))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [*context_features(part.column("text"), automaton)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), part.column("label")], ["features", "label"])

    rows = labelled.mapInArrow(extract, "features array<double>, label int").toPandas()
    values = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    return automaton, fit_additive(values, rows["label"].to_numpy(float), n_pairs=2)


def toxicity_scores(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every document; one row each with ``held_out``, ``score`` and ``predicted``.

    Null and empty texts have no hits and get the score of such documents. Without
    labels of both kinds every document gets the same score.
    """
    automaton, model = fit_toxicity(docs, labels, label, max_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            scores = model.score(context_features(part.column("text"), automaton))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double").select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
