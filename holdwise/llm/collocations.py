"""Phrases whose words belong together, counted with suffix subtrees built group by group.

Every word starts a suffix, cut off after three words. The tree of all suffixes of a
corpus fits no machine, so it is partitioned from the top: suffixes are grouped by their
first word, and by their first two where one word alone starts more suffixes than a
group may hold. Each group's subtree is then built on its own, from its sorted suffixes:
a node is a run of equal beginnings, and its count the sum of the leaves below it.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.sources.lookups import bounded_broadcast
from holdwise.sources.workspace import run_dir

LEAST_COUNT = 10
INSIDE_PERCENT = 50  # a phrase goes if a longer one holds this share of its occurrences
PHRASES = 2000  # reported for each language
SUFFIXES_PER_GROUP = 4_000_000
CHUNK_WORDS = 1_000_000  # words counted together in a task; with one more text, three word numbers fit 63 bits
SALTS = 64

BREAKS = re.compile(rb"[.,;:!?\n-\r]+")
WORDS = ["w1", "w2", "w3"]
_COUNTED = "lang string, w1 string, w2 string, w3 string, n long"


# ---------------------------------------------------------------- suffixes


class Chunk:
    """Words of some texts as numbers; a break is 0 and a missing word 1."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[b"."], self.numbers[b""]
        self.ids = array("i")

    def add(self, words: list[bytes]) -> None:
        self.ids.extend(map(self.numbers.__getitem__, words))

    def suffixes(self, depth: int, n_starts: int | None = None) -> tuple[list[pa.Array], np.ndarray]:
        """Distinct suffixes, cut off after ``depth`` words or before a break, and their counts; the first ``n_starts`` words start one."""
        ids = np.concatenate([np.frombuffer(self.ids, np.int32), np.zeros(2, np.int32)])
        starts = np.flatnonzero(ids[: len(self.ids) if n_starts is None else min(n_starts, len(self.ids))])
        inside, code, size = np.ones(len(starts), bool), np.zeros(len(starts), np.int64), len(self.numbers)
        for k in range(depth):
            following = ids[starts + k]
            inside &= following != 0
            code = code * size + np.where(inside, following, 1)
        codes, counts = np.unique(code, return_counts=True)
        vocabulary, columns = pa.array(self.numbers, pa.binary()), []
        for _ in range(depth):
            codes, last = np.divmod(codes, size)
            columns.insert(0, vocabulary.take(pa.array(last)).cast(pa.string()))
        return columns, counts


def count_suffixes(docs: DataFrame, depth: int, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Suffixes of ``depth`` words by ``lang``, counted within parts of the corpus; words beyond a piece's end are empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: defaultdict[str, Chunk] = defaultdict(Chunk)

        def result(lang: str, chunk: Chunk, n_starts: int | None = None) -> pa.RecordBatch:
            columns, counts = chunk.suffixes(depth, n_starts)
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), *columns, pa.array(counts)], ["lang", *WORDS[:depth], "n"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                words = BREAKS.sub(b" . ", text.as_buffer().to_pybytes().lower()).split()
                words.append(b".")
                if len(words) <= chunk_words:
                    waiting[lang].add(words)
                else:  # a long text is a chunk or more of its own; two more words show how the last suffixes go on
                    for k in range(0, len(words), chunk_words):
                        part = Chunk()
                        part.add(words[k : k + chunk_words + 2])
                        yield result(lang, part, chunk_words)
                if sum(len(chunk.ids) for chunk in waiting.values()) >= chunk_words:
                    for name in list(waiting):
                        yield result(name, waiting.pop(name))
        for lang, chunk in waiting.items():
            yield result(lang, chunk)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(count, f"lang string, {', '.join(f'{w} string' for w in WORDS[:depth])}, n long")


# ---------------------------------------------------------------- subtrees


def _changes(columns: list[pa.Array]) -> np.ndarray:
    """Marks rows that differ from the one before in any column; the first row counts as different."""
    marks = np.ones(len(columns[0]), bool)
    marks[1:] = False
    for column in columns:
        marks[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return marks


class Level:
    """The nodes of one depth, read from sorted leaves; the last one stays open, as the next batch may continue it."""

    def __init__(self, depth: int, least: int):
        self.depth, self.least = depth, least
        self.open: tuple | None = None

    def _result(self, rows: list[tuple]) -> pa.RecordBatch:
        rows = [row for row in rows if row[-1] >= self.least]
        columns = list(zip(*rows)) or [()] * (self.depth + 2)
        missing = [("",) * len(rows)] * (len(WORDS) - self.depth)
        texts = [pa.array(c, pa.string()) for c in (*columns[:-1], *missing)]
        return pa.RecordBatch.from_arrays([*texts, pa.array(columns[-1], pa.int64())], ["lang", *WORDS, "n"])

    def add(self, leaves: pa.RecordBatch) -> pa.RecordBatch:
        leaves = leaves.filter(pc.not_equal(leaves.column(WORDS[self.depth - 1]), ""))
        if leaves.num_rows == 0:
            return self._result([])
        names = ["lang", *WORDS[: self.depth]]
        starts = np.flatnonzero(_changes([leaves.column(name) for name in names]))
        totals = np.add.reduceat(leaves.column("n").to_numpy(), starts)
        keep = totals >= self.least
        keep[[0, -1]] = True
        picked = leaves.select(names).take(pa.array(starts[keep])).to_pylist()
        rows = [(*row.values(), int(n)) for row, n in zip(picked, totals[keep])]
        if self.open and self.open[:-1] == rows[0][:-1]:
            rows[0] = (*rows[0][:-1], rows[0][-1] + self.open[-1])
        elif self.open:
            rows.insert(0, self.open)
        self.open = rows.pop()
        return self._result(rows)

    def close(self) -> pa.RecordBatch:
        return self._result([self.open] if self.open else [])


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT, per_group: int = SUFFIXES_PER_GROUP) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to three words with ``least`` occurrences or more, and the number of words in each ``lang``.

    The first result has ``lang``, ``w1`` to ``w3`` (empty beyond the phrase) and ``n``. Both are stored.
    """
    spark, root = docs.sparkSession, run_dir(docs.sparkSession, "suffixes")
    count_suffixes(docs, 1).groupBy("lang", "w1").agg(F.sum("n").alias("n")).write.parquet(f"{root}/words")
    words = spark.read.schema("lang string, w1 string, n long").parquet(f"{root}/words")
    n_words = words.agg(F.sum("n")).first()[0] or 0

    # A word that starts more suffixes than a group may hold is parted by the word after it.
    heavy = words.filter(F.col("n") > per_group).select("lang", "w1", F.lit(True).alias("heavy"))
    suffixes = count_suffixes(docs, 3).join(bounded_broadcast(heavy), ["lang", "w1"], "left")
    n_groups = max(2 * spark.sparkContext.defaultParallelism, math.ceil(n_words / per_group))
    grouped = suffixes.repartition(n_groups, "lang", "w1", F.when(F.col("heavy"), F.col("w2")))
    leaves = grouped.select("lang", *WORDS, "n").sortWithinPartitions("lang", *WORDS)

    def read_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = [Level(2, least), Level(3, least)]
        for batch in batches:
            yield from (level.add(batch) for level in levels)
        yield from (level.close() for level in levels)

    single = words.filter(F.col("n") >= least).select("lang", "w1", F.lit("").alias("w2"), F.lit("").alias("w3"), "n")
    leaves.mapInArrow(read_subtrees, _COUNTED).unionByName(single).write.parquet(f"{root}/phrases")
    return spark.read.schema(_COUNTED).parquet(f"{root}/phrases"), words.groupBy("lang").agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------- scores


def _phrase(*words: str) -> Column:
    return F.concat_ws(" ", *[F.when(F.col(w) != "", F.col(w)) for w in words])


def _cut(k: int) -> Column:
    return F.struct(F.lit(k).alias("k"), _phrase(*WORDS[:k]).alias("first"), _phrase(*WORDS[k:]).alias("rest"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = PHRASES, per_group: int = SUFFIXES_PER_GROUP) -> DataFrame:
    """The phrases of two or three words that cling together most, ``most`` for each ``lang``.

    Words are parted by spaces and tabs, ASCII letters in lower case; phrases don't cross
    punctuation or line ends. A phrase with ``a`` occurrences is cut where that scores
    lowest: a² over the occurrences ``l`` and ``r`` of both parts, in millionths, rounded
    down. Phrases are left out if half of their occurrences lie in one longer phrase.
    A null ``lang`` is ``und``, a null text is empty, and ``n`` counts the language's words.
    """
    counted, per_lang = count_phrases(docs, least, per_group)
    known = counted.select("lang", _phrase(*WORDS).alias("phrase"), F.col("n").alias("a"))
    phrases = counted.filter("w2 != ''").select("lang", *WORDS, _phrase(*WORDS).alias("phrase"), F.col("n").alias("a"))
    longer = phrases.filter("w3 != ''")
    inner = F.explode(F.array(_phrase("w1", "w2"), _phrase("w2", "w3")))
    held = longer.select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    loose = phrases.join(held, ["lang", "phrase"], "left").filter(
        F.isnull("held") | (100 * F.col("held") < INSIDE_PERCENT * F.col("a"))
    )

    cuts = loose.select("lang", "phrase", "a", F.inline(F.when(F.col("w3") == "", F.array(_cut(1))).otherwise(F.array(_cut(1), _cut(2)))))
    part = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    weighed = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    weighed = weighed.withColumns({"above": F.lit(1_000_000).cast("decimal(7,0)") * wide("a") * wide("a"), "below": wide("l") * wide("r")})
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    scored = weighed.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = scored.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))  # no task sorts a whole language
    for group in (["lang", "salt"], ["lang"]):
        salted = salted.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= most)
    return salted.join(per_lang, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
