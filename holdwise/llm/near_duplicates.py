"""Near-duplicate groups: fingerprints that differ in few bits, found with Golay-code keys.

The binary Golay code (23, 12) parts all 23-bit words into balls of radius 3, and
a word three bits from its own codeword has five more at distance four. Two words
that differ in one bit therefore share a codeword: each one's own is among those
near the other.

For up to three differing bits, the 64 bits are cut into four segments of 16, of
which one agrees exactly. The other 48 bits form two halves, of which one differs
in at most one bit. So a key holds a segment and a nearby codeword of a half: 28
bits, eight combinations. Texts meet by an equi-join on keys, and the join itself
checks the exact bit distance, so only true links come out of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.components import components
from holdwise.llm.fingerprints import with_fingerprint
from holdwise.sources.workspace import run_dir

SHINGLE_WORDS = 3
MAX_BITS = 3

_GENERATOR = 0b101011100011  # of the Golay code, as a polynomial over two elements
_WORD = (1 << 23) - 1


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - 11)
    return word


class GolayCode:
    """Decoding tables: syndromes of the upper 12 bits, error patterns, and far codewords by pattern."""

    def __init__(self) -> None:
        self.upper = np.array([_remainder(w << 11) for w in range(4096)], np.int64)
        self.errors = np.zeros(2048, np.int64)
        for weight in (1, 2, 3):
            for bits in combinations(range(23), weight):
                pattern = sum(1 << b for b in bits)
                self.errors[_remainder(pattern)] = pattern
        codewords = np.arange(4096, dtype=np.int64) << 11 ^ self.upper
        light = codewords[np.bitwise_count(codewords) == 7]
        #: the codewords at distance four from a word with this syndrome, as differences from its own; zeros if none
        self.far = np.zeros((2048, 5), np.int64)
        for syndrome in np.flatnonzero(np.bitwise_count(self.errors) == 3):
            self.far[syndrome] = light[light & self.errors[syndrome] == self.errors[syndrome]]

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Indices of the codewords near each 23-bit word, its own first; the own one repeats where there are no others."""
        syndrome = (words & 2047) ^ self.upper[words >> 11]
        own = words ^ self.errors[syndrome]
        return np.concatenate([own[:, None], own[:, None] ^ self.far[syndrome]], axis=1) >> 11


def golay_keys(prints: np.ndarray, code: GolayCode) -> np.ndarray:
    """Keys of 64-bit fingerprints: (rows, 8 combinations, 6 codewords), the own codeword first."""
    segments = [(prints >> np.uint64(16 * k) & np.uint64(0xFFFF)).astype(np.int64) for k in range(4)]
    keys = []
    for k, exact in enumerate(segments):
        a, b, c = segments[:k] + segments[k + 1 :]
        for half, word in enumerate((a << 8 | b >> 8, (b & 255) << 16 | c)):
            keys.append((2 * k + half) << 28 | exact[:, None] << 12 | code.nearby(word & _WORD))
    return np.stack(keys, axis=1)


def _with_keys(prints: DataFrame) -> DataFrame:
    """Adds ``own`` and ``near``, the keys by own and by all nearby codewords."""

    def lists(values: np.ndarray, use: np.ndarray) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(use.sum(axis=1))]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, values[use])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = GolayCode()
        for batch in batches:
            keys = golay_keys(batch.column("fingerprint").to_numpy().view(np.uint64), code)
            new = np.ones(keys.shape, bool)
            new[:, :, 1:] = keys[:, :, 1:] != keys[:, :, :1]
            own, flat = keys[:, :, 0], keys.reshape(len(keys), -1)
            columns = [*batch.columns, lists(own, np.ones(own.shape, bool)), lists(flat, new.reshape(flat.shape))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "own", "near"])

    node = prints.schema["node"].dataType.simpleString()
    return prints.select("fingerprint", "node").mapInArrow(
        extend, f"fingerprint long, node {node}, own array<long>, near array<long>"
    )


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``low``, ``high``) between the nodes of distinct fingerprints at most ``max_bits`` bits apart.

    ``prints`` has ``fingerprint`` and ``node``. A fingerprint has a bounded number
    of others within three bits, so links grow with the fingerprints, not their pairs.
    The keys are many times larger than the fingerprints, by whose size Spark would
    choose to broadcast them; the hint has both sides shuffled instead.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find all pairs up to 3 bits apart")
    keyed = _with_keys(prints)
    left = keyed.select(F.explode("own").alias("key"), F.col("fingerprint").alias("a"), F.col("node").alias("a_node"))
    right = keyed.select(F.explode("near").alias("key"), F.col("fingerprint").alias("b"), F.col("node").alias("b_node"))
    close = (left["key"] == right["key"]) & (F.col("a") < F.col("b"))
    close &= F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right.hint("merge"), close).select(
        F.least("a_node", "b_node").alias("low"), F.greatest("a_node", "b_node").alias("high")
    ).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` in hexadecimal, and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    the component is named after its least ``doc_id``. Equal fingerprints are one
    node from the start, so a group of copies costs one row. Null and empty texts
    share the zero fingerprint and are linked like any others.
    """
    spark = docs.sparkSession
    location = run_dir(spark, "fingerprints")
    with_fingerprint(docs, shingle_words).write.parquet(location)
    prints = spark.read.parquet(location)
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = nodes.join(components(fingerprint_links(nodes, max_bits)), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents, all columns, without near-duplicates: the least ``doc_id`` of each group stays, once.

    Of a group in which every ``doc_id`` is null, one row stays.
    """
    columns, nameless = docs.columns, not docs.filter("doc_id IS NULL").isEmpty()
    if nameless:  # rows without an id go by their text, after all others
        content = F.when(F.isnull("doc_id"), F.sha2(F.coalesce("text", F.lit("")), 256)).alias("content")
        docs = docs.withColumn("doc_id", F.struct(F.isnull("doc_id").alias("nameless"), F.col("doc_id").alias("id"), content))
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    firsts = groups.filter("doc_id = component_id").select("doc_id")
    kept = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return (kept.withColumn("doc_id", F.col("doc_id.id")) if nameless else kept).select(columns)
