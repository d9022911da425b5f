"""Removes every byte covered by a long string that occurs more than once in a corpus.

All strings of ``min_bytes`` are compared, in three steps that keep tasks small:

1. Each string is assigned to its anchor, the least hash among its short substrings.
   Equal strings have equal anchors at equal places, and neighbouring strings mostly
   share one, so a stretch of text becomes one row: a hull around an anchor.
2. Hulls that are equal in full are repeats, found by counting.
3. Different hulls of one anchor may still share strings. They are aligned at the
   anchor, which makes their Burrows-Wheeler transform positional: the suffixes in each
   column stay sorted, and one stable sort by the byte before them extends all
   intervals backwards at once. Common prefixes thus grow by one byte a step and stop
   counting at ``min_bytes``, where they prove a repeat.

Around a passage that very many texts share there are as many different hulls. For
such anchors the strings themselves are hashed and counted instead, which needs no
group in one task and gives the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.words import RollingHash, text_bytes, text_slices
from holdwise.sources.workspace import run_dir

MIN_BYTES = 400
ANCHOR_BYTES = 32
# Different hulls of one anchor that are compared in one task, about 50 MB; beyond, their strings are counted.
GROUP_HULLS = 20_000
# Hulls whose columns are sorted together.
BATCH_HULLS = 8192
# Strings of one document handled at once.
CHUNK = 1 << 20

_PLACE_BITS = 24


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbours, from running minima of blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def hulls(data: np.ndarray, offsets: np.ndarray, min_bytes: int, anchor_bytes: int) -> dict[str, np.ndarray]:
    """Rows of ``row``, ``key``, ``hull``, ``start`` in the row, and bytes to the ``left`` and ``right`` of the anchor's start."""
    names = ("row", "key", "hull", "start", "left", "right")
    if len(data) < min_bytes:
        return {name: np.zeros(0, np.int64) for name in names}
    hashes = RollingHash(data)
    places = np.arange(len(data) - anchor_bytes + 1)
    grams = hashes.of(places, places + anchor_bytes)
    # equal hashes: the last place wins, wherever the strings lie in the data
    low = np.uint64((1 << _PLACE_BITS) - 1)
    ranked = (grams & ~low) | (low - places.astype(np.uint64))
    least = sliding_minimum(ranked, min_bytes - anchor_bytes + 1)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + min_bytes <= offsets[rows + 1])
    anchors = (low - (least[starts] & low)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    heads = np.flatnonzero(new)
    first, last, anchor = starts[heads], starts[np.append(heads[1:], len(starts)) - 1] if len(heads) else heads, anchors[heads]
    ends = last + min_bytes
    row = rows[first]
    values = (row, grams[anchor].view(np.int64), hashes.of(first, ends).view(np.int64), first - offsets[row], anchor - first, ends - anchor)
    return dict(zip(names, values, strict=True))


def repeated_starts(codes: np.ndarray, groups: np.ndarray, min_bytes: int) -> np.ndarray:
    """Marks (hull, column) where a string starts that another hull of the group has in the same column.

    ``codes`` holds aligned hulls, a row each, with 0 outside of them; ``groups`` is ascending.
    """
    n, width = codes.shape
    found = np.zeros((n, width), bool)
    order, common = np.arange(n), np.zeros(n + 1, np.int64)  # common[j]: prefix shared by the j-th suffix and the one before
    group_codes = groups.astype(np.uint16)
    for column in range(width - 1, -1, -1):
        letters = codes[order, column]
        by = np.argsort(letters, kind="stable")
        by = by[np.argsort(group_codes[order[by]], kind="stable")]
        before, own = by[:-1], by[1:]
        same = (letters[own] == letters[before]) & (groups[order[own]] == groups[order[before]]) & (letters[own] > 0)
        shared = common[own]
        apart = np.flatnonzero(same & (before != own - 1))
        if len(apart):  # the least over all suffixes that stood between the two
            edges = np.stack([before[apart] + 1, own[apart] + 1], axis=1).ravel()
            shared[apart] = np.minimum.reduceat(common, edges)[::2]
        common[1:n] = np.where(same, np.minimum(shared + 1, min_bytes), 0)
        order = order[by]
        full = common >= min_bytes
        if full.any():
            found[order[full[:-1] | full[1:]], column] = True
    return found


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column of each run of marks."""
    edges = np.diff(np.pad(marks, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    rows, first = np.nonzero(edges == 1)
    return rows, first, np.nonzero(edges == -1)[1] - 1


def find_hulls(docs: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    """All hulls of the documents (``doc_id``, ``version``, ``text``)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = text_bytes(part.column("text"))
            if part.num_rows > 1 or len(data) <= CHUNK:
                pieces = [(0, hulls(data, offsets, min_bytes, anchor_bytes))]
            else:  # pieces overlap by all but one byte of a string, so each string starts in one
                cuts = [(at, data[at : at + CHUNK + min_bytes - 1]) for at in range(0, len(data), CHUNK)]
                pieces = [(at, hulls(cut, np.array([0, len(cut)]), min_bytes, anchor_bytes)) for at, cut in cuts]
            for at, found in pieces:
                rows = pa.array(found.pop("row"))
                found["start"] = found["start"] + at
                columns = [part.column("doc_id").take(rows), part.column("version").take(rows), *map(pa.array, found.values())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", *found])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, version long, key long, hull long, start long, left long, right long"
    return docs.select("doc_id", "version", "text").mapInArrow(extract, schema)


def _cut_hulls(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the ``wanted`` hulls, taken from the one document that stands for each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: dict[str, list] = {name: [] for name in ("key", "hull", "left", "right", "crowded", "bytes")}
            for text, spots in zip(batch.column("text"), batch.column("spots"), strict=True):
                data = (text.as_py() or "").encode()
                for spot in spots.as_py():
                    start = spot.pop("start")
                    spot["bytes"] = data[start : start + spot["left"] + spot["right"]]
                    for name, values in columns.items():
                        values.append(spot[name])
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns.values(), types, strict=True)], [*columns])

    spot = F.struct("key", "hull", "left", "right", "crowded", F.col("at.start").alias("start"))
    spots = wanted.groupBy(F.col("at.doc_id").alias("doc_id"), F.col("at.version").alias("version")).agg(F.collect_list(spot).alias("spots"))
    texts = docs.join(spots, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"])
    schema = "key long, hull long, left long, right long, crowded boolean, bytes binary"
    return texts.select("text", "spots").mapInArrow(cut, schema)


RANGES = "key long, hull long, left long, right long, first long, last long"


def _compare_hulls(cut: DataFrame, min_bytes: int) -> DataFrame:
    """Ranges of string starts, counted from the hull's start, that other hulls of the anchor share."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BATCH_HULLS:
                table = pa.Table.from_batches(held).combine_chunks()
                keys = table["key"].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on in the next batch
                yield from ranges(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield from ranges(pa.Table.from_batches(held).combine_chunks())

    def ranges(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = table["key"].to_numpy()
        at = 0
        while at < len(keys):
            stop = int(np.searchsorted(keys, keys[min(at + BATCH_HULLS, len(keys) - 1)]))
            stop = len(keys) if at + BATCH_HULLS >= len(keys) else max(stop, int(np.searchsorted(keys, keys[at], side="right")))
            part, at = table.slice(at, stop - at), stop
            left, right = part["left"].to_numpy(), part["right"].to_numpy()
            codes = np.zeros((part.num_rows, left.max() + right.max()), np.uint16)
            for k, value in enumerate(part["bytes"]):
                begin = left.max() - left[k]
                codes[k, begin : begin + left[k] + right[k]] = np.frombuffer(value.as_buffer(), np.uint8)
                codes[k, begin : begin + left[k] + right[k]] += 1
            groups = np.unique(part["key"].to_numpy(), return_inverse=True)[1]
            rows, first, last = _runs(repeated_starts(codes, groups, min_bytes))
            begin = left.max() - left[rows]
            columns = [part[name].combine_chunks().take(pa.array(rows)) for name in ("key", "hull", "left", "right")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(first - begin), pa.array(last - begin)], ["key", "hull", "left", "right", "first", "last"])

    by_key = cut.repartition("key").sortWithinPartitions("key")
    return by_key.select("key", "hull", "left", "right", "bytes").mapInArrow(compare, RANGES)


def _count_strings(cut: DataFrame, min_bytes: int) -> DataFrame:
    """The same ranges for anchors with very many hulls, by counting every string's hash."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = np.frombuffer(b"".join(batch.column("bytes").to_pylist()), np.uint8)
            sizes = batch.column("left").to_numpy() + batch.column("right").to_numpy()
            n = sizes - min_bytes + 1
            rows = np.repeat(np.arange(len(n)), n)
            first = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
            starts = (np.cumsum(sizes) - sizes)[rows] + first
            codes = RollingHash(data).of(starts, starts + min_bytes).view(np.int64)
            columns = [batch.column(name).take(pa.array(rows)) for name in ("key", "hull", "left", "right")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(first), pa.array(codes)], ["key", "hull", "left", "right", "first", "string"])

    found = cut.select("key", "hull", "left", "right", "bytes").mapInArrow(strings, RANGES.replace("last", "string"))
    repeated = found.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string")
    return found.join(repeated, "string").select("key", "hull", "left", "right", "first", F.col("first").alias("last"))


def repeated_ranges(docs: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    """``doc_id``, ``version`` and the ``spans`` (from, to) of bytes in repeated strings, for documents that have any."""
    spark, root = docs.sparkSession, run_dir(docs.sparkSession, "repeated-strings")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    places = written(find_hulls(docs, min_bytes, anchor_bytes), "hulls")
    shape = ["key", "hull", "left", "right"]
    variants = places.groupBy(*shape).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "version", "start")).alias("at"))
    anchors = variants.groupBy("key").agg(F.count("*").alias("hulls"), F.min("n").alias("least"), F.max("n").alias("most"))
    anchors = anchors.filter("hulls > 1 OR most > 1")
    variants = written(variants.join(anchors, "key").withColumn("crowded", F.col("hulls") > GROUP_HULLS), "variants")

    cut = written(_cut_hulls(docs, variants.filter("hulls > 1 AND least = 1")), "cut")
    partly = _compare_hulls(cut.filter("NOT crowded"), min_bytes).unionByName(_count_strings(cut.filter("crowded"), min_bytes))
    wholly = variants.filter("n > 1").select(
        *shape, F.lit(0).cast("long").alias("first"), (F.col("left") + F.col("right") - min_bytes).alias("last")
    )
    ranges = written(wholly.unionByName(partly), "ranges")
    begin = F.col("start") + F.col("first")
    spans = places.join(ranges, shape).select("doc_id", "version", begin.alias("from"), (F.col("start") + F.col("last") + min_bytes).alias("to"))
    return spans.groupBy("doc_id", "version").agg(F.collect_set(F.struct("from", "to")).alias("spans"))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """One row per document: its size, the bytes and spans removed, and the remaining bytes.

    Texts are UTF-8 bytes; a null text is empty. Strings are judged on the input, so
    all copies go, the first included. ``kept`` is binary, as a cut may split a character.
    """
    versioned = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    spans = repeated_ranges(versioned, min_bytes, anchor_bytes)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for text, spots in zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True):
                data, gone = (text or "").encode(), merged([(s["from"], s["to"]) for s in spots or ()])
                edges = [0, *(x for span in gone for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((len(data), len(data) - len(kept), len(gone), kept))
            columns = [pa.array(v, t) for v, t in zip(zip(*rows, strict=True), (*[pa.int64()] * 3, pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    joined = versioned.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
