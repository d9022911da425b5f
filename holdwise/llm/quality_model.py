"""Quality scores for documents from an additive model of surface features.

Features are measured once for every document and written, so the text is read
once: labelled rows of that table train the model and the whole table is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.additive_model import AdditiveModel, fit_additive
from holdwise.llm.labelled import fold, training_labels
from holdwise.llm.words import RollingHash, count_in_rows, lines_of, repeats_in_rows, text_bytes, text_slices, words_of
from holdwise.sources.workspace import run_dir

# Labelled rows that a model is fitted on at most.
TRAINING_ROWS = 20_000
FOLDS, HELD_OUT = 3, 1

_BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?",
    "bang": b"!",
    "symbol": b"#*$%&|<>@^~=+_\\{}[]",
}
FEATURES = (
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "words_log",
    "word_length",
    "repeated_words",
    "adjacent_equal",
    "repeated_lines",
    "words_per_line",
)


def surface_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; all zero for an empty or null one."""
    data, offsets = text_bytes(texts)
    words, lines, hashes = words_of(data, offsets), lines_of(data, offsets), RollingHash(data)
    codes, rows = hashes.of(words.starts, words.ends), words.rows
    n_words, size = np.maximum(words.counts, 1), np.maximum(np.diff(offsets), 1)
    adjacent = np.zeros(len(codes), bool)
    adjacent[1:] = (codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1])
    repeated, line_codes = repeats_in_rows(rows, codes), hashes.of(lines.starts, lines.ends)
    columns = [
        count_in_rows(np.flatnonzero(np.isin(np.arange(256), list(members))[data]), offsets) / size
        for members in _BYTE_CLASSES.values()
    ]
    columns += [
        np.log1p(words.counts),
        np.bincount(rows, words.ends - words.starts, len(n_words)) / n_words,
        count_in_rows(np.flatnonzero(repeated), words.bounds) / n_words,
        count_in_rows(np.flatnonzero(adjacent), words.bounds) / n_words,
        count_in_rows(np.flatnonzero(repeats_in_rows(lines.rows, line_codes)), lines.bounds) / lines.counts,
        words.counts / lines.counts,
    ]
    return np.stack(columns, axis=1)


def feature_table(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``features`` for every document."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = surface_features(part.column("text")).astype(np.float32)
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(FEATURES), found.ravel())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "features"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(extract, f"doc_id {id_type}, features array<float>")


def score_features(table: DataFrame, model: AdditiveModel) -> DataFrame:
    """The table's ``doc_id`` with ``score``, the probability of label 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(values))], ["doc_id", "score"])

    id_type = table.schema["doc_id"].dataType.simpleString()
    return table.select("doc_id", "features").mapInArrow(score, f"doc_id {id_type}, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every document; one row each with ``held_out``, ``score`` and ``predicted``.

    The model learns from at most ``max_rows`` labelled documents outside the
    held-out fold. Null and empty texts are scored on their zero features.
    Without labels of both kinds every document gets the same score.
    """
    spark = docs.sparkSession
    location = run_dir(spark, "quality-features")
    feature_table(docs).write.parquet(location)
    table = spark.read.parquet(location)
    sample = table.join(training_labels(labels, label, FOLDS, HELD_OUT, max_rows), "doc_id").select("features", "label")
    rows = sample.toPandas()
    values = np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    scored = score_features(table, fit_additive(values, rows["label"].to_numpy(float)))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
