"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def training_labels(labels: DataFrame, label: str, folds: int, held_out: int, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled ids outside the held-out fold, chosen by a hash of the id.

    Rows with a null id or label are left out; an id that is labelled twice
    counts once, with its greater label.
    """
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    usable = usable.filter(fold(F.col("doc_id"), folds) != held_out)
    one = usable.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
    return one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
