"""64-bit similarity fingerprints of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_digest

# Shingles whose bits are counted at once.
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """A bit is set if over half of the shingles' XXH64 hashes (seed 42) have it set.

    Words are lower-cased in A-Z and parted by ASCII white space. A text of fewer
    words than a shingle is one shingle; one without words gets zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle_words, 0)
    spans = list(zip(starts[: last + 1].tolist(), ends[-last - 1 :].tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), _BLOCK):
        digests = b"".join([xxh64_digest(joined[a:b], 42) for a, b in spans[at : at + _BLOCK]])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long with the same bits) of every document."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(extract, f"doc_id {id_type}, fingerprint long")
