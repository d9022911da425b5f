"""Whitened embeddings: principal components by Golub-Kahan-Lanczos bidiagonalisation.

With A the centred vectors as rows, the process builds orthonormal vectors v_j and
u_j so that A V = U B with B upper bidiagonal, by turns from A v_j and Aᵀ u_j; both
sides are reorthogonalised in full. The singular values and right vectors of the small
B give A's components and deviations.

Each u_j is as long as the table. It is never stored: it equals A w_j for a vector w_j
as short as an embedding, so a step is one pass over the table which forms A w and
Aᵀ(A w) block by block, and inner products with earlier u_i follow from the vectors
Aᵀ u_i that their own passes returned. What reaches the driver has the size of one
embedding a step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.sources.workspace import run_dir

COMPONENTS = 32
UNITS = 64  # steps into which a length of one is divided
SHIFT = 1_000_000  # added to every whole number
BLOCK_ROWS = 4096
NEGLIGIBLE = 1e-13  # of the largest singular value


def _grid_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as whole numbers, in blocks of equal length: ids, length, and a matrix of the smallest fitting type."""
    for batch in batches:
        ids, vectors = batch.columns
        sizes = np.diff(vectors.offsets.to_numpy())
        flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null entries become nan
        filled = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False))
        sizes = np.where(vectors.is_valid().to_numpy(zero_copy_only=False), sizes, 0)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        for size in np.unique(sizes[filled]):
            if size == 0:
                continue
            rows = filled[sizes[filled] == size]
            values = flat[starts[rows][:, None] + np.arange(size)]
            finite = np.isfinite(values).all(axis=1)
            rows, whole = rows[finite], np.floor(values[finite] * UNITS).astype(np.int64)
            for k in range(0, len(rows), BLOCK_ROWS):
                part = whole[k : k + BLOCK_ROWS]
                small = part.astype(np.int16)
                matrix = small if (small == part).all() else part
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), ids.take(pa.array(rows[k : k + BLOCK_ROWS]))),
                        pa.array([int(size)], pa.int32()),
                        pa.array([matrix.tobytes()]),
                        pa.array(part.sum(axis=0)[None].tolist(), pa.list_(pa.int64())),
                    ],
                    ["ids", "size", "matrix", "sums"],
                )


class Vectors:
    """The usable vectors of a table, stored in blocks, and products with their centred matrix."""

    def __init__(self, embeddings: DataFrame, ids: str, vectors: str):
        spark = embeddings.sparkSession
        self.id_type = embeddings.schema[ids].dataType
        schema = f"ids array<{self.id_type.simpleString()}>, size int, matrix binary, sums array<long>"
        location = run_dir(spark, "embedding-blocks")
        embeddings.select(ids, F.col(vectors).cast("array<double>")).mapInArrow(_grid_blocks, schema).write.parquet(location)
        blocks = spark.read.schema(schema).parquet(location)
        common = blocks.groupBy("size").agg(F.sum(F.size("ids")).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
        self.size, self.n = (common.size, common.n) if common else (0, 0)
        self.blocks = blocks.filter(F.col("size") == self.size).select("ids", "matrix", "sums")
        sums = self.blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).collect()
        self.sums = np.zeros(self.size, np.int64)
        for row in sums:
            self.sums[row.pos] = row.sum

    def rows(self) -> Callable[[memoryview], tuple[np.ndarray, np.ndarray]]:
        """A function that reads a stored matrix: n times each value minus the sum, and the centred values."""
        size, n, sums = self.size, self.n, self.sums

        def read(data: bytes, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
            kind = np.int16 if len(data) == 2 * n_rows * size else np.int64
            scaled = np.frombuffer(data, kind).reshape(n_rows, size).astype(np.int64) * n - sums
            return scaled, scaled / n

        return read

    def total(self, terms: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
        """The sum over all blocks of ``terms(centred rows)``, an array of ``width`` numbers."""
        read = self.rows()

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(width)
            for batch in batches:
                for size, data in zip(batch.column("n_rows").to_pylist(), batch.column("matrix")):
                    total += terms(read(data.as_buffer(), size)[1])
            yield pa.RecordBatch.from_pydict({"pos": np.arange(width), "value": total})

        blocks = self.blocks.select(F.size("ids").alias("n_rows"), "matrix")
        found = blocks.mapInArrow(add, "pos long, value double").groupBy("pos").agg(F.sum("value").alias("value"))
        total = np.zeros(width)
        for row in found.collect():
            total[row.pos] = row.value
        return total


def principal_components(vectors: Vectors, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit components as columns and their singular values, largest first; directions without deviation are left out."""
    size, rng = vectors.size, np.random.default_rng(7)
    v_all, w_all, g_all = (np.zeros((size, 0)) for _ in range(3))  # g = Aᵀu
    alphas, betas = [], []
    v = rng.standard_normal(size)
    v /= np.linalg.norm(v)
    scale = 0.0
    while True:
        v_all = np.column_stack([v_all, v])
        w = v - w_all @ (g_all.T @ v)  # A w is A v without its parts along earlier u
        found = vectors.total(lambda rows: _there_and_back(rows, w), size + 1)
        square, g = found[0], found[1:]
        again = w_all.T @ g  # what rounding left along earlier u
        w, g, square = w - w_all @ again, g - g_all @ again, square - again @ again
        alpha = np.sqrt(max(square, 0.0))
        scale = max(scale, alpha)
        if alpha <= NEGLIGIBLE * scale or alpha == 0:
            alpha, w, g = 0.0, np.zeros(size), np.zeros(size)
        else:
            w, g = w / alpha, g / alpha
        w_all, g_all = np.column_stack([w_all, w]), np.column_stack([g_all, g])
        alphas.append(alpha)
        steps = len(alphas)

        z = g - alpha * v
        for _ in range(2):
            z -= v_all @ (v_all.T @ z)
        beta = np.linalg.norm(z)
        left, values, right = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        unsettled = beta * np.abs(left[-1, : min(most, steps)]).max()
        closed = beta <= NEGLIGIBLE * scale  # these directions are closed under A: go on from a new one
        if steps == size or (steps >= most and not closed and unsettled <= NEGLIGIBLE * scale):
            break
        if closed:
            beta, z = 0.0, rng.standard_normal(size)
            for _ in range(2):
                z -= v_all @ (v_all.T @ z)
        v = z / np.linalg.norm(z)
        betas.append(beta)
    kept = values[:most] > 10 * NEGLIGIBLE * max(scale, 1e-300)
    return (v_all @ right.T)[:, :most][:, kept], values[:most][kept]


def _there_and_back(rows: np.ndarray, w: np.ndarray) -> np.ndarray:
    u = rows @ w
    return np.concatenate([[u @ u], u @ rows])


def whitened(embeddings: DataFrame, ids: str = "vec_id", vectors: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every usable vector on the table's first principal components, each scaled to unit deviation.

    Vectors that are null, empty or hold null or non-finite entries are left out, and so
    are those of another length than most. The others become whole numbers, 64 steps to
    one. Returns for each vector and component: the id, ``component`` from 1, ``n`` fitted
    vectors, ``deviation`` (squared distance from the mean times n², exact; null beyond 64
    bits), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the result's covariance is from the identity, at most).
    Directions in which all vectors agree give no component; equal vectors thus give no rows.
    """
    spark = embeddings.sparkSession
    table = Vectors(embeddings, ids, vectors)
    id_field = T.StructField(ids, table.id_type)
    schema = T.StructType([id_field]).simpleString()[7:-1].replace(":", " ", 1)
    schema += ", component int, n long, deviation long, whitened double, explained double, identity_error double"
    axes, values = principal_components(table, min(components, table.size)) if table.size else (np.zeros((0, 0)), np.zeros(0))
    k, n = len(values), table.n
    if k == 0:
        return spark.createDataFrame([], schema)
    variances = values**2 / n
    scaled_axes = axes / np.sqrt(variances)

    def squares(rows: np.ndarray) -> np.ndarray:
        result = rows @ scaled_axes
        return np.append((result.T @ result).ravel(), (rows**2).sum())

    sums = table.total(squares, k * k + 1) / n
    error, explained = float(np.abs(sums[:-1].reshape(k, k) - np.eye(k)).max()), variances / sums[-1]
    read = table.rows()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, data in zip(batch.column("ids"), batch.column("matrix")):
                m = len(names.values)
                scaled, rows = read(data.as_buffer(), m)
                exact = (scaled * scaled).sum(axis=1)  # right if it fits, as whole numbers wrap around
                fits = (scaled.astype(float) ** 2).sum(axis=1) < 2.0**63
                columns = [
                    names.values.take(pa.array(np.repeat(np.arange(m), k))),
                    np.tile(np.arange(1, k + 1, dtype=np.int32), m),
                    np.full(m * k, n, np.int64),
                    pa.array(np.repeat(exact, k), mask=np.repeat(~fits, k)),
                    (rows @ scaled_axes).ravel(),
                    np.tile(explained, m),
                    np.full(m * k, error),
                ]
                arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
                yield pa.RecordBatch.from_arrays(arrays, [ids, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return table.blocks.select("ids", "matrix").mapInArrow(project, schema)
