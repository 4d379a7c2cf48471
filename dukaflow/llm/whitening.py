"""Whitened embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Embeddings of trained models crowd into few directions. Whitening projects the
centred vectors on the strongest principal components and divides by their
deviations, so that distances no longer follow the crowd.

The components come from the centred rows X themselves; no covariance matrix is
formed. Starting with a random direction v, each pass over the rows takes the
products u = Xv and X'u, which yields the next entries of a small bidiagonal
matrix and the next v. A task keeps u for its own rows only as long as it needs
it: u is always X times a short vector, from which the parts of earlier passes
are made again. So both sides are orthogonalised in full, nothing as long as
the table is stored, and a lost executor costs its tasks alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.llm.tables import corpus_table
from dukaflow.sources.snapshots import stage

#: Steps per unit that entries are rounded down to, and components returned.
STEPS, COMPONENTS = 256, 4
#: Bytes of vectors in one stored block.
BLOCK = 1 << 22
#: A residue is nothing when it is this small beside the largest deviation.
EPSILON = 1e-14


@dataclass
class Whitening:
    """``n`` distinct vectors with exact ``sums`` per dimension; ``components`` by rows with their ``deviations``."""

    n: int
    sums: list[int]
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def whole_steps(vector: str) -> Column:
    """The entries of ``vector`` in whole steps, or null if it is null or one of them is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < F.lit(math.inf)))  # Spark holds NaN above infinity
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of equal length packed into blocks of 64-bit integers."""
    for batch in batches:
        vectors = batch.column(0)
        lengths = pc.list_value_length(vectors)
        for width in pc.unique(lengths).to_pylist():
            alike = vectors.filter(pc.equal(lengths, width))
            rows = max(1, BLOCK // (8 * max(1, width)))
            for at in range(0, len(alike), rows):
                part = alike.slice(at, rows)
                values = part.flatten().to_numpy(zero_copy_only=False).astype("<i8")
                yield pa.record_batch(
                    {"width": pa.array([width], pa.int32()), "vectors": pa.array([len(part)], pa.int32()),
                     "data": pa.array([values.tobytes()], pa.binary())}
                )


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int = 0) -> Iterator[np.ndarray]:
    """The stored blocks as matrices, filled up with zeros to ``dimensions`` columns."""
    for batch in batches:
        for width, n, data in zip(*batch.columns, strict=True):
            block = np.frombuffer(data.as_buffer(), "<i8").reshape(n.as_py(), width.as_py())
            missing = dimensions - block.shape[1]
            yield np.pad(block, ((0, 0), (0, missing))) if missing > 0 else block


def _exact_sums(blocks: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum per dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {-1: 0}
        for block in _blocks(batches):
            sums[-1] += len(block)
            small = not block.size or max(-int(block.min()), int(block.max())) < 2**62 // len(block)
            for place, value in enumerate((block if small else block.astype(object)).sum(axis=0).tolist()):
                sums[place] = sums.get(place, 0) + value
        yield pa.record_batch(
            {"place": pa.array(list(sums), pa.int32()), "value": pa.array([Decimal(v) for v in sums.values()], pa.decimal128(38))}
        )

    rows = blocks.mapInArrow(add, "place int, value decimal(38,0)").groupBy("place").agg(F.sum("value")).collect()
    sums = {place: int(value) for place, value in rows}
    return sums.pop(-1, 0), [sums[place] for place in range(len(sums))]


def _product(blocks: DataFrame, mean: np.ndarray, partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``partial``, a short vector made from some centred rows, over all rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        for block in _blocks(batches, len(mean)):
            found = partial(block - mean)
            total = total + found if len(total) else found
        yield pa.record_batch({"place": np.arange(len(total), dtype="int32"), "value": total})

    rows = blocks.mapInArrow(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return rows.sort_values("place")["value"].to_numpy("float64")


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):  # once more for what rounding left
        vector = vector - basis.T @ (basis @ vector)
    return vector


def principal_components(
    product: Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray], dimensions: int, total: float, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` strongest right singular vectors of centred rows (fewer if their rank is less), and singular values.

    ``product`` sums a short vector over blocks of rows; ``total`` is the sum
    of all squares. Ends when the values have converged and what lies outside
    the directions seen is too little to hide another one, also one that ties;
    after as many passes as there are dimensions at the latest.
    """
    random = np.random.default_rng(17)
    right = np.zeros((0, dimensions))  # v of each pass
    left = np.zeros((0, dimensions))  # u of each pass is X times its row
    images = np.zeros((0, dimensions))  # X'u of each pass
    alphas: list[float] = []
    betas: list[float] = []
    none = EPSILON * math.sqrt(total)
    v = random.standard_normal(dimensions)
    v /= np.linalg.norm(v)
    link = 0.0
    while True:
        w = v - link * left[-1] if link else v
        seen = len(left)

        def products(rows: np.ndarray, w=w, left=left) -> np.ndarray:
            u = rows @ w
            return np.concatenate([rows.T @ u, (rows @ left.T).T @ u, [u @ u]])

        sums = product(products)
        image, shared, square = sums[:dimensions], sums[dimensions:-1], sums[-1]
        alpha = math.sqrt(max(0.0, square - shared @ shared))
        right = np.vstack([right, v])
        if alpha > none:
            left = np.vstack([left, (w - shared @ left) / alpha])
            images = np.vstack([images, (image - shared @ images) / alpha])
        else:  # nothing of the rows lies in this direction
            alpha = 0.0
            left, images = np.vstack([left, np.zeros(dimensions)]), np.vstack([images, np.zeros(dimensions)])
        alphas.append(alpha)
        following = _orthogonal(images[-1] - alpha * v, right)
        link = float(np.linalg.norm(following))
        bidiagonal = np.diag(alphas) + np.diag(betas, 1)
        p, values, q = np.linalg.svd(bidiagonal)
        found = min(wanted, seen + 1)
        outside = total - float(np.sum(bidiagonal**2)) - link**2
        settled = seen + 1 >= wanted and np.all(link * np.abs(p[-1, :found]) <= EPSILON * values[0])
        if seen + 1 == dimensions or (settled and outside < 0.5 * values[found - 1] ** 2) or outside + link**2 <= none**2:
            kept = values[:found] > 1e-7 * math.sqrt(total)
            return (q[:found] @ right)[kept], values[:found][kept]
        if link <= none:  # the directions reached from the start are used up; go on with a new one
            following, link = _orthogonal(random.standard_normal(dimensions), right), 0.0
        v = following / np.linalg.norm(following)
        betas.append(link)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The whitening of ``vectors`` (one column: arrays of whole steps), each distinct vector counted once.

    Shorter vectors are filled up with zeros. Without two different vectors
    there are no components.
    """
    spark = vectors.sparkSession
    distinct = vectors.toDF("vector").filter("vector IS NOT NULL").distinct()
    blocks = stage(spark, distinct.mapInArrow(_packed, "width int, vectors int, data binary"), "whitening")
    n, sums = _exact_sums(blocks)
    found = Whitening(n, sums, np.zeros((0, len(sums))), np.zeros(0), np.zeros(0))
    if n < 2 or not sums:
        return found
    mean = found.mean
    total = float(_product(blocks, mean, lambda rows: np.array([np.sum(rows**2)]))[0])
    axes, values = principal_components(lambda partial: _product(blocks, mean, partial), len(sums), total, components)
    found.components, found.deviations, found.explained = axes, values / math.sqrt(n), values**2 / total
    if len(axes):
        scaled = axes / found.deviations[:, None]
        covariance = _product(blocks, mean, lambda rows: ((rows @ scaled.T).T @ (rows @ scaled.T)).ravel()) / n
        found.identity_error = float(np.abs(covariance - np.eye(len(axes)).ravel()).max())
    return found


def _squared_distances(block: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """For each row x the exact sum of (n x - sums) squared; null beyond 64 bits."""
    largest = n * max(-int(block.min()), int(block.max())) + max(map(abs, sums))
    exact = block if largest**2 * len(sums) < 2**63 else block.astype(object)
    values = ((exact * n - np.array(sums, exact.dtype)) ** 2).sum(axis=1).tolist()
    return [v if v < 2**63 else None for v in values]


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, component, deviation, whitened`` for each row of ``vectors`` (an id and an array of whole steps).

    One row per component, numbered from 1 by falling strength. Rows with a
    null vector are left out; repeated rows stay.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        mean, count, dimensions = m.mean, len(m.components), len(m.sums)
        scaled = (m.components / m.deviations[:, None]).T
        for batch in batches:
            rows = np.zeros((len(batch), dimensions), "int64")
            lengths = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
            rows[np.arange(dimensions) < lengths[:, None]] = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            if not len(rows) or not count:
                continue
            distances = np.repeat(np.array(_squared_distances(rows, m.n, m.sums), object), count)
            yield pa.record_batch(
                {
                    "vec_id": batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), count))),
                    "component": pa.array(np.tile(np.arange(1, count + 1, dtype="int32"), len(rows))),
                    "deviation": pa.array(distances.tolist(), pa.int64()),
                    "whitened": pa.array(((rows - mean) @ scaled).ravel(), pa.float64()),
                }
            )

    known = vectors.toDF("vec_id", "vector").filter("vector IS NOT NULL").select(F.col("vec_id").cast("long"), "vector")
    return known.mapInArrow(project, "vec_id long, component int, deviation long, whitened double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector of ``embeddings`` on the four strongest components of all distinct ones."""
    vectors = corpus_table(spark, folder, "embeddings").select("vec_id", whole_steps("embedding").alias("vector"))
    model = fit(vectors.select("vector"))
    explained = F.get(F.array(*[F.lit(float(x)) for x in model.explained]), F.col("component") - 1)
    return whitened(vectors, model).select(
        "vec_id",
        "component",
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained.cast("double").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
