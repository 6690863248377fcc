"""Whitening of embeddings: projections on the strongest components of their covariance, each with variance 1.

Vectors are integers (``scaled_integers`` makes them from real ones), so sums
and deviations are exact and do not depend on how rows are spread over tasks.

The eigenvectors come from a block Jacobi-Davidson method that never forms the
covariance.  Spark multiplies it with a few vectors at a time: each task centres
its rows before it multiplies, and only sums of the size of those vectors leave
it.  Everything else is small and runs on the driver:

1. Rayleigh-Ritz in the search space gives approximate pairs and their residuals.
2. Pairs whose residual is at double precision are locked: they stay as they are.
3. For each other pair, a few MINRES steps solve the correction equation,
   projected against all wanted vectors.  One distributed product serves the
   same step of all equations.
4. The corrections extend the search space, which restarts when it is full.

Components without variance are left out, so equal vectors have none, and
neither has an empty table.  Vectors that are null, hold null or non-finite
entries, or do not have the most frequent length (of equals, the longest) are
dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import materialize

COMPONENTS = 32
SPARE_VECTORS = 8
INNER_STEPS = 5
MOST_ROUNDS = 200
# Rounding errors of one distributed product, relative to the largest eigenvalue.
DOUBLE_PRECISION = 64 * np.finfo(float).eps
ROWS_AT_ONCE = 4096
LARGEST_LONG = 9.2e18


def scaled_integers(vector: Column, scale: float, offset: int) -> Column:
    """floor(scale * entry) + offset of each entry; null for vectors with null or non-finite entries."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long")))


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches, with their column ``vector`` as a matrix."""
    for batch in batches:
        for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(begin, ROWS_AT_ONCE)
            yield part, part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)


def sum_over_rows(vectors: DataFrame, function: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], dtype=float) -> np.ndarray:
    """The sum of ``function`` (of a block of rows) over all rows.  Each task sends one array of ``shape``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for _, block in blocks_of(batches):
            total += function(block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    kind = "double" if dtype is float else "bigint"
    parts = vectors.select("vector").mapInArrow(add, f"place bigint, value {kind}")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    result = np.zeros(shape, dtype)
    result.ravel()[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return result


def orthogonal_to(basis: np.ndarray, new: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``basis``."""
    sizes = np.linalg.norm(new, axis=0)
    new = new[:, sizes > 0] / sizes[sizes > 0]
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        left, kept, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, kept > 1e-10]
    return new


def minres(multiply: Callable[[np.ndarray], np.ndarray], sides: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system for each column of ``sides``, all advanced together."""

    def divided(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast_shapes(a.shape, b.shape)), where=b > 0)

    solution = np.zeros_like(sides)
    before = direction = direction_before = np.zeros_like(sides)
    size = np.linalg.norm(sides, axis=0)
    current, left = divided(sides, size), size
    cosine = cosine_before = np.ones_like(size)
    sine = sine_before = np.zeros_like(size)
    for _ in range(steps):
        moved = multiply(current)
        along = (current * moved).sum(axis=0)
        following = moved - along * current - size * before
        next_size = np.linalg.norm(following, axis=0)
        first = cosine * along - cosine_before * sine * size
        length = np.hypot(first, next_size)
        second = sine * along + cosine_before * cosine * size
        third = sine_before * size
        direction, direction_before = (
            divided(current - third * direction_before - second * direction, length), direction,
        )
        cosine, cosine_before = divided(first, length), cosine
        sine, sine_before = divided(next_size, length), sine
        solution = solution + cosine * left * direction
        left = -sine * left
        before, current, size = current, divided(following, next_size), next_size
    return solution


def leading_pairs(
    multiply: Callable[[np.ndarray], np.ndarray], dimensions: int, wanted: int, inner_steps: int = INNER_STEPS
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a symmetric positive operator."""
    wanted = min(wanted, dimensions)
    most = min(dimensions, 4 * wanted + SPARE_VECTORS)
    start = np.random.default_rng(0).normal(size=(dimensions, min(dimensions, wanted + SPARE_VECTORS)))
    space = orthogonal_to(np.zeros((dimensions, 0)), start)
    images = multiply(space)
    for _ in range(MOST_ROUNDS):
        small = space.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, moved = space @ turn[:, :wanted], images @ turn[:, :wanted]
        residuals = moved - vectors * values[:wanted]
        open_pairs = np.linalg.norm(residuals, axis=0) > DOUBLE_PRECISION * max(values[0], 0)
        if not open_pairs.any():
            return values[:wanted], vectors
        shifts = values[:wanted][open_pairs]

        def projected(block: np.ndarray) -> np.ndarray:
            return block - vectors @ (vectors.T @ block)

        corrections = minres(
            lambda block: projected(multiply(block) - block * shifts), -projected(residuals[:, open_pairs]), inner_steps
        )
        if space.shape[1] + corrections.shape[1] > most:
            keep = turn[:, : max(wanted, min(wanted + SPARE_VECTORS, most - corrections.shape[1]))]
            space, images = space @ keep, images @ keep
        added = orthogonal_to(space, corrections)[:, : dimensions - space.shape[1]]
        if not added.shape[1]:
            added = orthogonal_to(space, residuals[:, open_pairs])
        if not added.shape[1]:
            # The space holds all that can be told apart in double precision: renew its images.
            space = np.linalg.qr(space)[0]
            images = multiply(space)
            continue
        space, images = np.hstack([space, added]), np.hstack([images, multiply(added)])
    raise ArithmeticError(f"{int(open_pairs.sum())} eigenvectors did not reach double precision")


def whiten(rows: DataFrame, vector_col: str, id_col: str, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling eigenvalue.

    ``vector_col`` is an array of bigint.  Returns the id column, component, n (usable
    vectors), deviation (sum over dimensions of (n * entry - sum)^2; null beyond a long),
    whitened, explained (the component's share of the variance) and identity_error (how
    far the whitened covariance is from the identity at most).
    """
    vectors = materialize(
        rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
        .filter(F.size("vector") > 0).filter(F.forall("vector", lambda c: c.isNotNull())),
        "vectors",
    )
    lengths = vectors.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    dimensions, n = (usual["length"], usual["n"]) if usual else (0, 0)
    vectors = vectors.filter(F.size("vector") == dimensions)
    id_type = vectors.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    empty = rows.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    if not n:
        return empty
    sums = sum_over_rows(vectors, lambda block: block.sum(axis=0), (dimensions,), int)

    def centred(block: np.ndarray) -> np.ndarray:
        return (n * block - sums) / n

    def multiply(factors: np.ndarray) -> np.ndarray:
        def part(block: np.ndarray) -> np.ndarray:
            own = centred(block)
            return own.T @ (own @ factors)

        return sum_over_rows(vectors, part, factors.shape) / n

    trace = float(sum_over_rows(vectors, lambda block: np.square(centred(block)).sum(axis=0), (dimensions,)).sum()) / n
    if not trace:
        return empty
    values, directions = leading_pairs(multiply, dimensions, components)
    kept = values > dimensions * DOUBLE_PRECISION * values[0]
    values, scaled = values[kept], directions[:, kept] / np.sqrt(values[kept])

    def spread(block: np.ndarray) -> np.ndarray:
        own = np.hstack([centred(block) @ scaled, np.ones((len(block), 1))])
        return own.T @ own

    spread_sums = sum_over_rows(vectors, spread, (len(values) + 1, len(values) + 1)) / n
    means = spread_sums[-1, :-1]
    error = float(np.abs(spread_sums[:-1, :-1] - np.outer(means, means) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in blocks_of(batches):
            whitened = centred(block) @ scaled
            apart = n * block - sums
            too_large = np.square(apart.astype(float)).sum(axis=1) > LARGEST_LONG
            each = np.repeat(np.arange(len(block)), len(values))
            columns = [
                part.column("id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(block))),
                pa.array(np.full(len(each), n)),
                pa.array(np.square(apart).sum(axis=1)[each], mask=too_large[each]),
                pa.array(whitened.ravel()),
                pa.array(np.tile(values / trace, len(block))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[column.split()[0] for column in schema.split(", ")])

    return vectors.mapInArrow(project, schema).withColumnRenamed("id", id_col)


def whitened_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable stored embedding, in steps of 1/64, on its components."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    scaled = embeddings.select("vec_id", scaled_integers(F.col("embedding"), 64, 1_000_000).alias("vector"))
    return whiten(scaled, "vector", "vec_id")
