"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X, far too tall for one machine.
Starting from a random direction v, products X v and X'u alternate; each new
direction is made orthogonal to all earlier ones. In these directions X is
bidiagonal and small, and its singular value decomposition gives the principal
components and the deviations along them.

A left direction u has an entry per row. It always equals X p for some short
p, so only p is kept: every task forms its part of u again from its own rows
and goes on to X'u in the same pass. Nothing that grows with the number of rows
reaches the driver, and a lost executor loses nothing but its current tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import save


class Whitening(NamedTuple):
    """A fitted whitening. ``components`` has a unit vector in each row, by
    falling deviation; ``explained`` is each one's share of the total variance.
    ``error`` is how far the covariance of the whitened fitted vectors is from
    the identity, as the largest absolute entry of the difference."""
    count: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    error: float


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    size = np.diff(lists.offsets.to_numpy())
    if (size == width).all():
        return flat.reshape(len(size), width)
    out = np.zeros((len(size), width))
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)] = flat
    return out


def _total(rows: DataFrame, read: Callable, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of rows of what ``part`` makes of a block."""
    def run(batches):
        total = None
        for batch in batches:
            for block in read(batch.column(0)):
                total = part(block) if total is None else total + part(block)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["parts"])

    parts = rows.mapInArrow(run, "parts array<double>").select(F.posexplode("parts").alias("at", "part"))
    return np.array([total for _, total in sorted(parts.groupBy("at").agg(F.sum("part")).collect())])


def _outside(new: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """The part of ``new`` that is orthogonal to all of ``basis``."""
    held = np.array(basis).reshape(-1, len(new))
    for _ in range(2):  # the second time removes what rounding left
        new = new - held.T @ (held @ new)
    return new


def _bidiagonal(product: Callable[[np.ndarray], tuple[np.ndarray, float]], width: int, steps: int,
                size: float) -> tuple[np.ndarray, np.ndarray]:
    """Right directions as rows, and the bidiagonal matrix of X in them.

    ``product(q)`` gives X'Xq and the squared length of Xq. A left direction is
    held as its ``p`` and the matching X'u. Where the directions found so far
    close on themselves, a random one outside them starts afresh."""
    rng = np.random.default_rng(0)
    right, left, images = [], [], []
    small = np.zeros((steps, steps))

    def fresh():
        new = _outside(rng.normal(size=width), right)
        return new / np.linalg.norm(new)

    v, beta, before = fresh(), 0.0, None
    for j in range(steps):
        right.append(v)
        q = v if before is None else v - beta * left[before]
        image, squared = product(q)
        along = np.array([p @ image for p in left])  # Xq on the earlier left directions
        for c, p, w in zip(along, left, images):
            q, image, squared = q - c * p, image - c * w, squared - c * c
        alpha = np.sqrt(max(squared, 0.0))
        small[j, j] = alpha if alpha > size * 1e-12 else 0.0
        if small[j, j]:
            left.append(q / alpha)
            images.append(image / alpha)
            before, after = len(left) - 1, _outside(image / alpha, right)
            beta = float(np.linalg.norm(after))
        else:
            before, beta = None, 0.0
        if j + 1 < steps:
            if beta > size * 1e-12:
                v, small[j, j + 1] = after / beta, beta
            else:
                v, before = fresh(), None
    return np.array(right).reshape(-1, width), small


def fit(vectors: DataFrame, components: int = 4, steps: int | None = None) -> Whitening:
    """Learn a whitening from the distinct values of column ``vector``.

    Null vectors are left out; entries must be finite. Shorter vectors count as
    ending in zeros. Directions along which the vectors don't vary can't be
    whitened, so there may be fewer components than asked for: none for an empty
    table or a single distinct vector.

    ``steps`` is the number of products to take, by default one per dimension:
    that finds every component, also where deviations are equal. A few times
    ``components`` are enough for the leading ones of long vectors."""
    distinct = save(vectors.where("vector IS NOT NULL").select(F.col("vector").cast("array<double>").alias("vector"))
                    .distinct(), "whitening-vectors")
    n, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 0
    none = Whitening(n, np.zeros(width), np.zeros((0, width)), np.zeros(0), np.zeros(0), 0.0)
    if not width:
        return none
    mean = _total(distinct, lambda lists: [_matrix(lists, width)], lambda x: x.sum(0)) / n

    most = max(1, (8 << 20) // (8 * width))  # rows in a block of 8 MB

    def pack(batches):
        for batch in batches:
            for at in range(0, len(batch), most):
                x = _matrix(batch.column(0).slice(at, most), width) - mean
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary())], ["rows"])

    centred = save(distinct.mapInArrow(pack, "rows binary"), "whitening-rows")

    def read(column):
        return (np.frombuffer(rows.as_buffer()).reshape(-1, width) for rows in column)

    variance = float(_total(centred, read, lambda x: np.array([(x * x).sum()]))[0])
    if variance <= 0:
        return none._replace(mean=mean)

    def product(q):
        def part(x):
            y = x @ q
            return np.append(x.T @ y, y @ y)
        sums = _total(centred, read, part)
        return sums[:-1], float(sums[-1])

    right, small = _bidiagonal(product, width, min(width, steps or width), np.sqrt(variance))
    _, singular, mix = np.linalg.svd(small)
    kept = [i for i in range(min(components, len(singular))) if singular[i] > 1e-9 * singular[0]]
    found, deviations = mix[kept] @ right, singular[kept] / np.sqrt(n)
    found /= np.linalg.norm(found, axis=1, keepdims=True)
    white = (found / deviations[:, None]).T
    covariance = _total(centred, read, lambda x: ((x @ white).T @ (x @ white)).ravel()).reshape(len(kept), -1) / n
    return Whitening(n, mean, found, deviations, deviations ** 2 * n / variance,
                     float(np.abs(covariance - np.eye(len(kept))).max()))


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id`` and ``whitened``, an array with an entry per component, for every
    row of ``vectors`` (``id``, ``vector``); null for a null vector. Further
    columns are dropped; repeated rows and ids come back as often as given."""
    mean, white = model.mean, (model.components / model.deviations[:, None]).T

    def run(batches):
        for batch in batches:
            held = np.flatnonzero(batch.column(1).is_valid().to_numpy(zero_copy_only=False))
            rows = _matrix(batch.column(1).take(pa.array(held)), len(mean)) - mean
            out = np.full(len(batch), None, object)
            out[held] = [x.tolist() for x in rows @ white]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out.tolist(), pa.list_(pa.float64()))], ["id", "whitened"])

    rows = vectors.select("id", F.col("vector").cast("array<double>").alias("vector"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, whitened array<double>")
