"""Whitening of embeddings: coordinates that are uncorrelated and have variance one.

Vectors are put on a grid first, so equal ones can be told by their bytes and all
sums are exact. Each different vector counts once in the fit. Its centred rows are
reduced to a triangular matrix block by block and task by task, and only that matrix,
which has no more rows than the vectors have dimensions, reaches ``singular``.

Vectors that are null, empty or hold a null, infinite or undefined entry, or one
of 2**40 and more, are left out; so are those of another length than most different
vectors have. Repeated rows are returned each. Directions without any spread have no
component. An empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaderwatch.llm.singular import largest
from leaderwatch.llm.storage import stored

#: Steps of the grid between 0 and 1.
GRID = 256
#: Rows reduced at a time.
BLOCK = 8192
#: Triangular matrices reduced to one in each round.
FAN_IN = 16


def gridded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (vec_id, x): the usable vectors as whole numbers, eight bytes each."""
    for batch in batches:
        vectors = batch["embedding"]
        sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        values = vectors.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
        scaled = np.floor(values * GRID)
        ends = np.cumsum(sizes)
        bad = np.append(0, np.cumsum(~(np.abs(scaled) < GRID * 2.0**40)))
        kept = (sizes > 0) & (bad[ends] == bad[ends - sizes])
        whole = scaled[np.repeat(kept, sizes)].astype("<i8").tobytes()
        offsets = np.append(0, np.cumsum(sizes[kept] * 8))
        found = [whole[a:b] for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
        yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(kept)), pa.array(found, pa.binary())],
                                         names=["vec_id", "x"])


def matrix(column: pa.Array, d: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, d)


def column_sums(batches: Iterator[pa.RecordBatch], d: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(d, np.int64)
    for batch in batches:
        total += matrix(batch["x"], d).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(range(d), pa.int32()), pa.array(total)], names=["dimension", "total"])


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n x - S in whole numbers, as long as they fit into 64 bits."""
    if n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max()) >= 2**63:
        return x.astype(object) * n - sums.astype(object)
    return x * n - sums


def triangles(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The triangular factor of all centred rows of a task."""
    d, r = len(sums), np.zeros((0, len(sums)))
    for batch in batches:
        rows = centred(matrix(batch["x"], d), n, sums).astype(float) / n
        for at in range(0, len(rows), BLOCK):
            r = np.linalg.qr(np.vstack([r, rows[at : at + BLOCK]]), mode="r")
    yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], names=["r"])


def joined(batches: Iterator[pa.RecordBatch], d: int) -> Iterator[pa.RecordBatch]:
    r = np.zeros((0, d))
    for batch in batches:
        for part in batch["r"].to_pylist():
            r = np.linalg.qr(np.vstack([r, np.frombuffer(part).reshape(-1, d)]), mode="r")
    yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], names=["r"])


def triangle(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred rows, joined over tasks in rounds."""
    d = len(sums)
    parts = stored(fit.mapInArrow(partial(triangles, n=n, sums=sums), "r binary"), "triangles")
    left = parts.count()
    while left > 1:
        left = -(-left // FAN_IN)
        parts = stored(parts.repartition(left).mapInArrow(partial(joined, d=d), "r binary"), "triangles")
    found = np.frombuffer(parts.first()[0]).reshape(-1, d)
    return np.vstack([found, np.zeros((d - len(found), d))])


def products(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of the products of whitened coordinates, one row for each pair."""
    k = axes.shape[1]
    total = np.zeros((k, k))
    for batch in batches:
        w = centred(matrix(batch["x"], len(sums)), n, sums).astype(float) / n @ axes
        total += w.T @ w
    i, j = np.indices((k, k))
    yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())],
                                     names=["i", "j", "total"])


def projected(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    k = axes.shape[1]
    for batch in gridded(batches):
        batch = batch.filter(pa.array([len(x) == 8 * len(sums) for x in batch["x"].to_pylist()], pa.bool_()))
        moved = centred(matrix(batch["x"], len(sums)), n, sums)
        if moved.dtype != object and int(np.abs(moved).max(initial=0)) ** 2 * len(sums) >= 2**63:
            moved = moved.astype(object)
        deviation = (moved * moved).sum(axis=1) if len(moved) else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"].take(pa.array(np.repeat(np.arange(len(moved)), k))),
             pa.array(np.tile(np.arange(1, k + 1), len(moved)), pa.int32()),
             pa.array(np.repeat(deviation, k).tolist(), pa.decimal128(38)).cast(pa.decimal128(38, 0)),
             pa.array((moved.astype(float) / n @ axes).ravel())], names=["vec_id", "component", "deviation", "whitened"])


def whitened(vectors: DataFrame, components: int) -> DataFrame:
    """Whitened coordinates of ``vectors`` (vec_id, embedding) along the first components.

    Returns a row for each vector and component: vec_id, component from 1, n (different
    vectors x in the fit), deviation (the squared length of n x - S, S being their sum),
    whitened, explained (the component's share of the variance) and identity_error (how far
    the coordinates' covariance is from the identity at most).
    """
    vectors = vectors.select("vec_id", "embedding")
    id_field = vectors.schema["vec_id"]
    grid = vectors.mapInArrow(gridded, T.StructType([id_field, T.StructField("x", T.BinaryType())]))
    every = stored(grid.select("x").distinct(), "vectors", "zstd")
    lengths = every.groupBy(F.length("x").alias("bytes")).agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.desc("n"), F.desc("bytes")).first()
    schema = T.StructType([id_field, T.StructField("component", T.IntegerType()), T.StructField("deviation", T.DecimalType(38, 0)),
                           T.StructField("whitened", T.DoubleType())])
    if lengths is None:
        found, n, explained, error = vectors.sparkSession.createDataFrame([], schema), 0, [], 0.0
    else:
        d, n = lengths["bytes"] // 8, lengths["n"]
        fit = every.filter(F.length("x") == 8 * d)
        totals = fit.mapInArrow(partial(column_sums, d=d), "dimension int, total long") \
            .groupBy("dimension").agg(F.sum("total").alias("total")).orderBy("dimension").collect()
        sums = np.array([r["total"] for r in totals])
        squares, directions, trace = largest(triangle(fit, n, sums) / np.sqrt(n), min(components, d))
        spread = squares > d * np.finfo(float).eps * squares[0]
        squares, directions = squares[spread], directions[:, spread]
        axes, explained = directions / np.sqrt(squares), (squares / trace).tolist()
        sums_of = fit.mapInArrow(partial(products, n=n, sums=sums, axes=axes), "i int, j int, total double")
        off = F.abs(F.col("total") / n - (F.col("i") == F.col("j")).cast("double"))
        error = sums_of.groupBy("i", "j").agg(F.sum("total").alias("total")).agg(F.max(off)).first()[0]
        found = vectors.mapInArrow(partial(projected, n=n, sums=sums, axes=axes), schema)
    share = F.element_at(F.lit(explained or [0.0]), F.col("component"))
    return found.select("vec_id", "component", F.lit(n).cast("long").alias("n"), F.col("deviation"), "whitened",
                        share.alias("explained"), F.lit(error).alias("identity_error"))
