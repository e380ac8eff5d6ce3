"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it; each pivot's
vectors are cut into rings of growing distance. A query first searches its own
ring. Its k-th best score there bounds what any better vector's distance can be,
and by the triangle inequality a ring whose distances lie too far from the
query's own distance to the pivot holds none. The search then widens to just the
rings that remain, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.sources.tables import ensure_checkpoint_dir


@dataclass(frozen=True)
class Index:
    rows_per_pivot: int = 4096
    most_pivots: int = 256
    rings: int = 4  # per pivot
    block: int = 2048  # vectors compared at a time
    queries: int = 512  # queries compared at a time


def _whole_numbers(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(vec_id, size, vector): components as floor(scale * x), packed by ``_packed``.
    Vectors that are null, empty or hold null or non-finite components are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, packed = [], [], []
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = vector.values
                if vec_id is None or values is None or not len(values) or values.null_count:
                    continue
                values = np.asarray(values, np.float64)
                if np.isfinite(values).all():
                    ids.append(vec_id)
                    sizes.append(len(values))
                    packed.append(_packed(np.floor(scale * values).astype("<i8")))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()),
                                              pa.array(packed, pa.binary())], ["vec_id", "size", "vector"])

    rows = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(vector_column).alias("vector"))
    return rows.mapInArrow(run, "vec_id bigint, size int, vector binary")


def _packed(vector: np.ndarray) -> bytes:
    """The narrowest whole numbers that hold every component: vectors are stored and sent to
    many rings, so their size is most of what the search moves and holds."""
    reach = max(int(vector.max()), ~int(vector.min()))
    width = next(width for width in (1, 2, 4, 8) if reach < 1 << (8 * width - 1))
    return vector.astype(f"<i{width}").tobytes()


def _matrix(packed: list[bytes], size: int) -> np.ndarray:
    table = np.empty((len(packed), size), np.int64)
    lengths = np.fromiter(map(len, packed), np.int64, len(packed))
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        table[at] = np.frombuffer(b"".join([packed[k] for k in at.tolist()]), f"<i{length // size}").reshape(-1, size)
    return table


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(np.float64), b.astype(np.float64)
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products, exact in 64-bit integers; floating point does them where it is exact too."""
    reach = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if reach < 2 ** 53 else a @ b.T


def _keyed(rows: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Adds the nearest pivot among those of the vector's size, and the distance from it."""
    sent = rows.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column(1))
            pivot, distance, length = np.zeros(len(batch), np.int32), np.zeros(len(batch)), np.zeros(len(batch))
            packed = batch.column(2).to_pylist()
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                table = _matrix([packed[k] for k in at.tolist()], size)
                length[at] = (table.astype(np.float64) ** 2).sum(axis=1)
                if size in sent.value:
                    away = _distances(table, sent.value[size])
                    pivot[at], distance[at] = away.argmin(axis=1), away.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot), pa.array(distance), pa.array(length)],
                                             ["vec_id", "size", "vector", "pivot", "distance", "length"])

    return rows.mapInArrow(run, "vec_id bigint, size int, vector binary, pivot int, distance double, length double")


def _search(queries: DataFrame, blocks: DataFrame, k: int, index: Index) -> DataFrame:
    """(query_id, vec_id, score): up to ``k`` best vectors of each block for each query
    sent to its ring, leaving out scores below the query's ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_ids, vec_ids, scores = ([np.zeros(0, np.int64)] for _ in range(3))
            for row in range(len(batch)):
                size, asked, held = batch.column(0)[row].as_py(), batch.column(1)[row].values, batch.column(2)[row].values
                ids, own = np.asarray(held.field("vec_id")), np.asarray(asked.field("query_id"))
                table = products(_matrix(asked.field("vector").to_pylist(), size), _matrix(held.field("vector").to_pylist(), size))
                fits = (table >= np.asarray(asked.field("least"))[:, None]) & (own[:, None] != ids[None, :])
                for q in np.flatnonzero(fits.any(axis=1)).tolist():
                    at = np.flatnonzero(fits[q])
                    at = at[np.lexsort((ids[at], -table[q, at]))[:k]]
                    query_ids.append(np.full(len(at), own[q]))
                    vec_ids.append(ids[at])
                    scores.append(table[q, at])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (query_ids, vec_ids, scores)],
                                             ["query_id", "vec_id", "score"])

    part = F.pmod(F.xxhash64("query_id"), F.ceil(F.count(F.lit(1)).over(Window.partitionBy("size", "pivot", "ring")) / index.queries))
    asked = queries.withColumn("part", part).groupBy("size", "pivot", "ring", "part").agg(
        F.collect_list(F.struct("query_id", "vector", "least")).alias("asked"))
    pairs = asked.join(blocks, ["size", "pivot", "ring"])
    return pairs.select("size", "asked", "held").mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
          scale: int = 64, index: Index = Index()) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, ties to the smaller id.

    ``is_query`` is a condition on ``vec_id``; queries are compared with all rows but
    those of their own id. Components are taken as floor(scale * x), so scores are whole
    numbers. Null vectors and those with null or non-finite components take no part, and
    vectors are only compared with others of their size. Repeated rows count once.
    Returns query_id, rank, vec_id and score.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = _whole_numbers(vectors, id_column, vector_column, scale).distinct()
    count = rows.count()
    wanted = min(index.most_pivots, max(1, count // index.rows_per_pivot))
    chosen: dict[int, list[bytes]] = {}
    for r in rows.orderBy(F.xxhash64("vec_id", F.lit("pivot")), "vector").limit(wanted).collect():
        chosen.setdefault(r["size"], []).append(bytes(r["vector"]))
    pivots = {size: _matrix(packed, size) for size, packed in chosen.items()}
    keyed = _keyed(rows, pivots)
    steps = F.array(*[F.lit(i / index.rings) for i in range(1, index.rings)])
    cuts = keyed.groupBy("size", "pivot").agg(F.percentile_approx("distance", steps).alias("cuts"))
    placed = keyed.join(cuts, ["size", "pivot"]).withColumn(
        "ring", F.size(F.filter("cuts", lambda c: c < F.col("distance")))).drop("cuts").checkpoint()

    rings = placed.groupBy("size", "pivot", "ring").agg(
        F.min("distance").alias("near"), F.max("distance").alias("far"), F.max("length").alias("longest"),
        F.ceil(F.count(F.lit(1)) / index.block).alias("parts")).checkpoint()
    blocks = placed.join(rings, ["size", "pivot", "ring"]).groupBy(
        "size", "pivot", "ring", F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("held")).checkpoint()

    queries = placed.where(is_query).withColumnRenamed("vec_id", "query_id")
    near = _best(_search(queries.withColumn("least", F.lit(-(1 << 63)).cast("bigint")), blocks, k, index), k).checkpoint()
    full = near.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    asked = queries.join(full, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(-(1 << 63)).cast("bigint")))

    # At most pivots x rings rows for each size of vector.
    table = [tuple(r) for r in rings.select("size", "pivot", "ring", "near", "far", "longest").collect()]
    sent = spark.sparkContext.broadcast((pivots, np.array(table, np.float64).reshape(-1, 6)))

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, table = sent.value
        for batch in batches:
            rows, pivot, ring = [], [], []
            for at, size, packed, own_pivot, own_ring, length, least in zip(
                    range(len(batch)), *(c.to_pylist() for c in batch.columns[1:])):
                own = table[table[:, 0] == size]
                away = _distances(_matrix([packed], size), pivots[size])[0] if size in pivots else np.zeros(1)
                away = away[own[:, 1].astype(int)]
                gap = np.maximum(np.maximum(own[:, 3] - away, away - own[:, 4]) - 1e-6 * (1 + away), 0)
                # 2 q.v = |q|^2 + |v|^2 - |q - v|^2
                may = (length + own[:, 5] - gap * gap) / 2 * (1 + 1e-12) + 1 >= least
                may &= (own[:, 1] != own_pivot) | (own[:, 2] != own_ring)
                rows += [at] * int(may.sum())
                pivot += own[may, 1].astype(int).tolist()
                ring += own[may, 2].astype(int).tolist()
            take = batch.select([0, 1, 2, 6]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*take.columns, pa.array(pivot, pa.int32()), pa.array(ring, pa.int32())],
                                             ["query_id", "size", "vector", "least", "pivot", "ring"])

    further = asked.select("query_id", "size", "vector", "pivot", "ring", "length", "least").mapInArrow(
        widen, "query_id bigint, size int, vector binary, least bigint, pivot int, ring int")
    found = near.select("query_id", "vec_id", "score").union(_search(further, blocks, k, index))
    return _best(found.distinct(), k).select("query_id", "rank", "vec_id", "score")
