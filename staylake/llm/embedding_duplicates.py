"""Finds near-duplicate embeddings by an epsilon grid order join.

Unit vectors are turned onto their leading principal dimensions and laid on a grid there.
Sorted by cell, they form a sequence that is cut into intervals. Two intervals whose
boxes lie further apart than linked vectors can are skipped. This is done from wide
intervals to narrow ones: Spark joins slabs, then their parts, and a task goes on to
halve the parts it was given until what is left is compared.

Links are counted and merged where they are found, so a large group of near copies
gives rows in proportion to its vectors, not to its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from staylake.operators.graph import connected_components
from staylake.sources.tables import ensure_checkpoint_dir

HASH_BITS = 16  # of the sort key, to cut through cells that hold very many vectors


@dataclass(frozen=True)
class Grid:
    cells: int = 2  # to the greatest distance of linked vectors
    boxed: int = 8  # dimensions with bounds for each interval
    part_bytes: int = 2 << 20  # of vectors in an interval
    slabs: int = 512  # at most, of the whole sequence
    leaf: int = 512  # vectors compared at a time
    sample: int = 2048  # vectors that the principal dimensions are taken from


def _packed(vectors: DataFrame, kind: str) -> DataFrame:
    """(vec_id, size, vector) of all vectors that have a direction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, packed = [], [], []
            for at, vector in enumerate(batch.column(1)):
                values = vector.values
                if values is None or not len(values) or values.null_count:
                    continue
                values = np.asarray(values, kind)
                if np.isfinite(values).all() and values.any():
                    kept.append(at)
                    sizes.append(len(values))
                    packed.append(values.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(kept, pa.int64())), pa.array(sizes, pa.int32()),
                                              pa.array(packed, pa.binary())], ["vec_id", "size", "vector"])

    return vectors.where("vec_id is not null").mapInArrow(run, "vec_id bigint, size int, vector binary")


def _units(packed: list[bytes], kind: str) -> np.ndarray:
    table = np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1).astype(np.float64)
    table = table / np.abs(table).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return table / np.sqrt((table * table).sum(axis=1, keepdims=True))


def _principal(rows: DataFrame, kind: str, sample: int) -> dict[int, np.ndarray]:
    """Principal dimensions for each size of vector, from a sample of ``sample`` vectors.
    They only decide how much can be skipped, never what is linked."""
    drawn: dict[int, list[bytes]] = {}
    for r in rows.orderBy(F.xxhash64("vec_id", F.lit("axes")), "vector").limit(sample).collect():
        drawn.setdefault(r["size"], []).append(bytes(r["vector"]))
    units = {size: _units(packed, kind) for size, packed in drawn.items()}
    return {size: np.linalg.svd(u - u.mean(axis=0), full_matrices=False)[2][:32] for size, u in units.items()}


def _on_axes(units: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    found = axes.get(units.shape[1])
    return units[:, :32] if found is None else units @ found.T


def _placed(rows: DataFrame, axes, kind: str, reach: float, grid: Grid) -> DataFrame:
    """Adds a key that sorts vectors by grid cell, and the coordinates to be boxed."""
    side = reach / grid.cells
    bits = int(np.ceil(np.log2(2 / side + 2)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, packed = np.asarray(batch.column(1)), batch.column(2).to_pylist()
            key, boxed = np.zeros(len(batch), np.int64), np.zeros((len(batch), grid.boxed))
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                spots = _on_axes(_units([packed[k] for k in at.tolist()], kind), axes.value)
                cells = np.floor((np.clip(spots, -1, 1) + 1) / side).astype(np.int64)
                for k in range((62 - HASH_BITS) // bits):
                    key[at] = key[at] << bits | (cells[:, k] if k < cells.shape[1] else 0)
                wide = min(grid.boxed, spots.shape[1])
                boxed[np.ix_(at, range(wide))] = spots[:, :wide]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(key), pa.FixedSizeListArray.from_arrays(pa.array(boxed.ravel()), grid.boxed)
                 .cast(pa.list_(pa.float64()))], ["vec_id", "size", "vector", "cell", "spot"])

    placed = rows.mapInArrow(run, "vec_id bigint, size int, vector binary, cell bigint, spot array<double>")
    return placed.withColumn("key", F.shiftleft("cell", HASH_BITS).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("vec_id"), 64 - HASH_BITS))).drop("cell")


def _cut(rows: DataFrame, keys: list[str], name: str, parts: Column) -> DataFrame:
    """Adds ``name``: the number of the interval, of ``parts`` of like size by ``key``."""
    sizes = rows.groupBy(*keys).agg(F.greatest(F.lit(1), parts).cast("int").alias("_parts"),
                                    F.percentile_approx("key", [i / 1024 for i in range(1, 1024)]).alias("_steps"))
    cuts = F.when(F.col("_parts") > 1, F.transform(F.sequence(F.lit(1), F.col("_parts") - 1), lambda i: F.get(
        F.col("_steps"), F.floor(i * 1024 / F.col("_parts")).cast("int") - 1))).otherwise(F.array().cast("array<bigint>"))
    return rows.join(sizes.select(*keys, cuts.alias("_cuts")), keys).withColumn(
        name, F.size(F.filter("_cuts", lambda c: c < F.col("key")))).drop("_cuts")


def _boxes(rows: DataFrame, keys: list[str], boxed: int) -> DataFrame:
    ends = [f(F.get("spot", F.lit(k))) for f in (F.min, F.max) for k in range(boxed)]
    return rows.groupBy(*keys).agg(F.array(*ends[:boxed]).alias("low"), F.array(*ends[boxed:]).alias("high"))


def _close(a: str, b: str, reach: float, boxed: int) -> Column:
    """Whether the boxes ``a`` and ``b`` come as near as linked vectors can."""
    total = F.lit(0.0)
    for k in range(boxed):
        gap = F.greatest(F.lit(0.0), F.get(f"{a}.low", F.lit(k)) - F.get(f"{b}.high", F.lit(k)),
                         F.get(f"{b}.low", F.lit(k)) - F.get(f"{a}.high", F.lit(k)))
        total = total + gap * gap
    return total <= (reach + 1e-6) ** 2


class _Tile:
    """Two intervals (or one and itself), compared by halves. Counts each vector's links and
    keeps its group as the root of a tree."""

    def __init__(self, left, right, axes, kind: str, cosine: float, reach: float, grid: Grid):
        sides = [left] if right is None else [left, right]
        self.ids = np.concatenate([np.asarray(s.field("vec_id")) for s in sides])
        order = np.concatenate([np.argsort(np.asarray(s.field("key")), kind="stable") + at
                                for s, at in zip(sides, (0, len(left)))])
        self.ids = self.ids[order]
        packed = [v for s in sides for v in s.field("vector").to_pylist()]
        self.units = _units([packed[k] for k in order.tolist()], kind)
        self.rough = self.units.astype(np.float32)
        self.spots = _on_axes(self.units, axes)[:, :grid.boxed]
        self.cosine, self.reach, self.leaf = cosine, reach + 1e-6, grid.leaf
        self.doubt = 1e-6 + self.units.shape[1] * 2.0 ** -22  # rounding of the 32-bit products
        self.links, self.root = np.zeros(len(self.ids), np.int64), np.arange(len(self.ids))
        if right is None:
            self.join(0, len(left), 0, len(left))
        else:
            self.join(0, len(left), len(left), len(self.ids))

    def join(self, a: int, a_end: int, b: int, b_end: int) -> None:
        if a == a_end or b == b_end:
            return
        one, two = self.spots[a:a_end], self.spots[b:b_end]
        gap = np.maximum(np.maximum(one.min(axis=0) - two.max(axis=0), two.min(axis=0) - one.max(axis=0)), 0)
        if (gap * gap).sum() > self.reach ** 2:
            return
        if max(a_end - a, b_end - b) <= self.leaf:
            self.compare(a, a_end, b, b_end)
        elif (a, a_end) == (b, b_end):
            half = (a + a_end) // 2
            self.join(a, half, a, half)
            self.join(a, half, half, a_end)
            self.join(half, a_end, half, a_end)
        elif a_end - a >= b_end - b:
            half = (a + a_end) // 2
            self.join(a, half, b, b_end)
            self.join(half, a_end, b, b_end)
        else:
            half = (b + b_end) // 2
            self.join(a, a_end, b, half)
            self.join(a, a_end, half, b_end)

    def compare(self, a: int, a_end: int, b: int, b_end: int) -> None:
        near = self.rough[a:a_end] @ self.rough[b:b_end].T
        linked = near >= self.cosine - self.doubt
        if not linked.any():
            return
        i, j = np.nonzero(linked & (near < self.cosine + self.doubt))  # decided in double precision
        for at in range(0, len(i), 4096):
            x, y = i[at:at + 4096], j[at:at + 4096]
            linked[x, y] = (self.units[a + x] * self.units[b + y]).sum(axis=1) >= self.cosine
        linked &= self.ids[a:a_end, None] != self.ids[None, b:b_end]
        if a == b:
            linked &= np.tri(a_end - a, k=-1, dtype=bool)
        self.links[a:a_end] += linked.sum(axis=1)
        self.links[b:b_end] += linked.sum(axis=0)
        while True:
            i, j = np.nonzero(linked & (self.root[a:a_end, None] != self.root[None, b:b_end]))
            if not len(i):
                return
            one, two = self.root[a + i], self.root[b + j]
            np.minimum.at(self.root, np.maximum(one, two), np.minimum(one, two))
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]

    def found(self) -> pa.RecordBatch:
        """(vec_id, n_links, least): for every vector with a link, the least id of its group here."""
        least = np.full(len(self.ids), np.iinfo(np.int64).max)
        np.minimum.at(least, self.root, self.ids)
        at = self.links > 0
        return pa.RecordBatch.from_arrays([pa.array(self.ids[at]), pa.array(self.links[at]), pa.array(least[self.root][at])],
                                          ["vec_id", "n_links", "least"])


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           cosine: float = 0.95, grid: Grid = Grid()) -> DataFrame:
    """Links all pairs of vectors with a cosine of at least ``cosine`` (above 0).

    Returns one row per id: vec_id, n_links (vectors of other ids linked directly),
    component_id (the least id reachable over links, its own included) and kept (whether
    that is its own). Vectors that are null, empty, zero or hold null or non-finite
    components are linked with nothing, as are vectors of different sizes. Rows with a null
    id are left out. Rows equal in id and vector count once; different vectors of one id are
    linked as one.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    column = vectors.schema[vector_column].dataType
    kind = "<f4" if isinstance(column, ArrayType) and isinstance(column.elementType, FloatType) else "<f8"
    reach = float(np.sqrt(2 - 2 * cosine))
    named = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(vector_column).alias("vector"))
    rows = _packed(named, kind).distinct().checkpoint()
    axes = spark.sparkContext.broadcast(_principal(rows, kind, grid.sample))

    room = F.round(F.count(F.lit(1)) * F.max(F.length("vector")) / grid.part_bytes)
    placed = _placed(rows, axes, kind, reach, grid)
    placed = _cut(placed, ["size"], "slab", F.least(F.lit(grid.slabs), room)).checkpoint()
    placed = _cut(placed, ["size", "slab"], "part", room)
    parts = placed.groupBy("size", "slab", "part").agg(
        F.collect_list(F.struct("vec_id", "key", "vector")).alias("held")).checkpoint()
    # One row for each interval: its place and its box.
    boxes = _boxes(placed, ["size", "slab", "part"], grid.boxed).checkpoint()
    slabs = boxes.groupBy("size", "slab").agg(*[F.array(*[f(F.get(end, F.lit(k))) for k in range(grid.boxed)]).alias(end)
                                                for f, end in ((F.min, "low"), (F.max, "high"))])

    def named_box(table: DataFrame, name: str, *place: str) -> DataFrame:
        return table.select("size", *[F.col(p).alias(f"{name}_{p}") for p in place], F.struct("low", "high").alias(name))

    last = slabs.groupBy("size").agg(F.max("slab").alias("last"))
    pairs = named_box(slabs, "a", "slab").join(last, "size").withColumn(
        "b_slab", F.explode(F.sequence("a_slab", "last"))).join(named_box(slabs, "b", "slab"), ["size", "b_slab"])
    pairs = pairs.where(_close("a", "b", reach, grid.boxed)).select("size", "a_slab", "b_slab")
    pairs = pairs.join(named_box(boxes, "a", "slab", "part"), ["size", "a_slab"]).join(
        named_box(boxes, "b", "slab", "part"), ["size", "b_slab"])
    pairs = pairs.where(((F.col("a_slab") < F.col("b_slab")) | (F.col("a_part") <= F.col("b_part")))
                        & _close("a", "b", reach, grid.boxed)).select("size", "a_slab", "a_part", "b_slab", "b_part")

    def side(name: str) -> DataFrame:
        return parts.toDF("size", f"{name}_slab", f"{name}_part", name)

    same = (F.col("a_slab") == F.col("b_slab")) & (F.col("a_part") == F.col("b_part"))
    tiles = pairs.join(side("a"), ["size", "a_slab", "a_part"]).join(side("b"), ["size", "b_slab", "b_part"]).select(
        "a", F.when(~same, F.col("b")).alias("b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _Tile(batch.column(0)[row].values, batch.column(1)[row].values, axes.value, kind, cosine, reach, grid).found()

    found = tiles.mapInArrow(run, "vec_id bigint, n_links bigint, least bigint").checkpoint()
    groups = connected_components(found, "vec_id", "least").toDF("vec_id", "component_id")
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    ids = named.where("vec_id is not null").select("vec_id").distinct()
    component = F.coalesce("component_id", "vec_id")
    return ids.join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))
