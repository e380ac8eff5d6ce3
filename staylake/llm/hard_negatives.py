"""Mines hard negatives for contrastive training by exact inner products.

Anchors and candidates meet in tiles of bounded size. A tile's scores come from
Strassen's recursive matrix product over 64-bit integers, so they are exact. Each tile
keeps a short heap per anchor: first of its best rows of the same label (positives),
then, for each positive, of the best rows of other labels whose score lies in a window
below the positive's. Heaps of the same anchor merge by keeping the first of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.sources.tables import ensure_checkpoint_dir

# Vectors at least this long (squared) are left out: their scores, times 100, could pass 64 bits.
LONGEST = 2.0 ** 55


@dataclass(frozen=True)
class Tile:
    anchors: int = 512
    candidate_bytes: int = 4 << 20
    leaf: int = 32  # matrices with a side up to this are multiplied directly


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = 32) -> np.ndarray:
    """``a @ b`` of integers by seven products of half the size, odd sides padded with zeros.
    Sums that pass 64 bits on the way wrap around and cancel, so the result is exact if it fits."""
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= leaf:
        return a @ b
    if n % 2 or k % 2 or m % 2:
        a, b = np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, m % 2)))
        return strassen(a, b, leaf)[:n, :m]
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = strassen(a11 + a22, b11 + b22, leaf)
    p2 = strassen(a21 + a22, b11, leaf)
    p3 = strassen(a11, b12 - b22, leaf)
    p4 = strassen(a22, b21 - b11, leaf)
    p5 = strassen(a11 + a12, b22, leaf)
    p6 = strassen(a21 - a11, b11 + b12, leaf)
    p7 = strassen(a12 - a22, b21 + b22, leaf)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


def _whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, size, vector): components as floor(scale * x), packed as 64-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, packed = [], [], []
            for at, vector in enumerate(batch.column(2)):
                values = vector.values
                if values is None or not len(values) or values.null_count:
                    continue
                values = np.floor(scale * np.asarray(values, np.float64))
                if (values * values).sum() < LONGEST:  # false for NaN and infinity too
                    kept.append(at)
                    sizes.append(len(values))
                    packed.append(values.astype("<i8").tobytes())
            rows = batch.select([0, 1]).take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())],
                                             ["vec_id", "label", "size", "vector"])

    rows = vectors.where("vec_id is not null and label is not null")
    return rows.mapInArrow(run, "vec_id bigint, label bigint, size int, vector binary")


def _first(scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest fitting scores of each row, ties to smaller ids."""
    if scores.shape[1] > k:
        table = np.where(fits, scores, np.iinfo(np.int64).min)
        fits = fits & (table >= np.partition(table, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(fits)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    heap = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[heap], column[heap]


def _tiles(anchors: DataFrame, rows: DataFrame, keys: list[str], tile: Tile) -> DataFrame:
    """Every block of anchors with every block of ``rows`` that has the same ``keys``: a row
    (asked, held) for each pair of blocks. Blocks are dealt by hash, so no key makes a large one."""
    here = F.xxhash64("vec_id", "label", "vector")
    parts = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) * F.max(F.length("vector")) / tile.candidate_bytes)
                                    .cast("int").alias("parts"))
    held = rows.join(parts, keys).groupBy(*keys, F.pmod(here, F.col("parts")).cast("int").alias("part")).agg(
        F.collect_list(F.struct("vec_id", "label", "vector")).alias("held"))
    groups = anchors.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / tile.anchors).alias("groups"))
    asked = anchors.join(groups, keys).groupBy(*keys, F.pmod(here, F.col("groups")).alias("group")).agg(
        F.collect_list(F.struct(*anchors.columns)).alias("asked"))
    asked = asked.join(parts, keys).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return asked.join(held, [*keys, "part"]).select("asked", "held")


def _matrix(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), "<i8").reshape(len(packed), -1)


def _scored(cell: pa.RecordBatch, row: int, leaf: int) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """A tile's anchors, its candidates' ids and labels, and all their scores."""
    asked, held = cell.column(0)[row].values, cell.column(1)[row].values
    scores = strassen(_matrix(asked.field("vector")), np.ascontiguousarray(_matrix(held.field("vector")).T), leaf)
    return asked, np.asarray(held.field("vec_id")), np.asarray(held.field("label")), scores


def _merged(heaps: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """One heap of ``k`` for each of ``keys``; Spark trims the heaps before it shuffles them."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _positives(tiles: DataFrame, k: int, leaf: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in range(len(batch)):
                asked, ids, _, scores = _scored(batch, tile, leaf)
                own = np.asarray(asked.field("vec_id"))
                row, column = _first(scores, own[:, None] != ids[None, :], ids, k)
                yield pa.RecordBatch.from_arrays(
                    [asked.field("anchor").take(pa.array(row)), pa.array(ids[column]), pa.array(scores[row, column])],
                    ["anchor", "positive_id", "positive_score"])

    heaps = tiles.mapInArrow(run, "anchor bigint, positive_id bigint, positive_score bigint")
    return _merged(heaps, ["anchor"], "positive_score", "positive_id", k).drop("rank")


def _negatives(tiles: DataFrame, k: int, window: tuple[int, int], leaf: int) -> DataFrame:
    low, high = window

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in range(len(batch)):
                asked, ids, labels, scores = _scored(batch, tile, leaf)
                other = np.asarray(asked.field("label"))[:, None] != labels[None, :]
                positives = asked.field("positives")
                counts = np.asarray(positives.value_lengths())
                starts = np.cumsum(counts) - counts
                positives = positives.flatten()
                reach = np.asarray(positives.field("positive_score"))
                for slot in range(counts.max(initial=0)):
                    mine = np.flatnonzero(counts > slot)
                    at = starts[mine] + slot
                    own, bound = scores[mine], reach[at][:, None]
                    fits = other[mine] & (100 * own >= low * bound) & (100 * own <= high * bound)
                    row, column = _first(own, fits, ids, k)
                    chosen = positives.take(pa.array(at[row]))
                    yield pa.RecordBatch.from_arrays(
                        [asked.field("anchor").take(pa.array(mine[row])), asked.field("vec_id").take(pa.array(mine[row])),
                         chosen.field("positive_id"), chosen.field("positive_score"), pa.array(ids[column]),
                         pa.array(own[row, column])],
                        ["anchor", "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    heaps = tiles.mapInArrow(run, "anchor bigint, anchor_id bigint, positive_id bigint, positive_score bigint, "
                                  "negative_id bigint, negative_score bigint")
    return _merged(heaps, ["anchor", "positive_id", "positive_score"], "negative_score", "negative_id", k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label", tile: Tile = Tile()) -> DataFrame:
    """The best rows of other labels whose score lies in a window below each positive's.

    Every row for which ``is_anchor`` (a condition on ``vec_id``) holds is an anchor. Its
    positives are the ``positives`` rows of its label with the highest score. For each of
    them the ``negatives`` highest-scoring rows of other labels are returned whose score is
    ``window`` percent of the positive's (from, to). Scores are inner products of
    floor(scale * x); ties go to the smaller id.

    Rows with a null id or label and vectors that are null, empty, hold null or non-finite
    components or are too long for exact scores take no part. Vectors are only compared with
    others of their size. Repeated rows count once; different rows that share an id are
    anchors and candidates of their own, but never each other's positives. Anchors without
    positives, and positives without negatives, have no rows.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    named = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(label_column).cast("bigint").alias("label"),
                           F.col(vector_column).alias("vector"))
    rows = _whole_numbers(named, scale).distinct().checkpoint()
    anchors = rows.where(is_anchor).withColumn("anchor", F.xxhash64("vec_id", "label", "vector"))
    found = _positives(_tiles(anchors, rows, ["size", "label"], tile), positives, tile.leaf)
    heaps = found.groupBy("anchor").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")).checkpoint()
    # Labels travel with the rows here, as candidates of all labels but the anchor's share a tile.
    tiles = _tiles(anchors.join(heaps, "anchor"), rows, ["size"], tile)
    return _negatives(tiles, negatives, window, tile.leaf).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
