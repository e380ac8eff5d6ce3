"""Near-duplicate documents: HyperMinHash sketches, then exact Jaccard.

A document is the set of its word shingles. Each set gets ``REGISTERS``
registers of 16 bits: the least hash that falls into a register's bucket, kept
as its count of leading zeros and its next ten bits. Equal registers are about
as likely as the sets are similar. Documents that agree in a whole band of
registers become candidates, an estimate from all registers (corrected for
registers that agree by accident) drops the hopeless ones, and the full shingle
sets decide.

Work stays bounded for any group of copies: equal sets are one class; every
class is first compared with one leader in each of its bands, the class that meets
most others, which joins large groups into one component; only classes of different components that
share a band are then compared with each other, in blocks. Every such pair is
compared, so no cap loses a link. A pair just at a threshold of 80 percent misses
all bands with a chance of about one in 70,000, at 85 percent one in 10 million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.hashing import by_text, mix, sequences, word_hashes
from staylake.operators.graph import connected_components
from staylake.sources.tables import ensure_checkpoint_dir

REGISTERS = 512
BANDS, ROWS = 28, 5
BAND_BITS = 5  # the last bits of a band's key tell which band it is
MOST_ROUNDS = 4096
MANTISSA_BITS = 10
# Accidental agreement of two registers over sets of like size, times 2^mantissa bits.
COLLISION = 0.1699
# Standard deviations by which an estimate may fall short before a pair is dropped.
SLACK = 4.5
BLOCK = 1024

_VALUE = np.uint64((1 << 48) - 1)
_EMPTY = np.uint64((1 << 64) - 1)


_ODD = mix(np.arange(1, MOST_ROUNDS + 1, dtype=np.uint64)) | np.uint64(1)
_TO_BUCKET = np.uint64(64 - REGISTERS.bit_length() + 1)
_BUCKET_BITS = np.uint64(REGISTERS.bit_length() - 1)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """The set of word shingles of one text (sorted hashes); a text with fewer words
    is one shingle as a whole, a text without words has none."""
    found = sequences(words, min(length, len(words))) if len(words) else words
    found.sort()
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def least_hashes(items: np.ndarray) -> np.ndarray:
    """The least hash in each register's bucket for a set of hashes. Items are dealt to
    buckets again, round by round, until each bucket has some, so small sets fill all
    registers too; hashes of later rounds count as larger."""
    least, at, size = np.full(REGISTERS, _EMPTY), 0, len(items)
    step = max(1, 4 * REGISTERS // size)
    while at < MOST_ROUNDS and (at * size < 3 * REGISTERS or least.max() == _EMPTY):
        factors = _ODD[at:at + step]
        hashes = (items[None, :] * factors[:, None]).ravel()
        values = (hashes << _BUCKET_BITS) >> np.uint64(16)
        values |= np.repeat(np.arange(at, at + len(factors), dtype=np.uint64) << np.uint64(48), size)
        np.minimum.at(least, (hashes >> _TO_BUCKET).astype(np.intp), values)
        at += step
    return least


def registers(items: np.ndarray) -> np.ndarray:
    """The sketch of a set of hashes: leading zeros and mantissa of each least hash."""
    part, power = np.frexp(((least_hashes(items) & _VALUE) + np.uint64(1)).astype(np.float64))
    zeros = np.clip(49 - power, 0, 63)
    return (zeros << MANTISSA_BITS | ((2 * part - 1) * (1 << MANTISSA_BITS)).astype(np.int64)).astype(np.uint16)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One key per band, equal where all registers of the band are."""
    rows = sketch[:BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)
    keys = np.zeros(BANDS, np.uint64)
    for k in range(ROWS):
        keys = mix(keys + rows[:, k])
    return (keys >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS) | np.arange(BANDS, dtype=np.uint64)).astype(np.int64)


def estimate(equal: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard estimates from the share of equal registers, less the accidental ones."""
    balance = 4 * size_a * size_b / (size_a + size_b) ** 2
    chance = COLLISION * balance / (1 << MANTISSA_BITS)
    return (equal - chance) / (1 - chance)


def _floor(percent: int) -> float:
    share = percent / 100
    return share - SLACK * (share * (1 - share) / REGISTERS) ** 0.5


def _named(texts: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_id, node, n_shingles, keys); ``node`` names the shingle set, ``keys`` its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, keys = [], [], []
            for words in by_text(*word_hashes(batch.column(1))):
                items = shingles(words, length)
                sizes.append(len(items))
                nodes.append(int(mix(mix(items).sum(keepdims=True) ^ np.uint64(len(items)))[0].astype(np.int64)) if len(items) else None)
                keys.append(band_keys(registers(items)) if len(items) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "text_id", "node", "n_shingles", "keys"])

    return texts.mapInArrow(run, "doc_id bigint, text_id bigint, node bigint, n_shingles bigint, keys array<bigint>")


def _sets(texts: DataFrame, length: int) -> DataFrame:
    """(node, n_shingles, sketch, items) with the full shingle sets, from (node, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = [shingles(w, length) for w in by_text(*word_hashes(part.column(1)))]
                sizes = [*map(len, sets)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array([registers(x).tobytes() for x in sets], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()),
                                              pa.array(np.concatenate(sets).astype(np.int64)))],
                    ["node", "n_shingles", "sketch", "items"])

    return texts.mapInArrow(run, "node bigint, n_shingles bigint, sketch binary, items array<bigint>")


def _matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _promising(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose estimate comes near the threshold."""
    floor = _floor(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_a, size_b = (np.asarray(batch.column(k), np.float64) for k in (3, 5))
            equal = (_matrix(batch.column(2)) == _matrix(batch.column(4))).mean(axis=1)
            keep = pa.array(estimate(equal, size_a, size_b) >= floor)
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(keep) for k in (0, 1)], ["a", "b"])

    sides = [classes.select(F.col("node").alias(k), F.col("sketch").alias(f"sketch_{k}"), F.col("n_shingles").alias(f"n_{k}"))
             for k in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    return both.select("a", "b", "sketch_a", "n_a", "sketch_b", "n_b").mapInArrow(run, "a bigint, b bigint")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose full sets reach the threshold."""
    for k in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(k), F.col("items").alias(f"items_{k}")), k)
    common = F.size(F.array_intersect("items_a", "items_b"))
    return pairs.select("a", "b", common.alias("common"), (F.size("items_a") + F.size("items_b")).alias("total")).where(
        F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b")


def _with_leaders(members: DataFrame) -> DataFrame:
    """Adds to each (key, node) the key's leader: of its classes, the one that shares bands
    with most others. In a group of edited copies that is the text they were made from."""
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    meets = members.join(sizes, "key").groupBy("node").agg(F.sum("n").alias("meets"))
    first = members.join(meets, "node").groupBy("key").agg(F.max_by("node", F.struct("meets", "node")).alias("first"))
    return members.join(first, "key")


def _merged(parts: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) of ``parts`` after joining components by further links."""
    own = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().join(parts, "node", "left_anti")
    parts = parts.union(own.select("node", F.col("node").alias("component")))
    for k in "ab":
        links = links.join(parts.toDF(k, f"part_{k}"), k)
    joined = connected_components(links.select("part_a", "part_b").distinct(), "part_a", "part_b")
    return parts.join(joined.toDF("component", "_to"), "component", "left").select(
        "node", F.coalesce("_to", "component").alias("component"))


def _cells(members: DataFrame) -> DataFrame:
    """Deals each band's classes into blocks and pairs the blocks.

    The component with most classes in a band is its home. Classes outside it meet
    everything; classes at home only meet those outside. Returns one row per pair of
    blocks, with at most about two blocks of classes.
    """
    counts = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    homes = counts.groupBy("key").agg(
        F.max(F.struct("n", "component")).alias("home"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts")).where(
        "parts > 1").select("key", F.col("home.component").alias("home"),
                            F.ceil(F.col("home.n") / BLOCK).cast("int").alias("at_home"),
                            F.ceil((F.col("n") - F.col("home.n")) / BLOCK).cast("int").alias("outside"))
    rows = members.join(homes, "key").withColumn("is_home", F.col("component") == F.col("home")).withColumn(
        "own", F.pmod(F.xxhash64("node"), F.when(F.col("is_home"), F.col("at_home")).otherwise(F.col("outside"))).cast("int"))
    # Block pairs are (i, j): i outside; j outside from i on, or home as outside + home block.
    as_right = F.transform(F.sequence(F.lit(0), F.when(F.col("is_home"), F.col("outside") - 1).otherwise(F.col("own"))),
                           lambda i: F.struct(i.alias("i"), F.when(F.col("is_home"), F.col("outside") + F.col("own"))
                                              .otherwise(F.col("own")).alias("j"), F.lit(False).alias("left")))
    as_left = F.transform(F.sequence(F.col("own"), F.col("outside") + F.col("at_home") - 1),
                          lambda j: F.struct(F.col("own").alias("i"), j.alias("j"), F.lit(True).alias("left")))
    dealt = rows.select("key", "node", "component", F.explode(
        F.when(F.col("is_home"), as_right).otherwise(F.concat(as_left, as_right))).alias("cell"))
    return dealt.select("key", "cell.i", "cell.j", "cell.left", "node", "component")


def _across(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Promising (a, b) pairs of classes that share a band but no component."""
    floor = _floor(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for k in range(len(batch)):
                band, cell = batch.column(0)[k].as_py() & (1 << BAND_BITS) - 1, batch.column(1)[k].values
                nodes, parts, left, sizes = (np.asarray(cell.field(f)) for f in ("node", "component", "left", "n_shingles"))
                table = _matrix(cell.field("sketch"))
                rows, columns = np.flatnonzero(left), np.flatnonzero(~left)
                for at in range(0, len(rows), 32):
                    own = rows[at:at + 32]
                    i, j = np.nonzero((parts[own][:, None] != parts[columns][None, :])
                                      & (nodes[own][:, None] != nodes[columns][None, :]))
                    i, j = own[i], columns[j]
                    for low in range(0, len(i), 8192):
                        x, y = i[low:low + 8192], j[low:low + 8192]
                        same = table[x] == table[y]
                        near = estimate(same.mean(axis=1), sizes[x].astype(float), sizes[y].astype(float)) >= floor
                        # A pair that shares several bands counts in the first.
                        whole = same[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS).all(axis=2)
                        near &= whole.argmax(axis=1) == band
                        found_a.append(nodes[x[near]])
                        found_b.append(nodes[y[near]])
            a, b = np.concatenate(found_a), np.concatenate(found_b)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    rows = _cells(members).join(classes.select("node", "n_shingles", "sketch"), "node")
    cells = rows.groupBy("key", "i", "j").agg(
        F.collect_list(F.struct("node", "component", "left", "n_shingles", "sketch")).alias("cell"))
    return cells.select("key", "cell").mapInArrow(run, "a bigint, b bigint").distinct()


def _grouped(df: DataFrame, id_column: str, text_column: str, shingle_words: int, percent: int) -> DataFrame:
    """(doc_id, text_id, n_shingles, component_id, part) of every row with an id; ``part`` names
    the component itself, as two components can have the same least id. It is null without shingles."""
    ensure_checkpoint_dir(df.sparkSession)
    texts = df.where(df[id_column].isNotNull()).select(df[id_column].cast("bigint").alias("doc_id"),
                                                       df[text_column].alias("text"),
                                                       F.xxhash64(df[text_column]).alias("text_id"))
    documents = _named(texts, shingle_words).checkpoint()
    groups = documents.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_id")).alias("first")).select("node", "first.*")

    dealt = documents.select("node", F.explode("keys").alias("key"))
    shared = dealt.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = _with_leaders(dealt.join(shared.select("key"), "key").distinct().checkpoint()).checkpoint()

    wanted = members.select("node").distinct().join(groups, "node")
    own = texts.join(wanted, ["doc_id", "text_id"]).select("node", "text", "doc_id", "text_id").dropDuplicates(["doc_id", "text_id"])
    classes = _sets(own.select("node", "text"), shingle_words).checkpoint()
    pairs = members.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = _linked(_promising(pairs, classes, percent), classes, percent).checkpoint()
    parts = connected_components(links, "a", "b")
    placed = members.where("node != first").join(parts, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    more = _linked(_across(placed, classes, percent), classes, percent).checkpoint()
    parts = _merged(parts, more).checkpoint()

    least = parts.join(groups, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    joined = parts.join(least, "component").select("node", "component_id", "component")
    named = groups.join(joined, "node", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("component", "node").alias("part"))
    return documents.select("doc_id", "text_id", "node", "n_shingles").join(named, "node", "left").select(
        "doc_id", "text_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "part")


def near_duplicate_groups(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                          percent: int = 80) -> DataFrame:
    """Groups documents linked by ``100 * intersection >= percent * union`` of their sets
    of ``shingle_words``-word shingles (white-space words, A-Z lower-cased).

    Returns per row with an id: ``doc_id``, ``n_shingles``, ``component_id`` (the least
    id reachable over links) and ``kept`` (whether that is the row's own id). Null
    texts and texts without words have no shingles and are linked with nothing; rows
    with a null id are left out; different texts that share an id are documents of their
    own. Shingle sets are compared by 64-bit hashes.
    """
    return _grouped(df, id_column, text_column, shingle_words, percent).select(
        "doc_id", "n_shingles", "component_id", (F.col("component_id") == F.col("doc_id")).alias("kept"))


def keep_one_of_each(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                     percent: int = 80) -> DataFrame:
    """``df`` with one row per group of near-duplicates: the one with the least id.
    Rows with a null id stay, as do null texts and those without words; of rows equal in id
    and text, one stays. Different texts that share an id are documents of their own."""
    groups = _grouped(df, id_column, text_column, shingle_words, percent)
    first = groups.groupBy(F.coalesce("part", F.xxhash64("doc_id", "text_id"))).agg(F.min(F.struct("doc_id", "text_id")).alias("first"))
    document = F.struct(F.col(id_column).cast("bigint").alias("doc_id"), F.xxhash64(text_column).alias("text_id"))
    # As a struct beside the whole row, so that no column of ``df`` can clash.
    rows = df.where(df[id_column].isNotNull()).select(document.alias("document"), F.struct(*df.columns).alias("row"))
    one = rows.join(first, F.col("document") == F.col("first")).dropDuplicates(["document"]).select("row.*")
    return one.unionByName(df.where(df[id_column].isNull()))
