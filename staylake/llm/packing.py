"""Packs documents into training windows next to their lexical neighbours.

Documents are dealt to shards by content: they are ordered by a min-hash of their
telling terms, and the order is cut into shards of like size. So documents that share
such terms mostly meet in one shard, however many shards there are, and copies are
only parted where a cut falls among them. Each shard has a BM25 inverted index over
token ids, with document frequencies of the whole corpus. A seed document opens a
window; the unused documents that score best against it fill the window in turn.
The one that does not fit whole is cut, and its rest opens the next window as the
new seed. So every token is used once, and only a shard's last window is padded.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.bpe import LibraryWordCodec, codec_for, read_vocabulary, spread
from staylake.llm.hashing import mix
from staylake.sources.tables import new_run_dir

# Documents sampled for each shard to find where to cut.
SAMPLED_PER_SHARD = 200
# Tokens whose terms are counted at a time, to bound a task's memory.
COUNTED_TOKENS = 1_000_000


@dataclass(frozen=True)
class Packing:
    window: int = 2048
    end_id: int = 1  # stands after every document
    shard_documents: int = 4000
    k1: float = 1.2
    b: float = 0.75


def _encoded(df: DataFrame, vocabulary: str, end_id: int, kind: str) -> DataFrame:
    """(doc_id, tokens): token ids with the end id, as little-endian binary."""
    source = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(source.value, LibraryWordCodec)
        for batch in batches:
            tokens = [np.append(t, end_id).astype(kind).tobytes() for t in codec.encode(t.as_py() for t in batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.binary())], ["doc_id", "tokens"])

    return df.select(df["doc_id"].cast("bigint").alias("doc_id"), df["text"]).mapInArrow(run, "doc_id bigint, tokens binary")


def term_counts(tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For documents given end to end: (document, token id, how often), in this order."""
    keys = np.repeat(np.arange(len(sizes), dtype=np.uint64) << np.uint64(32), sizes) | tokens.astype(np.uint64)
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    own = keys[first]
    return ((own >> np.uint64(32)).astype(np.int64), (own & np.uint64(0xFFFFFFFF)).astype(np.int64),
            np.diff(first, append=len(keys)))


def _slices(column: pa.Array, kind: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The tokens of a binary column end to end, and their number in each row, a slice at a time."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    ends, data, at = ends.astype(np.int64), column.buffers()[2], 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + COUNTED_TOKENS * np.dtype(kind).itemsize)))
        to = min(to, len(column))
        sizes = np.diff(ends[at:to + 1]) // np.dtype(kind).itemsize
        yield np.frombuffer(data, kind, int(sizes.sum()), int(ends[at])), sizes
        at = to


def _document_frequencies(encoded: DataFrame, kind: str) -> DataFrame:
    """(token, documents, tokens): in how many documents each token id occurs; the row
    of token -1 counts all documents and all tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents, total = np.zeros(0, np.int64), 0, 0
        for batch in batches:
            for tokens, sizes in _slices(batch.column(0), kind):
                own = np.bincount(term_counts(tokens, sizes)[1], minlength=len(found))
                own[:len(found)] += found
                found, documents, total = own, documents + len(sizes), total + len(tokens)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(found[used], documents)),
                                          pa.array(np.append(np.zeros(len(used), np.int64), total))],
                                         ["token", "documents", "tokens"])

    counts = encoded.select("tokens").mapInArrow(run, "token bigint, documents bigint, tokens bigint")
    return counts.groupBy("token").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def term_weights(own: np.ndarray, often: np.ndarray, length: np.ndarray, idf: np.ndarray, mean_tokens: float, packing: Packing) -> np.ndarray:
    """BM25 weights of terms in documents of these lengths."""
    norm = packing.k1 * (1 - packing.b + packing.b * length / mean_tokens)
    return idf[own] * often * (packing.k1 + 1) / (often + norm)


class ContentOrder:
    """Places documents in an order in which those that share telling terms are close.

    A place is made of the document's first three terms in a random order that favours
    heavy ones (a weighted min-hash), 16 bits each, and 16 bits of its id. The id lets a
    group of copies that is larger than a shard be cut.
    """

    TERMS = 3

    def __init__(self, idf: np.ndarray, mean_tokens: float, packing: Packing):
        self.idf, self.mean_tokens, self.packing = idf, mean_tokens, packing
        hashes = mix(np.arange(1, len(idf) + 1, dtype=np.uint64))
        self.draws = -np.log(((hashes >> np.uint64(11)).astype(float) + 0.5) / (1 << 53))
        self.names = mix(hashes) >> np.uint64(48)

    def places(self, doc_ids: list[int | None], tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """A bigint for each of some documents, given end to end."""
        document, own, often = term_counts(tokens, sizes)
        ranks = self.draws[own] / term_weights(own, often, sizes[document], self.idf, self.mean_tokens, self.packing) ** 2
        begin = np.searchsorted(document, np.arange(len(sizes)))
        place = np.zeros(len(sizes), np.uint64)
        for _ in range(self.TERMS):
            least = np.minimum.reduceat(ranks, begin)
            chosen = np.flatnonzero((ranks == least[document]) & np.isfinite(ranks))
            which, first = np.unique(document[chosen], return_index=True)
            names = np.zeros(len(sizes), np.uint64)
            names[which] = self.names[own[chosen[first]]]
            place = place << np.uint64(16) | names
            ranks[chosen[first]] = np.inf
        ids = np.array([zlib.crc32(str(i).encode()) >> 16 for i in doc_ids], np.uint64)
        return ((place << np.uint64(16) | ids) ^ np.uint64(1 << 63)).view(np.int64)


class LexicalIndex:
    """BM25 over the token ids of one shard's documents.

    Terms that more than one document in ``DENSE`` has are kept as rows of weights for all
    documents, which add up faster than lists. Their part of all scores is one matrix product,
    or one product a seed where a shard is so large that the matrix would not fit.
    """

    DENSE = 8
    WHOLE = 8192

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_tokens: float, packing: Packing):
        self.idf, self.packing, self.size = idf, packing, len(documents)
        sizes = np.fromiter(map(len, documents), np.int64, len(documents))
        numbers, terms, often = term_counts(np.concatenate(documents), sizes)
        weights = term_weights(terms, often, sizes[numbers], idf, mean_tokens, packing)
        order = np.argsort(terms, kind="stable")
        self.numbers, self.weights = numbers[order], weights[order]
        documents_with = np.bincount(terms, minlength=len(idf))
        self.ends = np.cumsum(documents_with)
        frequent = np.flatnonzero(documents_with * self.DENSE > self.size)
        row = np.full(len(idf), -1)
        row[frequent] = np.arange(len(frequent))
        asked = terms != packing.end_id
        dense, rare = row[terms] >= 0, asked & (row[terms] < 0)
        self.dense = np.zeros((len(frequent), self.size), np.float32)
        self.dense[row[terms[dense]], numbers[dense]] = weights[dense]
        self.asks = np.zeros((self.size, len(frequent)), np.float32)
        self.asks[numbers[dense & asked], row[terms[dense & asked]]] = 1
        self.shared = self.asks @ self.dense if self.size <= self.WHOLE else None
        self.rare = np.split(terms[rare], np.searchsorted(numbers[rare], np.arange(1, self.size)))

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a term with the seed, best first, scored with all its terms."""
        scores = self.asks[seed] @ self.dense if self.shared is None else self.shared[seed]
        rare = self.rare[seed]
        if len(rare):
            begin = np.where(rare > 0, self.ends[rare - 1], 0)
            at = spread(begin, self.ends[rare] - begin)
            scores = scores + np.bincount(self.numbers[at], self.weights[at], self.size)
        found = np.flatnonzero((scores > 0) & unused)
        # Score and number in one integer: equal scores stay in order.
        bits = self.size.bit_length()
        keys = (scores[found] * -(1 << 20)).astype(np.int64) << bits | found
        keys.sort()
        return keys & ((1 << bits) - 1)


def plan_windows(index: LexicalIndex, sizes: list[int], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Cuts documents into windows: (document, start, length, sequence, offset)."""
    unused = np.ones(len(sizes), bool)
    sequence, offset = 0, 0
    waiting, at = iter(()), 0
    seed = None
    while True:
        chosen = next((k for k in waiting if unused[k]), None)
        if chosen is None:  # no neighbour left: the next unused document
            while at < len(sizes) and not unused[at]:
                at += 1
            if at == len(sizes):
                return
            chosen = seed = at
            waiting = None
        unused[chosen] = False
        start = 0
        while start < sizes[chosen]:
            if offset == window:
                sequence, offset = sequence + 1, 0
                seed, waiting = chosen, None  # what opens a window is its seed
            length = min(window - offset, sizes[chosen] - start)
            yield chosen, start, length, sequence, offset
            start, offset = start + length, offset + length
        if waiting is None:
            waiting = iter(index.neighbours(seed, unused).tolist()) if offset < window else iter(())


def _dealt(encoded: DataFrame, kind: str, documents: int, order: ContentOrder) -> DataFrame:
    """``encoded`` with the shard of each document. Cuts between shards come from the places
    of a sample that depends on the rows alone, so they are the same in every run."""
    shards = max(1, -(-documents // order.packing.shard_documents))
    if shards == 1:
        return encoded.select(F.lit(0).cast("bigint").alias("shard"), "doc_id", "tokens")
    sent = encoded.sparkSession.sparkContext.broadcast(order)

    def places(batch: pa.RecordBatch) -> np.ndarray:
        ids, found, at = batch.column(0).to_pylist(), [np.zeros(0, np.int64)], 0
        for tokens, sizes in _slices(batch.column(1), kind):
            found.append(sent.value.places(ids[at:at + len(sizes)], tokens, sizes))
            at += len(sizes)
        return np.concatenate(found)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(places(batch))], ["place"])

    every = max(1, documents // (shards * SAMPLED_PER_SHARD))
    sample = encoded.where(F.pmod(F.xxhash64("doc_id", F.crc32("tokens")), F.lit(every)) == 0)
    found = sample.mapInArrow(sampled, "place bigint").groupBy("place").count().orderBy("place").toArrow()
    upto = np.cumsum(np.asarray(found["count"]))
    wanted = np.arange(1, shards) * (upto[-1] if len(upto) else 0) / shards
    cuts = np.asarray(found["place"])[np.searchsorted(upto, wanted)] if len(upto) else np.zeros(0, np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = pa.array(np.searchsorted(cuts, places(batch)), pa.int64())
            yield pa.RecordBatch.from_arrays([shard, *batch.columns], ["shard", "doc_id", "tokens"])

    return encoded.mapInArrow(deal, "shard bigint, doc_id bigint, tokens binary")


def pack_documents(df: DataFrame, vocabulary_path: str, packing: Packing = Packing(), with_tokens: bool = False) -> DataFrame:
    """Packs every row of ``df`` (doc_id, text) into sequences of at most ``packing.window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and, if asked for,
    ``tokens``. A null or empty text is the end id alone. Rows that repeat or lack an id
    are packed like others; other columns take no part. The encoded corpus is stored once
    in the shared folder.
    """
    spark = df.sparkSession
    vocabulary = read_vocabulary(vocabulary_path)
    kind = "<u2" if max(json.loads(vocabulary)["model"]["vocab"].values()) < (1 << 16) - 2 else "<u4"
    path = new_run_dir(spark, "encoded_documents")
    _encoded(df, vocabulary, packing.end_id, kind).write.option("compression", "zstd").parquet(path)
    encoded = spark.read.schema("doc_id bigint, tokens binary").parquet(path)

    counts = {r.token: (r.documents, r.tokens) for r in _document_frequencies(encoded, kind).collect()}
    documents, total = counts.pop(-1, (0, 0))
    found = np.zeros(max(counts, default=0) + 1)
    for token, (often, _) in counts.items():
        found[token] = often
    idf = np.log1p((documents - found + 0.5) / (found + 0.5))
    mean_tokens = total / max(documents, 1)
    sent = spark.sparkContext.broadcast((idf, mean_tokens))

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = ", ".join(f"{n} bigint" for n in names) + ", tokens array<int>" * with_tokens

    def pack(shard: int, ids: list, documents: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        index = LexicalIndex(documents, *sent.value, packing)
        rows, pieces = [], []
        for k, start, length, sequence, offset in plan_windows(index, [*map(len, documents)], packing.window):
            piece = documents[k][start:start + length]
            rows.append((ids[k], start, length, zlib.crc32(piece.astype("<u4").tobytes()), len(documents[k]),
                         (shard << 32) + sequence, offset))
            if with_tokens:
                pieces.append(piece.astype(np.int32))
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
        if with_tokens:
            ends = pa.array(np.cumsum([0, *map(len, pieces)]), pa.int32())
            columns.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(pieces))))
        yield pa.RecordBatch.from_arrays(columns, names + ["tokens"] * with_tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, documents = None, [], []
        for batch in batches:
            for shard, doc_id, tokens in zip(*(c for c in batch.columns)):
                if shard.as_py() != current:
                    if documents:
                        yield from pack(current, ids, documents)
                    current, ids, documents = shard.as_py(), [], []
                ids.append(doc_id.as_py())
                documents.append(np.frombuffer(tokens.as_py(), kind))
        if documents:
            yield from pack(current, ids, documents)

    dealt = _dealt(encoded, kind, documents, ContentOrder(idf, mean_tokens, packing))
    return dealt.repartition("shard").sortWithinPartitions("shard", "doc_id").mapInArrow(run, schema)
