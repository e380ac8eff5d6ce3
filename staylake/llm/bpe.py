"""Byte-pair encoding and decoding of whole text columns.

A text is cut into words as the vocabulary's own split pattern says, and each
distinct word is encoded once. The distinct words form a trie; sorted, they are
that trie in depth-first order, since neighbours share the path of their common
prefix. The walk keeps, for every character on the current path, the last token
of that prefix's encoding. The encoding of a prefix ends in exactly one token
that may follow the last token of what stands before it, so one more character
needs only the states above it, and shared prefixes are worked out once.

Vocabulary files are the JSON files of the ``tokenizers`` library; results equal
``Tokenizer.encode(text, add_special_tokens=False)`` and
``Tokenizer.decode(ids, skip_special_tokens=False)``.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from staylake.llm.hashing import SpanHash

# Characters handled at a time, and words whose encodings are remembered: both
# bound a task's memory whatever the corpus.
SLICE_CHARS = 1_000_000
KNOWN_WORDS = 600_000
KNOWN_PAIRS = 400_000

LETTER, NUMBER, SPACE, OTHER, END = 0, 1, 2, 3, 4
# Code points of Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]
# Endings that the split patterns keep as words of their own after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def _char_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def _byte_letters() -> dict[str, int]:
    """Printable stand-ins that vocabulary files use for the 256 byte values:
    visible Latin-1 characters stand for themselves, the others for 256 onwards."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def spread(at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of many ranges, given by start and length, end to end."""
    ends = np.cumsum(lengths)
    return np.repeat(at - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class KnownWords:
    """Encodings of words by the words' hashes, looked up for a whole slice of text at once.

    Entries are numbered from 1; an open-addressed table holds the number for each hash.
    When it grows beyond ``KNOWN_WORDS``, the half that was used most stays.
    """

    def __init__(self):
        self.names, self.at, self.size, self.uses = (np.zeros(1, t) for t in (np.uint64, np.int64, np.int64, np.int64))
        self.tokens = np.zeros(0, np.uint32)
        self._number(1 << 16)

    def _number(self, slots: int) -> None:
        self.slots, self.shift = np.zeros(slots, np.int32), np.uint64(65 - slots.bit_length())
        self._place(np.arange(1, len(self.names)))

    def _place(self, entries: np.ndarray) -> None:
        at = (self.names[entries] >> self.shift).astype(np.int64)
        while len(entries):
            free = self.slots[at] == 0
            self.slots[at[free]] = entries[free]
            left = self.slots[at] != entries  # taken by another word
            entries, at = entries[left], (at[left] + 1) & (len(self.slots) - 1)

    def find(self, names: np.ndarray) -> np.ndarray:
        """Entry numbers of the words with these hashes, 0 for unknown ones."""
        at = (names >> self.shift).astype(np.int64)
        found = self.slots[at]
        wrong = np.flatnonzero((self.names[found] != names) & (found != 0))
        at = at[wrong]
        while len(wrong):
            at = (at + 1) & (len(self.slots) - 1)
            found[wrong] = self.slots[at]
            still = (self.names[found[wrong]] != names[wrong]) & (found[wrong] != 0)
            wrong, at = wrong[still], at[still]
        return found

    def add(self, names: np.ndarray, encoded: list[tuple[int, ...]]) -> None:
        """Adds words that are not known yet. Numbers of others stay as they are."""
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        first = len(self.names)
        self.at = np.append(self.at, len(self.tokens) + np.cumsum(size) - size)
        self.tokens = np.append(self.tokens, np.fromiter(chain.from_iterable(encoded), np.uint32, int(size.sum())))
        self.names, self.size = np.append(self.names, names), np.append(self.size, size)
        self.uses = np.append(self.uses, np.zeros(len(names), np.int64))
        if 2 * len(self.names) > len(self.slots):
            self._number(1 << (4 * len(self.names)).bit_length() - 1)
        else:
            self._place(np.arange(first, len(self.names)))

    def forget(self) -> None:
        """Drops the words used least once there are too many. Changes the numbers."""
        if len(self.names) <= KNOWN_WORDS:
            return
        kept = np.sort(np.argpartition(-self.uses[1:], KNOWN_WORDS // 2)[:KNOWN_WORDS // 2]) + 1
        kept = np.append(0, kept)
        self.tokens = self.tokens[spread(self.at[kept], self.size[kept])]
        self.names, self.size, self.uses = self.names[kept], self.size[kept], self.uses[kept] // 2
        self.at = np.cumsum(self.size) - self.size
        self._number(len(self.slots))


class BpeCodec:
    """Encoder and decoder for one vocabulary file (given as its JSON text)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.word_end = model.get("end_of_word_suffix") or ""
        # With word ends, text is lower-cased and white space is not kept.
        self.folds = spec["normalizer"] is not None
        letters = _byte_letters()
        ends = self.word_end

        def atoms(token: str) -> str:
            """A token as one character per byte; +256 marks a byte that ends a word."""
            if ends and token.endswith(ends):
                token = token[: -len(ends)]
                return "".join(chr(letters[c]) for c in token[:-1]) + chr(letters[token[-1]] + 256)
            return "".join(chr(letters[c]) for c in token)

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {t: i for t, i in model["vocab"].items() if t not in self.special}
        self.token_of = {atoms(t): i for t, i in ids.items()}
        # The longest token that ends in these two characters.
        self.reach: dict[str, int] = {}
        for t in self.token_of:
            self.reach[t[-2:]] = max(self.reach.get(t[-2:], 1), len(t))
        size = max([*ids.values(), *self.special.values()]) + 1
        self.rank, self.left, self.right = [-1] * size, [0] * size, [0] * size
        self.merge_rank: dict[int, int] = {}
        for r, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            x, y, t = ids[a], ids[b], ids[a + b]
            self.rank[t], self.left[t], self.right[t] = r, x, y
            self.merge_rank[x << 32 | y] = r
        self.bytes_of = [b""] * size
        for t, i in self.token_of.items():
            self.bytes_of[i] = bytes(ord(c) & 255 for c in t) + (b" " if ends and ord(t[-1]) > 255 else b"")
        for t, i in self.special.items():
            self.bytes_of[i] = t.encode()
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.classes = _char_classes()
        self.spans = SpanHash(0x110000)
        self.known = KnownWords()
        self.fits: dict[int, bool] = {}

    # -- one word -----------------------------------------------------------

    def _may_follow(self, a: int, b: int) -> bool:
        """Whether ``b`` may stand after ``a``: no merge across their border comes
        before the merges that made them. Undoes those merges from the latest."""
        key = a << 32 | b
        found = self.fits.get(key)
        if found is not None:
            return found
        rank, limit, fits = self.rank, 1 << 62, True
        while True:
            if self.merge_rank.get(a << 32 | b, limit) < limit:
                fits = False
                break
            if rank[a] > rank[b]:
                limit, a = rank[a], self.right[a]
            elif rank[b] >= 0:  # equal pairs merge from the left, so a tie goes to the border
                limit, b = rank[b] + 1, self.left[b]
            else:
                break
        if len(self.fits) >= KNOWN_PAIRS:
            self.fits.clear()
        self.fits[key] = fits
        return fits

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, tuple[int, ...]]]:
        """Each distinct word (one character per byte) with its tokens, in trie order."""
        token_of, reach, may_follow = self.token_of.get, self.reach.get, self._may_follow
        last, size = [0], [0]  # per character on the path: the prefix's last token and its length
        before = ""
        for word in sorted(set(words)):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], size[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - reach(word[max(0, end - 2):end], 1)), end):
                    token = token_of(word[start:end])
                    if token is not None and (not start or may_follow(last[start], token)):
                        break
                last.append(token)
                size.append(end - start)
            tokens, at = [], len(word)
            while at:
                tokens.append(last[at])
                at -= size[at]
            before = word
            yield word, tuple(tokens[::-1])

    # -- whole texts --------------------------------------------------------

    def _word_starts(self, points: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """Where words begin, by the vocabulary's split pattern."""
        starts = np.empty(len(kind), bool)
        starts[0] = True
        np.not_equal(kind[1:], kind[:-1], out=starts[1:])
        gap_end = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & (kind[1:] != END))
        joined = np.zeros(0, np.int64)
        if not self.folds:  # the last white space before a word is a word itself, or a space joined to what follows
            starts[gap_end] = True
            joined = gap_end[points[gap_end] == 0x20] + 1
            starts[joined] = False
        else:
            starts[kind == NUMBER] = True
        quote = np.flatnonzero((points[:-1] == 0x27) & starts[:-1] & (kind[1:] == LETTER))
        for i in quote.tolist():
            after = "".join(map(chr, points[i + 1:i + 3].tolist()))
            ending = next((e for e in ENDINGS if after.startswith(e)), None)
            if ending:
                starts[i + 1] = False
                if kind[i + 1 + len(ending)] == LETTER:
                    starts[i + 1 + len(ending)] = True
        return np.flatnonzero(starts)

    def _encode_slice(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of some texts, end to end, and how many each has."""
        joined = "\0".join(texts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kind = self.classes[points]
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        kind[ends] = END
        begin = self._word_starts(points, kind)
        stop = np.append(begin[1:], len(points))
        real = kind[begin] != END
        if self.folds:
            real &= kind[begin] != SPACE
        begin, stop = begin[real], stop[real]
        names, known = self.spans(points, begin, stop), self.known
        known.forget()
        words = known.find(names)
        unknown = np.flatnonzero(words == 0)
        if len(unknown):
            fresh, first = np.unique(names[unknown], return_index=True)
            first = unknown[first]
            new = {}
            for name, start, end in zip(fresh.tolist(), begin[first].tolist(), stop[first].tolist()):
                word = joined[start:end].encode("utf-8", "surrogatepass").decode("latin-1")
                new[word[:-1] + chr(ord(word[-1]) + 256) if self.word_end else word] = name
            encoded = [*self.encode_words(new)]
            known.add(np.array([new[word] for word, _ in encoded], np.uint64), [tokens for _, tokens in encoded])
            words[unknown] = known.find(names[unknown])
        known.uses += np.bincount(words, minlength=len(known.uses))
        lengths = known.size[words]
        total = np.append(0, np.cumsum(lengths))
        return known.tokens[spread(known.at[words], lengths)], np.diff(total[np.searchsorted(begin, ends)], prepend=0)

    def _fold(self, text: str) -> str:
        # A capital sigma folds alike at a word's end and within it.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower() if self.folds else text

    def _pieces(self, text: str) -> Iterator[str]:
        """A text in order: control tokens alone, the rest cut where a single space
        stands between words once a piece is long enough."""
        parts = self.special_pattern.split(text) if self.special_pattern and "<|" in text else [text]
        for k, part in enumerate(parts):
            if k % 2:
                yield part
                continue
            part, at = self._fold(part), 0
            while len(part) - at > SLICE_CHARS:
                cut = re.compile(r"(?<=[^\W_]) (?=[^\W_])").search(part, at + SLICE_CHARS)
                if cut is None:
                    break
                yield part[at:cut.start()]
                at = cut.start()
            if len(parts) == 1 or part[at:]:
                yield part[at:]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text, in order (an empty array for null or empty)."""
        waiting: list[tuple[str, bool]] = []  # a piece, and whether it ends its text
        size, head = 0, []

        def flush() -> Iterator[np.ndarray]:
            plain = [p for p, _ in waiting if p not in self.special]
            tokens, counts = self._encode_slice(plain) if plain else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
            own = iter(np.split(tokens, np.cumsum(counts)[:-1])) if plain else iter(())
            for piece, ends in waiting:
                head.append(np.array([self.special[piece]], np.uint32) if piece in self.special else next(own))
                if ends:
                    yield head[0] if len(head) == 1 else np.concatenate(head)
                    head.clear()
            waiting.clear()

        for text in texts:
            pieces = [*self._pieces(text or "")] or [""]
            for k, piece in enumerate(pieces):
                waiting.append((piece, k == len(pieces) - 1))
                size += len(piece) + 1
                if size >= SLICE_CHARS:
                    yield from flush()
                    size = 0
        yield from flush()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some tokens; bytes that are not UTF-8 become U+FFFD."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[:-1] if self.word_end and text.endswith(" ") else text


class LibraryWordCodec(BpeCodec):
    """The same codec with each distinct word encoded by the ``tokenizers`` library. Takes a
    third of the time where most words are new."""

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        self.model = Tokenizer.from_str(vocabulary).model
        self.letters = {b + end: letter for letter, b in _byte_letters().items() for end in (0, 256)}

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, tuple[int, ...]]]:
        for word in words:
            yield word, tuple([t.id for t in self.model.tokenize(word.translate(self.letters))])


_codecs: dict[tuple[type, str], BpeCodec] = {}


def codec_for(vocabulary: str, kind: type[BpeCodec] = BpeCodec) -> BpeCodec:
    """The codec of a vocabulary's JSON text, kept for a Python worker's later tasks."""
    key = kind, hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _codecs:
        _codecs[key] = kind(vocabulary)
    return _codecs[key]


def read_vocabulary(path: str) -> str:
    """A vocabulary file's JSON text, read where the job is started."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_column(df: DataFrame, vocabulary_path: str, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``id_column`` and ``tokens`` (array of int) for every row.

    Null and empty texts have no tokens. Rows keep their number and order; other
    columns, whatever their names, take no part. No shuffle.
    """
    source = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(source.value)
        for batch in batches:
            done = [*codec.encode(t.as_py() for t in batch.column(1))]
            offsets = np.cumsum([0, *map(len, done)])
            flat = np.concatenate(done or [np.zeros(0, np.uint32)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))],
                ["id", "tokens"])

    kind = df.schema[id_column].dataType.simpleString()
    return df.select(df[id_column].alias("id"), df[text_column].alias("text")).mapInArrow(
        run, f"id {kind}, tokens array<int>").withColumnRenamed("id", id_column)


def round_trip_digests(df: DataFrame, vocabulary_path: str, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Encodes every text and decodes its tokens again, keeping digests of both.

    Returns per row ``id_column``, ``n_tokens``, ``ids_sha256`` (hex digest of the
    decimal ids joined by commas) and ``decoded_sha256`` (of the decoded text in
    UTF-8). Null texts count as empty. Equal to digesting ``encode_column`` row by
    row, without passing the tokens on.
    """
    source = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(source.value)
        decimal = np.array([f"{i}," for i in range(len(codec.bytes_of))], object)
        spelled = np.array(codec.bytes_of, object)
        for batch in batches:
            counts, ids, decoded = [], [], []
            for tokens in codec.encode(t.as_py() for t in batch.column(1)):
                counts.append(len(tokens))
                ids.append(hashlib.sha256("".join(decimal[tokens].tolist())[:-1].encode()).hexdigest())
                text = b"".join(spelled[tokens].tolist()).decode("utf-8", "replace")
                decoded.append(hashlib.sha256(text.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string())], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = df.schema[id_column].dataType.simpleString()
    return df.select(df[id_column].alias("id"), df[text_column].alias("text")).mapInArrow(
        run, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_column)
