"""Groups spelling variants: words one edit apart, each with its most frequent near word.

One edit leaves the first or the last letters of a word as they are. So words are looked
up in two kinds of sorted lists: as they are, among words with the same beginning, and
reversed, among words with the same end. Lists are scanned by dynamic programming. The
neighbours in a sorted list share their first letters, and with them the rows of the edit
matrix: a row is worked out once for each range of entries that share its letters. Where
every cell of a row exceeds one edit, the whole range is skipped.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.graph import chain_ends
from staylake.sources.tables import ensure_checkpoint_dir

LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LIST_WORDS = 20_000  # in a list at most, about; longer ones are split
LOOKED_UP = 4096  # words at a time


def words_of(texts: DataFrame, min_letters: int = 6, text_column: str = "text") -> DataFrame:
    """``texts`` with a row for each whole run of at least ``min_letters`` letters, as ``word``
    with A-Z lower-cased, in place of the text. Null texts and those without words have no rows."""
    runs = F.explode(F.regexp_extract_all(text_column, F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0)))
    others = [F.col(c) for c in texts.columns if c not in (text_column, "word")]
    return texts.select(*others, runs.alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


class _Letters:
    """The code points of many words, end to end."""

    def __init__(self, words: list[str]):
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.length) - self.length
        self.points = np.frombuffer(("".join(words) + "\0").encode("utf-32-le"), np.int32)

    def at(self, words: np.ndarray, place: int) -> np.ndarray:
        """The letter at ``place`` of each of ``words``, 0 where there is none."""
        inside = (self.length[words] > place) & (place >= 0)
        return np.where(inside, self.points[np.where(inside, self.start[words] + place, 0)], 0)


class SortedLists:
    """Sorted lists of different words, end to end; ``lists`` numbers each word's list."""

    def __init__(self, words: list[str], lists: np.ndarray):
        self.letters = _Letters(words)
        # How many letters each entry shares with the one before; -1 begins a list, or ends the last.
        self.shared = np.full(len(words) + 1, -1)
        at, depth = np.flatnonzero(lists[1:] == lists[:-1]) + 1, 0
        while len(at):
            self.shared[at] = depth
            letter = self.letters.at(at, depth)
            at = at[(letter == self.letters.at(at - 1, depth)) & (letter != 0)]
            depth += 1
        self.first = np.flatnonzero(self.shared == -1)

    def one_edit_apart(self, words: list[str], lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, entry) one inserted, deleted or replaced letter apart, for
        words each looked up in the list of that number.

        A range of entries that share ``depth`` letters has one row of the edit matrix for each
        word. Only the cells next to the diagonal can hold one edit: those for the first
        depth - 1, depth and depth + 1 letters of the word.
        """
        asked, word = _Letters(words), np.arange(len(words))
        low, high = self.first[lists], self.first[lists + 1]
        less, same, more = (np.full(len(words), edits, np.int8) for edits in (2, 0, 1))
        found, depth = [(word[:0], low[:0])], 0
        while len(word):
            # Each range falls into the ranges that share one letter more.
            begins = np.flatnonzero(self.shared <= depth)
            at, counts = np.searchsorted(begins, low), np.searchsorted(begins, high) - np.searchsorted(begins, low)
            of = np.repeat(np.arange(len(word)), counts)
            at = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts - at, counts)
            low, high = begins[at], begins[at + 1]
            word, less, same, more = word[of], less[of], same[of], more[of]
            ends = self.letters.length[low] == depth  # an entry without further letters
            for cell, off in ((less, -1), (same, 0), (more, 1)):
                hit = np.flatnonzero(ends & (cell == 1))
                hit = hit[asked.length[word[hit]] == depth + off]
                found.append((word[hit], low[hit]))
            letter = self.letters.at(low, depth)
            left = np.minimum(less + (asked.at(word, depth - 1) != letter), same + 1)
            middle = np.minimum(np.minimum(same + (asked.at(word, depth) != letter), more + 1), left + 1)
            right = np.minimum(more + (asked.at(word, depth + 1) != letter), middle + 1)
            on = np.flatnonzero(~ends & (np.minimum(np.minimum(left, middle), right) <= 1))
            word, low, high = word[on], low[on], high[on]
            less, same, more = (np.minimum(row[on], 2).astype(np.int8) for row in (left, middle, right))
            depth += 1
        return tuple(np.concatenate(side) for side in zip(*found))


def _looked_up(asked: pa.Array, held: pa.Array, half: int) -> Iterator[tuple[str, int, int, str]]:
    """(word, n_near, -n, near) for the words of each row of ``asked`` in the same row's list."""
    lists, numbers = held.flatten(), np.repeat(np.arange(len(held)), np.asarray(held.value_lengths()))
    entries, turned = lists.field("entry").to_pylist(), np.asarray(lists.field("turned"))
    counts = np.asarray(lists.field("n"))
    table = SortedLists(entries, numbers)
    words = asked.flatten().field("entry").to_pylist()
    own = np.repeat(np.arange(len(asked)), np.asarray(asked.value_lengths()))
    for begin in range(0, len(words), LOOKED_UP):
        some = words[begin:begin + LOOKED_UP]
        best: dict[int, tuple[int, int, str]] = {}
        for at, entry in zip(*(side.tolist() for side in table.one_edit_apart(some, own[begin:begin + LOOKED_UP]))):
            near = entries[entry]
            if turned[entry]:
                if near[:-half - 1:-1] == some[at][:-half - 1:-1]:
                    continue  # these begin alike too and have met in the other list
                near = near[::-1]
            n, less, other = best.get(at, (0, 0, ""))
            best[at] = (n + 1, *min((less, other), (-int(counts[entry]), near)))
        for at, (n, less, near) in best.items():
            yield some[at][::-1] if turned[table.first[own[begin + at]]] else some[at], n, less, near


def _near_words(vocabulary: DataFrame, half: int) -> DataFrame:
    """(word, n_near, best) of each list that ``word`` was looked up in; ``best`` is the most
    frequent near word there, as (-n, word). Lists hold words that share ``half`` letters."""
    turned = F.explode(F.array(F.struct(F.lit(False).alias("turned"), F.col("word").alias("entry")),
                               F.struct(F.lit(True).alias("turned"), F.reverse("word").alias("entry"))))
    entries = vocabulary.select("n", turned.alias("e")).select(
        "n", "e.turned", "e.entry", F.substring("e.entry", 1, half).alias("start"))
    keys = ["turned", "start"]
    # A list that is too long is split, and so are the words looked up in it: each pair meets once.
    parts = entries.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")).where("size > 1").select(
        *keys, F.ceil(F.col("size") / LIST_WORDS).cast("int").alias("parts"))
    dealt = entries.join(parts, keys).withColumn("own", F.pmod(F.xxhash64("entry"), F.col("parts")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))

    def side(name: str, own: str, other: str) -> DataFrame:
        spread = dealt.withColumn("every", every).withColumnsRenamed({"own": own, "every": other})
        return spread.groupBy(*keys, "asked_part", "list_part").agg(
            F.sort_array(F.collect_list(F.struct("entry", "turned", "n"))).alias(name))

    lists = side("asked", "asked_part", "list_part").join(
        side("held", "list_part", "asked_part"), [*keys, "asked_part", "list_part"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Short lists are scanned together, as many as make up a long one.
            group = np.cumsum(np.asarray(batch.column(1).value_lengths())) // LIST_WORDS
            for begin, end in itertools.pairwise([*np.unique(group, return_index=True)[1].tolist(), len(batch)]):
                some = batch.slice(begin, end - begin)
                columns = list(zip(*_looked_up(some.column(0), some.column(1), half))) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                    ["word", "n_near", "less", "near"])

    found = lists.select("asked", "held").mapInArrow(run, "word string, n_near bigint, less bigint, near string")
    return found.select("word", "n_near", F.struct("less", "near").alias("best"))


def spelling_variants(words: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Links each word to the more frequent spelling that it most likely stands for.

    ``words`` has one row per occurrence, in ``word``. Taken are the different words of at
    least ``min_letters`` letters (code points) that occur ``min_count`` times. Near words
    differ by one inserted, deleted or replaced letter. A word's ``form`` is its most
    frequent near word (of several, the first in code-point order), if that occurs at least
    ``times`` as often as the word itself (above 1). ``root`` is where forms lead in the end, or the word.
    Null and empty words are left out, and so is every column but ``word``.
    Returns word, form, root, n, n_near and form_n, a row for each word taken.
    """
    if times <= 1 or min_letters < 2:
        raise ValueError("forms must be more frequent than their words, and words have at least two letters")
    ensure_checkpoint_dir(words.sparkSession)
    vocabulary = words.where(F.length("word") >= min_letters).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count).checkpoint()
    near = _near_words(vocabulary, min_letters // 2).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    form_n = -F.col("best.less")
    is_form = form_n >= times * F.col("n")
    linked = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, form_n).alias("form_n")).checkpoint()
    roots = chain_ends(linked.where("form is not null").select(F.col("word").alias("node"), F.col("form").alias("parent")))
    return linked.join(roots.toDF("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
