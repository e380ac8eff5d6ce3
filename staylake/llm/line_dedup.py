"""Removes lines that repeat or nearly repeat an earlier line of the corpus.

Lines are sets of words, compared by an exact similarity join. The words of each
line are ordered by rarity. Two lines that are similar enough share a word among
the first few of both (prefix filter), have like sizes (length filter), and
enough words from the shared one on (positional filter). A bit per class of words
tells most other pairs apart. Only what is left is compared word by word. All of
it is DataFrame functions.

Large groups of near copies would make a pair of any two lines. So each line is first
compared with the earliest line that has one of its rare words, and only lines
without a match there are compared with all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.sources.tables import new_run_dir, shuffle_files_removed, write_parquet

GAP = r"[\x20\x09-\x0D]+"
# Words are counted in so many buckets to tell rare from frequent ones.
BUCKET_BITS = 18
# Lines are joined on their rare words in so many parts, one after the other. Shuffle files
# of a part go before the next, so the disk holds few of them at once.
WORD_PARTS = 4
PLACE = ("doc_id", "text_id", "line_no")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), GAP), "")


def _bucket(word: Column) -> Column:
    return F.shiftrightunsigned(word, 64 - BUCKET_BITS).cast("int")


def _rarity(texts: DataFrame) -> bytearray:
    """A class from 0 (rare) to 127 for each bucket of words, from counts over the whole
    corpus. Its size is fixed, and it becomes part of the plan."""
    words = texts.select(F.explode(F.split(F.lower("text"), GAP)).alias("word"))
    counts = words.groupBy(_bucket(F.xxhash64("word")).alias("bucket")).count()
    found = counts.select("bucket", F.least(F.lit(127), F.floor(4 * F.log2("count"))).cast("int").alias("class")).toArrow()
    classes = bytearray(1 << BUCKET_BITS)
    for bucket, rarity in zip(found["bucket"].to_pylist(), found["class"].to_pylist()):
        classes[bucket] = rarity
    return classes


def _line_sets(texts: DataFrame, percent: int) -> DataFrame:
    """A row for each line: its place, an id of its set of words, their number n, the rarest
    ones, and for 64 classes of words whether the line has an odd number of them."""
    classes = F.lit(_rarity(texts))

    def ranked(word: Column) -> Column:  # rarity class first, then the hash without its last eight bits
        rarity = F.ascii(F.substring(classes, _bucket(word) + 1, F.lit(1)).cast("string"))
        return F.shiftleft(rarity.cast("bigint"), 56).bitwiseOR(F.shiftrightunsigned(word, 8))

    lines = texts.select("doc_id", "text_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    hashes = F.array_distinct(F.transform(_words(F.col("line")), lambda word: F.xxhash64(word)))
    lines = lines.select(*PLACE, F.sort_array(F.transform(hashes, ranked)).alias("words"))
    n = F.size("words")
    odd = F.aggregate("words", F.lit(0).cast("bigint"), lambda bits, word: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), word.bitwiseAND(F.lit(63)).cast("int"))))
    return lines.select(*PLACE, F.xxhash64("words").alias("line"), n.alias("n"), odd.alias("odd"),
                        F.slice("words", 1, n - F.ceil(n * percent / 100).cast("int") + 1).alias("prefix"))


def repeated_lines(texts: DataFrame, percent: int = 80) -> DataFrame:
    """The places (doc_id, text_id, line_no) of all lines that match an earlier line.

    ``texts`` has doc_id, text_id (which tells apart texts that share a doc_id) and text.
    Lines match if ``100 * common words >= percent * all words`` of both as sets. Earlier
    means a smaller place. Lines without a word match nothing. Equal lines at one place, from
    repeated rows, are one line.
    """
    folder = new_run_dir(texts.sparkSession, "line_dedup")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        with shuffle_files_removed(texts.sparkSession):
            write_parquet(rows, f"{folder}/{name}")
        return texts.sparkSession.read.parquet(f"{folder}/{name}")

    def matches(pairs_of: Callable[[Column], DataFrame], name: str) -> DataFrame:
        """The later lines of those pairs that match word by word. ``pairs_of`` gives the pairs
        that share a word for which a condition holds."""
        for part in range(WORD_PARTS):
            stored(pairs_of(F.pmod("word", F.lit(WORD_PARTS)) == part).distinct(), f"{name}_parts/part={part}")
        parts = texts.sparkSession.read.parquet(f"{folder}/{name}_parts")
        pairs = stored(parts.select("line", "earlier").distinct(), f"{name}_pairs")
        lines = pairs.select("line").union(pairs.select("earlier")).distinct()
        wanted = stored(different.select("line", *PLACE).join(lines, "line").groupBy("doc_id", "text_id").agg(
            F.collect_list(F.struct("line", "line_no")).alias("wanted")), f"{name}_places")
        found = texts.join(wanted, ["doc_id", "text_id"]).select("wanted", F.split("text", "\n").alias("lines")).select(
            F.explode(F.transform("wanted", lambda at: F.struct(
                at["line"].alias("line"), F.get("lines", at["line_no"]).alias("text")))).alias("at"))
        words = stored(found.select("at.line", F.array_distinct(_words(F.col("at.text"))).alias("words"))
                       .dropDuplicates(["line"]), f"{name}_words")
        both = pairs.join(words, "line").join(words.select(F.col("line").alias("earlier"), F.col("words").alias("others")), "earlier")
        common, total = F.size(F.array_intersect("words", "others")), F.size("words") + F.size("others")
        return stored(both.where(common * (100 + percent) >= total * percent).select("line").distinct(), name)

    lines = stored(_line_sets(texts, percent), "lines").where("n > 0")
    # Equal lines are one from here on, at the place of the first.
    distinct_lines = stored(lines.groupBy("line").agg(F.min(F.struct(*PLACE, "n", "odd", "prefix")).alias("first"))
                            .select("line", "first.*"), "different")

    def rare_words(rows: DataFrame) -> DataFrame:
        return rows.select(F.struct("doc_id", "line_no", "line", "n", "odd").alias("of"),
                           F.posexplode("prefix").alias("at", "word"))

    def alike(a: Column, b: Column) -> Column:
        total = a["n"] + b["n"]
        differ = F.bit_count(a["odd"].bitwiseXOR(b["odd"]))  # at least so many words are not common
        return ((F.least(a["n"], b["n"]) * 100 >= F.greatest(a["n"], b["n"]) * percent)
                & (differ * (100 + percent) <= total * (100 - percent)))

    this, other = F.col("of"), F.col("other")
    pair = this["line"].alias("line"), other["line"].alias("earlier")
    # A set so small that one word more or less is too much only matches its equals.
    different = distinct_lines.where(F.col("n") * 100 >= (F.col("n") + 1) * percent)
    so_far = Window.partitionBy("word").orderBy("of").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def with_first(chosen: Column) -> DataFrame:
        entries = rare_words(different).where(chosen).select("word", "of")
        return entries.withColumn("other", F.first("of").over(so_far)).where((other < this) & alike(this, other)).select(*pair)

    near_first = matches(with_first, "near_first")
    unmatched = stored(different.select("doc_id", "line_no", "line", "n", "odd", "prefix").join(near_first, "line", "left_anti"),
                       "unmatched")
    most = F.least(this["n"] - F.col("at"), other["n"] - F.col("other_at"))  # words that can still be common

    def with_others(chosen: Column) -> DataFrame:
        others = rare_words(different).where(chosen).select("word", F.col("of").alias("other"), F.col("at").alias("other_at"))
        return rare_words(unmatched).where(chosen).join(others, "word").where(
            (other < this) & alike(this, other)
            & (most * (100 + percent) >= (this["n"] + other["n"]) * percent)).select(*pair)

    near_others = matches(with_others, "near_others")

    later = near_first.union(near_others).withColumn("later", F.lit(True))
    first = distinct_lines.select("line", F.struct(*PLACE).alias("first")).join(later, "line", "left")
    return lines.select("line", *PLACE).join(first, "line").where(
        F.col("later") | (F.struct(*PLACE) != F.col("first"))).select(*PLACE)


def drop_repeated_lines(df: DataFrame, percent: int = 80) -> DataFrame:
    """``df`` (doc_id, text and others) with every line removed from ``text`` that matches an
    earlier line of any document, equal lines included.

    Lines without a word stay, as do null texts and all texts with a null doc_id. Rows equal
    in id and text count as one document, and stay equal; of different texts that share an id,
    the order is fixed but arbitrary. Documents keep their row even if no line is left.
    """
    texts = df.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    gone = repeated_lines(texts, percent).groupBy(F.struct("doc_id", "text_id").alias("document")).agg(
        F.collect_set("line_no").alias("gone"))
    # The whole row goes along as a struct, so that no column of ``df`` can clash.
    rows = df.select(F.struct("doc_id", F.xxhash64("text").alias("text_id")).alias("of"), F.struct(*df.columns).alias("row"))
    rows = rows.join(gone, F.col("of") == F.col("document"), "left").withColumn(
        "lines", F.when(F.col("gone").isNotNull(), F.split("row.text", "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(kept, lambda at: F.get(F.col("lines"), at)), "\n"))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")
