"""Quality rules whose limits follow from the data.

Texts are measured with DataFrame functions alone. Besides two fixed rules, a text
is rejected where a measure lies far outside what is usual for its language and
source. What is usual comes from quantile sketches per language and source; they
merge, so the limits of a group with few documents lean on those of its language, and
these on those of all documents, without another pass. They also bound the limits of a
group that is ordinary for the most part but holds much junk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.sources.tables import ensure_checkpoint_dir

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"


# Each measure is a count as a share of a whole; what adds to the count adds so much at least.
MEASURES = {
    "symbol_share": ("n_symbols", "word_chars", 1),
    "dup_line_share": ("n_dup_lines", "n_lines", 1),
    "repeat_share": ("n_repeat_words", "n_words", 6),  # two windows of three words
    "word_length": ("word_chars", "n_words", 1),
}


@dataclass(frozen=True)
class Limits:
    """A group's limit is its ``high`` quantile plus ``spread`` times the distance from the
    median to it. A text is far out if its count exceeds what the limit allows by more than
    ``noise`` standard deviations of such a count. So where nearly all texts have a share of
    zero, one more symbol or repeated line doesn't reject a text, but many do. Junk is told
    from what is usual while it makes up less than ``1 - high`` of all documents."""

    high: float = 0.85
    spread: float = 6.0
    noise: float = 6.0
    group_rows: int = 200  # documents with which a group's own limit counts half, the wider group's half
    sketch_k: int = 1024


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, GAP), "")


def _repeated_words(windows: Column, sorted_windows: Column) -> Column:
    """Words covered by the three-word windows that occur twice or more: windows sorted
    by hash stand next to their equals; their places, sorted, cover up to three words each."""
    def again(w: Column, i: Column) -> Column:
        after = F.get(sorted_windows, i + 1)["name"] == w["name"]
        before = (i > 0) & (F.get(sorted_windows, F.greatest(i - 1, F.lit(0)))["name"] == w["name"])
        return F.coalesce(after, F.lit(False)) | before

    places = F.array_sort(F.transform(F.filter(sorted_windows, again), lambda w: w["place"]))
    covered = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda s, p: F.struct(
        (s["n"] + F.least(p - s["last"], F.lit(3))).alias("n"), p.alias("last")))
    return F.when(F.size(windows) > 1, covered["n"]).otherwise(0)


def measure(df: DataFrame) -> DataFrame:
    """Counts per row of ``df`` (doc_id, text, lang, source), with ``text_id`` to tell texts apart: n_words, word_chars (characters
    in words), n_symbols, n_lines and n_dup_lines (lines with a word; those equal to an earlier
    one) and n_repeat_words (words in three-word windows found twice or more). Null texts
    count as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = df.select("doc_id", "lang", "source", text.alias("text")).select(
        "doc_id", "lang", "source", F.xxhash64("text").alias("text_id"), _words(F.col("text")).alias("words"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    words = F.col("words")
    windows = F.when(F.size(words) > 2, F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("name"), i.alias("place"))))
    rows = rows.select(
        "doc_id", "lang", "source", "text_id", "n_symbols", F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.array_sort(F.coalesce(windows, F.array().cast("array<struct<name:bigint,place:int>>"))).alias("windows"))
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    return rows.select("doc_id", "lang", "source", "text_id", *(F.col(c).cast("bigint").alias(c) for c in counts),
                       _repeated_words(F.col("windows"), F.col("windows")).cast("bigint").alias("n_repeat_words"))


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _shares(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.col(count) / F.greatest(whole, F.lit(1)) for name, (count, whole, _) in MEASURES.items()})


def group_limits(rows: DataFrame, limits: Limits) -> DataFrame:
    """(lang, source, one limit per measure) from sketches of the rows that pass the base rules.

    Where a group's median lies within the limit of its language, the group's limit is that one
    at most; likewise for languages and all documents. A group whose median lies beyond is
    different as a whole, and has a limit of its own. The fewer documents a group has, the more
    its limit is drawn to the wider group's.
    """
    groups = rows.where(~base_failed()).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(n, limits.sketch_k).alias(n) for n in MEASURES))

    def merged(*keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(n).alias(n) for n in MEASURES))

    def limit(level: DataFrame, prefix: str, *keys: str) -> DataFrame:
        columns = [F.col("n").alias(f"{prefix}_n")]
        for name in MEASURES:
            middle, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, limits.high))
            columns += [middle.alias(f"{prefix}_{name}_middle"), (high + limits.spread * (high - middle)).alias(f"{prefix}_{name}")]
        return level.select(*keys, *columns)

    by_lang = limit(merged("lang"), "lang", "lang").withColumnRenamed("lang", "_lang")
    everything = limit(merged(F.lit("all").alias("every")), "all", "every")
    own = limit(groups, "own", "lang", "source").withColumn("every", F.lit("all"))
    joined = own.join(by_lang, own["lang"].eqNullSafe(by_lang["_lang"])).join(everything, "every")

    def bounded(prefix: str, name: str, wider: Column) -> Column:
        most, n = F.col(f"{prefix}_{name}"), F.col(f"{prefix}_n")
        most = F.when(F.col(f"{prefix}_{name}_middle") <= wider, F.least(most, wider)).otherwise(most)
        return (most * n + wider * limits.group_rows) / (n + limits.group_rows)

    return joined.select("lang", "source", *(
        bounded("own", n, bounded("lang", n, F.col(f"all_{n}"))).alias(f"most_{n}") for n in MEASURES))


def _judged(df: DataFrame, limits: Limits) -> DataFrame:
    """The columns of ``measure`` for every row, with ``base_failed`` and ``kept``.

    ``kept`` is false where a base rule fails or a measure is far beyond its group's limit. Null
    languages and sources are groups of their own. Measures are stored once in the checkpoint
    folder; limits are joined by group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = _shares(measure(df)).checkpoint()
    found = group_limits(rows, limits).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = rows.join(found, rows["lang"].eqNullSafe(found["_lang"]) & rows["source"].eqNullSafe(found["_source"]), "left")
    far_out = F.lit(False)
    for name, (count, whole, unit) in MEASURES.items():
        allowed = F.col(f"most_{name}") * F.greatest(whole, F.lit(1))
        far_out = far_out | F.coalesce(F.col(count) - allowed > limits.noise * F.sqrt(unit * (allowed + unit)), F.lit(False))
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~far_out)


def judge(df: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The counts of every row of ``df``, whether a base rule fails, and whether the text is kept:
    no base rule fails and no measure is far beyond its group's limit. Null texts have no words and fail."""
    return _judged(df, limits).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept")


def keep_good(df: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``df`` that ``judge`` keeps, unchanged. Rows with a null doc_id stay. Of
    different texts that share an id, only those that fail go."""
    def text_in_group(text: Column) -> Column:
        return F.struct("doc_id", text.alias("text_id"), F.coalesce("lang", F.lit("")).alias("lang"),
                        F.coalesce("source", F.lit("")).alias("source"))

    gone = _judged(df, limits).where(~F.col("kept") & F.col("doc_id").isNotNull()).select(
        text_in_group(F.col("text_id")).alias("gone")).distinct()
    rows = df.select(text_in_group(F.xxhash64(F.coalesce("text", F.lit("")))).alias("of"), F.struct(*df.columns).alias("row"))
    return rows.join(gone, F.col("of") == F.col("gone"), "left_anti").select("row.*")
