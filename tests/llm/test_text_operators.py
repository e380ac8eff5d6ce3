"""Text operators on small made-up rows, against plain Python versions of the same rules."""

import random
import re
import time
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylake.llm import bpe, language, line_dedup, near_duplicates, packing, quality, toxicity

WORD = re.compile("[^\x20\x09-\x0D]+")
# Made-up texts with odd characters, control strings and white space.
ODD = ["", None, " ", "a", "  x  \n y ", "it's 'state' we'll ''s 've", "<|endoftext|> a <|endoftext|>", "á Σας ΟΔΟΣ İ ½ 一二 1234",
       "\t\ttab\r\n\r\nx ", "\x00 x \x1c y", "🙂🙂 hi👍🏽", "=" * 700, "ab" * 900, " " * 300 + "x", "word " * 3000]


def texts(seed, n, length=60, vocabulary=400):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioubcdst", k=rng.randint(2, 8))) for _ in range(vocabulary)]
    return [" ".join(rng.choices(words, k=rng.randint(1, length))) for _ in range(n)]


def test_encoding_equals_the_tokenizers_library(documents, vocabularies):
    rows = [*enumerate(ODD + texts(1, 60))]
    for name in ("byte_bpe_50k", "word_bpe_49k"):
        reference, codec = Tokenizer.from_file(vocabularies(name)), bpe.codec_for(bpe.read_vocabulary(vocabularies(name)))
        got = {r.doc_id: r.tokens for r in bpe.encode_column(documents(rows), vocabularies(name)).collect()}
        for i, text in rows:
            assert got[i] == reference.encode(text or "", add_special_tokens=False).ids
            if name == "byte_bpe_50k":
                assert codec.decode(got[i]) == (text or "")


def test_long_texts_are_encoded_in_pieces(vocabularies, monkeypatch):
    monkeypatch.setattr(bpe, "SLICE_CHARS", 50)
    text = "It's  a\n\n long   text, with 12 gaps  and ends. " * 20
    for name in ("byte_bpe_50k", "word_bpe_49k"):
        codec, reference = bpe.codec_for(bpe.read_vocabulary(vocabularies(name))), Tokenizer.from_file(vocabularies(name))
        assert [*codec.encode([text, None, text])][2].tolist() == reference.encode(text, add_special_tokens=False).ids


def test_words_are_encoded_alike_after_others_were_forgotten(vocabularies, monkeypatch):
    monkeypatch.setattr(bpe, "SLICE_CHARS", 200)
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 30)
    rows = ODD + texts(8, 60) * 2
    for name in ("byte_bpe_50k", "word_bpe_49k"):
        reference, source = Tokenizer.from_file(vocabularies(name)), bpe.read_vocabulary(vocabularies(name))
        expected = [reference.encode(text or "", add_special_tokens=False).ids for text in rows]
        for kind in (bpe.BpeCodec, bpe.LibraryWordCodec):
            assert [t.tolist() for t in kind(source).encode(rows)] == expected


def test_near_duplicates_equal_brute_force(documents):
    rng, rows = random.Random(3), []
    for text in texts(2, 25, 120) + ["one two", "ONE two", "solo"]:
        for _ in range(rng.randint(1, 6)):
            words = text.split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = "changed"
            rows.append(" ".join(words))
    rows = [*enumerate(rows + ODD + ODD)]
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = near_duplicates.near_duplicate_groups(documents(rows), shingle_words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_one_of_each_group_stays_whole(documents):
    rows = [(5, "a b c d e f g"), (3, "a b c d e f g"), (None, "a b c d e f g"), (9, None), (9, None), (7, "")]
    df = documents(rows)
    got = near_duplicates.keep_one_of_each(df)
    assert got.columns == df.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == [(0, "a b c d e f g"), (3, "a b c d e f g"), (7, ""), (9, "")]


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(0)
    for size in (12, 300, 5000):
        items = rng.integers(0, 1 << 62, size).astype(np.uint64)
        shift = max(1, size // 10)
        a, b = (near_duplicates.registers(x) for x in (items[shift:], items[:-shift]))
        found = near_duplicates.estimate(np.array([(a == b).mean()]), np.array([size]), np.array([size]))[0]
        assert abs(found - (size - 2 * shift) / size) < 0.09


def test_repeated_lines_equal_brute_force(documents):
    rng, pool = random.Random(8), texts(9, 40, 14, 60)
    rows = []
    for i in range(50):
        lines = [rng.choice(pool) if rng.random() < 0.7 else rng.choice(pool) + " more" for _ in range(rng.randint(0, 6))]
        rows.append((i, "\n".join(lines)))
    rows += [(100 + i, t) for i, t in enumerate(ODD)]
    rows += [(200, "All rights reserved.\n\none two three four"), (201, "all rights reserved.\n\none two three four five"),
             (202, "一二三四五六\nAll rights"), (203, "一二三四五六\nrights")]
    seen, expected = [], {}
    for i, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = set(WORD.findall(line.lower()))
            if not words or not any(100 * len(words & s) >= 80 * len(words | s) for s in seen):
                kept.append(line)
            if words:
                seen.append(words)
        expected[i] = None if text is None else "\n".join(kept)
    df = documents(rows)
    got = line_dedup.drop_repeated_lines(df)
    assert got.columns == df.columns
    assert {r.doc_id: r.text for r in got.collect()} == expected


def test_line_search_leaves_no_shuffle_files_of_stored_steps(spark, documents):
    def shuffles():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {*re.findall(r"shuffle_(\d+)_", files.mkString(" "))}

    before = shuffles()
    line_dedup.drop_repeated_lines(documents([*enumerate(texts(3, 40))]))
    for _ in range(50):
        left = shuffles() - before
        if len(left) <= 1:  # the word counts are collected, not stored
            break
        time.sleep(0.2)
    assert len(left) <= 1


def test_text_counts_equal_plain_counts(documents):
    rows = [*enumerate(ODD + texts(4, 30, 90, 12) + ["a b c\n\na b c\n#x <y>\na b c"])]
    got = {r.doc_id: r for r in quality.judge(documents(rows)).collect()}
    for i, text in rows:
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len({*lines}), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.base_failed and r.kept)


def test_quality_limits_reject_what_is_far_from_its_source(documents):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    clean = [(i, " ".join(rng.sample(words, 80))) for i in range(40)]
    junk = (99, " ".join(f"{w}###" for w in rng.sample(words, 80)))
    kept = {r.doc_id for r in quality.keep_good(documents(clean + [junk, (None, "x")])).collect()}
    assert kept == {i for i, _ in clean} | {None}


def test_quality_limits_follow_the_sources(spark):
    # Made-up sources: "mixed" is one third symbol junk, "code" has symbols throughout.
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]

    def text(end):
        return " ".join(w + end for w in rng.sample(words, 60))

    rows = [(i, text(""), "plain") for i in range(1900)]
    rows += [(2000 + i, text("##" if i % 3 == 0 else ""), "mixed") for i in range(300)]
    rows += [(3000 + i, text("|"), "code") for i in range(210)]
    repeated = " ".join(rng.sample(words, 60)) + "\nthe end\nthe end"
    rows += [(4000, repeated, "plain"), (4001, text("") + " #1", "plain")]
    df = spark.createDataFrame([(*r, "xa") for r in rows], "doc_id long, text string, source string, lang string")
    gone = {r.doc_id for r in quality.judge(df).where("not kept").collect()}
    assert gone == {2000 + i for i in range(0, 300, 3)}


def test_packing_uses_every_token_once(documents, vocabularies):
    rows = [*enumerate(ODD + texts(6, 80, 300)), (3, "again"), (None, "no id")]
    settings = packing.Packing(window=256, shard_documents=40)
    got = packing.pack_documents(documents(rows), vocabularies("word_bpe_49k"), settings, with_tokens=True).collect()
    reference = Tokenizer.from_file(vocabularies("word_bpe_49k"))
    expected = Counter((i, tuple(reference.encode(t or "", add_special_tokens=False).ids + [1])) for i, t in rows)
    whole, windows = {}, {}
    for r in got:
        assert r["length"] == len(r.tokens) and r.ids_crc32 == zlib.crc32(np.array(r.tokens, "<u4").tobytes())
        windows.setdefault(r.sequence_id, []).append((r.offset, r["length"]))
        whole.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.tokens))
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(256 - sum(n for _, n in p) for p in windows.values()) < 256 * 5
    rebuilt = Counter()
    for (i, _), pieces in whole.items():
        if len({start for start, _ in pieces}) == len(pieces):
            rebuilt[i, tuple(t for _, tokens in sorted(pieces) for t in tokens)] += 1
    assert all(expected[k] for k in rebuilt) and sum(r["length"] for r in got) == sum(len(k[1]) * n for k, n in expected.items())


def test_windows_gather_lexical_neighbours():
    rng = np.random.default_rng(2)
    documents = [rng.integers(100 * (k % 2), 100 * (k % 2) + 60, 50) for k in range(20)]
    index = packing.LexicalIndex(documents, np.ones(200), 50, packing.Packing())
    assert {int(k) % 2 for k in index.neighbours(4, np.arange(20) != 4)} == {0}


def test_neighbours_are_scored_with_all_terms():
    # The first document shares one light term with each of the others, besides many terms of its own.
    documents = [np.arange(2, 62), *(np.array([k, k, 100 + k]) for k in range(2, 62))]
    idf = np.append(np.linspace(1, 2, 62), np.ones(138))
    index = packing.LexicalIndex(documents, idf, 5, packing.Packing())
    assert index.neighbours(0, np.arange(61) != 0).tolist() == [*range(60, 0, -1)]
    common = [np.array([2, 3, 4]), np.array([2, 5, 6]), np.array([2, 3, 7])]
    assert packing.LexicalIndex(common, idf, 3, packing.Packing()).neighbours(0, np.arange(3) != 0).tolist() == [2, 1]


def test_neighbours_are_in_the_order_of_their_bm25_scores(monkeypatch):
    rng = np.random.default_rng(5)
    documents = [(rng.zipf(1.3, rng.integers(1, 80)) % 300).astype(np.uint16) for _ in range(60)]
    found = np.bincount(np.concatenate([np.unique(d) for d in documents]), minlength=300)
    idf, mean = np.log1p((60 - found + 0.5) / (found + 0.5)), np.mean([*map(len, documents)])

    def score(seed, other):
        often = Counter(documents[other].tolist())
        norm = 1.2 * (0.25 + 0.75 * len(documents[other]) / mean)
        return sum(idf[t] * often[t] * 2.2 / (often[t] + norm) for t in set(documents[seed].tolist()) & set(often) - {1})

    for whole in (8192, 10):
        monkeypatch.setattr(packing.LexicalIndex, "WHOLE", whole)
        index = packing.LexicalIndex(documents, idf, mean, packing.Packing())
        for seed in range(60):
            unused = rng.random(60) < 0.7
            got = index.neighbours(seed, unused).tolist()
            scores = [score(seed, k) for k in got]
            assert {*got} == {k for k in range(60) if unused[k] and score(seed, k) > 0}
            assert all(a > b - 1e-4 for a, b in zip(scores, scores[1:]))


def test_lexical_neighbours_share_a_shard(documents, vocabularies):
    # Made-up topics with words of their own; every text stands there twice.
    topics = [texts(20 + k, 20, 60, 40) for k in range(12)]
    rows = [*enumerate(t for topic in topics for t in topic + topic)]
    settings = packing.Packing(window=256, shard_documents=60)
    got = packing.pack_documents(documents(rows), vocabularies("word_bpe_49k"), settings).collect()
    shards = {r.doc_id: r.sequence_id >> 32 for r in got}
    sizes = Counter(shards.values())
    assert len(sizes) == 8 and max(sizes.values()) < 120
    together = sum(shards[i] == shards[i + 20] for i, _ in rows if i % 40 < 20)
    assert together >= 220  # of 240 pairs of copies


def test_large_groups_of_copies_are_cut(documents, vocabularies):
    rows = [(i, "one and the same text") for i in range(400)]
    settings = packing.Packing(window=256, shard_documents=50)
    got = packing.pack_documents(documents(rows), vocabularies("word_bpe_49k"), settings).collect()
    sizes = Counter(r.sequence_id >> 32 for r in got if r.start == 0)
    assert len(sizes) == 8 and max(sizes.values()) < 100


def test_toxicity_learns_marked_words(spark, documents):
    # Made-up insults: "grobnik" and "zarfel".
    clean = texts(11, 300, 40)
    rows = [(i, t + (" you grobnik" if i % 4 == 0 else " zarfel indeed" if i % 4 == 1 else "")) for i, t in enumerate(clean)]
    labels = spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(200)] + [(None, 1), (250, None)], "doc_id long, toxic int")
    df = documents(rows + [(1000, None), (1001, "")])
    model = toxicity.train(df, labels)
    scored = df.select("doc_id", toxicity.toxicity(F.col("text"), model, spark).alias("s")).collect()
    right = [(r.s >= 0.5) == (r.doc_id % 4 < 2) for r in scored if 200 <= r.doc_id < 300]
    assert sum(right) >= 95 and all(0 <= r.s <= 1 for r in scored)
    assert toxicity.train(df, labels.where("toxic = 1")) == {}


def test_language_is_found_on_held_out_texts(spark):
    # Made-up languages that differ in their letters.
    rng, rows = random.Random(5), []
    letters = {"xa": "aeioklmn", "xb": "aeiorstv", "xc": "uyodghbw"}
    for i in range(240):
        lang = sorted(letters)[i % 3]
        rows.append((i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30)), lang))
    rows += [(900, None, "xa"), (901, "12 !?", "xa"), (902, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(df.where("doc_id < 120 or doc_id >= 900"))
    got = {r.doc_id: r for r in language.predict(df, model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[120:240]) >= 118
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert {r.lang_pred for r in language.predict(df, language.train(df.where("false"))).collect()} == {"und"}


def test_empty_tables(spark, documents, vocabularies):
    none = documents([(1, "x")]).where("false")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert quality.judge(none).count() == 0
    assert packing.pack_documents(none, vocabularies("word_bpe_49k")).count() == 0
    assert bpe.round_trip_digests(none, vocabularies("byte_bpe_50k")).count() == 0
