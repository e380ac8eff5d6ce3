"""Chat formatting, vector search and web archives on small made-up rows."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from staylake.llm import chat, top_k, web_archive
from staylake.sources.tables import new_run_dir


def test_chat_comes_back_whole(spark, vocabularies):
    # Made-up turns that try to look like control tokens.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|><\\|end|>\\<s>"), (1, 2, None, None),
            (2, 0, "assistant", ""), (2, 1, "<|says|>", "é🙂 \n <|endoftext|>"), (2, 1, "assistant", "tie"), (None, 3, "user", "x")]
    path = vocabularies("byte_bpe_50k")
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), path)
    got = chat.read_turns(formatted, path)
    assert sorted((r.conv_id or 0, r.turn, r.role, r.text) for r in got.collect()) == sorted(
        (c or 0, t, r or "", x or "") for c, t, r, x in rows)
    digests = {r.conv_id: r for r in chat.conversation_digests(got).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256(rows[1][3].encode()).hexdigest() and digests[1].n_turns == 3
    assert digests[2].loss_chars == 3
    starts = sorted((r.start, len(r.tokens)) for r in formatted.where("conv_id = 1").collect())
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))


def test_escapes_are_reversible():
    for text in ("<s>", "<\\s>", "<\\\\s> </s>", "[INST]", "\\[INST]", "<<SYS>>", "plain \\ <"):
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in chat.CONTROLS)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.2, (400, 8))
    vectors[50:150] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [float("nan")] * 8), (1040, [None] * 8), (1060, [1.0, 2.0]), (1080, []), rows[7]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    small = top_k.Index(rows_per_pivot=40, rings=3, block=16, queries=5)
    got = top_k.top_k(df, F.col("vec_id") % 20 == 0, 6, index=small).collect()
    whole = np.floor(64 * vectors).astype(int)
    expected = []
    for q in range(0, 400, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:6]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == expected
    assert top_k.top_k(df.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_archives_read_back(spark):
    long = "<p>" + "é" * 80
    rows = [(5, "http://a/x", long), (2, None, long), (9, "http://a/\r\nb", "short"), (10, "u", "short"), (11, "u", None), (2, None, long)]
    folder = new_run_dir(spark, "test_archives")
    index = web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder,
                                       "2024-01-01T00:00:00Z")
    got = web_archive.read_records(index, with_payload=True).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in got if r.page_id != 5) == [
        (2, "response", None), (2, "response", None), (9, "response", None), (10, "response", None), (11, "response", None)]
    (again,) = [r for r in got if r.page_id == 5]
    assert (again.record_type, again.refers_to, again.payload_bytes) == ("revisit", 2, len(long.encode()))
    assert again.payload_digest == hashlib.sha256(long.encode()).hexdigest()
    assert {bytes(r.payload).decode() for r in got if r.payload is not None} == {long, "short", ""}
    for bundle in {r.bundle for r in index.collect()}:
        assert len(web_archive.seek_table(bundle)) == index.where(F.col("bundle") == bundle).select("frame").distinct().count()
    one = web_archive.read_records(index.where("page_id = 9")).collect()
    assert [r.payload_bytes for r in one] == [5]
