"""Spelling variants against brute force, on made-up words."""

import collections
import itertools
import re

import numpy as np
import pytest

from staylake.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def expected_variants(n: dict[str, int], times: int = 5):
    near = {w: [x for x in n if one_apart(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: x if x and n[x] >= times * n[w] else None for w, x in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n[form[w]] if form[w] else 0) for w in n)


def found_variants(words, **settings):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0)
                  for r in spelling.spelling_variants(words, **settings).collect())


def test_lists_are_scanned_like_all_pairs():
    rng = np.random.default_rng(4)
    words = sorted({"".join(rng.choice(list("abé"), rng.integers(1, 7))) for _ in range(400)})
    lists = np.arange(len(words)) // 70
    table = spelling.SortedLists(words, lists)
    at, entry = table.one_edit_apart(words, lists)
    pairs = list(zip(at.tolist(), entry.tolist()))
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(i, j) for i, j in itertools.product(range(len(words)), repeat=2)
                          if lists[i] == lists[j] and one_apart(words[i], words[j])}


@pytest.mark.parametrize("list_words", [20_000, 6])
def test_variants_equal_brute_force(spark, monkeypatch, list_words):
    monkeypatch.setattr(spelling, "LIST_WORDS", list_words)
    rng = np.random.default_rng(5)
    base = ["harbour", "harbor", "garden", "gardens", "Übergang", "kitchen", "aaaaaa", "aaaaaaa", "aaaaaaaa", "b" * 500, "b" * 501]
    texts = []
    for _ in range(400):
        word = base[int(rng.integers(len(base)) * rng.random())]
        if rng.random() < 0.4:
            k = int(rng.integers(len(word)))
            word = word[:k] + "xé"[int(rng.integers(2))] * int(rng.integers(2)) + word[k + 1:]
        texts.append(word)
    rows = [(1, f"1{a.upper()} {b}-{a}\n") for a, b in zip(texts, texts[1:])] + [(2, None), (3, ""), (4, "日本語 12 x")]
    df = spark.createDataFrame(rows, "word long, text string")
    n = collections.Counter(w.translate({k: k + 32 for k in range(65, 91)}) for _, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counted = {w: k for w, k in n.items() if len(w) >= 6 and k >= 2}
    words = spelling.words_of(df)
    assert found_variants(words, min_count=2) == expected_variants(counted)
    assert spelling.spelling_variants(words.where("false")).count() == 0
