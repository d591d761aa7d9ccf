"""Spelling variants against a search of all pairs, over made-up words."""

import random
import re
from collections import Counter

import pytest

from candela.llm import spelling


def edits(a, b):
    """Whether one insertion, deletion or replacement makes b of a."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(texts, least_length=5, least_count=3):
    found = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate({i: i + 32 for i in range(65, 91)})))
    n = {w: k for w, k in found.items() if len(w) >= least_length and k >= least_count}
    near = {w: [v for v in n if edits(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    rows = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (w, form[w], root, n[w], len(near[w]), n.get(form[w]))
    return rows


def made_up_texts():
    choose = random.Random(3)
    words = ["".join(choose.choices("abcdé", k=choose.randint(4, 7))) for _ in range(60)]
    words += [w[:i] + choose.choice(["", "a", "é", "z"]) + w[i + 1:] for w in words for i in (0, 2, len(w) - 1)]
    texts = [" ".join(choose.choices(words, weights=[1 + i % 17 for i in range(len(words))], k=300)) for _ in range(12)]
    chain = " ".join(w for w, k in (("carton", 3), ("cartons", 7), ("cartoons", 20), ("CARTOON", 50)) for _ in range(k))
    return [*texts, chain, texts[0], "a" * 5000 + " " + "a" * 5001, "a" * 5000 + "," + "a" * 5000, "x1y2", " \n", "", None]


@pytest.mark.parametrize("box", [spelling.BOX_CODE_POINTS, 100])
def test_equals_search_of_all_pairs(spark, monkeypatch, box):
    monkeypatch.setattr(spelling, "BOX_CODE_POINTS", box)
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = spelling.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = {r.word: tuple(r) for r in found.collect()}
    assert rows == expected(texts)
    assert rows["carton"][1:3] == ("cartoon", "cartoon") and sum(r[1] is not None for r in rows.values()) > 20


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("one two",)], "text string")
    assert spelling.spelling_variants(docs).collect() == []
    assert spelling.spelling_variants(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, times=1)
