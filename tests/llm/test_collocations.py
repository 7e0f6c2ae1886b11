"""Phrases against counting all of them in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from pitwall.llm import collocations as module
from pitwall.llm.collocations import collocations


def expected(documents, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in documents:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        best = []
        for p, a in phrases.items():
            if p not in inside:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top]):
            rows.append((lang, rank + 1, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(rows)


@pytest.fixture(scope="module")
def documents():
    random.seed(11)
    words = ["the", "of", "The", "a", "ß€", "sun", "rose", "over", "hills", "\x0btab", "x-y"]
    texts = []
    for i in range(150):
        text = " ".join(random.choices(words, weights=[9, 6, 2, 4, 1, 1, 1, 1, 1, 1, 1], k=random.randint(0, 60)))
        texts.append((["en", "de", None, "und"][i % 4], text + [". As far as we know,", " as far as\nwe know", "", "!"][i % 4] * 2))
    return texts + [("en", None), ("en", ""), (None, " \t.,"), ("fr", "word"), *[("de", "One and the same text. One and the same text")] * 9]


@pytest.mark.parametrize(("budget", "numbered"), [(40, 3), (module.BUDGET, module.NUMBERED)])
def test_phrases_of_every_language(spark, documents, monkeypatch, budget, numbered):
    monkeypatch.setattr(module, "NUMBERED", numbered)
    rows = [(lang, text, "x", 1) for lang, text in documents]
    docs = spark.createDataFrame(rows, "lang string, text string, word string, n int").repartition(3)
    for least, top in ((3, 10_000), (5, 7)):
        got = collocations(docs, least, top, budget)
        assert sorted(map(tuple, got.collect())) == expected(documents, least, top)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
