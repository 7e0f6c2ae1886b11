"""Similar groups, repeated substrings and repeated lines against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from pitwall.llm.lines import without_repeated_units
from pitwall.llm.setjoin import similar_groups
from pitwall.llm.substrings import without_repeats
from pitwall.llm import substrings, suffixes


def expected_groups(texts, width, percent):
    sets = []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, (doc_id, _) in zip(group, texts, strict=True):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return [(d, len(s), least.get(g) if s else d) for g, s, (d, _) in zip(group, sets, texts, strict=True)]


def by_text(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(corpus, texts, width, percent):
    found = [tuple(r)[:3] for r in similar_groups(corpus, width, percent).collect()]
    assert by_text(found) == by_text(expected_groups(texts, width, percent))


def test_suffix_arrays_order_all_suffixes(monkeypatch):
    random = np.random.default_rng(1)
    for round_ in range(300):
        monkeypatch.setattr(suffixes, "MANY_NAMES", (0, 3, 600)[round_ % 3])
        text = np.append(random.integers(1, random.integers(2, 6), random.integers(0, 60)), 0)
        expected = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffixes.suffix_array(text).tolist() == expected


def expected_cuts(texts, length):
    """Kept bytes of each text that has an id of its own."""
    seen, kept = set(), {}
    for doc_id, text in sorted(set(texts), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(window)
        kept[doc_id] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    return kept


@pytest.mark.parametrize("large_group", [20_000, 2])
def test_cuts_equal_those_of_a_window_by_window_search(corpus, texts, monkeypatch, large_group):
    monkeypatch.setattr(substrings, "LARGE_GROUP", large_group)
    rows = without_repeats(corpus).select("row.*", "cut.*").collect()
    assert len(rows) == len(texts)
    expected = expected_cuts(texts, 100)
    for row in rows:
        data = (row["text"] or "").encode()
        assert row["n_bytes"] == len(data)
        spans = [data[a:b] for a, b in row["spans"]]
        assert len(data) == len(row["kept"]) + sum(map(len, spans))
        if row["doc_id"] not in (None, 9):
            assert row["kept"] == expected[row["doc_id"]]


def plain(text):
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def expected_units(texts, min_words=8):
    """Text without repeated lines and long sentences, and the removed spans, of each of ``texts`` in order."""
    places, out = {}, []
    for n, (_, text) in enumerate(texts):
        at = 0
        for line in re.split(r"(?<=\n)", text or ""):
            places.setdefault(plain(line), (n, at))
            start = at
            for part in re.split(r"(?<=[.!?])", line):
                if len(plain(part).split()) >= min_words and plain(part) != plain(line):
                    places[plain(part)] = min(places.get(plain(part), (n, start)), (n, start))
                start += len(part)
            at += len(line)
    for n, (_, text) in enumerate(texts):
        at, kept, spans = 0, "", []
        for line in re.split(r"(?<=\n)", text or ""):
            if plain(line) and places[plain(line)] != (n, at):
                spans.append((at, len(line), texts[places[plain(line)][0]][0]))
                at += len(line)
                continue
            for part in re.split(r"(?<=[.!?])", line):
                inner = len(plain(part).split()) >= min_words and plain(part) != plain(line)
                if inner and places[plain(part)] != (n, at):
                    spans.append((at, len(part), texts[places[plain(part)][0]][0]))
                else:
                    kept += part
                at += len(part)
        out.append((kept, spans))
    return out


def test_repeated_units_go_and_their_offsets_stay(spark, corpus, texts):
    assert without_repeated_units(corpus).count() == len(texts)
    single = sorted({r for r in texts if r[0] not in (None, 9)})
    rows = without_repeated_units(spark.createDataFrame(single, "doc_id long, text string")).collect()
    found = {r["doc_id"]: (r["text"] or "", [tuple(x) for x in r["removed"] or []], r["n_removed"]) for r in rows}
    for (doc_id, _), (kept, spans) in zip(single, expected_units(single), strict=True):
        assert found[doc_id] == (kept, spans, len(spans))


def test_repeated_lines_of_short_sentences_or_without_spaces_go(spark):
    rows = [
        (1, "Read on. Sign up now!\nfirst\n---\n今天天气很好我们去公园。"),
        (2, "second\nread on, sign up now\n---\n今天天气很好我们去公园。然后回家。"),
        (3, "FIRST\nthird. Read on."),
    ]
    found = without_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: rows[0][1], 2: "second\n---\n然后回家。", 3: "third. Read on."}


def test_empty_tables(nothing):
    assert similar_groups(nothing, 3, 90).count() == 0
    assert without_repeats(nothing).count() == 0
    assert without_repeated_units(nothing).count() == 0


def test_many_texts_without_an_id_are_kept_apart(spark):
    random.seed(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    passage = "".join(random.choices(letters, k=150))
    own = ["".join(random.choices(letters, k=40)) for _ in range(4000)]
    rows = [(None, f"{o[:20]}{passage}{o[20:]}") for o in own]
    cuts = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("row.text", "cut.*").collect()
    whole = [r for r in cuts if not r["spans"]]
    assert len(cuts) == len(rows) and len(whole) == 1
    for r in cuts:
        assert bytes(r["kept"]).decode() == r["text"] or 150 <= r["n_bytes"] - len(r["kept"]) < 165
        assert r["text"][:12].encode() == bytes(r["kept"])[:12]
