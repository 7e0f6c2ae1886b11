"""Filter effects against counting every order document by document."""

from __future__ import annotations

import re
from itertools import permutations

from pitwall.llm.filter_audit import audit, failures


def expected(documents, labels):
    smallest = {}
    for doc_id, text, _ in documents:
        rank = (doc_id is None, doc_id or 0)
        smallest[text or ""] = min(smallest.get(text or "", rank), rank)
    failed = []
    for doc_id, text, source in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": (doc_id is None, doc_id or 0) > smallest[text],
        }
        failed.append((source or "", {f for f, yes in fails.items() if yes}, *labels.get(doc_id, (None, None))))
    rows, removed_by = {}, {}
    for part in {f[0] for f in failed}:
        docs = [f[1:] for f in failed if f[0] == part]
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order):
                removed = [d for d in left if letter in d[0]]
                gone = [d for d in docs if letter in d[0] and d not in removed]
                gone = sum(letter in d[0] for d in docs) - len(removed)
                left = [d for d in left if letter not in d[0]]
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(removed)
                alone = sum(d[0] == {letter} for d in docs)
                good, toxic = sum(d[1] == 1 for d in removed), sum(d[2] == 1 for d in removed)
                rows[part, "".join(order), step + 1] = (len(left), len(removed), gone, alone, good, toxic)
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_every_order_is_counted(spark):
    long = " ".join(f"w{i}" for i in range(220))
    texts = [long, long, long.upper(), f"{long} 100%", "same words " * 150, "same words " * 150, "short", "", None, " \t\n", "SHORT #", "ÉÀ ñ" * 90]
    documents = [(i, t, ["a", "b", None][i % 3]) for i, t in enumerate(texts)]
    documents += [(3, f"{long} 100%", "a"), (4, long, "b"), (None, long, "b"), (None, "no id", "c"), (None, "no id", "c")]
    labels = {i: (i % 2, i % 3 == 0 and 1 or 0) for i in range(0, 12, 2)}
    docs = spark.createDataFrame([(*d, 1, "x") for d in documents], "doc_id long, text string, source string, part int, quality string")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in audit(failures(docs), marks).collect()}
    assert got == expected(documents, labels)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit(failures(docs), labels).count() == 0
    one = spark.createDataFrame([(1, None, None)], "doc_id long, text string, source string")
    assert audit(failures(one), labels).where("removed = 1").count() == 120
