"""Search, packing, quality, decontamination, licences, token files and conversations."""

from __future__ import annotations

import os
import textwrap
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm.contamination import MASKS, SHARE, WINDOW, contaminated, masks
from pitwall.llm.conversations import formatted, read_back, reply_paths, unescaped
from pitwall.llm.license_texts import TEXTS
from pitwall.llm.licenses import TEMPLATES, license_notices
from pitwall.llm.packing import packed
from pitwall.llm.quality import quality_score, train
from pitwall.llm.token_files import document_lengths, read_token_files
from pitwall.llm.tokens import tokenizer, tokenizer_folder
from pitwall.llm.topk import quantised, top_k


def test_top_k_equals_scoring_all(spark):
    random = np.random.default_rng(5)
    rows = [(i, [float(x) for x in random.normal(0, 0.2, 8) * (random.random(8) < 0.6)]) for i in range(700)]
    rows += [(700, rows[0][1]), (701, None), (702, [float("nan")] * 8), (703, [None] * 8), (None, rows[1][1]), rows[2]]
    vectors = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    ids = np.arange(701)
    matrix = np.floor(256 * np.array([r[1] for r in rows[:701]], dtype=np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 701, 50):
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
    assert sorted(map(tuple, top_k(vectors, vectors.where("id % 50 = 0"), 5).collect())) == expected
    assert top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_packing_keeps_every_token(corpus, texts, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(tokenizer_folder(), "byte_bpe_50k.json"))
    rows = packed(corpus, tokenizer_folder(), size=256).toPandas()
    sizes = {}
    for doc_id, text in texts:
        sizes.setdefault(doc_id, []).append(len(reference.encode(text or "", add_special_tokens=False).ids) + 1)
    assert rows["length"].sum() == sum(map(sum, sizes.values()))
    fills = rows.groupby("sequence_id")["length"].sum()
    assert fills.max() <= 256 and len(fills) <= 1.02 * rows["length"].sum() / 256 + 1
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert packed(nothing, tokenizer_folder()).count() == 0


def test_pieces_hold_the_ids_of_the_vocabulary(spark):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(tokenizer_folder(), "byte_bpe_50k.json"))
    texts = {1: "a <|endoftext|> b", 2: "<|endoftext|>", 3: "word " * 70, 4: None, 5: "", 6: "<|endoftext|><|endof text|>  x", 7: "é漢 \n\t" * 30}
    rows = packed(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), tokenizer_folder(), size=16).collect()
    expected = set()
    for doc_id, text in texts.items():
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        cuts = sorted({0, *range(len(ids), 0, -16)})
        expected |= {(doc_id, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    assert {(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected


def test_quality_is_learnt_and_odd_texts_get_a_score(spark, nothing):
    random = np.random.default_rng(2)
    good = [" ".join(random.choice(["the", "sun", "rose", "and", "we", "saw", "hills"], 30)) for _ in range(300)]
    junk = [" ".join(f"{w}$$" for w in random.choice(["the", "sun", "rose", "and", "we"], 30)) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(good + junk)] + [(600, None), (601, ""), (None, "the sun")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 600, 2)], "doc_id long, quality int")
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality_score(train(docs, labels), F.col("text"))).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == (i < 300) for i in range(1, 600, 2)]  # none of these was labelled
    assert np.mean(right) > 0.97
    assert nothing.select(quality_score(train(nothing, labels), F.col("text"))).count() == 0


def test_masks_miss_no_two_substitutions():
    for a in range(WINDOW):
        for b in range(a):
            for mask in MASKS:
                assert any(not {a - at, b - at} & set(mask) for at in range(WINDOW - max(mask)))


def test_masks_of_every_length_miss_no_allowed_substitutions():
    for length in range(1, WINDOW + 1):
        span, chosen = masks(length)
        allowed = max(k for k in range(length) if length - k >= SHARE * length)
        for gone in combinations(range(length), allowed):
            places = [{at + k for k in mask} for mask in chosen for at in range(length - span + 1)]
            assert any(not place & set(gone) for place in places), (length, gone)


def test_short_benchmark_items_are_found(spark):
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in range(1, 14)] + [(20, "水的沸点是多少度")]
    rows = [(n, f"before {text} after") for n, text in items[:-1]] + [(20, "问题:水的沸点是多少度?")]
    rows += [(100 + n, text.replace(f"w{n}x{n // 2}", "other")) for n, text in items[:-1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = [(n, n) for n, _ in items] + [(100 + n, n) for n in range(5, 14)]
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == expected


def test_benchmark_items_are_found_despite_substitutions(spark, nothing):
    item = [f"w{i}" for i in range(30)]
    changed = [w if i % 6 else "x" for i, w in enumerate(item)]
    rows = [(1, "so " + " ".join(item)), (2, " ".join(changed).upper()), (3, " ".join(item[:9]) + " and more words follow here")]
    rows += [(4, None), (5, ""), (None, " ".join(item)), (6, ", ".join(item[10:24]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contaminated(docs, items).collect()}
    assert found == {(1, 7), (2, 7), (6, 7), (None, 7)}
    assert contaminated(nothing, items).count() == 0


def test_license_notices(spark, nothing):
    rows = [(i, f"Some prose first.\n{text}\nMore prose.") for i, text in enumerate(TEMPLATES.values())]
    rows += [(90, None), (91, "He lost his driving license on Monday, under the old bridge."), (92, "word " * 3000 + TEMPLATES["MIT"])]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {*enumerate(TEMPLATES), (92, "MIT")}
    for row in found:
        assert "icen" in (part := rows[row["doc_id"]][1] if row["doc_id"] < 90 else rows[-1][1])[row["start"] :][: row["length"]] or "reserved" in part
    assert license_notices(nothing).count() == 0


def test_license_notices_inside_paragraphs(spark):
    prose = "The harbour was quiet, and nobody on the long pier had seen the boats leave before the morning. " * 8
    rows = [(n * 100 + i, f"{prose[:n]} {t} {prose}") for i, t in enumerate(TEMPLATES.values()) for n in (0, 90, 431, 700)]
    rows += [(-1, f"{prose} {TEMPLATES['MIT']} {TEMPLATES['Apache-2.0']} {prose}")]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(n * 100 + i, name) for i, name in enumerate(TEMPLATES) for n in (0, 90, 431, 700)]
    assert sorted((r["doc_id"], r["license"]) for r in found) == sorted([*expected, (-1, "MIT"), (-1, "Apache-2.0")])


def test_wrapped_license_texts_and_headers(spark):
    # The files and their author are made up for the test.
    rows, expected = [], []
    for name, texts in TEXTS.items():
        for text in texts:
            lines = textwrap.wrap(" ".join(text.split()), 60)
            expected.append((len(rows), name))
            rows.append((len(rows), "import os\n# Copyright 2020 A. Author\n# " + "\n# ".join(lines) + "\n\nprint(os.name)\n"))
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == expected


@pytest.mark.parametrize("size", [3, 1000])
def test_token_files_of_any_block_size(spark, tmp_path, size, monkeypatch):
    monkeypatch.setattr("pitwall.llm.token_files.BLOCK_TOKENS", size)
    ids = np.array([5, 6, 9, 9, 1, 2, 3, 4, 5, 6, 7, 9, 8], dtype="<u2")
    (tmp_path / "tokens.bin").write_bytes(ids.tobytes())
    found = document_lengths(read_token_files(spark, str(tmp_path)), separator=9).orderBy("document").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 0, 2), (1, 3, 0), (2, 4, 7), (3, 12, 1)]


def test_the_best_branch_becomes_a_conversation_and_reads_back(spark):
    # Made-up chat turns; some hold the marks of the format itself.
    odd = "<|end|>\n<|assistant|>\n\\! | \\\\"
    rows = [("a", None, "user", odd, 1.0), ("b", "a", "assistant", "first", 0.1), ("c", "a", "assistant", odd, 0.9)]
    rows += [("d", "c", "user", None, 0.5), ("x", "y", "user", "loop", 1.0), ("y", "x", "user", "loop", 1.0)]
    rows += [(f"n{i:03}", f"n{i - 1:03}" if i else None, "user" if i % 2 == 0 else "assistant", str(i), 0.0) for i in range(70)]
    messages = spark.createDataFrame(rows, "message_id string, parent_id string, role string, text string, score double")
    found = {r["root"]: r for r in formatted(reply_paths(messages)).collect()}
    assert set(found) == {"a", "n000"}
    assert read_back(found["a"]["conversation"]) == [("user", odd), ("assistant", odd), ("user", "")]
    learn = [unescaped(found["a"]["conversation"][x["start"] : x["end"]]) for x in found["a"]["learn"]]
    assert learn == [odd]
    assert [t for _, t in read_back(found["n000"]["conversation"])] == [str(i) for i in range(70)]
    assert len(reply_paths(messages, branches=2).where("root = 'a'").select("leaf").distinct().collect()) == 2


def test_the_tokenizer_reads_special_strings_as_text():
    assert 50256 not in tokenizer(tokenizer_folder())("<|endoftext|>").tolist()
