"""License notices in documents, found by how well each notice's template helps to compress a text.

A text is read as a row of words, so line breaks and comment marks don't matter. Around each word that notices
use, windows little longer than a template are compressed on their own and again with the template as a raw
dictionary. The more wording the two share, the smaller the second result. Where it is small enough, the exact
difference in words confirms or rejects the template.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.license_texts import TEXTS
from pitwall.llm.tables import batch, read_table

#: Common short notices, by the SPDX id of the license that they grant.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LicenseRef-reserved": "All rights reserved.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, v. 2.0.",
}

#: All known wordings of each license: the short notice, headers and full texts, and the SPDX line.
WORDINGS = {
    name: (*([TEMPLATES[name]] if name in TEMPLATES else []), *TEXTS.get(name, ()), f"SPDX-License-Identifier: {name}")
    for name in sorted({*TEMPLATES, *TEXTS})
}

#: Only windows with one of these words are compressed.
CANDIDATE = r"(?i)licen[sc]|rights\W+reserved|copyright|public\W+domain|redistribut"

FOUND = "doc_id long, start long, length long, license string, reduction double, wording double"


def _words(text: str) -> list[re.Match]:
    return list(re.finditer(r"\w+(?:\.\d+)*", text))


def _aligned(template: list[str], words: list[str], least: float) -> Iterator[tuple[int, int, float]]:
    """Where ``words`` has the template: first and last word, and the share of the template's words in order.

    Numbers have to agree, as they tell the versions of a license apart.
    """
    n, todo = len(template), [(0, len(words))]
    slack = int(n / least) - n
    while todo:
        low, high = todo.pop()
        if high - low < least * n:
            continue
        run = SequenceMatcher(None, template, words, autojunk=False).find_longest_match(0, n, low, high)
        # Words left out or put in cut a notice into so many runs at most.
        if run.size * (n * (1 - least) + slack + 1) < least * n:
            continue
        begin = max(low, run.b - run.a - slack)
        near = words[begin : min(high, run.b - run.a + n + slack)]
        same = [m for m in SequenceMatcher(None, template, near, autojunk=False).get_matching_blocks() if m.size]
        shared = {i for m in same for i in range(m.a, m.a + m.size)}
        first, last = run.b, run.b + run.size - 1
        if len(shared) >= least * n and all(i in shared for i, w in enumerate(template) if w[0].isdigit()):
            first, last = begin + same[0].b, begin + same[-1].b + same[-1].size - 1
            yield first, last, len(shared) / n
        todo += [(low, first), (last + 1, high)]


def finder(templates: Mapping[str, str | Sequence[str]], least_reduction: float, least_wording: float):
    """A function from a text to ``start, length, license, reduction, wording`` of each notice in it."""
    plain, candidate = zstandard.ZstdCompressor(level=3, write_content_size=False), re.compile(CANDIDATE)
    known = []
    for name, texts in templates.items():
        for text in [texts] if isinstance(texts, str) else texts:
            words = [m[0].lower() for m in _words(text)]
            # The last bytes of a dictionary are never matched.
            content = " ".join(words).encode() + b"\n" * 16
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed = zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=data)
            known.append((name, words, len(" ".join(words)), primed))

    def find(text: str) -> list[tuple[int, int, str, float, float]]:
        places = _words(text)
        words = [m[0].lower() for m in places]
        starts, at = [], 0
        for word in words:
            starts.append(at)
            at += len(word) + 1
        hits = [m.start() for m in candidate.finditer(" ".join(words))]
        found = {}
        for name, template, size, primed in known:
            # Windows overlap by the length of a notice, so one of them has it whole.
            step = size // 4 + 1
            length = int(size / least_wording) + 8 + step
            for k in sorted({k for hit in hits for k in range(max(0, (hit - length) // step + 1), hit // step + 1)}):
                low, high = bisect_left(starts, k * step), bisect_left(starts, k * step + length)
                block = " ".join(words[low:high]).encode()
                reduction = 1 - len(primed.compress(block)) / len(plain.compress(block))
                if reduction < least_reduction:
                    continue
                for first, last, wording in _aligned(template, words[low:high], least_wording):
                    key = (wording * len(template), wording, name, low + first, low + last)
                    found[key] = max(reduction, found.get(key, 0))
        # Licenses share wording: of notices in one place, the one with the most words in common counts.
        taken, notices = [], []
        for key in sorted(found, reverse=True):
            _, wording, name, first, last = key
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                start = places[first].start()
                notices.append((start, places[last].end() - start, name, found[key], wording))
        return sorted(notices)

    return find


def license_notices(
    documents: DataFrame,
    templates: Mapping[str, str | Sequence[str]] = WORDINGS,
    least_reduction: float = 0.15,
    least_wording: float = 0.9,
) -> DataFrame:
    """The notices in the texts of ``documents`` (``doc_id, text``), a row for each.

    ``templates`` has one or more wordings for each license. Returns ``doc_id, start, length`` of the notice in
    characters, the ``license``, by how much its template shrank the compressed words around, and the share of
    the template's words that the notice has in order. A NULL text has none; repeated rows and ids are read
    like others. Other columns are not read.
    """
    schema = pa.schema(
        [
            *((c, pa.int64()) for c in ("doc_id", "start", "length")),
            ("license", pa.string()),
            ("reduction", pa.float64()),
            ("wording", pa.float64()),
        ]
    )
    templates = dict(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder(templates, least_reduction, least_wording)
        for rows in batches:
            found = []
            for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"], strict=True):
                found += [(doc_id, *notice) for notice in find(text.as_py())]
            if found:
                yield batch(schema, *zip(*found))

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.where(F.col("text").rlike(CANDIDATE)).mapInArrow(run, FOUND)


def run_license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in ``documents``."""
    return license_notices(read_table(spark, root, "documents"))
