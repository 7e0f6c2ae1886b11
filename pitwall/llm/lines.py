"""Dedup of lines and sentences by their hashes.

Texts are cut after line breaks, and lines after sentence ends. Whole lines of any length and long sentences
are normalised and hashed; for every digest the earliest occurrence is found by an aggregation, and all others
are removed. Only digests that occur more than once are joined back to the units, so a line that a third of
the corpus holds is one row there.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pitwall.llm.tables import read_table, stored

#: Zero-width places after a line break, and after a sentence end.
LINE_ENDS, SENTENCE_ENDS = r"(?<=\n)", r"(?<=[.!?。！？])"
#: Scripts without spaces between words; each of their letters counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
#: A unit is numbered by its line and, from 1, its sentence in the line; 0 is the line as a whole.
LINE = 1 << 32


def _plain(text: str) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


CUT = "text string, starts array<int>, lengths array<int>, which array<int>"


def _cut(texts: pd.Series, units: pd.Series) -> pd.DataFrame:
    """Each text without its ``units``, given in order, and where they were; ``which`` has their indexes."""
    rows = []
    for text, gone in zip(texts, units, strict=True):
        if text is None:
            rows.append((None, None, None, None))
            continue
        by_line = {}
        for n, unit in enumerate(gone):
            by_line.setdefault(int(unit) // LINE, {})[int(unit) % LINE] = n
        kept, spans, at = [], [], 0
        for i, line in enumerate(re.split(LINE_ENDS, text)):
            here = by_line.get(i, {})
            parts = enumerate(re.split(SENTENCE_ENDS, line), 1) if here and 0 not in here else [(0, line)]
            for k, part in parts:
                if k in here:
                    spans.append((at, len(part), here[k]))
                else:
                    kept.append(part)
                at += len(part)
        rows.append(("".join(kept), *([s[k] for s in spans] for k in range(3))))
    return pd.DataFrame(rows, columns=["text", "starts", "lengths", "which"])


def without_repeated_units(documents: DataFrame, min_words: int = 8) -> DataFrame:
    """``doc_id, text, n_removed, removed`` of each row of ``documents`` (``doc_id, text``).

    A line goes when an equal line or sentence comes earlier: in a smaller ``doc_id``, or before in the same
    text. So does a sentence of ``min_words`` words or more inside a line that stays; shorter ones are too
    common to be taken out of their context. Equal means the same letters and digits in the same words, case
    aside; lines without any stay. ``removed`` has ``start`` and ``length`` of each in characters of the
    original text, and ``kept_in``, the document where it comes first. A NULL text stays NULL. NULL ids come
    first, texts under one id in an order of their own, and a row repeated as a whole counts as one text, in
    every copy. Columns other than ``doc_id`` and ``text`` are not read.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    lines = texts.select("doc_id", "key", F.posexplode(F.split("text", LINE_ENDS)).alias("line", "part"))
    lines = lines.withColumn("plain", _plain("part")).where("plain != ''")
    units = lines.select(
        "doc_id",
        "key",
        "line",
        F.xxhash64("plain").alias("whole"),
        F.posexplode(F.concat(F.array("plain"), F.split("part", SENTENCE_ENDS))).alias("sentence", "part"),
    )
    units = units.withColumn("plain", F.when(F.col("sentence") == 0, F.col("part")).otherwise(_plain("part")))
    long_ = F.col("plain").rlike(rf"^(?:(?:[{UNSPACED}]|[^ {UNSPACED}]++) ?+){{{min_words}}}")
    # A sentence that is all of its line is compared as the line.
    units = units.where((F.col("sentence") == 0) | long_ & (F.xxhash64("plain") != F.col("whole")))
    units = units.select(
        F.xxhash64("plain").alias("digest"),
        F.xxhash64(F.lit(1), "plain").alias("more"),  # 128 bits in all
        F.struct("doc_id", "key", (F.col("line") * F.lit(LINE) + F.col("sentence")).alias("unit")).alias("place"),
    )
    units = stored(units, "text-units")
    first = units.groupBy("digest", "more").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    first = first.where("first != last").drop("last")
    repeats = units.join(first, ["digest", "more"]).where(F.col("place") != F.col("first"))
    repeats = repeats.groupBy(F.col("place.key").alias("key")).agg(
        F.array_sort(F.collect_set(F.struct("place.unit", F.col("first.doc_id").alias("kept_in")))).alias("gone")
    )

    rows = texts.join(repeats, "key", "left")
    changed = F.col("gone").isNotNull()
    rows = rows.withColumn("cut", pandas_udf(_cut, CUT)(F.when(changed, F.col("text")), F.col("gone.unit")))
    removed = F.transform(
        "cut.which",
        lambda n, i: F.struct(
            F.get("cut.starts", i).alias("start"),
            F.get("cut.lengths", i).alias("length"),
            F.get("gone.kept_in", n).alias("kept_in"),
        ),
    )
    return rows.select(
        "doc_id",
        F.when(changed, F.col("cut.text")).otherwise(F.col("text")).alias("text"),
        F.when(changed, F.size("cut.which")).otherwise(0).alias("n_removed"),
        F.when(changed, removed).alias("removed"),
    )


def run_without_repeated_units(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` without the sentences and lines that an earlier document has."""
    return without_repeated_units(read_table(spark, root, "documents"))
