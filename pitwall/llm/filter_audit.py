"""What each quality filter removes, alone and after the others, in every order of applying them.

Filters are judged once per document. A document's failures are a set, so a table of how many documents
fail each set holds all that any order of the filters can show; the orders are worked out on that table.

Only the filter for repeated texts looks at other documents. A counting Bloom filter over all texts comes
first: a text with a counter of one is unique for certain. Only texts that may repeat are shuffled, whole,
to find the smallest id of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pitwall.llm.tables import batch, bit_set, is_set, read_table, stored
from pitwall.llm.text import Powers, chunks, text_bytes, word_hashes

#: Counters of the Bloom filter: four per text, between these powers of two (the larger has 256 MB of bits).
LEAST_COUNTERS, MOST_COUNTERS = 20, 31

#: The filter that fails documents whose text a smaller id has too.
REPEATED = "E"

#: Stands for a missing id, after all others.
NO_ID = (1 << 63) - 1


#: Which bytes are capitals, odd symbols, or start a character in UTF-8.
CAPITAL, SYMBOL, STARTS = (np.zeros(256, dtype=bool) for _ in range(3))
CAPITAL[ord("A") : ord("Z") + 1] = True
SYMBOL[list(b"#$%&*|")] = True
STARTS[:0x80] = STARTS[0xC0:] = True

AS_WRITTEN = np.arange(256, dtype=np.uint8)


def text_failures(texts: pa.Array, powers: Powers) -> np.ndarray:
    """For each text whether it is too short, too repetitive, has too many capitals, or odd symbols."""
    data, offsets = text_bytes(texts)
    failed = np.zeros((len(offsets) - 1, 4), dtype=bool)
    for first, last in chunks(offsets):
        at = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        hashes, bounds = word_hashes(part, at, powers, AS_WRITTEN)
        words = np.diff(bounds)
        row = np.repeat(np.arange(len(words)), words)
        order = np.lexsort((hashes, row))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
        different = np.bincount(row[order][new], minlength=len(words))
        capitals, symbols, characters = (np.diff(_running(kind[part])[at]) for kind in (CAPITAL, SYMBOL, STARTS))
        failed[first:last] = np.stack(
            [words < 200, 100 * different < 50 * words, 100 * capitals > 2 * characters, symbols > 0], axis=1
        )
    return failed


def _running(flags: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total


def _with_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = Powers()
    names = np.array(["".join(c for i, c in enumerate("ABCD") if n >> i & 1) for n in range(16)], dtype=object)
    schema = pa.schema([("rank", pa.int64()), ("part", pa.string()), ("digest", pa.int64()), ("failed", pa.string())])
    for rows in batches:
        failed = text_failures(rows["text"], powers)
        yield batch(schema, rows["rank"], rows["part"], rows["digest"], names[failed @ np.array([1, 2, 4, 8])])


def _counters(digest: Column, bits: int) -> list[Column]:
    """The two counters of a text: the low bits of each half of its 64-bit digest."""
    last = F.lit((1 << bits) - 1).cast("long")
    return [digest.bitwiseAND(last), F.shiftrightunsigned(digest, 32).bitwiseAND(last)]


def may_repeat(digests: DataFrame, bits: int):
    """A function of a digest column: false only for digests that ``digests.digest`` holds once."""
    each = digests.select(F.explode(F.array(*_counters(F.col("digest"), bits))).alias("counter"))
    shared = each.groupBy("counter").count().where("count > 1")
    mask = bit_set(shared, "counter", 1 << bits)

    @pandas_udf("boolean")
    def repeats(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(is_set(mask, first.to_numpy()) & is_set(mask, second.to_numpy()))

    return lambda digest: repeats(*_counters(digest, bits))


def failures(documents: DataFrame) -> DataFrame:
    """``doc_id, part, failed`` per document: its source, and the letters of the filters that it fails, in order.

    NULL texts are empty and a NULL source is the empty string. Rows without an id come after all others, and
    rows with equal id and text don't repeat each other.
    """
    text = F.coalesce("text", F.lit(""))
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    part = F.coalesce("source", F.lit(""))
    rows = documents.select(rank.alias("rank"), part.alias("part"), F.xxhash64(text).alias("digest"), text.alias("text"))
    facts = stored(rows.mapInArrow(_with_failures, "rank long, part string, digest long, failed string"), "filter-failures")
    bits = min(MOST_COUNTERS, max(LEAST_COUNTERS, (4 * facts.count()).bit_length()))
    repeats = may_repeat(facts, bits)
    possible = rows.where(repeats(F.col("digest")))
    first = possible.groupBy("text").agg(F.min("rank").alias("rank")).select("rank", F.xxhash64("text").alias("digest"), F.lit(True).alias("first"))
    repeated = F.col("first").isNull() & repeats(F.col("digest"))
    return facts.join(first, ["rank", "digest"], "left").select(
        F.when(F.col("rank") != NO_ID, F.col("rank")).alias("doc_id"),
        "part",
        F.concat("failed", F.when(repeated, REPEATED).otherwise("")).alias("failed"),
    )


def audit(failed: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Counts of documents for each part, order of the filters and step, from :func:`failures`.

    ``kept`` pass all filters up to this step; ``removed`` fail first here; ``redundant`` fail here but were
    removed before; ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are removed here and
    labelled so; of several labels of an id the larger counts. ``shapley`` is what the step's filter removes,
    summed over all orders: a document that fails k filters is removed by each in one kth of the orders.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counts = (
        failed.join(marks, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    )
    orders = ["".join(order) for order in permutations(filters)]
    steps = counts.select("*", F.explode(F.lit(orders)).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step")
    )
    letter = F.expr("substring(filter_order, step, 1)")
    fails = F.col("failed").contains(letter)
    before = "substring(filter_order, 1, step - 1)"
    passed_before = F.expr(f"translate({before}, failed, '') = {before}")
    here = fails & passed_before
    share = F.lit(len(orders)) / F.greatest(F.length("failed"), F.lit(1))

    def total(when: Column, what: str | Column = "n") -> Column:
        return F.sum(F.when(when, F.col(what) if isinstance(what, str) else what).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(passed_before & ~fails).alias("kept"),
        total(here).alias("removed"),
        total(fails & ~passed_before).alias("redundant"),
        total(F.col("failed") == letter).alias("unique_fails"),
        total(here, "good").alias("good_lost"),
        total(here, "toxic").alias("toxic_lost"),
        total(fails, F.col("n") * F.round(share).cast("long")).alias("shapley"),
    )


def run_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Effects of five text filters on ``documents``, per source and for all 120 orders of applying them."""
    return audit(failures(read_table(spark, root, "documents")), read_table(spark, root, "labels"))
