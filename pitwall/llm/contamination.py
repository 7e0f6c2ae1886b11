"""Benchmark decontamination with spaced seeds, in DataFrame functions only.

A mask is a fixed choice of word positions. Hashes of the words that it picks, at every place of the
documents and of the benchmark items, are joined; words between the picked ones are ignored, so a hit
survives substitutions there. Around each hit the aligned words are compared: an item counts as found
when, in ``WINDOW`` words in a row, at most a fifth were substituted. Of all ways to substitute two words
of twelve or more, each leaves one place where either mask finds what it picks. Shorter items have masks of
their own length, so nothing above the threshold is missed.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.lines import UNSPACED
from pitwall.llm.tables import read_table

MASKS = ((0, 1, 3, 6, 7), (0, 1, 4, 6, 7))
SPAN = 8
WINDOW = 13
SHARE = 0.8
#: Items of at least so many words are found by MASKS.
LONG = 12

#: Seeds of the benchmark, of about 30 bytes, that are sent to all tasks at most; more are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000


def word_hashes(text: str) -> Column:
    """Hashes of the letter and digit runs of a text column, lower-cased.

    In scripts without spaces between words, each letter is one.
    """
    words = F.split(F.lower(F.col(text)), rf"[^\p{{L}}\p{{N}}]+|(?<=[{UNSPACED}])|(?=[{UNSPACED}])")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def masks(length: int) -> tuple[int, tuple[tuple[int, ...], ...]]:
    """The span of the masks for items of ``length`` words, and the masks.

    A short item is cut into two blocks more than words may be substituted, so two blocks are always whole.
    """
    if length >= LONG:
        return SPAN, MASKS
    count = length - ceil(SHARE * length) + 2
    blocks = [range(length * n // count, length * (n + 1) // count) for n in range(count)]
    return length, tuple((*one, *other) for one, other in combinations(blocks, 2))


def _seeds(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """For each place ``at`` of ``words`` and each mask for items of ``lengths`` a row with the ``seed``."""
    least = min(masks(length)[0] for length in lengths)
    last = F.size("words") - least
    places = texts.select("*", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    picked = []
    for length in lengths:
        span, chosen = masks(length)
        for n, mask in enumerate(chosen):
            seed = F.xxhash64(F.lit(100 * length + n), *(F.get("words", F.col("at") + k) for k in mask))
            picked.append(seed if span == least else F.when(F.col("at") + span <= F.size("words"), seed))
    return places.select("*", F.explode(F.array(*picked)).alias("seed"))


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which items of ``benchmark`` (``item_id, text``) are found in ``documents`` (``doc_id, text``).

    Returns a row for each pair: ``doc_id, text_hash, item_id, matching, first_word, last_word`` with the
    most equal words of one window and where the item lies in the document, in words. ``text_hash`` is
    ``xxhash64(text)``, for rows without an id of their own. An item of up to 12 words is one window, and one of
    up to 4 is found as an exact copy only. Words are runs of letters and digits, case aside, or single letters
    in scripts without spaces. Other columns are not read.
    """
    items = benchmark.select("item_id", word_hashes("text").alias("words"))
    kind = F.least(F.size("words"), F.lit(LONG))
    lengths = sorted(n for (n,) in items.where("size(words) > 0").select(kind).distinct().collect()) or [LONG]
    places = reduce(DataFrame.unionByName, (_seeds(items.where(kind == n), [n]) for n in lengths))
    places = places.select("seed", "item_id", F.col("at").alias("item_at"))
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    seeds = _seeds(texts.select("text_hash", word_hashes("text").alias("words")), lengths)
    seeds = seeds.select("text_hash", "at", "seed")
    if places.count() <= BROADCAST_SEEDS:
        places = F.broadcast(places)
    hits = seeds.join(places, "seed").select("text_hash", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
    # One row for each text, item and shift of one against the other; few texts have any.
    hits = hits.groupBy("text_hash", "item_id", "shift").count().drop("count")
    hits = hits.join(items.withColumnRenamed("words", "item_words"), "item_id")
    asked = hits.groupBy("text_hash").agg(F.collect_list(F.struct("item_id", "shift", "item_words")).alias("asked"))

    found = texts.join(asked, "text_hash").select("doc_id", "text_hash", word_hashes("text").alias("words"), "asked")
    found = found.select("doc_id", "text_hash", "words", F.explode("asked").alias("hit"))
    item, shift = F.col("hit.item_words"), F.col("hit.shift")
    window = F.least(F.size(item), F.lit(WINDOW))
    # The part of the item that lies inside the text, word by word: 1 where both agree.
    first, last = F.greatest(F.lit(0), -shift), F.least(F.size(item), F.size("words") - shift) - 1
    found = found.select(
        "doc_id",
        "text_hash",
        F.col("hit.item_id").alias("item_id"),
        (first + shift).alias("first_word"),
        window.alias("window"),
        F.transform(
            F.sequence(first, last), lambda i: F.when(F.get("words", i + shift) == F.get(item, i), 1).otherwise(0)
        ).alias("equal"),
    )
    starts = F.when(F.size("equal") >= F.col("window"), F.sequence(F.lit(1), F.size("equal") - F.col("window") + 1))
    sums = F.transform(
        starts, lambda i: F.aggregate(F.slice("equal", i, F.col("window")), F.lit(0), lambda total, x: total + x)
    )
    found = found.withColumn("matching", F.array_max(sums)).where(F.col("matching") >= SHARE * F.col("window"))
    return found.groupBy("doc_id", "text_hash", "item_id").agg(
        F.max("matching").alias("matching"),
        F.min("first_word").alias("first_word"),
        F.max(F.col("first_word") + F.size("equal") - 1).alias("last_word"),
    )


def run_contaminated(spark: SparkSession, root: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
