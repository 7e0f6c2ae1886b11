"""Phrases whose words keep together, counted with suffix trees that are built in separate groups.

A suffix is a word with up to three that follow it in the same piece of text. All suffixes with the same
first words go to one group, which sorts them and reads how often each phrase occurs from the leaves below
it. Groups hold a bounded number of suffixes: where a first word is frequent, the words after it decide too,
up to the first that is rarer. Only phrases of frequent words alone are then spread over groups, and their
counts are added up at the end.

Words are told apart, with their language, by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import batch, bit_set, is_set, read_table, stored
from pitwall.llm.text import ASCII_LOWER, Powers, chunks, mix, span_hashes, text_bytes, word_spans

#: Words of the longest phrase.
DEPTH = 4

#: Suffixes that a group holds, about; it takes some 60 bytes for each.
BUDGET = 1 << 21

#: Bytes of text whose suffixes are sorted and counted before they are sent.
SENT_AT_ONCE = 4 << 20

#: The most frequent words have the same number everywhere; others are sent along with the suffixes that use them.
NUMBERED = (1 << 15) - 1

#: Bits of the sets of frequent words: 1 MB each. With very many words some rare ones pass as frequent, at a cost only.
WORD_BITS = 1 << 23

#: Bytes that end a piece of text, and those between words.
ENDS_PIECE = np.zeros(256, dtype=bool)
ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BETWEEN_WORDS = ENDS_PIECE.copy()
BETWEEN_WORDS[[0x20, 0x09]] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORDS = pa.schema([("word_id", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])
_SENT = pa.schema([("group", pa.int64()), ("words", pa.binary()), ("codes", pa.binary()), ("counts", pa.binary())])
_PHRASES = pa.schema([("words", pa.list_(pa.int64())), ("n", pa.int64())])


def _words(rows: pa.RecordBatch, powers: Powers, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For texts of about ``size`` bytes at a time: bytes, word starts and ends, ids, rows and pieces of the words."""
    data, offsets = text_bytes(rows["text"])
    seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in rows["lang"].to_pylist()], dtype=np.uint64)
    for first, last in chunks(offsets, size):
        part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        if not len(part):
            continue
        starts, ends = word_spans(part, at, BETWEEN_WORDS)
        ids = np.empty(len(starts), dtype=np.uint64)
        # A hash needs eight numbers for each byte of text, so it takes a few texts at a time.
        bounds = np.searchsorted(starts, at)
        for a, b in chunks(at):
            own = slice(bounds[a], bounds[b])
            ids[own] = span_hashes(part[at[a] : at[b]], starts[own] - at[a], ends[own] - at[a], powers)
        row = np.searchsorted(at, starts, side="right") - 1
        ids = mix(ids + seeds[first + row] * _STEP)
        piece = np.cumsum(ENDS_PIECE[part], dtype=np.int32)[starts]
        yield part, starts, ends, ids, first + row, piece


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = Powers()
    for rows in batches:
        for part, starts, ends, ids, row, _ in _words(rows, powers, SENT_AT_ONCE):
            different, place, n = np.unique(ids, return_index=True, return_counts=True)
            lengths = ends[place] - starts[place]
            offsets = np.zeros(len(place) + 1, dtype=np.int32)
            np.cumsum(lengths, out=offsets[1:])
            letters = ASCII_LOWER[part[np.repeat(starts[place] - offsets[:-1], lengths) + np.arange(offsets[-1])]]
            words = pa.Array.from_buffers(pa.string(), len(place), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
            langs = rows["lang"].take(pa.array(row[place])).cast(pa.string())
            yield batch(_WORDS, different.view(np.int64), langs, words, n)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word_id, lang, word, n``: how often each language has each word."""
    counted = texts.mapInArrow(_counted_words, "word_id long, lang string, word string, n long")
    return counted.groupBy("word_id", "lang", "word").agg(F.sum("n").alias("n"))


def _place(ids: np.ndarray) -> np.ndarray:
    return (ids & np.uint64(WORD_BITS - 1)).astype(np.int64)


def _word_set(words: DataFrame) -> np.ndarray:
    return bit_set(words.select(F.col("word_id").bitwiseAND(WORD_BITS - 1).alias("place")), "place", WORD_BITS)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the one before."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _suffix_sender(counted: np.ndarray, frequent: np.ndarray, numbered: np.ndarray, groups: int):
    """Sends the suffixes of words in the set ``counted`` to their groups, equal ones of a stretch of text as one."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for rows in batches:
            for *_, ids, row, piece in _words(rows, powers, SENT_AT_ONCE):
                known = is_set(counted, _place(ids))
                follows = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1]) & known[1:] & known[:-1]
                first = np.flatnonzero(follows)
                if not len(first):
                    continue
                words, codes = np.unique(ids, return_inverse=True)
                often = is_set(frequent, _place(words))
                follows = np.concatenate([follows, np.zeros(DEPTH, dtype=bool)])
                # Codes count from 1, and 0 stands for no word.
                suffix = np.zeros((DEPTH, len(first)), dtype=np.uint32)
                suffix[0] = codes[first] + 1
                route, on, goes_on = mix(ids[first]), often[codes[first]], np.ones(len(first), dtype=bool)
                for k in range(1, DEPTH):
                    goes_on &= follows[first + k - 1]
                    here = codes[np.where(goes_on, first + k, 0)]
                    suffix[k] = np.where(goes_on, here + 1, 0)
                    on &= goes_on
                    route = np.where(on, mix(route * _STEP + words[here]), route)
                    on &= often[here]
                yield from _packed(words, suffix, (route % np.uint64(groups)).astype(np.int64), numbered)

    return send


def _packed(words: np.ndarray, suffix: np.ndarray, group: np.ndarray, numbered: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each group: its suffixes with their counts, and those of its words that aren't ``numbered``.

    A suffix is four numbers: 0 for no word, then the numbered words, then the row's own.
    """
    place = np.searchsorted(numbered, words)
    place[place == len(numbered)] = 0
    same = numbered[place] == words if len(numbered) else np.zeros(len(words), dtype=bool)
    numbers = np.concatenate([[0], np.where(same, place + 1, -1)])
    high = suffix[0].astype(np.uint64) << np.uint64(32) | suffix[1]
    low = suffix[2].astype(np.uint64) << np.uint64(32) | suffix[3]
    order = np.lexsort((low, high, group))
    starts = _runs(group[order], high[order], low[order])
    counts = np.diff(np.append(starts, len(order))).astype(np.uint32)
    suffix, group = suffix[:, order[starts]], group[order[starts]]
    firsts = _runs(group)
    for a, b in zip(firsts, np.append(firsts[1:], len(group)), strict=True):
        used, codes = np.unique(suffix[:, a:b], return_inverse=True)
        number = numbers[used]
        own = number < 0
        number[own] = len(numbered) + 1 + np.arange(own.sum())
        codes = number.astype(_kind(len(numbered) + own.sum()))[codes]
        yield batch(_SENT, [group[a]], [words[used[own] - 1].tobytes()], [codes.tobytes()], [counts[a:b].tobytes()])


def _kind(largest: int) -> type:
    return np.uint16 if largest < 1 << 16 else np.uint32


def _group_reader(frequent: np.ndarray, numbered: np.ndarray, least: int):
    """Counts the phrases of each group, from rows that are sorted by group."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts = None, []
        for rows in batches:
            for number, *part in zip(*(rows[name].to_pylist() for name in _SENT.names), strict=True):
                if number != group and parts:
                    yield _phrases(parts, frequent, numbered, least)
                    parts = []
                group = number
                parts.append(part)
        if parts:
            yield _phrases(parts, frequent, numbered, least)

    return read


def _phrases(parts: list, frequent: np.ndarray, numbered: np.ndarray, least: int) -> pa.RecordBatch:
    """Phrases of two words or more and their counts, from a group's sorted suffixes."""
    dictionaries = [np.frombuffer(part[0], dtype=np.uint64) for part in parts]
    words, places = np.unique(np.concatenate([numbered, *dictionaries]), return_inverse=True)
    places = places.astype(np.uint64) + np.uint64(1)
    shared, codes, at = np.concatenate([np.zeros(1, np.uint64), places[: len(numbered)]]), [], len(numbered)
    for (_, packed, counts), own in zip(parts, dictionaries, strict=True):
        number = np.concatenate([shared, places[at : at + len(own)]])
        packed = np.frombuffer(packed, dtype=_kind(len(numbered) + len(own)))
        codes.append(number[packed.reshape(DEPTH, len(counts) // 4)])
        at += len(own)
    counts = np.concatenate([np.frombuffer(part[2], dtype=np.uint32) for part in parts]).astype(np.int64)
    suffix = np.concatenate(codes, axis=1)
    high, low = suffix[0] << np.uint64(32) | suffix[1], suffix[2] << np.uint64(32) | suffix[3]
    order = np.lexsort((low, high))
    high, low, counts = high[order], low[order], counts[order]
    often = np.concatenate([[False], is_set(frequent, _place(words))])
    known = np.concatenate([np.zeros(1, np.uint64), words]).view(np.int64)
    found, sizes, totals = [], [], []
    for depth, keys in ((2, (high,)), (3, (high, low >> np.uint64(32))), (4, (high, low))):
        starts = _runs(*keys)
        n = np.add.reduceat(counts, starts)
        phrase = suffix[:depth, order[starts]].astype(np.int64)
        spread = often[phrase].all(axis=0) if depth < DEPTH else False
        kept = (phrase[-1] > 0) & ((n >= least) | spread)
        found.append(known[phrase[:, kept]].T.ravel())
        sizes.append(np.full(kept.sum(), depth))
        totals.append(n[kept])
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
    return batch(_PHRASES, pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found))), np.concatenate(totals))


def phrase_counts(texts: DataFrame, words: DataFrame, least: int, budget: int = BUDGET) -> DataFrame:
    """``words, n``: phrases of 2 to 4 words, as arrays of word ids, that occur ``least`` times or more."""
    often = words.where(F.col("n") >= least)
    counted = _word_set(often)
    first = often.orderBy(F.desc("n"), "word_id").limit(NUMBERED).select("word_id").collect()
    numbered = np.sort(np.array([row[0] for row in first], dtype=np.int64).view(np.uint64))
    frequent = _word_set(words.where(F.col("n") > budget // 4))
    total = words.agg(F.sum("n")).head()[0] or 0
    groups = 1 + 2 * total // budget
    sent = texts.mapInArrow(_suffix_sender(counted, frequent, numbered, groups), "group long, words binary, codes binary, counts binary")
    gathered = sent.repartition(groups, "group").sortWithinPartitions("group")
    phrases = gathered.mapInArrow(_group_reader(frequent, numbered, least), "words array<long>, n long")
    return phrases.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _exact(name: str) -> Column:
    return F.col(name).cast("decimal(20,0)")


def scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``words, a, l, r, score``: each phrase at the cut that separates its words best.

    ``score`` is 2,000,000 a / (l + r), rounded down, for a phrase that occurs ``a`` times, and its parts ``l``
    and ``r`` times. The lowest score of all cuts counts; of equal ones, the cut with the shorter first part.
    """
    known = phrases.unionByName(words.select(F.array("word_id").alias("words"), "n"))
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select("*", F.slice("words", 1, F.col("k")).alias("first"), F.expr("slice(words, k + 1, size(words) - k)").alias("rest"))
    cuts = cuts.join(known.select(F.col("words").alias("first"), F.col("n").alias("l")), "first")
    cuts = cuts.join(known.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (l + r)")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")
    return cuts.groupBy("words", "a").agg(best).select("words", "a", "best.l", "best.r", "best.score")


def parts_of_longer(phrases: DataFrame, percent: int = 80) -> DataFrame:
    """Phrases that stand inside a longer one at least ``percent`` of the times that they occur."""
    places = [(start, size) for size in range(2, DEPTH) for start in range(1, DEPTH - size + 2)]
    inside = [F.when(F.size("words") >= start + size - 1, F.slice("words", start, size)) for start, size in places]
    longer = phrases.where(F.size("words") > 2).select(F.size("words").alias("size"), "n", F.explode(F.array(*inside)).alias("words"))
    longer = longer.where(F.col("words").isNotNull() & (F.size("words") < F.col("size")))
    most = longer.groupBy("words").agg(F.max("n").alias("longer"))
    return phrases.join(most, "words").where(100 * _exact("longer") >= percent * _exact("n")).select("words")


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, budget: int = BUDGET) -> DataFrame:
    """The ``top`` best phrases of 2 to 4 words of each language, by :func:`scored`.

    Phrases occur ``least`` times or more, within a piece of text between punctuation marks or line ends. Those
    that mostly stand inside a longer phrase are left out. ``n`` is the number of words of the language. NULL
    texts are empty, a NULL language is ``und``, and A-Z count as a-z. Repeated rows count each time.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = stored(word_counts(texts), "words")
    phrases = stored(phrase_counts(texts, words, least, budget), "phrases")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("words_in_lang"))
    usual = words.where(F.col("n") >= least)
    best = scored(phrases, usual).join(parts_of_longer(phrases), "words", "left_anti")
    langs = usual.select(F.col("word_id").alias("head"), "lang")
    best = best.withColumn("head", F.col("words")[0]).join(langs, "head")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = best.withColumn("place", F.rank().over(order)).where(F.col("place") <= top)
    spelt = (
        best.select("lang", "words", "a", "l", "r", "score", F.posexplode("words").alias("at", "word_id"))
        .join(usual.select("word_id", "word"), "word_id")
        .groupBy("lang", "words", "a", "l", "r", "score")
        .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"))
        .select("lang", F.array_join("spelt.word", " ").alias("phrase"), "a", "l", "r", "score")
    )
    rank = F.row_number().over(order.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    return (
        spelt.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .join(sizes, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", F.col("words_in_lang").alias("n"), "score")
    )


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in ``documents``."""
    return collocations(read_table(spark, root, "documents"))
