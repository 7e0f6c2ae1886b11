"""Best-fit packing of tokenised documents into training sequences, improved by swaps.

Documents longer than a sequence are cut so that only their first piece is short. All pieces that fill
a sequence are done; the others are dealt out in shards at random and packed shard by shard: largest
piece first, each into the fullest sequence that still takes it. Then a local search empties underfull
sequences one at a time, the emptiest first. It moves a piece to another sequence where it fits, trades
one piece for a shorter one, or two for one, whenever that fills the other sequence further. The sum of
squared fills grows with every step, so the search ends. A shard leaves at most a few sequences that are
not nearly full, and shards hold tens of thousands of pieces each.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tables import batch, read_table, tidy
from pitwall.llm.tokens import tokenizer, tokenizer_folder

#: Documents to a shard, on average.
SHARD_DOCUMENTS = 40_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(folder: str, size: int, end: int):
    """Each text as ids followed by ``end``, cut into pieces of ``size`` from its end."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), *((c, pa.int64()) for c in ("start", "length", "ids_crc32"))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(folder, named=True)
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"], strict=True):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end)).astype("<u4")
                cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    out.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            if out:
                yield batch(schema, *zip(*out))

    return run


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of item numbers: items from the longest, each to the fullest bin with room for it."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms: list[int] = []  # those for which there is a bin, in order
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[item]
        at = bisect_right(rooms, length - 1)
        if at == len(rooms):
            number, room = len(bins), size
            bins.append([])
        else:
            room = rooms[at]
            number = with_room[room].pop()
            if not with_room[room]:
                del rooms[at]
        bins[number].append(item)
        left = room - length
        if left:
            if not with_room[left]:
                insort(rooms, left)
            with_room[left].append(number)
    return bins


def emptied(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Bins after the local search: as long as the emptiest one can be emptied, it is."""
    fills = [sum(lengths[i] for i in b) for b in bins]
    order = sorted((n for n in range(len(bins)) if fills[n] < size), key=lambda n: fills[n])
    spare = sum(size - fills[n] for n in order)
    while order and spare - (size - fills[order[0]]) >= fills[order[0]]:
        source = order.pop(0)
        spare -= size - fills[source]
        items = sorted((lengths[i], i) for i in bins[source])
        moved = True
        while items and moved:
            moved = False
            for n in reversed(order):
                room = size - fills[n]
                if not room or not items:
                    continue
                trade = _best_trade(items, [(lengths[i], i) for i in bins[n]], room)
                if trade is None:
                    continue
                given, taken = trade
                for x in given:
                    items.remove(x)
                    bins[n].append(x[1])
                for x in taken:
                    insort(items, x)
                    bins[n].remove(x[1])
                gain = sum(x[0] for x in given) - sum(x[0] for x in taken)
                fills[n] += gain
                spare -= gain
                moved = True
        bins[source] = [i for _, i in items]
        fills[source] = sum(x[0] for x in items)
        if items:
            break
    return [b for b in bins if b]


def _best_trade(items: list[tuple[int, int]], others: list[tuple[int, int]], room: int):
    """``given, taken``: the exchange that fills a bin of ``others`` the most, or None."""
    best, result = 0, None

    def fitting(limit: int):
        at = bisect_right(items, (limit, 1 << 62)) - 1
        return items[at] if at >= 0 else None

    if (x := fitting(room)) is not None:
        best, result = x[0], ([x], [])
    for y in others:
        if (x := fitting(y[0] + room)) is not None and x[0] - y[0] > best:
            best, result = x[0] - y[0], ([x], [y])
        if best == room:
            return result
    for y in others:
        for first in items[:64]:
            second = fitting(y[0] + room - first[0])
            if second is None:
                break
            if second is not first and first[0] + second[0] - y[0] > best:
                best, result = first[0] + second[0] - y[0], ([first, second], [y])
    return result


def _packed(size: int):
    """One shard of pieces with the sequence and the offset of each."""

    def run(key: tuple, pieces: pa.Table) -> pa.Table:
        lengths = pieces["length"].to_pylist()
        bins = emptied(best_fit(lengths, size), lengths, size)
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, items in enumerate(bins):
            at = 0
            for item in items:
                sequence[item], offset[item] = (key[0].as_py() << 40) + number, at
                at += lengths[item]
        kept = pieces.drop_columns(["shard"])
        return kept.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return run


def packed(documents: DataFrame, folder: str, size: int = 2048, end: int = 0) -> DataFrame:
    """Where each piece of each row of ``documents`` (``doc_id, text``) goes.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A text, empty if NULL, becomes
    its ids by the vocabulary in ``folder`` and the id ``end``. ``start`` is the piece's first token in its
    text, ``ids_crc32`` a checksum of its ids as little-endian 32-bit numbers, ``offset`` its place in the
    sequence, without gaps. Repeated rows and ids, and NULL ids, are packed like others. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    shards = -(-documents.count() // SHARD_DOCUMENTS) or 1
    pieces = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        tidy(_pieces(folder, size, end)), PIECES
    )
    shard = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards))
    schema = f"{PIECES}, sequence_id long, offset long"
    return pieces.withColumn("shard", shard).groupBy("shard").applyInArrow(_packed(size), schema)


def run_packed(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return packed(read_table(spark, root, "documents"), tokenizer_folder())
