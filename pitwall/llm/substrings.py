"""Exact substring dedup: remove every byte covered by a long string that also starts earlier.

A suffix array of the whole corpus would need all of it in one place. Equal strings are brought together
instead. Every window of ``length`` bytes has an anchor, the short string in it with the smallest hash.
Equal windows have equal anchors, so all windows that can match are found under one anchor. Neighbouring
windows mostly share their anchor, and such a run of windows, a segment, travels as one row of a few
numbers.

* Segments that are equal as a whole are sorted by place: all but the earliest are repeats.
* Where different segments share an anchor, at the edges of a repeated passage, the texts of the earliest
  of each kind are gathered in shards. A suffix array is built over each shard by induced sorting, and the
  prefixes shared by neighbours in it, taken back to text order, show the windows that match.
* The repeated windows of each document are merged into spans and cut out.

Segments, texts and spans pass through tasks as streams or in shards of a fixed size. A group of segments
too large for a shard is dealt out window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pitwall.llm.suffixes import repeats_predecessor, suffix_array
from pitwall.llm.tables import batch, maybe_among, read_table, stored, tidy
from pitwall.llm.text import BYTE_VALUES, CHUNK_BYTES, Powers, mix, text_bytes

#: Bytes of the strings whose hashes choose the anchors.
GRAM = 24
#: Bytes of text in one suffix array.
SHARD_BYTES = 1 << 20
#: Segments under one anchor from which they are dealt out window by window.
LARGE_GROUP = 20_000

#: A place is a position in a text plus a tag of the text, so that texts under one id stay apart.
TAG_SHIFT = 44
NO_ID = -(1 << 63)

_POSITION = np.uint64((1 << 28) - 1)

SEGMENTS = "anchor long, segment long, doc long, place long, windows int"
MARKED = "anchor long, doc long, place long, windows int, repeated boolean"
REPEATS = "doc long, place long, windows int"


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    return pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in ddl.split(", ")])


def _slices(offsets: np.ndarray, overlap: int) -> Iterator[tuple[int, int, int, int]]:
    """``first row, last row, first byte, last byte`` of about CHUNK_BYTES; a longer text in parts that overlap."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        if last > row + 1 or offsets[row + 1] - offsets[row] <= CHUNK_BYTES:
            yield row, last, int(offsets[row]), int(offsets[last])
        else:
            for start in range(int(offsets[row]), int(offsets[row + 1]) - overlap, CHUNK_BYTES):
                yield row, last, start, min(start + CHUNK_BYTES + overlap, int(offsets[row + 1]))
        row = last


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    n = len(values)
    padded = np.concatenate([values, np.full(-n % width, values.max(), dtype=values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _segments(length: int):
    """Runs of windows with one anchor: hashes of the anchor and of the whole run, its place and windows."""
    schema = _schema(SEGMENTS)
    gram = min(GRAM, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for rows in batches:
            data, offsets = text_bytes(rows["text"])
            docs, tags = rows["doc"].to_numpy(), rows["tag"].to_numpy()
            for row, last, start, stop in _slices(offsets, length - 1):
                part = data[start:stop]
                n = len(part)
                if n < length:
                    continue
                up, down = powers.upto(n + 1)
                total = np.zeros(n + 1, dtype=np.uint64)
                np.cumsum(BYTE_VALUES[part] * up[:n], out=total[1:])
                grams = mix((total[gram:] - total[:-gram]) * down[: n - gram + 1])
                ranked = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
                anchors = (_smallest(ranked, length - gram + 1) & _POSITION).astype(np.int64)
                # Windows that reach into the next text belong to none.
                edges = offsets[row + 1 : last] - start
                across = np.zeros(len(anchors) + 1, dtype=np.int64)
                np.add.at(across, np.clip(edges - length + 1, 0, len(anchors)), 1)
                np.add.at(across, np.clip(edges, 0, len(anchors)), -1)
                whole = np.cumsum(across[:-1]) == 0
                new = np.ones(len(anchors), dtype=bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1])
                new[np.clip(edges, 0, len(anchors) - 1)] = True
                begin = np.flatnonzero(new)
                end = np.append(begin[1:], len(anchors))
                begin, end = begin[whole[begin]], end[whole[begin]]
                at = anchors[begin]
                shape = ((end - begin) * 1009 + (at - begin)).astype(np.uint64)
                content = mix((total[end - 1 + length] - total[begin]) * down[begin] + mix(shape))
                of = np.searchsorted(offsets, begin + start, side="right") - 1
                place = tags[of] + begin + start - offsets[of]
                hashes = grams[at].view(np.int64), content.view(np.int64)
                yield batch(schema, *hashes, docs[of], place, (end - begin).astype(np.int32))

    return run


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From segments in order: all but the first of equal ones, and firsts that share an anchor with others."""
    schema = _schema(MARKED)
    names = [c.split()[0] for c in SEGMENTS.split(", ")]
    held, held_shares = None, False

    def rows(values: np.ndarray, repeated: bool) -> pa.RecordBatch:
        anchor, _, doc, place, windows = values
        return batch(schema, anchor, doc, place, windows.astype(np.int32), np.full(len(anchor), repeated))

    for part in batches:
        if not part.num_rows:
            continue
        values = np.stack([part[c].to_numpy().astype(np.int64) for c in names])
        if held is not None:
            values = np.concatenate([held, values], axis=1)
        anchor, segment = values[:2]
        first = np.ones(len(anchor), dtype=bool)
        first[1:] = (anchor[1:] != anchor[:-1]) | (segment[1:] != segment[:-1])
        heads = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        itself = (values[2:4] == values[2:4, heads]).all(axis=0)  # the same text, in a repeated row
        kinds = values[:, first]
        beside = kinds[0, 1:] == kinds[0, :-1]
        shares = np.append(False, beside) | np.append(beside, False)
        shares[0] |= held_shares
        held, held_shares = kinds[:, -1:], bool(shares[-1])
        yield rows(values[:, ~first & ~itself], True)
        yield rows(kinds[:, :-1][:, shares[:-1]], False)
    if held_shares:
        yield rows(held, False)


def _parts(length: int):
    """Texts of the asked segments; of one from a large group each window apart, under its own hash."""
    schema = _schema("anchor long, doc long, place long, part binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            data, offsets = text_bytes(rows["text"])
            asked = rows["asked"]
            bounds = np.asarray(asked.offsets)
            values = asked.values
            anchor, place, windows, large = (
                values.field(c).to_numpy(zero_copy_only=False) for c in ("anchor", "place", "windows", "large")
            )
            docs = rows["doc"].to_numpy()
            out: list[tuple] = []
            for i in range(rows.num_rows):
                text = data[offsets[i] : offsets[i + 1]].tobytes()
                for j in range(bounds[i], bounds[i + 1]):
                    start = int(place[j]) & ((1 << TAG_SHIFT) - 1)
                    if not large[j]:
                        out.append((anchor[j], docs[i], place[j], text[start : start + int(windows[j]) + length - 1]))
                        continue
                    for k in range(int(windows[j])):
                        window = text[start + k : start + k + length]
                        sums = BYTE_VALUES[np.frombuffer(window, np.uint8)] * np.arange(1, 2 * length, 2, dtype=np.uint64)
                        own = mix(np.array([sums.sum(dtype=np.uint64)]))[0].astype(np.int64)
                        out.append((own, docs[i], place[j] + k, window))
                if len(out) > 20_000 or i == rows.num_rows - 1 and out:
                    yield batch(schema, *zip(*out))
                    out = []

    return run


def repeated_windows(parts: list[bytes], docs: np.ndarray, places: np.ndarray, length: int):
    """``doc, place, windows`` of runs of windows in ``parts`` that also start earlier, by doc and place."""
    sizes = np.array([len(p) for p in parts])
    data = np.frombuffer(b"\0".join(parts) + bytes(length + 8), dtype=np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int(sizes.sum() + len(parts)) + 1, dtype=np.uint16)
    text[:-1] = data[: len(text) - 1] + np.uint16(2)
    text[(starts + sizes)] = 1
    of = np.repeat(np.arange(len(parts)), sizes + 1)
    inside = np.arange(len(of)) - starts[of]
    order = suffix_array(text, depth=length)
    order = order[order < len(of)]
    order = order[inside[order] <= sizes[of[order]] - length]
    group = np.cumsum(~repeats_predecessor(data, order, length))
    doc, place = docs[of[order]], places[of[order]] + inside[order]
    by = np.lexsort((place, doc, group))
    later = np.zeros(len(by), dtype=bool)
    later[1:] = group[by[1:]] == group[by[:-1]]
    found = np.zeros(len(of) + 1, dtype=bool)
    found[order[by[later]]] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], found]).astype(np.int8)))
    begin, end = edges[::2], edges[1::2]
    return docs[of[begin]], places[of[begin]] + inside[begin], (end - begin).astype(np.int32)


def _compared(length: int):
    """Repeats among parts that come ordered by anchor, in shards of whole groups."""
    schema = _schema(REPEATS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[bytes] = []
        docs: list[int] = []
        places: list[int] = []
        size, last = 0, None
        for rows in batches:
            for anchor, doc, place, part in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                if parts and (anchor, doc, place) == (last, docs[-1], places[-1]):
                    continue  # the same text in a repeated row
                if anchor != last and size >= SHARD_BYTES:
                    yield batch(schema, *repeated_windows(parts, np.array(docs), np.array(places), length))
                    parts, docs, places, size = [], [], [], 0
                last = anchor
                parts.append(part)
                docs.append(doc)
                places.append(place)
                size += len(part)
        if parts:
            yield batch(schema, *repeated_windows(parts, np.array(docs), np.array(places), length))

    return run


CUT = "struct<n_bytes: long, spans: array<array<long>>, kept: binary>"


def _cut(length: int):
    """Size of each text, spans to remove and what stays, from its tag and the repeats found under its id."""

    @arrow_udf(CUT)
    def cut(texts: pa.Array, tags: pa.Array, found: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        tags = tags.to_numpy(zero_copy_only=False)
        spans, kept = [], []
        for i, repeats in enumerate(found):
            text = data[offsets[i] : offsets[i + 1]]
            values = repeats.values
            if values is None or not len(values):
                spans.append([])
                kept.append(text.tobytes())
                continue
            place, windows = (values.field(c).to_numpy() for c in ("place", "windows"))
            own = (place >> TAG_SHIFT) == (tags[i] >> TAG_SHIFT)
            start = place[own] & ((1 << TAG_SHIFT) - 1)
            depth = np.zeros(len(text) + 1, dtype=np.int64)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + windows[own] + length - 1, -1)
            gone = np.cumsum(depth[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            spans.append(edges.reshape(-1, 2).tolist())
            kept.append(text[~gone].tobytes())
        parts = [
            pa.array(np.diff(offsets), pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())
        ]
        return pa.StructArray.from_arrays(parts, names=["n_bytes", "spans", "kept"])

    return cut


def without_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """``row, cut`` for each row of ``documents`` (``doc_id, text`` and any other columns).

    ``row`` holds the row as it was, ``cut`` what becomes of its text: ``n_bytes``, its size in UTF-8;
    ``spans``, the removed runs as ``[start, end)`` byte offsets; ``kept``, the other bytes. A byte goes when
    it lies in a string of ``length`` bytes that also starts earlier: in a text with a smaller ``doc_id``, or
    before in the same text. Matches never cross texts and may overlap; they are judged on the whole input.
    A NULL text is empty. Texts without an id come first, ordered by their hashes, so they are apart from each other;
    ids must be -2^62 or more. Texts that share an id are compared in an order of their own;
    a row repeated as a whole counts as one text, in every copy.
    """
    rows = documents.select(
        F.struct(*(documents[c] for c in documents.columns)).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2) + NO_ID).alias("doc"),
        (F.shiftrightunsigned(F.xxhash64("text"), 45).bitwiseAND((1 << 19) - 1) * (1 << TAG_SHIFT)).alias("tag"),
    )
    texts = rows.select("doc", "tag", F.col("row.text").alias("text"))
    segments = texts.mapInArrow(tidy(_segments(length)), SEGMENTS)
    segments = segments.repartition("anchor").sortWithinPartitions("anchor", "segment", "doc", "place")
    marked = stored(segments.mapInArrow(tidy(_marked), MARKED), "text-segments")

    shared = marked.where(~F.col("repeated")).drop("repeated")
    large = shared.groupBy("anchor").count().where(F.col("count") > LARGE_GROUP)
    large = large.select("anchor", F.lit(True).alias("large"))
    asked = shared.join(large, "anchor", "left").withColumn("large", F.coalesce("large", F.lit(False)))
    tag = F.shiftright("place", TAG_SHIFT) * (1 << TAG_SHIFT)
    asked = asked.groupBy("doc", tag.alias("tag")).agg(
        F.collect_list(F.struct("anchor", "place", "windows", "large")).alias("asked")
    )
    near = texts.where(maybe_among(shared, "doc")(F.col("doc")))
    parts = near.join(asked, ["doc", "tag"]).select("doc", "text", "asked")
    parts = parts.mapInArrow(tidy(_parts(length)), "anchor long, doc long, place long, part binary")
    parts = parts.repartition("anchor").sortWithinPartitions("anchor", "doc", "place")
    compared = parts.mapInArrow(tidy(_compared(length)), REPEATS)

    repeats = marked.where("repeated").select("doc", "place", "windows").unionByName(compared)
    repeats = repeats.groupBy("doc").agg(F.collect_list(F.struct("place", "windows")).alias("repeats"))
    rows = rows.join(repeats, "doc", "left")
    return rows.select("row", _cut(length)("row.text", "tag", "repeats").alias("cut"))


def run_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each text in ``documents`` when strings of 100 bytes may occur only once."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return without_repeats(documents).select("row.doc_id", "cut.*").select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whole_characters(kept: Column) -> Column:
    """UTF-8 bytes as text, without characters of which only a part is left."""

    @arrow_udf("string")
    def decoded(parts: pa.Array) -> pa.Array:
        return pa.array([None if x is None else x.decode("utf-8", "ignore") for x in parts.to_pylist()], pa.string())

    return decoded(kept)
