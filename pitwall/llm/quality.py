"""A quality classifier on random-indexing word vectors.

Every word has a random index vector with a few entries of +1 or -1. The vector of a word is the sum of
the index vectors of its neighbours over the whole corpus, so words used alike have similar vectors, and
no matrix of words by words is ever built. Words are kept in a table of fixed size by their hash. A
document is the average of its words' vectors, each also with a random vector of its own and weighted down
if frequent. A two-layer network learns quality from a bounded sample of labelled documents, and a
temperature fitted on a part of the sample kept aside turns its outputs into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pitwall.llm.tables import batch, read_table, tidy
from pitwall.llm.text import BYTE_VALUES, WHITESPACE, Powers, chunks, mix, text_bytes

#: Entries of the word table, as a power of two, and dimensions of the vectors.
WORD_BITS = 14
WORDS = 1 << WORD_BITS
DIMENSIONS = 32
#: Neighbours to each side that count as context, and entries that an index vector has.
REACH = 2
ENTRIES = 2
REPEATED = 0
#: Rows of the word table that travel together.
SLOT = 256

#: Bytes of text whose word vectors are held at a time; they take some 50 bytes for each.
POOLED_BYTES = 1 << 17

SAMPLE = 20_000
HIDDEN = 32
ROUNDS = 40

#: Letters (and all bytes of non-ASCII ones), digits, white space and other signs.
KINDS = np.full(256, 3, dtype=np.uint8)
KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = 1
KINDS[ord("0") : ord("9") + 1] = 2
KINDS[WHITESPACE] = 0


def word_numbers(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Table entries of the words, digits and runs of signs in the texts, and the offsets of the rows.

    Case counts. A word that repeats the one before it has the entry REPEATED, whatever it is.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = KINDS[data]
    new = np.ones(n + 1, dtype=bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[offsets] = True
    edges = np.flatnonzero(new)
    starts, ends = edges[:-1], edges[1:]
    word = kind[starts] > 0
    starts, ends = starts[word], ends[word]
    up, down = powers.upto(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    words = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    words[1:][hashes[1:] == hashes[:-1]] = REPEATED
    return words, np.searchsorted(starts, offsets)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of each word's index vector."""
    random = mix(np.arange(WORDS * ENTRIES, dtype=np.uint64) + np.uint64(17)).reshape(WORDS, ENTRIES)
    return (random % np.uint64(DIMENSIONS)).astype(np.int64), 1.0 - 2.0 * (random >> np.uint64(63)).astype(np.float64)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each slot of the word table the summed contexts and, last, the counts of its words in one task."""
    powers, (places, signs) = Powers(), index_vectors()
    totals = np.zeros((WORDS, DIMENSIONS + 1))
    flat = totals[:, :DIMENSIONS]
    for rows in batches:
        data, offsets = text_bytes(rows["text"])
        for first, last in chunks(offsets):
            at = offsets[first : last + 1]
            words, bounds = word_numbers(data[at[0] : at[-1]], at - at[0], powers)
            text = np.repeat(np.arange(last - first), np.diff(bounds))
            totals[:, DIMENSIONS] += np.bincount(words, minlength=WORDS)
            for reach in range(1, REACH + 1):
                a, b = words[:-reach], words[reach:]
                inside = text[:-reach] == text[reach:]
                a, b = a[inside], b[inside]
                for word, other in ((a, b), (b, a)):
                    for k in range(ENTRIES):
                        entry = word * DIMENSIONS + places[other, k]
                        sums = np.bincount(entry, weights=signs[other, k], minlength=WORDS * DIMENSIONS)
                        flat += sums.reshape(WORDS, DIMENSIONS)
    schema = pa.schema([("slot", pa.int32()), ("totals", pa.binary())])
    for slot in range(WORDS // SLOT):
        part = totals[slot * SLOT : (slot + 1) * SLOT]
        if part.any():
            yield batch(schema, [slot], [part.astype(np.float32).tobytes()])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for rows in batches:
        for slot, part in zip(rows["slot"].to_pylist(), rows["totals"].to_pylist(), strict=True):
            totals[slot] = totals.get(slot, 0) + np.frombuffer(part, dtype=np.float32).astype(np.float64)
    if totals:
        schema = pa.schema([("slot", pa.int32()), ("totals", pa.binary())])
        yield batch(schema, list(totals), [v.astype(np.float32).tobytes() for v in totals.values()])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """A vector for each entry of the word table, from all texts."""
    slots = texts.select("text").mapInArrow(tidy(_contexts), "slot int, totals binary")
    slots = slots.repartition("slot").mapInArrow(tidy(_added), "slot int, totals binary")
    totals = np.zeros((WORDS // SLOT, SLOT * (DIMENSIONS + 1)))
    for row in slots.collect():
        totals[row["slot"]] = np.frombuffer(row["totals"], dtype=np.float32)
    totals = totals.reshape(WORDS, DIMENSIONS + 1)
    context, counts = totals[:, :-1], totals[:, -1]
    context = context / np.maximum(1e-9, np.linalg.norm(context, axis=1, keepdims=True))
    places, signs = index_vectors()
    own = np.zeros((WORDS, DIMENSIONS))
    np.add.at(own, (np.arange(WORDS)[:, None], places), signs)
    share = counts / max(1.0, counts.sum())
    weight = 1e-3 / (1e-3 + share)
    return (np.concatenate([context, own], axis=1) * weight[:, None]).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray, powers: Powers) -> np.ndarray:
    """The average vector of each text's words, and the logarithm of their number; zeros for an empty text."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(offsets) - 1, vectors.shape[1] + 1), dtype=np.float32)
    for first, last in chunks(offsets, POOLED_BYTES):
        at = offsets[first : last + 1]
        words, bounds = word_numbers(data[at[0] : at[-1]], at - at[0], powers)
        held = np.diff(bounds)
        some = np.flatnonzero(held)
        if len(some):
            sums = np.add.reduceat(vectors[words], bounds[:-1][some], axis=0)
            out[first + some, :-1] = sums / held[some, None]
            out[first + some, -1] = np.log(held[some])
    return out


@dataclass
class Network:
    """Word vectors, scaling of the inputs, two layers and the temperature of the output."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def outputs(self, features: np.ndarray) -> np.ndarray:
        first, bias, second, offset = self.layers
        return np.maximum(0, (features - self.mean) / self.spread @ first + bias) @ second + offset[0]

    def scores(self, texts: pa.Array, powers: Powers) -> np.ndarray:
        logits = self.outputs(pooled(texts, self.vectors, powers)) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -60, 60)))


def fitted(features: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Network:
    """A network trained on four fifths of the rows; the others choose the best round and the temperature."""
    random = np.random.default_rng(7)
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    wide = features.shape[1]
    first, second = random.normal(0, (2 / wide) ** 0.5, (wide, HIDDEN)), random.normal(0, HIDDEN**-0.5, HIDDEN)
    layers = [first, np.zeros(HIDDEN), second, np.zeros(1)]
    order = random.permutation(len(labels))
    aside, rest = order[: len(order) // 5], order[len(order) // 5 :]
    x, y = (features - mean) / spread, labels.astype(np.float64)
    moment, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    network = Network(vectors, mean, spread, layers)
    best, kept, step = np.inf, [w.copy() for w in layers], 0
    for _ in range(ROUNDS):
        random.shuffle(rest)
        for start in range(0, len(rest), 128):
            rows = rest[start : start + 128]
            hidden = np.maximum(0, x[rows] @ layers[0] + layers[1])
            error = 1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3][0], -60, 60))) - y[rows]
            error /= len(rows)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error, np.array([error.sum()])]
            step += 1
            for w, g, m, s in zip(layers, slopes, moment, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        loss = _loss(network.outputs(features[aside]), y[aside])
        if loss < best:
            best, kept = loss, [w.copy() for w in layers]
    network.layers = kept
    outputs = network.outputs(features[aside])
    network.temperature = min(np.geomspace(0.3, 10, 60), key=lambda t: _loss(outputs / t, y[aside]))
    return network


def _loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits)) if len(labels) else 0.0


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """A network for ``documents`` (``doc_id, text``) from ``labels`` (``doc_id, quality`` 0 or 1).

    Word vectors come from all texts; the network from at most ``sample`` labelled documents, chosen by a
    hash of their ids. Of several texts under one id one is an example. Without any usable label every text
    scores one half.
    """
    vectors = word_vectors(documents)
    chosen = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    examples = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
    schema = pa.schema([("doc_id", pa.int64()), ("features", pa.binary()), ("quality", pa.int32())])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for rows in batches:
            values = [x.tobytes() for x in pooled(rows["text"], vectors, powers)]
            yield batch(schema, rows["doc_id"], values, rows["quality"].cast("int32"))

    rows = examples.mapInArrow(tidy(features), "doc_id long, features binary, quality int")
    rows = rows.groupBy("doc_id").agg(F.min("features").alias("features"), F.min("quality").alias("quality")).collect()
    if not rows:
        wide = vectors.shape[1] + 1
        nothing = [np.zeros((wide, 1)), np.zeros(1), np.zeros(1), np.zeros(1)]
        return Network(vectors, np.zeros(wide), np.ones(wide), nothing)
    rows = sorted((r["features"], r["quality"]) for r in rows)  # tasks may end in any order
    known = np.stack([np.frombuffer(r[0], dtype=np.float32) for r in rows]).astype(np.float64)
    return fitted(known, np.array([r[1] for r in rows]), vectors)


def quality_score(network: Network, text: Column) -> Column:
    """The probability from 0 to 1 that a text is of good quality; NULL counts as empty."""
    powers = Powers()

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.scores(texts, powers), type=pa.float64())

    return score(text)


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all ``documents``, learnt without the fifth of the ids that is held out."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    network = train(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(network, F.col("text")).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))
