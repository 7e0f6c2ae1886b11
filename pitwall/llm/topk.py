"""Exact top-k search by inner product over an inverted index, with MaxScore pruning.

Documents are sparse vectors of whole numbers: a term has a list of the documents that hold it, with
their weights. For one query a term can add at most a certain amount to any score. Sorted by that
bound, the terms whose bounds together stay below the k-th best score so far are non-essential: a
document found in none of the other lists cannot reach the top k. So only essential lists are
traversed, and the rest are probed for the documents found there, while these can still compete.

The index is cut into shards of documents and the queries into blocks; each pair of a shard and a block
is one task, and the shards' best k per query are merged. Both cuts have a fixed size, so a task's
memory does not depend on the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import read_table

SHARD_ROWS = 4096
BLOCK_ROWS = 2048
#: Documents of a shard that are scored first, to get a threshold for the others.
FIRST_ROWS = 512

HITS = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, scale: int = 256, key: str = "vec_id", values: str = "embedding") -> DataFrame:
    """``id, terms, weights`` with ``floor(scale * x)`` of each component x.

    Rows without an id, and vectors that are NULL or hold a NULL or non-finite component, are left out.
    """
    x = F.col(values)
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double")) == float("inf")))
    return vectors.where(F.col(key).isNotNull() & x.isNotNull() & ~odd).select(
        F.col(key).cast("long").alias("id"),
        F.transform(x, lambda _, i: i).alias("terms"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("weights"),
    )


def _rows(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``id, terms, weights`` in order of id; of rows with the same id the first by content stays."""
    if not table.num_rows:
        return
    table = table.combine_chunks()
    ids = table["id"].to_numpy()
    terms, weights = (table[c].chunk(0) for c in ("terms", "weights"))
    bounds = np.asarray(terms.offsets)
    terms, weights = np.asarray(terms.values), np.asarray(weights.values)
    last = None
    for i in sorted(range(len(ids)), key=lambda i: (ids[i], weights[bounds[i] : bounds[i + 1]].tobytes())):
        if ids[i] != last:
            last = ids[i]
            yield int(last), terms[bounds[i] : bounds[i + 1]], weights[bounds[i] : bounds[i + 1]]


class Shard:
    """Inverted lists of some documents, cut into ranges that are searched one after another."""

    def __init__(self, rows: list[tuple[int, np.ndarray, np.ndarray]], first: int = FIRST_ROWS) -> None:
        self.ids = np.array([r[0] for r in rows], dtype=np.int64)
        self.ranges = [(a, b) for a, b in ((0, min(first, len(rows))), (first, len(rows))) if a < b]
        own = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
        terms = np.concatenate([r[1] for r in rows]) if rows else np.zeros(0, np.int64)
        weights = np.concatenate([r[2] for r in rows]) if rows else np.zeros(0, np.int64)
        used = weights != 0
        own, terms, weights = own[used], terms[used], weights[used]
        order = np.lexsort((own, terms))
        own, terms, weights = own[order], terms[order], weights[order]
        names, starts = np.unique(terms, return_index=True)
        self.lists = {}
        for term, a, b in zip(names.tolist(), starts.tolist(), [*starts[1:].tolist(), len(terms)], strict=True):
            cuts = np.searchsorted(own[a:b], [r[0] for r in self.ranges] + [len(rows)]) + a
            parts = [(own[i:j] - r[0], weights[i:j]) for (i, j), r in zip(zip(cuts, cuts[1:]), self.ranges)]
            self.lists[term] = (int(weights[a:b].min()), int(weights[a:b].max()), parts)

    def search(self, own_id: int, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best k documents other than ``own_id``; ties go to the smaller id."""
        held = [(q, *self.lists[t]) for t, q in zip(terms.tolist(), weights.tolist()) if q and t in self.lists]
        held = sorted(((max(0, q * low, q * high), q, parts) for q, low, high, parts in held), key=lambda x: x[0])
        bounds = np.cumsum([x[0] for x in held]) if held else np.zeros(0, np.int64)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at, (start, stop) in enumerate(self.ranges):
            least = int(scores[-1]) if len(scores) == k else 0
            spare = int(np.searchsorted(bounds, least)) if least > 0 else 0
            total = np.zeros(stop - start, dtype=np.int64)
            found = np.full(stop - start, least <= 0)
            for _, q, parts in held[spare:]:
                rows, values = parts[at]
                total[rows] += q * values
                found[rows] = True
            rows = np.flatnonzero(found)
            total = total[rows]
            for n in range(spare - 1, -1, -1):
                open_ = total + bounds[n] >= least
                rows, total = rows[open_], total[open_]
                listed, values = held[n][2][at]
                if not len(rows) or not len(listed):
                    continue
                places = np.minimum(np.searchsorted(listed, rows), len(listed) - 1)
                total = total + np.where(listed[places] == rows, held[n][1] * values[places], 0)
            near = self.ids[start + rows]
            others = near != own_id
            ids, scores = np.concatenate([ids, near[others]]), np.concatenate([scores, total[others]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its k best documents, itself left out.

    Both tables have ``id, terms, weights``. Ties go to the smaller id; with fewer documents all are
    returned, those that share no term with the query at score 0. An id given twice counts once.
    """
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // BLOCK_ROWS) or 1

    def part(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    index = vectors.select("*", part(shards).alias("shard"), every(blocks).alias("block"))
    asked = queries.select("*", part(blocks).alias("block"), every(shards).alias("shard"))

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        shard, hits = Shard(list(_rows(index))), []
        for own_id, terms, weights in _rows(asked):
            ids, scores = shard.search(own_id, terms, weights, k)
            hits.append((np.full(len(ids), own_id), ids, scores))
        columns = [np.concatenate(c) for c in zip(*hits)] if hits else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    hits = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors, by whole-number inner product, of every 50th vector of ``embeddings``."""
    vectors = quantised(read_table(spark, root, "embeddings"))
    return top_k(vectors, vectors.where(F.col("id") % 50 == 0), k=5)
