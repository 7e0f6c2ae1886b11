"""Approximate nearest neighbours: a graph of near vectors, grown by comparing neighbours of neighbours.

Every different vector is a node. It starts with the nearest of the vectors that lie beside it along two random
directions. Then, again and again, all neighbours of a node are compared with each other, and each keeps the
nearest that it has met. Searches walk the graph: from the best of some entry nodes, the neighbours of the nearest
nodes found so far are tried until none is nearer.

The graph is built and walked on vectors rounded to a byte per component; results are ranked by the vectors
themselves. Copies of a vector are one node, so a very common vector is no crowded place in the graph.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import batch, read_table, stored

#: Neighbours that a node keeps, and nodes that keep it and are compared with them: the nearest ones.
NEIGHBOURS = 32

#: Times that neighbours of neighbours are compared.
ROUNDS = 4

#: New neighbours that a node may get from one of its neighbours in a round.
NEW_AT_ONCE = 8

#: Vectors compared along a random direction, and vectors in a partition sorted by it.
BESIDE, PARTITION = 256, 8192

#: Nodes that a search may start from, how many it does start from, and how many it keeps while walking.
ENTRIES, STARTS, KEPT = 2048, 16, 160

_FOUND = "node long, near array<long>, far array<float>"
_FOUND_ARROW = pa.schema([("node", pa.int64()), ("near", pa.list_(pa.int64())), ("far", pa.list_(pa.float32()))])
_GRAPH = "node long, near array<long>, far array<float>, fresh array<boolean>"
_GRAPH_ARROW = pa.schema([*_FOUND_ARROW, ("fresh", pa.list_(pa.bool_()))])


@dataclass(frozen=True)
class Index:
    """``nodes``: node, the smallest ids that share its vector, vector, code. ``graph``: node, all that are linked with it."""

    nodes: DataFrame
    graph: DataFrame
    size: int


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    x = F.col(vector)
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(whole & F.exists(x, lambda v: v != 0), F.lit(False))


def _matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _codes(vectors: np.ndarray) -> list[bytes]:
    """A scale and a signed byte for each component."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    whole = np.rint(vectors / scale).astype(np.int8)
    return [s.tobytes() + w.tobytes() for s, w in zip(scale.astype(np.float32), whole, strict=True)]


def _decoded(codes: pa.Array) -> np.ndarray:
    """Vectors from a column of codes."""
    data = np.frombuffer(b"".join(codes.to_pylist()), dtype=np.uint8).reshape(len(codes), -1)
    return data[:, 4:].view(np.int8) * np.ascontiguousarray(data[:, :4]).view(np.float32)


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        if len(rows):
            codes = pa.array(_codes(_matrix(rows["vector"])), type=pa.binary())
            yield pa.RecordBatch.from_arrays([*rows.columns, codes], names=[*rows.schema.names, "code"])


def nodes_of(vectors: DataFrame, copies: int) -> DataFrame:
    """A node for each different vector, with the ``copies`` smallest ids that have it: no search returns more."""
    rows = vectors.where(usable() & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = rows.dropDuplicates(["vector", "id"]).withColumn("place", place).where(F.col("place") <= copies)
    nodes = first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).select(F.monotonically_increasing_id().alias("node"), "ids", "vector")
    kind = nodes.schema["vector"].dataType.simpleString()
    return stored(nodes.mapInArrow(_with_codes, f"node long, ids array<long>, vector {kind}, code binary"), "vector-nodes")


def _lists(schema: pa.Schema, nodes: np.ndarray, counts: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """A batch of ``nodes`` with lists of ``counts`` of the ``values``."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(v, type=f.type.value_type)) for v, f in zip(values, list(schema)[1:], strict=True)]
    return batch(schema, nodes, *lists)


def _beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest of each run of vectors, from rows that are sorted along a direction."""
    for rows in batches:
        nodes, codes = rows["node"].to_numpy(), rows["code"]
        runs = max(1, len(rows) // BESIDE)
        for part in np.array_split(np.arange(len(rows)), runs):
            if len(part) > 1:
                vectors = _decoded(codes.slice(part[0], len(part)))
                far = _distances(vectors[None])[0]
                np.fill_diagonal(far, np.inf)
                near = np.argsort(far, axis=1)[:, : min(NEIGHBOURS, len(part) - 1)]
                kept = np.take_along_axis(far, near, axis=1)
                yield _lists(_FOUND_ARROW, nodes[part], np.full(len(part), near.shape[1]), nodes[part][near].ravel(), kept.ravel())


def _distances(vectors: np.ndarray) -> np.ndarray:
    """Squared distances of all pairs in each group of vectors."""
    vectors = vectors.astype(np.float32)
    squares = (vectors**2).sum(axis=2)
    return np.maximum(0, squares[:, :, None] + squares[:, None] - 2 * vectors @ vectors.transpose(0, 2, 1))


def _direction(seed: int, length: int) -> Column:
    """A column: each vector's place along a random direction."""
    weights = F.lit(np.random.default_rng(seed).normal(size=length).tolist())
    return F.aggregate(F.zip_with("vector", weights, lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows that are sorted by ``key``, cut only where it changes."""
    held: list[pa.RecordBatch] = []
    for rows in batches:
        if not len(rows):
            continue
        keys = rows[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, rows.slice(0, cut)]).combine_chunks()
            held = [rows.slice(cut)]
        else:
            held.append(rows)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _nearest_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest nodes in all lists of a node. Those that weren't in its own list before are ``fresh``."""
    for rows in _whole_groups(batches, "node"):
        near = rows["near"].combine_chunks()
        counts = np.diff(near.offsets.to_numpy())
        node = np.repeat(rows["node"].to_numpy(), counts)
        fresh = np.repeat(rows["new"].to_numpy(zero_copy_only=False), counts)
        near, far = near.flatten().to_numpy(), rows["far"].combine_chunks().flatten().to_numpy()
        order = np.lexsort((fresh, near, node))
        node, near, far, fresh = node[order], near[order], far[order], fresh[order]
        first = np.ones(len(node), dtype=bool)
        first[1:] = (node[1:] != node[:-1]) | (near[1:] != near[:-1])
        node, near, far, fresh = node[first], near[first], far[first], fresh[first]
        order = np.lexsort((near, far, node))
        starts = np.searchsorted(node, node)  # sorted by node before and after
        order = order[np.arange(len(node)) - starts < NEIGHBOURS]
        nodes, counts = np.unique(node[order], return_counts=True)
        yield _lists(_GRAPH_ARROW, nodes, counts, near[order], far[order], fresh[order])


def _merged(lists: DataFrame) -> DataFrame:
    return lists.repartition("node").sortWithinPartitions("node").mapInArrow(_nearest_of_each, _GRAPH)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the nodes that meet at each centre, and gives each the nearest that it may not know yet."""
    for table in _whole_groups(batches, "centre"):
        centres = table["centre"].to_numpy()
        firsts = np.flatnonzero(np.concatenate([[True], centres[1:] != centres[:-1]]))
        sizes = np.diff(np.append(firsts, len(centres)))
        for start in range(0, len(firsts), 256):
            first, size = firsts[start : start + 256], sizes[start : start + 256]
            rows = table.slice(first[0], size.sum())
            widest = size.max()
            at = np.repeat(np.arange(len(size)), size), np.arange(len(rows)) - np.repeat(first - first[0], size)
            codes = _decoded(rows["code"].combine_chunks())
            vectors = np.zeros((len(size), widest, codes.shape[1]), dtype=np.float32)
            vectors[at] = codes
            node = np.full((len(size), widest), -1)
            node[at] = rows["node"].to_numpy()
            fresh, reach = np.zeros(node.shape, dtype=bool), np.zeros(node.shape, dtype=np.float32)
            fresh[at], reach[at] = rows["fresh"].to_numpy(zero_copy_only=False), rows["reach"].to_numpy()
            far = _distances(vectors)
            far[~(fresh[:, :, None] | fresh[:, None]) | (node[:, None] < 0) | (node[:, :, None] == node[:, None])] = np.inf
            some = min(NEW_AT_ONCE, widest)
            near = np.argpartition(far, some - 1, axis=2)[:, :, :some]
            far = np.take_along_axis(far, near, axis=2)
            useful = (far < reach[:, :, None]) & (node >= 0)[:, :, None]
            counts = useful.sum(axis=2)
            others = np.take_along_axis(np.broadcast_to(node[:, None], (*node.shape, widest)), near, axis=2)
            yield _lists(_FOUND_ARROW, node[counts > 0], counts[counts > 0], others[useful], far[useful])


def _links(graph: DataFrame) -> DataFrame:
    """``centre, node, fresh``: each node with its neighbours, and with the nearest of those that have it as one."""
    ahead = graph.select("node", F.explode(F.arrays_zip("near", "far", "fresh")).alias("link"))
    ahead = ahead.select("node", F.col("link.near").alias("near"), F.col("link.far").alias("far"), F.col("link.fresh").alias("fresh"))
    place = F.row_number().over(Window.partitionBy("near").orderBy("far", "node"))
    back = ahead.withColumn("place", place).where(F.col("place") <= NEIGHBOURS)
    return ahead.select(F.col("node").alias("centre"), F.col("near").alias("node"), "fresh").unionByName(
        back.select(F.col("near").alias("centre"), "node", "fresh")
    )


def index(vectors: DataFrame, copies: int = 11) -> Index:
    """The graph of all usable vectors (``vec_id, embedding``).

    Vectors that are NULL, all zeros, or hold NULL or non-finite components take no part, nor do rows without an
    id. All vectors must have the same length. ``copies`` is how many equal vectors a search can tell apart.
    """
    nodes = nodes_of(vectors, copies)
    size, length = nodes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).head()
    parts = 1 + size // PARTITION
    lists = [
        nodes.select("node", "code", _direction(seed, length or 1).alias("along"))
        .repartitionByRange(parts, "along")
        .sortWithinPartitions("along")
        .mapInArrow(_beside, _FOUND)
        for seed in (1, 2)
    ]
    graph = stored(_merged(lists[0].unionByName(lists[1]).withColumn("new", F.lit(True))), "near-vectors")
    for _ in range(ROUNDS):
        reach = F.when(F.size("far") < NEIGHBOURS, F.lit(float("inf"))).otherwise(F.element_at("far", -1)).cast("float")
        known = nodes.select("node", "code").join(graph.select("node", reach.alias("reach")), "node")
        meeting = _links(graph).join(known, "node").repartition("centre").sortWithinPartitions("centre")
        found = meeting.select("centre", "node", "fresh", "reach", "code").mapInArrow(_meetings, _FOUND)
        lists = graph.select("node", "near", "far", F.lit(False).alias("new")).unionByName(found.withColumn("new", F.lit(True)))
        graph = stored(_merged(lists), "near-vectors")
    linked = _links(graph).groupBy("centre").agg(F.collect_set("node").alias("near"))
    return Index(nodes, stored(linked.withColumnRenamed("centre", "node"), "vector-graph"), size)


def _starts(entries: list) -> Callable:
    """Gives each query the nearest of the entry nodes."""
    numbers = np.array([row["node"] for row in entries])
    vectors = _decoded(pa.array([bytes(row["code"]) for row in entries], type=pa.binary()))

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("query", pa.int64()), ("code", pa.binary()), ("node", pa.int64())])
        for rows in batches:
            if len(rows):
                wanted = _decoded(rows["code"])
                far = (vectors**2).sum(axis=1) - 2 * wanted @ vectors.T
                near = np.argsort(far, axis=1)[:, :STARTS]
                several = np.repeat(np.arange(len(rows)), near.shape[1])
                yield batch(schema, rows["query"].take(pa.array(several)), rows["code"].take(pa.array(several)), numbers[near.ravel()])

    return start


def _apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Squared distance of a query's code from a node's."""
    schema = pa.schema([("query", pa.int64()), ("code", pa.binary()), ("node", pa.int64()), ("far", pa.float32())])
    for rows in batches:
        if len(rows):
            far = ((_decoded(rows["code"]) - _decoded(rows["other"])) ** 2).sum(axis=1)
            yield batch(schema, rows["query"], rows["code"], rows["node"], far)


def search(found: Index, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of all indexed rows for each of ``queries`` (``query_id, embedding``), but those with its own id.

    Returns ``query_id, rank, vec_id, score`` with Euclidean distances in double precision, ties to smaller ids.
    Queries with unusable vectors or without an id return nothing; of rows that share an id, each is a query, and
    the nearest of their results count.
    """
    wanted = queries.where(usable() & F.col("query_id").isNotNull()).dropDuplicates(["query_id", "embedding"])
    wanted = wanted.select(F.monotonically_increasing_id().alias("query"), F.col("query_id").cast("long").alias("query_id"), F.col("embedding").alias("vector"))
    kind = wanted.schema["vector"].dataType.simpleString()
    wanted = stored(wanted.mapInArrow(_with_codes, f"query long, query_id long, vector {kind}, code binary"), "vector-queries")
    entries = found.nodes.select("node", "code").orderBy(F.xxhash64("node"), "node").limit(ENTRIES).collect()
    if not entries:
        return wanted.select("query_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    codes = found.nodes.select("node", F.col("code").alias("other"))
    nearest = F.row_number().over(Window.partitionBy("query").orderBy("far", "node"))
    fields = "query long, code binary, node long, far float"
    tried = wanted.select("query", "code").mapInArrow(_starts(entries), "query long, code binary, node long")
    kept = stored(tried.join(codes, "node").mapInArrow(_apart, fields).withColumn("open", F.lit(True)), "vector-search")
    while not (ahead := kept.where("open")).isEmpty():
        steps = ahead.select("query", "code", "node").join(found.graph, "node").select("query", "code", F.explode("near").alias("node"))
        steps = steps.dropDuplicates(["query", "node"]).join(kept.select("query", "node"), ["query", "node"], "left_anti")
        tried = steps.join(codes, "node").select("query", "code", "node", "other").mapInArrow(_apart, fields)
        both = kept.withColumn("open", F.lit(False)).unionByName(tried.withColumn("open", F.lit(True)))
        kept = stored(both.withColumn("place", nearest).where(F.col("place") <= KEPT).drop("place"), "vector-search")
    pairs = kept.select("query", "node").join(found.nodes.select("node", "ids", "vector"), "node")
    pairs = pairs.join(wanted.select("query", "query_id", F.col("vector").alias("own")), "query")
    apart = F.sqrt(F.aggregate(F.zip_with("vector", "own", lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))), F.lit(0.0), lambda total, x: total + x))
    rows = pairs.select("query_id", F.explode("ids").alias("vec_id"), apart.alias("score")).where("vec_id != query_id")
    rows = rows.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest neighbours that a graph search finds for every hundredth of ``embeddings``."""
    vectors = read_table(spark, root, "embeddings")
    return search(index(vectors), vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"), 10)
