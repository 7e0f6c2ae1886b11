"""Groups of documents whose word n-gram sets are alike, by an exact Jaccard join.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold; a group is
everything reachable by links. The join keeps an inverted index of each set's rarest shingles - enough
of them that two linking sets must share one (prefix filtering) - and uses relations between sets to
skip most of the work on it:

* Equal sets are one set, indexed once.
* A list is ordered by the position that its shingle has in the sets. The place of the shared shingle
  bounds how much two sets can have in common, so whole stretches of a list are skipped.
* The set at the head of a list has the fewest shingles of its own: it is the text that the others are
  copies of. It is compared with every other set of the list that the bound allows. A set found highly
  similar to the head takes over the head's answers: they are in one group already, and so are any two
  such sets. Only sets outside their head's group are compared with the rest of the list.

So a list of n near copies costs about n comparisons, not n squared, and no link is lost: a pair is
skipped only when the bound rules it out or when both are known to be in one group.

The order of shingles comes from counts over all texts, kept in a table of fixed size; it decides the
speed, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tables import batch, maybe_among, read_table, stored, tidy
from pitwall.llm.text import Powers, mix, shingle_sets
from pitwall.operators.graph import connected_components

#: Shingles are counted in so many counters (as a power of two), sent in slots of SLOT counters.
COUNTER_BITS = 21
SLOT = 4096

SIGNATURES = "n_shingles long, set_id long, row long, key long, slot int, counts binary"
LISTS = "set_id long, n long, position long, head long, head_n long, head_position long, token long"


def _set_id(hashes: np.ndarray) -> int:
    """One number for a set: the same for equal sets, never that of the empty set."""
    total = mix(hashes + np.uint64(len(hashes))).sum(dtype=np.uint64)
    return int(mix(np.array([total]))[0].astype(np.int64))


def _signatures(width: int):
    """Per row the size and number of its set; at the end of a task the shingle counts that are not 0."""
    schema = pa.schema(
        [*((c, pa.int64()) for c in ("n_shingles", "set_id", "row", "key")), ("slot", pa.int32()), ("counts", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, counts = Powers(), np.zeros(1 << COUNTER_BITS, dtype=np.uint32)
        for rows in batches:
            sizes, ids = [], []
            for hashes in shingle_sets(rows["text"], width, powers):
                sizes.append(len(hashes))
                ids.append(_set_id(hashes) if len(hashes) else None)
                np.add.at(counts, (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
            nothing = [None] * len(sizes)
            yield batch(schema, sizes, ids, rows["row"], rows["key"], nothing, nothing)
        slots = counts.reshape(-1, SLOT)
        for slot in np.flatnonzero(slots.any(axis=1)).tolist():
            yield batch(schema, [None], [None], [None], [None], [slot], [slots[slot].tobytes()])

    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the counts of each slot."""
    totals: dict[int, np.ndarray] = {}
    for rows in batches:
        for slot, counts in zip(rows["slot"].to_pylist(), rows["counts"].to_pylist(), strict=True):
            totals[slot] = totals.get(slot, 0) + np.frombuffer(counts, dtype=np.uint32).astype(np.float64)
    schema = pa.schema([("slot", pa.int32()), ("counts", pa.binary())])
    if totals:
        yield batch(schema, list(totals), [v.tobytes() for v in totals.values()])


def _rarity(signatures: DataFrame) -> np.ndarray:
    """For each counter a class from 0 (rare) to 255, eight classes to a doubling."""
    slots = signatures.where("slot IS NOT NULL").select("slot", "counts")
    counts = np.zeros((1 << COUNTER_BITS) // SLOT * SLOT, dtype=np.float64).reshape(-1, SLOT)
    for row in slots.repartition("slot").mapInArrow(tidy(_added), "slot int, counts binary").collect():
        counts[row["slot"]] = np.frombuffer(row["counts"], dtype=np.float64)
    return np.minimum(255, 8 * np.log2(1 + counts.ravel())).astype(np.uint8)


def _prefixes(width: int, percent: int, rarity: np.ndarray):
    """The rarest shingles of each set, with their positions in the order of rarity."""
    schema = pa.schema([(c, pa.int64()) for c in ("token", "set_id", "n", "position")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, seen = Powers(), set()
        for rows in batches:
            tokens, ids, sizes = [], [], []
            for hashes in shingle_sets(rows["text"], width, powers):
                n = len(hashes)
                if not n or (own := _set_id(hashes)) in seen:
                    continue
                if len(seen) < 1_000_000:  # copies that are not seen here are dropped after the shuffle
                    seen.add(own)
                rank = rarity[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64)
                order = (rank << np.uint64(56)) | (hashes & np.uint64((1 << 56) - 1))
                keep = n - -(-percent * n // 100) + 1
                tokens.append(np.sort(np.partition(order, keep - 1)[:keep]).astype(np.int64))
                ids.append(own)
                sizes.append(n)
            if tokens:
                held = [len(t) for t in tokens]
                places = np.concatenate([np.arange(k) for k in held])
                yield batch(schema, np.concatenate(tokens), np.repeat(ids, held), np.repeat(sizes, held), places)

    return run


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows ordered by token and position: each set but the first of its list, beside that first one."""
    schema = pa.schema([(c.split()[0], pa.int64()) for c in LISTS.split(", ")])
    columns = ("token", "set_id", "n", "position")
    head = last = None
    for rows in batches:
        if not rows.num_rows:
            continue
        values = np.stack([rows[c].to_numpy() for c in columns])
        first = head is None
        if not first:
            values = np.concatenate([head, last, values], axis=1)
        token, set_id = values[0], values[1]
        new = np.ones(len(token), dtype=bool)
        new[1:] = token[1:] != token[:-1]
        heads = np.maximum.accumulate(np.where(new, np.arange(len(token)), 0))
        copy = np.zeros(len(token), dtype=bool)
        copy[1:] = ~new[1:] & (set_id[1:] == set_id[:-1])
        use = ~new & ~copy
        if not first:
            use[:2] = False
        head, last = values[:, heads[-1]][:, None], values[:, -1:]
        at, by = np.flatnonzero(use), heads[use]
        if len(at):
            yield batch(schema, *values[1:, at], *values[1:, by], token[at])


def _may_link(percent: int, n: str, position: str, other_n: str, other_position: str) -> Column:
    """Whether sets that share the shingles at these positions can be similar enough."""
    total = F.col(n) + F.col(other_n)
    return (
        (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n))
        & ((100 + percent) * (F.col(n) - F.col(position)) >= percent * total)
        & ((100 + percent) * (F.col(other_n) - F.col(other_position)) >= percent * total)
    )


def _linked(width: int, percent: int):
    """The pairs ``a, b`` whose whole sets, taken from ``text_a`` and ``text_b``, are similar enough."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for rows in batches:
            sets = (shingle_sets(rows[side], width, powers) for side in ("text_a", "text_b"))
            link = []
            for one, other in zip(*sets, strict=True):
                common = len(np.intersect1d(one, other, assume_unique=True))
                link.append(100 * common >= percent * (len(one) + len(other) - common))
            yield rows.select(["a", "b"]).filter(pa.array(link, pa.bool_())).cast(schema)

    return run


def similar_groups(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, component_id, row_key, component_key`` of each row of ``documents``.

    A set holds the distinct shingles of ``width`` words of the whole text, A-Z lower-cased; a shorter
    text is one shingle; a text that is NULL or has no words is empty and linked with nothing. Sets link
    when 100 * intersection >= percent * union. ``component_id`` is the smallest ``doc_id`` of the group;
    rows without an id join groups, but never name one (NULL if nobody else is there). Repeated rows and
    ids are rows like others. ``row_key`` is ``xxhash64(doc_id, text)``, and ``component_key`` is that of the
    row that names the group. Columns other than ``doc_id`` and ``text`` are not read.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("row"), "text", F.xxhash64("doc_id", "text").alias("key"))
    signed = stored(rows.mapInArrow(tidy(_signatures(width)), SIGNATURES), "shingle-sets")
    signatures = signed.where("slot IS NULL").select("row", "key", "n_shingles", "set_id")
    index = rows.mapInArrow(tidy(_prefixes(width, percent, _rarity(signed))), "token long, set_id long, n long, position long")
    ordered = index.repartition("token").sortWithinPartitions("token", "position", "n", "set_id")
    lists = stored(ordered.mapInArrow(tidy(_lists), LISTS), "shingle-lists")

    # One row of each set stands for it: its text is read again where the set is compared.
    first = F.min(F.struct(F.col("row").isNull(), "row", "key"))
    firsts = signatures.where("set_id IS NOT NULL").groupBy("set_id").agg(first.alias("first"))
    firsts = firsts.select("set_id", "first", F.col("first.key").alias("key"))
    near_head = lists.where(_may_link(percent, "n", "position", "head_n", "head_position"))
    near_head = near_head.select(F.col("set_id").alias("a"), F.col("head").alias("b")).distinct()
    linked = _compare(rows, firsts, near_head, width, percent, "links-to-heads")
    member = linked.select(F.col("a").alias("node"), F.col("b").alias("via"), F.col("b").alias("to"))
    member = member.unionByName(linked.select(F.col("b").alias("node"), F.col("b").alias("via"), F.col("b").alias("to")))
    groups = connected_components(member, "node", ["via", "to"])

    # What is left of the lists: pairs of which one set is outside the group of the list's head.
    named = lists
    for column in ("set_id", "head"):
        of = groups.select(F.col("node").alias(column), F.col("component").alias(f"{column}_group"))
        named = named.join(of, column, "left").withColumn(f"{column}_group", F.coalesce(f"{column}_group", column))
    named = stored(named.select("token", "set_id", "n", "position", "set_id_group", "head_group"), "grouped-lists")
    outside = named.where("set_id_group != head_group").select(
        "token", *(F.col(c).alias(f"own_{c}") for c in ("set_id", "n", "position", "set_id_group"))
    )
    rest = outside.join(
        named,
        (outside["token"] == named["token"])
        & (F.col("own_set_id_group") != F.col("set_id_group"))
        & _may_link(percent, "own_n", "own_position", "n", "position"),
    )
    rest = rest.select(F.least("own_set_id", "set_id").alias("a"), F.greatest("own_set_id", "set_id").alias("b"))
    more = _compare(rows, firsts, rest.distinct(), width, percent, "other-links")
    if not more.isEmpty():
        for side in ("a", "b"):
            member = member.unionByName(more.select(F.col(side).alias("node"), F.col("a").alias("via"), F.col("b").alias("to")))
        groups = connected_components(member, "node", ["via", "to"])

    grouped = firsts.join(groups.withColumnRenamed("node", "set_id"), "set_id")
    least = grouped.groupBy("component").agg(F.min("first").alias("least"))
    least = grouped.join(least, "component").select("set_id", "least")
    names = firsts.join(least, "set_id", "left").select("set_id", F.coalesce("least", "first").alias("least"))
    return signatures.join(names, "set_id", "left").select(
        F.col("row").alias("doc_id"),
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("row")).otherwise(F.col("least.row")).alias("component_id"),
        F.col("key").alias("row_key"),
        F.coalesce("least.key", "key").alias("component_key"),
    )


def _compare(
    rows: DataFrame, firsts: DataFrame, pairs: DataFrame, width: int, percent: int, label: str
) -> DataFrame:
    """The linked ones of ``pairs``, stored. Only texts of sets that are in a pair are read as sets."""
    pairs = stored(pairs, f"{label}-candidates")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    chosen = stored(firsts.join(needed, "set_id", "left_semi").select("set_id", "key"), f"{label}-sets")
    # Texts move by the key of their row: one shuffle serves to drop rows that are repeated as a whole and to join.
    texts = rows.where(maybe_among(chosen, "key")(F.col("key"))).select("key", "text").dropDuplicates(["key"])
    for side in ("a", "b"):
        pairs = pairs.join(chosen.select(F.col("set_id").alias(side), F.col("key").alias(f"key_{side}")), side)
    for side in ("a", "b"):
        text = texts.select(F.col("key").alias(f"key_{side}"), F.col("text").alias(f"text_{side}"))
        pairs = pairs.join(text, f"key_{side}").drop(f"key_{side}")
    return stored(pairs.mapInArrow(tidy(_linked(width, percent)), "a long, b long"), label)


def run_similar_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` that share nine tenths of their 3-word shingles."""
    return similar_groups(read_table(spark, root, "documents"), width=3, percent=90)
