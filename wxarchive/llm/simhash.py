"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are linked, and links chain. To
find them without comparing all pairs:

1. The 64 bits are cut into blocks. Two fingerprints that differ in at most d bits
   agree on all but d blocks, so every choice of the blocks that agree is a join
   key, and near fingerprints meet under at least one key.
2. Under a key, a table holds each fingerprint's distances to reference
   fingerprints (pivots). By the triangle inequality near fingerprints have near
   distances to every pivot. Fingerprints are sorted by the first distance and
   met only while it is close; pairs are dropped by their largest difference over
   the other pivots, and those left are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.operators.components import connected_components
from wxarchive.llm.tasks import map_batches
from wxarchive.plans.workspace import saved

BITS = 64

#: Reference fingerprints, drawn once from a fixed seed.
PIVOTS = np.random.default_rng(20).integers(0, 2**64, 24, np.uint64)

#: Most fingerprints that one task compares under one key; larger groups are split.
GROUP = 20_000


def fingerprint(text: str, shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, 0 for a text without words.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A text of fewer words than a shingle is one shingle. A bit is set if it
    is set in over half of the shingles' XXH64 hashes, repeats included.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1]
    ends, digest, set_bits = ends[size - 1:], xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for a in range(0, len(starts), 100_000):
        hashes = np.array([digest(joined[i:j], seed) for i, j in zip(starts[a:a + 100_000].tolist(), ends[a:a + 100_000].tolist())], np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, row: Column | None = None) -> DataFrame:
    """``doc_id``, the string ``row`` and the ``fingerprint`` (as a signed long) of every whole text; NULL texts have no words."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found.view(np.int64))], ["doc_id", "row", "fingerprint"])

    own = F.lit(None).cast("string") if row is None else row
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), own.alias("row"))
    return map_batches(rows, batches, "doc_id long, row string, fingerprint long")


def block_masks(distance: int, population: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` bits agree under at least one.

    More blocks give longer keys, and more of them. The fewest blocks are taken
    for which ``population`` random fingerprints seldom share a key by chance.
    """
    blocks = next(b for b in range(distance + 1, BITS + 1) if b == 2 * distance + 2 or 2 ** (BITS * (b - distance) / b) >= population)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(agree) for agree in combinations(parts, blocks - distance)]


def _signed(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``(src, dst)`` that connect exactly the fingerprints that chains of near ones connect.

    ``distinct`` has a ``fingerprint`` per row, each once. Under each key a task
    returns a path through every group of linked fingerprints, not its pairs, so
    links are at most as many as fingerprints and keys. A key with more than
    :data:`GROUP` fingerprints is dealt out as pairs of chunks, so that no task
    holds it whole.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in block_masks(distance, distinct.count())])
    keyed = distinct.select("fingerprint", F.posexplode(masks).alias("mask", "_bits")).select(
        "fingerprint", "mask", F.col("_bits").bitwiseAND(F.col("fingerprint")).alias("key"))
    large = saved(
        keyed.groupBy(F.col("mask").alias("_mask"), F.col("key").alias("_key")).count().where(F.col("count") > GROUP)
        .select("_mask", "_key", F.ceil(F.col("count") * 2 / GROUP).cast("int").alias("_chunks")), "simhash-large")
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("_chunks")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("_chunks") - 1), lambda c: F.least(c, chunk) * F.col("_chunks") + F.greatest(c, chunk))
    split = keyed.join(large, (F.col("mask") == F.col("_mask")) & (F.col("key") == F.col("_key")), "left").select(
        "mask", "key", F.explode(F.coalesce(meetings, F.array(F.lit(0)))).alias("part"), "fingerprint")
    to_first: Column = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(int(PIVOTS[0])))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            changes = np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(0))
            cut = changes[-1] + 1 if len(changes) else 0  # the last group may go on in the next batch
            rest = rows[:, cut:]
            yield _paths(rows[:, :cut], distance)
        if rest is not None:
            yield _paths(rest, distance)

    met = split.repartition("mask", "key", "part").sortWithinPartitions("mask", "key", "part", to_first)
    return map_batches(met, compare, "src long, dst long").distinct()


def _paths(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    """Paths through the linked fingerprints of each group; rows are mask, key, part and fingerprint, sorted."""
    alone = np.ones(rows.shape[1] + 1, bool)
    if rows.shape[1]:
        alone[1:-1] = (rows[:3, 1:] != rows[:3, :-1]).any(0)
    rows = rows[:, ~(alone[:-1] & alone[1:])]
    n = rows.shape[1]
    prints = rows[3].view(np.uint64) if n else np.zeros(0, np.uint64)
    group = np.cumsum(np.append(True, (rows[:3, 1:] != rows[:3, :-1]).any(0))) if n else prints
    table = np.bitwise_count(prints ^ PIVOTS[:, None]).astype(np.int8)
    root, left, step = np.arange(n), np.arange(n), 0
    while len(left):
        step += 1
        left = left[left + step < n]
        right = left + step
        close = (group[left] == group[right]) & (table[0, right] - table[0, left] <= distance)
        left, right = left[close], right[close]  # sorted by the first distance, so later steps only reach further
        a, b = left, right
        for to_pivot in table[1:]:
            if not len(a):
                break
            near = np.abs(to_pivot[a] - to_pivot[b]) <= distance
            a, b = a[near], b[near]
        near = (np.bitwise_count(prints[a] ^ prints[b]) <= distance) & (root[a] != root[b])
        if near.any():
            for i, j in zip(a[near].tolist(), b[near].tolist()):
                while root[i] != i:
                    i = int(root[i])
                while root[j] != j:
                    j = int(root[j])
                root[max(i, j)] = min(i, j)
            while not np.array_equal(root[root], root):
                root = root[root]
    order = np.lexsort((np.arange(n), root))
    together = root[order][1:] == root[order][:-1]
    ends = prints[order].view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ends[:-1][together]), pa.array(ends[1:][together])], ["src", "dst"])


def _smallest(own: DataFrame, value: Column, distance: int) -> DataFrame:
    """For each fingerprint, as ``_print``, the smallest ``value`` in all its component, as ``smallest``."""
    classes = saved(own.groupBy("fingerprint").agg(F.min(value).alias("first")), "simhash-classes")
    labels = connected_components(near_links(classes.select("fingerprint"), distance)).withColumnRenamed("id", "fingerprint")
    linked = classes.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    smallest = saved(linked.groupBy("label").agg(F.min("first").alias("smallest")), "simhash-components")
    return saved(linked.join(smallest, "label").select(F.col("fingerprint").alias("_print"), "smallest"), "simhash-members")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """Each document's ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id that links reach, the document's own
    included. Documents without words share the fingerprint 0 and are linked like
    any other. A NULL id is never the smallest; a component of nothing else has
    the id NULL. Other columns are ignored, repeated rows stay.

    Equal fingerprints are one vertex, so exact copies cost nothing further.
    """
    own = saved(fingerprints(docs, doc_id, text, shingle), "simhash-documents")
    return own.join(_smallest(own, F.col("doc_id"), distance), F.col("fingerprint") == F.col("_print")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("smallest").alias("component_id"))


def one_of_each_group(docs: DataFrame, distance: int = 4) -> DataFrame:
    """One row of ``docs`` (with ``doc_id`` and ``text``) of each group of near-duplicates.

    It is the one with the smallest id; rows without an id come last. Rows are told
    apart by a hash of all their columns, so ids may be missing or repeated. NULL and
    empty texts are near-duplicates of each other. What stays is decided on hashes;
    whole rows then meet the hashes in a single shuffle, at any size of the table.
    """
    values = [part for c in docs.columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    row = F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(seed), *values)), 16, "0") for seed in (1, 2)])
    own = saved(fingerprints(docs, row=row), "simhash-documents")
    rank = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    staying = saved(
        own.join(_smallest(own, rank, distance), F.col("fingerprint") == F.col("_print")).where(F.col("row") == F.col("smallest.row"))
        .groupBy(F.col("row").alias("_kept")).agg((F.count(F.lit(1)) > 1).alias("_repeated")), "simhash-staying")
    met = docs.withColumn("_row", row).join(staying.hint("shuffle_hash"), F.col("_row") == F.col("_kept"))
    left = met if staying.where("_repeated").isEmpty() else met.where("not _repeated").unionByName(
        met.where("_repeated").dropDuplicates(["_row"]))
    return left.select([F.col(f"`{c}`") for c in docs.columns])
