"""Exact search for the largest inner products through distances to pivots.

Inner products are no distances, but one more coordinate, which brings every
vector to the length M of the longest, turns the largest inner product with a
query into the smallest distance from it. Vectors are keyed by their nearest
pivot and the distance to it, cut into annuli. A query that is d away from a
pivot is at least ``|d - r|`` away from a vector at distance r from it. So a query
first visits its nearest annulus, which tells how far its k-th neighbour is at
most, and then only those annuli that may hold something nearer.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.llm.tasks import map_batches, ship_package
from wxarchive.plans.workspace import saved

#: Annuli per pivot, over distances from 0 to 2 M.
RINGS = 24
#: Vectors and queries that meet in one task.
BLOCK, QUERIES = 16_384, 8_192


class Space(NamedTuple):
    """Pivots (one per row), their extra coordinates, and the length M that all vectors are brought to."""

    pivots: np.ndarray
    extra: np.ndarray
    length: float


def quantized(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, the components as ``floor(scale * x)`` in longs.

    Rows whose id or vector is NULL, or whose vector holds a NULL, NaN or infinite
    component, are left out; they cannot be compared.
    """
    x = F.col(embedding)
    usable = F.col(vec_id).isNotNull() & x.isNotNull() & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(vec_id).cast("long").alias("vec_id"), whole.alias("vector"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(flat), -1)


def _product(a: np.ndarray, b: np.ndarray, space: Space) -> np.ndarray:
    """Exact integer products of all rows; doubles are exact while no sum can pass 2**53."""
    if space.length ** 2 < 2**52:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _raised(x: np.ndarray, space: Space) -> np.ndarray:
    return np.sqrt(np.maximum(space.length ** 2 - (x.astype(float) ** 2).sum(1), 0))


def _best(queries: pa.Table, vectors: pa.Table, k: int, space: Space) -> pa.Table:
    """The ``k`` best vectors of one block for each query, ties to the smaller id."""
    order = np.argsort(ids := vectors["vec_id"].to_numpy(), kind="stable")
    ids, asking = ids[order], queries["query_id"].to_numpy()
    found: list[list[np.ndarray]] = [[], [], []]
    rows, wanted = _matrix(vectors["vector"])[order], _matrix(queries["vector"])
    for a in range(0, len(asking), 256):
        scores = _product(wanted[a:a + 256], rows, space)
        own = ids[None, :] == asking[a:a + 256, None]
        take = min(len(ids), k + int(own.sum(1).max()))
        if space.length ** 2 * len(ids) < 2**62:  # one number per pair that orders by score, then by id
            ranked = scores * len(ids) - np.arange(len(ids))
            ranked[own] = -np.iinfo(np.int64).max  # the least number that can be negated
            top = np.argpartition(-ranked, take - 1, axis=1)[:, :take]
            top = np.take_along_axis(top, np.argsort(-np.take_along_axis(ranked, top, 1), axis=1), 1)
        else:
            top = np.stack([np.lexsort((np.arange(len(ids)), -s, o))[:take] for s, o in zip(scores, own)])
        who = np.repeat(np.arange(len(top)), min(take, k))
        top = top[:, :k].ravel()
        valid = ~own[who, top]
        for column, values in zip(found, (asking[a:a + 256][who], ids[top], scores[who, top])):
            column.append(values[valid])
    return pa.table([pa.array(np.concatenate(c) if c else np.zeros(0, np.int64)) for c in found], ["query_id", "vec_id", "score"])


def visited(blocks: DataFrame, visits: DataFrame) -> DataFrame:
    """The vectors of ``blocks`` once for each slice of the queries that visits their block, and none of the others."""
    wanted = visits.groupBy(*(F.col(c).alias(f"_{c}") for c in ("annulus", "part", "slice"))).agg(F.first("slice").alias("slice"))
    return blocks.join(wanted, (F.col("annulus") == F.col("_annulus")) & (F.col("part") == F.col("_part"))).select(*blocks.columns, "slice")


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 5, pivots: int = 8) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector`` (longs, as from :func:`quantized`);
    rows where ``queries`` holds are the queries, and all rows but those with the
    query's own id are candidates. Equal scores go to the smaller id. Fewer than
    ``k`` candidates are all returned. Shorter vectors count as filled up with
    zeros. Of rows that repeat a query's id the largest vector asks; repeated
    candidates each count.

    What reaches the driver is the pivots and one line per annulus, both of fixed
    number. Vectors and queries of an annulus meet in blocks of bounded size,
    also where one vector repeats very often.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    square = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v)
    shortest, longest, length = vectors.agg(F.min(F.size("vector")), F.max(F.size("vector")), F.max(square)).first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not longest:
        return empty
    if shortest < longest:
        vectors = vectors.withColumn("vector", F.transform(F.sequence(F.lit(0), F.lit(longest - 1)), lambda i: F.coalesce(F.get("vector", i), F.lit(0))))
    chosen = np.array([r[0] for r in vectors.orderBy(F.xxhash64("vec_id", F.lit(5)), "vec_id").limit(pivots).select("vector").collect()], np.int64)
    space = Space(chosen, np.zeros(len(chosen)), float(np.sqrt(length)) or 1.0)
    space = space._replace(extra=_raised(chosen, space))

    def place(batches):
        for batch in batches:
            x = _matrix(batch.column(1))
            inner = x.astype(float) @ space.pivots.T.astype(float) + np.outer(_raised(x, space), space.extra)
            away = np.sqrt(np.maximum(2 * space.length ** 2 - 2 * inner, 0))
            near = away.argmin(1)
            radius = away[np.arange(len(x)), near]
            ring = np.minimum(radius / (2 * space.length) * RINGS, RINGS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near * RINGS + ring), pa.array(radius)], ["vec_id", "vector", "annulus", "radius"])

    index = saved(map_batches(vectors, place, "vec_id long, vector array<long>, annulus long, radius double"), "vector-index")
    annuli = index.groupBy("annulus").agg(F.min("radius"), F.max("radius"), F.count(F.lit(1))).orderBy("annulus").collect()
    key, low, high, count = (np.array(c) for c in zip(*annuli))
    asking = saved(index.where(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.max("vector").alias("vector")), "vector-queries")
    slices = max(1, -(-asking.count() // QUERIES))
    parts = -(-count // BLOCK)

    def visit(first: bool):
        def route(batches):
            for batch in batches:
                x = _matrix(batch.column(1))
                away = np.sqrt(np.maximum(
                    (x.astype(float) ** 2).sum(1)[:, None] + space.length ** 2 - 2 * x.astype(float) @ space.pivots.T.astype(float), 0))[:, key // RINGS]
                least = np.maximum(np.maximum(low - away, away - high), 0)
                nearest = np.where(count > k, least, np.inf).argmin(1)
                if first:
                    who, where = np.arange(len(x)), nearest
                else:  # the k-th score so far as a distance, a little more for rounding
                    score = batch.column(2).to_numpy(zero_copy_only=False).astype(float)
                    reach = np.sqrt(np.maximum((x.astype(float) ** 2).sum(1) + space.length ** 2 - 2 * score, 0))
                    open_ = ~(least > reach[:, None] * (1 + 1e-9) + 1e-6 * space.length)
                    open_[np.arange(len(x)), nearest] = False
                    who, where = np.nonzero(open_)
                again = parts[where]
                part = np.arange(again.sum()) - np.repeat(np.cumsum(again) - again, again)
                who, where = np.repeat(who, again), np.repeat(where, again)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(who)), batch.column(1).take(pa.array(who)), pa.array(key[where]), pa.array(part)],
                    ["query_id", "vector", "annulus", "part"])
        return route

    sizes = F.create_map(*[F.lit(int(v)) for pair in zip(key, parts) for v in pair])
    blocks = index.select("vec_id", "vector", "annulus", F.pmod(F.xxhash64("vec_id", "radius"), F.get(F.array(sizes), F.lit(0))[F.col("annulus")]).alias("part"))

    def search(asked: DataFrame, first: bool) -> DataFrame:
        routed = saved(map_batches(asked, visit(first), "query_id long, vector array<long>, annulus long, part long").withColumn(
            "slice", F.pmod(F.xxhash64("query_id"), F.lit(slices)).cast("int")), "vector-visits")
        met = routed.groupBy("annulus", "part", "slice").cogroup(visited(blocks, routed).groupBy("annulus", "part", "slice"))
        return met.applyInArrow(
            lambda q, v: _best(q, v, k, space) if len(q) and len(v) else pa.table([pa.array([], pa.int64())] * 3, ["query_id", "vec_id", "score"]),
            "query_id long, vec_id long, score long")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    near = saved(best(search(asking.select("query_id", "vector"), True)), "vector-near")
    reached = near.where(F.col("rank") == k).select("query_id", "score")
    rest = search(asking.join(reached, "query_id", "left").select("query_id", "vector", "score"), False)
    return best(near.drop("rank").unionByName(rest)).select("query_id", "rank", "vec_id", "score")
