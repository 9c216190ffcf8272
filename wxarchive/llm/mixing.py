"""Mixing sources to target weights, in Spark expressions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.llm.text import n_words
from wxarchive.plans.workspace import saved

#: Slices of the shuffled order of a source; only the slice at the cut is sorted.
SLICES = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Capped water-filling: how much to take of each source.

    ``sizes`` has one row ``source, source_size`` per source. Sources in the order
    of their names, NULL last, get the ``weights`` in turn. ``share`` times the
    total size is dealt out by weight; a source stops at ``max_epochs`` times its
    size, and what it leaves goes to the others by weight until none is above
    its cap. Adds ``target`` (double), which is the cap everywhere if the total
    cannot be reached.

    The sources that end at their cap are those with the smallest cap per weight.
    So one pass in that order finds them: a source is capped while the level that
    the rest would share (what is left, per weight left) is above its own cap per
    weight. The table of sources is small; it has one row per source.
    """
    name = Window.orderBy(F.col("source").isNull(), "source")
    ratio = Window.orderBy("_ratio", F.col("source").isNull(), "source")
    before = ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    dealt = sizes.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(name) - 1, F.lit(len(weights)))))
    ranked = dealt.withColumn("_cap", cap).withColumn("_ratio", cap / F.col("_weight"))
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("_level", left / weight_left)
    common = F.max(F.when(F.col("_level") < F.col("_ratio"), F.col("_level"))).over(everything)
    return levels.withColumn("_common", common).select(
        "source", "source_size", F.least("_cap", F.coalesce(F.col("_common") * F.col("_weight"), F.col("_cap"))).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 11,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add how often the mix repeats each document: ``size, source_size, target, repeats``.

    ``size`` counts words. A source whose target is e words per word of its own is
    taken ``floor(e)`` times whole; of a further, fractional repetition it gives
    the documents that come first in a seeded random order, until their sizes
    add up to the rest. So a source misses its target by half a document at most,
    and equal seeds give equal mixes whatever the partitioning.

    The random order is cut into slices by hash. Sizes are summed per slice, which
    shows in which slice each source stops, and only documents of that slice are
    sorted. So no step holds a source, however large. Documents meet their
    source's figures in a join with one row per source, written down first so
    that Spark broadcasts it by its measured size or else shuffles.

    NULL texts have size 0; NULL is a source of its own. Rows that repeat an id
    and text share their place in the order. Columns of ``docs`` with the names
    of new columns are replaced.
    """
    new = ("size", "source_size", "target", "repeats")
    draw = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    sized = docs.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in new],
        n_words(F.col(text)).alias("size"), F.col(source).alias("_source"), draw.alias("_draw"))
    figures = saved(_stops(saved(sized.select("_source", "_draw", "size"), "mix-sizes"), weights, share, max_epochs), "mix-sources")
    extra = (_slice() < F.col("_last")) | ((_slice() == F.col("_last")) & (F.col("_draw") <= F.col("_stop")))
    return sized.join(figures, F.col("_source").eqNullSafe(F.col("_name"))).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in new], "size", "source_size", "target",
        (F.col("_whole") + F.coalesce(extra, F.lit(False)).cast("long")).alias("repeats"))


def _slice():
    return F.pmod(F.col("_draw"), F.lit(SLICES))


def _stops(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Per source, its target, whole repetitions, and where the fractional one ends: slice ``_last``, draw ``_stop``."""
    slices = sizes.groupBy("_source", _slice().alias("_slice")).agg(F.sum("size").alias("_size"))
    totals = slices.groupBy(F.col("_source").alias("source")).agg(F.sum("_size").alias("source_size"))
    targets = source_targets(totals, weights, share, max_epochs).withColumnRenamed("source", "_name")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    planned = targets.withColumn("_whole", epochs.cast("long")).withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))
    earlier = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = slices.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    same = F.col("_source").eqNullSafe(F.col("_name"))
    last = (
        planned.join(reached, same).where(F.col("_before") < F.col("_rest"))
        .groupBy("_name", "_rest").agg(F.max(F.struct("_slice", "_before")).alias("_at"))
        .select("_name", "_rest", F.col("_at._slice").alias("_last"), F.col("_at._before").alias("_before"))
    )
    inside = Window.partitionBy("_source").orderBy("_draw").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2
    stops = (
        sizes.join(last, same & (_slice() == F.col("_last")))
        .withColumn("_fits", middle <= F.col("_rest"))
        .groupBy(F.col("_name").alias("_n"), "_last").agg(F.max(F.when(F.col("_fits"), F.col("_draw"))).alias("_stop"))
    )
    return planned.join(stops, F.col("_name").eqNullSafe(F.col("_n")), "left").drop("_n", "_rest")
