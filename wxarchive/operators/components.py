"""Connected components of an edge list in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.plans.workspace import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest vertex reachable from each vertex that has an edge: ``(id, label)``.

    ``edges`` has ``src, dst`` of one sortable type; either direction is enough,
    and rows with a NULL end are ignored. Every vertex points at a parent. Each
    round looks two steps up the parent chain, lets a vertex and its parent take
    the smallest such grandparent among the vertex's neighbours, and shortens
    the chain, so trees merge and flatten together and a path of n vertices
    needs about log n rounds.

    Parents are written to the shared folder each round: lineage stays short, a
    lost executor costs one round, and both sides of every join come straight
    from a scan or an exchange, so adaptive execution can split the partition
    of a vertex that a large component shares as its parent. Merge joins keep the
    tables, which are small on disk only, from going through the driver each round.
    """
    ends = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    both = saved(
        ends.select("src", "dst").unionByName(ends.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(),
        "component-edges",
    )
    parents = saved(
        both.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("near")).select(
            "id", F.least("id", "near").alias("parent")),
        "component-parents",
    )
    while True:
        above = parents.select(F.col("id").alias("parent"), F.col("parent").alias("grandparent"))
        chain = parents.hint("merge").join(above, "parent")
        offers = (
            both.hint("merge").join(chain.select(F.col("id").alias("dst"), "grandparent"), "dst")
            .groupBy(F.col("src").alias("id"))
            .agg(F.min("grandparent").alias("offer"))
        )
        seen = chain.hint("merge").join(offers, "id")
        own = seen.select("id", F.least("parent", "grandparent", "offer").alias("parent"), F.col("parent").alias("old"))
        hooked = seen.select(F.col("parent").alias("id"), F.col("offer").alias("parent"),
                             F.lit(None).cast(parents.schema["id"].dataType).alias("old"))
        parents = saved(
            own.unionByName(hooked).groupBy("id").agg(F.min("parent").alias("parent"), F.max("old").alias("old")),
            "component-parents",
        )
        if parents.where(F.col("parent") != F.col("old")).isEmpty():
            return parents.select("id", F.col("parent").alias("label"))
        parents = parents.select("id", "parent")
