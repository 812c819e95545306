"""Connected components of a link table, by alternating star contractions.

Each step replaces links by links to the smallest neighbour, once over larger
and once over smaller neighbours, until every node points at the smallest node
it can reach. All state is in tables under the session's checkpoint folder, so a
lost executor re-reads the last step. The per-node minima are stored before they
are joined: a node with very many links is then split or broadcast by adaptive
execution instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.plans.inputs import reliable_checkpoint


def _stamp(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long) that is not itself the
    smallest of its component; a node that is absent is its own component.

    Self links, repeated links and links with a null end are ignored.
    """
    links = reliable_checkpoint(spark, links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))).distinct())
    stamp = _stamp(links)
    while stamp[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = reliable_checkpoint(spark, both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
        links = reliable_checkpoint(spark, both.where("b > a").join(low, "a")
                                    .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = reliable_checkpoint(spark, links.groupBy("a").agg(F.min("b").alias("low")))
        to_low = links.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = reliable_checkpoint(spark, to_low.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        before, stamp = stamp, _stamp(links)
        if stamp == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
