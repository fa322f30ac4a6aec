"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.session import shared_dir

# Links that one task handles at least. Every task of a shuffle writes files of its own,
# so many tasks for few links would fill the disk with almost empty blocks.
TASK_LINKS = 200_000


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest id reachable from every id that has a link.

    ``links`` holds long columns ``a`` and ``b``; order, repeats and links of
    an id to itself do not matter. Returns ``id`` and ``component_id``, one
    row per id. Each pass points all larger neighbours of an id, then the id
    itself, to its smallest neighbour; passes end when nothing changes, after
    about log(ids) of them. Links never gather in one task: minima are
    pre-aggregated and a busy id's links are joined in splittable partitions.
    """
    shared_dir(spark)
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = ordered.where("a > b").distinct().checkpoint()
    tasks = 1 + links.count() // TASK_LINKS
    links = links.coalesce(tasks)
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a > b").coalesce(tasks).distinct().coalesce(tasks)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
                 .select("l.*").where("a > b").coalesce(tasks).distinct().coalesce(tasks))
        links = small.checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("id")).distinct()
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            .union(roots.select("id", F.col("id").alias("component_id"))))
