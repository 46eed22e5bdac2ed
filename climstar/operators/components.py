"""Connected components of a graph whose links are a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climstar.sources.interim import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """(u, low): the smallest node linked to u, or u itself."""
    return stored(links.groupBy("u").agg(F.min("v").alias("low"))
                  .select("u", F.least("u", "low").alias("low")),
                  "lowest-neighbours")


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root): every linked node with the smallest it reaches.

    ``links`` has columns u and v of one ordered type. Each round hangs the
    larger neighbours of every node, then its smaller ones, on the smallest
    neighbour, which keeps components whole and turns them into stars in a
    logarithmic number of rounds; links are only ever held in tables.
    Repeated links, loops and nulls are ignored.
    """
    links = stored(links.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct(), "links")
    size = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"),
                                        F.col("u").alias("v")))
        larger = (both.where("v > u").join(_lowest_neighbour(both), "u")
                  .select(F.col("v").alias("u"), F.col("low").alias("v"))
                  .distinct())
        larger = stored(larger, "links")
        low = _lowest_neighbour(larger)
        links = stored(
            larger.join(low, "u").where("v <> low")
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(low.select("u", F.col("low").alias("v"))).distinct(),
            "links")
        before, size = size, links.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if size == before:
            return (links.select(F.col("u").alias("node"),
                                 F.col("v").alias("root"))
                    .union(links.select("v", "v").distinct()))
