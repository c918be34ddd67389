"""Connected components of links between documents, lines or any other ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.sources.tables import Workspace


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """(id, component) for the ids in ``links`` (a, b); a component is named after its smallest id, which has no row.

    Alternates two steps until nothing changes: every id hands its larger
    neighbours, then its smaller ones, to its smallest neighbour.  The links
    become stars within a few steps, also along long chains, and no step
    gathers an id's neighbours in one place.  Each step is written, so a lost
    executor repeats one step at most.
    """
    edges = work.write(links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("to", "id"))
        least = work.write(both.groupBy("id").agg(F.min("to").alias("root")).withColumn("root", F.least("id", "root")))
        edges = work.write(both.where("to > id").join(least, "id").select(F.col("to").alias("id"), F.col("root").alias("to")).distinct())
        least = work.write(edges.groupBy("id").agg(F.min("to").alias("root")))
        hung = edges.join(least, "id")
        edges = work.write(hung.where("to <> root").select(F.col("to").alias("id"), F.col("root").alias("to"))
                           .union(least.select("id", F.col("root").alias("to"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.withColumnRenamed("to", "component")
        state = now
