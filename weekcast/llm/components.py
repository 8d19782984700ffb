"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id in `links`: the smallest id that it reaches.

    Each round, an id takes the smallest label among its neighbours and then
    that label's own label, so chains shorten by half and the number of rounds
    grows with the logarithm of the longest path. Labels only ever fall, so
    the work is over when their sum stops changing. Ids are whole numbers.
    """
    forth, back = links.select(F.col(a).alias("id"), F.col(b).alias("to")), links.select(F.col(b), F.col(a))
    edges = cut_lineage(forth.union(back).where("id != to").distinct())
    labels = cut_lineage(edges.groupBy("id").agg(F.min("to").alias("to")).select("id", F.least("id", "to").alias("component")))
    total = None
    while (now := labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]) != total:
        total = now
        near = (
            edges.join(labels.withColumnRenamed("id", "to"), "to").groupBy("id").agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "id").select("id", F.least("component", "near").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        labels = cut_lineage(
            lower.join(jump, "component").select("id", F.least("component", "further").alias("component"))
        )
    return labels
