"""Connected components of a link table of any size.

Every node starts with its smallest neighbour as label. Each round takes the
smallest label among the neighbours and then the label of the own label
(pointer jumping), so long chains shrink fast. Labels are written between
rounds: nothing is collected, and since both sides of each join are plain
scans, Spark can split the partition of a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtwire.sources.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of ``links(a, b)``.

    Links are undirected; repeated links, links to oneself and links with a
    null end add nothing. An empty table gives an empty result.
    """
    links = links.where("a is not null and b is not null and a != b")
    both = stage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    total = _total(labels)
    while total is not None:
        near = (both.join(labels.select(F.col("node").alias("b"), F.col("component").alias("near")), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near")))
        up = labels.select(F.col("node").alias("component"), F.col("component").alias("up"))
        labels = stage(labels.join(up, "component").join(near, "node")
                       .select("node", F.least("component", "up", "near").alias("component")), "labels")
        before, total = total, _total(labels)
        if total == before:
            break
    return labels


def _total(labels: DataFrame):
    """Labels only ever fall, so an equal sum means that none has changed."""
    return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
