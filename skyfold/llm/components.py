"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.sources import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` of every linked id; the component is its smallest id.

    ``links`` has columns ``a`` and ``b``.  Ids take the smallest label among
    their neighbours, and then that of the id whose label they took, which
    halves long paths.  Each round is written down, and the rounds end when
    no label changes.  Minima are taken before the shuffle, so an id with
    very many links is no burden.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lowered = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("component").alias("next"))
        after = stored(
            lowered.join(jump, "label", "left").select(
                "id", F.least("label", F.coalesce("next", "label")).alias("component"), F.col("component").alias("before")
            ),
            "labels",
        )
        if after.filter("component != before").isEmpty():
            return after.select("id", "component")
        labels = after.select("id", "component")
