"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked id: ``id, component``, the smallest id reachable from it.

    ``links`` has the long columns ``a`` and ``b`` in any direction, repeats
    allowed; links with a null end are ignored, and no links give no rows.  Each
    round every id takes the smallest label among its neighbours and then the
    label of its label, so long chains shorten quickly; it stops when no label
    changes.
    """
    links = links.where("a != b").select("a", "b")
    both = stored(links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stored(both.groupBy("a").agg(F.min("b").alias("near"))
                    .select(F.col("a").alias("id"), F.least("a", "near").alias("component")))
    while True:
        seen = (both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(seen, labels.id == seen.a).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        roots = lower.select(F.col("id").alias("root"), F.col("component").alias("further"))
        new = stored(lower.join(roots, lower.component == roots.root, "left")
                     .select("id", "old", F.coalesce("further", "component").alias("component")))
        labels = new.select("id", "component")
        if new.where("old != component").isEmpty():
            return labels
