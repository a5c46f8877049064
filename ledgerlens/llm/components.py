"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import stored

# Links are few beside the documents: a task for fewer rows than this mostly writes empty shuffle files.
ROWS_PER_TASK = 2_000


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a, b``): the smallest id it reaches.

    Every round, an id takes the least label among its neighbours and then the
    label of that label, so the rounds grow with the logarithm of the longest
    path.  Links and labels stay distributed, over tasks in proportion to the
    number of links.  The steps and the result are kept in ``folder``.
    """
    tasks = 1 + 2 * links.count() // ROWS_PER_TASK
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.distinct().coalesce(tasks), folder)
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = stored(labels.coalesce(tasks), folder)
    while True:
        of = labels.select(F.col("id").alias("b"), F.col("component").alias("near"))
        near = both.join(of, "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        least = labels.join(near, "id").select("id", F.least("component", "near").alias("next"), "component")
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("further"))
        moved = least.join(jump, "next", "left").select(
            "id", F.least("next", "further").alias("component"), F.col("component").alias("was")
        )
        moved = stored(moved.coalesce(tasks), folder)
        labels = moved.select("id", "component")
        if not moved.where("component != was").head(1):
            return labels
