"""Connected components of a link table by randomised contraction.

Each round gives every node a fresh pseudo-random rank and replaces it by the lowest-ranked
node among itself and its neighbours. Links within a merged group vanish, and the expected
number of nodes left falls by a constant factor, whatever the shape of the components. The
rounds' replacements, followed in order, lead every node to its component's representative.

Work is groupings with partial aggregation and equi-joins, so a node with very many links is
never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.storage import stored


def representatives(links: DataFrame) -> DataFrame:
    """``node`` and its component's ``root`` for every node in ``links`` (``a``, ``b``).

    Nodes are non-null BIGINTs. Repeated links and links from a node to itself do no harm.
    """
    both = links.unionAll(links.select("b", "a")).toDF("a", "b").where("a <> b").distinct()
    links = stored(both, "links")
    roots = None
    round_no = 0
    while not links.isEmpty():
        rank = F.xxhash64(F.lit(round_no), "b")
        lowest = links.groupBy("a").agg(F.min(F.struct(rank.alias("rank"), F.col("b"))).alias("least"))
        own = F.struct(F.xxhash64(F.lit(round_no), "a").alias("rank"), F.col("a").alias("b"))
        step = stored(lowest.select("a", F.least("least", own)["b"].alias("to")), "contraction")
        if roots is None:
            roots = step.toDF("node", "root")
        else:
            onward = step.toDF("root", "onward")
            roots = roots.join(onward, "root", "left").select("node", F.coalesce("onward", "root").alias("root"))
            roots = stored(roots, "roots")
        links = (
            links.join(step, "a").select(F.col("to").alias("a"), "b")
            .join(step.toDF("b", "other"), "b").select("a", F.col("other").alias("b"))
        )
        links = stored(links.where("a <> b").distinct(), "links")
        round_no += 1
    return roots if roots is not None else links.toDF("node", "root")
