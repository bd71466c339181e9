"""Connected components of a graph given as a table of links.

Rounds of large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) bend every link towards the
least node its ends have seen, until each component is a star around its
least node.  The number of rounds grows with the logarithm of the graph's
size, not with its width.  A node's least neighbour is an aggregate that is
joined back, so a node with very many links is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _bend(pairs: DataFrame, keep) -> DataFrame:
    """Link each ``node``'s neighbours that satisfy ``keep`` to the least node among them and itself."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least.select("node", F.least("node", "least").alias("least")), "node").where(keep)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("other", "node"))
    bent = _bend(both, F.col("other") > F.col("node"))
    return bent.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    ends = F.array(F.struct(F.col("other").alias("node"), F.col("least").alias("other")),
                   F.struct(F.col("node").alias("node"), F.col("least").alias("other")))
    return _bend(links, F.lit(True)).select(F.inline(ends)).where("node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (its first two columns are the ends).

    ``component`` is the least node that can be reached.  Links with a NULL
    end and links from a node to itself are ignored, so a node that has no
    other link is absent.  Each round is stored with ``checkpoint()``; only a
    count and a checksum per round reach the driver.
    """
    a, b = links.columns[:2]
    current = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
        .checkpoint(eager=True)
    )
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    return current.select("node", F.col("other").alias("component")).union(
        current.select("other", "other").distinct()
    )
