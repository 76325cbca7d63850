"""Connected components of a graph that is spread over the cluster.

Every round hangs the neighbours of each node below the smallest of them, first the
larger neighbours, then the smaller ones. Edges only ever move towards the smallest
node of their component, and the rounds end when each node hangs right below it. A node
with very many edges is no burden: its smallest neighbour is found by partial minima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostrata.llm.columns import written


def _hung(edges: DataFrame) -> DataFrame:
    """One round over distinct edges with ``u`` > ``v``."""
    both = edges.union(edges.select("v", "u"))
    low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    low = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.union(low).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, from pairs of integers.

    Only nodes that are linked with another one and are not roots themselves have a row.
    Repeated links, links in both directions and links of a node with itself do no harm.
    """
    a, b = links.columns
    edges = written(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "links")
    sign = lambda e: e.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    before, now = None, sign(edges)
    while now != before:
        edges = written(_hung(edges), "links")
        before, now = now, sign(edges)
    return edges.toDF("node", "root")
