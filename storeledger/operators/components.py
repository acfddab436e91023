"""Connected components by alternating stars.

Every node points its larger neighbours at the smallest node it knows (large
star), then all its smaller neighbours and itself (small star). Each pair of
steps shortens every path to its component's smallest node by a large factor,
so even chains of thousands of nodes need about as many rounds as their length
has binary digits. Edges are checkpointed to the shared folder after every
round, and only a checksum of them goes to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.settings import ensure_checkpoint_dir


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node of each node's connected component.

    ``edges`` has two columns of one orderable type, in either direction;
    repeated edges and loops do no harm, edges with a NULL are ignored. A
    component's smallest node, and nodes with loops only, are not returned.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    current = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("label")).where(
        a.isNotNull() & b.isNotNull() & (a != b)
    ).distinct().checkpoint()
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current
        before = state
        current = _small_star(_large_star(current)).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours point at the smallest of the node and its neighbours."""
    both = edges.union(edges.select(F.col("label").alias("node"), F.col("node").alias("label")))
    least = both.groupBy("node").agg(F.min("label").alias("least"))
    return both.join(least, "node").where("label > node").select(
        F.col("label").alias("node"), F.least("least", "node").alias("label")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours point at the smallest of these."""
    least = edges.groupBy("node").agg(F.min("label").alias("least"))
    moved = edges.join(least, "node").where("label != least").select(F.col("label").alias("node"), F.col("least").alias("label"))
    return moved.union(least.select("node", F.col("least").alias("label"))).distinct()
