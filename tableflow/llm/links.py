"""From shared keys to groups: candidate links and connected groups, both linear in the number of rows.

Items that share a key (a hash bucket) are candidates for being similar. Comparing all pairs of a bucket
is quadratic, and a bucket may hold a third of the corpus. Instead every item of a bucket is compared with
the bucket's hub, the item whose keys are the most widely shared. In a family of near copies that is the
one with the fewest edits, which is the one most similar to all others. Items that the hub turns out not
to resemble stay in the bucket and get another hub, as long as that finds anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.corpus import cut, settled


def shared_entries(entries: DataFrame) -> DataFrame:
    """The rows of ``entries`` (``item``, ``key``) whose key two items or more have."""
    sizes = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return entries.join(sizes, "key").select("item", "key", "n")


@settled
def similar_items(shared: DataFrame, verify: Callable[[DataFrame], DataFrame], passes: int) -> DataFrame:
    """Verified links ``a``, ``b`` between items that share a key.

    Each bucket gets ``passes`` hubs in turn. ``shared`` comes from :func:`shared_entries`. ``verify`` gets candidate links ``a``, ``b`` and returns the true ones.
    """
    found = None
    for _ in range(passes):
        reach = shared.groupBy("item").agg(F.sum(F.log2("n")).alias("reach"))
        hubs = (shared.join(reach, "item").groupBy("key")
                .agg(F.max(F.struct("reach", "item")).getField("item").alias("hub")))
        compared = cut(shared.join(hubs, "key").where("item != hub").select("item", "key", "hub"))
        candidates = cut(compared.select(F.col("item").alias("a"), F.col("hub").alias("b")).distinct())
        links = cut(verify(candidates))
        found = links if found is None else found.unionAll(links)
        settled = links.select(F.col("a").alias("item"), F.col("b").alias("hub"))
        shared = cut(shared_entries(compared.join(settled, ["item", "hub"], "left_anti").select("item", "key")))
        if links.isEmpty() or shared.isEmpty():
            break
    return found


@settled
def connected_groups(links: DataFrame) -> DataFrame:
    """``item``, ``root`` for every item of ``links`` (``a``, ``b``); the root is the group's smallest item.

    Alternates two steps until each group is a star around its root: link an item's larger neighbours to
    its smallest one, then its smaller neighbours. Each is an aggregate and a join, and takes a number of
    passes that grows with the logarithm of the longest chain.
    """
    def regrouped(pairs: DataFrame) -> DataFrame:
        """``pairs``: item, neighbour. All neighbours and the item, linked to the smallest of them."""
        least = pairs.groupBy("item").agg(F.least(F.min("near"), F.col("item")).alias("root"))
        return pairs.join(least, "item")

    edges = cut(links.where("a != b").select(F.greatest("a", "b").alias("item"), F.least("a", "b").alias("root")).distinct())
    while True:
        both = edges.select("item", F.col("root").alias("near")).unionAll(edges.select(F.col("root"), F.col("item")))
        large = (regrouped(both).where("near > item").select(F.col("near").alias("item"), "root").distinct())
        near = regrouped(large.select("item", F.col("root").alias("near")))
        small = near.select(F.col("near").alias("item"), "root").unionAll(near.select("item", "root"))
        edges = cut(small.where("item != root").distinct())
        roots = edges.select("root").distinct()
        many = edges.groupBy("item").count().where("count > 1")
        if roots.join(edges.select(F.col("item").alias("root")), "root", "left_semi").isEmpty() and many.isEmpty():
            return edges.unionAll(roots.select(F.col("root").alias("item"), "root"))
