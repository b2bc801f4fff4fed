"""Groups of linked documents from buckets of candidates, without comparing all pairs of a bucket.

Two documents can be linked only if they share a bucket.  Every member of a
bucket is first compared with the bucket's smallest id.  Only members that are
then still in different components are compared with each other: pair by pair
in small buckets, else block by block within a task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, cut_lineage
from tillroll.session import written

SMALL_BAND = 16
# So many ids of candidates are sent to every executor at most; the texts then stay where they are.
MAX_BROADCAST_IDS = 1 << 21
FAMILY_BLOCK = 1000


def spanning_links(linked: Callable[[int], np.ndarray], rows: np.ndarray, tree: np.ndarray) -> list[tuple[int, int]]:
    """As few links as join all that are linked.

    ``linked(i)`` tells which items are linked with item i, ``rows`` which items
    to ask about, and equal numbers in ``tree`` which are joined already.
    """
    links = []
    for i in rows:
        for j in np.flatnonzero(linked(i)):
            if tree[i] != tree[j]:
                tree[tree == tree[i]] = tree[j]
                links.append((i, j))
    return links


def _links_in_families(placed: DataFrame, sets: DataFrame, compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Links between the members of large buckets that are still in different components.

    Members of such buckets form families.  A family is dealt out in blocks of
    about FAMILY_BLOCK documents, each pair of blocks is compared in one task,
    and a task returns a tree of links, never all pairs.
    """
    families = connected_components(placed.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")))
    family_of = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    members = placed.select("doc_id", "component", "n_shingles").distinct().join(family_of, "doc_id")
    parts = members.groupBy("family", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("hashes"))
    plan = parts.groupBy("family").agg(
        F.max_by("component", "n").alias("major"),
        F.ceil(F.greatest(F.sum("n") / FAMILY_BLOCK, F.sum("hashes") / (FAMILY_BLOCK * 1000))).cast("int").alias("blocks"),
    )
    block, other = F.col("block"), F.col("other")
    dealt = (
        members.join(plan, "family")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "family",
            F.least(block, other).alias("low"),
            F.greatest(block, other).alias("high"),
            (block <= other).alias("side"),
            (F.col("component") == F.col("major")).alias("major"),
            "doc_id",
        )
        .join(sets, "doc_id")
    )
    return dealt.groupBy("family", "low", "high").applyInArrow(compare, "a long, b long")


def linked_groups(
    members: DataFrame,
    sets_of: Callable[[DataFrame], DataFrame],
    confirmed: Callable[[DataFrame, DataFrame], DataFrame],
    compare: Callable[[pa.Table], pa.Table],
    percent: int,
) -> DataFrame:
    """(node, component) of every document that is linked with another.

    ``members`` has doc_id, n_shingles and bucket.  ``sets_of`` gives the sets
    of the documents in a frame, ``confirmed`` the (a, b) pairs that are linked
    by their sets, and ``compare`` the links within a block of documents with
    their sets and the columns major and side: pairs of two major documents, or
    of one side if there are two, need no answer.
    """
    buckets = members.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count("*").alias("members")).where("members > 1")
    shared = cut_lineage(members.join(buckets, "bucket"))
    candidates = written(shared.select("doc_id").distinct(), "candidates")
    if candidates.count() <= MAX_BROADCAST_IDS:
        candidates = F.broadcast(candidates)
    sets = cut_lineage(sets_of(candidates))

    with_hub = shared.where("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    groups = connected_components(confirmed(with_hub, sets))

    placed = shared.where("members > 2").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    undecided = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = cut_lineage(placed.join(undecided.where("low < high").select("bucket"), "bucket"))
    small = placed.where(F.col("members") <= SMALL_BAND)
    one, two = small.alias("one"), small.alias("two")
    across = (
        one.join(two, "bucket")
        .where("one.component < two.component")
        .where(f"least(one.n_shingles, two.n_shingles) * 100 >= greatest(one.n_shingles, two.n_shingles) * {percent}")
        .select(
            F.least("one.doc_id", "two.doc_id").alias("a"),
            F.greatest("one.doc_id", "two.doc_id").alias("b"),
        )
        .distinct()
        .join(with_hub, ["a", "b"], "left_anti")
    )
    in_families = _links_in_families(placed.where(F.col("members") > SMALL_BAND), sets, compare)
    more = cut_lineage(confirmed(across, sets).union(in_families))
    if more.isEmpty():
        return groups
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
