"""Links between similar nodes that share a bucket.

A large bucket is dealt to blocks of bounded size, and each pair of blocks is one
group of rows. So no task holds a whole bucket, and a node's item is sent once per
block rather than once per node that it is compared with. Within a group only
links that join two parts not joined yet are returned: never more than it has
nodes, and their components are those of all links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Nodes of a block, and the sum of their sizes, on average.
BLOCK_NODES, BLOCK_SIZE = 512, 1_000_000

#: Takes two lists of items and yields, for each item of the second, its similarity to every item of the first.
Compare = Callable[[list, list], Iterator[np.ndarray]]


def joining_links(left: dict[int, object], right: dict[int, object], compare: Compare, threshold: float) -> list[tuple[int, int]]:
    """Links of a node in ``right`` and a similar one in ``left`` that join them as all such links would.

    Both map nodes to items; they are either the same object or have no node in common.
    """
    ends, items = list(left), list(left.values())
    starts = 0 if right is left else len(left)
    parts, links = np.arange(starts + len(right)), []
    others = items if right is left else list(right.values())
    for at, (node, similar) in enumerate(zip(right, compare(items, others), strict=True), starts):
        near = np.flatnonzero(similar >= threshold)
        for part, first in zip(*np.unique(parts[near], return_index=True), strict=True):
            if part != parts[at]:
                links.append((node, ends[near[first]]))
                parts[parts == part] = parts[at]
    return links


def bucket_links(members: DataFrame, items: DataFrame, comparison: Callable[[], Compare], threshold: float) -> DataFrame:
    """``a, b``: links that join the similar nodes of each bucket of ``members`` (``node, bucket``, each row once).

    ``items`` has one row per ``node`` with its ``item`` and its ``size``.
    ``comparison`` is called once per task. Of buckets with the same nodes one is
    compared. Every two nodes of a bucket are compared, so that no link is lost.
    """
    sized = members.join(items.select("node", "size"), "node")
    buckets = (
        sized.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("node")).alias("mark"))
        .filter("n > 1")
        .groupBy("n", "mark")
        .agg(F.min_by(F.struct("bucket", "size"), "bucket").alias("kept"))
    )
    blocks = F.ceil(F.least("n", F.greatest(F.col("n") / BLOCK_NODES, F.col("kept.size") / BLOCK_SIZE)))
    dealt = (
        members.join(buckets.select("kept.bucket", F.greatest(F.lit(1), blocks).alias("blocks")), "bucket")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .select("bucket", "node", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("met"))
        .select("bucket", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"), "block", "node")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compare = comparison()
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for (_, low, high), group in groupby(rows, itemgetter(0, 1, 2)):
            sides: dict[int, dict[int, object]] = {low: {}, high: {}}
            for *_, block, node, item in group:
                sides[block][node] = item
            links = joining_links(sides[low], sides[high], compare, threshold) if sides[low] and sides[high] else []
            if links:
                a, b = zip(*links, strict=True)
                yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    group = ["bucket", "low", "high"]
    return (
        dealt.join(items.select("node", "item"), "node")
        .select(*group, "block", "node", "item")
        .repartition(*group)
        .sortWithinPartitions(*group)
        .mapInArrow(link, "a long, b long")
    )
