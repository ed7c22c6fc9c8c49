"""Connected components of an edge table, as repeated joins and aggregates."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from kiln.session import cut_lineage

# Links that one task joins up by itself.
TASK_LINKS = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its least node.

    Each step first lets every task join up its own links.  While there are several
    tasks, it then links the neighbours of a node to the least of them, first those
    above the node and then those below it, until every node is linked to the least
    node of its component alone.  The number of steps grows with the logarithm of a
    component's width.  Edges to null or to the node itself are ignored, so an empty
    table gives an empty result.
    """
    links = cut_lineage(
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    before, now = None, _fingerprint(links)
    while now != before:
        tasks = now[0] // TASK_LINKS + 1
        links = _join_up(links.coalesce(tasks))
        if tasks == 1:
            links = cut_lineage(links)
            break
        links = cut_lineage(_link_below(_link_above(links)).coalesce(tasks))
        before, now = now, _fingerprint(links)
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def _fingerprint(links: DataFrame) -> tuple:
    """The number of links, and a sum that changes when one of them does."""
    return tuple(links.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    ).first())


def _join_up(links: DataFrame) -> DataFrame:
    """Link every node of a task's links to the least node that they lead to."""

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict = {}

        def root(node):
            while (up := above.get(node, node)) != node:
                above[node] = node = above.get(up, up)
            return node

        for batch in batches:
            for high, low in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                high, low = root(high), root(low)
                if high != low:
                    above[max(high, low)] = min(high, low)
        nodes = list(above)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(map(root, nodes), kind)], names=["high", "low"])

    kind = to_arrow_type(links.schema["high"].dataType)
    return links.mapInArrow(join_up, links.schema)


def _link_above(links: DataFrame) -> DataFrame:
    """Link the neighbours above each node to the least node of its neighbourhood."""
    least = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    # A node without neighbours below is itself the least of its neighbourhood.
    return links.join(least, F.col("low") == F.col("node"), "left").select(
        "high", F.coalesce("least", "low").alias("low")
    ).unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct()


def _link_below(links: DataFrame) -> DataFrame:
    """Link the neighbours below each node, and the node, to the least of them."""
    least = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    moved = links.join(least, F.col("high") == F.col("node")).select(
        F.col("low").alias("high"), F.col("least").alias("low")
    ).filter(F.col("high") != F.col("low"))
    return moved.unionByName(
        least.select(F.col("node").alias("high"), F.col("least").alias("low"))
    ).distinct()
