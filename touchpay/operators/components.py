"""Connected components of a link table, for graphs of any shape and size.

Randomised contraction: in each round every node joins the neighbour (or itself) that comes
first in a random order drawn for that round, and the links are redrawn between the joined
groups. A constant share of the groups disappears per round whatever the graph's shape, so
long chains and large stars both end after a logarithmic number of rounds. Each round is two
joins and two aggregations over the links that are left, checkpointed to the shared folder.
Once few enough links remain for one small task, that task finishes them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpay.sources.storage import cut_lineage

# Links (two ids each) that one task finishes alone; a few megabytes.
SMALL = 200_000


def component_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 and links a[i]-b[i]: the smallest node of each node's component."""
    root = np.arange(n)
    while a.size:
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != root[root]).any():
            root = root[root]
    return root


def _finish(frames):
    links = pd.concat(list(frames), ignore_index=True)
    codes, nodes = pd.factorize(pd.concat([links["src"], links["dst"]], ignore_index=True))
    half = len(links)
    root = component_roots(codes[:half], codes[half:], len(nodes))
    yield pd.DataFrame({"node": nodes, "leader": nodes[root]})


def connected_components(links: DataFrame, small: int = SMALL) -> DataFrame:
    """(node, component) for every node that a link names; ``component`` is the smallest
    node reachable.

    ``links`` has two columns of one type, its name and order free. Repeated links,
    links in both directions and links of a node to itself are fine; rows with a NULL end
    are ignored.
    """
    links = links.toDF("src", "dst").dropna()
    kind = links.schema["src"].dataType.simpleString()
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    left = cut_lineage(
        links.filter("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    )
    steps = []
    while count := left.count():
        if count <= small:
            steps.append(
                cut_lineage(left.coalesce(1).mapInPandas(_finish, f"node {kind}, leader {kind}"))
            )
            break
        turn = F.lit(len(steps))
        both = left.union(left.select("dst", "src"))
        first = both.groupBy("src").agg(
            F.min(F.struct(F.xxhash64(turn, "dst").alias("h"), F.col("dst").alias("v"))).alias("m")
        )
        own = F.struct(F.xxhash64(turn, "src").alias("h"), F.col("src").alias("v"))
        step = cut_lineage(
            first.select(F.col("src").alias("node"), F.least(own, F.col("m"))["v"].alias("leader"))
        )
        steps.append(step)
        moved = left.join(step.toDF("src", "a"), "src").join(step.toDF("dst", "b"), "dst")
        left = cut_lineage(
            moved.filter("a != b").select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct()
        )
    if not steps:
        return nodes.select("node", F.col("node").alias("component"))
    top = steps.pop()
    while steps:
        top = steps.pop().join(top.toDF("leader", "root"), "leader", "left").select(
            "node", F.coalesce("root", "leader").alias("leader")
        )
    found = nodes.join(top, "node", "left").select("node", F.coalesce("leader", "node").alias("leader"))
    smallest = found.groupBy("leader").agg(F.min("node").alias("component"))
    return found.join(smallest, "leader").select("node", "component")
