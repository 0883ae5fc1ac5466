"""The prefix trie of conversations: which openings are shared, by how many, and what they save.

Every distinct sequence of first turns is a node. A conversation becomes its path, a digest of 16
bytes per turn, so paths in byte order are the trie in depth-first order. Paths are
range-partitioned and sorted. The first path of each range is a splitter, and the trie of the
splitters (the skeleton) is sent to every task. A node outside it can't reach past its own range,
so the task that meets it finishes it. Skeleton nodes may span ranges: each task adds a partial
aggregate, these are reduced, and the small skeleton is then rolled up from its leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpay.llm.digests import digests_in_order
from touchpay.sources.storage import cut_lineage, new_folder

# Bytes of a turn's digest.
TURN = 16
WORD = r"[^\x20\x09-\x0D]+"
# Bytes of splitter paths sent to every task at most; with more, ranges are merged.
SKELETON = 4 << 20
# Ids of one node's members kept together before they are passed on.
IDS = 1 << 16
# Finished nodes per batch.
ROWS = 1 << 15
NOTHING = hashlib.sha256().digest()

NUMBERS = ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")
# ``shared``: the skeleton node that a partial row is about; ``above``: a finished node's parent
# where that is in the skeleton; ``words``: those of the node's last text; ``ends``: the digest of
# a finished node, the ids themselves of a partial row; ``part`` and ``seq`` order the latter.
STORED = (
    "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, parent_conv_id long, "
    "shared long, above long, words long, part int, seq long, ends binary"
)
ARROW = [(c.split()[0], {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]]) for c in STORED.split(", ")]


class Skeleton:
    """The trie of some paths: node 0 is the root, ``below`` leads from (node, turn) to a node."""

    def __init__(self, paths: list[bytes]):
        self.below: dict[tuple[int, bytes], int] = {}
        self.parents, self.depths = [-1], [0]
        for path in paths:
            node = 0
            for at in range(0, len(path), TURN):
                edge = node, path[at : at + TURN]
                if edge not in self.below:
                    self.below[edge] = len(self.parents)
                    self.parents.append(node)
                    self.depths.append(at // TURN + 1)
                node = self.below[edge]


class _Node:
    """A node whose members are still being read."""

    __slots__ = ("shared", "depth", "words", "least", "members", "children", "leaves", "saved", "ends", "seq", "kids", "kid_ends")

    def __init__(self, shared: int | None, depth: int, words: int):
        self.shared, self.depth, self.words = shared, depth, words
        self.least, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        # a digest in the making, or the ids of a shared node
        self.ends, self.seq = None, 0
        # finished children, which wait for this node's smallest member
        self.kids, self.kid_ends = [], []


def _add(node: _Node, least: int | None, members: int, leaves: int = 0, saved: int = 0) -> None:
    if least is not None:
        node.least = least if node.least is None else min(node.least, least)
    node.members += members
    node.leaves += leaves
    node.saved += saved


class _Out:
    """Rows on their way out, column by column."""

    def __init__(self):
        self.columns = {name: [] for name, _ in ARROW}
        self.part = TaskContext.get().partitionId()

    def add(self, numbers, ends: bytes, parent=None, shared=None, above=None, words=None, seq=None) -> None:
        for name, x in zip(NUMBERS, numbers, strict=True):
            self.columns[name].append(x)
        more = {"parent_conv_id": parent, "shared": shared, "above": above, "words": words, "part": self.part, "seq": seq, "ends": ends}
        for name, x in more.items():
            self.columns[name].append(x)

    def batches(self, least: int) -> Iterator[pa.RecordBatch]:
        if len(self.columns["ends"]) >= least:
            yield pa.RecordBatch.from_pydict(self.columns, pa.schema(ARROW))
            self.columns = {name: [] for name, _ in ARROW}


def _pass_on(node: _Node, out: _Out) -> None:
    """The ids of a shared node's members so far."""
    out.add([None] * len(NUMBERS), ",".join(map(str, node.ends)).encode(), shared=node.shared, seq=node.seq)
    node.ends, node.seq = [], node.seq + 1


def _close(node: _Node, parent: _Node | None, out: _Out) -> None:
    """All members of ``node`` in this range are read."""
    for numbers, ends in zip(node.kids, node.kid_ends, strict=True):
        out.add(numbers, ends, parent=node.least)
    if node.shared is not None:
        if node.ends:
            _pass_on(node, out)
        own = node.least, node.depth, node.members, node.children, node.leaves, node.saved
        out.add(own, None, shared=node.shared, words=node.words)
        return
    leaves = node.leaves or 1
    saved = node.saved + (node.members - 1) * node.words
    ends = node.ends.digest() if node.ends else NOTHING
    numbers = node.least, node.depth, node.members, node.children, leaves, saved
    _add(parent, node.least, node.members, leaves, saved)
    parent.children += 1
    if parent.shared is None:
        parent.kids.append(numbers)
        parent.kid_ends.append(ends)
    else:
        out.add(numbers, ends, above=parent.shared)


def _end_here(node: _Node, conv_id: int, out: _Out) -> None:
    """A conversation that is exactly ``node``."""
    _add(node, conv_id, 1)
    if node.shared is None:
        if node.ends is None:
            node.ends = hashlib.sha256(str(conv_id).encode())
        else:
            node.ends.update(f",{conv_id}".encode())
    else:
        node.ends = node.ends or []
        node.ends.append(conv_id)
        if len(node.ends) == IDS:
            _pass_on(node, out)


def trie_nodes(batches: Iterator[pa.RecordBatch], skeleton: Skeleton) -> Iterator[pa.RecordBatch]:
    """Finished nodes and partial rows of one range of sorted paths (``path``, ``conv_id``,
    ``words``). Open nodes form a stack: the path read last."""
    out, stack, before = _Out(), [], b""
    for batch in batches:
        for path, conv_id, words in zip(*(batch[c].to_pylist() for c in ("path", "conv_id", "words")), strict=True):
            if not stack:
                stack.append(_Node(0, 0, 0))
            if path != before:
                same, most = 0, min(len(path), len(before))
                while same < most and path[same : same + TURN] == before[same : same + TURN]:
                    same += TURN
                while len(stack) > same // TURN + 1:
                    node = stack.pop()
                    _close(node, stack[-1], out)
                for at in range(same, len(path), TURN):
                    above = stack[-1].shared
                    shared = None if above is None else skeleton.below.get((above, path[at : at + TURN]))
                    stack.append(_Node(shared, len(stack), words[at // TURN]))
                before = path
            _end_here(stack[-1], conv_id, out)
        yield from out.batches(ROWS)
    while stack:
        node = stack.pop()
        _close(node, stack[-1] if stack else None, out)
    yield from out.batches(1)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(path, conv_id, words): a row per conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "turn",
        # the length keeps role and text apart
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).alias("words"),
    )
    rows = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    found = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
        found = ids.join(found, "conv_id", "full")
    none = F.array().cast("array<int>")
    return found.select(
        F.coalesce(F.unhex(F.array_join("t.digest", "")), F.lit(b"")).alias("path"), "conv_id", F.coalesce("t.words", none).alias("words")
    )


def _sorted_ranges(paths: DataFrame) -> tuple[DataFrame, Skeleton]:
    """The paths in sorted ranges, with the skeleton of the ranges' first paths."""
    rows = cut_lineage(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))
    while True:
        first = F.min(F.struct("path", "conv_id"))["path"]
        splitters = cut_lineage(rows.groupBy(F.spark_partition_id().alias("part")).agg(first.alias("path")))
        size = splitters.agg(F.count(F.lit(1)), F.sum(F.length("path"))).first()
        if size[0] <= 1 or size[1] <= SKELETON:
            return rows, Skeleton([r["path"] for r in splitters.orderBy("part").collect()[1:]])
        fewer = max(1, size[0] // 2)
        rows = cut_lineage(rows.repartitionByRange(fewer, "path", "conv_id").sortWithinPartitions("path", "conv_id"))


def _roll_up(skeleton: Skeleton, partial: list) -> list[tuple]:
    """The skeleton's nodes from their summed partial rows; children have larger numbers than
    their parents."""
    n = len(skeleton.parents)
    total = np.zeros((n, 4), np.int64)
    least, words, ends = [None] * n, [0] * n, [None] * n
    for r in partial:
        total[r["shared"]] = r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"]
        least[r["shared"]], words[r["shared"]], ends[r["shared"]] = r["conv_id"], r["words"], r["sha256"]
    rows = []
    for k in range(n - 1, -1, -1):
        if least[k] is None:
            continue
        total[k, 2] = total[k, 2] or 1
        total[k, 3] += (total[k, 0] - 1) * words[k]
        above = skeleton.parents[k]
        if above >= 0:
            total[above] += total[k] * [1, 0, 1, 1] + [0, 1, 0, 0]
            least[above] = least[k] if least[above] is None else min(least[above], least[k])
        rows.append((k, above, skeleton.depths[k], *total[k].tolist(), ends[k]))
    return [(*r, least[r[0]], None if r[1] < 0 else least[r[1]]) for r in rows]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``), the root included.

    ``conv_id`` is the smallest conversation that starts with the sequence, ``parent_conv_id`` that
    of the sequence without its last turn (root: NULL), ``n_convs`` counts the conversations,
    ``n_children`` the sequences that are one turn longer, ``n_leaves`` the childless sequences of
    the subtree, itself included. ``saved_tokens`` sums, over the subtree, the words of each last
    text times the conversations that need not repeat it. ``ends_sha256`` digests the ids of
    conversations that end here, ascending and joined by commas.

    Turns go by number, those without one first, ties in a fixed order. A NULL role or text is
    empty. ``conversations`` may name more ids (``conv_id``), which then count without a turn. Rows
    without ``conv_id`` belong to no conversation. Without any conversation there is no node.

    A conversation takes about 20 bytes per turn in one task, however long its texts.
    """
    rows, skeleton = _sorted_ranges(_paths(turns, conversations))
    shared = rows.sparkSession.sparkContext.broadcast(skeleton)
    path = new_folder(rows.sparkSession, "conversation-trie")
    rows.mapInArrow(lambda batches: trie_nodes(batches, shared.value), STORED).write.parquet(path)
    stored = rows.sparkSession.read.schema(STORED).parquet(path)

    partial = stored.filter("shared IS NOT NULL")
    ids = partial.filter("seq IS NOT NULL").withColumn("ids", F.col("ends").cast("string"))
    ends = digests_in_order(ids, "shared", ["part", "seq"], "ids", ",")
    sums = partial.filter("seq IS NULL").groupBy("shared").agg(
        F.min("conv_id").alias("conv_id"), F.max("words").alias("words"), *[F.sum(c).alias(c) for c in NUMBERS[2:]]
    )
    none = NOTHING.hex()
    reduced = sums.join(ends, "shared", "left").fillna(none, ["sha256"]).collect()
    skeleton_rows = rows.sparkSession.createDataFrame(
        _roll_up(skeleton, reduced),
        "shared long, above long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, conv_id long, parent_conv_id long",
    )
    columns = ["conv_id", "depth", "parent_conv_id", *NUMBERS[2:], "ends_sha256"]
    parents = skeleton_rows.select(F.col("shared").alias("above"), F.col("conv_id").alias("shared_parent"))
    finished = (
        stored.filter("shared IS NULL")
        .join(F.broadcast(parents), "above", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent"))
        .withColumn("ends_sha256", F.lower(F.hex("ends")))
    )
    return finished.select(columns).unionByName(skeleton_rows.select(columns))
