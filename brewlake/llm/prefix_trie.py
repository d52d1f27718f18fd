"""The trie of conversation prefixes, to see what sharing them would save.

A node is a distinct sequence of first turns.  Each conversation becomes a path
of turn keys, and paths are sorted over range-partitioned shards.  A node whose
conversations lie in more than one shard must be a prefix of a path that splits
two shards.  So the trie of these splitter paths, the skeleton, is broadcast:
a shard finishes every other node by itself in one walk, and of a skeleton node
it gives a partial result.  These are then reduced to one row for each node.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.tables import same_row
from brewlake.sources.tables import stored

KEY_BYTES = 16  # of one turn in a path
SAMPLES_PER_SHARD = 20
# Conversation ids are hashed in pieces of this many.
IDS_PER_PIECE = 100_000
ROWS_PER_BATCH = 20_000

FOUND = ("node int, parent int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved long, n_bytes long, ends_sha256 string, shard int, piece int, ends string")
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")


def turn_keys(conversations: DataFrame) -> DataFrame:
    """(conv_id, position, key, n_bytes) of every turn, without its words.

    Positions count from 1 by turn (null first), then role and text; a null role
    or text is empty.  Equal keys mean equal role and text.  Rows without a
    conv_id are ignored, repeated rows are turns of their own.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("key"))
    light = rows.select("conv_id", "turn", "key", F.octet_length("text").cast("long").alias("n_bytes"))
    # Words are shuffled only where different turns of a conversation have one number.
    tied = stored(light.groupBy("conv_id", "turn").agg(F.min("key").alias("least"), F.max("key").alias("greatest"))
                  .where(F.col("least") < F.col("greatest")), "tied-turns")
    ranked = rows.join(tied, same_row(rows, tied, "conv_id", "turn"), "left_semi").distinct().select(
        "conv_id", "turn", "key", F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text")).alias("rank"))
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "rank")
    return light.join(ranked, same_row(light, ranked, "conv_id", "turn", "key"), "left").select(
        light["conv_id"], light["turn"], light["key"], "n_bytes", "rank").select(
        "conv_id", F.row_number().over(by_turn).alias("position"), "key", "n_bytes")


class Skeleton:
    """The trie of the paths that split the shards.

    ``ids[k][d]`` is the node of the first d turns of splitter k; a parent has
    a smaller id than its children.  The root is node 0.
    """

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.parents, self.depths, self.ids = [-1], [0], []
        for k, (path, _) in enumerate(splitters):
            shared = common_turns(path, splitters[k - 1][0]) if k else 0
            ids = self.ids[k - 1][:shared + 1] if k else [0]
            for depth in range(shared + 1, len(path) // KEY_BYTES + 1):
                self.parents.append(ids[-1])
                self.depths.append(depth)
                ids.append(len(self.parents) - 1)
            self.ids.append(ids)

    def shard(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))

    def nodes(self, shard: int, path: bytes) -> list[int]:
        """Skeleton nodes on a path of a shard, from the root on."""
        best = [0]
        for k in (shard - 1, shard):
            if 0 <= k < len(self.splitters):
                shared = common_turns(path, self.splitters[k][0])
                if shared >= len(best):
                    best = self.ids[k][:shared + 1]
        return best


def common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    most = min(len(a), len(b)) // KEY_BYTES
    if a[:most * KEY_BYTES] == b[:most * KEY_BYTES]:
        return most
    low, high = 0, most  # the first `low` turns are equal, the first `high` are not
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * KEY_BYTES:middle * KEY_BYTES] == b[low * KEY_BYTES:middle * KEY_BYTES]:
            low = middle
        else:
            high = middle
    return low


class Node:
    """An open node of the walk: all that is known of its subtree so far."""

    __slots__ = ("id", "depth", "n_bytes", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "piece",
                 "sha", "waiting")

    def __init__(self, node_id: int | None, depth: int, n_bytes: int):
        self.id, self.depth, self.n_bytes = node_id, depth, n_bytes
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.piece, self.sha = [], 0, hashlib.sha256()
        self.waiting = []  # finished children, until the smallest conversation here is known

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


class ShardWalk:
    """Visits the sorted paths of one shard and gives a row for each node that closes."""

    def __init__(self, skeleton: Skeleton, shard: int):
        self.skeleton, self.shard = skeleton, shard
        self.open, self.path, self.rows = [Node(0, 0, 0)], b"", []

    def visit(self, path: bytes, conv_id: int, n_bytes: list[int]) -> None:
        shared = common_turns(path, self.path)
        self.close(shared + 1)
        if shared < len(n_bytes):
            ids = self.skeleton.nodes(self.shard, path)
            for depth in range(shared + 1, len(n_bytes) + 1):
                self.open.append(Node(ids[depth] if depth < len(ids) else None, depth, n_bytes[depth - 1]))
        self.path = path
        last = self.open[-1]
        last.add(conv_id, 1)
        last.ends.append(conv_id)
        if len(last.ends) >= IDS_PER_PIECE:
            self.end_piece(last)

    def end_piece(self, node: Node) -> None:
        """Hash the ids gathered, or hand them on where other shards hold more."""
        ids = ",".join(map(str, node.ends))
        node.ends = []
        if node.id is None:
            node.sha.update((("," if node.piece else "") + ids).encode())
        else:
            self.rows.append((node.id, None, None, None, None, 0, 0, 0, 0, 0, None, self.shard, node.piece, ids))
        node.piece += 1

    def close(self, depth: int) -> None:
        """Finish the open nodes of this depth and below."""
        while len(self.open) > depth:
            node = self.open.pop()
            parent = self.open[-1] if self.open else None
            if node.ends:
                self.end_piece(node)
            if parent:
                parent.add(node.conv_id, node.n_convs)
            if node.id is not None:
                self.rows.append((node.id, None, node.conv_id, node.depth, None, node.n_convs, node.n_children,
                                  node.n_leaves, node.saved, node.n_bytes, None, None, None, None))
                continue
            node.n_leaves += not node.n_children
            node.saved += (node.n_convs - 1) * node.n_bytes
            parent.n_children += 1
            parent.n_leaves += node.n_leaves
            parent.saved += node.saved
            row = (node.conv_id, node.depth, node.n_convs, node.n_children, node.n_leaves, node.saved, node.sha.hexdigest())
            self.rows += [self.finished(child, node.conv_id) for child in node.waiting]
            if parent.id is None:
                parent.waiting.append(row)
            else:
                self.rows.append(self.finished(row, None, parent.id))

    @staticmethod
    def finished(row: tuple, parent_conv_id: int | None, parent: int | None = None) -> tuple:
        conv_id, depth, n_convs, n_children, n_leaves, saved, sha = row
        return None, parent, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved, 0, sha, None, None, None


def _walk_shards(paths: DataFrame, skeleton) -> DataFrame:
    """``FOUND`` rows of all shards; ``paths`` is partitioned by shard and sorted."""
    names = [c.split()[0] for c in FOUND.split(", ")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[c.split()[1]]) for name, c in zip(names, FOUND.split(", "))])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for b in batches:
            for shard, path, conv_id, n_bytes in zip(*(b.column(c).to_pylist() for c in ("shard", "path", "conv_id", "n_bytes"))):
                if now is None or now.shard != shard:
                    if now:
                        now.close(0)
                        yield batch(now.rows)
                    now = ShardWalk(skeleton.value, shard)
                now.visit(path, conv_id, n_bytes)
                if len(now.rows) >= ROWS_PER_BATCH:
                    yield batch(now.rows)
                    now.rows = []
        if now:
            now.close(0)
            yield batch(now.rows)

    return paths.mapInArrow(walk, FOUND)


def _hash_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(node, sha) from pieces of ids in order; one piece is held at a time."""
    node, sha = None, None
    for b in batches:
        for n, ids in zip(b["node"], b["ends"]):
            if n != node:
                if sha:
                    yield pd.DataFrame({"node": [node], "sha": [sha.hexdigest()]})
                node, sha = n, hashlib.sha256(ids.encode())
            else:
                sha.update(("," + ids).encode())
    if sha:
        yield pd.DataFrame({"node": [node], "sha": [sha.hexdigest()]})


def _skeleton_nodes(found: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """Finished skeleton nodes by id.

    Partial results are reduced on the executors; one row for each node of the
    skeleton, as many as the splitter paths have turns, reaches the driver.
    """
    partial = found.where(F.col("node").isNotNull())
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    nodes = {r.node: r.asDict() for r in partial.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("n_bytes").alias("n_bytes"), *sums).collect()}
    hashes = dict(partial.where(F.col("ends").isNotNull()).select("node", "shard", "piece", "ends")
                  .repartition("node").sortWithinPartitions("node", "shard", "piece")
                  .mapInPandas(_hash_pieces, "node int, sha string").collect())
    for k in sorted(nodes, reverse=True):
        node, parent = nodes[k], nodes.get(skeleton.parents[k])
        node["n_leaves"] += not node["n_children"]
        node["saved"] += (node["n_convs"] - 1) * node["n_bytes"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved"] += node["saved"]
    nothing = hashlib.sha256().hexdigest()
    return [(k, n["conv_id"], skeleton.depths[k], nodes[skeleton.parents[k]]["conv_id"] if k else None, n["n_convs"],
             n["n_children"], n["n_leaves"], n["saved"], hashes.get(k, nothing)) for k, n in nodes.items()]


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, turns_per_shard: int = 250_000) -> DataFrame:
    """One row per node of the trie, from the root of no turns on.

    ``turns`` has (conv_id, position, key, n_bytes) as ``turn_keys`` gives them;
    ``conversations`` may name further ids, which have no turns and end at the
    root.  A node has its smallest conversation (``conv_id``) and that of its
    parent, its depth, its conversations and children, the leaves of its
    subtree, and ``saved_tokens``: the bytes that its subtree would save if each
    turn were kept once.  ``ends_sha256`` is the hash of the ids that end there,
    ascending and joined by commas.  Without conversations there are no rows.

    The path of one conversation, 24 bytes a turn, must fit in a task.
    """
    spark = turns.sparkSession
    each = turns.select("conv_id", F.struct("position", "key", "n_bytes").alias("turn"))
    if conversations is not None:
        each = each.unionByName(conversations.where(F.col("conv_id").isNotNull()).select("conv_id"), allowMissingColumns=True)
    ordered = each.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    paths = stored(ordered.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.col("turns.key"), "")).alias("path"),
        F.col("turns.n_bytes").alias("n_bytes")), "conversation-paths")
    weight = F.size("n_bytes") + 1
    conversations_found, total = paths.agg(F.count(F.lit(1)), F.coalesce(F.sum(weight), F.lit(0))).first()
    shards = -(-total // turns_per_shard)
    splitters = []
    if shards > 1:
        share = min(1.0, SAMPLES_PER_SHARD * shards / conversations_found)
        sample = sorted((bytes(r.path), r.conv_id) for r in paths.sample(share, seed=7).select("path", "conv_id").collect())
        splitters = sorted({sample[len(sample) * k // shards] for k in range(1, shards)} if sample else [])
    skeleton = Skeleton(splitters)
    shared = spark.sparkContext.broadcast(skeleton)

    @F.pandas_udf("int")
    def shard_of(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([shared.value.shard(bytes(p), c) for p, c in zip(path, conv_id)], dtype="int32")

    dealt = paths.withColumn("shard", shard_of("path", "conv_id")).repartitionById(len(splitters) + 1, F.col("shard")) \
        .sortWithinPartitions("shard", "path", "conv_id")
    found = stored(_walk_shards(dealt, shared), "prefix-nodes")
    top = spark.createDataFrame(_skeleton_nodes(found, skeleton), "node int, " + NODES)
    # Children of the skeleton learn their parent's smallest conversation only now.
    above = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    rest = found.where(F.col("node").isNull()).join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), "ends_sha256")
    return rest.unionByName(top.drop("node"))
