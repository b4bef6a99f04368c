"""The tree of shared beginnings of conversations: what a prompt cache could reuse.

Conversations are sorted by their turns, so those that begin alike are neighbours.  Each pair of neighbours has
an edge: how many turns they share.  Taken from the longest to the shortest, the edges join conversations into
ever larger groups, and each join makes a branching node.  A task does this for runs of its part of the order.
Nodes whose conversations may go on in another run leave it as partial sums, and equal ones are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphkit.llm.sql import text_of
from glyphkit.session import ensure_checkpoint_dir, fresh_dir, ship_package

#: Turns whose tree is built at once.
RUN_TURNS = 500_000
#: The first letters of a text that order turns with equal numbers and roles.
TIE_LETTERS = 64
NODES = ("run long, conv_id long, depth long, parent_conv_id long, parent_key binary, key binary, n_convs long, n_children long, "
         "n_leaves long, saved_bytes long, ended array<long>")


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: the turns of each conversation (``conv_id``, ``turn``, ``role``, ``text``) in order,
    each as a digest ``code`` of role and text and the ``bytes`` of its text in UTF-8.

    Turns are ordered by number, null first; turns with one number by role, then text.  Null roles and texts
    count as empty, repeated rows as further turns.  Rows without ``conv_id`` are left out.
    """
    role, text = text_of("role"), text_of("text")
    code = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"), F.substring(text, 1, TIE_LETTERS).alias("first"),
                    code.alias("code"), F.octet_length(text).cast("long").alias("bytes"))
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    in_order = F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["code"].alias("code"), t["bytes"].alias("bytes")))
    return rows.groupBy("conv_id").agg(in_order.alias("turns"))


class Node:
    """A node of the tree of one run; ``edges`` counts the pairs of neighbours that it holds."""

    __slots__ = ("depth", "member", "last", "n", "least", "edges", "shared", "leaves", "children", "starts", "ended", "parent")

    def __init__(self, depth: int, member: int, starts: bool):
        self.depth, self.member, self.last, self.starts = depth, member, member, starts
        self.n = self.edges = self.shared = self.leaves = self.children = 0
        self.least, self.parent, self.ended = None, None, []

    def take(self, other: Node) -> None:
        """Adds what ``other``, which lies after this node's conversations, has below it."""
        self.last = other.last
        self.n += other.n
        self.edges += other.edges
        self.shared += other.shared
        self.leaves += other.leaves
        self.least = min((x for x in (self.least, other.least) if x is not None), default=None)


def common(a: list, b: list) -> int:
    n = min(len(a), len(b))
    return next((k for k in range(n) if a[k] != b[k]), n)


def merged_nodes(codes: list[list[bytes]], totals: list[list[int]], ids: list[int | None]) -> list[Node]:
    """The branching nodes and ends of sorted conversations.  ``totals`` has the bytes of the first turns of
    each.  A first id of None marks the last conversation of the run before: it only lends its edge."""
    top, up = [], list(range(len(ids)))
    for k, conv in enumerate(ids):
        node = Node(len(codes[k]), k, starts=conv is not None)
        if conv is not None:
            node.n, node.least, node.ended = 1, conv, [conv]
        top.append(node)

    def find(k: int) -> int:
        while up[k] != k:
            up[k] = up[up[k]]
            k = up[k]
        return k

    done = []
    edges = [common(a, b) for a, b in pairwise(codes)]
    for k in sorted(range(len(edges)), key=lambda k: -edges[k]):
        shared, a, b = edges[k], find(k), find(k + 1)
        left, right = top[a], top[b]
        if left.depth > shared:
            left.parent = node = Node(shared, left.member, left.starts)
            node.take(left)
            done.append(left)
            left = node
        left.take(right)
        left.edges += 1
        left.shared += totals[k][shared]
        left.leaves += len(codes[k]) > shared
        left.children += len(codes[k + 1]) > shared
        if right.depth == shared:
            left.ended += right.ended
        else:
            right.parent = left
            done.append(right)
        up[b], top[a] = a, left
    return [*done, top[find(0)]]


def _keys(codes: list[bytes]) -> list[bytes]:
    """Digests of the first 0, 1, ... turns."""
    return list(accumulate(codes, lambda key, code: hashlib.md5(key + code).digest(), initial=b""))


def _rows(codes: list[list[bytes]], sizes: list[list[int]], ids: list[int | None]) -> Iterator[tuple]:
    """One row per depth of each node.  Nodes that hold the first or last conversation of the run and may go on
    outside it have a key."""
    totals = [[0, *accumulate(s)] for s in sizes]
    first, last, final = _keys(codes[0]), _keys(codes[-1]), len(ids) - 1

    def keys(node: Node) -> list[bytes] | None:
        return last if node.last == final else None if node.starts else first

    for node in merged_nodes(codes, totals, ids):
        if not node.n:
            continue
        own, above = keys(node), node.parent and keys(node.parent)
        for depth in range(node.parent.depth + 1 if node.parent else 0, node.depth + 1):
            at_parent = node.parent and depth == node.parent.depth + 1
            key = above if at_parent else own
            children = node.children if depth == node.depth else 0
            yield (node.least, depth, None if key or not depth else node.parent.least if at_parent else node.least,
                   key[depth - 1] if key and depth else None, own and own[depth], node.n,
                   children + (node.starts and len(codes[node.member]) > depth), node.leaves + node.starts,
                   node.shared - (node.edges * totals[node.member][depth - 1] if depth else 0), node.ended if depth == node.depth else [])


def _forests(run_turns: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.list_(pa.int64()) if kind.startswith("array") else pa.int64())
                        for name, kind in (column.split() for column in NODES.split(", "))])
    codes, sizes, ids, turns, run = [], [], [], 0, 0

    def built() -> Iterator[pa.RecordBatch]:
        rows = _rows(codes, sizes, ids)
        while part := list(islice(rows, 20_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([[run] * len(part), *zip(*part, strict=True)], schema, strict=True)], schema=schema)

    for batch in batches:
        listed = batch.column("turns")
        ends, flat = listed.offsets.to_pylist(), listed.values
        code, size = (flat.field(k).to_pylist() for k in ("code", "bytes"))
        for task, conv, a, b in zip(batch.column("_task").to_pylist(), batch.column("conv_id").to_pylist(), ends[:-1], ends[1:], strict=True):
            if turns > run_turns:
                yield from built()
                codes, sizes, ids, turns, run = codes[-1:], sizes[-1:], [None], 0, run + 1
            run = run or task << 32
            codes.append(code[a:b])
            sizes.append(size[a:b])
            ids.append(conv)
            turns += b - a + 1
    if turns and ids[-1] is not None:
        yield from built()


def prefix_tree(sequences: DataFrame, run_turns: int = RUN_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree of all beginnings of ``sequences`` (see ``turn_sequences``), and where each ends.

    Every distinct run of first turns is a node, from the empty one at depth 0.  ``nodes`` has its smallest
    member ``conv_id``, ``depth``, the ``parent_conv_id`` of the node above, the numbers ``n_convs`` of
    conversations that begin so, ``n_children`` and ``n_leaves`` (nodes below it, or itself, without children),
    and ``saved_bytes``: what storing every node's last text once saves below it and in it.  ``conv_id`` and
    ``depth`` name a node.  ``ends`` has the conversations that end at a node, ``(conv_id, depth, part, ended)``:
    ascending, over as many parts as it takes.

    Conversations without turns end at the root.  Rows without ``conv_id`` are left out, rows that repeat one
    count as conversations of their own.  Without conversations there are no nodes.  The turns of one
    conversation, 24 bytes each, have to fit a task, which takes about ``run_turns`` at once.
    """
    spark = sequences.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = sequences.where("conv_id is not null").select("conv_id", "turns").repartitionByRange(tasks, "turns", "conv_id") \
        .withColumn("_task", F.spark_partition_id()).checkpoint()
    # One row per task: its last conversation, which the next task's first one is compared with.
    last = placed.groupBy("_task").agg(F.max("turns").alias("turns"))
    lent = last.select(F.lit(None).cast("long").alias("conv_id"), "turns", F.lead("_task").over(Window.orderBy("_task")).alias("_task"))
    in_order = placed.unionByName(lent.where("_task is not null")).repartitionById(tasks, "_task").sortWithinPartitions("_task", "turns", "conv_id")
    stored = fresh_dir(spark, "prefix-tree")
    in_order.mapInArrow(partial(_forests, run_turns), NODES).write.parquet(stored)

    found = spark.read.parquet(stored)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    joined = found.where("key is not null").groupBy("key") \
        .agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_key").alias("parent_key"), *sums)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    whole = found.where("key is null")
    loose = whole.where("parent_key is not null").drop("parent_conv_id", "run", "key", "ended").unionByName(joined.drop("key"))
    above = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    nodes = whole.where("parent_key is null").select(columns) \
        .unionByName(loose.where("depth > 0").join(above, "parent_key").select(columns)) \
        .unionByName(loose.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))

    ended = found.where(F.size("ended") > 0)
    parts = ended.where("key is not null").select("key", "depth", F.col("run").alias("part"), "ended").join(joined.select("key", "conv_id"), "key")
    ends = ["conv_id", "depth", "part", "ended"]
    return nodes, ended.where("key is null").withColumnRenamed("run", "part").select(ends).unionByName(parts.select(ends))


def ended_digests(ends: DataFrame) -> DataFrame:
    """``(conv_id, depth, sha256)``: the SHA-256 of the comma-joined conversations that end at each node of
    ``ends``.  Parts are hashed as they stream by, so a node may have any number of them."""
    tasks = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ends.repartition(tasks, "conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part") \
        .mapInArrow(_digests, "conv_id long, depth long, sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for conv, depth, _, ended in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            text = ",".join(map(str, ended))
            if (conv, depth) == node:
                digest.update(f",{text}".encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (conv, depth), hashlib.sha256(text.encode())
        if done:
            yield _named(done)
    if node:
        yield _named([(*node, digest.hexdigest())])


def _named(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["conv_id", "depth", "sha256"])
