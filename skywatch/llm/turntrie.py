"""Prefix trie of conversations, and what its shared openings save.

Conversations that begin with the same turns share the nodes of those turns.  A
node is named by a hash of all turns up to it, so one pass over the turns builds
the trie.  What a node's whole subtree holds is added up by centroid
decomposition: a component of the parent links falls apart at its centroid, whose
total goes to every node between it and the component's top, and each part is
treated in the same way.  So a chain of a million turns takes as few levels as a
balanced tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywatch.session import materialize

SMALL = 1024               # components are at least this large
NODES_PER_TASK = 50_000
IDS_PER_BLOCK = 4096
KEY = ["depth", "a", "b"]  # names a node: its depth and 128 bits of its turns
SUMS = ["n_leaves", "saved_tokens"]


def subtree_totals(parents: Sequence[int], values: Sequence[Sequence[int]]) -> list[list[int]]:
    """Sums of ``values`` over each node's subtree, by centroid decomposition.

    ``parents`` gives each node's parent, -1 for a top; a parent comes before its children.
    """
    totals = [[0] * len(v) for v in values]
    trees: dict[int, list[int]] = {}
    top = list(range(len(parents)))
    for node, parent in enumerate(parents):
        if parent >= 0:
            top[node] = top[parent]
        trees.setdefault(top[node], []).append(node)
    parts = list(trees.values())
    while parts:
        nodes = parts.pop()                                        # parents first, so the top leads
        size = dict.fromkeys(nodes, 1)
        for node in reversed(nodes[1:]):
            size[parents[node]] += size[node]
        centroid = next(n for n in reversed(nodes) if 2 * size[n] >= len(nodes))
        above, below, within = [], {}, {centroid: centroid}        # within: the child of the centroid over a node
        for node in nodes:
            parent = parents[node]
            if node != centroid and parent in within:
                within[node] = node if parent == centroid else within[parent]
                below.setdefault(within[node], []).append(node)
            elif node != centroid:
                above.append(node)
        total = [sum(column) for column in zip(*(values[n] for n in within))]
        node = centroid
        while True:
            totals[node] = [t + more for t, more in zip(totals[node], total)]
            if node == nodes[0]:
                break
            node = parents[node]
        parts += below.values()
        if above:
            parts.append(above)
    return totals


def _order(turns: DataFrame, order: Sequence[str]) -> list[Column]:
    return [F.col("conv_id"), *[F.col(c).asc_nulls_first() for c in order], F.col("role"), F.col("text")]


def turn_paths(turns: DataFrame, order: Sequence[str] = ("turn",)) -> DataFrame:
    """One row for each turn of each conversation: the node it reaches and how many turns are ``left``.

    Turns are sorted by ranges, so a conversation may spread over many tasks.
    """
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), *order, F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))   # parts equal turns
    by = [*_order(turns, order), F.col("row")]
    placed = materialize(turns.repartitionByRange(*by).sortWithinPartitions(*by).select(
        "conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"),
        *[F.xxhash64(F.lit(seed), "role", "text").alias(name) for seed, name in enumerate("xy")],
        F.octet_length("text").cast("long").alias("n_bytes")), "turns")
    whole, earlier = Window.partitionBy("conv_id"), Window.partitionBy("conv_id").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = (placed.groupBy("conv_id", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .select("conv_id", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                     F.sum("n").over(whole).alias("length")))
    depth = (F.col("before") + F.col("place") - F.col("first") + 1).alias("depth")
    turn = (placed.join(spans, ["conv_id", "part"]).select("conv_id", "part", "place", "length", "n_bytes", depth, "x", "y")
            .withColumns({name: F.xxhash64(F.lit(seed), "depth", "x", "y") for seed, name in enumerate("xy")}))
    # A node's name combines the hashes of its turns and their places; what earlier tasks hold is carried over.
    so_far = Window.partitionBy("conv_id", "part").orderBy("place")
    carried = (turn.groupBy("conv_id", "part").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
               .select("conv_id", "part", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"carried_{c}")
                                            for c in "xy"]))
    named = (turn.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far)})
             .join(carried, ["conv_id", "part"])
             .withColumns({"a": F.col("a").bitwiseXOR(F.col("carried_x")), "b": F.col("b").bitwiseXOR(F.col("carried_y"))}))
    return named.select("conv_id", *KEY, F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"),
                        F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"), "n_bytes",
                        (F.col("length") - F.col("depth")).alias("left"))


def _ends(members: DataFrame) -> DataFrame:
    """``ends_sha256`` by node: the digest of the ids, in order, of the ``members`` that end there.

    Ids are joined in blocks of bounded size, and a node's blocks pass through one
    running digest, so even the ends of a very common conversation need no memory.
    """
    blocks = (members.groupBy(*KEY, F.expr(f"conv_id div {IDS_PER_BLOCK}").alias("block"))
              .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
              .select(*KEY, "block", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*KEY, "ids"])):
                if key == node:
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    done.append([*node, running.hexdigest()])
                node, running = key, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*KEY, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, running.hexdigest())], [*KEY, "ends_sha256"])

    return (blocks.repartition(*KEY).sortWithinPartitions(*KEY, "block").select(*KEY, "ids")
            .mapInArrow(digest, "depth long, a long, b long, ends_sha256 string"))


def _summed(nodes: DataFrame, tasks: int) -> DataFrame:
    """``nodes`` with each of SUMS added up over the node's subtree within its ``piece``."""

    def add_up(table: pa.Table) -> pa.Table:
        table = table.sort_by("depth")
        ids = list(zip(table["conv_id"].to_pylist(), table["depth"].to_pylist()))
        piece = [(p["conv_id"], p["depth"]) for p in table["piece"].to_pylist()]
        at = {node: i for i, node in enumerate(ids)}
        parents = [-1 if node == top else at[parent, node[1] - 1]
                   for node, top, parent in zip(ids, piece, table["parent_conv_id"].to_pylist())]
        totals = subtree_totals(parents, list(zip(*(table[c].to_pylist() for c in SUMS))))
        for name, column in zip(SUMS, zip(*totals)):
            table = table.set_column(table.column_names.index(name), name, pa.array(column, pa.int64()))
        return table

    nodes = nodes.select("conv_id", "depth", "parent_conv_id", "piece", *SUMS)
    return nodes.groupBy(F.pmod(F.xxhash64("piece"), F.lit(tasks))).applyInArrow(add_up, nodes.schema)


def _with_arrivals(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """``nodes`` whose SUMS also hold those of the ``tops`` that hang from them."""
    arrived = (tops.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
               .agg(*[F.sum(c).alias(f"more_{c}") for c in SUMS]))
    return (nodes.join(arrived, ["conv_id", "depth"], "left")
            .withColumns({c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in SUMS}).drop(*[f"more_{c}" for c in SUMS]))


def _rolled_up(nodes: DataFrame, tasks: int) -> DataFrame:
    """``conv_id``, ``depth`` and SUMS over whole subtrees, from nodes dealt into pieces.

    Subtrees that fit a task are added up first.  What remains are pieces of paths;
    their totals form a small tree, which tells what hangs below each piece.
    """
    is_top = F.struct("conv_id", "depth") == F.col("piece")
    low = materialize(_summed(nodes.where("not high"), tasks), "subtrees")
    high = materialize(_with_arrivals(nodes.where("high"), low.where(is_top)).select(
        "conv_id", "depth", "parent_conv_id", "piece", *SUMS), "trunk")
    # The tree of pieces: each stands for its top, at a depth of its own.
    own = high.groupBy("piece").agg(*[F.sum(c).alias(c) for c in SUMS])
    tops = high.where(is_top).select("piece", "parent_conv_id", (F.col("depth") - 1).alias("parent_depth"))
    held = high.select(F.col("conv_id").alias("parent_conv_id"), F.col("depth").alias("parent_depth"),
                       F.col("piece").alias("parent_piece"))
    tree = own.join(tops, "piece").join(held, ["parent_conv_id", "parent_depth"], "left")

    def add_up(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["piece"]["depth"])
        name = lambda piece: piece and (piece["conv_id"], piece["depth"])
        at = {name(r["piece"]): i for i, r in enumerate(rows)}
        totals = subtree_totals([at.get(name(r["parent_piece"]), -1) for r in rows], [[r[c] for c in SUMS] for r in rows])
        return pa.Table.from_pylist([
            {"conv_id": r["piece"]["conv_id"], "depth": r["piece"]["depth"], "parent_conv_id": r["parent_conv_id"],
             **dict(zip(SUMS, total))} for r, total in zip(rows, totals)], schema)

    fields = ["conv_id", "depth", "parent_conv_id", *SUMS]
    schema = pa.schema([(f, pa.int64()) for f in fields])
    below = tree.groupBy().applyInArrow(add_up, ", ".join(f"{f} long" for f in fields))
    return low.unionByName(_summed(_with_arrivals(high, below), tasks)).select("conv_id", "depth", *SUMS)


def prefix_trie(turns: DataFrame, order: Sequence[str] = ("turn",), conversations: DataFrame | None = None,
                piece_size: int | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations, from the empty one on.

    Reads ``conv_id``, ``role``, ``text`` and the columns of ``order`` (nulls first; then
    by role and text).  Null roles and texts become empty, rows without ``conv_id`` take
    no part, repeated rows are turns of their own, and other columns are ignored.
    ``conversations`` may name, in ``conv_id``, ones that have no turns.  No
    conversations give no rows.

    Returns ``conv_id`` (the smallest that begins so; with ``depth`` it names the node),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children in the subtree), ``saved_tokens`` (UTF-8 bytes of turns in the
    subtree that need not be stored or processed again) and ``ends_sha256`` (digest of
    the ids of the conversations that end here).
    """
    paths = materialize(turn_paths(turns, order), "paths")
    convs = paths.where("depth = 1").select("conv_id")
    if conversations is not None:
        convs = convs.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    n_convs, first, n_turns = (*convs.agg(F.count("*"), F.min("conv_id")).first(), paths.count())
    size = piece_size or max(SMALL, isqrt(n_turns))
    found = paths.groupBy(*KEY).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("n_bytes").alias("n_bytes"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"),
        F.expr(f"sum(left + 1) div {size}").alias("band"))            # turns of the subtree, each counted by conversation
    found = materialize(found, "nodes")
    up = found.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                      F.col("conv_id").alias("parent_conv_id"))
    link = ["depth", "parent_a", "parent_b"]
    children = found.where("depth > 1").groupBy(*link).agg(F.count("*").alias("n_children")).select(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), "n_children")
    known = (found.where("depth = 1").withColumn("parent_conv_id", F.lit(first).cast("long"))
             .unionByName(found.where("depth > 1").join(up, link)).join(children, KEY, "left").fillna(0, ["n_children"]))
    # Bands only fall along a conversation.  Neighbours of one band form a piece: in the lowest band a subtree of
    # fewer than ``size`` nodes, in others part of a path, since two children of a higher band lift their parent out of it.
    tops = (paths.select("conv_id", *KEY).join(found.select(*KEY, "band", F.col("conv_id").alias("least")), KEY)
            .groupBy("conv_id", "band").agg(F.min(F.struct("depth", "least")).alias("top"))
            .select("conv_id", "band", F.struct(F.col("top.least").alias("conv_id"), "top.depth").alias("piece")))
    nodes = materialize(known.join(tops, ["conv_id", "band"]).select(
        *KEY, "conv_id", "parent_conv_id", "n_convs", "n_children", "piece", (F.col("band") > 0).alias("high"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")), "pieces")
    sums = _rolled_up(nodes, n_turns // NODES_PER_TASK + 16)
    members = paths.where("left = 0").select(*KEY, "conv_id").unionByName(
        convs.join(paths.where("depth = 1"), "conv_id", "left_anti")
        .select(*[F.lit(0).cast("long").alias(c) for c in KEY], "conv_id"))
    root = nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"), F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
                     F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens")).select(
        *[F.lit(0).cast("long").alias(c) for c in KEY], F.lit(first).cast("long").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"), F.lit(n_convs).alias("n_convs"), "n_children", *SUMS)
    return (nodes.drop("piece", "high", *SUMS).join(sums, ["conv_id", "depth"]).unionByName(root.where(F.lit(n_convs > 0)))
            .join(_ends(members), KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *SUMS,
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
