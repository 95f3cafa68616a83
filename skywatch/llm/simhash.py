"""Near-duplicate documents by SimHash fingerprints, BK-trees and connected components.

Two fingerprints that differ in at most r bits agree on at least two of r + 2
bit blocks.  Fingerprints are dealt into shards by every pair of blocks, so each
link is found in some shard.  A shard is a BK-tree: children hang on edges that
carry their Hamming distance to the parent, and a search follows only the edges
within the radius.  Equal fingerprints are one node, and a shard reports each
node's link to its own class, never all pairs, so large groups stay linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywatch.llm.components import connected_components
from skywatch.session import materialize

def fingerprint(text: str | None, words: int, seed: int = 42) -> int:
    """64-bit SimHash over word shingles: a bit is set if over half the shingle hashes set it."""
    from xxhash import xxh64_digest

    found = (text or "").encode().lower().split()   # of bytes, both know ASCII alone
    if not found:
        return 0
    joined = b" ".join(found)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.concatenate([gaps, [len(joined)]])
    size = min(words, len(starts))
    ends = ends[size - 1:]
    counts, total = np.zeros(64, np.int64), len(ends)
    for at in range(0, total, 65536):
        hashes = b"".join([xxh64_digest(joined[a:b], seed) for a, b in
                           zip(starts[at:at + 65536].tolist(), ends[at:at + 65536].tolist())])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes())


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed long of the 64 bits) of every document."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id"), F.col("text")).mapInArrow(run, f"doc_id {id_type}, fingerprint long")


class BKTree:
    """Fingerprints by Hamming distance to their parent, with the class each is linked to."""

    def __init__(self, radius: int):
        self.radius = radius
        self.prints: list[int] = []
        self.children: list[dict[int, int]] = []
        self.root_of: list[int] = []

    def find(self, node: int) -> int:
        while self.root_of[node] != node:
            self.root_of[node] = self.root_of[self.root_of[node]]
            node = self.root_of[node]
        return node

    def add(self, value: int) -> None:
        """Insert a fingerprint and join it with the class of everything within the radius."""
        new, radius = len(self.prints), self.radius
        self.prints.append(value)
        self.children.append({})
        self.root_of.append(new)
        if not new:
            return
        todo = [0]
        while todo:
            node = todo.pop()
            distance = (value ^ self.prints[node]).bit_count()
            nearest = distance - radius
            if distance <= radius:
                a, b = self.find(node), self.find(new)
                if a != b:
                    self.root_of[max(a, b)] = min(a, b)
                # What hangs within the radius of a linked node belongs to its class already.
                nearest = radius + 1
            for edge, child in self.children[node].items():
                if nearest <= edge <= distance + radius:
                    todo.append(child)
        node = 0
        while True:
            distance = (value ^ self.prints[node]).bit_count()
            below = self.children[node].get(distance)
            if below is None:
                self.children[node][distance] = new
                return
            node = below


def _linked(shard: np.ndarray, prints: np.ndarray, nodes: np.ndarray, radius: int) -> tuple[list, list]:
    """Links within each run of equal shard keys, as pairs of a node and the first of its class."""
    left, right = [], []
    cuts = np.flatnonzero(shard[1:] != shard[:-1]) + 1
    starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(shard)]])
    several = ends - starts > 1
    for start, end in zip(starts[several].tolist(), ends[several].tolist()):
        tree = BKTree(radius)
        for value in prints[start:end].tolist():
            tree.add(value)
        for node in range(end - start):
            root = tree.find(node)
            if root != node:
                left.append(int(nodes[start + node]))
                right.append(int(nodes[start + root]))
    return left, right


def links(nodes: DataFrame, radius: int) -> DataFrame:
    """Pairs ``a``, ``b`` of node numbers that join every class of ``fingerprint`` within ``radius`` bits."""
    count = radius + 2
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in range(count)]
    signed = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None                             # a shard may go on in the next batch
        for batch in batches:
            new = [batch.column(n).to_numpy(zero_copy_only=False) for n in ("shard", "fingerprint", "node")]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            done = int(np.searchsorted(held[0], held[0][-1]))
            if done:
                a, b = _linked(held[0][:done], held[1][:done].view(np.uint64), held[2][:done], radius)
                held = [x[done:] for x in held]
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
        if held is not None and len(held[0]):
            a, b = _linked(held[0], held[1].view(np.uint64), held[2], radius)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (nodes.select("fingerprint", "node", F.explode(keys).alias("shard"))
            .repartition("shard").sortWithinPartitions("shard", "fingerprint")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Words are lower-cased (A-Z) runs without ASCII white space; ``words`` of them
    make a shingle, fewer make one of the whole text, and none (also a null text)
    give fingerprint zero.  Documents within ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable.  Only ``doc_id`` and
    ``text`` are read.  Repeated rows are each returned; rows without a ``doc_id``
    link nothing and only join the component of an equal fingerprint.
    """
    prints = materialize(fingerprints(docs, words), "fingerprints")
    nodes = materialize(prints.where("doc_id is not null").groupBy("fingerprint")
                        .agg(F.min("doc_id").cast("long").alias("node")), "nodes")
    roots = connected_components(links(nodes, radius))
    classes = (nodes.join(roots, "node", "left")
               .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(classes, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
