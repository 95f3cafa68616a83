"""Best-fit packing of token pieces into fixed-length sequences.

A grouping genetic algorithm: a solution is a set of sequences, and crossover
copies whole well-filled sequences of one parent into the other, drops the
sequences that now hold a piece twice and best-fits the pieces this displaces.
Pieces are dealt by hash into blocks of bounded size.  Several islands evolve
each block apart, and each island's best solution migrates to the next island
between epochs.  The emptiest sequence of each block is opened again and packed
with those of the other blocks, until one block is left.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywatch.session import materialize

BLOCK_PIECES = 8192
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 6


def best_fit(bins: list[list[int]], loose: list[int], sizes: list[int], capacity: int) -> list[list[int]]:
    """Put each loose piece, longest first, where it leaves the least room; open a bin if none fits."""
    bins = [list(b) for b in bins]
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0                                   # bit r: some bin has room r
    for number, held in enumerate(bins):
        room = capacity - sum(sizes[i] for i in held)
        by_room[room].append(number)
        rooms |= 1 << room
    for i in sorted(loose, key=sizes.__getitem__, reverse=True):
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(i)
        by_room[room - size].append(number)
        rooms |= 1 << (room - size)
    return bins


def fitness(bins: list[list[int]], sizes: list[int], capacity: int) -> float:
    """Fewer bins first; among as many, unevenly filled ones, which leave room in one place."""
    return -len(bins) + sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins) / (len(bins) + 1)


def crossover(giver: list[list[int]], taker: list[list[int]], sizes: list[int], capacity: int,
              draw: random.Random) -> list[list[int]]:
    """Inject some of the giver's fullest bins into the taker and re-fit what they displace."""
    fullest = sorted(giver, key=lambda b: -sum(sizes[i] for i in b))[:max(1, len(giver) // 2)]
    injected = [b for b in fullest if draw.random() < 0.5] or fullest[:1]
    held = {i for b in injected for i in b}
    kept = [b for b in taker if held.isdisjoint(b)]
    loose = [i for b in taker if not held.isdisjoint(b) for i in b if i not in held]
    return best_fit(injected + kept, loose, sizes, capacity)


def evolve(sizes: list[int], elites: list[list[int]], capacity: int, generations: int, seed: int) -> list[int]:
    """The best solution an island reaches, as a bin number for each piece."""
    draw = random.Random(seed)
    least = math.ceil(sum(sizes) / capacity)
    everything = list(range(len(sizes)))
    people = []
    for elite in elites:
        bins: dict[int, list[int]] = {}
        for i, number in enumerate(elite):
            bins.setdefault(number, []).append(i)
        people.append(list(bins.values()))
    if not people:
        people.append(best_fit([], everything, sizes, capacity))
    score = [fitness(p, sizes, capacity) for p in people]
    if min(map(len, people)) > least:
        while len(people) < 4:                  # start from a few random pairs of pieces
            pairs = draw.sample(everything, min(len(everything), 2 * max(1, len(everything) // 50)))
            begun = [[a, b] for a, b in zip(pairs[::2], pairs[1::2]) if sizes[a] + sizes[b] <= capacity]
            held = {i for b in begun for i in b}
            people.append(best_fit(begun, [i for i in everything if i not in held], sizes, capacity))
            score.append(fitness(people[-1], sizes, capacity))
        for _ in range(generations):
            order = sorted(range(len(people)), key=score.__getitem__, reverse=True)
            if len(people[order[0]]) <= least:
                break
            a, b = order[0], draw.choice(order[1:])
            child = crossover(people[b], people[a], sizes, capacity, draw)
            value = fitness(child, sizes, capacity)
            if value > score[order[-1]]:
                people[order[-1]], score[order[-1]] = child, value
    best = people[max(range(len(people)), key=score.__getitem__)]
    found = [0] * len(sizes)
    for number, held in enumerate(best):
        for i in held:
            found[i] = number
    return found


def _epoch(capacity: int, generations: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                sizes = [int(s) for s in row.sizes]
                best = evolve(sizes, [list(e) for e in row.elites], capacity, generations,
                              hash((int(row.block), int(row.island), len(row.elites))))
                place, fill = [], {}
                for size, number in zip(sizes, best):
                    place.append(fill.get(number, 0))
                    fill[number] = place[-1] + size
                groups: dict[int, list[int]] = {}
                for i, number in enumerate(best):
                    groups.setdefault(number, []).append(i)
                rows.append((row.block, row.island, row.items, sizes, best, place,
                             min(fill, key=fill.get), fitness(list(groups.values()), sizes, capacity)))
            yield pd.DataFrame(rows, columns=["block", "island", "items", "sizes", "best", "place", "open", "value"])
    return run


def _pack_blocks(pieces: DataFrame, blocks: int, capacity: int) -> DataFrame:
    """One level: ``item``, ``length``, ``block``, ``bin``, ``offset`` and whether the bin is its block's emptiest."""
    state = "block long, island int, items array<long>, sizes array<int>, best array<int>, " \
            "place array<int>, open int, value double"
    population = (pieces.groupBy(F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("length", "item")), asc=False).alias("p"))
                  .select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                          F.col("p.item").alias("items"), F.col("p.length").cast("array<int>").alias("sizes"),
                          F.array().cast("array<array<int>>").alias("elites")))
    for epoch in range(EPOCHS):
        evolved = (population.repartition("block", "island")
                   .mapInPandas(_epoch(capacity, GENERATIONS), state))
        if epoch + 1 < EPOCHS:                  # each elite stays and also migrates to the next island
            population = (evolved.withColumn("to", F.explode(F.array(
                F.col("island"), (F.col("island") + 1) % ISLANDS)))
                .groupBy("block", F.col("to").alias("island"))
                .agg(F.first("items").alias("items"), F.first("sizes").alias("sizes"),
                     F.collect_list("best").alias("elites")))
    best = evolved.groupBy("block").agg(
        F.max_by(F.struct("items", "sizes", "best", "place", "open"), "value").alias("b")).select("block", "b.*")
    return (best.select("block", "open", F.explode(F.arrays_zip("items", "sizes", "best", "place")).alias("p"))
            .select(F.col("p.items").alias("item"), F.col("p.sizes").alias("length"), "block",
                    F.col("p.best").alias("bin"), F.col("p.place").cast("long").alias("offset"),
                    (F.col("p.best") == F.col("open")).alias("again")))


def pack(pieces: DataFrame, capacity: int, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Pack pieces (``item`` unique long, ``length`` up to ``capacity``) into sequences.

    Returns ``item``, ``sequence_id`` and ``offset``.  Full pieces are sequences
    of their own.  Ties are settled by hashes of the pieces.
    """
    full = pieces.where(F.col("length") >= capacity).select(
        "item", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done, rest, level = full, pieces.where(F.col("length") < capacity), 0
    while True:
        blocks = max(1, math.ceil(rest.count() / block_pieces))
        packed = _pack_blocks(rest, blocks, capacity)
        packed = materialize(packed, "packed") if blocks > 1 else packed
        number = F.lit(level << 58) + F.col("block") * (1 << 20) + F.col("bin")
        closed = packed if blocks == 1 else packed.where(~F.col("again"))
        done = done.unionByName(closed.select("item", number.alias("sequence_id"), "offset"))
        if blocks == 1:
            return done
        rest, level = packed.where("again").select("item", "length"), level + 1


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of at most ``capacity`` ids.

    Reads ``doc_id`` and ``text`` and ignores other columns.  A null or empty text
    is its end id alone; longer documents are cut into pieces; repeated rows are
    packed as often as they occur; an empty table gives an empty result.  Returns
    one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` and, if asked for, the ``ids`` themselves.
    """
    from skywatch.llm.tokens import token_pieces

    columns = ["doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
               F.crc32("ids").alias("ids_crc32")] + (["ids"] if keep_ids else [])
    pieces = materialize(token_pieces(docs, tokenizer_json, capacity).select(*columns)
                         .withColumn("item", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack(pieces.select("item", "length"), capacity), "item").drop("item")
