"""Removal of long passages that occur earlier in the corpus, by depth-limited radix sort.

A suffix only matters through its first ``depth`` bytes: sorted that far, equal
suffixes are exactly the repeated windows.  The first digit of a window is the
least hash among its 32-byte grams.  Neighbouring windows share it, so a run of
them travels as one record, and only runs whose digit occurs again go on.  Equal
runs repeat as a whole.  Runs that differ but share a first digit are compared
window by window, most significant digits first; a group that falls to one
window is dropped.  A passage that many documents share gives each of them runs
of one digit; the windows of such a digit are dealt out by a hash of all their
bytes instead, and each batch passes on only its first window of a kind, so no
task has to hold all of them.

The order of documents is that of ``doc_id``.  A text that several documents
share is examined once, for the smallest ``doc_id``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywatch.session import materialize

GRAM = 32
PART_BYTES = 1 << 21
BUCKET_BYTES = 24 << 20                         # text per bucket of first digits
BUCKET_WINDOWS = 1 << 20                        # windows per bucket when they are compared one by one
RUNS_PER_DIGIT = 1000                           # runs of one digit that are compared in one group
_KEY = ["doc", "tie"]                           # smallest doc_id with a text; tells texts of one doc_id apart
_RUN = np.dtype([("digit", "<u8"), ("whole", "<u8"), ("doc", "<i8"), ("tie", "<i8"), ("start", "<i4"), ("count", "u1")])
_SPAN = pa.schema([("doc", pa.int64()), ("tie", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()),
                   ("digit", pa.int64())])


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, and a random number for each byte value."""
    odd = 0x9E3779B97F4A7C15
    ones = np.full(length, odd, np.uint64)
    back = np.full(length, pow(odd, -1, 1 << 64), np.uint64)
    ones[0] = back[0] = 1
    return (np.multiply.accumulate(ones), np.multiply.accumulate(back),
            np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def runs(texts: list[bytes], depth: int) -> dict[str, np.ndarray]:
    """Runs of windows of ``depth`` bytes with one first digit at one place.

    ``text``: number of the text, ``start`` and ``count``: the windows, ``digit``:
    their first digit, ``whole``: hash of all bytes that the run covers.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    n, grams = len(data), depth - GRAM + 1
    if n < depth:
        return {k: np.zeros(0, t) for k, t in (("text", np.int64), ("start", np.int64), ("count", np.int64),
                                               ("digit", np.uint64), ("whole", np.uint64))}
    power, inverse, value = _powers(1 << max(22, int(n).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(value[data] * power[:n], out=sums[1:])
    gram = _mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[:n - GRAM + 1])
    least, width = gram, 1
    while width < grams:
        step = min(width, grams - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    ends = np.cumsum(lengths)
    text = np.repeat(np.arange(len(texts)), lengths)[:len(least)]
    inside = np.arange(len(least)) + depth <= ends[text]
    cut = np.ones(len(least), bool)
    cut[1:] = (least[1:] != least[:-1]) | (gram[grams:] == least[1:]) | (text[1:] != text[:-1]) | ~inside[1:]
    at = np.flatnonzero(cut)
    count = np.diff(np.append(at, len(least)))
    keep = inside[at]
    at, count = at[keep], count[keep]
    stop = at + count + depth - 1
    return {"text": text[at], "start": at - (ends - lengths)[text[at]], "count": count, "digit": least[at],
            "whole": _mixed((sums[stop] - sums[at]) * inverse[at])}


def first_of_group(keys: list[np.ndarray], order: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted by ``keys`` and then ``order``, and whether each opens a new group of equal keys."""
    by = np.lexsort([*order[::-1], *keys[::-1]])
    new = np.ones(len(by), bool)
    if len(by):
        new[1:] = np.any([k[by][1:] != k[by][:-1] for k in keys], axis=0)
    return by, new


def repeated_windows(group: np.ndarray, strings: list[bytes], depth: int,
                     order: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the strings that occur earlier in the same group, as string number and offset.

    ``order`` places the strings' first windows; radix passes over eight bytes at
    a time split each group until the depth is reached.
    """
    data = np.frombuffer(b"".join(strings) + b"\0" * 8, np.uint8)
    lengths = np.array([len(s) for s in strings], np.int64)
    counts = lengths - depth + 1
    string = np.repeat(np.arange(len(strings)), counts)
    offset = np.arange(len(string)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(lengths) - lengths)[string] + offset
    digits = np.ndarray((len(data) - 7,), ">u8", data, 0, (1,))
    group = group[string]
    for first in range(0, depth, 8):
        digit = digits[at + min(first, depth - 8)].astype(np.uint64)
        by = np.argsort(_mixed(digit ^ _mixed(group.astype(np.uint64))))     # any order that joins equal pairs
        new = np.ones(len(by), bool)
        new[1:] = (group[by][1:] != group[by][:-1]) | (digit[by][1:] != digit[by][:-1])
        several = ~(new & np.append(new[1:], True))
        group, by = np.cumsum(new)[several], by[several]
        string, offset, at = string[by], offset[by], at[by]
        if not len(by):
            break
    by, new = first_of_group([group], [o[string] for o in order[:-1]] + [order[-1][string] + offset])
    return string[by][~new], offset[by][~new]


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint, maximal spans that cover the same bytes."""
    by = np.argsort(starts, kind="stable")
    starts, reach = starts[by], np.maximum.accumulate(stops[by])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1]
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)] if len(starts) else reach


def _split_first(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest of each group of equal runs, sorted by first digit; and all later ones."""
    by, new = first_of_group([found["digit"], found["whole"]], [found["doc"], found["tie"], found["start"]])
    return found[by[new]], found[by[~new]]


def _shared_digits(first: np.ndarray) -> np.ndarray:
    """Whether a neighbour, in order of digits, has the same one."""
    shared = np.zeros(len(first), bool)
    shared[1:] = first["digit"][1:] == first["digit"][:-1]
    shared[:-1] |= shared[1:]
    return shared


def _packed(kinds: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Runs of each kind as one packed array per bucket."""
    rows = []
    for kind, found, bucket in kinds:
        by = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[by])) + 1
        rows += [(int(bucket[part[0]]), kind, found[part].tobytes()) for part in np.split(by, cuts) if len(part)]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([], [], []),
                                        (pa.int64(), pa.int32(), pa.binary()))], ["bucket", "kind", "runs"])


def _unpacked(table: pa.Table, kind: int) -> np.ndarray:
    return np.frombuffer(b"".join(r.as_py() for r, k in zip(table["runs"], table["kind"]) if k.as_py() == kind), _RUN)


def _record_runs(depth: int, buckets: int):
    """Runs of a batch of texts as packed arrays by bucket, of four kinds.

    0: the only run of its digit in the batch, 1: a run that repeats within the
    batch, 2: one of several different runs of a digit, 3: one mark for each such
    digit.  Kinds 0 and 3 go to their digit's bucket, a bounded number per batch;
    the others need no company and are spread evenly.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, tie = (batch.column(k).to_numpy(zero_copy_only=False) for k in _KEY)
            parts, texts, begun, size = [], [], 0, 0
            for number, text in enumerate(batch.column("text")):
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= PART_BYTES or number + 1 == batch.num_rows:
                    found = runs(texts, depth)
                    part = np.empty(len(found["digit"]), _RUN)
                    for name in ("digit", "whole", "start", "count"):
                        part[name] = found[name]
                    part["doc"], part["tie"] = doc[begun + found["text"]], tie[begun + found["text"]]
                    parts.append(part)
                    texts, begun, size = [], number + 1, 0
            if not parts:
                continue
            first, later = _split_first(np.concatenate(parts))
            shared = _shared_digits(first)
            single, near = first[~shared], first[shared]
            marks = near[np.unique(near["digit"], return_index=True)[1]]
            yield _packed([(0, single, single["digit"] % np.uint64(buckets)), (1, later, np.arange(len(later)) % buckets),
                           (2, near, np.arange(len(near)) % buckets), (3, marks, marks["digit"] % np.uint64(buckets))])
    return run


def _record_windows(depth: int, buckets: int):
    """Windows of a batch of runs, packed by a hash of all their bytes: 0 the first of each kind, 1 its repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            strings = batch.column("bytes").to_pylist()
            data = np.frombuffer(b"".join(strings), np.uint8)
            lengths = np.array([len(s) for s in strings], np.int64)
            counts = lengths - depth + 1
            string = np.repeat(np.arange(len(strings)), counts)
            offset = np.arange(len(string)) - np.repeat(np.cumsum(counts) - counts, counts)
            power, inverse, value = _powers(1 << max(22, len(data).bit_length()))
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(value[data] * power[:len(data)], out=sums[1:])
            at = (np.cumsum(lengths) - lengths)[string] + offset
            found = np.empty(len(string), _RUN)
            for name in (*_KEY, "start", "digit"):
                found[name] = batch.column(name).to_numpy().astype(_RUN[name])[string]
            found["start"] += offset.astype(np.int32)
            found["whole"], found["count"] = _mixed((sums[at + depth] - sums[at]) * inverse[at]), 1
            first, later = _split_first(found)
            yield _packed([(0, first, first["whole"] % np.uint64(buckets)), (1, later, np.arange(len(later)) % buckets)])
    return run


def _spans(found: np.ndarray, depth: int, digit: np.ndarray | None = None) -> pa.Table:
    stop = found["start"] + found["count"].astype(np.int32) + depth - 1
    return pa.table([found["doc"], found["tie"], found["start"], stop,
                     pa.nulls(len(found), pa.int64()) if digit is None else digit.view(np.int64)], schema=_SPAN)


def _compare_runs(depth: int):
    """Spans of equal runs, and with their digit the runs to compare window by window."""
    def run(table: pa.Table) -> pa.Table:
        first, later = _split_first(_unpacked(table, 0))
        shared = _shared_digits(first) | np.isin(first["digit"], _unpacked(table, 3)["digit"])
        near = np.concatenate([first[shared], _unpacked(table, 2)])
        return pa.concat_tables([_spans(_unpacked(table, 1), depth), _spans(later, depth),
                                 _spans(near, depth, near["digit"].copy())])
    return run


def _repeated_of_packed(depth: int):
    """Spans of packed windows that occur earlier."""
    def run(table: pa.Table) -> pa.Table:
        return pa.concat_tables([_spans(_unpacked(table, 1), depth), _spans(_split_first(_unpacked(table, 0))[1], depth)])
    return run


def _compare_windows(depth: int):
    """Spans of single windows that occur earlier."""
    def run(table: pa.Table) -> pa.Table:
        doc, tie, start, digit = (table[k].to_numpy() for k in ("doc", "tie", "start", "digit"))
        string, offset = repeated_windows(digit.view(np.uint64), table["bytes"].to_pylist(), depth, [doc, tie, start])
        begin = (start[string] + offset).astype(np.int32)
        return pa.table([doc[string], tie[string], begin, begin + np.int32(depth),
                         pa.nulls(len(begin), pa.int64())], schema=_SPAN)
    return run


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The maximal spans of each text and what is left of it."""
    span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    for batch in batches:
        spans, kept = [], []
        for text, found in zip(batch.column("text"), batch.column("found")):
            text = text.as_py()
            if not found.is_valid:
                spans.append([])
                kept.append(text)
                continue
            starts, stops = merged(*(found.values.field(k).to_numpy() for k in (0, 1)))
            spans.append([{"start": a, "stop": b} for a, b in zip(starts.tolist(), stops.tolist())])
            kept.append(b"".join(text[a:b] for a, b in zip([0, *stops.tolist()], [*starts.tolist(), len(text)])))
        yield pa.RecordBatch.from_arrays([batch.column("digest"), batch.column("doc"), pa.array(spans, span),
                                          pa.array(kept, pa.binary())], ["digest", "doc", "spans", "kept"])


def distinct_texts_without_repeats(docs: DataFrame, depth: int = 100) -> DataFrame:
    """One row per distinct text: ``digest``, its first ``doc``, the removed ``spans`` and the ``kept`` bytes."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = materialize(docs.select(F.sha2(text, 256).alias("digest"), F.col("doc_id").cast("long").alias("doc"),
                                    text.alias("text"))
                        .groupBy("digest").agg(F.min("doc").alias("doc"), F.first("text").alias("text"))
                        .withColumn("doc", F.coalesce("doc", F.lit(-(1 << 63))))
                        .withColumn("tie", F.xxhash64("digest")), "texts")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 8
    packed, span = "bucket long, kind int, runs binary", "doc long, tie long, start int, stop int, digit long"
    spans = materialize(texts.select(*_KEY, "text").mapInArrow(_record_runs(depth, buckets), packed)
                        .groupBy("bucket").applyInArrow(_compare_runs(depth), span), "spans")

    def with_bytes(near: DataFrame) -> DataFrame:
        return (near.groupBy(*_KEY).agg(F.collect_list(F.struct("start", "stop", "digit")).alias("near"))
                .join(texts, _KEY).select(*_KEY, "text", F.explode("near").alias("n"))
                .select(*_KEY, "n.start", "n.digit",
                        F.substring("text", F.col("n.start") + 1, F.col("n.stop") - F.col("n.start")).alias("bytes")))

    near = spans.where("digit is not null")
    # A written table has a known size: Spark broadcasts the common digits while they are few, and else shuffles.
    common = materialize(near.groupBy("digit").agg(F.count("*").alias("runs"), F.sum(
        F.col("stop") - F.col("start") - (depth - 1)).alias("windows")).where(F.col("runs") > RUNS_PER_DIGIT), "common")
    windows = materialize(with_bytes(near.join(common, "digit", "left_anti"))
                          .groupBy(F.pmod("digit", F.lit(buckets)).alias("bucket"))
                          .applyInArrow(_compare_windows(depth), span), "windows")
    many = common.agg(F.sum("windows")).first()[0]
    if many:
        windows = windows.unionByName(materialize(
            with_bytes(near.join(common, "digit", "left_semi"))
            .mapInArrow(_record_windows(depth, many // BUCKET_WINDOWS + 8), packed)
            .groupBy("bucket").applyInArrow(_repeated_of_packed(depth), span), "windows"))
    found = (spans.where("digit is null").unionByName(windows).groupBy(*_KEY)
             .agg(F.collect_list(F.struct("start", "stop")).alias("found")))
    return (texts.join(found, _KEY, "left").select("digest", "doc", "text", "found")
            .mapInArrow(_without_spans, "digest string, doc long, "
                                        "spans array<struct<start:int,stop:int>>, kept binary"))


def remove_repeats(docs: DataFrame, depth: int = 100) -> DataFrame:
    """What is left of every document once passages that start earlier are removed.

    Every byte covered by a string of ``depth`` bytes that also starts earlier (in
    a smaller ``doc_id``, or before in the same text) goes; strings are judged on
    the input.  Reads ``doc_id`` and ``text`` (null: empty) and returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``.  A later
    copy of a whole text goes entirely if it is long enough; repeated rows with
    one ``doc_id`` are the same document.  A missing ``doc_id`` counts as the first.
    """
    texts = distinct_texts_without_repeats(docs, depth).select(
        "digest", "doc", F.octet_length("kept").alias("left"), F.size("spans").alias("spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("digest"))
    gone = later_copy(depth)
    return rows.join(texts, "digest").select(
        "doc_id", "n_bytes", F.when(gone, F.col("n_bytes")).otherwise(F.col("n_bytes") - F.col("left")).alias("n_removed"),
        F.when(gone, 1).otherwise(F.col("spans")).cast("long").alias("n_spans"),
        F.when(gone, F.sha2(F.lit(b""), 256)).otherwise(F.col("kept_sha256")).alias("kept_sha256"))


def later_copy(depth: int):
    """Whether a row (``doc_id``, ``n_bytes``) copies the whole text of an earlier ``doc``."""
    return (F.coalesce("doc_id", F.lit(-(1 << 63))) != F.col("doc")) & (F.col("n_bytes") >= depth)


def _whole_characters(kept: pa.Array) -> pa.Array:
    """Text of the bytes, without characters that lost some of theirs."""
    return pa.array([None if b is None else b.decode("utf-8", "ignore") for b in kept.to_pylist()], pa.string())


def cut_repeats(docs: DataFrame, depth: int = 100) -> DataFrame:
    """The documents, all columns, with texts that lack the passages ``remove_repeats`` finds.

    Documents of which nothing is left are dropped; those that were empty before stay.
    """
    texts = distinct_texts_without_repeats(docs, depth).select(
        "digest", "doc", F.when(F.size("spans") > 0, F.col("kept")).alias("cut"), F.octet_length("kept").alias("left"))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record"), "doc_id",
                       F.octet_length(text).alias("n_bytes"), F.sha2(text, 256).alias("digest"))
    return (rows.join(texts, "digest").where(~later_copy(depth) & ((F.col("left") > 0) | (F.col("n_bytes") == 0)))
            .withColumn("cut", F.arrow_udf(_whole_characters, "string")("cut"))
            .select(*[F.coalesce("cut", "record.text").alias(c) if c == "text" else F.col("record")[c].alias(c)
                      for c in docs.columns]))
