"""Exact duplicates, near duplicates and repeated passages against plain brute force."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash

from skywatch.llm import components, exact, repeats, simhash
from tests.llm.helpers import frame, odd_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_exact_duplicates(spark):
    rows = odd_documents()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    expected = Counter((d, max(ids), len(ids), hashlib.sha256(t.encode()).hexdigest())
                       for t, ids in groups.items() for d in ids)
    found = exact.exact_duplicates(frame(spark)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert all(r.doc_id == r.keep_id for r in kept)
    assert Counter(r.text_sha256 for r in kept) == Counter({r.text_sha256: 1 for r in found})
    assert exact.exact_duplicates(frame(spark, [])).count() == 0


def plain_fingerprint(text, words=4):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not found:
        return 0
    shingles = [" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    label = {d: d for d, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= radius and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates(spark):
    rows = odd_documents()
    prints = [(r[0], plain_fingerprint(r[1])) for r in rows]
    label = plain_components(prints, 4)
    found = simhash.near_duplicates(frame(spark)).collect()
    assert Counter(map(tuple, found)) == Counter((d, f"{p:016x}", label[d]) for d, p in prints)
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_bk_trees_lose_no_link(spark):
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 1 << 63, 12)
    prints = [(i, int(centres[i % 12]) ^ sum(1 << int(b) for b in draw.integers(0, 63, draw.integers(0, 8))))
              for i in range(300)]
    nodes = spark.createDataFrame(prints, "node long, fingerprint long").repartition(4)
    nodes = nodes.groupBy("fingerprint").agg({"node": "min"}).withColumnRenamed("min(node)", "node")
    unique = [tuple(r) for r in nodes.select("node", "fingerprint").collect()]
    label = plain_components(unique, 4)
    found = {r.node: r.component for r in components.connected_components(simhash.links(nodes, 4)).collect()}
    assert {d: found.get(d, d) for d, _ in unique} == label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(3)).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def plain_repeats(rows, depth=100):
    first = {}
    texts = sorted({(d, (t or "").encode()) for d, t, *_ in rows})
    for doc_id, text in texts:
        for i in range(len(text) - depth + 1):
            first.setdefault(text[i:i + depth], (doc_id, i))
    out = {}
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - depth + 1):
            if first[text[i:i + depth]] < (doc_id, i):
                gone[i:i + depth] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((np.diff(gone.astype(int)) == -1).sum())
        out[doc_id] = (len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages(spark):
    rows = odd_documents()
    expected = plain_repeats(rows)
    found = repeats.remove_repeats(frame(spark)).collect()
    assert Counter((r[0], tuple(r[1:])) for r in found) == Counter((r[0], expected[r[0]]) for r in rows)
    assert sum(r.n_removed > 0 for r in found) > 10
    assert repeats.remove_repeats(frame(spark, [])).count() == 0


def shared_passage(count):
    """Made-up documents with one passage in common and words of their own around it."""
    draw = np.random.default_rng(2)
    own = lambda: " ".join(map(str, draw.integers(0, 1 << 40, 12)))
    passage = "All rights to this made-up notice are reserved, and nobody may print, sell or lend it without asking us first."
    return [(i, f"{own()} {passage} {own()}", None, 0) for i in range(count)]


def test_a_common_passage_is_compared_in_many_groups(spark, monkeypatch):
    rows = shared_passage(300)
    expected = plain_repeats(rows)
    for most in (5, 1000):
        monkeypatch.setattr(repeats, "RUNS_PER_DIGIT", most)
        found = repeats.remove_repeats(frame(spark, rows)).collect()
        assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_no_bucket_grows_with_the_documents_that_share_a_passage():
    def largest(count):
        rows = shared_passage(count)
        batches = [pa.RecordBatch.from_pydict({"doc": [r[0] for r in part], "tie": [0] * len(part),
                                               "text": [r[1].encode() for r in part]})
                   for part in (rows[:count // 2], rows[count // 2:])]
        sizes = Counter()
        for batch in repeats._record_runs(100, 997)(iter(batches)):
            for row in batch.to_pylist():
                sizes[row["bucket"]] += len(row["runs"])
        return max(sizes.values()) / sum(sizes.values())

    assert largest(2000) < 0.01


def test_cut_texts_keep_columns_and_whole_characters(spark):
    docs = frame(spark)
    found = repeats.cut_repeats(docs)
    assert found.columns == docs.columns
    texts = {(r.doc_id, r.text) for r in found.collect()}
    assert (0, None) in texts and not any(t and "�" in t for _, t in texts)
