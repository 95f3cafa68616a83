"""The prefix trie against plain dictionaries. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from skywatch.llm import turntrie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, piece int"   # two names used inside


def expected_trie(rows, more=()):
    """Every prefix of every conversation, by the definition."""
    talks = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(v)] for c, v in talks.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        held = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(held) - 1) * (len(node[-1][1].encode()) if node else 0) + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in held if len(talks[c]) == len(node))
        found.add((held[0], len(node), members[node[:-1]][0] if node else None, len(held), len(children[node]),
                   leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def odd_turns(seed=4):
    """Shared openings, a long conversation, one that many repeat, null turns, roles, texts and ids, repeated rows."""
    draw = random.Random(seed)
    rows = []
    for conv in range(0, 400, 3):
        told = [] if conv % 4 else ["hello", "hi there"]
        told += [draw.choice(["é", "b", None, ""]) for _ in range(draw.randint(0, 6))]
        rows += [(conv, i if draw.random() < 0.9 else None, draw.choice(["user", None]), t) for i, t in enumerate(told)]
    rows += [(conv, i, "user", t) for conv in range(1000, 1300) for i, t in enumerate(("same", "words"))]
    rows += [(7, i // 3, "user", f"{i % 5}") for i in range(900)]
    rows += [(None, 1, "user", "nobody's"), *rows[5:9]]
    return [(*r, "x", 1) for r in rows]


def test_trie_equals_brute_force(spark):
    rows = odd_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    bare = spark.createDataFrame([(5000,), (3,), (None,), (5000,), (-9,)], "conv_id long")
    for size in (None, 5):                                # small pieces: most of the trie lies above them
        found = turntrie.prefix_trie(turns, conversations=bare, piece_size=size).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == expected_trie(rows, (5000, 3, -9))


def test_empty_tables_and_turnless_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turntrie.prefix_trie(none).count() == 0
    bare = spark.createDataFrame([(4,), (2,)], "conv_id int")
    assert set(map(tuple, turntrie.prefix_trie(none, conversations=bare).collect())) == expected_trie([], (2, 4))


@settings(max_examples=200, deadline=None)
@given(st.data())
def test_centroids_give_subtree_sums(data):
    parents = [data.draw(st.integers(-1, i - 1)) for i in range(data.draw(st.integers(0, 40)))]
    values = [(i + 1, i * i) for i in range(len(parents))]
    expected = [list(v) for v in values]
    for node in reversed(range(len(parents))):
        if parents[node] >= 0:
            expected[parents[node]] = [a + b for a, b in zip(expected[parents[node]], expected[node])]
    assert turntrie.subtree_totals(parents, values) == expected


def test_a_long_chain_takes_few_levels():
    n = 20_000
    assert turntrie.subtree_totals(range(-1, n - 1), [(1,)] * n) == [[n - i] for i in range(n)]
