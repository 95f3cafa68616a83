"""Number of byte-level BPE tokens of whole texts, without their ids.

A text falls into pre-tokens that no token crosses.  The pre-tokens a worker has
not met yet are merged together as arrays: in each step every sequence applies its
own lowest-ranked pair, wherever it occurs, and the symbols that survive are
counted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS_KEPT = 400_000
NONE = np.iinfo(np.int32).max
# How byte-level tokenizers split a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters that every Unicode version since 2018 puts into the same class; texts with others are split
# by the tokenizer itself.
SETTLED = ("\u0000-\u0557\u0900-\u0939\u0e01-\u0e3a\u1e00-\u1fff\u2000-\u2064\u20a0-\u20bf\u2100-\u214f"
           "\u2190-\u23ff\u2500-\u27bf\u3000-\u3096\u309b-\u30ff\u4e00-\u9fef\uac00-\ud7a3\uff01-\uffbe\U0001f300-\U0001f64f")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Merges:
    """The merge rules of a byte-level BPE tokenizer as sorted arrays."""

    def __init__(self, vocab: dict[str, int], merges: list):
        letters = byte_letters()
        self.base = max(vocab.values()) + 1
        self.symbols = np.array([vocab[c] for c in letters], np.int64)
        pairs = [m if isinstance(m, (list, tuple)) else m.split(" ") for m in merges]
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[self.order], np.iinfo(np.int64).max)
        self.ranks = np.append(self.order, NONE).astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        code = {c: b for b, c in enumerate(letters)}
        # Bytes that some rule joins; no token spans any other two neighbours.
        self.joined = np.zeros((256, 256), bool)
        self.joined[[code[a[-1]] for a, _ in pairs], [code[b[0]] for _, b in pairs]] = True

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.base + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def lengths(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word."""
        data = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        apart = np.append(True, (word[1:] != word[:-1]) | ~self.joined[data[:-1], data[1:]])[:len(data)]
        part, symbol = np.cumsum(apart) - 1, self.symbols[data]
        rank = np.full(len(data), NONE, np.int32)                     # of each symbol with the next one
        inner = np.flatnonzero(~apart[1:])
        rank[inner] = self.rank(symbol[inner], symbol[inner + 1])
        count = np.zeros(len(words), np.int64)
        while len(symbol):
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            size = np.diff(np.append(first, len(part)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            live = lowest != NONE
            count += np.bincount(word[~live], minlength=len(words))
            hit = (rank == lowest)[live]
            word, part, symbol, rank = word[live], part[live], symbol[live], rank[live]
            at = np.flatnonzero(hit)
            if not len(at):
                break
            # Of overlapping pairs, as in "aaa", every second one from the left merges.
            run = np.flatnonzero(np.append(True, np.diff(at) != 1))
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            symbol[at] = self.merged[rank[at]]
            stays = np.ones(len(symbol), bool)
            stays[at + 1] = False
            changed = np.zeros(len(symbol), bool)
            changed[at] = True
            word, part, symbol, rank, changed = (x[stays] for x in (word, part, symbol, rank, changed))
            at = np.flatnonzero(changed)
            at = np.union1d(at, at[at > 0] - 1)
            next_to = np.minimum(at + 1, len(part) - 1)
            inside = (part[next_to] == part[at]) & (next_to != at)
            rank[at] = np.where(inside, self.rank(symbol[at], symbol[next_to]), NONE)
        return count


class TokenCounter:
    """Counts tokens as the tokenizer described by ``tokenizer_json`` gives them, without added special tokens."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        said = json.loads(tokenizer_json)
        model, split = said["model"], said.get("pre_tokenizer") or {}
        plain = (model.get("type") == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split.get("add_prefix_space") and not said.get("normalizer") and not model.get("dropout")
                 and not model.get("ignore_merges")
                 and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in said["added_tokens"]))
        if not plain:
            raise ValueError("only plain byte-level BPE tokenizers are counted")
        self._merges = Merges(model["vocab"], model["merges"])
        special = sorted((t["content"] for t in said["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._split, self._unsettled = regex.compile(SPLIT), re.compile(f"[^{SETTLED}]")
        self._own_split = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self._counts: dict[str, int] = {}

    def _words(self, text: str) -> list[str]:
        if self._unsettled.search(text):
            return [text[a:b] for a, b in self._spans(text)]
        return self._split.findall(text)

    def _spans(self, text: str) -> Iterator[tuple[int, int]]:
        at = 0
        for _, (start, end) in self._own_split(text):
            if end > at:                                              # a character is split into bytes once
                yield max(start, at), end
                at = end

    def counts(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text; null counts as empty."""
        if len(self._counts) > COUNTS_KEPT:
            self._counts = {}
        parts = [self._special.split(t or "") for t in texts]
        words = [list(chain.from_iterable(map(self._words, p))) for p in parts]
        new = list(set(chain.from_iterable(words)).difference(self._counts))
        if new:
            self._counts.update(zip(new, self._merges.lengths([w.encode() for w in new]).tolist()))
        return [sum(map(self._counts.__getitem__, w)) + len(p) - 1 for w, p in zip(words, parts)]


_COUNTERS: dict[str, TokenCounter] = {}


def _counter(tokenizer_json: str) -> TokenCounter:
    """This worker's counter for one tokenizer, kept between tasks."""
    if tokenizer_json not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[tokenizer_json] = TokenCounter(tokenizer_json)
    return _COUNTERS[tokenizer_json]


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    Reads ``doc_id`` and ``text``, of which any may be null (null text: empty, no
    tokens), and ignores other columns.  Repeated rows are counted each.  A text is
    counted whole, however long; special strings inside it count as one token.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(source.value)
        for batch in batches:
            found = []
            for at in range(0, batch.num_rows, 64):
                found += counter.counts(batch.column("text").slice(at, 64).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(found, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.col("doc_id"), F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                       F.col("text"))
    return (rows.mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
