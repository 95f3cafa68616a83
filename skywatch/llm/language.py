"""Language of a text by interpolated Kneser-Ney character models.

Each language has a 4-gram model over the characters of its words.  Probabilities
of all languages stand side by side in arrays sorted by n-gram, which a lookup
searches for many characters at once.  The language with the lowest cross-entropy
per character wins; a text whose lowest one lies beyond anything seen in
held-back training texts of that language is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywatch.llm.wordscores import WordScores

ORDER = 4
DISCOUNT = 0.75
UNSEEN = 1e-4                                   # probability of any character before it is counted
TEXTS_PER_LANGUAGE = 600
MARGIN = 2.0                                    # rejection limit over the highest calibration cross-entropy
START, END = "\x02", "\x03"
_MARKS = ".,;:!?|$%&#*()[]{}\"'-_/=+@~^`\\<>0123456789"


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """4-gram keys (16 bits a character) and the word of each character, words padded with starts and an end."""
    text = "".join([START * (ORDER - 1) + w + END for w in words])
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) & np.uint64(0xFFFF)
    keys = codes.copy()
    for back in range(1, ORDER):
        keys[back:] |= codes[:-back] << np.uint64(16 * back)
    word = np.repeat(np.arange(len(words)), [len(w) + ORDER for w in words])
    real = codes != ord(START)
    return keys[real], word[real]


@dataclass
class Model:
    """``grams[n]``: sorted n-gram keys and discounted probabilities; ``contexts[n]``: weights of the next lower order."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    limits: np.ndarray

    def rate(self, words: list[str]) -> np.ndarray:
        """Summed log probability of each word by language, and its number of characters."""
        bare = [w.strip(_MARKS).lower() for w in words]
        bare = [w if any(map(str.isalpha, w)) else "" for w in bare]
        keys, word = _grams(bare)
        chance = np.full((len(keys), len(self.languages)), UNSEEN, np.float32)
        for n in range(1, ORDER + 1):
            gram = keys & np.uint64((1 << 16 * n) - 1)
            seen, value = _found(self.contexts[n - 1], gram >> np.uint64(16))
            chance[seen] *= value
            seen, value = _found(self.grams[n - 1], gram)
            chance[seen] += value
        logs = np.log(chance)
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        out[:, :-1] = np.add.reduceat(logs, starts)
        out[:, -1] = np.add.reduceat(np.ones(len(word), np.float32), starts)
        out[[not w for w in bare]] = 0
        return out


def _found(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(table[0], keys)
    at[at == len(table[0])] = 0
    seen = table[0][at] == keys
    return seen, table[1][at[seen]]


def fit(words: dict[str, dict[str, int]]) -> Model:
    """Kneser-Ney models of ``language -> word -> count``; lower orders count distinct left neighbours."""
    languages = sorted(words)
    parts: list[list[list]] = [[[] for _ in range(ORDER)], [[] for _ in range(ORDER)]]
    for number, language in enumerate(languages):
        found = list(words[language])
        keys, word = _grams(found)
        times = np.array([words[language][w] for w in found], np.float64)[word]
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, times)
        for n in range(ORDER, 0, -1):
            context, inverse = np.unique(keys >> np.uint64(16), return_inverse=True)
            total, kinds = np.bincount(inverse, counts), np.bincount(inverse)
            parts[0][n - 1].append((number, keys, np.maximum(counts - DISCOUNT, 0) / total[inverse]))
            parts[1][n - 1].append((number, context, DISCOUNT * kinds / total))
            keys, counts = np.unique(keys & np.uint64((1 << 16 * (n - 1)) - 1), return_counts=True)

    def table(found: list, empty: float) -> tuple[np.ndarray, np.ndarray]:
        keys = np.unique(np.concatenate([k for _, k, _ in found]))
        values = np.full((len(keys), len(languages)), empty, np.float32)
        for number, own, value in found:
            values[np.searchsorted(keys, own), number] = value
        return keys, values

    return Model(languages, [table(p, 0.0) for p in parts[0]], [table(p, 1.0) for p in parts[1]],
                 np.full(len(languages), np.inf, np.float32))


def split_words(text: str | None) -> list[str]:
    return (text or "").replace("\n", " ").split(" ")


def cross_entropies(table: WordScores, texts: list[str | None]) -> np.ndarray:
    """Nats per character by language; NaN for texts without a letter."""
    sums = np.array([s.sum(0, dtype=np.float64) for s in table.of([split_words(t) for t in texts])])
    with np.errstate(invalid="ignore", divide="ignore"):
        return -sums[:, :-1] / np.where(sums[:, -1:] > 0, sums[:, -1:], np.nan)


def _least_hashes(texts: DataFrame, count: int) -> DataFrame:
    """The ``count`` least hashes of each ``lang``, numbered as ``drawn``.

    Hashes are counted by range first, so that only the ranges that hold the least ones
    are put in order: a language with most of the texts does not end up in one task.
    """
    texts = texts.withColumn("range", F.shiftright("hash", 52))
    lower = F.sum("count").over(Window.partitionBy("lang").orderBy("range")) - F.col("count")
    needed = texts.groupBy("lang", "range").count().withColumn("lower", lower).where(F.col("lower") < count)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    return (texts.join(needed.select("lang", "range"), ["lang", "range"], "left_semi").drop("range")
            .withColumn("drawn", place).where(F.col("drawn") <= count))


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Fit on a bounded sample: ``texts_per_language`` distinct whole texts of each ``lang``, drawn by hash.

    Nine tenths are counted; the rest set the rejection limits.  Rows without
    text or ``lang`` are left out.  If no row is left, the model has no languages.
    """
    known = labelled.where("text is not null and lang is not null").select("lang", F.xxhash64("text").alias("hash"), "text")
    drawn = _least_hashes(known.select("lang", "hash").distinct(), texts_per_language)
    sample = known.join(F.broadcast(drawn), ["lang", "hash"]).select("text", "lang", "drawn").distinct()

    def count(frames):
        for frame in frames:
            for text, lang, drawn in zip(frame["text"], frame["lang"], frame["drawn"]):
                if drawn % 10:
                    bare = [w.strip(_MARKS).lower() for w in split_words(text)]
                    found, times = np.unique([w for w in bare if any(map(str.isalpha, w))], return_counts=True)
                    yield _frame(lang=lang, word=found, times=times, held=None)
                else:
                    yield _frame(lang=[lang], word=None, times=[0], held=[text])

    rows = (sample.mapInPandas(count, "lang string, word string, times long, held string")
            .groupBy("lang", "word", "held").agg(F.sum("times").alias("times")).collect())
    words: dict[str, dict[str, int]] = {}
    for row in rows:
        if row.word is not None:
            words.setdefault(row.lang, {})[row.word] = row.times
    if not words:
        return Model([], [], [], np.zeros(0, np.float32))
    model = fit(words)
    held = [r for r in rows if r.held is not None and r.lang in words]
    if held:
        rates = cross_entropies(WordScores(model.rate, len(words) + 1), [r.held for r in held])
        for number, language in enumerate(model.languages):
            own = rates[[r.lang == language for r in held], number]
            if np.isfinite(own).any():
                model.limits[number] = MARGIN * np.nanmax(own)
    return model


def _frame(**columns):
    import pandas as pd

    return pd.DataFrame(columns)


def identify(text: Column, model: Model, spark) -> Column:
    """Struct ``lang_pred``, ``score``, ``cross_entropy``, ``rejected`` of a text column.

    ``lang_pred`` is a learned language, or ``und`` (score 0, rejected) for a null
    text or one without a letter, and for every text if the model has no languages;
    ties go to the first language by name.
    ``score`` is the winner's share of probability at the length-normalised
    cross-entropies of ten characters.
    """
    source = spark.sparkContext.broadcast(model)
    held: dict[str, WordScores] = {}

    @F.arrow_udf("struct<lang_pred:string,score:double,cross_entropy:double,rejected:boolean>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = source.value
        table = held.setdefault("table", WordScores(model.rate, len(model.languages) + 1))
        for batch in batches:
            found = []
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                rates = (cross_entropies(table, part.to_pylist()) if model.languages
                         else np.full((len(part), 1), np.nan))
                for rate in rates:
                    if np.isnan(rate[0]):
                        found.append(("und", 0.0, None, True))
                        continue
                    best = int(np.argmin(rate))
                    found.append((model.languages[best], float(1 / np.exp(10 * (rate[best] - rate)).sum()),
                                  float(rate[best]), bool(rate[best] > model.limits[best])))
            columns = [pa.array(c, t) for c, t in zip(
                zip(*found), (pa.string(), pa.float64(), pa.float64(), pa.bool_()))]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score", "cross_entropy", "rejected"])

    return run(text)
