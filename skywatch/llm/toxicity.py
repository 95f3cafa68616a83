"""Toxicity of texts by a subsequence string kernel and a support vector machine.

Two words are alike if they share subsequences of three characters; a gap is
allowed and weakens the match, so ``id-iot`` or ``idxiot`` still resembles
``idiot``.  The machine works on Nystroem features: kernel values with landmark
words.  As the kernel is a product of subsequence weights, the trained machine
folds into one weight per subsequence, which rates a word in one pass.

Labels hold for whole texts.  Training takes words that occur in toxic texts almost
alone as positives and words found mostly in clean texts as negatives.  A text is then judged by its two
worst words: how much each of them counts is fitted to the labels, so one odd word in a
clean text weighs less than two insults.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywatch.llm.wordscores import WordScores
from skywatch.session import materialize

DECAY = 0.6                                     # weight of each character a subsequence spans beyond three
SPAN = 7
LANDMARKS = 72                                  # of each of three kinds
TEXTS = 6_000                                   # labelled texts drawn for training
WORST = 2                                       # words a text is judged by
FIRST_WORDS = 6_000                             # clean words the machine starts with
_LETTERS = 48
_STEPS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]
_MARKS = ".,;:!?|\"()[]{}'#$%&*@~^_=+-/\\<>`"
_SPELLED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")


def split_words(text: str | None) -> list[str]:
    """Words of a text; letters set apart one by one (``i d i o t``) count as one word."""
    text = (text or "").replace("\n", " ")
    words = text.split(" ")
    spelled = _SPELLED.findall(text)
    return words + [s.replace(" ", "") for s in spelled] if spelled else words


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character classes (0 between words) of each word between marks of its start and end, and its length."""
    bare = ["\x01" + w.strip(_MARKS).lower().replace("\0", " ") + "\x02" for w in words]
    text = "\0" + "".join([w + "\0" * SPAN for w in bare])
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes == 0, 0, codes % (_LETTERS - 1) + 1), np.array([len(w) for w in bare])


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each gap pattern, the subsequence starting at every position (0: none) and its weight."""
    padded = np.concatenate([codes, np.zeros(SPAN, codes.dtype)])
    n = len(codes)
    for a, b in _STEPS:
        second, third = padded[a:a + n], padded[b:b + n]
        key = (codes * _LETTERS + second) * _LETTERS + third
        yield np.where((codes > 0) & (second > 0) & (third > 0), key, 0), DECAY ** (b - 2)


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Length a word's subsequence weights have if none repeats."""
    squares = sum(np.maximum(lengths - b, 0) * DECAY ** (2 * (b - 2)) for _, b in _STEPS)
    return np.sqrt(np.maximum(squares, 1.0))


def kernel(words: list[str], weights: np.ndarray, row: np.ndarray | None = None) -> np.ndarray:
    """Products of each word's subsequence weights with the columns of ``weights``.

    ``row`` tells which row of ``weights`` belongs to a subsequence, if not all have one.
    """
    codes, lengths = _codes(words)
    total = np.zeros((len(codes), *weights.shape[1:]), np.float32)
    for key, weight in _subsequences(codes):
        total += np.float32(weight) * weights[key if row is None else row[key]]
    starts = np.concatenate([[0], np.cumsum(lengths + SPAN)[:-1]]) + 1
    starts[0] = 0
    sums = np.add.reduceat(total, starts)
    return sums / _norms(lengths).reshape(-1, *[1] * (weights.ndim - 1)).astype(np.float32)


def spread(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One column of subsequence weights per word, scaled by its norm, with rows for the subsequences that occur.

    Also returns the row of every subsequence; row 0 is empty and stands for all others.
    """
    codes, lengths = _codes(words)
    word = np.repeat(np.arange(len(words)), lengths + SPAN)
    word = np.append(0, word)[:len(codes)]
    found = [(key, word, np.full(len(key), weight)) for key, weight in _subsequences(codes)]
    keys, owners, weights = (np.concatenate(part) for part in zip(*found))
    occurring = np.unique(np.append(keys, 0))
    row = np.zeros(_LETTERS ** 3, np.int32)
    row[occurring] = np.arange(len(occurring))
    out = np.zeros((len(occurring), len(words)), np.float32)
    np.add.at(out, (row[keys], owners), weights)
    out[0] = 0
    return out / _norms(lengths).astype(np.float32), row


@dataclass
class Model:
    """Subsequence weights and offset of the machine; what each of a text's worst words adds to its log odds."""

    weights: np.ndarray
    offset: float
    shares: tuple[float, ...] = (1.0,) + (0.0,) * (WORST - 1)
    start: float = 0.0

    def rate(self, words: list[str]) -> np.ndarray:
        return (kernel(words, self.weights) + self.offset).reshape(-1, 1)


def _machine(features: np.ndarray, labels: np.ndarray, importance: np.ndarray, penalty: float = 1e-5):
    """Linear support vector machine with squared hinge loss, by Newton steps on the violators."""
    x = np.column_stack([features, np.ones(len(features), np.float32)]).astype(np.float32, copy=False)
    beta = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    for _ in range(30):
        wrong = labels * (x @ beta.astype(np.float32)) < 1
        square, target = ridge.copy(), np.zeros(len(beta))
        for part in np.array_split(np.flatnonzero(wrong), len(x) // 4096 + 1):
            rows = x[part].astype(np.float64)
            weighted = rows * importance[part, None]
            square += weighted.T @ rows
            target += weighted.T @ labels[part]
        new = np.linalg.solve(square, target)
        if np.allclose(new, beta, atol=1e-6):
            break
        beta = new
    return beta[:-1], beta[-1]


def disguised(word: str) -> list[str]:
    """The word with a foreign character inside, and with one in every gap."""
    middle = len(word) // 2
    return [word[:middle] + "*" + word[middle:], "-".join(word)] if len(word) < 11 else []


def least_texts(toxic_share: float, words: int) -> int:
    """Texts a word must occur in, all toxic, before chance no longer explains even one such word."""
    if not 0 < toxic_share < 1:
        return 3
    return max(3, math.ceil(math.log(0.5 / max(words, 1)) / math.log(toxic_share)))


def fit(toxic: dict[str, int], clean: dict[str, int]) -> Model:
    """Train on toxic and on clean words, with the number of texts that each occurs in.

    Landmarks are the commonest toxic words, others spread over all toxic words,
    and the clean words that a first machine takes for toxic.
    """
    if not toxic or not clean:
        return Model(np.zeros(_LETTERS ** 3, np.float32), 0.0)
    common = sorted(toxic, key=lambda w: (-toxic[w], w))
    toxic = {v: toxic[w] for w in reversed(common) for v in (*disguised(w), w)}
    common = [*common, *(v for v in toxic if v not in set(common))]
    times, clean_times = np.sqrt([toxic[w] for w in common]), np.sqrt(list(clean.values()))
    clean = list(clean)
    even = np.unique(np.linspace(0, len(common) - 1, LANDMARKS).astype(int))
    chosen = common[:LANDMARKS] + [common[i] for i in even]
    likely = clean[:LANDMARKS]
    for _ in range(2):
        model = _fit_on_landmarks(common, times / times.sum(), clean, 2 * clean_times / clean_times.sum(),
                                   list(dict.fromkeys(chosen + likely)))
        likely = [clean[i] for i in np.argsort(-_rated(clean, model), kind="stable")[:LANDMARKS]]
    return model


def _rated(words: list[str], model: Model) -> np.ndarray:
    return np.concatenate([model.rate(words[i:i + 5000])[:, 0] for i in range(0, len(words), 5000)])


def _fit_on_landmarks(toxic: list[str], importance: np.ndarray, clean: list[str], clean_importance: np.ndarray,
                      landmarks: list[str]) -> Model:
    """The machine on Nystroem features of the landmarks, trained on all clean words.

    Words beyond their margin have no part in the solution.  So it is found on some clean
    words first, and those of all others that violate it join until none does.
    """
    basis, row = spread(landmarks)
    within = kernel(landmarks, basis, row)
    values, vectors = np.linalg.eigh((within + within.T) / 2)
    strong = values > 1e-4 * values.max()
    project = (vectors[:, strong] / np.sqrt(values[strong])).astype(np.float32)
    features = lambda words: np.concatenate([kernel(words[i:i + 1000], basis, row) @ project for i in range(0, len(words), 1000)])
    held, joined = features(toxic), np.zeros(len(clean), bool)
    new = np.arange(min(FIRST_WORDS, len(clean)))
    while True:
        joined[new] = True
        held = np.concatenate([held, features([clean[i] for i in new])])
        importance = np.concatenate([importance, clean_importance[new]])
        labels = np.r_[np.ones(len(toxic)), -np.ones(len(held) - len(toxic))]
        beta, offset = _machine(held, labels, importance)
        model = Model((basis @ (project @ beta)).astype(np.float32)[row], float(offset))
        new = np.flatnonzero((_rated(clean, model) > -1 + 1e-3) & ~joined)
        if not len(new):
            return model


def margins(table: WordScores, texts: list[str | None]) -> np.ndarray:
    """Margins of each text's worst words, the worst first; 0 stands for words that are clean or missing."""
    out = np.zeros((len(texts), WORST))
    for row, found in zip(out, table.of([split_words(t) for t in texts])):
        worst = np.unique(found)[::-1][:WORST]                       # a repeated word counts once
        row[:len(worst)] = np.maximum(worst, 0)
    return out


def draw_labelled(docs: DataFrame, labels: DataFrame, texts: int = TEXTS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``texts`` distinct labelled texts, drawn by their hash.

    A text that several documents share is drawn once, with the label that most of
    them have (toxic if as many have either).  Only numbers are joined and sorted;
    the texts are looked up for the drawn ones.
    """
    hashed = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("hash"), "text")
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = (hashed.select("doc_id", "hash").join(known, "doc_id")
             .groupBy("hash").agg(F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
             .orderBy("hash").limit(texts))
    return hashed.join(F.broadcast(drawn), ["doc_id", "hash"]).select("text", "toxic").distinct()


def train(labelled: DataFrame) -> Model:
    """Train on ``text`` and ``toxic`` (0/1) of a bounded sample, as ``draw_labelled`` gives it.

    Rows without text or label are left out, and copies of a text count once, with
    the label that most of them have.  Without any toxic or any clean word, every
    text gets the share of toxic texts as its score.
    """
    spark = labelled.sparkSession
    sample = (labelled.where("text is not null and toxic is not null")
              .groupBy("text").agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic")))

    def count(frames):
        import pandas as pd

        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                found = sorted({w.strip(_MARKS).lower() for w in split_words(text)})
                yield pd.DataFrame({"word": found, "toxic": toxic})

    sample = materialize(sample, "labelled")
    words = materialize(sample.mapInPandas(count, "word string, toxic int").where(F.length("word") > 2)
                        .groupBy("word").agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")), "words")
    least = least_texts(sample.agg(F.avg("toxic")).first()[0] or 0.0, words.count())
    # A label may be wrong, so one text in twenty may disagree; a word of one text says nothing about either kind.
    toxic = words.where((20 * (F.col("texts") - F.col("toxic")) <= F.col("texts")) & (F.col("toxic") >= least))
    clean = words.where("2 * toxic < texts and texts > 1").orderBy(F.xxhash64("word"), "word")
    counted = lambda words: dict(zip(*(c.to_pylist() for c in words.select("word", "texts").toArrow().columns)))
    model = fit(counted(toxic), counted(clean))
    rated = sample.select("toxic", worst_margins(F.col("text"), model, spark).alias("margins")).toPandas()
    return calibrate(model, np.array(rated["margins"].tolist()).reshape(-1, WORST), rated["toxic"].to_numpy())


def calibrate(model: Model, margins: np.ndarray, toxic: np.ndarray) -> Model:
    """Fit the probability of a label to the margins, by Newton steps of a logistic regression."""
    x = np.column_stack([margins, np.ones(len(margins))])
    beta = np.append(model.shares, 0.0)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(beta))
        step = np.linalg.solve(slope, x.T @ (toxic - p) - 1e-2 * beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    model.shares, model.start = tuple(np.maximum(beta[:-1], 0).tolist()), float(beta[-1])
    return model


def worst_margins(text: Column, model: Model, spark) -> Column:
    """The machine's margins for the worst words of a text; null texts count as empty."""
    source = spark.sparkContext.broadcast(model)
    held: dict[str, WordScores] = {}

    @F.arrow_udf("array<double>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = held.setdefault("table", WordScores(source.value.rate, 1))
        for batch in batches:
            rows = np.concatenate([margins(table, batch.slice(at, 512).to_pylist()) for at in range(0, len(batch), 512)])
            yield pa.array(rows.tolist(), pa.list_(pa.float64()))

    return run(text)


def score(text: Column, model: Model, spark) -> Column:
    """Probability from 0 to 1 that a text is toxic; a null or empty text has no toxic word."""
    found = worst_margins(text, model, spark)
    odds = F.aggregate(F.zip_with(found, F.array(*map(F.lit, model.shares)), lambda m, share: m * share),
                       F.lit(model.start), lambda total, part: total + part)
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), odds))))
