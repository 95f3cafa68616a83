"""Token ids of whole texts, one table lookup per word.

White space never enters a token of the word tokenizers used here, so a text's
ids are the ids of its words in a row.  Each Python worker keeps a bounded table
of the words it has met; an emptied table only costs time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_KEPT = 400_000
_MARKS = ".,;:!?|$%&#*()[]{}\"-_/=+@~^`\\"


class WordIds(dict):
    """Word to its token ids as little-endian 32-bit numbers."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._bytes_as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._runs: dict[str, bytes] = {"": b""}

    def __missing__(self, word: str) -> bytes:
        if len(self) > WORDS_KEPT:
            self.clear()
            self._runs = {"": b""}
        # A plain word is a run of letters between runs of marks, each a token run of its own.
        # Lower case can add a mark that splits the run (İ).
        letters = word.strip(_MARKS)
        if letters.isalpha() and max(letters) < "ɐ" and letters.lower().isalpha() and "<|" not in word:
            at = word.index(letters)
            ids = (self._run(word[:at], False) + self._run(letters.lower(), True)
                   + self._run(word[at + len(letters):], False))
        else:
            ids = self._encoded(word)
        self[word] = ids
        return ids

    def _run(self, run: str, letters: bool) -> bytes:
        ids = self._runs.get(run)
        if ids is None:
            if letters:
                spelled = run if run.isascii() else self._bytes_as_letters.pre_tokenize_str(run)[0][0]
                ids = np.array([t.id for t in self._tokenizer.model.tokenize(spelled)], "<u4").tobytes()
            else:
                ids = self._encoded(run)
            self._runs[run] = ids
        return ids

    def _encoded(self, word: str) -> bytes:
        return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def text(self, text: str | None) -> bytes:
        words = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


_TABLES: dict[int, WordIds] = {}


def _word_ids(tokenizer_json: str) -> WordIds:
    """This worker's table for one tokenizer, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _TABLES:
        _TABLES.clear()
        _TABLES[key] = WordIds(tokenizer_json)
    return _TABLES[key]


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token ids of every document and an end id, cut into pieces of at most ``capacity``.

    Reads ``doc_id`` and ``text`` (null text: empty, so only the end id); returns
    ``doc_id``, ``piece`` (from 0), ``start`` (ids before it) and ``ids`` (binary,
    little-endian 32-bit).  Repeated rows give repeated pieces.
    """
    spark = docs.sparkSession
    source = spark.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_ids(source.value)
        end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, piece, start, ids = [], [], [], []
                for row, text in enumerate(part.column("text")):
                    whole = table.text(text.as_py()) + end
                    for number, first in enumerate(range(0, len(whole), step)):
                        rows.append(row)
                        piece.append(number)
                        start.append(first // 4)
                        ids.append(whole[first:first + step])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "ids"])

    return (docs.select(F.col("doc_id"), F.col("text"))
            .mapInArrow(encode, f"doc_id {id_type}, piece int, start long, ids binary"))
