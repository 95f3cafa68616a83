"""SentencePiece encoding and decoding through a table of distinct marked words.

The model writes each space as a marker, and no piece holds a marker after
another character.  A text therefore falls apart into marked words (a run of
markers and what follows it) that are segmented independently: each distinct one
is segmented once, and a text's ids are joined from the table by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_KEPT = 400_000
MARK = "▁"


def crossing_pieces(model: bytes) -> list[str]:
    """Pieces in which a marker follows another character; the word table needs a model without any."""
    import sentencepiece

    model_of = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (model_of.id_to_piece(i) for i in range(model_of.get_piece_size()))
    return [p for p in pieces if re.search(f"[^{MARK}]{MARK}", p)]


class MarkedWords(dict):
    """Marked word, without its first marker, to (ids as 32-bit numbers, decoded text)."""

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._mark = [self._model.piece_to_id(MARK)]
        self.end = np.array([self._model.eos_id()], "<i4").tobytes()

    def __missing__(self, word: str) -> tuple[bytes, str]:
        if len(self) > WORDS_KEPT:
            self.clear()
        # The model puts the first marker back itself, except before an empty text.
        ids = self._model.encode(word) if word else self._mark
        found = self[word] = np.array(ids, "<i4").tobytes(), self._model.decode(ids)
        return found

    def text(self, text: str | None) -> tuple[bytes, str]:
        """Ids with the end id, and what they decode to."""
        if not text:
            return self.end, ""
        text = text.replace(MARK, " ")
        if text[0] == " " or "  " in text:
            words = [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ")
        ids, decoded = zip(*map(self.__getitem__, words))
        return b"".join(ids) + self.end, " ".join(decoded)


_TABLES: dict[int, MarkedWords] = {}


def _marked_words(model: bytes) -> MarkedWords:
    """This worker's table for one model, kept between tasks."""
    key = hash(model)
    if key not in _TABLES:
        _TABLES.clear()
        _TABLES[key] = MarkedWords(model)
    return _TABLES[key]


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` (array, end id last) and ``decoded`` text of every whole text.

    ``model`` is a serialized SentencePiece model.  Only ``doc_id`` and ``text``
    are read.  A null or empty text is its end id alone and decodes to the empty
    text; each repeated row is returned; an empty table gives an empty result.
    """
    if crossing := crossing_pieces(model):
        raise ValueError(f"pieces of this model cross white space: {crossing[:5]}")
    source = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _marked_words(source.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                both = [table.text(t.as_py()) for t in part.column("text")]
                ends = np.cumsum([0] + [len(ids) // 4 for ids, _ in both])
                values = np.frombuffer(b"".join(ids for ids, _ in both), "<i4")
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)),
                     pa.array([text for _, text in both], pa.string())], ["doc_id", "ids", "decoded"])

    return (docs.select(F.col("doc_id"), F.col("text"))
            .mapInArrow(run, f"doc_id {id_type}, ids array<int>, decoded string"))
