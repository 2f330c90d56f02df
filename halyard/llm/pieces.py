"""Encode texts to SentencePiece ids and decode them, by a table of distinct chunks.

In the models this serves, no piece goes on past a whitespace marker. A text therefore
falls into marked words (a marker and what follows up to the next) that are segmented
independently. Each worker keeps a table of the words that it has met: a distinct word
goes through the library once, and a text is put together from table entries in the
order of its words. The table is emptied when it reaches a fixed number of characters,
so memory stays bounded and no data is shuffled.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.batches import slices
from halyard.session import ship_code

MARK = "▁"
CHUNK = re.compile(f"{MARK}+[^{MARK}]*")
TABLE_CHARS = 20_000_000


class ChunkTable:
    """Ids (as bytes of int32) of every distinct marked word met so far, by the word without its first marker."""

    def __init__(self, model_file: str, limit: int = TABLE_CHARS) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if crossing := next((p for p in pieces if re.search(f"[^{MARK}]{MARK}", p)), None):
            raise ValueError(f"piece {crossing!r} crosses a whitespace marker; its texts can't be cut into words")
        self.surfaces = [self._surface(i, p) for i, p in enumerate(pieces)]
        self.limit, self.size = limit, 0
        self.ids: dict[str, bytes] = {}
        self.end = array("i", [self.model.eos_id()]).tobytes()

    def _surface(self, i: int, piece: str) -> bytes:
        """What a piece stands for in a text: its letters, one byte, or nothing."""
        if self.model.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.model.is_control(i) else piece.replace(MARK, " ").encode()

    def _add(self, words: list[str]) -> None:
        # The library puts a marker before what it encodes; of an empty word it makes nothing.
        for word, ids in zip(words, self.model.encode(words, num_threads=1)):
            self.ids[word] = array("i", ids or [self.model.piece_to_id(MARK)]).tobytes()
            self.size += len(word) + 16

    def encode(self, text: str) -> bytes:
        """The ids of a text, with the end id."""
        if not text:
            return self.end
        if MARK in text or "  " in text or text[0] == " ":
            words = [c[1:] for c in CHUNK.findall(MARK + text.replace(" ", MARK))]
        else:
            words = text.split(" ")
        if self.size > self.limit:
            self.ids, self.size = {}, 0
        found = list(map(self.ids.get, words))
        if None in found:
            self._add(list({w for w, ids in zip(words, found) if ids is None}))
            found = map(self.ids.__getitem__, words)
        return b"".join(found) + self.end

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for, without the marker put before it."""
        whole = b"".join(map(self.surfaces.__getitem__, memoryview(ids).cast("i").tolist()))
        return whole[1:].decode("utf-8", "replace")


def _encoder(model_name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(SparkFiles.get(model_name))
        for batch in slices(batches, "text"):
            ids = [table.encode(t or "") for t in batch.column("text").to_pylist()]
            texts = [table.decode(x) for x in ids]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), values), pa.array(texts, pa.string())],
                                  ["doc_id", "ids", "decoded"])
    return run


def encode_documents(spark: SparkSession, docs: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of every whole text, with an end id, and the text they decode to.

    Returns doc_id, ids (array of int) and decoded. Null and empty texts have the end id
    only. Repeated rows come back as often as they came; other columns are ignored. The
    model file is read on the driver's machine and sent to the workers by Spark.
    """
    ship_code(spark)
    spark.sparkContext.addFile(model_file)
    return docs.select("doc_id", "text").mapInArrow(
        _encoder(os.path.basename(model_file)), "doc_id long, ids array<int>, decoded string")


def encoding_digests(spark: SparkSession, docs: DataFrame, model_file: str) -> DataFrame:
    """Number of ids per document, with digests of the ids and of the decoded text."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encode_documents(spark, docs, model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
