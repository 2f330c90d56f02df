"""Pack the tokens of documents into training sequences without padding.

Sequences come in several lengths, all powers of two. A document's whole windows of the
greatest length stand alone. What is left of it goes to the shortest tier that holds it.
Every tier is packed into windows of its own length, the longest first; the gap behind a
piece is filled with the largest pieces of shorter tiers that fit, and the last bit of it
by cutting one more piece. So only a few documents are cut where they needn't be, and every
window is full.

Each task packs the documents that it reads, a buffer at a time; nothing is shuffled.
"""

from __future__ import annotations

import base64
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession

from halyard.llm.batches import slices
from halyard.session import ship_code

WINDOW = 2048
SHORTEST = 256
STEP_TOKENS = 1 << 16
BUFFER_TOKENS = 1 << 21
END_ID = 1

# How byte-level vocabularies of this family cut a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.list_(pa.int32())), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("step_id", pa.int64())])


def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """Byte-level BPE from a rank file; the marker of a text's end is one id, next after the ranks."""
    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


class Piece(NamedTuple):
    """Tokens of one document, from ``start`` on."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def tier(length: int, window: int = WINDOW, shortest: int = SHORTEST) -> int:
    """The shortest sequence length that holds ``length`` tokens."""
    return min(window, max(shortest, 1 << (length - 1).bit_length()))


class Packer:
    """Collects pieces and puts them into full windows. ``loose`` has the pieces shorter than a window, by length."""

    def __init__(self, window: int = WINDOW, shortest: int = SHORTEST) -> None:
        self.window, self.shortest = window, shortest
        self.full: list[list[Piece]] = []
        self.loose: list[tuple[int, int, Piece]] = []
        self.held = self.added = 0

    def _put(self, piece: Piece) -> None:
        self.added += 1
        insort(self.loose, (len(piece.ids), self.added, piece))

    def add(self, piece: Piece) -> None:
        self.held += len(piece.ids)
        while len(piece.ids) >= self.window:
            whole, piece = piece.cut(self.window)
            self.full.append([whole])
        if len(piece.ids):
            self._put(piece)

    def _fill(self, gap: int) -> list[Piece]:
        """Loose pieces with ``gap`` tokens together, or all there are."""
        out = []
        while gap and self.loose:
            fits = bisect_right(self.loose, gap, key=lambda x: x[0])
            if fits:
                piece = self.loose.pop(fits - 1)[2]
            else:
                piece, rest = self.loose.pop(0)[2].cut(gap)
                self._put(rest)
            out.append(piece)
            gap -= len(piece.ids)
        return out

    def pack(self, last: bool) -> list[list[Piece]]:
        """Full sequences of all that is held. What doesn't fill a window waits, or at the ``last`` call goes into ever shorter ones."""
        out, self.full = self.full, []
        total = sum(n for n, _, _ in self.loose)
        while self.loose:
            size = tier(self.loose[-1][0], self.window, self.shortest)
            if size > total:
                if not last:
                    break
                size = 1 << (total.bit_length() - 1)
            total -= size
            largest = self.loose.pop()[2]
            if len(largest.ids) > size:
                largest, rest = largest.cut(size)
                self._put(rest)
            out.append([largest, *self._fill(size - len(largest.ids))])
        self.held = total
        return out


def balanced_steps(sizes: np.ndarray, step_tokens: int = STEP_TOKENS) -> np.ndarray:
    """A training step for each sequence: one length a step, about ``step_tokens`` tokens, dealt so that steps differ by one sequence at most."""
    steps, used = np.empty(len(sizes), dtype=np.int64), 0
    for size in np.unique(sizes)[::-1]:
        rows = np.flatnonzero(sizes == size)
        n = -(-len(rows) * int(size) // step_tokens)
        steps[rows] = used + np.arange(len(rows)) % n
        used += n
    return steps


def _rows(sequences: list[list[Piece]], first_sequence: int, first_step: int) -> pa.RecordBatch:
    steps = balanced_steps(np.array([sum(len(p.ids) for p in s) for s in sequences]))
    pieces = [p for s in sequences for p in s]
    counts = np.array([len(s) for s in sequences])
    lengths = np.array([len(p.ids) for p in pieces], dtype=np.int64)
    before = np.cumsum(lengths) - lengths
    starts = np.repeat(before[np.cumsum(counts) - counts], counts)
    ids = np.concatenate([p.ids for p in pieces]).astype("<i4", copy=False)
    return pa.record_batch([
        pa.array([p.doc_id for p in pieces], pa.int64()), pa.array([p.start for p in pieces], pa.int64()), pa.array(lengths),
        pa.ListArray.from_arrays(pa.array(np.r_[before, lengths.sum()].astype(np.int32)), pa.array(ids)),
        pa.array([zlib.crc32(p.ids) for p in pieces], pa.int64()), pa.array([p.doc_tokens for p in pieces], pa.int64()),
        pa.array(np.repeat(first_sequence + np.arange(len(sequences)), counts)), pa.array(before - starts),
        pa.array(np.repeat(first_step + steps, counts))], schema=PIECES)


def _packed(rank_name: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = load_encoding(SparkFiles.get(rank_name)), Packer()
        # Each task numbers its own sequences and steps; a task that runs again reads the same rows and gives the same numbers.
        sequence = step = TaskContext.get().partitionId() << 33

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, step
            sequences = packer.pack(last)
            if sequences:
                out = _rows(sequences, sequence, step)
                sequence, step = sequence + len(sequences), pc.max(out.column("step_id")).as_py() + 1
                yield out

        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                packer.add(Piece(doc_id, 0, ids, len(ids)))
                if packer.held >= BUFFER_TOKENS:
                    yield from packed(last=False)
        yield from packed(last=True)
    return run


def pack_documents(spark: SparkSession, docs: DataFrame, rank_file: str, end_id: int = END_ID) -> DataFrame:
    """Every document's token ids, each followed by ``end_id``, in pieces that fill sequences of up to WINDOW tokens.

    Returns one row per piece: doc_id, start (tokens of the document before it), length,
    ids, ids_crc32 (checksum of the ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id, offset (tokens of the sequence before it) and step_id, which groups
    sequences of one length into training steps of about equal size. Every sequence is full:
    its length is WINDOW, or a smaller power of two. Lengths below SHORTEST occur only among
    the last sequences of a task.

    Null and empty texts have the end id only. Repeated rows are packed as often as they
    occur. Very long texts are cut into whole windows. An empty table gives an empty result;
    other columns are ignored. The rank file is read on the driver's machine and sent to the
    workers by Spark.
    """
    ship_code(spark)
    spark.sparkContext.addFile(rank_file)
    columns = "doc_id long, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long, step_id long"
    return docs.select("doc_id", "text").mapInArrow(_packed(rank_file.rpartition("/")[2], end_id), columns)
