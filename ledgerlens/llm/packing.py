"""Packs documents into training sequences of a fixed length.

Each task keeps a fixed number of open windows. A piece goes where it leaves the least
room; if it fits nowhere, the fullest window is emitted. The windows still open at the end
of each task are few. They are gathered in groups and joined end to end.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import each_text, read_table, stored
from .tokens import packed as id_bytes
from .tokens import text_encoder


class Windows:
    """A fixed number of open windows; each is the room left and the pieces in it."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.open = size, most, []

    def place(self, piece: tuple, length: int) -> list | None:
        """Puts a piece into the window where it fits best; returns the window that had to go, if any."""
        fitting = [w for w in self.open if w[0] >= length]
        out = None
        if fitting:
            best = min(fitting, key=lambda w: w[0])
        else:
            if len(self.open) >= self.most:
                out = min(self.open, key=lambda w: w[0])
                self.open.remove(out)
            self.open.append(best := [self.size, []])
        best[0] -= length
        best[1].append(piece)
        if best[0] == 0 and out is None:
            self.open.remove(best)
            return best[1]
        return out[1] if out else None


class Sequences:
    """Gathers sequences and turns them into Arrow batches. A piece is (id, start, doc_tokens, ids as bytes)."""

    def __init__(self, id_type: pa.DataType, first: int):
        self.id_type, self.next, self.rows, self.left = id_type, first, [], []

    def add(self, pieces: list[tuple], is_open: bool = False) -> None:
        self.rows.append((self.next, pieces, is_open))
        self.next += 1

    def batch(self) -> pa.RecordBatch:
        tokens = [b"".join(p[3] for p in pieces) for _, pieces, _ in self.rows]
        ends = np.cumsum([0, *(len(t) // 4 for t in tokens)], dtype=np.int32)
        flat = [p for _, pieces, _ in self.rows for p in pieces]
        lengths = np.array([len(p[3]) // 4 for p in flat], np.int64)
        piece_ends = np.cumsum([0, *(len(pieces) for _, pieces, _ in self.rows)], dtype=np.int32)
        before = np.concatenate(([0], np.cumsum(lengths)))
        offsets = before[:-1] - np.repeat(before[piece_ends[:-1]], np.diff(piece_ends))
        fields = [pa.array([p[0] for p in flat], self.id_type), pa.array([p[1] for p in flat], pa.int64()),
                  pa.array(lengths), pa.array(offsets), pa.array([p[2] for p in flat], pa.int64())]
        pieces = pa.StructArray.from_arrays(fields, ["doc_id", "start", "length", "offset", "doc_tokens"])
        out = pa.RecordBatch.from_arrays([
            pa.array([r[0] for r in self.rows], pa.int64()),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(tokens), np.int32))),
            pa.ListArray.from_arrays(pa.array(piece_ends), pieces),
            pa.array([r[2] for r in self.rows], pa.bool_()),
        ], ["sequence_id", "tokens", "pieces", "open"])
        self.rows = []
        return out


def first_id(series: int) -> int:
    """Ids of one task's sequences start here; no other task of any series reaches them."""
    return (series << 60) | (TaskContext.get().partitionId() << 32)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = 2048, end_id: int = 1, open_windows: int = 64) -> DataFrame:
    """Training sequences of at most ``size`` tokens: ``sequence_id``, ``tokens`` and ``pieces``.

    A document's ids are those of its whole text, then ``end_id``; null counts as empty.
    A document longer than ``size`` fills whole sequences first, and only its rest is
    placed among others. Each entry of ``pieces`` names the document, its ids before the
    piece (``start``), the ``length``, the ``offset`` in the sequence and the document's
    length. Each id of each row lies in one piece, also for repeated rows and null ids;
    no rows give no sequences. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = (f"sequence_id long, tokens array<int>, pieces array<struct<doc_id: {id_type}, start: long, length: long, "
              "offset: long, doc_tokens: long>>, open boolean")
    end = id_bytes([end_id])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, windows, out = text_encoder(tokenizer_path), Windows(size, open_windows), None
        for batch in batches:
            out = out or Sequences(batch.column(0).type, first_id(0))
            for doc, text in zip(batch.column(0).to_pylist(), each_text(batch.column(1)), strict=True):
                ids = encode(text or b"") + end
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = (doc, start, total, ids[4 * start:4 * (start + size)])
                    if done := windows.place(piece, len(piece[3]) // 4):
                        out.add(done)
                        if len(out.rows) >= 500:
                            yield out.batch()
        for _, pieces in windows.open:
            out.add(pieces, is_open=True)
        if out and out.rows:
            yield out.batch()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, window, room = None, [], size
        for batch in batches:
            out = out or Sequences(batch.schema.field("pieces").type.value_type.field("doc_id").type, first_id(1))
            for tokens, pieces in zip(batch.column("tokens"), batch.column("pieces").to_pylist(), strict=True):
                ids = tokens.values.to_numpy().astype("<u4").tobytes()
                for p in pieces:
                    own, start = ids[4 * p["offset"]:4 * (p["offset"] + p["length"])], p["start"]
                    while own:
                        window.append((p["doc_id"], start, p["doc_tokens"], own[:4 * room]))
                        start, room, own = start + room, room - len(own[:4 * room]) // 4, own[4 * room:]
                        if not room:
                            out.add(window)
                            window, room = [], size
            if out.rows:
                yield out.batch()
        if window:
            out.add(window)
            yield out.batch()

    packed = stored(rows.mapInArrow(pack, schema), "packed")
    left = packed.where("open")
    groups = 1 + left.count() // 4096
    joined = left.repartition(groups, "sequence_id").sortWithinPartitions("sequence_id").mapInArrow(join, schema)
    return packed.where("not open").unionByName(joined).drop("open")


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of packed sequences, with the CRC-32 of its ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, pieces = batch.column(1), batch.column(2)
            ids = tokens.flatten().to_numpy().astype("<u4").tobytes()
            flat, sizes = pieces.flatten(), np.diff(pieces.offsets.to_numpy())
            length = flat.field("length").to_numpy()
            ends = 4 * np.cumsum(length)
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends - 4 * length, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([
                flat.field("doc_id"), flat.field("start"), flat.field("length"), pa.array(crc, pa.int64()), flat.field("doc_tokens"),
                pa.array(np.repeat(batch.column(0).to_numpy(), sizes)), flat.field("offset"),
            ], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    id_type = sequences.schema["pieces"].dataType.elementType["doc_id"].dataType.simpleString()
    return sequences.select("sequence_id", "tokens", "pieces").mapInArrow(
        run, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def word_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every document in the packed sequences."""
    return sequence_pieces(pack_documents(read_table(spark, source_dir, "documents"), word_tokenizer()))
