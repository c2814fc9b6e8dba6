"""Packs documents into as few training sequences as possible, by best fit in rounds.

Each task packs its own documents and emits the sequences that are nearly full. The
others become items themselves: they are shuffled into ever fewer groups, and each round
puts them together by best fit, until one group is left or nothing fits any more.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import each_text, read_table, stored
from .packing import Sequences, first_id, sequence_pieces
from .tokens import packed as id_bytes
from .tokens import text_encoder

#: Bytes of token ids that a task gathers before it packs them.
HELD = 8 << 20
#: Underfull sequences in one group of a later round.
GROUP = 4096
#: Each round has its own range of sequence ids; so many fit.
ROUNDS = 7


def best_fit(items: list[tuple[int, list]], size: int) -> list[tuple[int, list]]:
    """Puts items, each a length and its pieces, into bins of ``size``; returns the room left and the pieces of each.

    The longest come first, and each goes where it leaves the least room. The rooms in
    use are bits of one number, so the smallest that fits is found at once.
    """
    bins: list[list] = [[] for _ in range(size + 1)]
    rooms = 0
    for length, pieces in sorted(items, key=lambda x: -x[0]):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = bins[room].pop()
            if not bins[room]:
                rooms ^= 1 << room
            target += pieces
        else:
            room, target = size, list(pieces)
        bins[room - length].append(target)
        rooms |= 1 << (room - length)
    return [(room, pieces) for room, found in enumerate(bins) for pieces in found]


def pack_tightly(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", size: int = 1024,
                 end_id: int = 2, nearly_full: float = 0.99) -> DataFrame:
    """Training sequences of at most ``size`` tokens: ``sequence_id``, ``tokens`` and ``pieces``.

    A document's ids are those of its whole text, then ``end_id``; null counts as empty.
    Only a document longer than ``size`` is cut: all its pieces but the first are full.
    Each entry of ``pieces`` names the document, the ids before the piece (``start``), the
    ``length``, the ``offset`` in the sequence and the document's length. Repeated rows and
    null ids are packed like any other; no rows give no sequences. Other columns are not
    read. A sequence goes on to the next round while it holds less than ``nearly_full`` of
    its tokens, so a round moves only what the rounds before it couldn't fill.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = (f"sequence_id long, tokens array<int>, pieces array<struct<doc_id: {id_type}, start: long, length: long, "
              "offset: long, doc_tokens: long>>, open boolean")
    end, most_room = id_bytes([end_id]), size - int(nearly_full * size)

    def emit(items: list, out: Sequences) -> Iterator[pa.RecordBatch]:
        for room, pieces in best_fit(items, size):
            out.add(pieces, is_open=room > most_room)
            if len(out.rows) >= 500:
                yield out.batch()
        if out.rows:
            yield out.batch()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out, items, held = text_encoder(tokenizer_path), None, [], 0
        for batch in batches:
            out = out or Sequences(batch.column(0).type, first_id(0))
            for doc, text in zip(batch.column(0).to_pylist(), each_text(batch.column(1)), strict=True):
                ids = encode(text or b"") + end
                total, start = len(ids) // 4, 0
                while start < total:
                    stop = start + ((total - start - 1) % size + 1)
                    items.append((stop - start, [(doc, start, total, ids[4 * start:4 * stop])]))
                    start = stop
                held += len(ids)
                if held >= HELD:
                    yield from emit(items, out)
                    items, held = [], 0
        if items:
            yield from emit(items, out)

    def merge(series: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out, items = None, []
            for batch in batches:
                out = out or Sequences(batch.schema.field("pieces").type.value_type.field("doc_id").type, first_id(series))
                for tokens, pieces in zip(batch.column("tokens"), batch.column("pieces").to_pylist(), strict=True):
                    ids = tokens.values.to_numpy().astype("<u4").tobytes()
                    items.append((len(ids) // 4, [(p["doc_id"], p["start"], p["doc_tokens"], ids[4 * p["offset"]:4 * (p["offset"] + p["length"])])
                                                  for p in pieces]))
            if items:
                yield from emit(items, out)
        return run

    packed = stored(rows.mapInArrow(pack, schema), "packed")
    full, left = packed.where("not open"), packed.where("open")
    count = left.count()
    for series in range(1, ROUNDS + 1):
        groups = 1 + count // GROUP
        merged = stored(left.repartition(groups, "sequence_id").mapInArrow(merge(series), schema), "packed")
        full, left = full.unionByName(merged.where("not open")), merged.where("open")
        before, count = count, left.count()
        if groups == 1 or count > 0.95 * before:
            break
    return full.unionByName(left).drop("open")


def byte_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tightly_packed_documents(spark: SparkSession, source_dir: str, size: int = 1024) -> DataFrame:
    """Every piece of every document in the packed sequences."""
    pieces = sequence_pieces(pack_tightly(read_table(spark, source_dir, "documents"), byte_tokenizer(), size=size))
    number = F.expr(f"(start + {size - 1}) div {size}").cast("int")
    return pieces.select("doc_id", number.alias("piece"), "start", "length", "ids_crc32", "sequence_id", "offset")
