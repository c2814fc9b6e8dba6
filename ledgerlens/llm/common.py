"""What the corpus operators share: tables, intermediate results, samples and word hashes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir

#: Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

#: Bytes hashed at once; a longer text goes block by block, so memory stays bounded.
BLOCK = 1 << 18

#: Bytes of rows in one Arrow batch.
BATCH_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def bound_batches(spark: SparkSession) -> None:
    """Limits what Spark hands to Python at once to ``BATCH_BYTES``, for the rest of the session.

    By default a batch of long texts takes 64 MB, and several copies of it outside the heap of every executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path for this run alone, in storage that every executor reaches."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read back: computed once, and safe if executors are lost."""
    bound_batches(df.sparkSession)
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_remainder(key: Column, folds: int) -> Column:
    """The CRC-32 of a key's text modulo ``folds``: a split that never changes as data grows."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, bound: int, by: str) -> DataFrame:
    """About ``bound`` rows of each value of ``by`` (all, where there are fewer), chosen by the hash of ``key``."""
    shares = {r[by]: min(1.0, bound / r["count"]) for r in rows.groupBy(by).count().collect()}
    if all(s == 1.0 for s in shares.values()):
        return rows
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col(by)]
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20))


def each_text(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of an Arrow column in UTF-8; only a few of them are Python objects at a time."""
    for at in range(0, len(column), 256):
        yield from column.slice(at, 256).cast(pa.binary()).to_pylist()


def rows_where(docs: DataFrame, text_col: str, judge: Callable[[], Callable[[bytes | None], bool]]) -> DataFrame:
    """The rows of ``docs`` whose text is judged true, all columns unchanged. Only texts go to Python, and only booleans come back.

    ``judge`` is called once in every task and returns the function that judges its texts.
    """
    @F.arrow_udf("boolean")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keeps = judge()
        for batch in batches:
            yield pa.array([keeps(text) for text in each_text(batch)], pa.bool_())

    bound_batches(docs.sparkSession)
    return docs.where(judged(F.col(text_col)))


def blocks(data: bytes, size: int = BLOCK) -> Iterator[bytes]:
    """Pieces of at most ``size`` bytes, cut at spaces; only a word longer than that is cut inside."""
    start = 0
    while len(data) - start > size:
        cut = data.rfind(b" ", start + 1, start + size)
        cut = cut if cut > 0 else start + size
        yield data[start:cut]
        start = cut
    yield data[start:]


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(BLOCK + 1, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    return h ^ (h >> np.uint64(31))


class Substrings:
    """Hashes of any substrings of one block of bytes, from running sums of a polynomial hash."""

    def __init__(self, block: bytes):
        self.bytes = np.frombuffer(block, np.uint8)
        self.sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((self.bytes + np.uint64(1)) * _powers()[0][:len(block)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers()[1][starts])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the stretches without spaces."""
        edge = np.flatnonzero(np.diff(np.concatenate(([0], (self.bytes != 32).view(np.int8), [0]))))
        return edge[::2], edge[1::2]


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash for each word of a UTF-8 text, in order; case of A-Z and punctuation don't count."""
    parts = []
    for block in blocks((text or b"").translate(WORD_BYTES)):
        s = Substrings(block)
        parts.append(s.hashes(*s.words()))
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text that has words is one shingle."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words[i:len(words) - size + 1 + i]
    return mix(out)
