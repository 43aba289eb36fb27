"""Binary token files: one concatenated id array with Elias-Fano document boundaries.

A token file is a Parquet folder of blocks in ascending document order.  A
block holds about ``block_tokens`` ids as one little-endian array, its
documents' ids, and where each document ends.  The ends grow from document
to document, so they are kept in Elias-Fano form: the low bits of each end
packed side by side, the high bits as a bit vector in which the i-th one
stands at (high bits + i).  That takes about 2 + log2(ids / documents) bits
a document instead of 64, and sampled positions of the ones give any single
boundary without decoding the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.sources import map_batches, read_documents
from skyfold.llm.tokens import text_encoder, tokenizer_file
from skyfold.session import run_dir

#: Every so many ones of the high bit vector, one position is kept for ``select``.
SAMPLE = 64

BLOCK_SCHEMA = (
    "part int, seq int, doc_ids array<bigint>, n_ids bigint, id_bytes int, ids binary, "
    "low_bits int, low binary, high binary, samples binary"
)


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of ``n`` numbers in near-minimal space."""

    n: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        if not n:
            return cls(0, 0, b"", b"", b"")
        width = max(0, int(values[-1] // n).bit_length() - 1)
        low = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
        high[ones] = 1
        return cls(
            n,
            width,
            np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            ones[::SAMPLE].astype("<u4").tobytes(),
        )

    def decode(self) -> np.ndarray:
        """All numbers."""
        if not self.n:
            return np.zeros(0, dtype=np.int64)
        bits = np.unpackbits(np.frombuffer(self.high, dtype=np.uint8), bitorder="little")
        high = np.flatnonzero(bits)[: self.n] - np.arange(self.n)
        return (high << self.low_bits) + self._low(0, self.n)

    def select(self, i: int) -> int:
        """The i-th number, reading only the bits from the nearest sampled one on."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(np.frombuffer(self.samples, dtype="<u4")[i // SAMPLE])
        left, byte = i % SAMPLE, at // 8
        word = self.high[byte] >> (at % 8) << (at % 8)
        while word.bit_count() <= left:
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        one = 8 * byte + (word & -word).bit_length() - 1
        return ((one - i) << self.low_bits) + int(self._low(i, i + 1)[0])

    def _low(self, start: int, stop: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(stop - start, dtype=np.int64)
        first, last = start * self.low_bits, stop * self.low_bits
        raw = np.frombuffer(self.low[first // 8 : -(-last // 8)], dtype=np.uint8)
        bits = np.unpackbits(raw, bitorder="little")[first % 8 : first % 8 + last - first]
        return bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))


def _blocks(content: str, end_id: int, block_tokens: int):
    """Encode a partition's documents, in order, into blocks."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(content)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        part, seq = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        pieces: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(p) // encoder.width for p in pieces])
            ef = EliasFano.encode(ends)
            row = {
                "part": part, "seq": seq, "doc_ids": doc_ids, "n_ids": int(ends[-1]), "id_bytes": encoder.width,
                "ids": b"".join(pieces), "low_bits": ef.low_bits, "low": ef.low, "high": ef.high, "samples": ef.samples,
            }
            types = {"part": pa.int32(), "seq": pa.int32(), "doc_ids": pa.list_(pa.int64()), "id_bytes": pa.int32(), "low_bits": pa.int32()}
            return pa.RecordBatch.from_arrays([pa.array([v], type=types.get(k)) for k, v in row.items()], names=list(row))

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    pieces.append(ids + end)
                    size += len(ids) // encoder.width + 1
                    if size >= block_tokens:
                        yield block()
                        seq, doc_ids, pieces, size = seq + 1, [], [], 0
        if pieces:
            yield block()

    return encode


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    block_tokens: int = 1 << 18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write every document's token ids, each followed by ``end_id``, in ascending id order.

    Null ids come first and documents with one id follow in text order; a
    null text is empty and leaves only the end id.  An empty table writes an
    empty file set.  ``tokenizer`` is the path of a tokenizer file.
    """
    ordered = (
        documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    map_batches(ordered, _blocks(tokenizer_file(tokenizer), end_id, block_tokens), BLOCK_SCHEMA).write.parquet(path)


def _documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            doc_ids = row["doc_ids"].values
            ef = EliasFano(len(doc_ids), *(row[c].as_py() for c in ("low_bits", "low", "high", "samples")))
            ends = ef.decode()
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(row["ids"].as_buffer(), dtype=f"<u{row['id_bytes'].as_py()}").astype("<u4")
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            n = len(doc_ids)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, row["part"].as_py(), dtype=np.int32)),
                    pa.array(np.full(n, row["seq"].as_py(), dtype=np.int32)),
                    doc_ids, pa.array(starts), pa.array(ends - starts), pa.array(crcs, type=pa.int64()),
                ],
                names=["part", "seq", "doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token file: where its ids start over all files, how many they are, and their checksum.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit
    numbers.  The running total adds up blocks within a part, then parts.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", "seq", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("block_start", F.coalesce(F.sum("n_ids").over(within), F.lit(0))).join(parts, "part")
    rows = map_batches(
        blocks, _documents_of, "part int, seq int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return rows.join(offsets, ["part", "seq"]).select(
        "doc_id", (F.col("start") + F.col("block_start") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token files of all documents and return their index as read back."""
    path = run_dir(spark, "token-files")
    write_token_files(read_documents(spark, source_dir), path)
    return read_token_index(spark, path)
