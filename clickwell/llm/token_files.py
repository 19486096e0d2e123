"""Token ids on disk as compressed byte planes.

The ids of all documents, in ascending ``doc_id`` order, form one long
sequence. It is stored in blocks of a fixed number of ids: a block's ids are
transposed, so that all first bytes come together, then all second bytes and
so on, and each plane is compressed by itself with zstandard. High bytes vary
little and nearly vanish. Blocks are rows of a Parquet table, which is
committed as a whole and readable from any split; every row also indexes the
documents of its block.
"""

from __future__ import annotations

import zlib

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from clickwell.llm.word_encoder import default_tokenizer, groups_by_size, text_rows, word_encoder
from clickwell.session import run_dir

BLOCKS = ("part int, block long, n_ids int, planes array<binary>, "
          "doc_ids array<long>, ordinals array<long>, lengths array<int>")


def to_planes(ids: bytes) -> list[bytes]:
    """Compressed byte planes of little-endian unsigned 32-bit ids."""
    import zstandard

    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(ids[byte::4]) for byte in range(4)]


def from_planes(planes: list[bytes], n_ids: int) -> bytes:
    """The ids that ``to_planes`` was given."""
    import zstandard

    expand = zstandard.ZstdDecompressor().decompress
    ids = bytearray(4 * n_ids)
    for byte, plane in enumerate(planes):
        ids[byte::4] = expand(plane)
    return bytes(ids)


def write_token_blocks(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 2,
                       block_ids: int = 1 << 16) -> None:
    """Write the ids of all documents, each followed by ``end_id``, to ``path``.

    Documents are range-partitioned and sorted by ``doc_id`` (repeated ids, which
    share a partition, by a hash of the text, null ids first); each partition writes its own blocks.
    Null text counts as empty. Other columns are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def blocks(batches):
        import pyarrow as pa

        encoder, part = word_encoder(tokenizer_file), TaskContext.get().partitionId()
        buffer, index, number, ordinal = bytearray(), [], 0, 0
        names = [field.split()[0] for field in BLOCKS.split(", ")]
        types = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32())]

        def block():
            row = (part, number, len(buffer) // 4, to_planes(bytes(buffer)), *map(list, zip(*index, strict=True)))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for group in groups_by_size(text_rows(batches, "doc_id", "text")):
            for (doc_id, _), ids in zip(group, encoder.encode(text for _, text in group), strict=True):
                ids, at = ids + end, 0
                while at < len(ids):
                    piece = ids[at:at + 4 * block_ids - len(buffer)]
                    buffer += piece
                    index.append((doc_id, ordinal, len(piece) // 4))
                    at += len(piece)
                    if len(buffer) == 4 * block_ids:
                        yield block()
                        buffer, index, number = bytearray(), [], number + 1
                ordinal += 1
        if buffer:
            yield block()

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(blocks, BLOCKS).write.option(
        "compression", "none").parquet(path)


@F.pandas_udf(LongType())
def joined_crc32(lengths, crcs):
    """CRC-32 of the ids of consecutive pieces, from each piece's own CRC-32.

    A CRC is affine in its start value, so going on from a checksum over a
    piece equals going on over as many zero bytes, corrected by two terms."""
    import pandas as pd

    def join(lengths, crcs):
        total = int(crcs[0])
        for n, crc in zip(lengths[1:], crcs[1:], strict=True):
            zeros = bytes(4 * int(n))
            total = zlib.crc32(zeros, total) ^ zlib.crc32(zeros) ^ int(crc)
        return total

    return pd.Series([join(n, c) for n, c in zip(lengths, crcs, strict=True)], dtype="int64")


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32``, computed from the stored ids.

    Blocks are decoded where they are read, in any order; documents that span
    blocks are joined from their pieces. An empty table gives no rows."""

    def pieces(batches):
        import pyarrow as pa

        for batch in batches:
            for row in batch.to_pylist():
                ids, at, rows = from_planes(row["planes"], row["n_ids"]), 0, []
                for doc_id, ordinal, n in zip(row["doc_ids"], row["ordinals"], row["lengths"], strict=True):
                    rows.append((row["part"], ordinal, doc_id, row["block"], at, n, zlib.crc32(memoryview(ids)[4 * at:4 * (at + n)])))
                    at += n
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                                 ["part", "ordinal", "doc_id", "block", "at", "n", "crc"])

    stored = spark.read.schema(BLOCKS).parquet(path)
    # One row per written partition, so this ordered sum is small.
    by_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("ids"), F.max(F.when(F.col("block") == 0, F.col("n_ids"))).alias("block_ids"))
    parts = parts.select("part", "block_ids", F.coalesce(F.sum("ids").over(by_part), F.lit(0)).alias("ids_before"))
    found = stored.mapInArrow(pieces, "part long, ordinal long, doc_id long, block long, at long, n long, crc long")
    joined = found.groupBy("part", "ordinal").agg(
        F.first("doc_id").alias("doc_id"), F.sum("n").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("block", "at", "n", "crc"))).alias("pieces"))
    start = F.col("ids_before") + F.col("pieces")[0]["block"] * F.col("block_ids") + F.col("pieces")[0]["at"]
    return joined.join(F.broadcast(parts), "part").select(
        "doc_id", start.alias("start"), "n_tokens",
        joined_crc32(F.col("pieces.n"), F.col("pieces.crc")).alias("ids_crc32"))


def stored_token_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token files in the shared work folder, and
    describe every document from what the files hold."""
    path = f"{run_dir(spark, 'token-files')}/blocks"
    write_token_blocks(spark.read.parquet(f"{data_dir}/documents.parquet"), path, default_tokenizer())
    return read_token_documents(spark, path)
