"""Packing documents into fixed-size training windows with little padding.

Best-fit decreasing: a document longer than a window is first cut into full
windows; what remains of every document is placed, longest first, into the
open window that it fills most tightly. A segment tree over the remaining
capacities finds that window in logarithmic time.
"""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.llm.word_encoder import default_tokenizer, groups_by_size, text_rows, word_encoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Windows with room left, found by remaining capacity.

    Leaf ``r`` of the tree stands for the windows with exactly ``r`` free
    places; an inner node tells whether any window is open below it."""

    def __init__(self, size: int):
        self.size = size
        self.leaves = 1 << size.bit_length()
        self.open = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]
        self.count = 0

    def _mark(self, free: int, is_open: int) -> None:
        node = free + self.leaves
        while node and self.open[node] != is_open:
            self.open[node] = is_open
            node >>= 1
            if not is_open and (self.open[2 * node] or self.open[2 * node + 1]):
                break

    def _tightest(self, length: int) -> int | None:
        """The smallest capacity of an open window that is ``length`` or more."""
        node = length + self.leaves
        if self.open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece of 1 to ``size`` ids into a window; returns (window, offset)."""
        free = self._tightest(length)
        if free is None:
            window, free = self.count, self.size
            self.count += 1
        else:
            window = self.windows[free].pop()
            if not self.windows[free]:
                self._mark(free, 0)
        left = free - length
        if left:
            if not self.windows[left]:
                self._mark(left, 1)
            self.windows[left].append(window)
        return window, self.size - free


def pack_documents(documents: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1,
                   held_mb: int = 96) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.

    A sequence's pieces, in the order of ``offset``, are its content without
    gaps; shorter sequences are padded by the reader. Every document ends with
    ``end_id``. Documents are packed where they lie: a scan partition, or each
    ``held_mb`` of its ids, is packed by itself, so no text is shuffled and
    memory is bounded; only the last few windows of such a group have much
    padding.

    Null text counts as empty and gives one piece with the end id. Null and
    repeated ``doc_id`` values are kept as they are, each row being a document
    of its own. Other columns are ignored. An empty table gives no rows.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        import pyarrow as pa

        encoder = word_encoder(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 33
        names = [field.split()[0] for field in PIECES.split(", ")]
        types = [pa.binary() if name == "ids" else pa.int64() for name in names]

        def table(rows):
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        def packed(rest):
            nonlocal sequence
            rest.sort(key=lambda piece: -len(piece[2]))
            windows = OpenWindows(window)
            for at in range(0, len(rest), 20_000):
                rows = []
                for doc_id, start, ids, total in rest[at:at + 20_000]:
                    place, offset = windows.place(len(ids) // 4)
                    rows.append((doc_id, start, len(ids) // 4, ids, total, sequence + place, offset))
                yield table(rows)
            sequence += windows.count

        rest, held = [], 0
        for group in groups_by_size(text_rows(batches, "doc_id", "text")):
            full = []
            for (doc_id, _), ids in zip(group, encoder.encode(text for _, text in group), strict=True):
                ids += end
                total = len(ids) // 4
                whole = total // window * window
                for start in range(0, whole, window):
                    full.append((doc_id, start, window, ids[4 * start:4 * (start + window)], total, sequence, 0))
                    sequence += 1
                if whole < total:
                    rest.append((doc_id, whole, ids[4 * whole:], total))
                    held += len(rest[-1][2]) + 200
            if full:
                yield table(full)
            if held > held_mb << 20:
                yield from packed(rest)
                rest, held = [], 0
        if rest:
            yield from packed(rest)

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 ids, each piece with the
    CRC-32 of its ids in place of the ids."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
