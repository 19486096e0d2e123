"""Removing passages that an earlier document already holds.

Documents are dealt into blocks, which are ranges of ``doc_id``. Every block
sends fingerprints of its word windows to be compared with those of all other
blocks, and learns which of them recur from an earlier one. From these
confirmed passages it compiles Aho-Corasick automata and streams its documents
through them, which locates every occurrence word by word.
"""

from __future__ import annotations

import math
from itertools import chain, compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Passages that one automaton holds at most; each takes about 2 KB.
PASSAGES_PER_AUTOMATON = 100_000
#: Symbols that spell a word number inside an automaton.
SYMBOLS = 256
CHECKED = "bucket int, block int, windows binary, checks binary"


class Words:
    """The words of a block's texts in one row, as numbers and as hashes."""

    def __init__(self, texts):
        import numpy as np
        import xxhash

        # bytes.split() cuts at ASCII white space, which is what separates words here.
        self.texts = [text.split() for text in texts]
        distinct = list(set().union(*self.texts))
        number = dict(zip(distinct, range(len(distinct)), strict=True))
        lengths = np.array([len(words) for words in self.texts], dtype="int64")
        self.starts = np.cumsum(lengths) - lengths
        self.numbers = np.fromiter(map(number.__getitem__, chain.from_iterable(self.texts)), "int64", int(lengths.sum()))
        self.hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in distinct], dtype="uint64")[self.numbers]
        self.text_of = np.repeat(np.arange(len(lengths)), lengths)

    def windows(self, width: int):
        """Start, 64-bit fingerprint and independent check byte of every run of
        ``width`` words in one text, sorted by fingerprint, then start."""
        import numpy as np

        n = max(0, len(self.hashes) - width + 1)
        mixed, summed = np.zeros(n, dtype="uint64"), np.zeros(n, dtype="uint64")
        for place in range(width):
            word = self.hashes[place:place + n]
            mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            summed = summed * np.uint64(0xD1342543DE82EF95) + word
        whole = np.flatnonzero(self.text_of[:n] == self.text_of[width - 1:])
        starts = whole[np.argsort(mixed[whole], kind="stable")]
        return starts, mixed[starts], (summed[starts] >> np.uint64(56)).astype("uint8")

    def spelled(self, starts, width: int) -> tuple[str, int]:
        """All words as symbols of a small alphabet, and the symbols per word. A
        word's first symbol is marked, so matches begin at words. Words outside the
        passages at ``starts`` share one spelling, which keeps the others short."""
        import numpy as np

        uses = sum(np.bincount(self.numbers[starts + place], minlength=int(self.numbers.max()) + 1) for place in range(width))
        spelling = np.where(uses > 0, np.cumsum(uses > 0), 0)[self.numbers]
        each = max(1, math.ceil(math.log(int((uses > 0).sum()) + 1, SYMBOLS)))
        symbols = np.stack([spelling // SYMBOLS ** place % SYMBOLS for place in range(each)], axis=1).astype("<u2")
        symbols[:, 0] += SYMBOLS
        return symbols.tobytes().decode("utf-16-le"), each


def _first_of_runs(values):
    """Where a sorted array changes its value, its start included."""
    import numpy as np

    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, dtype="int64")


def to_planes(sorted_numbers) -> bytes:
    """Sorted 64-bit numbers as differences, all lowest bytes first: the high bytes are mostly zero and compress away."""
    import numpy as np

    return np.diff(sorted_numbers, prepend=np.uint64(0)).view("uint8").reshape(-1, 8).T.tobytes()


def from_planes(planes: bytes):
    """The numbers that ``to_planes`` was given."""
    import numpy as np

    return np.cumsum(np.ascontiguousarray(np.frombuffer(planes, dtype="uint8").reshape(8, -1).T).view("uint64").ravel(), dtype="uint64")


def _sent_windows(width: int, buckets: int):
    """For ``applyInArrow``: a block's distinct windows, one row per bucket of fingerprints."""

    def send(key, table):
        import numpy as np
        import pyarrow as pa

        _, prints, checks = Words(table["text"].to_pylist()).windows(width)
        first = _first_of_runs(prints)
        prints, checks = prints[first], checks[first]
        bucket = ((prints >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype("int32")
        at = _first_of_runs(bucket)
        spans = list(zip(at.tolist(), [*at[1:].tolist(), len(bucket)], strict=True)) if len(at) else []
        return pa.table({
            "bucket": pa.array(bucket[at], pa.int32()), "block": pa.array([key[0].as_py()] * len(at), pa.int32()),
            "windows": pa.array([to_planes(prints[a:b]) for a, b in spans], pa.binary()),
            "checks": pa.array([checks[a:b].tobytes() for a, b in spans], pa.binary())})

    return send


def _windows_of_earlier_blocks(key, table):
    """For ``applyInArrow``: which windows of a bucket each block shares with an earlier block."""
    import numpy as np
    import pyarrow as pa

    table = table.sort_by("block")
    blocks, parts = table["block"].to_numpy(), [from_planes(planes) for planes in table["windows"].to_pylist()]
    prints = np.concatenate(parts)
    checks = np.frombuffer(b"".join(table["checks"].to_pylist()), dtype="uint8")
    row = np.repeat(np.arange(len(parts)), [len(part) for part in parts])
    order = np.argsort(prints, kind="stable")
    first = _first_of_runs(prints[order])
    owner = np.repeat(order[first], np.diff(np.append(first, len(order))))
    repeats = order[(owner != order) & (checks[owner] == checks[order])]
    repeats.sort()
    known = [prints[repeats[a:b]] for a, b in zip(*(np.searchsorted(row[repeats], np.arange(len(parts)), side) for side in ("left", "right")), strict=True)]
    found = [(block, to_planes(windows)) for block, windows in zip(blocks.tolist(), known, strict=True) if len(windows)]
    return pa.table({"block": pa.array([block for block, _ in found], pa.int32()), "windows": pa.array([windows for _, windows in found], pa.binary())})


def _passages(words: Words, ranks, width: int, known):
    """Start of each distinct passage to look for, and the lowest rank of a
    document that holds it: -1 if a document of an earlier block does."""
    import numpy as np

    starts, prints, _ = words.windows(width)
    first = _first_of_runs(prints)
    if not len(first):
        return first, first
    rank = ranks[words.text_of[starts]]
    lowest, highest = np.minimum.reduceat(rank, first), np.maximum.reduceat(rank, first)
    earlier = np.isin(prints[first], known)
    wanted = earlier | (lowest != highest)
    return starts[first][wanted], np.where(earlier, -1, lowest)[wanted]


def _without_repeats(width: int):
    """For a cogrouped ``applyInArrow``: a block's texts without the passages
    that a document with a smaller id holds too."""

    def clean(texts, repeated):
        import ahocorasick
        import numpy as np
        import pyarrow as pa

        known = np.concatenate([np.zeros(0, dtype="uint64"), *map(from_planes, repeated["windows"].to_pylist())])
        words = Words(texts["text"].to_pylist())
        ranks = np.unique(texts["order_id"].to_numpy(), return_inverse=True)[1]
        starts, holders = _passages(words, ranks, width, known)
        spelled, each = words.spelled(starts, width) if len(starts) else ("", 1)
        edges = np.zeros(len(words.numbers) + 1, dtype="int64")
        for at in range(0, len(starts), PASSAGES_PER_AUTOMATON):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for start, holder in zip(starts[at:at + PASSAGES_PER_AUTOMATON].tolist(), holders[at:at + PASSAGES_PER_AUTOMATON].tolist(), strict=True):
                automaton.add_word(spelled[each * start:each * (start + width)], holder)
            automaton.make_automaton()
            ends, holder = np.array(list(automaton.iter(spelled)), dtype="int64").reshape(-1, 2).T
            first, last = ends // each - width + 1, ends // each
            repeat = (words.text_of[first] == words.text_of[last]) & (holder < ranks[words.text_of[last]])
            edges += np.bincount(first[repeat], minlength=len(edges)) - np.bincount(last[repeat] + 1, minlength=len(edges))
        kept = np.cumsum(edges[:-1]) == 0
        left = [b" ".join(compress(text, kept[start:start + len(text)].tolist())) for text, start in zip(words.texts, words.starts.tolist(), strict=True)]
        n_words = np.array([len(text) for text in words.texts], dtype="int64")
        n_removed = np.bincount(words.text_of[~kept], minlength=len(n_words)).astype("int64")
        return pa.table({"doc_id": texts["doc_id"], "n_words": n_words, "n_removed": n_removed, "text": pa.array(left, pa.binary()).cast(pa.string())})

    return clean


def _block_of(boundaries) -> Column:
    """Number of the range of ids that ``order_id`` falls into."""
    import pandas as pd

    @F.pandas_udf("int")
    def find(ids):
        return pd.Series(boundaries.searchsorted(ids.to_numpy(), side="right").astype("int32"))

    return find("order_id")


def drop_repeated_passages(documents: DataFrame, width: int = 13, block_mb: float = 4, samples_per_block: int = 16) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the kept words,
    joined by single spaces) of every row.

    A word goes if a run of ``width`` words that covers it also occurs in a
    document with a smaller ``doc_id``, judged on the texts as they came in.
    Texts are shuffled once. Blocks hold about ``block_mb`` of text, and more in
    large tables, so that a row of fingerprints stays worth sending. Windows of
    different blocks count as equal by 72 bits of fingerprint.

    Null text has no words. Null ids come before all others. Rows with equal
    ids don't repeat each other, and stay in one block. Other columns are
    ignored. An empty table gives no rows.
    """
    import numpy as np

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("order_id"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = F.octet_length("text") + F.lit(64)
    total = texts.agg(F.sum(size)).first()[0] or 1
    blocks = math.ceil(total / (max(block_mb, math.sqrt(total / 1e9)) * 1e6))
    drawn = F.pmod(F.xxhash64("order_id"), F.lit(1 << 31)) * F.lit(float(total)) < size * F.lit(float(blocks * samples_per_block * (1 << 31)))
    sample = np.sort(np.array([row.order_id for row in texts.where(drawn).select("order_id").collect()], dtype="int64"))
    boundaries = np.unique(sample[np.linspace(0, len(sample), blocks + 1).astype(int)[1:-1]]) if len(sample) else sample

    dealt = texts.withColumn("block", _block_of(boundaries)).repartition(blocks, "block")
    sent = dealt.groupBy("block").applyInArrow(_sent_windows(width, max(1, blocks // 4)), CHECKED)
    repeated = sent.groupBy("bucket").applyInArrow(_windows_of_earlier_blocks, "block int, windows binary")
    return dealt.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(
        _without_repeats(width), "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of 13 words or more that an earlier one holds."""
    kept = drop_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
