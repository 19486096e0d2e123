"""Repeated passages against a brute-force version, on made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from clickwell.llm.repeated_passages import drop_repeated_passages, from_planes, to_planes

DOCUMENTS = "doc_id long, text string"


def expected(rows, width):
    """Kept words of each row, found by comparing every window of words."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    order = [(doc_id is not None, doc_id) for doc_id, _ in rows]
    first = {}
    for rank, text in zip(order, words, strict=True):
        for at in range(len(text) - width + 1):
            window = tuple(text[at:at + width])
            first[window] = min(first.get(window, rank), rank)
    kept = []
    for (doc_id, _), rank, text in zip(rows, order, words, strict=True):
        gone = {at + k for at in range(len(text) - width + 1) if first[tuple(text[at:at + width])] < rank for k in range(width)}
        kept.append((doc_id, len(text), len(gone), " ".join(word for at, word in enumerate(text) if at not in gone)))
    return sorted(kept, key=str)


def found(spark, rows, width, **options):
    documents = spark.createDataFrame(rows, DOCUMENTS).withColumns({name: F.lit("extra") for name in ("block", "windows", "order_id", "bucket")})
    return sorted((tuple(r) for r in drop_repeated_passages(documents.repartition(3), width, **options).collect()), key=str)


@pytest.mark.parametrize("block_mb", [4, 0.002])
def test_all_shared_passages_go_from_later_documents(spark, block_mb):
    rng = random.Random(5)
    shared = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(3, 30))] for _ in range(12)]
    rows = []
    for doc_id in range(150):
        text = []
        for _ in range(rng.randint(0, 6)):
            text += rng.choice(shared) if rng.random() < 0.6 else [rng.choice("xyz") + str(rng.randint(0, 40)) for _ in range(rng.randint(1, 20))]
        rows.append((doc_id * 7 - 100, rng.choice([" ", "\n", "\t "]).join(text)))
    assert found(spark, rows, 5, block_mb=block_mb) == expected(rows, 5)


def test_odd_rows(spark):
    copy = " ".join(f"w{k}" for k in range(40))
    rows = [(1, None), (2, ""), (3, " \n"), (4, copy), (4, copy), (5, copy + " x tail"), (None, "w30 " + copy), (9, "É Ünï " * 30_000), (10, "x" * 100_000),
            (11, "very very " * 20), (12, "very very " * 20), *[(k, copy) for k in range(100, 160)]]
    assert found(spark, rows, 13) == expected(rows, 13)
    assert found(spark, rows, 13, block_mb=0.001) == expected(rows, 13)
    assert drop_repeated_passages(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_number_planes_round_trip():
    import numpy as np

    numbers = np.sort(np.random.default_rng(1).integers(0, 1 << 64, 1000, dtype="uint64"))
    assert (from_planes(to_planes(numbers)) == numbers).all()
    assert len(from_planes(to_planes(numbers[:0]))) == 0
