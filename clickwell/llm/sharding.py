"""Sharding a corpus into parts of near equal size by sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie together.
A sample that favours long documents in proportion to their size gives
quantile boundaries; they cut the order into ranges of similar size, ranges
that turn out overfull (a text with very many copies) are subdivided, and the
running total of sizes over all ranges decides each document's shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.session import materialize


def _range_of(boundaries) -> Column:
    """Number of the range that the column ``key`` falls into."""
    import pandas as pd

    @F.pandas_udf("int")
    def find(key):
        return pd.Series(boundaries.searchsorted(key.to_numpy(), side="right").astype("int32"))

    return find("key")


def shard_documents(documents: DataFrame, shards: int = 40, ranges_per_shard: int = 8,
                    rows_per_range: int = 200_000, samples_per_range: int = 16) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (position in
    the shard) of every row.

    ``size`` is the text's UTF-8 bytes plus 16. Shards differ in total size by
    about one document. Copies of a text share a shard unless a boundary falls
    among them or they fill more than two ranges. Only ids, sizes and hashes
    are shuffled. The number of ranges grows with the table, and so does the
    sample, by ``samples_per_range`` longs each.

    Null text has no bytes. Null and repeated ``doc_id`` values are ordinary
    rows. Other columns are ignored. An empty table gives no rows.
    """
    import numpy as np

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"))
    rows = materialize(rows.withColumn("tie", F.xxhash64("doc_id", "key", F.lit("tie"))))
    n_rows, n_bytes = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    n_ranges = max(shards * ranges_per_shard, math.ceil(n_rows / rows_per_range))

    # A row is drawn with a chance proportional to its size.
    drawn = F.pmod("tie", F.lit(1 << 31)) * F.lit(float(n_bytes)) < F.col("size") * F.lit(float(n_ranges * samples_per_range * (1 << 31)))
    sample = np.sort(np.array([row.key for row in rows.where(drawn).select("key").collect()], dtype="int64"))
    boundaries = np.unique(sample[np.linspace(0, len(sample), n_ranges + 1).astype(int)[1:-1]]) if len(sample) else sample
    ranged = rows.withColumn("range", _range_of(boundaries))

    # Both tables below have a few rows for each range.
    fair_bytes, fair_rows = max(1, n_bytes // n_ranges), max(1, n_rows // n_ranges)
    overfull = F.greatest(F.sum("size") / F.lit(fair_bytes), F.count("*") / F.lit(max(fair_rows, 1000)))
    pieces = ranged.groupBy("range").agg(F.when(overfull > 2, F.ceil(overfull)).otherwise(1).alias("pieces"))
    divided = materialize(ranged.join(F.broadcast(pieces), "range").withColumn("piece", F.pmod("tie", F.col("pieces"))).drop("pieces"))
    in_order = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    before = divided.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "range", "piece", F.coalesce(F.sum("bytes").over(in_order), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(in_order), F.lit(0)).alias("rows_before"))

    within = Window.partitionBy("range", "piece").orderBy("key", "tie")
    placed = divided.withColumn("upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "position", F.row_number().over(within)).join(F.broadcast(before), ["range", "piece"])
    middle = 2 * (F.col("bytes_before") + F.col("upto")) - F.col("size")
    placed = materialize(placed.select(
        "doc_id", "size", "text_crc32", F.floor(middle * F.lit(float(shards) / max(1, 2 * n_bytes))).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("position") - 1).alias("place")))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
