"""Replay-safe sinks for ``foreachBatch``.

A micro-batch can run twice: after a failure, Spark replays the last batch
with the same id. Every sink here makes a replayed batch a no-op:

* ``batch_table_output``: each batch has a folder of its own, which a replay
  overwrites. Tables with one row per key store what each batch adds (counts,
  or its newest rows), so a batch costs its own size; readers combine the
  batches of each key with one aggregation.
* ``SeenMessages``: lets every message through once, however late its copies come.
* ``LedgerTable``: exactly-once delivery of rows. Executors write the batch
  into a staging partition named by the batch id (overwritten on replay);
  one ledger row (ledger id, batch id) then publishes it. Readers see only
  published batches, and a batch already in the ledger is skipped.
* ``fan_out``: computes a batch once (persisted) and writes it to several
  outputs.

Files live under a folder the caller chooses, normally in the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SeenMessages:
    """Positions of the messages that earlier batches delivered.

    Copies of a message share its append time, so a batch is compared only with
    the days it touches, however far its topic partition lags behind the others.
    Positions are stored by day and batch; a replayed batch is compared with
    the batches before it and overwrites its own files."""

    SCHEMA = "log_partition INT, log_offset BIGINT, day DATE, batch_id BIGINT"

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _of_day(self, spark: SparkSession, day) -> DataFrame | None:
        """Positions stored for one day; no other day's folders are listed."""
        try:
            return spark.read.schema(self.SCHEMA).option("basePath", self.path).parquet(f"{self.path}/day={day or '__HIVE_DEFAULT_PARTITION__'}")
        except AnalysisException:
            return None

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of ``batch`` that no earlier batch had, each position once."""
        spark = batch.sparkSession
        day = F.to_date("log_time")
        days = [row.day for row in batch.select(day.alias("day")).distinct().collect()]
        unique = batch.dropDuplicates(["log_partition", "log_offset"])
        stored = [positions for day in days if (positions := self._of_day(spark, day)) is not None]
        if not stored:
            return unique
        earlier = reduce(DataFrame.union, stored).where(F.col("batch_id") < batch_id).select(
            F.col("log_partition").alias("_partition"), F.col("log_offset").alias("_offset"))
        same = F.col("log_partition").eqNullSafe(F.col("_partition")) & F.col("log_offset").eqNullSafe(F.col("_offset"))
        return unique.join(earlier, same, "left_anti")

    def remember(self, rows: DataFrame, batch_id: int) -> None:
        """Store the positions of ``rows``, after their effects are committed."""
        positions = rows.select("log_partition", "log_offset", F.to_date("log_time").alias("day"), F.lit(batch_id).alias("batch_id"))
        positions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(self.path)

    def once(self, deliver: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that gives ``deliver`` every message once.
        ``deliver`` must make a repeated batch id a no-op."""

        def write(batch: DataFrame, batch_id: int) -> None:
            rows = self.unseen(batch, batch_id).persist()
            try:
                deliver(rows, batch_id)
                self.remember(rows, batch_id)
            finally:
                rows.unpersist()

        return write


class LedgerTable:
    """Exactly-once row delivery with a ledger of published batches."""

    def __init__(self, path: str, ledger_id: str):
        self.path = path.rstrip("/")
        self.ledger = hashlib.sha1(ledger_id.encode()).hexdigest()[:16]

    def _ledger_rows(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema("ledger STRING, batch_id BIGINT, committed_at BIGINT").parquet(f"{self.path}/_ledger")
        except AnalysisException:
            return None

    def _entry(self, batch_id: int) -> str:
        return f"{self.path}/_ledger/entry={self.ledger}-{batch_id}"

    def is_published(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether the ledger has the batch; looks at its own entry only."""
        try:
            return not spark.read.schema("ledger STRING").parquet(self._entry(batch_id)).isEmpty()
        except AnalysisException:
            return False

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        if self.is_published(spark, batch_id):
            return
        staging = f"{self.path}/data/ledger={self.ledger}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(staging)
        entry = spark.createDataFrame([(self.ledger, batch_id)], "ledger STRING, batch_id BIGINT")
        entry.withColumn("committed_at", F.unix_millis(F.current_timestamp())).coalesce(1).write.mode("overwrite").parquet(self._entry(batch_id))

    def read(self, spark: SparkSession) -> DataFrame | None:
        ledger = self._ledger_rows(spark)
        if ledger is None:
            return None
        data = spark.read.parquet(f"{self.path}/data")
        published = ledger.select("ledger", "batch_id").distinct()
        visible = data.join(F.broadcast(published), ["ledger", "batch_id"], "left_semi")
        return visible.drop("ledger", "batch_id")


def fan_out(outputs: list[Callable[[DataFrame, int], None]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function computing the batch once for all outputs."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for output in outputs:
                output(batch, batch_id)
        finally:
            batch.unpersist()

    return write


def _print_rows(rows) -> None:
    for row in rows:
        print(row, file=sys.stderr)


def print_every_row(batch: DataFrame) -> None:
    """Print every row on the executor that holds it (the task's console
    stream, which executors forward to their logs), so printing a large batch
    never moves it to the driver. Rows become JSON text before they go to
    Python, which is much cheaper than passing on every column."""
    json_messages(batch).rdd.map(lambda row: row.value).foreachPartition(_print_rows)


def console_output(num_rows: int | None = None, truncate: bool = False) -> Callable[[DataFrame, int], None]:
    """Print a batch: every row on the executors, or with ``num_rows`` that many
    on the driver's console, as Spark's console sink does."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if num_rows is None:
            print_every_row(batch)
            return
        print(f"Batch: {batch_id}")
        batch.show(num_rows, truncate=truncate)

    return write


def batch_table_output(path: str) -> Callable[[DataFrame, int], None]:
    """Append a batch to a Parquet table; a replayed batch overwrites its own
    partition instead of adding rows twice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def read_batch_table(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """The rows of all batches; with a ``schema``, no rows while nothing is stored."""
    if schema is None:
        return spark.read.parquet(path).drop("batch_id")
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def json_messages(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One JSON object per row in ``value``; NULL fields are written as null."""
    cols = columns or df.columns
    return df.select(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}).alias("value"))


# CSV for analytics-store loaders: header line, RFC 4180 quoting ('""' inside
# quotes), NULL as an empty field and '' as a quoted empty field, no trimming.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading maps unquoted empty fields to NULL through a sentinel no text holds.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "nullValue": "\u0000"}


def write_csv(df: DataFrame, path: str, max_rows_per_file: int) -> None:
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", max_rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def insert_by_name(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table`` matching columns by name, whatever their
    order in ``df`` (``INSERT INTO t (cols) SELECT ...``)."""
    target = df.sparkSession.table(table).columns
    df.select(*target).write.insertInto(table)
