"""Whitening of embeddings, with covariances from sums of squares alone.

The polarisation identity gives a covariance from three variances:
``2 cov(a, b) = var(a + b) - var(a) - var(b)``. Spark therefore aggregates squared
centred values, one for each dimension and one for each sum of two dimensions.
Entries are whole numbers, so all sums are exact, however many rows there are
and in whatever order they are added.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: An entry c becomes the whole number floor(STEPS * c) + SHIFT.
STEPS, SHIFT = 64, 1_000_000
#: Entries below this size have such a number among 64-bit integers.
LARGEST = float(1 << 56)
#: Whole numbers travel as so many digits of 32 bits, the highest with its sign.
DIGITS = 6
ROWS_AT_ONCE = 2048
SUMS = ", ".join(["place int", *(f"digit{k} long" for k in range(DIGITS))])


def _usable(vector: str) -> Column:
    """Whether a vector has all its entries, finite and within range (NaN counts as larger than any number)."""
    return F.forall(vector, lambda entry: entry.isNotNull() & (F.abs(entry) < LARGEST))


def _whole(batch, width: int, middle):
    """Vectors of an Arrow batch as whole numbers less ``middle``, some rows at a
    time: in 64 bits where squares of sums stay exact, else as Python's integers."""
    import numpy as np

    entries = np.floor(batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width) * STEPS)
    for at in range(0, len(entries), ROWS_AT_ONCE):
        rows = entries[at:at + ROWS_AT_ONCE].astype("int64") + SHIFT
        small = max(map(abs, (int(rows.min()) - max(middle), int(rows.max()) - min(middle)))) < 1 << 24
        yield at, rows - np.array(middle, dtype="int64") if small else rows.astype(object) - np.array(middle, dtype=object)


def _exact_sums(vectors: DataFrame, width: int, middle: list[int], terms) -> list[int]:
    """Sums over all vectors of what ``terms`` makes of each group of rows.

    Each task adds up its own rows, Spark adds up the tasks' sums by place; the
    driver gets one row for each place, however large the table."""

    def of_task(batches):
        import pyarrow as pa

        total = None
        for batch in batches:
            for _, rows in _whole(batch, width, middle):
                found = [int(value) for value in terms(rows)]
                total = found if total is None else [a + b for a, b in zip(total, found, strict=True)]
        if total is not None:
            digits = [[value >> 32 * k & 0xFFFFFFFF if k < DIGITS - 1 else value >> 32 * k for value in total] for k in range(DIGITS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), *(pa.array(d, pa.int64()) for d in digits)],
                                             [field.split()[0] for field in SUMS.split(", ")])

    summed = vectors.select("vector").mapInArrow(of_task, SUMS).groupBy("place").agg(*(F.sum(f"digit{k}") for k in range(DIGITS)))
    return [sum(int(digit) << 32 * k for k, digit in enumerate(row[1:])) for row in sorted(summed.collect())]


def _squares(rows):
    """Sums of the rows, of their squares, and of the squares of every sum of two dimensions."""
    yield from rows.sum(axis=0)
    yield from (rows * rows).sum(axis=0)
    for one in range(rows.shape[1] - 1):
        pair = rows[:, one + 1:] + rows[:, one:one + 1]
        yield from (pair * pair).sum(axis=0)


def covariance(vectors: DataFrame, width: int) -> tuple[int, list[int], list[list[int]]]:
    """Rows, sums by dimension, and covariances times the squared number of rows,
    all exact, of the column ``vector``."""
    n, *sums = _exact_sums(vectors, width, [0] * width, lambda rows: [len(rows), *rows.sum(axis=0)]) or [0] * (width + 1)
    if not n:
        return 0, sums, []
    middle = [round_half(total, n) for total in sums]
    values = iter(_exact_sums(vectors, width, middle, _squares))
    rest = [next(values) for _ in range(width)]
    # n * sum of squares - square of the sum = n * sum of squared centred values
    own = [n * next(values) - total * total for total in rest]
    cross = [[0] * width for _ in range(width)]
    for a in range(width):
        cross[a][a] = own[a]
        for b in range(a + 1, width):
            both = n * next(values) - (rest[a] + rest[b]) ** 2
            cross[a][b] = cross[b][a] = (both - own[a] - own[b]) // 2
    return n, sums, cross


def round_half(total: int, n: int) -> int:
    """The whole number nearest to ``total / n``."""
    return (2 * total + n) // (2 * n)


def _directions(n: int, cross: list[list[int]], most: int):
    """Largest variances and their unit directions, and the share of each in all variance."""
    import numpy as np

    matrix = np.array([[value / (n * n) for value in row] for row in cross])
    variances, directions = np.linalg.eigh(matrix)
    variances, directions = variances[::-1][:most], directions[:, ::-1][:, :most]
    trace = sum(cross[a][a] for a in range(len(cross))) / (n * n)
    varies = variances > trace * len(cross) * 1e-15
    return np.where(varies, variances, np.nan), directions, np.where(varies, variances, 0) / trace if trace else np.full(len(variances), np.nan)


def whiten(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """``vec_id``, ``component`` (from 1, largest variance first), ``n``,
    ``deviation``, ``whitened``, ``explained`` and ``identity_error`` for every
    usable ``embedding`` and component.

    ``n`` is the number of usable vectors and ``deviation`` the exact sum of
    ``(n * entry - sum of entries) ** 2`` over the dimensions. ``explained`` is the
    component's share of the variance. ``identity_error`` tells how far the
    covariance of all ``whitened`` values is from the identity matrix.

    Left out are null and empty vectors, those with null, infinite or NaN entries or entries
    of 2**56 and more, and those of another length than most vectors (the
    longer one of two equally frequent lengths stays). Where vectors don't vary
    in so many directions, the other components have null ``whitened`` and an
    ``explained`` of 0 (null if nothing varies). A ``deviation`` of over 38 digits is null. Null and
    repeated ids are ordinary rows. Other columns are ignored.
    """
    import numpy as np

    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    vectors = vectors.where(_usable("vector") & (F.size("vector") > 0))
    lengths = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths.width if lengths else 1
    vectors = vectors.where(F.size("vector") == width)
    n, sums, cross = covariance(vectors, width)
    columns = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"
    if not n:
        return embeddings.sparkSession.createDataFrame([], f"{columns}, identity_error double")
    middle = [round_half(total, n) for total in sums]
    left = [total - n * m for total, m in zip(sums, middle, strict=True)]
    variances, directions, explained = _directions(n, cross, components)
    scaled = directions / np.sqrt(variances)
    centre = np.array([value / n for value in left])

    def projected(rows):
        return (rows.astype("float64") - centre) @ scaled

    def products(batches):
        import pyarrow as pa

        total = np.zeros((len(variances) + 1, len(variances)))
        for batch in batches:
            for _, rows in _whole(batch, width, middle):
                values = projected(rows)
                total += np.vstack([values.sum(axis=0), values.T @ values])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "total"])

    def rows_out(batches):
        import pyarrow as pa

        squared = sum(value * value for value in left)
        for batch in batches:
            for at, rows in _whole(batch, width, middle):
                # (n * entry - sum) ** 2, with entry = middle + row and sum = n * middle + left
                squares, mixed = (rows * rows).sum(axis=1).tolist(), (rows.astype(object) @ np.array(left, dtype=object)).tolist()
                deviation = [n * n * a - 2 * n * b + squared for a, b in zip(squares, mixed, strict=True)]
                deviation = pa.array([Decimal(d) if d < 10 ** 38 else None for d in deviation], pa.decimal128(38, 0))
                each = np.repeat(np.arange(len(rows)), len(variances))
                values = projected(rows).ravel()
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").slice(at, len(rows)).take(pa.array(each)), pa.array(np.tile(np.arange(1, len(variances) + 1, dtype="int32"), len(rows))),
                    pa.array(np.full(len(each), n)), deviation.take(pa.array(each)), pa.array(values, mask=np.isnan(values)),
                    pa.array(np.tile(explained, len(rows)), from_pandas=True)], [field.split()[0] for field in columns.split(", ")])

    totals = vectors.select("vector").mapInArrow(products, "place int, total double").groupBy("place").agg(F.sum("total"))
    total = np.array([row[1] for row in sorted(totals.collect())]).reshape(len(variances) + 1, -1)
    varies = ~np.isnan(variances)
    means = total[0] / n
    error = np.abs(total[1:] / n - np.outer(means, means) - np.eye(len(variances)))[np.ix_(varies, varies)]
    return vectors.mapInArrow(rows_out, columns).withColumn("identity_error", F.lit(float(error.max()) if varies.any() else None).cast("double"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 32 largest whitened components. A deviation beyond 64 bits is null."""
    whitened = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
