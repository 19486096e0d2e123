"""Finding benchmark passages in documents with spaced seeds.

A spaced seed is a fixed mask over consecutive words that ignores some of
them, so a passage is still hit when single words were replaced. The hashes of
all masked positions of the benchmark are joined with those of the documents.
Around each hit, document and benchmark item are laid side by side and the
best stretch is scored: a word that agrees counts one, a replaced one costs
two, and a passage counts once its stretch is long enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.session import materialize

#: Words that count (1) and words that are ignored (0).
MASKS = ("11011011", "10111101")

#: Benchmark seeds that are sent to every executor; beyond, the join shuffles.
BROADCAST_SEEDS = 2_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seeds(hashes: str, mask: str) -> str:
    """SQL for one hash per position of the array column of word hashes."""
    span = len(mask)
    counted = ", ".join(f"{hashes}[i + {k}]" for k, bit in enumerate(mask) if bit == "1")
    return (f"if(size({hashes}) >= {span}, transform(sequence(0, size({hashes}) - {span}), i -> xxhash64({counted})),"
            " cast(array() as array<bigint>))")


def seed_rows(texts: DataFrame, *keep: str) -> DataFrame:
    """``keep``, ``mask``, ``at`` (word position) and ``seed`` for all positions
    of the column ``text``."""
    hashed = texts.select(*keep, F.explode(F.array(F.transform(words(F.col("text")), lambda w: F.xxhash64(w)))).alias("hashes"))
    masked = hashed.select(*keep, "hashes", F.explode(F.array(*[F.lit(m) for m in range(len(MASKS))])).alias("mask"))
    choice = "case mask " + " ".join(f"when {m} then {seeds('hashes', mask)}" for m, mask in enumerate(MASKS)) + " end"
    return masked.select(*keep, "mask", F.posexplode(F.expr(choice)).alias("at", "seed"))


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, least_score: int = 12) -> DataFrame:
    """``doc_id``, ``text_hash``, ``item_id``, ``doc_word`` (word position of the
    passage), ``n_words``, ``n_equal`` and ``score`` for every benchmark item
    that a document holds a passage of; one row per document and item.

    ``least_score`` is the number of equal words that a passage needs, with two
    more for each replaced one; items with fewer than ``least_score`` words need
    all of theirs. Items shorter than a mask cannot be found. Case,
    punctuation and white space do not matter. Null and empty texts hold no
    passages. Rows that share a ``doc_id`` are told apart by their texts. An
    empty table on either side gives no rows; other columns are ignored."""
    items = benchmark.select("item_id", "text").distinct()
    items = materialize(items.select("item_id", "text", words(F.col("text")).alias("item_words"), F.xxhash64("item_id", "text").alias("item")))
    known = materialize(seed_rows(items, "item").select("mask", "seed", "item", F.col("at").alias("item_at")).distinct())
    if known.count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)
    texts = documents.select(F.col("doc_id").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    # Of the many hits of one passage, only where the item would begin matters.
    hits = materialize(seed_rows(texts, "doc_id", "text_hash").join(known, ["mask", "seed"]).select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "item", (F.col("at") - F.col("item_at")).alias("begins")).distinct())

    same = texts["doc_id"].eqNullSafe(hits["hit_id"]) & (texts["text_hash"] == hits["hit_hash"])
    beside = texts.join(hits, same).join(items.select("item", "item_id", "item_words"), "item")
    laid = beside.select("doc_id", "text_hash", "item_id", "begins", "item_words", F.explode(F.array(words(F.col("text")))).alias("doc_words"))
    # State: score, start and equal words of the running stretch, then the same and the end of the best one.
    stretch = F.expr("""
        aggregate(
          transform(item_words, (w, i) -> coalesce(get(doc_words, begins + i) = w, false)),
          named_struct('i', 0, 'run', 0, 'since', 0, 'equal', 0, 'score', 0, 'start', 0, 'stop', 0, 'n_equal', 0),
          (s, hit) -> if(s.run + if(hit, 1, -2) <= 0,
            named_struct('i', s.i + 1, 'run', 0, 'since', s.i + 1, 'equal', 0,
                         'score', s.score, 'start', s.start, 'stop', s.stop, 'n_equal', s.n_equal),
            named_struct('i', s.i + 1, 'run', s.run + if(hit, 1, -2), 'since', s.since, 'equal', s.equal + int(hit),
                         'score', greatest(s.score, s.run + if(hit, 1, -2)),
                         'start', if(s.run + if(hit, 1, -2) > s.score, s.since, s.start),
                         'stop', if(s.run + if(hit, 1, -2) > s.score, s.i + 1, s.stop),
                         'n_equal', if(s.run + if(hit, 1, -2) > s.score, s.equal + int(hit), s.n_equal))))""")
    scored = laid.select("doc_id", "text_hash", "item_id", "begins", F.size("item_words").alias("item_size"), stretch.alias("s"))
    found = scored.where(F.col("s.score") >= F.least(F.lit(least_score), "item_size"))
    best = F.struct(F.col("s.score").alias("score"), (-F.col("begins") - F.col("s.start")).alias("before"),
                    (F.col("s.stop") - F.col("s.start")).alias("n_words"), F.col("s.n_equal").alias("n_equal"))
    return found.groupBy("doc_id", "text_hash", "item_id").agg(F.max(best).alias("best")).select(
        "doc_id", "text_hash", "item_id", (-F.col("best.before")).alias("doc_word"), "best.n_words", "best.n_equal", "best.score")


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    found = benchmark_passages(documents, benchmark).select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
    rows = documents.select(F.struct(*documents.columns).alias("document"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    same = rows["id"].eqNullSafe(found["found_id"]) & (rows["hash"] == found["found_hash"])
    return rows.join(found, same, "left_anti").select("document.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds a passage of."""
    documents, benchmark = (spark.read.parquet(f"{data_dir}/{table}.parquet") for table in ("documents", "benchmark"))
    return benchmark_passages(documents, benchmark).drop("text_hash")
