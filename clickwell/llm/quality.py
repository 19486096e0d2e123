"""Text quality by perplexity under a language model of trusted text.

The model is an interpolated Kneser-Ney model with modified discounts over the
bytes of words. Its counts come from documents that labels call good. They
stay in hash shards: continuation counts, context totals and lower-order
probabilities meet the n-gram counts in joins on the n-gram. Across words, the
model predicts whether a pair of words repeats one shortly before, which trusted
text seldom does, so that text made of repeated words is unlikely however common
they are. Each document's perplexity per byte is then held against a quantile of
the trusted documents in its own language.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.llm.word_encoder import groups_by_size, text_rows
from clickwell.llm.word_grams import BackoffTable, Words
from clickwell.session import materialize

BODY = (1 << 56) - 1


def _counts(texts: DataFrame, order: int) -> DataFrame:
    """``k`` (context bytes), ``gram`` (without tag) and ``n`` over all texts."""
    def count(batches):
        import pyarrow as pa

        for group in groups_by_size(text_rows(batches, "text"), text_at=0, most_bytes=16 << 20):
            words = Words([text for text, in group])
            grams, counts = words.gram_counts(np.bincount(words.of_token, minlength=len(words.keys)), order)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view("int64")), pa.array(counts)], ["gram", "n"])

    counted = texts.where("text is not null").select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return counted.select((F.shiftrightunsigned("gram", 56) - 1).cast("int").alias("k"), F.col("gram").bitwiseAND(F.lit(BODY)).alias("gram"), "n")


def kneser_ney(texts: DataFrame, order: int = 4) -> BackoffTable | None:
    """The model of the column ``text``; None if there are no words.

    The caller bounds the texts, and with them the model that executors get."""
    counts = materialize(_counts(texts, order))
    # A gram below the highest order counts the bytes seen before it, not its own
    # occurrences, unless it begins at the word start, where nothing comes before.
    before = counts.where("k > 0").groupBy((F.col("k") - 1).alias("k"), F.shiftrightunsigned("gram", 8).alias("gram")).agg(F.count("*").alias("before"))
    at_start = (F.col("k") > 0) & (F.col("gram").bitwiseAND(F.lit(255)) == 32)
    adjusted = counts.join(before, ["k", "gram"], "left").withColumn(
        "n", F.when((F.col("k") == order) | at_start, F.col("n")).otherwise(F.coalesce("before", "n")))
    mask = F.expr("shiftleft(1L, 8 * k) - 1")
    adjusted = materialize(adjusted.select("k", "gram", F.col("gram").bitwiseAND(mask).alias("context"), F.shiftrightunsigned("gram", 8).alias("shorter"), "n"))

    discounts = {}
    for k, *seen in adjusted.groupBy("k").agg(*[F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)]).collect():
        y = seen[0] / max(1, seen[0] + 2 * seen[1])
        discounts[k] = [min(max(i - (i + 1) * y * seen[i] / max(1, seen[i - 1]), 0.1), i - 0.1) for i in (1, 2, 3)]
    if not discounts:
        return None
    below = None
    grams, contexts = [], []
    for k in range(order + 1):
        one, two, more = discounts.get(k, (0.5, 1.0, 1.5))
        level = adjusted.where(F.col("k") == k)
        discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        shared = level.groupBy("context").agg(F.sum("n").alias("total"), (F.sum(discount) / F.sum("n")).alias("left_over"))
        joined = level.join(shared, "context")
        joined = joined.withColumn("lower", F.lit(1 / 256)) if below is None else joined.join(below, "shorter")
        level = materialize(joined.select("gram", ((F.col("n") - discount) / F.col("total") + F.col("left_over") * F.col("lower")).alias("p")))
        below = level.select(F.col("gram").alias("shorter"), F.col("p").alias("lower"))
        grams.append(level.withColumn("k", F.lit(k + 1)).toPandas())
        contexts.append(shared.select(F.col("context").alias("gram"), F.col("left_over").alias("p"), F.lit(k).alias("k")).toPandas())

    def table(parts):
        tags = np.concatenate([part["k"].to_numpy().astype("uint64") << np.uint64(56) for part in parts])
        return np.concatenate([part["gram"].to_numpy() for part in parts]).astype("uint64") | tags, np.log(np.concatenate([part["p"].to_numpy() for part in parts]))[:, None].astype("float32")

    unseen = np.log(contexts[0]["p"].to_numpy() / 256).astype("float32")
    return BackoffTable(order, *table(grams), *table(contexts[1:]), unseen)


def repeated_share(texts: DataFrame) -> float:
    """Smoothed share of the words in the column ``text`` that repeat a pair."""
    def count(batches):
        import pyarrow as pa

        for group in groups_by_size(text_rows(batches, "text"), text_at=0, most_bytes=16 << 20):
            repeated = Words([text for text, in group]).repeated()
            yield pa.RecordBatch.from_arrays([pa.array([int(repeated.sum())]), pa.array([len(repeated)])], ["repeated", "words"])

    counted = texts.where("text is not null").select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "repeated long, words long")
    repeated, words = counted.agg(F.coalesce(F.sum("repeated"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    return (repeated + 1) / (words + 2)


def perplexities(documents: DataFrame, model: BackoffTable, repeated: float) -> DataFrame:
    """``documents`` without ``text`` but with ``perplexity`` per byte of its
    words; null for texts without words. ``repeated`` is the probability that a
    word repeats a pair."""
    names = [c for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(*names).alias("row"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def score(batches):
        import pyarrow as pa

        for batch in batches:
            found = []
            for group in groups_by_size(((text,) for text in batch.column("text").to_pylist()), text_at=0, most_bytes=16 << 20):
                words = Words([text for text, in group])
                size = words.per_text(words.sizes)
                logs = words.per_text(model.of_words(words)[:, 0])
                logs += words.per_text_of_tokens(np.where(words.repeated(), np.log(repeated), np.log(1 - repeated)))
                found.append(np.where(size > 0, np.exp(-logs / np.maximum(size, 1)), np.nan))
            values = pa.array(np.concatenate(found) if found else [], pa.float64(), from_pandas=True)
            yield pa.RecordBatch.from_arrays([batch.column("row"), values], ["row", "perplexity"])

    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, perplexity double").select("row.*", "perplexity")


def judge_quality(documents: DataFrame, labels: DataFrame, quantile: float = 0.99, slack: float = 1.2, training_texts: int = 4000) -> DataFrame:
    """``documents`` without ``text`` but with ``perplexity``, ``threshold`` and ``keep``.

    ``documents`` has ``doc_id``, ``lang`` and ``text``. ``labels`` (``doc_id``,
    ``quality``, ``toxic``) names trusted documents: good and not toxic. About
    ``training_texts`` of them, drawn by a hash of the id, train the model. A
    language's threshold is the ``quantile`` of the perplexities of all its
    trusted documents, times ``slack``; documents in a language without any, or
    without a language, use the largest threshold. Texts without words are not
    kept. Without trusted documents every text with a word is kept. An empty
    table gives no rows."""
    trusted = materialize(labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct())
    share = min(1.0, training_texts / max(1, trusted.count()))
    drawn = trusted.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    taught = materialize(documents.join(F.broadcast(drawn), "doc_id", "left_semi").select("text"))
    model = kneser_ney(taught)
    if model is None:
        has_words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
        nothing = F.lit(None).cast("double")
        return documents.withColumns({"perplexity": nothing, "threshold": nothing, "keep": has_words}).drop("text")
    repeated = repeated_share(taught)
    # Texts are scored where they lie; only ids and scores meet the trusted ids.
    scored = materialize(perplexities(documents.select("doc_id", "lang", "text"), model, repeated))
    known = scored.join(trusted, "doc_id", "left_semi")
    # One row per language, and one without a language for all others.
    limits = known.where("perplexity is not null").groupBy("lang").agg((F.percentile_approx("perplexity", quantile, 10_000) * slack).alias("threshold"))
    limits = {row.lang: row.threshold for row in limits.collect()}
    elsewhere = F.lit(max(limits.values(), default=float("inf")))
    by_language = [F.when(F.col("lang") == lang, F.lit(limit)) for lang, limit in limits.items() if lang is not None]
    # Rows with more columns are scored again, which is cheaper than storing them with their scores.
    judged = scored if len(documents.columns) == 3 else perplexities(documents, model, repeated)
    judged = judged.withColumn("threshold", F.coalesce(*by_language, elsewhere))
    return judged.withColumn("keep", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    rows = documents.select(F.struct(*documents.columns).alias("document"), "doc_id", "lang", "text")
    return judge_quality(rows, labels).where("keep").select("document.*")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document, its language's threshold and the verdict."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{table}.parquet") for table in ("documents", "labels"))
    return judge_quality(documents.select("doc_id", "lang", "text"), labels)
