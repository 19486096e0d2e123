"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of variable order, counted from
labelled texts and then frozen. A byte that a context has not seen is coded by
an escape and the next shorter context. The language whose tree codes a text
in the fewest bits is the prediction.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.llm.word_encoder import groups_by_size, text_rows
from clickwell.llm.word_grams import BackoffTable, Words, context, find, shorter

UNDETERMINED = "und"


def language_trees(labelled: DataFrame, order: int = 4, texts_per_language: int = 2000) -> tuple[list[str], BackoffTable | None]:
    """The languages of ``labelled`` (columns ``text``, ``lang``) and their trees.

    Trees are fitted on about ``texts_per_language`` texts of each language,
    drawn by a hash of the text, which bounds the model that executors get."""
    labelled = labelled.where("text is not null and lang is not null").select("lang", "text")
    shares = {lang: min(1.0, texts_per_language / n) for lang, n in labelled.groupBy("lang").count().collect()}
    if not shares:
        return [], None
    languages = sorted(shares)
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches):
        import pyarrow as pa

        for group in groups_by_size(text_rows(batches, "lang", "text"), most_bytes=16 << 20):
            for lang in {row[0] for row in group}:
                words = Words([text for of, text in group if of == lang])
                grams, counts = words.gram_counts(np.bincount(words.of_token, minlength=len(words.keys)), order)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.view("int64")), pa.array(counts)], ["lang", "gram", "n"])

    counts = drawn.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    grams = np.unique(counts["gram"].to_numpy().view("uint64"))
    seen = np.zeros((len(grams), len(languages)))
    seen[np.searchsorted(grams, counts["gram"].to_numpy().view("uint64")), np.searchsorted(languages, counts["lang"].to_numpy().astype(str))] = counts["n"]
    return languages, tree_table(grams, seen, order)


def tree_table(grams: np.ndarray, seen: np.ndarray, order: int) -> BackoffTable:
    """Log probabilities under frozen counts ``seen`` (one column a language):
    a context with n symbols, d of them distinct, escapes with d / (n + d)."""
    n_bytes = grams >> np.uint64(56)
    all_contexts, escapes = [], []
    values = np.zeros(seen.shape, dtype="float32")
    unseen = np.full(seen.shape[1], -np.log(256.0))
    grams_below, below = None, None
    for k in range(order + 1):
        level = np.flatnonzero(n_bytes == k + 1)
        contexts, of = np.unique(context(grams[level], k + 1), return_inverse=True)
        at = find(grams_below, shorter(grams[level], k + 1)) if k else None
        found, escapes_here = np.zeros((seen.shape[1], len(level))), np.zeros((len(contexts), seen.shape[1]), dtype="float32")
        # One language at a time: all at once would take several times the memory of the finished table.
        for lang in range(seen.shape[1]):
            n = seen[level, lang]
            symbols, distinct = np.bincount(of, n, len(contexts)), np.bincount(of, n > 0, len(contexts))
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(symbols > 0, np.log(distinct / (symbols + distinct)), 0.0)
                found[lang] = np.where(n > 0, np.log(n / (symbols + distinct)[of]), escape[of] + (below[lang][at] if k else unseen[lang]))
            values[level, lang] = found[lang]
            escapes_here[:, lang] = escape
            if not k:
                unseen[lang] += escape[0]
        if k:
            all_contexts.append(contexts)
            escapes.append(escapes_here)
        grams_below, below = grams[level], found
    return BackoffTable(order, grams, values, np.concatenate(all_contexts), np.concatenate(escapes), unseen.astype("float32"))


def _coded(documents: DataFrame, languages: list[str], trees: BackoffTable | None) -> DataFrame:
    """``row`` (all columns but ``text``), ``lang_pred``, ``score`` and ``cost``:
    the code length per byte, in nats, under the predicted language."""
    names = [c for c in documents.columns if c != "text"]
    kept = F.struct(*[F.col(c) for c in names]) if names else F.struct(F.lit(0))
    rows = documents.select(kept.alias("row"), F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).cast("binary").alias("text"))

    def predict(batches):
        import pyarrow as pa

        for batch in batches:
            texts, predictions = batch.column("text"), []
            for group in groups_by_size(((text or b"",) for text in texts.to_pylist()), text_at=0, most_bytes=16 << 20):
                if trees is None:
                    predictions += [(UNDETERMINED, 0.0, None)] * len(group)
                    continue
                words = Words([text for text, in group])
                lengths = words.per_text(trees.of_words(words))
                best = lengths.argmax(axis=1)
                score = 1 / np.exp(lengths - lengths.max(axis=1, keepdims=True)).sum(axis=1)
                cost = -lengths.max(axis=1) / np.maximum(words.per_text(words.sizes), 1)
                predictions += [(languages[b], s, c) if text else (UNDETERMINED, 0.0, None)
                                for (text,), b, s, c in zip(group, best.tolist(), score.tolist(), cost.tolist(), strict=True)]
            lang, score, cost = zip(*predictions, strict=True) if predictions else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(cost, pa.float64())],
                                             ["row", "lang_pred", "score", "cost"])

    return rows.mapInArrow(predict, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, cost double")


def identify_languages(documents: DataFrame, languages: list[str], trees: BackoffTable | None) -> DataFrame:
    """``documents`` (without their column ``text``) with ``lang_pred`` and ``score``.

    ``score`` is the predicted language's probability if all are equally likely
    beforehand. Texts that are null or hold no letter are ``und`` with score 0,
    and so is everything if no language was learned. Only the text is read. An
    empty table gives no rows."""
    return _coded(documents, languages, trees).select("row.*", "lang_pred", "score")


def in_known_language(documents: DataFrame, least_score: float = 0.5, quantile: float = 0.99, slack: float = 1.5) -> DataFrame:
    """The documents whose language can be told, with all their columns.

    The languages are learned from the table's own ``lang`` column. Documents
    without letters go, and those that no language explains better than the
    others together. As some learned language always explains a text best, a
    text in none of them is told by its code length per byte: it goes if that
    exceeds the ``quantile`` of the best language's own labelled texts, times
    ``slack``, as those texts also taught the trees."""
    languages, trees = language_trees(documents)
    own = _coded(documents.where("lang is not null").select("lang", "text"), languages, trees).where("lang_pred = row.lang")
    limits = own.groupBy("lang_pred").agg((F.percentile_approx("cost", quantile, 10_000) * slack).alias("most")).collect()
    like_its_language = F.lit(False)
    for lang, most in limits:
        like_its_language |= (F.col("lang_pred") == lang) & (F.col("cost") <= most)
    rows = documents.select(F.struct(*documents.columns).alias("document"), "text")
    return _coded(rows, languages, trees).where((F.col("score") >= least_score) & like_its_language).select("row.document.*")


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; three quarters of the labelled
    documents teach, the rest are held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    languages, trees = language_trees(documents.where("not held_out"))
    return identify_languages(documents.select("doc_id", "held_out", "text"), languages, trees)
