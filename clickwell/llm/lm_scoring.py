"""Scoring texts by prediction by partial matching, learned from the corpus.

A trie of byte contexts, counted over all training texts, predicts each word
byte by byte. A byte that is new in its context costs an escape, and the next
shorter context then predicts it without the bytes that the longer one has
seen, which are ruled out. Above the bytes, a whole phrase of some 16 words that
other training texts have is a single symbol; a new phrase is an escape to its
words. So is a word that other training texts have; a new word is an escape to
its bytes. Where training texts name their language, a byte-context tree of each
language tells how much likelier a word is in it, and a text's probability is
the mean over the languages. The logarithms of the probabilities add up to the
text's score. For comparison there is the score of a word-frequency model.

Words, phrases and byte contexts are too many for one machine. Texts are
therefore dealt into blocks; each block lists its distinct words, phrases and
contexts, the corpus counts are joined to these lists, and every block is scored
with its own dictionary and its own part of the trie and the trees. These parts
overlap and together are several times the input, so the blocks are scored some at a
time, and the shuffle files of one group go before the next group starts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.llm.language_id import tree_table
from clickwell.llm.word_grams import BackoffTable, Words, context, find, shorter, summed, tagged
from clickwell.session import run_dir, shuffles_removed

WORD, PHRASE, GRAM, CONTEXT, LANGUAGE = 0, 1, 2, 3, 4
#: In place of a language's number: texts that name none, and the ends of texts.
NO_LANGUAGE = -1
SPACE = np.uint64(32)
#: A text's end is an empty word: white space right after a word start.
END = np.array([tagged(SPACE, 1), tagged(SPACE | SPACE << np.uint64(8), 2)], dtype="uint64")


class ContextTrie:
    """Frozen byte counts with escapes and symbol exclusion.

    In a context with n symbols, d of them distinct, a known byte seen m times
    has probability m / (n + d) and the escape d / (n + d). After an escape,
    both are taken over the bytes that the longer context lacks."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        by_gram = np.argsort(grams)
        self.order, self.grams, counts = order, grams[by_gram], counts[by_gram].astype("float64")
        n_bytes = (self.grams >> np.uint64(56)).astype(int)
        self.seen = np.log(counts)
        contexts, known, fresh, after = [], np.zeros(len(counts)), [], []
        symbols_below, distinct_below, contexts_below = None, None, None
        for k in range(order + 1):
            level = np.flatnonzero(n_bytes == k + 1)
            here, of = np.unique(context(self.grams[level], k + 1), return_inverse=True)
            symbols = np.bincount(of, counts[level], len(here))
            distinct = np.bincount(of, minlength=len(here)).astype("float64")
            known[level] = np.log(counts[level]) - np.log(symbols + distinct)[of]
            if k:
                at = find(contexts_below, shorter(here, k) if k > 1 else tagged(here * np.uint64(0), 0))
                shared = np.bincount(of, counts[find(self.grams, shorter(self.grams[level], k + 1))], len(here))
                new = distinct_below[at] - distinct
                total = symbols_below[at] - shared + new
            else:
                new, total = np.zeros(len(here)), 256 - distinct
            some = total > 0
            contexts.append(here)
            fresh.append(np.log(distinct) - np.log(symbols + distinct))
            # Where nothing is left after exclusion, passing through is free.
            after.append(np.stack([np.where(some, np.log(np.where(some, total, 1)), 0), np.where(some & (new > 0), np.log(np.where(new > 0, new, 1)), 0)]))
            contexts_below, symbols_below, distinct_below = here, symbols, distinct
        self.known = known
        by_context = np.argsort(np.concatenate(contexts))
        self.contexts, self.escape = np.concatenate(contexts)[by_context], np.concatenate(fresh)[by_context]
        self.rest_total, self.rest_new = np.concatenate(after, axis=1)[:, by_context]

    def of_bytes(self, eight: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Log probability of each byte: the top byte of ``eight``, with
        ``place`` bytes of context below it."""
        score = np.zeros(len(eight))
        total, new = np.full(len(eight), np.nan), np.zeros(len(eight))  # nan: no context tried yet
        left = np.arange(len(eight))
        for k in range(self.order, -1, -1):
            able = place[left] >= k
            waiting, tried = left[~able], left[able]
            codes = tagged(eight[tried] >> np.uint64(8 * (7 - k)), k + 1)
            at = find(self.grams, codes)
            hit, first = at >= 0, np.isnan(total[tried])
            score[tried[hit]] += np.where(first[hit], self.known[at[hit]], self.seen[at[hit]] - total[tried[hit]])
            tried, first = tried[~hit], first[~hit]
            at = find(self.contexts, context(codes[~hit], k + 1))
            there = at >= 0
            tried, first, at, absent = tried[there], first[there], at[there], tried[~there]
            score[tried] += np.where(first, self.escape[at], new[tried] - total[tried])
            total[tried], new[tried] = self.rest_total[at], self.rest_new[at]
            left = np.concatenate([waiting, tried, absent])
        score[left] -= np.where(np.isnan(total[left]), np.log(256), total[left])
        return score

    def of_words(self, words: Words) -> np.ndarray:
        result = np.zeros(len(words.keys))
        for some, eight, place, starts in words.spelled():
            result[some] = np.add.reduceat(self.of_bytes(eight, place), starts)
        return result


def only_here(words: Words, learn: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Tokens of training texts whose word no other training text has.

    ``learn`` marks the training texts and ``n`` counts each distinct word in
    all training texts, also those that ``words`` lacks."""
    size = np.diff(words.bounds)
    taught = np.flatnonzero(np.repeat(learn, size))
    tokens, text = words.of_token[taught], np.repeat(np.arange(len(size), dtype="int32"), size)[taught]
    first, last = np.full((2, len(n)), -1, dtype="int32")
    last[tokens], first[tokens[::-1]] = text, text[::-1]
    alone = (first == last) & (np.bincount(tokens, minlength=len(n)) == n)
    return taught[alone[tokens]]


def contexts_of(grams: np.ndarray, order: int) -> np.ndarray:
    """The distinct contexts of grams with up to ``order`` context bytes."""
    n_bytes = grams >> np.uint64(56)
    return np.concatenate([np.unique(context(grams[n_bytes == k + 1], k + 1)) for k in range(order + 1)])


def with_contexts(contexts: DataFrame, grams: DataFrame) -> DataFrame:
    """For each block, all ``grams`` (``key``, ``lang``, ``n``) that continue one
    of its ``contexts`` (``block``, ``key``): what the trie and the trees need to
    give the block's words the same probabilities as with all grams."""
    before = F.shiftrightunsigned("key", 56) - 1
    continued = F.expr("key & (shiftleft(1L, cast(8 * (shiftrightunsigned(key, 56) - 1) as int)) - 1)") + before * F.lit(1 << 56)
    return contexts.select("block", F.col("key").alias("context")).join(grams.withColumn("context", continued), "context").select("block", "lang", "key", "n")


def likelier_in(words: Words, trees: BackoffTable, shares: np.ndarray, foreign: float = 0.01) -> np.ndarray:
    """Log of how much likelier each distinct word is in a language than overall,
    one column per language; the share ``foreign`` of a text is as anywhere."""
    spelled = trees.of_words(words)
    weight = shares * np.exp(spelled - spelled.max(axis=1, keepdims=True))
    return np.log((1 - foreign) * weight / weight.sum(axis=1, keepdims=True) / shares + foreign)


def by_bytes(words: Words, grams: np.ndarray, langs: np.ndarray, counts: np.ndarray, shares: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each distinct word in the trie, and how much likelier
    it is in each language, from counts per gram and language."""
    spelled = ContextTrie(*summed(grams, counts), order).of_words(words)
    named = langs != NO_LANGUAGE
    if not named.any():
        return spelled, np.zeros((len(spelled), len(shares)))
    in_trees, of = np.unique(grams[named], return_inverse=True)
    seen = np.zeros((len(in_trees), len(shares)), dtype=np.min_scalar_type(counts.max()))
    seen[of, langs[named]] = counts[named]
    return spelled, likelier_in(words, tree_table(in_trees, seen, order), shares)


def score_texts(documents: DataFrame, order: int = 4, block_mb: int = 8, groups: int = 6) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score`` of every row of ``documents``, which has
    ``doc_id``, ``text``, ``lang`` and ``held_out``; all rows not held out teach,
    and only their ``lang`` is read. Where it is null the language is unknown.

    Tokens are the words, lower-cased in A-Z and cut at ASCII white space, and
    one end. ``base_score`` sums log10((c + 0.1) / (N + 0.1 (V + 1))) over the
    tokens: c is a token's count, N counts all and V the distinct tokens of the
    training texts. ``score`` is the log10 probability by phrases, words and the
    context trie. Phrases and words that no other training text has do not count
    as known to a training text.

    All counts cover all training texts, those of the trees all that name their
    language. Null text counts as empty, and null or repeated ids are ordinary
    rows. With nothing to learn from, bytes are equally likely. An empty table gives no rows.

    The blocks are scored in up to ``groups`` groups, one after the other: more
    groups take less disk and read the texts more often."""
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "lm-scoring")
    text = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n_bytes, n_train = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(~F.col("held_out"))).first()
    languages = sorted(row.lang for row in documents.where("not held_out and text is not null and lang is not null").select("lang").distinct().collect())
    number = F.coalesce(F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1, F.lit(NO_LANGUAGE)) if languages else F.lit(NO_LANGUAGE)
    n_blocks = n_bytes // (block_mb << 20) + 1
    blocks = documents.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int").alias("block"),
                              F.col("doc_id").cast("long").alias("doc_id"), "held_out", number.cast("int").alias("lang"), text.cast("binary").alias("text"))

    def count(table):
        import pyarrow as pa

        words = Words(table.column("text").to_pylist())
        learn = ~np.asarray(table.column("held_out")).astype(bool)
        tokens = words.of_token[np.repeat(learn, np.diff(words.bounds))]
        seen = np.bincount(tokens, minlength=len(words.keys))
        lang = np.asarray(table.column("lang"))
        n_spoken = np.bincount(np.repeat(lang, np.diff(words.bounds))[np.repeat(learn & (lang != NO_LANGUAGE), np.diff(words.bounds))], minlength=len(languages))
        grams, counts, spoken = [END], [np.full(2, learn.sum())], [np.full(2, NO_LANGUAGE)]
        for number in np.unique(lang[learn]):
            tokens = words.of_token[np.repeat(learn & (lang == number), np.diff(words.bounds))]
            for part, found in zip((grams, counts), words.gram_counts(np.bincount(tokens, minlength=len(words.keys)), order), strict=True):
                part.append(found)
            spoken.append(np.full(len(grams[-1]), number))
        new, _ = words.gram_counts((seen == 0).astype("int64"), order)
        grams, counts = np.concatenate(grams), np.concatenate(counts)
        contexts = contexts_of(np.concatenate([grams, new]), order)
        phrases, _, bounds = words.phrases()
        phrases, counted = summed(phrases, np.repeat(learn, np.diff(bounds)).astype("int64"))
        sizes = [len(seen), len(phrases), len(grams), len(contexts), len(n_spoken)]
        keys = np.concatenate([words.keys, phrases, grams, contexts, np.arange(len(n_spoken), dtype="uint64")])
        langs = np.full(len(keys), NO_LANGUAGE, dtype="int32")
        langs[sizes[0] + sizes[1]:][:sizes[2]] = np.concatenate(spoken)
        return pa.table({"block": np.full(len(keys), table.column("block")[0].as_py(), dtype="int32"), "kind": np.repeat(np.array([WORD, PHRASE, GRAM, CONTEXT, LANGUAGE], dtype="int32"), sizes),
                         "lang": langs, "key": keys.view("int64"), "n": np.concatenate([seen, counted, counts, np.zeros(len(contexts), dtype="int64"), n_spoken])})

    listed = "block int, kind int, lang int, key long, n long"
    with shuffles_removed(spark):
        blocks.groupBy("block").applyInArrow(count, listed).write.parquet(f"{folder}/counts")
    counts = spark.read.schema(listed).parquet(f"{folder}/counts")
    grams = counts.where(f"kind = {GRAM} and n > 0").groupBy("key", "lang").agg(F.sum("n").alias("n"))
    with shuffles_removed(spark):
        grams.write.parquet(f"{folder}/grams")
    grams = spark.read.schema("key long, lang int, n long").parquet(f"{folder}/grams")
    spoken_words = dict(counts.where(f"kind = {LANGUAGE}").groupBy("key").agg(F.sum("n")).collect())
    # Each language's share of the words, as its factor applies to words. One word more each, so that none is zero.
    shares = np.array([spoken_words.get(number, 0) + 1 for number in range(len(languages))], dtype="float64") if languages else np.ones(1)
    shares /= shares.sum()

    same = Window.partitionBy("kind", "key")
    listings = counts.where(f"kind in ({WORD}, {PHRASE})").select(
        "block", "kind", "key", F.sum("n").over(same).alias("n"), (F.row_number().over(same.orderBy("block")) == 1).alias("first"))
    with shuffles_removed(spark):
        listings.write.parquet(f"{folder}/dictionary")
    dictionary = spark.read.schema("block int, kind int, key long, n long, first boolean").parquet(f"{folder}/dictionary")
    totals = {kind: counted for kind, *counted in dictionary.where("first").groupBy("kind").agg(F.sum("n"), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).collect()}
    (n_words, n_distinct, n_single), (n_phrases, new_phrases, _) = totals.get(WORD, (0, 0, 0)), totals.get(PHRASE, (0, 0, 0))
    train_tokens, all_mass = n_words + n_train, n_words + n_train + 0.1 * (n_distinct + (n_train > 0) + 1)
    # A new word is as likely as words seen once were among the tokens.
    new_word, any_word = np.log(n_single + 1), np.log(train_tokens + n_single + 1)
    end_base = np.log10((n_train + 0.1) / all_mass)
    end_score = ((np.log(n_train) if n_train else new_word - np.log(256)) - any_word) / np.log(10)

    def score(table, known):
        import pyarrow as pa

        if not len(table):
            return pa.table({f.name: pa.array([], f.type) for f in schema})
        words = Words(table.column("text").to_pylist())
        learn = ~np.asarray(table.column("held_out")).astype(bool)
        kinds = np.asarray(known.column("kind"))

        def column(name, rows):
            return np.asarray(known.column(name))[rows]

        # Plain arrays of the rows in use: filtering the table itself would copy all of it once more.
        grams = kinds == GRAM
        spelled, likelier = by_bytes(words, column("key", grams).view("uint64"), column("lang", grams), column("n", grams), shares, order)
        kinds, keys, counts = kinds[~grams], column("key", ~grams), column("n", ~grams)

        def corpus_count(kind, wanted):
            own = kinds == kind
            listed, n = keys[own].view("uint64"), counts[own]
            by_key = np.argsort(listed)
            return n[by_key][np.searchsorted(listed, wanted, sorter=by_key)] if len(wanted) else np.zeros(0)

        n = corpus_count(WORD, words.keys)
        base = words.per_text(np.log10((n + 0.1) / all_mass)) + end_base
        phrases, first, bounds = words.phrases()
        elsewhere = corpus_count(PHRASE, phrases) - np.repeat(learn, np.diff(bounds))
        spelled += new_word
        wordwise = np.where(n > 0, np.log(np.maximum(n, 1)), spelled)[words.of_token]
        own = only_here(words, learn, n)
        wordwise[own] = spelled[words.of_token[own]]
        wordwise -= any_word
        by_language = []
        for share, of_word in zip(shares, likelier.T, strict=True):
            by_phrase = np.add.reduceat(wordwise + of_word[words.of_token], first) if len(first) else np.zeros(0)
            if n_phrases:
                new = np.log(new_phrases) + by_phrase
                by_phrase = np.where(elsewhere > 0, np.log(np.maximum(elsewhere, 1)), new) - np.log(n_phrases + new_phrases)
            by_language.append(np.log(share) + np.diff(np.concatenate([[0], np.cumsum(by_phrase)])[bounds]))
        result = np.logaddexp.reduce(by_language) / np.log(10) + end_score
        tokens = np.diff(words.bounds) + 1
        n_known = words.per_text((n > 0).astype("int64")).round().astype("int64") + (n_train > 0)
        return pa.table({"doc_id": table.column("doc_id"), "held_out": table.column("held_out"), "n_tokens": tokens, "n_known": n_known,
                         "train_tokens": np.full(len(tokens), train_tokens), "base_score": base, "score": result}, schema=schema)

    import pyarrow as pa

    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    scores = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    groups = min(groups, n_blocks)
    for group in range(groups):
        in_group = F.col("block") % groups == group
        needed = with_contexts(counts.where(f"kind = {CONTEXT}").where(in_group), grams).withColumn("kind", F.lit(GRAM))
        known = dictionary.where(in_group).select("block", "kind", F.lit(NO_LANGUAGE).alias("lang"), "key", "n").unionByName(needed)
        with shuffles_removed(spark):
            blocks.where(in_group).groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, scores).write.parquet(f"{folder}/scores/part={group}")
    return spark.read.schema(scores).parquet(*[f"{folder}/scores/part={group}" for group in range(groups)])


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document; nine tenths of them teach."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", held_out.alias("held_out")))
