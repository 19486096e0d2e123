"""Corpus operators on small made-up texts, held against brute-force versions,
exact round trips or texts kept aside; and all of them on odd rows."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwell.llm import decontamination, fingerprints, language_id, lm_scoring, packing, quality, sharding, simhash_dedup, token_files, url_templates
from clickwell.llm.components import connected_components
from clickwell.llm.word_encoder import default_tokenizer
from clickwell.llm.word_grams import Words

SYLLABLES = {"xa": ["ka", "lo", "mi", "tu", "ren"], "yb": ["schu", "ber", "zoh", "ging", "wel"]}


def sentence(rng, lang="xa", n=60):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n)).capitalize() + "."


def texts_of(n, seed=1, lang="xa"):
    rng = random.Random(seed)
    return [sentence(rng, lang, rng.randint(20, 90)) for _ in range(n)]


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "!!! ... 12"), (5, "word"), (5, "word"), (5, "other words"), (None, "no id"), (None, None),
       (6, "very long " * 30_000), (7, "x" * 100_000), (8, "<|endoftext|> don't. É, Ünïcode\u00a0space"), *[(i, "the same copy of one text " * 5) for i in range(100, 160)]]


@pytest.fixture(scope="module")
def odd_rows(spark):
    rows = spark.createDataFrame([(i, t, "xa" if i else None, None, None) for i, t in ODD], DOCUMENTS)
    clash = ["row", "key", "ids", "hash", "block", "fingerprint", "component", "keep", "score", "document", "start", "held"]
    return rows.withColumns({name: F.lit("extra") for name in clash}).repartition(3)


def some_labels(spark):
    return spark.createDataFrame([(5, 1, 0), (100, 1, 0), (None, 1, None), (2, 0, 1), (5, 1, 0)], "doc_id long, quality int, toxic int")


def some_benchmark(spark):
    return spark.createDataFrame([(1, None), (2, ""), (3, "the same copy of one text the same copy of one text"), (None, "short")], "item_id long, text string")


ROWS_OUT = {
    "pack": lambda s, d: packing.pack_documents(d, default_tokenizer()),
    "shard": lambda s, d: sharding.shard_documents(d),
    "near duplicates": lambda s, d: simhash_dedup.near_duplicate_groups(d),
    "edited": lambda s, d: fingerprints.edited_fingerprints(d),
    "quality": lambda s, d: quality.judge_quality(d.select("doc_id", "lang", "text"), some_labels(s)),
    "language": lambda s, d: language_id.identify_languages(d, *language_id.language_trees(d)),
    "score": lambda s, d: lm_scoring.score_texts(d.withColumn("held_out", F.lit(False))),
}
FILTERS = {
    "good": lambda s, d: quality.good_documents(d, some_labels(s)),
    "known language": lambda s, d: language_id.in_known_language(d),
    "one of each": lambda s, d: simhash_dedup.without_near_duplicates(d),
    "no benchmark": lambda s, d: decontamination.without_benchmark_passages(d, some_benchmark(s)),
}


@pytest.mark.parametrize("name", ROWS_OUT)
def test_odd_rows_and_empty_tables_have_a_result_each(spark, odd_rows, name):
    found = [r.doc_id for r in ROWS_OUT[name](spark, odd_rows).select("doc_id").collect()]
    if name == "pack":
        assert set(found) == {i for i, _ in ODD}
    else:
        assert sorted(found, key=str) == sorted((i for i, _ in ODD), key=str)
    assert ROWS_OUT[name](spark, odd_rows.where("false")).count() == 0


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_whole_rows_of_odd_tables(spark, odd_rows, name):
    kept = FILTERS[name](spark, odd_rows)
    assert kept.columns == odd_rows.columns
    ids = {r.doc_id for r in kept.collect()}
    copies = ids & set(range(100, 160))
    assert len(copies) == {"one of each": 1, "no benchmark": 0}.get(name, 60)
    assert FILTERS[name](spark, odd_rows.where("false")).count() == 0


def test_packed_pieces_hold_every_id_once(spark, odd_rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows = odd_rows.where("doc_id != 5").select("doc_id", "text")
    pieces = packing.pack_documents(rows, default_tokenizer(), window=256).orderBy("doc_id", "start").collect()
    ids, windows = {}, {}
    for p in pieces:
        ids[p.doc_id] = ids.get(p.doc_id, b"") + bytes(p.ids)
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc_id, text in ((r.doc_id, r.text) for r in rows.collect()):
        assert np.frombuffer(ids[doc_id], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in windows.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_open_windows_choose_the_tightest_fit():
    rng, windows, free = random.Random(3), packing.OpenWindows(100), []
    for length in sorted((rng.randint(1, 100) for _ in range(500)), reverse=True):
        fitting = [room for room in free if room >= length]
        window, offset = windows.place(length)
        if fitting:
            assert free[window] == min(fitting) == 100 - offset
            free[window] -= length
        else:
            assert window == len(free) and offset == 0
            free.append(100 - length)


def test_token_blocks_round_trip(spark, tmp_path):
    ids = np.random.default_rng(1).integers(0, 2**32, 1000, dtype="uint64").astype("<u4").tobytes()
    assert token_files.from_planes(token_files.to_planes(ids), 1000) == ids
    from tokenizers import Tokenizer

    tokenizer, texts = Tokenizer.from_file(default_tokenizer()), [*texts_of(30), "", "a " * 900]
    token_files.write_token_blocks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path / "t"), default_tokenizer(), block_ids=64)
    start = 0
    for row in token_files.read_token_documents(spark, str(tmp_path / "t")).orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert row.doc_id == len(texts) - 1


def test_shards_are_even_though_one_text_fills_a_third(spark):
    rows = [(i, "one text many times " * 20) for i in range(2000)] + [(2000 + i, t) for i, t in enumerate(texts_of(4000))]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=10).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 10 and sizes.max() - sizes.min() <= 2 * placed["size"].max()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_trie_join_connects_what_all_pairs_would(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(300)}
    for value in list(values)[:80]:
        for _ in range(4):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value)
    cluster = rng.getrandbits(64)
    values = sorted(values | {cluster ^ (i * 0x0101) for i in range(256)})
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if (a ^ b).bit_count() <= 4:
                root[find(a)] = find(b)
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    links = simhash_dedup.near_links(spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long"), 4)
    groups = {r.node: r.component for r in connected_components(links).collect()}
    expected, got = {}, {}
    for v in values:
        expected.setdefault(find(v), set()).add(v)
        got.setdefault(groups.get(signed[v], signed[v]), set()).add(v)
    assert sorted(map(sorted, expected.values())) == sorted(map(sorted, got.values()))


def test_long_chain_is_one_component(spark):
    links = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(501)}


def test_permuted_blocks_find_all_near_fingerprints(spark):
    rng = random.Random(7)
    base = [rng.getrandbits(63) for _ in range(200)]
    other = [v ^ sum(1 << b for b in rng.sample(range(63), k % 6)) for k, v in enumerate(base)]
    tables = [spark.createDataFrame([(v,) for v in side], "fingerprint long") for side in (base, other)]
    got = {tuple(r) for r in fingerprints.fingerprints_within(*tables, radius=3).collect()}
    assert got == {(a, b) for a in base for b in other if (a ^ b).bit_count() <= 3}


def test_edited_text_takes_its_end_from_the_next_document(spark):
    import hashlib

    texts = ["abcdef", "éü x", "", "the last one"]
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, edited in enumerate(["abcéü ", "éü", "", "the laabcdef"]):
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(texts[i])


def test_passages_are_found_with_single_words_replaced(spark):
    items = [t.lower() for t in texts_of(5, seed=9)]
    changed = items[1].split()
    changed[6] = changed[15] = "otherword"
    docs = [(1, f"before it {items[0].upper()} and after"), (2, " ".join(["start", *changed])), (3, texts_of(1, seed=11)[0]), (4, " ".join(items[2].split()[:5]))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.doc_word) for r in found} == {(1, 0, 2), (2, 1, 1)}


def test_language_of_texts_kept_aside(spark):
    rows = [(t, lang) for lang in SYLLABLES for t in texts_of(40, lang=lang)]
    languages, trees = language_id.language_trees(spark.createDataFrame(rows, "text string, lang string"))
    aside = [(t, lang) for lang in SYLLABLES for t in texts_of(20, seed=99, lang=lang)] + [("123 !?", "und"), (None, "und")]
    result = language_id.identify_languages(spark.createDataFrame(aside, "text string, expected string"), languages, trees).collect()
    assert len(result) == 42 and all(r.expected == r.lang_pred and 0 <= r.score <= 1 for r in result)


def test_texts_in_no_learned_language_are_dropped(spark):
    rng = random.Random(8)
    rows = [(i, t, lang) for lang in SYLLABLES for i, t in enumerate(texts_of(60, lang=lang))]
    # Made up: random letters, and sentences in languages that were not learned.
    foreign = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(50)) for _ in range(20)]
    foreign += ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan.", "Все люди рождаются свободными и равными."]
    documents = spark.createDataFrame(rows + [(1000 + i, t, None) for i, t in enumerate(foreign)], "doc_id long, text string, lang string")
    kept = [r.doc_id for r in language_id.in_known_language(documents).collect()]
    assert len(kept) == len(rows) and max(kept) < 1000


def test_unlike_text_is_judged_bad(spark):
    good, junk = texts_of(80), [" ".join(f"{w}!!" for w in t.upper().split()) for t in texts_of(10, seed=4)]
    documents = spark.createDataFrame([(i, "xa", t) for i, t in enumerate(good + junk)], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in quality.judge_quality(documents, labels).where("not keep").collect()} == set(range(80, 90))


def test_text_of_repeated_words_is_judged_bad(spark):
    # Made-up junk: words of the trusted texts, each many times in a row, and one phrase over and over.
    rng, good = random.Random(6), texts_of(80)
    words = " ".join(good).split()
    junk = [" ".join(w for w in rng.sample(words, 5) for _ in range(30)) for _ in range(10)] + [" ".join(words[:7] * 20)]
    documents = spark.createDataFrame([(i, "xa", t) for i, t in enumerate(good + junk)], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in quality.judge_quality(documents, labels).where("not keep").collect()} == set(range(80, 91))


def test_repeated_pairs_of_words_stay_within_a_text():
    words = Words([b"a b a b a", b"a b", b"", b"c c c", b"a b x x y a b"])
    assert np.flatnonzero(words.repeated()).tolist() == [3, 4, 9, 16]
    assert np.flatnonzero(words.repeated(within=2)).tolist() == [3, 4, 9]


def test_byte_probabilities_sum_to_one():
    words = Words([t.encode() for t in texts_of(30)])
    grams, counts = words.gram_counts(np.bincount(words.of_token), 3)
    trie = lm_scoring.ContextTrie(grams, counts, 3)
    for before in (b"\x20", b"\x20k", b"\x20ka", b"kalo", b"zzz", b"alq"):
        eight = np.array([int.from_bytes((b"\0" * 7 + before)[-7:] + bytes([b]), "little") for b in range(256)], dtype="uint64")
        assert np.exp(trie.of_bytes(eight, np.full(256, len(before)))).sum() == pytest.approx(1)


def test_part_of_the_trie_predicts_like_the_whole(spark):
    order, taught = 4, Words([t.encode() for lang in SYLLABLES for t in texts_of(40, lang=lang)])
    grams, counts = taught.gram_counts(np.bincount(taught.of_token), order)
    words = Words([b"kalo wel zz schuka", sentence(random.Random(5)).encode()])
    contexts = lm_scoring.contexts_of(words.gram_counts(np.ones(len(words.keys), dtype="int64"), order)[0], order)
    whole = spark.createDataFrame([(int(g), 0, int(n)) for g, n in zip(grams, counts, strict=True)], "key long, lang int, n long")
    part = lm_scoring.with_contexts(spark.createDataFrame([(0, int(c)) for c in contexts], "block int, key long"), whole).toPandas()
    assert len(part) < len(grams)
    keys, n = part["key"].to_numpy().view("uint64"), part["n"].to_numpy()
    assert np.allclose(lm_scoring.ContextTrie(keys, n, order).of_words(words), lm_scoring.ContextTrie(grams, counts, order).of_words(words))
    trees = [language_id.tree_table(np.sort(g), c[np.argsort(g)][:, None].astype(float), order) for g, c in ((keys, n), (grams, counts))]
    assert np.allclose(trees[0].of_words(words), trees[1].of_words(words))


def test_word_probabilities_of_each_language_sum_to_one():
    by_language = [texts_of(400, seed=2, lang=lang) for lang in SYLLABLES]
    words, taught = Words([t.encode() for texts in by_language for t in texts]), [Words([t.encode() for t in texts]) for texts in by_language]
    found = [w.gram_counts(np.bincount(w.of_token), 4) for w in taught]
    shares = np.array([len(w.of_token) for w in taught]) / len(words.of_token)
    grams, counts = (np.concatenate(parts) for parts in zip(*found, strict=True))
    _, likelier = lm_scoring.by_bytes(words, grams, np.repeat([0, 1], [len(g) for g, _ in found]), counts, shares, 4)
    known = np.bincount(words.of_token) / len(words.of_token)
    assert (known[:, None] * np.exp(likelier)).sum(axis=0) == pytest.approx([1, 1], abs=0.005)


def test_base_score_and_counts(spark):
    from collections import Counter
    from math import log10

    texts = [*texts_of(20), "", "New words"]
    rows = [(i, t, i % 5 == 0) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").withColumn("lang", F.expr("if(doc_id % 3 = 0, null, 'xa')"))
    result = {r.doc_id: r for r in lm_scoring.score_texts(documents).collect()}
    tokens = {i: [*t.lower().split(), None] for i, t, _ in rows}
    seen = Counter(w for i, _, aside in rows if not aside for w in tokens[i])
    total, distinct = sum(seen.values()), len(seen)
    for i, r in result.items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[i]), sum(seen[w] > 0 for w in tokens[i]), total)
        assert r.base_score == pytest.approx(sum(log10((seen[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens[i]))
        assert r.score < 0


def test_new_texts_are_likelier_than_by_word_frequency(spark):
    # Made-up texts in two languages; a tenth is held out.
    rng = random.Random(3)
    lexicon = {lang: sentence(rng, lang, 300).split() for lang in SYLLABLES}
    rows = [(i, " ".join(rng.choices(lexicon[lang], k=80)), lang, i % 10 == 0) for i, lang in enumerate([*SYLLABLES] * 105)]
    scored = lm_scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, held_out boolean"))
    assert scored.where("held_out and score <= base_score").count() == 0


def test_language_trees_take_little_memory_besides_the_table():
    rng = np.random.default_rng(5)
    words = Words([b" ".join(rng.bytes(5).hex().encode() for _ in range(20_000))])
    grams, _ = words.gram_counts(np.ones(len(words.keys), dtype="int64"), 4)
    grams = np.sort(grams)
    seen = rng.integers(1, 9, (len(grams), 24))
    tracemalloc.start()
    trees = language_id.tree_table(grams, seen, 4)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 7 * trees.values.nbytes


def test_words_of_one_training_text_only():
    words = Words([b"a b a", b"b c", b"c d"])
    learn = np.array([True, True, False])
    n = np.bincount(words.of_token[:5], minlength=len(words.keys))
    assert lm_scoring.only_here(words, learn, n).tolist() == [0, 2, 4]
    assert lm_scoring.only_here(words, learn, n + 1).tolist() == []


def test_rules_decide_and_templates_judge_the_rest(spark):
    urls = [(f"https://WWW.a{i % 7}.com/{lang}/{i}?q", i) for i in range(70) for lang in ("fr", "de")] + [(f"http://b.net/{lang}/{i}#x", 1000 + i) for i in range(9) for lang in ("fr", "de")]
    odd = [(None, 1), ("no scheme", 2), ("x://", 3), ("x://Host", 4)]
    pages = spark.createDataFrame(urls + odd, "url string, page_id long").withColumn("template", F.lit("extra"))
    rows = url_templates.judge_urls(pages).collect()
    assert len(rows) == len(urls) + len(odd)
    for r in rows:
        if r.path:
            assert r.verdict == ("allow" if r.path.startswith("/fr/") else "block")
            assert r.rule == (None if r.host == "b.net" else f"com/{r.path[1:3]}/")
    assert sorted((r.host, r.path) for r in rows if not r.path) == [("", ""), ("", ""), ("", ""), ("host", "")]
    assert url_templates.judge_urls(pages.where("false")).count() == 0


def test_a_small_section_among_many_keeps_its_own_verdict(spark):
    urls = [f"http://a.com/section{i % 40}/{i}" for i in range(800)] + [f"http://a.com/de/{i}" for i in range(20)]
    urls += [f"http://b.net/{section}/{i}" for section in ("de", "section7") for i in range(900, 906)]
    # A part of the section that has pages enough to be told apart, but no labels.
    urls += [f"http://b.net/de/news/{i}" for i in range(8)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_templates.judge_urls(pages, rules=[("allow", "a.com/"), ("block", "a.com/de/")]).collect()
    assert len(rows) == len(urls) and all((r.verdict == "block") == r.path.startswith("/de/") for r in rows)


def test_pipeline_over_a_folder(spark, tiny):
    import corpus_pipeline

    pieces = corpus_pipeline.run(spark, tiny)
    assert 0 < pieces.select("doc_id").distinct().count() < spark.read.parquet(os.path.join(tiny, "documents.parquet")).count()


def test_scores_do_not_depend_on_how_blocks_are_grouped(spark):
    # Made-up words: 2.5 MB of text, so that there are three blocks.
    words = F.expr("array_join(transform(sequence(1, 6000), i -> conv(abs(xxhash64(id, i)) % 50000, 10, 36)), ' ')")
    documents = spark.range(110).select(F.col("id").alias("doc_id"), words.alias("text"), F.lit("en").alias("lang"), (F.col("id") % 10 == 0).alias("held_out"))
    at_once, grouped = (lm_scoring.score_texts(documents, block_mb=1, groups=groups) for groups in (1, 2))
    assert len({path.rsplit("/", 2)[1] for path in grouped.inputFiles()}) == 2
    assert grouped.count() == 110 and grouped.exceptAll(at_once).isEmpty()
