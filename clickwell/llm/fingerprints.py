"""SimHash fingerprints of whole texts, and finding those that are near.

The hash of every word votes on 64 signed bits with the word's weight, the
square of its length: long words say more about a text than the short ones
that all texts share. A fingerprint bit is set if the votes for it outweigh
those against. Votes are sums, so they are aggregated like any other column;
two 32-bit counters share each 64-bit sum.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.session import materialize

WHITE_SPACE = r"[ \t\n\x0B\f\r]+"
#: Letters of a word that count towards its weight.
WEIGHED_LETTERS = 16


def vote_sums() -> list[Column]:
    """Aggregates over the columns ``hash`` and ``weight``: sum ``k`` counts
    bit ``k`` in its lower half and bit ``k + 32`` in its upper half. A half
    overflows only after 16 million words of the greatest weight."""
    lanes = F.lit((1 << 32) + 1)
    pairs = [F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(lanes) * F.col("weight")).alias(f"votes{k}") for k in range(32)]
    return [F.sum("weight").alias("all_votes"), *pairs]


def majority() -> Column:
    """The fingerprint that the columns of ``vote_sums`` stand for."""
    bits = F.lit(0).cast("long")
    for k in range(32):
        low, high = F.col(f"votes{k}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"votes{k}", 32)
        for bit, votes in ((k, low), (k + 32, high)):
            mask = F.lit((1 << bit) - (1 << 64 if bit == 63 else 0))
            bits = bits.bitwiseOR(F.when(2 * votes > F.col("all_votes"), mask).otherwise(F.lit(0).cast("long")))
    return bits


def text_fingerprints(texts: DataFrame, *key: str) -> DataFrame:
    """``key`` and ``fingerprint`` of each row's column ``text``.

    Rows with equal keys count as one text. Wordless and null texts have
    fingerprint 0. An empty table gives no rows."""
    terms = texts.select(*key, F.explode(F.split(F.coalesce("text", F.lit("")), WHITE_SPACE)).alias("term"))
    length = F.least(F.char_length("term"), F.lit(WEIGHED_LETTERS)).cast("long")
    votes = terms.select(*key, F.xxhash64("term").alias("hash"), (length * length).alias("weight")).groupBy(*key).agg(*vote_sums())
    return votes.select(*key, majority().alias("fingerprint"))


def likeness(one: str, other: str) -> Column:
    """Share of bits that two fingerprints have in common."""
    return 1 - F.bit_count(F.col(one).bitwiseXOR(F.col(other))) / 64


def fingerprints_within(queries: DataFrame, corpus: DataFrame, radius: int = 3) -> DataFrame:
    """``query`` and ``fingerprint``: all distinct fingerprints of ``corpus``
    within ``radius`` differing bits of those of ``queries``.

    The 64 bits are cut into ``radius + 2`` blocks. Two fingerprints within the
    radius agree in at least two blocks, so for each pair of blocks there is a
    table keyed by their bits, and every table is searched. Both inputs have a
    column ``fingerprint``; equal ones are searched once."""
    n = radius + 2
    edges = [64 * k // n for k in range(n + 1)]
    blocks = [F.shiftrightunsigned("fingerprint", edges[k]).bitwiseAND(F.lit((1 << edges[k + 1] - edges[k]) - 1)) for k in range(n)]
    keys = F.array(*[F.struct(F.lit(t).alias("table"), F.shiftleft(blocks[a], 32).bitwiseOR(blocks[b]).alias("bits"))
                     for t, (a, b) in enumerate(combinations(range(n), 2))])

    def tables(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.inline(keys))

    near = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint"))) <= radius
    return tables(queries, "query").join(tables(corpus, "fingerprint"), ["table", "bits"]).where(near).select("query", "fingerprint").distinct()


def _in_blocks(documents: DataFrame, block_mb: int) -> DataFrame:
    """``documents`` with ``block``: consecutive ``doc_id`` ranges of about
    ``block_mb`` of text. Boundaries are quantiles, looked up in two steps."""
    n_bytes, = documents.agg(F.sum(F.octet_length("text"))).first()
    n = max(1, (n_bytes or 0) // (block_mb << 20))
    width = max(1, int(n ** 0.5))
    cuts = sorted(set(documents.approxQuantile("doc_id", [k / n for k in range(1, n)], min(0.01, 0.1 / n)))) if n > 1 else []
    if not cuts:
        return documents.withColumn("block", F.lit(0))
    groups = [cuts[k:k + width] for k in range(0, len(cuts), width)]

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda cut: cut <= F.coalesce("doc_id", F.lit(-1 << 63))))

    group = below(F.array(*[F.lit(g[0]) for g in groups]))
    inner = F.get(F.array(*[F.array(*map(F.lit, g)) for g in groups]), group - 1)
    return documents.withColumn("block", F.when(group > 0, (group - 1) * width + below(inner)).otherwise(0))


def edited_fingerprints(documents: DataFrame, block_mb: int = 16) -> DataFrame:
    """How far a fingerprint follows an edit: each document against itself with
    its second half overwritten by the start of the next document.

    Returns ``doc_id``, ``n_chars`` (code points), ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (likeness to the edited text's and to the next document's fingerprint).
    "Next" is by ascending ``doc_id``, and the first follows the last; null ids
    come first, and equal ids are ordered by a hash of the text. Null text
    counts as empty. Other columns are ignored; an empty table gives no rows.

    Documents are laid out in blocks of consecutive ids, so that the next text
    is at hand after one shuffle; each block also gets a copy of the next
    block's first document."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = _in_blocks(texts, block_mb).withColumn("hash", F.xxhash64("text"))
    order = F.struct(F.col("doc_id").isNotNull(), "doc_id", "hash")
    # One row per block: its first document and the block before it, in a ring.
    heads = texts.groupBy("block").agg(F.min(order).alias("first"))
    ring = Window.orderBy("block")
    last = heads.agg(F.max("block").alias("last"))
    heads = materialize(heads.withColumn("before", F.lag("block").over(ring)).crossJoin(F.broadcast(last)).select(
        "block", F.coalesce("before", "last").alias("before"), F.col("first.hash").alias("hash"), F.col("first.doc_id").alias("first_id")))
    guests = texts.join(F.broadcast(heads), ["block", "hash"]).where(F.col("doc_id").eqNullSafe(F.col("first_id"))).groupBy("before", "block").agg(
        F.first("text").alias("text"))
    rows = texts.select("block", "doc_id", "hash", "text", F.lit(None).cast("long").alias("guest")).union(
        guests.select("before", F.lit(None).cast("long"), F.lit(None).cast("long"), "text", F.shiftleft(F.col("block").cast("long"), 32)))

    along = Window.partitionBy("block").orderBy(F.col("guest").isNotNull(), F.col("doc_id").isNotNull(), "doc_id", "hash")
    row = F.shiftleft(F.col("block").cast("long"), 32) + F.row_number().over(along) - 1
    rows = rows.select("guest", "doc_id", "text", row.alias("row"), F.lead("text").over(along).alias("next_text"),
                       F.lead("guest").over(along).alias("next_guest")).where("guest is null")
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    whole = rows.select("row", F.coalesce("next_guest", F.col("row") + 1).alias("next_row"), "doc_id", length.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    # The digest travels with the words as four numbers.
    digest = F.array(*[F.conv(F.substring(F.sha2(F.col("edited").cast("binary"), 256), 16 * k + 1, 16), 16, -10).cast("long") for k in range(4)])
    versions = whole.select("row", "next_row", "doc_id", "n_chars", F.inline(F.array(
        F.struct(F.lit(0).alias("version"), F.col("text").alias("text"), F.array(*[F.lit(0).cast("long")] * 4).alias("digest")),
        F.struct(F.lit(1).alias("version"), F.col("edited").alias("text"), digest.alias("digest")))))
    versions = versions.select("row", "next_row", "doc_id", "n_chars", "version", "text", *[F.col("digest")[k].alias(f"digest{k}") for k in range(4)])
    marked = text_fingerprints(versions, "row", "version", "next_row", "doc_id", "n_chars", *[f"digest{k}" for k in range(4)])

    own, changed = F.col("version") == 0, F.col("version") == 1
    sha256 = F.concat(*[F.lpad(F.lower(F.hex(F.max(F.when(changed, F.col(f"digest{k}"))))), 16, "0") for k in range(4)])
    both = materialize(marked.groupBy("row").agg(
        F.max("next_row").alias("next_row"), F.max("doc_id").alias("doc_id"), F.max("n_chars").alias("n_chars"), sha256.alias("edited_sha256"),
        F.max(F.when(own, F.col("fingerprint"))).alias("fingerprint"), F.max(F.when(changed, F.col("fingerprint"))).alias("edited_fingerprint")))
    following = both.select(F.col("row").alias("next_row"), F.col("fingerprint").alias("next_fingerprint"))
    return both.join(following, "next_row").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"))


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, as hexadecimal digits."""
    rows = edited_fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rows.withColumns({c: F.lpad(F.lower(F.hex(c)), 16, "0") for c in ("fingerprint", "edited_fingerprint")})
