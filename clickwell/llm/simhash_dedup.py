"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Every bit of a fingerprint is the majority vote of the hashes of a document's
word shingles, so similar texts differ in few bits. Fingerprints form a binary
trie. The self-join walks pairs of trie nodes together, adds up the bits in
which their paths differ, and leaves a pair once the allowed distance is
exceeded.

The walk is spread over the cluster by the trie's top 16 levels. Of four
16-bit quarters, two fingerprints within four bits must have one that differs
in at most one bit. So the trie is built four times, each time with another
quarter on top, and only node pairs at depth 16 with at most one differing bit
are followed down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.llm.components import connected_components
from clickwell.llm.word_encoder import groups_by_size, text_rows
from clickwell.session import materialize

QUARTER = 16
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, shingle: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles, repeats included."""
    import numpy as np
    from xxhash import xxh64_intdigest

    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashes = [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:].tolist(), strict=False)]
    votes = np.zeros(64, dtype="int64")
    for at in range(0, len(hashes), 1 << 16):
        some = np.array(hashes[at:at + (1 << 16)], dtype="<u8")
        votes += np.unpackbits(some.view("uint8").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` of every row."""
    def compute(batches):
        import pyarrow as pa

        for group in groups_by_size(text_rows(batches, "doc_id", "text", "text_hash")):
            ids, texts, hashes = zip(*group, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(hashes, pa.int64()), pa.array([fingerprint(t, shingle) for t in texts], pa.int64())],
                ["doc_id", "text_hash", "fingerprint"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                             F.xxhash64("text").alias("text_hash"))
    return texts.mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def _join(label, a, b):
    """Merge the groups of ``a`` and ``b`` pairwise; a group's label is its first member."""
    import numpy as np

    while True:
        one, two = label[a], label[b]
        apart = one != two
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(one, two)[apart], np.minimum(one, two)[apart])
        while (label[label] != label).any():
            label = label[label]


def trie_groups(values, a_from, a_to, b_from, b_to, errors, depth: int, distance: int, at_once: int = 1 << 18):
    """Group members of ``values`` that are linked by the given node pairs.

    A node is a range of ``values`` that share their first ``depth`` bits, in
    ascending order. Returns each value's group as the position of its first
    member. Pairs of nodes already in one group are not followed, so a dense
    cluster of n fingerprints does not cost n squared comparisons."""
    import numpy as np

    label = np.arange(len(values))
    set_before: dict[int, np.ndarray] = {}
    stack = [(depth, np.stack([a_from, a_to, b_from, b_to, errors]).astype("int64"))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > at_once:
            stack.append((depth, pairs[:, at_once:]))
            pairs = pairs[:, :at_once]
        a, a_end, b, b_end, errors = pairs
        steps = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])
        joined = (steps[a] == steps[a_end - 1]) & (steps[b] == steps[b_end - 1]) & (label[a] == label[b])
        size = (a_end - a) * (b_end - b)
        few = ~joined & ((size <= 64) | (depth == 64))
        if few.any():
            rows, width = size[few], (b_end - b)[few]
            which = np.repeat(np.arange(len(rows)), rows)
            nth = np.arange(len(which)) - np.repeat(np.cumsum(rows) - rows, rows)
            left, right = a[few][which] + nth // width[which], b[few][which] + nth % width[which]
            near = np.bitwise_count(values[left] ^ values[right]) <= distance
            label = _join(label, left[near], right[near])
        more = ~joined & ~few
        if not more.any():
            continue
        a, a_end, b, b_end, errors = pairs[:, more]
        if depth not in set_before:
            bit = (values >> np.uint64(63 - depth)) & np.uint64(1)
            set_before[depth] = np.concatenate([[0], np.cumsum(bit.astype("int64"))])
        ones = set_before[depth]
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        below = np.concatenate([
            np.stack([a, a_mid, b_mid, b_end, errors + 1]),
            np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, a != b],
            np.stack([a, a_mid, b, b_mid, errors]),
            np.stack([a_mid, a_end, b_mid, b_end, errors])], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= distance)]
        if below.shape[1]:
            stack.append((depth + 1, below))
    return label


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits.

    ``distinct`` holds each ``fingerprint`` once. The links span the groups of
    each part of the trie, which joins the same fingerprints as all close pairs
    would, without listing those pairs."""
    if not 0 <= distance <= 7:
        raise ValueError("four quarters with at most one differing bit each cover distances up to 7")
    value = F.expr(f"shiftleft(fingerprint, {QUARTER} * quarter) | shiftrightunsigned(fingerprint, 64 - {QUARTER} * quarter)")
    turned = distinct.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("quarter")).select(
        "quarter", F.when(F.col("quarter") == 0, F.col("fingerprint")).otherwise(value).alias("value"))
    top = turned.withColumn("top", F.shiftrightunsigned("value", 64 - QUARTER).cast("int"))
    # A node meets itself and each sibling one bit away; of two siblings the smaller one is the meeting place.
    places = F.expr(f"filter(transform(sequence(-1, {QUARTER - 1}), i -> if(i < 0, top, top ^ shiftleft(1, i))), n -> n <= top)")
    nodes = top.select("quarter", "value", F.explode(places).alias("place")).select(
        (F.shiftleft(F.col("quarter").cast("long"), QUARTER) + F.col("place")).alias("node"), "value")

    def walk(batches):
        import numpy as np
        import pyarrow as pa

        def links(node, value):
            group = (node << QUARTER) | (value >> np.uint64(64 - QUARTER)).astype("int64")
            starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            ends = np.append(starts[1:], len(group))
            own = (group[starts] & (1 << QUARTER) - 1) == node[starts] & (1 << QUARTER) - 1
            # Ranges of one meeting place follow each other, its own members first.
            first = np.maximum.accumulate(np.where(np.concatenate([[True], node[starts][1:] != node[starts][:-1]]), np.arange(len(starts)), 0))
            meets = own[first]
            a = first[meets]
            label = trie_groups(value, starts[a], ends[a], starts[meets], ends[meets], ~own[meets], QUARTER, distance)
            linked = np.flatnonzero(label != np.arange(len(label)))
            turn = (node[linked] >> QUARTER).astype("uint64") * np.uint64(QUARTER)

            def back(v):
                return ((v >> turn) | np.where(turn > 0, v << (np.uint64(64) - turn) % np.uint64(64), np.uint64(0))).view("int64")

            return pa.RecordBatch.from_arrays([pa.array(back(value[linked])), pa.array(back(value[label[linked]]))], ["a", "b"])

        held, rows = [], 0
        for batch in batches:
            held.append((batch.column("node").to_numpy(), batch.column("value").to_numpy().view("uint64")))
            rows += len(held[-1][0])
            if rows >= 1 << 18 and held[0][0][0] != held[-1][0][-1]:
                node, value = (np.concatenate(c) for c in zip(*held, strict=True))
                whole = np.searchsorted(node, node[-1])
                yield links(node[:whole], value[:whole])
                held, rows = [(node[whole:], value[whole:])], len(node) - whole
        if rows:
            yield links(*(np.concatenate(c) for c in zip(*held, strict=True)))

    # Unsigned order of the values within a node.
    return nodes.repartition("node").sortWithinPartitions("node", F.expr("value ^ shiftleft(1L, 63)")).mapInArrow(
        walk, "a long, b long").distinct()


def near_duplicate_groups(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` per row.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` that can be reached.
    Texts are lower-cased in A-Z and cut into words at ASCII white space. A
    text with fewer words than a shingle is one shingle; a null or wordless
    text has fingerprint zero and is linked like any other. Equal fingerprints
    are compared once, so groups of copies may have any size. Null ``doc_id``
    values never name a component that has another. Other columns are ignored;
    an empty table gives no rows."""
    rows = materialize(fingerprints(documents, shingle))
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(near_links(distinct, distance))
    rooted = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    named = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(named, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, the one with the
    smallest ``doc_id``, with all its columns. A repeated row stays once."""
    groups = near_duplicate_groups(documents, shingle, distance)
    named = F.coalesce("component_id", "fingerprint")
    kept = groups.groupBy(F.col("component_id").isNull().alias("unnamed"), named.alias("name")).agg(
        F.min_by(F.struct("doc_id", "text_hash"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("kept"))
    kept = kept.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    rows = documents.select(F.struct(*documents.columns).alias("document"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    same = rows["id"].eqNullSafe(kept["kept_id"]) & (rows["hash"] == kept["kept_hash"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "hash"]).select("document.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
