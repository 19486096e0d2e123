"""A Merkle manifest: proof that a dataset still holds the rows it was made of.

Every row's hash is a leaf. The leaves of each source form a tree in which every
``FANOUT`` consecutive nodes share a parent, and the roots of all sources form
another. Trees are stored in blocks of ``BLOCK`` leaves, whose roots are the
leaves of the next round of blocks. A block keeps its nodes in van Emde Boas
order: the upper half of its levels first, then each subtree below, all
arranged the same way again, so that a path from leaf to root stays within few
stretches of memory of any size. Node addresses are computed, not stored.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.session import materialize

FANOUT, STEPS_PER_BLOCK = 16, 3
BLOCK = FANOUT ** STEPS_PER_BLOCK
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCKS = "tree string, block long, size long, nodes binary, top string"
PATH = "path array<struct<before: string, after: string>>"


def _field(name: str) -> Column:
    """A value with its length in front, so that no two rows read alike; ``-`` for null."""
    value = F.col(name).cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))


def row_hash(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of a row's fields as lowercase hex text."""
    return F.sha2(F.concat(*map(_field, fields)), 256)


def nodes_in(levels: int) -> int:
    """Nodes of a full tree with so many levels."""
    return (FANOUT ** levels - 1) // (FANOUT - 1)


def address(levels: int, depth: int, index):
    """Where the nodes ``index`` of a level (the root's is 0) lie in the van Emde
    Boas order of a full tree."""
    at = index * 0
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        below = FANOUT ** (depth - upper)
        at = at + nodes_in(upper) + index // below * nodes_in(levels - upper)
        index, depth, levels = index % below, depth - upper, levels - upper
    return at


def steps_to_top(size: int) -> int:
    """Steps from the leaves to the top of a block in a tree of ``size`` leaves.
    All blocks of a tree with several end at the same height."""
    return next((steps for steps in range(STEPS_PER_BLOCK) if FANOUT ** steps >= size), STEPS_PER_BLOCK)


def _built_block(key, table):
    """For ``applyInArrow``: the nodes of one block above its leaves, and its top."""
    import numpy as np
    import pyarrow as pa

    table = table.sort_by("position")
    size = table["size"][0].as_py()
    steps, level = steps_to_top(size), table["digest"].to_pylist()
    nodes = np.zeros((nodes_in(steps + 1), 32), dtype="uint8")
    for depth in range(steps, -1, -1):
        nodes[address(steps + 1, depth, np.arange(len(level)))] = np.frombuffer(bytes.fromhex("".join(level)), dtype="uint8").reshape(-1, 32)
        if depth:
            level = [sha256("".join(level[at:at + FANOUT]).encode()).hexdigest() for at in range(0, len(level), FANOUT)]
    return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "size": [size], "nodes": [nodes.tobytes()], "top": level})


def siblings(nodes: bytes, size: int, block: int) -> list[list[tuple[str, str]]]:
    """For every leaf of a stored block, the digests before and after it and each
    of its ancestors among the children of one parent, as hex text, from the leaf up."""
    import numpy as np

    steps, n = steps_to_top(size), min(BLOCK, size - block * BLOCK)
    stored, paths, count = np.frombuffer(nodes, dtype="uint8").reshape(-1, 32), [[] for _ in range(n)], n
    for step in range(steps):
        level = stored[address(steps + 1, steps - step, np.arange(count))].tobytes().hex()
        around = []
        for node in range(count):
            first = node - node % FANOUT
            around.append((level[64 * first:64 * node], level[64 * (node + 1):64 * min(first + FANOUT, count)]))
        for leaf, path in enumerate(paths):
            path.append(around[leaf // FANOUT ** step])
        count = -(-count // FANOUT)
    return paths


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``position`` in the order of their ``tree`` (equal rows
    in any order), and the ``size`` of it. Rows are sorted in ranges that
    may cut through a tree, so a tree may hold any share of them."""
    order = [*order, "tie"]
    ranged = materialize(materialize(rows.withColumn("tie", F.monotonically_increasing_id())).repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()))
    in_tree = Window.partitionBy("tree")
    parts = ranged.groupBy("tree", "part").agg(F.count("*").alias("rows")).select(
        "tree", "part", F.sum("rows").over(in_tree).alias("size"),
        F.coalesce(F.sum("rows").over(in_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return ranged.withColumn("place", place).join(parts, ["tree", "part"]).withColumn("position", F.col("before") + F.col("place") - 1).drop("tie", "part", "place", "before")


def _write_trees(leaves: DataFrame, path: str) -> int:
    """Write the blocks of all trees, one folder a round, and return the number of rounds.
    ``leaves`` has ``tree``, ``position``, ``size`` and ``digest``."""
    size, rounds = leaves.agg(F.coalesce(F.max("size"), F.lit(0))).first()[0], 0
    while True:
        grouped = leaves.select("tree", (F.col("position") / BLOCK).cast("long").alias("block"), "position", "size", "digest").groupBy("tree", "block")
        grouped.applyInArrow(_built_block, BLOCKS).write.parquet(f"{path}/{rounds}")
        blocks, rounds = leaves.sparkSession.read.schema(BLOCKS).parquet(f"{path}/{rounds}"), rounds + 1
        if size <= BLOCK:
            return rounds
        size = -(-size // BLOCK)
        leaves = blocks.where(F.col("size") > BLOCK).select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest"))


def _blocks(spark: SparkSession, path: str, rounds: int) -> list[DataFrame]:
    return [spark.read.schema(BLOCKS).parquet(f"{path}/{number}") for number in range(rounds)]


def write_manifest(documents: DataFrame, path: str) -> None:
    """Write the manifest of ``documents`` to the new folder ``path``.

    ``entries`` has each row's ``doc_id``, ``source``, hash and place in its
    source, ordered by ``doc_id`` (nulls first, equal ids by hash); ``sources`` has each
    source's root, ordered by name (null first). ``documents`` and ``tops`` hold
    the blocks of both kinds of tree. Only ids and hashes are shuffled.

    Null fields have a mark of their own. Repeated rows are leaves each. Other
    columns are ignored. An empty table has an empty manifest.
    """
    spark = documents.sparkSession
    rows = documents.select(_field("source").alias("tree"), F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id"), row_hash().alias("digest"))
    numbered(rows, "doc_id", "digest").write.parquet(f"{path}/entries")
    rounds = _write_trees(spark.read.parquet(f"{path}/entries"), f"{path}/documents")
    names = spark.read.parquet(f"{path}/entries").groupBy("tree").agg(F.first("source").alias("source"))
    finished = reduce(DataFrame.union, (b.where(F.col("size") <= BLOCK).select("tree", "top") for b in _blocks(spark, f"{path}/documents", rounds)))
    roots = finished.join(names, "tree").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "source", F.col("top").alias("digest"))
    numbered(roots, "source").write.parquet(f"{path}/sources")
    top_rounds = _write_trees(spark.read.parquet(f"{path}/sources"), f"{path}/tops")
    spark.createDataFrame([(rounds, top_rounds)], "documents int, tops int").write.parquet(f"{path}/rounds")


def _leaf_paths(batches):
    """For ``mapInArrow``: the whole path to the root for every leaf of the blocks."""
    import pyarrow as pa

    for batch in batches:
        for row in batch.to_pylist():
            paths = siblings(row["nodes"], row["size"], row["block"])
            above = [(p["before"], p["after"]) for p in row["path"]]
            paths = [[{"before": b, "after": a} for b, a in path + above] for path in paths]
            first = row["block"] * BLOCK
            yield pa.RecordBatch.from_arrays([
                pa.array([row["tree"]] * len(paths), pa.string()), pa.array(range(first, first + len(paths)), pa.int64()),
                pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))], ["tree", "block", "path"])


def _with_paths(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest blocks of all trees with the ``path`` from their top to the root.
    ``tops`` has the path above each whole ``tree``."""
    known = None
    for blocks in reversed(rounds):
        found = blocks.where(F.col("size") <= BLOCK).join(tops, "tree")
        if known is not None:
            found = found.unionByName(blocks.where(F.col("size") > BLOCK).join(known, ["tree", "block"]))
        known = found.select("tree", "block", "size", "nodes", "path").mapInArrow(_leaf_paths, f"tree string, block long, {PATH}")
    return found


def _checked(entries, blocks):
    """For a cogrouped ``applyInArrow``: fold the received hash of each entry of a block up to the root."""
    import pyarrow as pa

    block, rows = blocks.to_pylist()[0], entries.sort_by("position")
    above = [(p["before"], p["after"]) for p in block["path"]]
    proofs, folded = [], []
    for path, digest in zip(siblings(block["nodes"], block["size"], block["block"]), rows["received"].to_pylist(), strict=True):
        path = path + above
        proofs.append(sha256("".join(before + after for before, after in path).encode()).hexdigest())
        for before, after in path if digest else ():
            digest = sha256(f"{before}{digest}{after}".encode()).hexdigest()
        folded.append(digest)
    return pa.table({"tree": rows["tree"], "doc_id": rows["doc_id"], "source": rows["source"], "leaf": rows["digest"], "received": rows["received"],
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def check_documents(path: str, received: DataFrame) -> DataFrame:
    """Hold ``received`` documents against the manifest in ``path``.

    One row per entry of the manifest: ``doc_id``, ``source``, its ``leaf``, the
    ``received`` row's hash, ``subroot`` (its source's), ``root``, ``proof_sha256``
    (of all sibling digests on the way up), ``folded_root`` (what the received row
    and these siblings give) and ``verified``, whether that is the root.

    Rows are found by source and id. Where several share both, an entry takes the
    row with its own hash if there is one. An entry whose row is missing
    has null hashes and isn't verified. Rows that the manifest doesn't have are
    not listed. No entries give no rows.
    """
    spark = received.sparkSession
    counts = spark.read.parquet(f"{path}/rounds").first()
    sources = spark.read.parquet(f"{path}/sources")
    top_blocks = _blocks(spark, f"{path}/tops", counts.tops)
    root = top_blocks[-1].first()
    above_root = spark.createDataFrame([("", [])], f"tree string, {PATH}")
    to_sources = _with_paths(top_blocks, above_root).select("tree", "block", "size", "nodes", "path").mapInArrow(_leaf_paths, f"tree string, block long, {PATH}")
    tops = materialize(to_sources.join(sources.select(F.col("position").alias("block"), F.col("name"), F.col("digest").alias("subroot")), "block").select(F.col("name").alias("tree"), "subroot", "path"))

    rows = materialize(received.select(_field("source").alias("tree"), F.col("doc_id").cast("long").alias("id"), row_hash().alias("received")).distinct())
    entries = spark.read.parquet(f"{path}/entries")
    one, same = rows.groupBy("tree", "id").agg(F.min("received").alias("other")).alias("one"), rows.alias("same")

    def of_row(side):
        return (F.col("entry.tree") == F.col(f"{side}.tree")) & F.col("entry.doc_id").eqNullSafe(F.col(f"{side}.id"))

    found = entries.alias("entry").join(one, of_row("one"), "left").join(same, of_row("same") & (F.col("entry.digest") == F.col("same.received")), "left")
    found = found.select("entry.*", F.coalesce("same.received", "one.other").alias("received"), (F.col("entry.position") / BLOCK).cast("long").alias("block"))
    blocks = _with_paths(_blocks(spark, f"{path}/documents", counts.documents), tops.select("tree", "path"))
    checked = found.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        _checked, "tree string, doc_id long, source string, leaf string, received string, proof_sha256 string, folded_root string")
    root = F.lit(root.top if root else None).cast("string")
    return checked.join(tops.select("tree", "subroot"), "tree").select(
        "doc_id", "source", "leaf", "received", "subroot", root.alias("root"), "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
