"""Merkle manifests against a plain tree, on made-up rows."""

from hashlib import sha256

import numpy as np
import pytest

from clickwell.llm.manifest import address, check_documents, nodes_in, write_manifest
from clickwell.session import run_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, tree string, size int, digest string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(level):
    """The root, and for every leaf the nodes before and after it and its ancestors in their runs of 16."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for node, place in enumerate(at):
            first = place - place % 16
            paths[node].append(("".join(level[first:place]), "".join(level[place + 1:first + 16])))
            at[node] = place // 16
        level = [digest("".join(level[k:k + 16])) for k in range(0, len(level), 16)]
    return level[0], paths


def expected(rows):
    sources = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf(row))):
        sources.setdefault(row[3], []).append(leaf(row))
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    trees = [plain_tree(sources[name]) for name in names]
    root, above = plain_tree([top for top, _ in trees])
    return sorted((hashed, top, root, digest("".join(b + a for b, a in path + upper)))
                  for name, (top, paths), upper in zip(names, trees, above, strict=True) for hashed, path in zip(sources[name], paths, strict=True))


def manifest_of(spark, rows):
    table = spark.createDataFrame([(*row, "extra", 1, "extra") for row in rows], DOCUMENTS).repartition(4)
    path = f"{run_dir(spark, 'manifest-test')}/rows"
    write_manifest(table, path)
    return table, path


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_addresses_fill_the_block_with_small_subtrees_together(levels):
    places = [address(levels, depth, np.arange(16 ** depth)) for depth in range(levels)]
    assert sorted(np.concatenate(places).tolist()) == list(range(nodes_in(levels)))
    if levels == 4:  # halves of two levels each: a node with its 16 children
        assert places[3][:16].tolist() == list(range(places[2][0] + 1, places[2][0] + 17))


def test_proofs_lead_to_the_root_of_a_plain_tree(spark):
    rows = [(k, f"Text {k}", "en", "large" if k % 3 else f"s{k % 40}", 5) for k in range(7000)]  # the large source takes two blocks
    table, path = manifest_of(spark, rows)
    found = check_documents(path, table).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == expected(rows)
    assert all(r.verified and r.folded_root == r.root and r.received == r.leaf for r in found)


def test_altered_and_missing_rows_are_found(spark):
    rows = [(k, f"Text {k}", None, "a" if k % 2 else None, k) for k in range(50)]
    table, path = manifest_of(spark, rows)
    received = table.where("doc_id != 7").selectExpr("doc_id", "if(doc_id = 8, lower(text), text) AS text", "lang", "source", "n_chars")
    found = {r.doc_id: r for r in check_documents(path, received).collect()}
    assert {k for k, r in found.items() if not r.verified} == {7, 8} and len(found) == 50
    assert found[7].folded_root is None and found[8].folded_root not in (None, found[8].root)


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (1, "", "", "", 0), (2, "É" * 50_000, "-", "-", -5), *[(3, "same", "en", "a", 4)] * 40, (3, "other", "en", "a", 5)]
    table, path = manifest_of(spark, rows)
    found = check_documents(path, table).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == expected(rows)
    assert all(r.verified for r in found)
    empty, path = manifest_of(spark, [])
    assert check_documents(path, empty).count() == 0
