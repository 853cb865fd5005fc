from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from geotally.llm.manifest import document_leaf, document_proofs, folded, proof_digest
from tests.llm.support import DOCS, odd_documents


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(doc_id, text, lang, source, n_chars) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a list of nodes, and every node's siblings on the way to it."""
    siblings, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [list(range(i, min(i + 3, len(nodes)))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for own in run:
                for leaf in members[own]:
                    siblings[leaf] += [nodes[k] for k in run if k != own]
        nodes, members = [digest(*(nodes[k] for k in run)) for run in runs], [sum((members[k] for k in run), []) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("count", [1, 4, 28])
def test_proofs_match_a_plain_tree(spark, count):
    rows = odd_documents()[:count]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as tree", "2 as node", "3 as root")
    proofs = document_proofs(docs.withColumn("leaf", document_leaf(docs)))
    assert sorted(proofs.columns) == sorted([*DOCS.replace(" long", "").replace(" string", "").split(", "), "tree", "node", "leaf", "subroot", "root", "path"])
    found = proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof"), folded(F.col("leaf"), F.col("path")).alias("up"),
                          folded(F.sha2("leaf", 256), F.col("path")).alias("wrong")).collect()
    trees: dict = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees.setdefault(r[3], []).append((r[0], plain_leaf(*r)))
    names = sorted(trees, key=lambda s: (s is not None, s or ""))
    own = [plain_tree([leaf for _, leaf in trees[name]]) for name in names]
    root, above = plain_tree([top for top, _ in own])
    want = sorted((str(i), leaf, top, root, digest(*siblings, *rest)) for name, (top, paths), rest in zip(names, own, above)
                  for (i, leaf), siblings in zip(trees[name], paths))
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in found) == want
    assert all(r.up == root and r.wrong != root for r in found)


def test_no_rows_have_no_proofs(spark):
    docs = spark.createDataFrame([], DOCS)
    assert document_proofs(docs.withColumn("leaf", document_leaf(docs))).collect() == []
