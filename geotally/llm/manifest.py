"""Merkle manifest of a table: a digest for every row, for every source and for the whole table.

The rows of a source are the leaves of its tree. Nodes are numbered, so a node's
parent is found by arithmetic, and one aggregation builds a level: it spreads the
children of each parent into ``FANOUT`` columns, and the digest of these columns
put together is the parent. The same columns without a child's own are that
child's siblings, so walking down the levels gives every row its proof. The
roots of the sources form one more tree.

With its proof a single row can be checked against the root without any other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.order import running_totals
from geotally.session import job_folder
from geotally.sources.tables import saved

FANOUT = 3
#: Siblings of one level, as the hex text before and after the node.
PATH = "array<struct<left:string,right:string>>"

_SLOTS = [f"slot{k}" for k in range(FANOUT)]


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record. Every value counts with its length, so no two records have the same text; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on the way up, from left to right within a level."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _parent(at: Column) -> Column:
    return F.floor(at / FANOUT).cast("long")


def _levels(nodes: DataFrame, most: int, folder: str) -> list[DataFrame]:
    """Parents of ``(tree, at, n, node)``, level by level, until each tree has one node.

    ``n`` is the number of nodes that a tree has on a level, ``most`` the largest of them.
    """
    levels, below = [], nodes
    while most > 1:
        slots = [F.max(F.when(F.col("at") % FANOUT == k, F.col("node"))).alias(s) for k, s in enumerate(_SLOTS)]
        parents = (below.where("n > 1").groupBy("tree", _parent(F.col("at")).alias("at"))
                   .agg(F.ceil(F.max("n") / FANOUT).cast("long").alias("n"), *slots).withColumn("node", F.sha2(F.concat_ws("", *_SLOTS), 256)))
        below = saved(parents, f"{folder}/level={len(levels) + 1}")
        levels.append(below)
        most = -(-most // FANOUT)
    return levels


def _with_paths(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add to every node its siblings on the way up to the top of its tree, as column ``path``."""
    above = None
    for below in [*levels[::-1], nodes]:
        if above is None:
            above = below.withColumn("path", F.array().cast(PATH))
            continue
        parents = above.select(F.col("tree").alias("p_tree"), F.col("at").alias("p_at"), F.col("path").alias("p_path"), *(F.col(s).alias(f"p_{s}") for s in _SLOTS))
        slot = F.col("at") % FANOUT
        left, right = (F.concat_ws("", *(F.when(keep, F.col(f"p_{s}")) for s, keep in zip(_SLOTS, side)))
                       for side in ([slot > k for k in range(FANOUT)], [slot < k for k in range(FANOUT)]))
        path = F.when(F.col("p_at").isNull(), F.array().cast(PATH)).otherwise(F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), "p_path"))
        joined = below.join(parents, (F.col("tree") == F.col("p_tree")) & (_parent(F.col("at")) == F.col("p_at")), "left")
        above = joined.select(*below.columns, path.alias("path"))
    return above


def with_proofs(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row; ``leaf`` names the column with the row's digest.

    Each value of ``group`` has a tree of its own, null included, in the order of
    the column ``order`` (null first; ties by digest). Every ``FANOUT`` neighbours
    become one node until one is left, the subroot, which for a single row is its
    leaf. Subroots in the order of ``group`` form the last tree. ``path`` holds
    the siblings on the way to the root for :func:`folded`. Repeated rows are
    leaves of their own. No rows give no rows. Columns of the three new names are replaced.
    """
    folder = job_folder(rows.sparkSession, "manifest")
    kept = rows.drop("subroot", "root", "path")
    tree = F.coalesce(F.concat(F.lit("="), kept[group].cast("string")), F.lit("-"))  # '-' sorts before '='
    leaves = saved(kept.select(tree.alias("tree"), kept[order].alias("place"), kept[leaf].alias("node"), F.monotonically_increasing_id().alias("tie"),
                               F.struct(*(kept[c] for c in kept.columns)).alias("row")), f"{folder}/leaves")
    numbered = running_totals(leaves, ["tree", "place", "node", "tie"], f"{folder}/numbered", before="number")
    trees = saved(numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count("*").alias("n")), f"{folder}/trees")
    nodes = numbered.join(trees, "tree").select("tree", (F.col("number") - F.col("first")).alias("at"), "n", "node", "row")
    count, most = trees.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()

    levels = _levels(nodes, most, f"{folder}/rows")
    roots = nodes.where("n = 1").select("tree", "node")
    for level in levels:
        roots = roots.union(level.where("n = 1").select("tree", "node"))
    ranked = running_totals(roots, ["tree"], f"{folder}/roots", before="at")
    tops = ranked.select(F.lit("").alias("tree"), "at", F.lit(count).cast("long").alias("n"), "node", F.col("tree").alias("name"))
    upper = _levels(tops, count, f"{folder}/groups")
    top = (upper[-1] if upper else tops).select("node").first()
    above = _with_paths(tops, upper).select(F.col("name").alias("tree"), F.col("node").alias("subroot"), F.col("path").alias("rest"))
    return (_with_paths(nodes, levels).join(above, "tree")
            .select("row.*", "subroot", F.lit(top[0] if top else None).cast("string").alias("root"), F.concat("path", "rest").alias("path")))


def document_leaf(docs: DataFrame, text: Column | None = None) -> Column:
    """Digest of a row of the ``documents`` table, optionally with another text."""
    return record_digest(docs["doc_id"], docs["source"], docs["lang"], docs["n_chars"], docs["text"] if text is None else text)


def document_proofs(docs: DataFrame) -> DataFrame:
    """Proofs of all rows of a ``documents`` table that has its digests in the column ``leaf``."""
    return with_proofs(docs, "leaf", "source", "doc_id")
