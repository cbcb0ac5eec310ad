"""Merkle manifest of a document table, and proofs that documents still belong to it.

Every document is a leaf: a hash over its columns. The leaves of a source, in order of doc_id, are
hashed in runs of ``FANOUT`` until one node is left, and the sources' nodes likewise up to one root.
Whoever holds the root can check any document with the siblings on its way up.

The proofs of many documents share most nodes, so they are made together. Leaves are dealt into
bundles of neighbours; each bundle works out the fewest nodes that it lacks, fetches them with one
join, hashes the nodes in between by itself and writes out the proof of each of its documents.

Edge cases: a null column counts as ``-``, so it differs from the empty text; rows that share a
doc_id are leaves of their own, in order of their hashes; a single document or source is hashed no
further; documents without a source form a source of their own, the first; an empty table has no
root and gives no rows; other columns don't matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import number_rows
from starmart.session import materialize

#: Nodes that are hashed into one.
FANOUT = 16

#: Leaves whose proofs a task makes together.
BUNDLE = 4096

#: The tree above the sources' trees; those are numbered from 0.
TOP = -1

PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_hash(text: Column | str = "text") -> Column:
    """Hash of a document's columns, each with its length in bytes, so that no two rows collide."""
    fields = [F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars")]
    fields.append(F.col(text) if isinstance(text, str) else text)
    sized = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in fields]
    return F.sha2(F.concat(*sized), 256)


def _grow(nodes: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """(all nodes, roots) of the trees whose leaves are ``nodes`` (tree, size, index, digest);
    ``largest`` is the size of the largest tree. A level is made from the stored one below it."""
    level, every, roots = 0, None, None
    while True:
        nodes = nodes.select("tree", "size", F.lit(level).alias("level"), "index", "digest")
        every = nodes if every is None else every.unionByName(nodes)
        top = nodes.where("size = 1").select("tree", "digest")
        roots = top if roots is None else roots.unionByName(top)
        if largest <= 1:
            return every, roots
        run = F.array_sort(F.collect_list(F.struct("index", "digest")))
        above = nodes.where("size > 1").groupBy(
            "tree", F.ceil(F.col("size") / FANOUT).alias("size"), F.floor(F.col("index") / FANOUT).alias("index")
        ).agg(F.sha2(F.array_join(F.transform(run, lambda x: x["digest"]), ""), 256).alias("digest"))
        nodes, largest, level = materialize(above, "manifest-level"), -(-largest // FANOUT), level + 1


def build_manifest(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(leaves, nodes) of ``documents`` (doc_id, source, leaf and any other columns).

    Leaves keep their columns and get their place: ``tree``, ``size`` of the tree, ``index`` in it,
    ``trees`` in all and the ``bundle`` they are proved with. Nodes are (tree, level, index, digest).
    """
    placed = materialize(number_rows(documents, ["source", "doc_id", "leaf"], "place", start=0), "manifest-leaves")
    counted = placed.groupBy("source").agg(F.count("place").alias("size"), F.min("place").alias("first"))
    sources = materialize(number_rows(counted, ["source"], "tree", start=0), "manifest-sources")
    trees, largest = sources.agg(F.count("tree"), F.max("size")).first()

    of = sources.select(F.col("source").alias("of_source"), "tree", "size", "first")
    leaves = placed.join(of, placed["source"].eqNullSafe(of["of_source"])).select(
        *documents.columns, "tree", "size", (F.col("place") - F.col("first")).alias("index"),
        F.lit(trees).alias("trees"), F.floor(F.col("place") / BUNDLE).alias("bundle"),
    )
    leaves = materialize(leaves, "manifest-placed")
    nodes, subroots = _grow(leaves.select("tree", "size", "index", F.col("leaf").alias("digest")), largest or 0)
    tops = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(trees).alias("size"), F.col("tree").alias("index"), "digest")
    top_nodes, _ = _grow(materialize(tops, "manifest-subroots"), trees)
    return leaves, nodes.unionByName(top_nodes).select("tree", "level", "index", "digest")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def missing_nodes(size: int, held: set[int]) -> Iterator[tuple[int, int]]:
    """(level, index) of the fewest nodes that, with the leaves ``held``, give the root of a tree."""
    level = 0
    while size > 1:
        runs = {i // FANOUT for i in held}
        for run in runs:
            for i in range(run * FANOUT, min((run + 1) * FANOUT, size)):
                if i not in held:
                    yield level, i
        held, size, level = runs, -(-size // FANOUT), level + 1


class PartialTree:
    """The nodes of one tree that a bundle knows: its leaves, those fetched, and what follows."""

    def __init__(self, size: int, leaves: dict[int, str], fetched: dict[tuple[int, int], str]):
        self.nodes = fetched | {(0, i): digest for i, digest in leaves.items()}
        self.runs: dict[tuple[int, int], str] = {}
        self.above: dict[tuple[int, int], tuple] = {}
        held, level = set(leaves), 0
        while size > 1:
            held = {i // FANOUT for i in held}
            for run in held:
                children = range(run * FANOUT, min((run + 1) * FANOUT, size))
                self.runs[level, run] = text = "".join(self.nodes[level, i] for i in children)
                self.nodes[level + 1, run] = _digest(text)
            size, level = -(-size // FANOUT), level + 1
        self.height, self.root = level, self.nodes[level, 0]

    def siblings(self, index: int, level: int = 0) -> tuple[tuple[str, str], ...]:
        """(nodes to the left, nodes to the right) of a leaf and of each node above it."""
        if level == self.height:
            return ()
        run, at = divmod(index, FANOUT)
        if (level + 1, run) not in self.above:
            self.above[level + 1, run] = self.siblings(run, level + 1)
        text = self.runs[level, run]
        return ((text[: at * 64], text[(at + 1) * 64 :]), *self.above[level + 1, run])


def fold(digest: str, siblings: tuple[tuple[str, str], ...]) -> str:
    """The root that a leaf leads to."""
    for left, right in siblings:
        digest = _digest(left + digest + right)
    return digest


def _by_tree(table: pa.Table) -> dict[int, tuple[int, set[int]]]:
    """Size and known leaves of each tree of a bundle, the one above them included."""
    trees: dict[int, tuple[int, set[int]]] = {}
    for tree, size, index in zip(*(table[c].to_pylist() for c in ("tree", "size", "index"))):
        trees.setdefault(tree, (size, set()))[1].add(index)
    return trees | {TOP: (table["trees"][0].as_py(), set(trees))}


def _ask(table: pa.Table) -> pa.Table:
    asked = [(tree, level, i) for tree, (size, held) in _by_tree(table).items() for level, i in missing_nodes(size, held)]
    tree, level, index = zip(*asked) if asked else ((), (), ())
    return pa.table({
        "bundle": pa.array([table["bundle"][0].as_py()] * len(asked), pa.int64()), "tree": pa.array(tree, pa.int64()),
        "level": pa.array(level, pa.int32()), "index": pa.array(index, pa.int64()),
    })


def _prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    rows = leaves.select(["tree", "index", "doc_id", "leaf", "held"]).to_pylist()
    known: dict[int, dict[tuple[int, int], str]] = {}
    for x in fetched.to_pylist():
        known.setdefault(x["tree"], {})[x["level"], x["index"]] = x["digest"]
    digests: dict[int, dict[int, str]] = {}
    for x in rows:
        digests.setdefault(x["tree"], {})[x["index"]] = x["leaf"]
    sizes = {tree: size for tree, (size, _) in _by_tree(leaves).items()}
    trees = {tree: PartialTree(sizes[tree], own, known.get(tree, {})) for tree, own in digests.items()}
    top = PartialTree(sizes[TOP], {tree: x.root for tree, x in trees.items()}, known.get(TOP, {}))
    out = []
    for x in rows:
        tree = trees[x["tree"]]
        siblings = tree.siblings(x["index"]) + top.siblings(x["tree"])
        folded = fold(x["held"], siblings)
        proof = _digest("".join(left + right for left, right in siblings))
        out.append((x["doc_id"], x["leaf"], tree.root, top.root, proof, folded, folded == top.root))
    names = [x.split()[0] for x in PROOF.split(", ")]
    types = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
    return pa.table({n: pa.array(v, t) for n, v, t in zip(names, zip(*out), types)})


def prove_documents(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Check each of ``leaves`` (all or some of a manifest's) against the manifest's root.

    ``held`` is the hash of the document as it is now. Returns doc_id, leaf, the source's and the
    manifest's root, the hash of the proof's digests in order, the root that ``held`` leads to, and
    whether that is the manifest's.
    """
    asked = leaves.groupBy("bundle").applyInArrow(_ask, "bundle long, tree long, level int, index long")
    fetched = asked.join(nodes, ["tree", "level", "index"]).select("bundle", "tree", "level", "index", "digest")
    return leaves.groupBy("bundle").cogroup(fetched.groupBy("bundle")).applyInArrow(_prove, PROOF)


def verify_documents(documents: DataFrame, held_text: Column) -> DataFrame:
    """Build the manifest of ``documents`` and check them all as if their text were ``held_text``."""
    hashed = documents.select("doc_id", "source", leaf_hash().alias("leaf"), leaf_hash(held_text).alias("held"))
    return prove_documents(*build_manifest(materialize(hashed, "document-hashes")))


def tampered_document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proofs of all ``documents`` against their manifest after the capital letters of a fifth of
    them, chosen by a hash of the id, were made small: those that had any no longer verify."""
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.when(chosen, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    return verify_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), text)
