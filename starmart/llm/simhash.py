"""Near-duplicate documents by SimHash fingerprints of their word shingles.

Every whole text gets a 64-bit fingerprint: the majority of the bits of its shingles' hashes.
Documents whose fingerprints differ in few bits are linked, and links are followed transitively.

Candidates come from deletion variants. With at most ``2 * PARTS - 1`` differing bits, one of the
``PARTS`` segments of the fingerprint differs in at most one bit, so two such fingerprints agree
on that segment once the right bit is left out. Each distinct fingerprint is indexed under every
segment with every single bit left out; an equality join finds the pairs, and the full distance
decides. No pair within the distance is missed. Equal fingerprints meet only once, as one
representative, so a huge group of copies costs no more than a single document.

Edge cases: a null or empty text has fingerprint zero and links like any other; a text shorter
than a shingle is one shingle; repeated rows are linked, and rows that share a doc_id are one
document; a row without doc_id keeps its fingerprint and joins its group, but is never the group's
smallest id; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

#: Segments of the fingerprint: the fewest of which one differs in at most one bit.
PARTS = 2
PART_BITS = 64 // PARTS

#: Shingles whose hash bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: a bit is set if it is set in over half the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        octets = hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row of ``docs``; fp holds the 64 bits as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            bits = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fp"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, fp long")


def _variants(distinct: DataFrame) -> DataFrame:
    """Each fingerprint under its segments with one bit left out."""
    low = (1 << PART_BITS) - 1
    segment = f"shiftright(fp, {PART_BITS} * (slot div {PART_BITS})) & {low}L"
    without = f"({segment}) & ~shiftleft(1L, slot % {PART_BITS})"
    slots = distinct.select("fp", "id", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("slot"))
    return slots.select("fp", "id", F.expr(f"shiftleft(CAST(slot AS LONG), {PART_BITS}) | ({without})").alias("variant"))


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): the ids of every two rows of ``distinct`` (fp, id) whose fingerprints differ in at
    most ``max_bits`` bits; a pair may appear more than once.

    Both sides are shuffled. Spark expects the variants to take no more space than the fingerprints
    they come from, and would otherwise send all of them to every executor by way of the driver.
    """
    left, right = (_variants(distinct).toDF(f"fp_{s}", s, "variant") for s in "ab")
    near = F.expr(f"fp_a < fp_b AND bit_count(fp_a ^ fp_b) <= {max_bits}")
    return left.join(right.hint("merge"), "variant").where(near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every row: the component is the smallest doc_id reachable
    over links of at most ``max_bits`` differing bits.

    Its joins are merge joins: a table with a row per document is never broadcast, since that would
    gather it in the driver's memory."""
    if not 0 <= max_bits < 2 * PARTS:
        raise ValueError(f"max_bits must be between 0 and {2 * PARTS - 1}")
    marked = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("id")).where("id IS NOT NULL")
    distinct = materialize(distinct, "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, max_bits))
    of_fp = distinct.join(groups.hint("merge"), F.col("id") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(of_fp.hint("merge"), "fp", "left").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of ``docs`` of every group: that of its smallest doc_id. Rows without doc_id
    stay, since nothing tells them apart."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    kept = groups.where("component_id IS NOT NULL").select(F.col("component_id").alias("doc_id")).distinct()
    named = docs.join(kept.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.union(docs.where("doc_id IS NULL"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of every row of the ``documents`` table."""
    groups = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
