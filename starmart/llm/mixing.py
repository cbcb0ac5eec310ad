"""Mix sources to target shares of words, in whole copies of documents.

Each source has a target: its weighted share of all words, at most ``MOST_COPIES`` times what it
holds, with any excess shared out among the others. A document of a source is then due a number of
copies whose fraction is a probability. Pivotal rounding turns these into whole copies while the
source's words stay on target: two open documents pass words between them, at random but fairly,
until one of them is due a whole number. Every task does so for its part of a source and leaves at
most one document open; these meet in ever fewer groups, as in a tree, until the last one of each
source is rounded to the nearest number. Random draws come from hashes, so reruns agree.

Edge cases: a null text has no words; documents without words are never taken; a null source is a
source of its own, ordered last; rows that agree in doc_id, source and text get the same number of
copies; an empty table gives an empty result; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import number_rows
from starmart.session import materialize

WEIGHTS = (1.0, 2.0, 3.0)
MOST_COPIES = 3

#: Documents of a source that are rounded together, and groups that join on the next level.
GROUP, FAN_OUT = 4096, 64

#: Fractions this close to a whole number count as whole.
WHOLE = 1e-9

UNIT = ["doc_id", "source", "text_key"]


def word_count(text):
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from (source, words): the words that the mix takes of each.

    Raises a common level, weighted per source, until it holds all words; a source that reaches its
    ceiling keeps it. Each step is one aggregation, and a step is needed only while another source
    reaches its ceiling.
    """
    totals = sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    ranked = number_rows(totals, [F.col("source").isNull(), "source"], "place")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.col("place") - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    ranked = materialize(ranked.select("source", "source_size", weight.alias("weight")), "source-sizes")
    ceiling, level = MOST_COPIES * F.col("source_size"), 0.0
    while True:
        full = ceiling < level * F.col("weight")
        words, taken, weights = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, ceiling)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        raised = ((words or 0) - (taken or 0)) / weights if weights else level
        if raised <= level:
            break
        level = raised
    target = F.least(ceiling.cast("double"), level * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def _round_pairs(words: np.ndarray, due: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Make all but at most one of the fractions ``due`` whole, keeping the sum of due * words."""
    due, words, open_ = due.tolist(), words.tolist(), -1
    for i, draw in enumerate(draws.tolist()):
        if due[i] <= WHOLE or due[i] >= 1 - WHOLE:
            due[i] = round(due[i])
            continue
        if open_ < 0:
            open_ = i
            continue
        a, b = open_, i
        up = min((1 - due[a]) * words[a], due[b] * words[b])  # words that a could take from b
        down = min(due[a] * words[a], (1 - due[b]) * words[b])  # and b from a
        moved = up if draw * (up + down) < down else -down
        due[a] += moved / words[a]
        due[b] -= moved / words[b]
        still = [j for j in (a, b) if WHOLE < due[j] < 1 - WHOLE]
        for j in {a, b} - set(still):
            due[j] = round(due[j])
        open_ = still[0] if still else -1
        if len(still) == 2:  # only rounding errors leave both open
            due[b], open_ = round(due[b]), a
    return np.array(due, float)


def _round_groups(units: DataFrame, level: int) -> DataFrame:
    """Round the units of every group together; groups are whole within a sorted partition."""

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            groups = batch.column("group").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if stop == start:
                    continue
                if held and groups[start] != last:
                    yield from finish(held)
                    held = []
                held.append(batch.slice(start, stop - start))
                last = groups[start]
        if held:
            yield from finish(held)

    def finish(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        due = _round_pairs(*(table[c].to_numpy() for c in ("words", "due", "draw")))
        yield from table.set_column(table.column_names.index("due"), "due", pa.array(due)).to_batches()

    groups = F.xxhash64("source", F.col("source").isNull(), F.floor(F.col("part") / FAN_OUT**level))
    draw = F.pmod(F.xxhash64(*UNIT, F.lit(level)), F.lit(1 << 30)) / (1 << 30)
    dealt = units.withColumns({"group": groups, "draw": draw}).repartition("group").sortWithinPartitions("group", "draw", *UNIT)
    return dealt.mapInArrow(rounded, dealt.schema).select(units.columns)


def mix_sources(docs: DataFrame) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to every row of ``docs``
    (doc_id, source, and either text or its text_key and size)."""
    if "text_key" not in docs.columns:
        docs = docs.withColumns({"text_key": F.xxhash64("text"), "size": word_count("text")})
    sizes = materialize(docs.groupBy(*UNIT).agg(F.max("size").alias("size"), F.sum("size").alias("words")), "mix-units")
    targets = source_targets(sizes)
    parts = FAN_OUT ** max(0, int(np.ceil(np.log(max(sizes.count(), 1) / GROUP) / np.log(FAN_OUT))))
    of = targets.withColumn("ratio", F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))
    of = of.withColumnRenamed("source", "of_source")
    base = F.floor(F.col("ratio") + WHOLE)
    units = sizes.where("words > 0").join(of, F.col("source").eqNullSafe(F.col("of_source"))).select(
        *UNIT,
        "words",
        base.alias("base"),
        F.greatest(F.col("ratio") - base, F.lit(0.0)).alias("due"),
        F.pmod(F.xxhash64("doc_id", "text_key", F.lit("part")), F.lit(parts)).alias("part"),
    )
    done, level, opened = [], 0, "due > 0 AND due < 1"
    while True:
        units = materialize(_round_groups(units, level), "mix-rounded")
        if FAN_OUT**level >= parts:
            done.append(units.withColumn("due", F.round("due")))
            break
        done.append(units.where(f"NOT ({opened})"))
        units, level = units.where(opened), level + 1
    rounded = done[0]
    for part in done[1:]:
        rounded = rounded.union(part)
    copies = rounded.select(*(F.col(c).alias(f"of_{c}") for c in UNIT), (F.col("base") + F.col("due")).cast("int").alias("copies"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in UNIT]
    mixed = docs.join(copies, same, "left").drop(*(f"of_{c}" for c in UNIT))
    targets = targets.withColumnRenamed("source", "of_source")
    mixed = mixed.join(targets, F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_source", "text_key")
    return mixed.withColumn("copies", F.coalesce("copies", F.lit(0)))


def take_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is due."""
    mixed = mix_sources(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")).where("copies > 0")
    return mixed.select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every row of ``documents`` the mix takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "source", F.xxhash64("text").alias("text_key"), word_count("text").alias("size")
    )
    mixed = mix_sources(materialize(docs, "document-sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
