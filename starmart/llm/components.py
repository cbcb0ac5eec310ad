"""Connected components of a large graph, as repeated joins and minimum aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a long, b long); the component is its
    smallest node.

    Alternates two contractions until nothing changes: every node's larger neighbours move to its
    smallest neighbour, then its smaller ones do. Each keeps the graph connected as before and
    brings it closer to one star per component, in few rounds even for long chains. Minima are
    combined before the shuffle and joined back, so a node with a huge number of links is not
    grouped in one task. They are merged, not broadcast: the driver never holds a row per node. Each
    round is written to the shared checkpoint folder, which ends its lineage. Links with a null end
    and loops are ignored; without links the result is empty.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    stars = materialize(stars.distinct(), "components")
    state = _state(stars)
    while True:
        stars = materialize(_small_star(_large_star(stars)), "components")
        before, state = state, _state(stars)
        if state == before:
            return stars.select("node", F.col("to").alias("component")).union(
                stars.select("to", "to").distinct()
            )


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select("to", "node"))
    least = both.groupBy("node").agg(F.min("to").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    larger = both.where("to > node").join(least.hint("merge"), "node")
    return larger.select(F.col("to").alias("node"), F.col("least").alias("to"))


def _small_star(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("node").agg(F.min("to").alias("least"))
    moved = stars.join(least.hint("merge"), "node").where("to != least")
    moved = moved.select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.union(least).distinct()


def _state(stars: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())
