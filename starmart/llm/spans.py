"""Spans of text found by regular expressions, as column expressions with code point positions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters kept before a span as its context.
CONTEXT = 30

#: Items of a running fold whose states are gathered before they join those of earlier items.
BLOCK = 128

SPAN = "array<struct<start: bigint, end: bigint, value: string, before: string, after: string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each item: ``step(state, item)``, starting from ``first``.

    States are gathered in blocks, since adding to an array copies it.
    """

    def add(states: Column, item: Column) -> Column:
        return F.concat(states, F.array(step(F.element_at(states, -1), item)))

    def all_blocks(items: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / BLOCK).cast("int"))

        def add_block(blocks: Column, number: Column) -> Column:
            last = F.element_at(F.element_at(blocks, -1), -1)
            return F.concat(blocks, F.array(F.aggregate(F.slice(items, number * BLOCK + 1, F.lit(BLOCK)), F.array(last), add)))

        # Every block begins with the last state of the one before it.
        blocks = F.aggregate(numbers, F.array(F.array(first)), add_block)
        return F.flatten(F.transform(blocks, lambda b: F.slice(b, F.lit(2), F.size(b))))

    return let(items, all_blocks)


def regex_spans(text: Column, pattern: str, only_if: Column) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` in ``text``, in order.

    The pieces between the matches give the positions. ``only_if`` is a cheap test that every text
    with a match passes; other texts aren't split.
    """

    def matches(pieces: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        n = F.size(pieces) - 1
        return F.arrays_zip(
            F.slice(pieces, F.lit(1), n).alias("piece"), values.alias("value"), F.slice(pieces, F.lit(2), n).alias("next")
        )

    def following(span: Column, match: Column) -> Column:
        start = span["end"] + F.length(match["piece"])
        return F.struct(
            start.alias("start"),
            (start + F.length(match["value"])).alias("end"),
            match["value"].alias("value"),
            F.right(match["piece"], F.lit(CONTEXT)).alias("before"),
            F.substring(match["next"], 1, 1).alias("after"),
        )

    zero, none = F.lit(0).cast("long"), F.lit("")
    first = F.struct(zero.alias("start"), zero.alias("end"), none.alias("value"), none.alias("before"), none.alias("after"))
    found = running(let(F.split(text, pattern, -1), matches), first, following)
    return F.when(only_if, found.cast(SPAN)).otherwise(F.array().cast(SPAN))


def written(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, in order of their starts.

    Both are sorted together; then a span is apart from the others if none that starts before its end
    reaches beyond its start, which the largest end so far tells.
    """
    edge = lambda at, ends, i, s: F.struct(at.alias("at"), F.lit(ends).alias("ends"), i.alias("i"), s.alias("reach"))
    nowhere = F.lit(-1).cast("long")

    def places(spans: Column) -> Column:
        # A span asks at its last character how far the others that have started by then reach.
        asked = F.transform(spans, lambda s, i: edge(s["end"] - 1, 1, i, nowhere))
        known = F.transform(others, lambda o: edge(o["start"], 0, F.lit(-1), o["end"]))
        reach = running(
            F.array_sort(F.concat(asked, known)),
            edge(nowhere, 0, F.lit(-1), nowhere),
            lambda state, e: edge(e["at"], 0, e["i"], F.greatest(state["reach"], e["reach"])),
        )
        answers = F.array_sort(F.transform(F.filter(reach, lambda e: e["i"] >= 0), lambda e: F.struct(e["i"], e["reach"].alias("reach"))))
        pairs = F.arrays_zip(spans.alias("span"), answers.alias("answer"))
        return F.transform(F.filter(pairs, lambda p: p["answer"]["reach"] <= p["span"]["start"]), lambda p: p["span"])

    return F.when((F.size(spans) > 0) & (F.size(others) > 0), let(spans, places)).otherwise(spans)
