"""Secrets in text: assigned credentials, access keys, hex digests, and other random strings.

Spans that match the base patterns are always reported. Further strings are judged by how random
they are. Each one's alphabet is inferred (hexadecimal, base 32 or base 64), and three tests ask
whether its characters could be random draws from it: a chi-squared test of uniformity, a runs test
around the middle of the alphabet, and the correlation of neighbouring characters. Strings for
which that can be ruled out are ordinary text. What counts as ruled out is set for each band of
lengths by controlling the false discovery rate over the whole corpus, so that few random strings
are dismissed whether short or long.

All steps are column functions and aggregations; a text's spans are found within its row.

Edge cases: null and empty texts have no spans; strings within base spans aren't tested; strings of
letters or digits only are judged like any other; repeated rows and ids are treated alike; other
columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.spans import apart, regex_spans, written
from starmart.session import materialize

KINDS = ["assign", "access", "hex", "random"]

PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)""",
    "access": r"AKIA[A-Z0-9]++",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}+",
}

#: Characters of each encoding in the order of their values; hexadecimal strings are lower-cased.
ALPHABETS = {
    "hexadecimal": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}

#: Expected share of random strings among those dismissed, and steps of p-values per power of ten.
FALSE_DISCOVERIES, STEPS = 0.01, 10


def _tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z)))


def _randomness(value: Column, alphabet: str) -> Column:
    """p-value of ``value`` as a random string over ``alphabet``: the least of three, times three."""
    size, n = len(alphabet), F.length(value).cast("double")
    squares = F.aggregate(
        F.split(F.lit(alphabet), ""),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)),
    )
    chi = size / n * squares - n
    spread = F.sqrt(2 * (size - 1) * (1 - 1 / n))  # exact for draws from the alphabet
    uniform = _tail((chi - (size - 1)) / spread)

    places = F.transform(F.split(value, ""), lambda c: F.call_function("instr", F.lit(alphabet), c) - (size + 1) / 2)
    pairs = F.arrays_zip(
        F.slice(places, F.lit(1), F.length(value) - 1).alias("a"), F.slice(places, F.lit(2), F.length(value) - 1).alias("b")
    )
    sums = F.aggregate(
        pairs,
        F.struct(F.lit(0.0).alias("turns"), F.lit(0.0).alias("product")),
        lambda s, p: F.struct(
            (s["turns"] + F.when(p["a"] * p["b"] < 0, 1.0).otherwise(0.0)).alias("turns"),
            (s["product"] + p["a"] * p["b"]).alias("product"),
        ),
    )
    runs = 2 * _tail(F.abs(sums["turns"] - (n - 1) / 2) / F.sqrt((n - 1) / 4))
    serial = 2 * _tail(F.abs(sums["product"]) / (F.sqrt(n - 1) * (size * size - 1) / 12))
    return F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))


def _tested(span: Column) -> Column:
    """The band of lengths and the rounded p-value of a proposed string."""
    value = F.regexp_replace(F.translate(span["value"], "-_", "+/"), "=+$", "")
    p = (
        F.when(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), _randomness(F.lower(value), ALPHABETS["hexadecimal"]))
        .when(value.rlike("^[A-Z2-7]+$"), _randomness(value, ALPHABETS["base32"]))
        .otherwise(_randomness(value, ALPHABETS["base64"]))
    )
    step = F.floor(-F.log10(F.greatest(p, F.lit(1e-30))) * STEPS).cast("int")
    return F.struct(
        *(span[c].alias(c) for c in ("start", "end")),
        F.floor(F.log2(F.length(value)) * 2).cast("int").alias("band"),
        step.alias("step"),
    )


def _base(kind: str) -> Column:
    def holds(span: Column) -> Column:
        if kind == "assign":
            return F.length(F.regexp_extract(span["value"], PATTERNS["assign"], 1)) >= 6
        return F.length(span["value"]) >= (20 if kind == "access" else 24)

    spans = F.filter(f"found_{kind}", holds)
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``base`` (kind, start, end) and ``tested`` (start, end, band, step) to ``docs`` (text)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    needed = {
        "assign": text.rlike(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"),
        "access": text.contains("AKIA"),
        "hex": text.rlike(r"[0-9a-f]{24}"),
        "random": text.rlike(r"[A-Za-z0-9+/_-]{20}"),
    }
    docs = docs.withColumns({f"found_{k}": regex_spans(text, PATTERNS[k], needed[k]) for k in KINDS})
    docs = docs.withColumn("base", F.concat(*(_base(k) for k in KINDS[:-1])))
    new = apart(F.col("found_random"), F.col("base"))
    return docs.withColumn("tested", F.transform(new, _tested)).drop(*(f"found_{k}" for k in KINDS))


def dismissal_steps(candidates: DataFrame) -> dict[int, int]:
    """For each band of lengths, the step of the p-value from which strings are ordinary text.

    Benjamini and Hochberg's rule on counts per band and step, a table of bounded size: the largest
    p-value that is at most the allowed rate times the share of strings with no larger one.
    """
    counts = candidates.select(F.explode("tested").alias("t")).groupBy("t.band", "t.step").count()
    up_to = Window.partitionBy("band").orderBy(F.desc("step"))
    share = F.sum("count").over(up_to) / F.sum("count").over(Window.partitionBy("band"))
    ruled_out = counts.withColumn("share", share).where(F.pow(F.lit(10.0), -F.col("step") / STEPS) <= FALSE_DISCOVERIES * F.col("share"))
    return {r["band"]: r["step"] for r in ruled_out.groupBy("band").agg(F.min("step").alias("step")).collect()}


def with_spans(candidates: DataFrame, steps: dict[int, int]) -> DataFrame:
    """Replace ``tested`` by ``spans``: the base spans and the strings that may well be random."""

    def random(span: Column) -> Column:
        limit = F.lit(None).cast("int")
        for band, step in steps.items():
            limit = F.when(span["band"] == band, step).otherwise(limit)
        return limit.isNull() | (span["step"] < limit)

    def ordered(spans: Column) -> Column:
        place = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
        return F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place(s).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))

    added = F.transform(F.filter("tested", random), lambda s: F.struct(F.lit("random").alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return candidates.withColumns({"base": ordered(F.col("base")), "spans": ordered(F.concat("base", added))}).drop("tested")


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of secrets in every row of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    candidates = materialize(with_candidates(docs).drop("text"), "secret-candidates")
    found = with_spans(candidates, dismissal_steps(candidates))
    counts = map(_count, KINDS[:-1])
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
