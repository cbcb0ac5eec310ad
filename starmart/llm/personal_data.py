"""Personal data in text: emails, IP addresses, payment cards and phone numbers.

Spans that match the base patterns and pass their checks are always reported. Weak supervision adds
those that the base patterns miss, such as a phone number and a card number in a row. Looser
patterns propose candidates, and four kinds of labelers vote on every span or abstain: its shape,
gazetteers of name endings, issuer and calling codes, the words before it, and its borders.
Expectation maximisation over the counts of vote combinations estimates how reliable each labeler
is without any labelled data; its probabilities train a logistic classifier, which decides.

All steps are column functions, aggregations and Spark's own logistic regression. A text's spans
are found within its row, so a hot document or value never gathers rows of others.

Edge cases: null and empty texts have no spans; repeated rows and ids are treated alike; without
any candidate nothing is added; other columns pass through.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.spans import apart, let, regex_spans, running, written
from starmart.session import materialize

KINDS = ["email", "ip", "card", "phone"]

# Possessive repeats and the tests of the character before keep every pattern linear in the text.
_LOCAL = "A-Za-z0-9._%+-"
BASE_PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

LOOSE_PATTERNS = {
    "email": rf"(?<![{_LOCAL}])[{_LOCAL}]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}

# Common endings of host names, calling codes, and words that announce personal data or other numbers.
HOST_ENDINGS = "com|org|net|edu|gov|info|biz|io|de|fr|es|it|nl|uk|eu|us|ca|au|jp|br|mx|ch|at|be|pl|se"
CALLING_CODES = "1|7|20|27|30|31|32|33|34|39|41|43|44|45|46|47|48|49|52|55|61|64|81|82|86|90|91"
ANNOUNCING = "mail|contact|phone|call|tel|fax|mobile|card|visa|pay|address|host|server|from|reach"
OTHERWISE = "version|build|isbn|issn|order|serial|section|ratio|page|article"

VOTES = ["shape", "gazetteer", "context", "border"]
FEATURES = [*VOTES, *(f"is_{k}" for k in KINDS), "long", "spaced", "marked"]
ROUNDS = 8

#: Characters of the parts that a text is cut into while spans are replaced.
PART = 1000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"
        return value.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _vote(yes: Column, no: Column) -> Column:
    """1 for, 0 against, -1 for an abstention."""
    return F.when(yes, 1).when(no, 0).otherwise(-1)


def _votes(kind: str, span: Column) -> dict[str, Column]:
    value, digits, true = span["value"], _digits(span["value"]), F.lit(True)
    shape = {
        "email": _vote(value.rlike(r"[A-Za-z]{2,}$"), true),
        "ip": _vote(~value.rlike(r"(^|\.)0[0-9]"), true),
        "card": _vote(_passes("card", value), true),
        "phone": _vote(F.length(digits).between(10, 13) & value.rlike(r"^\+|\("), F.length(digits) < 8),
    }[kind]
    known = {
        "email": _vote(value.rlike(rf"(?i)\.(?:{HOST_ENDINGS})$"), true),
        "ip": _vote(F.lit(False), value.rlike(r"^(?:0|10|127|192\.168|255)\.")),
        "card": _vote(digits.rlike(r"^(?:4|5[1-5]|2[2-7]|3[47]|35|6)"), true),
        "phone": _vote(value.rlike(rf"^\+(?:{CALLING_CODES})"), value.startswith("+")),
    }[kind]
    context = _vote(span["before"].rlike(rf"(?i)\b(?:{ANNOUNCING})"), span["before"].rlike(rf"(?i)\b(?:{OTHERWISE})\b"))
    border = _vote(~(span["before"].rlike(r"[\pL\pN]$") | F.coalesce(span["after"].rlike(r"[\pL\pN]"), F.lit(False))), true)
    return dict(zip(VOTES, (shape, known, context, border)))


def _described(kind: str, base: bool, spans: Column) -> Column:
    """Spans with their votes and the further features of the classifier."""

    def one(span: Column) -> Column:
        votes = [v.cast("double").alias(k) for k, v in _votes(kind, span).items()]
        is_kind = [F.lit(float(k == kind)).alias(f"is_{k}") for k in KINDS]
        more = [F.length(span["value"]) > 15, span["value"].contains(" "), span["value"].rlike(r"[+()@]")]
        more = [m.cast("double").alias(n) for m, n in zip(more, FEATURES[-3:])]
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), F.lit(base).alias("base"), *votes, *is_kind, *more)

    return F.transform(spans, one)


def _checked(kind: str) -> Column:
    return F.filter(f"base_{kind}", lambda s: _passes(kind, s["value"]))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``candidates`` to ``docs`` (text): base spans and proposed ones with all votes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    needed = {
        "email": text.contains("@"),
        "ip": text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
        "card": text.rlike(r"[0-9](?:[ -]?[0-9]){15}"),
        "phone": text.contains("+"),
    }
    loose = {"email": text.rlike(r"[\[(]at[\])]"), "card": needed["card"], "phone": text.rlike(r"[0-9][ .-][0-9]{4}")}
    found = {f"base_{k}": regex_spans(text, BASE_PATTERNS[k], needed[k]) for k in KINDS}
    found |= {f"loose_{k}": regex_spans(text, p, loose[k]) for k, p in LOOSE_PATTERNS.items()}
    docs = docs.withColumns(found)
    base = {k: _checked(k) for k in KINDS}
    docs = docs.withColumns({f"base_{k}": v for k, v in base.items()})
    taken = F.concat(*(F.col(f"base_{k}") for k in KINDS))
    new = {f"loose_{k}": apart(F.col(f"loose_{k}"), taken) for k in LOOSE_PATTERNS}
    docs = docs.withColumns(new)
    parts = [_described(k, True, F.col(f"base_{k}")) for k in KINDS]
    parts += [_described(k, False, F.col(f"loose_{k}")) for k in LOOSE_PATTERNS]
    return docs.withColumn("candidates", F.concat(*parts)).drop(*found)


def _log_odds(accuracy: dict[str, tuple[float, float]], prior: dict[str, float]) -> Column:
    """Evidence that a span is personal data, given how often each labeler says yes to spans that
    are (first) and to spans that aren't (second)."""
    total = F.lit(0.0)
    for kind in KINDS:
        total = total + F.when(F.col(f"is_{kind}") == 1, F.log(F.lit(prior[kind] / (1 - prior[kind])))).otherwise(0.0)
    for vote in VOTES:
        hit, false = accuracy[vote]
        total = total + F.when(F.col(vote) == 1, F.log(F.lit(hit / false))).when(
            F.col(vote) == 0, F.log(F.lit((1 - hit) / (1 - false)))
        ).otherwise(0.0)
    return total


def label_spans(combinations: DataFrame) -> DataFrame:
    """Add ``likely``, the probability of personal data, to the counted feature combinations."""
    accuracy, prior = {v: (0.8, 0.3) for v in VOTES}, {k: 0.5 for k in KINDS}
    for _ in range(ROUNDS):
        likely = 1 / (1 + F.exp(-_log_odds(accuracy, prior)))
        yes, no = F.col("n") * likely, F.col("n") * (1 - likely)
        sums = {}
        for vote in VOTES:
            for name, weight in (("yes", yes), ("no", no)):
                sums[f"{vote}_{name}"] = F.sum(F.when(F.col(vote) == 1, weight).otherwise(0.0))
                sums[f"{vote}_{name}_all"] = F.sum(F.when(F.col(vote) >= 0, weight).otherwise(0.0))
        for kind in KINDS:
            sums[kind], sums[f"{kind}_all"] = F.sum(yes * F.col(f"is_{kind}")), F.sum(F.col("n") * F.col(f"is_{kind}"))
        row = combinations.agg(*(v.alias(k) for k, v in sums.items())).first()
        # Added counts keep a labeler better than chance where it has hardly voted.
        accuracy = {
            v: ((row[f"{v}_yes"] + 8) / (row[f"{v}_yes_all"] + 10), (row[f"{v}_no"] + 3) / (row[f"{v}_no_all"] + 10))
            for v in VOTES
        }
        prior = {k: (row[k] + 1) / (row[f"{k}_all"] + 2) for k in KINDS}
    return combinations.withColumn("likely", 1 / (1 + F.exp(-_log_odds(accuracy, prior))))


def train_classifier(candidates: DataFrame) -> dict[str, float] | None:
    """Weights of the span classifier (and its intercept), or None without any candidate.

    Spans enter as counted combinations of features, a table of bounded size.
    """
    spans = candidates.select(F.explode("candidates").alias("s")).select(*(F.col(f"s.{f}").alias(f) for f in FEATURES))
    combinations = materialize(spans.groupBy(*FEATURES).agg(F.count("*").alias("n")), "span-features")
    if combinations.isEmpty():
        return None
    labelled = label_spans(combinations)
    rows = labelled.select(*FEATURES, F.lit(1.0).alias("label"), (F.col("n") * F.col("likely")).alias("weight")).union(
        labelled.select(*FEATURES, F.lit(0.0), F.col("n") * (1 - F.col("likely")))
    )
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.where("weight > 0"))
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=20).fit(vectors)
    return dict(zip([*FEATURES, "intercept"], [*model.coefficients.toArray().tolist(), model.intercept]))


def with_spans(candidates: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """Replace ``candidates`` by ``base`` and ``spans``, both ordered by kind and start."""

    def accepted(span: Column) -> Column:
        if weights is None:
            return span["base"]
        total = F.lit(weights["intercept"])
        for name in FEATURES:
            total = total + weights[name] * span[name]
        return span["base"] | (total > 0)

    def ordered(spans: Column) -> Column:
        place = {k: i for i, k in enumerate(KINDS)}
        return F.array_sort(
            F.transform(
                spans,
                lambda s: F.struct(
                    sum((F.when(s["kind"] == k, i).otherwise(0) for k, i in place.items()), F.lit(0)).alias("place"),
                    *(s[c].alias(c) for c in ("start", "end", "kind")),
                ),
            )
        )

    return candidates.withColumns(
        {"base": ordered(F.filter("candidates", lambda s: s["base"])), "spans": ordered(F.filter("candidates", accepted))}
    ).drop("candidates")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets. Spans that overlap go as one
    stretch, named by the first of them."""

    def follow(last: Column, span: Column) -> Column:
        return F.struct(
            last["end"].alias("after"),
            span["start"].alias("start"),
            F.greatest(last["end"], span["end"]).alias("end"),
            span["kind"].alias("kind"),
        )

    def replaced(parts: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # Only the parts of the text that hold the stretch are joined and cut.
            part = F.floor(start / PART).cast("int")
            held = F.slice(parts, part + 1, F.floor(end / PART).cast("int") - part + 1)
            return F.substring(F.array_join(held, ""), (start % PART + 1).cast("int"), (end - start).cast("int"))

        def mark(s: Column) -> Column:
            new = F.concat(between(s["after"], s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
            return F.when(s["start"] >= s["after"], new).otherwise("")

        rest = lambda stretches: F.concat(
            F.array_join(F.transform(stretches, mark), ""),
            between(F.element_at(stretches, -1)["end"], F.length(text).cast("long")),
        )
        return let(running(by_start, first, follow), rest)

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "end", "kind")))))
    zero = F.lit(0).cast("long")
    first = F.struct(zero.alias("after"), zero.alias("start"), zero.alias("end"), F.lit("").alias("kind"))
    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, let(parts, replaced)).otherwise(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced; the classifier learns from ``docs``."""
    candidates = materialize(with_candidates(docs.select(F.struct("*").alias("row"), "text")).drop("text"), "span-candidates")
    found = with_spans(candidates, train_classifier(candidates))
    return found.select(F.col("row").withField("text", redact(F.col("row.text"), F.col("spans"))).alias("row")).select("row.*")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of personal data in every row of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    candidates = materialize(with_candidates(docs).drop("text"), "span-candidates")
    found = with_spans(candidates, train_classifier(candidates))
    counts = [_count(k) for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
