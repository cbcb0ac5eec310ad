"""Toxicity scores from two class-conditional Kneser-Ney language models.

The models know expressions of one to three words. Each class discounts what its labelled text holds
and falls back on counts that both classes share and that come from the whole corpus: in how many
documents an expression occurs. A rare expression therefore counts neither way, while words that are
harmless by themselves count where they stand together as toxic text puts them. A word's evidence is
the difference of both log-likelihoods given the words before it.

Words that the labelled text hardly has are spelled letter by letter, the last level of both models:
each letter is predicted from the four before it, again with backoff counts shared by both classes, so
that new forms of a known stem are still recognised. (Letters there are told apart by the low 12 bits
of their code points.)

A passage's evidence is its mean per word; a document is as toxic as its worst passage, however long
the rest is. A logistic curve fitted on labelled documents that the models have not seen weighs the
evidence of expressions and of spelling alone, and turns it into a probability.

Only the text decides a score. Labels are joined as a bounded sample of rows (``max_labels``);
every other count covers the whole corpus. What travels to the tasks has a fixed largest size: at most
``MAX_EXPRESSIONS`` expressions and as many spellings, those that the most labelled text supports.

Edge cases: null and empty texts have no evidence and get the score of neutral text; without any
toxic or any ordinary label every score is the share of toxic labels (0 without labels); repeated
doc_ids and rows are scored alike; of repeated labels the highest counts; other columns pass through.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starmart.llm.batches import text_slices, word_codes
from starmart.llm.labels import held_out, sample_labels, training_labels
from starmart.llm.quality import word_hashes
from starmart.session import materialize

#: Words of a passage: short ones catch a single clear expression, long ones many doubtful ones.
PASSAGES = (2, 8, 32, 128)

#: Labelled documents used at most; they are chosen by a hash of their id.
MAX_LABELS = 200_000

#: Words of the longest expressions, and how many expressions or spellings the models keep at most.
WORDS, MAX_EXPRESSIONS = 3, 2_000_000

#: Labelled documents that must hold an expression before the models know it.
MIN_DOCUMENTS = 3

DISCOUNT = 0.75

#: Rows in which a task sends its counts of known expressions.
PARTS = 64

#: Text bytes scored or searched for known expressions at once, which bounds a task's memory.
SCORED_BYTES = 1 << 20

#: Bits of a letter in a packed spelling (four letters of context and the letter itself).
LETTER, CONTEXT = 12, 4
MARKS = ".,;:!?%$&*#|\"'()[]{}<>=-_~/\\+"


def expressions(offsets: np.ndarray, codes: np.ndarray, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one word, two and so on: (places, keys) of the expressions that end at those places."""
    hashes = word_hashes(words).view(np.uint64)[codes]
    before = np.arange(len(codes)) - np.repeat(offsets[:-1], np.diff(offsets))
    keys = hashes
    for n in range(WORDS):
        if n:
            keys = np.append(np.uint64(0), keys[:-1]) * np.uint64(0x9E3779B97F4A7C15) + hashes
        places = np.flatnonzero(before >= n)
        yield places, keys[places].view(np.int64)


def labelled_expressions(docs: DataFrame) -> DataFrame:
    """(key, words, toxic, ordinary) of every expression in ``docs`` (text, toxic): how many documents
    labelled 1 and 0 hold it. A document that repeats an expression is no stronger witness for it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            offsets, codes, words = word_codes(batch.column("text"))
            text = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
            for n, (places, keys) in enumerate(expressions(offsets, codes, words), 1):
                keys, kind = np.unique(keys, return_inverse=True)
                kind, holder = np.divmod(np.unique(kind * batch.num_rows + text[places]), batch.num_rows)
                sums = [np.bincount(kind[m], minlength=len(keys)) for m in (toxic[holder], ~toxic[holder])]
                columns = [pa.array(c) for c in (keys, np.full(len(keys), n), *sums)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "words", "toxic", "ordinary"])

    counted = docs.select("text", "toxic").mapInArrow(count, "key long, words long, toxic long, ordinary long")
    return counted.groupBy("key", "words").agg(*(F.sum(c).alias(c) for c in ("toxic", "ordinary")))


def _least_support(sizes: DataFrame) -> int | None:
    """The lowest support at which no more than ``MAX_EXPRESSIONS`` are left, from counts per support."""
    least, total = None, 0
    for row in sizes.orderBy(F.desc("support")).toLocalIterator():
        total += row["count"]
        if total > MAX_EXPRESSIONS:
            break
        least = row["support"]
    return least


def common_expressions(counts: DataFrame) -> DataFrame:
    """The expressions that enough documents hold; were they too many, those that more documents hold."""
    docs = F.col("toxic") + F.col("ordinary")
    least = _least_support(counts.where(docs >= MIN_DOCUMENTS).groupBy(docs.alias("support")).count())
    return counts.where(docs >= least) if least else counts.limit(0)


class Known:
    """Sorted keys of expressions, and where given ones stand among them."""

    BITS = 24

    def __init__(self, keys: np.ndarray):
        self.keys, self.maybe = keys, np.zeros(1 << self.BITS, bool)
        self.maybe[keys & (len(self.maybe) - 1)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which of ``keys`` are known, their places)."""
        which = np.flatnonzero(self.maybe[keys & (len(self.maybe) - 1)])
        if not len(which):
            return which, which
        wanted = keys[which]
        places = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[places] == wanted
        return which[found], places[found]


def task_counts(docs: DataFrame, keys: np.ndarray) -> DataFrame:
    """(start, counts): in how many of a task's ``docs`` (text) each of the sorted ``keys`` occurs.

    A task adds up one number per key and number of words, and sends them as ``PARTS`` compressed rows.
    So the rows grow with the tasks alone, however many keys there are. The row with start -1 holds the
    occurrences of all other expressions.
    """
    size = max(-(-len(keys) // PARTS), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Known(keys)
        sums, others = np.zeros((WORDS, len(keys)), np.uint32), np.zeros(WORDS, np.int64)
        for batch in text_slices(batches, max_bytes=SCORED_BYTES):
            offsets, codes, words = word_codes(batch.column("text"))
            text = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            for n, (places, found) in enumerate(expressions(offsets, codes, words)):
                which, at = known.find(found)
                others[n] += len(found) - len(which)
                np.add.at(sums[n], np.unique(at * batch.num_rows + text[places[which]]) // batch.num_rows, 1)
        for start in range(0, len(keys), size):
            # Most counts need one byte; the higher bytes stand together, where they compress to nothing.
            data = sums[:, start : start + size].reshape(-1, 1).view(np.uint8).T.tobytes()
            yield pa.RecordBatch.from_pydict({"start": [start], "counts": [zlib.compress(data, 1)]})
        yield pa.RecordBatch.from_pydict({"start": [-1], "counts": [others.tobytes()]})

    return docs.select("text").mapInArrow(count, "start long, counts binary")


def shared_counts(docs: DataFrame, keys: np.ndarray) -> DataFrame:
    """(key, words, shared): how many of all ``docs`` (text) hold each of the sorted ``keys``. A null
    key counts the occurrences of all other expressions of so many words."""
    names = ["key", "words", "shared"]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, others = {}, np.zeros(WORDS, np.int64)
        for batch in batches:
            for start, data in zip(batch.column("start").to_pylist(), batch.column("counts")):
                if start < 0:
                    others += np.frombuffer(data.as_py(), np.int64)
                    continue
                part = np.frombuffer(zlib.decompress(data.as_py()), np.uint8).reshape(4, -1).T
                part = np.ascontiguousarray(part).view(np.uint32).reshape(WORDS, -1)
                sums[start] = sums.get(start, 0) + part.astype(np.int64)
        for start, part in sums.items():
            n, at = np.nonzero(part)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys[start + at], n + 1, part[n, at])], names)
        if others.any():
            yield pa.RecordBatch.from_arrays([pa.nulls(WORDS, pa.int64()), pa.array(np.arange(WORDS) + 1), pa.array(others)], names)

    return task_counts(docs, keys).repartition("start").mapInArrow(total, "key long, words long, shared long")


def expression_weights(counts: DataFrame, common: DataFrame, shared: DataFrame) -> DataFrame:
    """(key, weight): the log-likelihood ratio of every common expression."""
    classes = ("toxic", "ordinary")
    totals = counts.groupBy("words").agg(
        *(F.sum(c).alias(f"{c}_all") for c in classes), *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in classes)
    )
    totals = totals.join(shared.groupBy("words").agg(F.sum("shared").alias("shared_all")), "words")
    likely = {
        c: (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"{c}_kinds") * F.col("shared") / F.col("shared_all"))
        / F.col(f"{c}_all")
        for c in classes
    }
    table = common.join(shared.where("key IS NOT NULL").drop("words"), "key").join(F.broadcast(totals), "words")
    return table.where("toxic_all > 0 AND ordinary_all > 0").select("key", F.ln(likely["toxic"] / likely["ordinary"]).alias("weight"))


def spellings(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(word number, packed spelling) of every letter of the given words, lower-cased and without
    outer punctuation. Letters before a word's first are zero."""
    clean = pc.utf8_trim(pc.utf8_lower(words), characters=MARKS)
    sizes = pc.utf8_length(clean).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer("".join(clean.to_pylist()).encode("utf-32-le", "replace"), "<u4")
    letters = letters.astype(np.int64) & ((1 << LETTER) - 1)
    word = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    packed = letters.copy()
    for back in range(1, CONTEXT + 1):
        before = np.concatenate([np.zeros(back, np.int64), letters])[: len(letters)]
        packed |= np.where(place >= back, before, 0) << (LETTER * back)
    return word, packed


def spelling_counts(docs: DataFrame) -> DataFrame:
    """(spelling, n, toxic, ordinary): how often each spelling occurs in all of ``docs`` (text,
    toxic) and in the documents labelled 1 and 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            offsets, codes, words = word_codes(batch.column("text"))
            label = pc.fill_null(batch.column("toxic"), -1).to_numpy(zero_copy_only=False)
            label = np.repeat(label, np.diff(offsets))
            uses = [np.bincount(codes[m], minlength=len(words)) for m in (label > -2, label == 1, label == 0)]
            word, packed = spellings(words)
            keys, place = np.unique(packed, return_inverse=True)
            sums = [np.bincount(place, u[word], len(keys)).astype(np.int64) for u in uses]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, *sums)], ["spelling", "n", "toxic", "ordinary"])

    counted = docs.select("text", "toxic").mapInArrow(count, "spelling long, n long, toxic long, ordinary long")
    return counted.groupBy("spelling").agg(*(F.sum(c).alias(c) for c in ("n", "toxic", "ordinary")))


def evidence_table(counts: DataFrame) -> DataFrame:
    """(context, spelling, weight): log-likelihood ratio of every spelling seen in labelled text;
    a null spelling holds what any other letter after that context is worth."""
    counts = counts.withColumns(
        {"context": F.shiftright("spelling", LETTER), "shorter": F.col("spelling").bitwiseAND((1 << LETTER * CONTEXT) - 1)}
    )
    # Shared backoff: in how many different contexts of the whole corpus a shorter spelling occurs.
    shorter = counts.groupBy("shorter").agg(F.count("*").alias("contexts"))
    of_context = F.shiftright("shorter", LETTER)
    total = shorter.groupBy(of_context.alias("h")).agg(F.sum("contexts").alias("all_contexts"))
    shared = shorter.withColumn("h", of_context).join(total, "h").select(
        "shorter", (F.col("contexts") / F.col("all_contexts")).alias("shared")
    )
    seen = counts.where("toxic + ordinary > 0").groupBy("context").agg(
        *(F.sum(c).alias(f"{c}_all") for c in ("toxic", "ordinary")),
        *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("toxic", "ordinary")),
    )
    rest = {
        c: F.when(F.col(f"{c}_all") > 0, DISCOUNT * F.col(f"{c}_kinds") / F.col(f"{c}_all")).otherwise(1.0)
        for c in ("toxic", "ordinary")
    }
    likely = {
        c: F.coalesce(F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.nullif(f"{c}_all", F.lit(0)), F.lit(0.0))
        + rest[c] * F.col("shared")
        for c in ("toxic", "ordinary")
    }
    known = counts.where("toxic + ordinary > 0").join(shared, "shorter").join(seen, "context")
    return known.select("context", "spelling", F.ln(likely["toxic"] / likely["ordinary"]).alias("weight")).union(
        seen.select("context", F.lit(None).cast("long"), F.ln(rest["toxic"] / rest["ordinary"]))
    )


def common_spellings(counts: DataFrame) -> DataFrame:
    """``counts`` in which labelled text counts only for its most frequent spellings if it has more
    than the models keep."""
    uses = F.col("toxic") + F.col("ordinary")
    least = _least_support(counts.where(uses > 0).groupBy(F.floor(F.log2(uses) * 8).alias("support")).count())
    kept = F.coalesce(F.floor(F.log2(uses) * 8) >= least, F.lit(False))
    return counts.withColumns({c: F.when(kept, F.col(c)).otherwise(0) for c in ("toxic", "ordinary")})


class Evidence:
    """Looks up what expressions and spellings are worth; sorted arrays that travel to the tasks."""

    def __init__(self, table: pa.Table, weights: pa.Table):
        keys, self.of_keys = self._sorted(weights.combine_chunks(), "key")
        self.known = Known(keys)
        table = table.combine_chunks()
        other = pc.is_null(table["spelling"])
        self.spellings, self.weights = self._sorted(table.filter(pc.invert(other)), "spelling")
        self.contexts, self.defaults = self._sorted(table.filter(other), "context")

    @staticmethod
    def _sorted(table: pa.Table, key: str) -> tuple[np.ndarray, np.ndarray]:
        keys, order = table[key].to_numpy(), np.argsort(table[key].to_numpy())
        return keys[order], table["weight"].to_numpy()[order].astype(np.float32)

    @staticmethod
    def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(keys):
            return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.float32)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found = keys[at] == wanted
        return found, np.where(found, values[at], 0)

    def of_words(self, words: pa.Array) -> np.ndarray:
        word, packed = spellings(words)
        packed, place = np.unique(packed, return_inverse=True)
        found, weight = self._find(self.spellings, self.weights, packed)
        weight[~found] = self._find(self.contexts, self.defaults, packed[~found] >> LETTER)[1]
        return np.bincount(word, weight[place], len(words))

    def of_places(self, offsets: np.ndarray, codes: np.ndarray, words: pa.Array, spelled: np.ndarray) -> np.ndarray:
        """What every word is worth given the words before it: by the longest known expression that
        ends there, less what that expression is worth without its last word; by its spelling if the
        models know none."""
        worth, shorter = spelled.copy(), np.zeros(len(codes) + 1)
        for places, keys in expressions(offsets, codes, words):
            which, at = self.known.find(keys)
            found, weight = places[which], np.zeros(len(codes) + 1)
            weight[found] = self.of_keys[at]
            worth[found] = weight[found] - shorter[found - 1]
            shorter = weight
        return worth

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """For each text and length of passage, the largest mean evidence per word of a passage, then
        the mean over the whole text; once by expressions and once by spelling alone."""
        offsets, codes, words = word_codes(texts)
        begin, end, columns = offsets[:-1], offsets[1:], []
        spelled = self.of_words(words)[codes]
        for worth in (self.of_places(offsets, codes, words, spelled), spelled):
            sums = np.concatenate([[0.0], np.cumsum(worth)])
            whole = (sums[end] - sums[begin]) / np.maximum(end - begin, 1)
            columns += [*(_worst(sums, begin, end, whole, p) for p in PASSAGES), whole]
        return np.stack(columns, axis=1)


def _worst(sums: np.ndarray, begin: np.ndarray, end: np.ndarray, whole: np.ndarray, passage: int) -> np.ndarray:
    """The largest mean over ``passage`` words in a row; a shorter text counts as one passage."""
    if len(sums) <= passage:
        return whole
    means = np.append((sums[passage:] - sums[:-passage]) / passage, -np.inf)
    last = len(means) - 1
    spans = np.stack([np.minimum(begin, last), np.clip(end - passage + 1, begin, last)], axis=1)
    most = np.maximum.reduceat(means, spans.ravel())[::2]
    return np.where(end - begin >= passage, most, whole)


class Curve:
    """A logistic curve over the evidence, with a light penalty, fitted by Newton's method."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        x, self.beta = self._design(x), np.zeros(x.shape[1] + 1)
        for _ in range(50):
            p = self._probability(x)
            slope = x.T @ (y - p) - 0.1 * self.beta
            self.beta = self.beta + np.clip(
                np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1]), slope), -2, 2
            )

    def _design(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([(x - self.mean) / self.spread, np.ones(len(x))])

    def _probability(self, design: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(design @ self.beta, -500, 500)))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self._probability(self._design(x))


def learn_expressions(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """(key, weight) of the expressions that ``texts`` (doc_id, text) with ``labels`` (doc_id, toxic)
    teach. Both classes learn from about equally many documents, so that both know equally much."""
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    fewer = min(sizes.get(0, 0), sizes.get(1, 0))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("class")), F.lit(1_000_000)) / 1e6
    share = F.when(F.col("toxic") == 1, fewer / max(sizes.get(1, 0), 1)).otherwise(fewer / max(sizes.get(0, 0), 1))
    taught = texts.join(F.broadcast(labels.where(draw < share).select("doc_id", "toxic")), "doc_id")
    counts = materialize(labelled_expressions(taught), "expressions")
    common = common_expressions(counts)
    keys = np.sort(common.select("key").toArrow()["key"].to_numpy())
    return expression_weights(counts, common, materialize(shared_counts(texts, keys), "shared-expressions"))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """Add ``score`` (0 to 1) to every row of ``docs``.

    ``labels`` (doc_id, toxic) are the rows to learn from; a fifth of them fits the final curve.
    """
    labels = sample_labels(labels, "toxic", max_labels)
    total, toxic = labels.agg(F.count("*"), F.sum("toxic")).first()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    counted = texts.join(F.broadcast(labels.where("NOT fit").select("doc_id", "toxic")), "doc_id", "left")
    spelled = evidence_table(common_spellings(materialize(spelling_counts(counted), "spellings")))
    evidence = Evidence(spelled.toArrow(), learn_expressions(texts, labels.where("NOT fit")).toArrow())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SCORED_BYTES):
            found = pa.array(list(evidence.of_texts(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), found], ["toxic", "evidence"])

    held = texts.join(F.broadcast(labels.where("fit").select("doc_id", "toxic")), "doc_id").select("text", "toxic")
    held = held.mapInArrow(measure, "toxic int, evidence array<double>").toArrow()
    y, curve, share = held["toxic"].to_numpy(), None, (toxic or 0) / max(total, 1)
    if 0 < y.sum() < len(y):
        curve = Curve(np.stack(held["evidence"].to_numpy()), y)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SCORED_BYTES):
            found = curve(evidence.of_texts(batch.column("text"))) if curve else np.full(batch.num_rows, share)
            yield batch.append_column("score", pa.array(found, pa.float64()))

    docs = docs.drop("score")
    return docs.mapInArrow(score, StructType([*docs.schema, StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every row of ``documents``, learned from four fifths of ``labels``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = training_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_toxicity(docs, labels)
    return scored.select("doc_id", held_out(), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
