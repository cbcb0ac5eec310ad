"""Document quality from random-indexing word vectors and a small neural network.

Every word has a random index vector of its own, drawn from its hash, and its word vector sums the
index vectors of its neighbours over the whole corpus: words used alike get similar vectors. The
sums are kept for the whole vocabulary, spread over the cluster, and each block of documents gets
those of its own words back. How words are written counts besides: a surface form keeps case, digits
and marks, reduces longer runs of letters to a pattern, and sets apart a word that repeats its
predecessor; forms have vectors of the same kind. A document is the mean of its vectors, once over
all of it and once as the extremes over its passages, so that a bad part shows in a long text. A
two-layer network trained on a bounded sample of labelled documents scores it, and a temperature
fitted on labels that the training has not seen calibrates the score.

Edge cases: null and empty texts have a zero vector and a score like any other; without labels of
both kinds every score is the share of good labels (0.5 without labels); repeated doc_ids and rows
are scored alike; of repeated labels the highest counts; other columns pass through.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StringType, StructField, StructType

from starmart.llm.batches import SLICE_BYTES, text_slices, word_codes
from starmart.llm.labels import held_out, sample_labels, training_labels
from starmart.session import materialize

#: Hashed surface forms, length of a vector and its non-zero entries in an index vector.
FORMS, DIMENSIONS, ENTRIES = 4096, 32, 4

#: Words of a passage, and the text a task turns into vectors at once.
PASSAGE, SLICE = 32, 2 << 20

#: Text bytes of a block of documents, which shares one copy of the vectors of its words.
BLOCK = 96 << 20

#: Blocks for each range of the vocabulary; so many blocks' words are summed in one task.
BLOCKS_A_RANGE = 3

#: Steps from zero to one in the word vectors that blocks get back.
STEPS = 32

#: Slices of a block whose words are counted before they are merged.
MERGED_SLICES = 8

#: Marks around a word that its form records and its word vector ignores.
MARKS = ".,;:!?%$&*#|\"'()[]{}<>=-_~/\\+"

#: Labelled documents used at most, and the network's hidden units.
MAX_LABELS, HIDDEN = 50_000, 32

REPEATED = 0  # the form of a word that repeats its predecessor

KEY = "_quality_key"  # tells rows with different ids or texts apart


def index_vectors() -> np.ndarray:
    """The fixed random index vector of every form: a few entries of 1 or -1."""
    rng = np.random.default_rng(7)
    vectors = np.zeros((FORMS, DIMENSIONS), np.float32)
    places = rng.permuted(np.tile(np.arange(DIMENSIONS), (FORMS, 1)), axis=1)[:, :ENTRIES]
    np.put_along_axis(vectors, places, rng.choice(np.array([-1, 1], np.float32), places.shape), axis=1)
    return vectors


def forms_of(words: pa.Array, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The hashed surface form of every word of some texts."""
    shape = pc.replace_substring_regex(words, r"\pL{4,}", "a")
    upper = pc.match_substring_regex(words, r"\p{Lu}\p{Lu}")
    title = pc.match_substring_regex(words, r"^\p{Lu}")
    case = pc.if_else(upper, "U", pc.if_else(title, "T", "l"))
    shape = pc.utf8_lower(pc.replace_substring_regex(shape, r"[0-9]+", "0"))
    shape = pc.binary_join_element_wise(case, shape, "").dictionary_encode()
    hashed = np.array([1 + zlib.crc32(s.encode()) % (FORMS - 1) for s in shape.dictionary.to_pylist()], np.int64)
    forms = hashed[shape.indices.to_numpy()][codes] if len(codes) else np.zeros(0, np.int64)
    again = np.zeros(len(codes), bool)
    again[1:] = codes[1:] == codes[:-1]
    again[offsets[:-1][np.diff(offsets) > 0]] = False
    return np.where(again, REPEATED, forms)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of every form, from its neighbours in all of ``docs``.

    Tasks send one partial sum per form that they saw; the result has a fixed size.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, sums, seen = index_vectors(), np.zeros((FORMS, DIMENSIONS)), np.zeros(FORMS, np.int64)
        for batch in text_slices(batches):
            offsets, codes, words = word_codes(batch.column("text"))
            forms = forms_of(words, codes, offsets)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            same = text[1:] == text[:-1]
            pairs, n = np.unique(forms[:-1][same] * FORMS + forms[1:][same], return_counts=True)
            left, right = pairs // FORMS, pairs % FORMS
            np.add.at(sums, left, index[right] * n[:, None])
            np.add.at(sums, right, np.roll(index, 1, axis=1)[left] * n[:, None])
            seen += np.bincount(forms, minlength=FORMS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(seen[used]), pa.array(list(sums[used]), pa.list_(pa.float64()))], ["form", "n", "sums"]
        )

    parts = docs.select("text").mapInArrow(neighbours, "form long, n long, sums array<double>")
    total = parts.groupBy("form").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]) for i in range(DIMENSIONS)))
    table = total.toArrow()
    vectors = np.zeros((FORMS, DIMENSIONS), np.float32)
    if table.num_rows:
        sums = np.stack([c.to_numpy() for c in table.columns[2:]], axis=1)
        # The form's own index vector keeps apart forms with the same neighbours.
        form = table["form"].to_numpy()
        vectors[form] = sums / (np.linalg.norm(sums, axis=1, keepdims=True) + 1e-9) + index_vectors()[form] / 2
    return vectors


def word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes of words, lower-cased and without outer marks."""
    clean = pc.utf8_trim(pc.utf8_lower(words), characters=MARKS).to_pylist()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, clean), np.uint64, len(clean)).view(np.int64)


def own_vectors(hashes: np.ndarray) -> np.ndarray:
    """The index vector of every hashed word: a random sign in each place."""
    signs = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8)[:, : DIMENSIONS // 8], axis=1)
    return 2 * signs.astype(np.float32) - 1


def add_up(keys: np.ndarray, rows: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """For each key below ``n``, the sum of ``rows[places]`` where ``keys`` has it."""
    columns = np.ascontiguousarray(rows.T)
    return np.stack([np.bincount(keys, column[places], n) for column in columns], axis=1)


def neighbour_sums(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words of some texts and the sums of their neighbours' index vectors."""
    offsets, codes, words = word_codes(texts)
    known, place = np.unique(word_hashes(words), return_inverse=True)
    words, text = place[codes], np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    same = text[1:] == text[:-1]
    left, right, own = words[:-1][same], words[1:][same], own_vectors(known)
    sums = add_up(left, own, right, len(known)) + add_up(right, np.roll(own, 1, axis=1), left, len(known))
    return known, sums.astype(np.int32)


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace texts by their compressed bytes, which are shuffled and held in memory."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        packed = pa.array([squeeze((text or "").encode()) for text in batch.column("text").to_pylist()], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", packed)


def texts_of(table: pa.Table, max_bytes: int) -> Iterator[pa.Array]:
    """The texts of a table of packed ones, in slices of about ``max_bytes``."""
    expand, held, size = zstandard.ZstdDecompressor().decompress, [], 0
    for chunk in table["text"].chunks:
        for packed in chunk:
            held.append(expand(packed.as_buffer()))
            size += len(held[-1])
            if size >= max_bytes:
                yield pa.array(held, pa.binary()).cast(pa.string())
                held, size = [], 0
    if held:
        yield pa.array(held, pa.binary()).cast(pa.string())


def squeeze_numbers(data: bytes) -> bytes:
    """Compress numbers that hardly repeat in sequence, by how often each byte occurs."""
    packer = zlib.compressobj(1, strategy=zlib.Z_HUFFMAN_ONLY)
    return packer.compress(data) + packer.flush()


def pack_words(words: np.ndarray) -> bytes:
    """Sorted hashes as the steps between them, whose high bytes are mostly zero."""
    steps = np.diff(words.view(np.uint64), prepend=np.uint64(0))
    return squeeze_numbers(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack_words(data: bytes) -> np.ndarray:
    steps = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint64).ravel(), dtype=np.uint64).view(np.int64)


def pack(rows: np.ndarray) -> bytes:
    """Rows of whole numbers, compressed. Most words are rare and have small numbers: those take a byte
    each before compression, and rows with larger ones follow in full."""
    small = (np.abs(rows) < 128).all(axis=1)
    parts = np.packbits(small), rows[small].astype(np.int8), rows[~small].astype(np.int32)
    return squeeze_numbers(b"".join(x.tobytes() for x in parts))


def unpack(data: bytes, n: int) -> np.ndarray:
    """The ``n`` rows that ``pack`` was given."""
    raw, flags = zlib.decompress(data), -(-n // 8)
    small = np.unpackbits(np.frombuffer(raw, np.uint8, flags), count=n).astype(bool)
    rows, split = np.empty((n, DIMENSIONS), np.int32), flags + int(small.sum()) * DIMENSIONS
    rows[small] = np.frombuffer(raw[flags:split], np.int8).reshape(-1, DIMENSIONS)
    rows[~small] = np.frombuffer(raw[split:], np.int32).reshape(-1, DIMENSIONS)
    return rows


def merge_sums(words: list[np.ndarray], sums: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, their total sums, and where each of the given words stands among them."""
    known, place = np.unique(np.concatenate(words), return_inverse=True)
    total = np.empty((len(known), DIMENSIONS), np.float32)
    for i in range(DIMENSIONS):
        total[:, i] = np.bincount(place, np.concatenate([x[:, i] for x in sums]), len(known))
    return known, total, place


def vocabulary_vectors(dealt: DataFrame, blocks: int) -> DataFrame:
    """(block, words, vectors): for each block of ``dealt`` (block, packed text), its hashed words and the
    direction of each one's neighbours in all blocks, as bytes.

    The vocabulary is cut into ranges of hashes, more of them for more blocks, and each range is summed
    in a task of its own. A block sends a row to each range that it has words of.
    """
    ranges = -(-blocks // BLOCKS_A_RANGE)
    bounds = [(i << 64) // ranges - (1 << 63) for i in range(1, ranges)]

    def count(table: pa.Table) -> pa.Table:
        parts = []
        for texts in texts_of(table, SLICE_BYTES):
            parts.append(neighbour_sums(texts))
            if len(parts) == MERGED_SLICES:
                parts = [merge_sums(*zip(*parts))[:2]]
        known, sums, _ = merge_sums(*zip(*parts))
        cuts = np.searchsorted(known, np.array(bounds, np.int64))
        found = [(i, w, x) for i, (w, x) in enumerate(zip(np.split(known, cuts), np.split(sums, cuts))) if len(w)]
        return pa.table({
            "part": pa.array([i for i, _, _ in found], pa.int32()),
            "block": pa.array([table["block"][0].as_py()] * len(found), pa.int32()),
            "words": pa.array([pack_words(w) for _, w, _ in found], pa.binary()),
            "sums": pa.array([pack(x) for _, _, x in found], pa.binary()),
        })

    def total(table: pa.Table) -> pa.Table:
        words = [unpack_words(w) for w in table["words"].to_pylist()]
        sums = [unpack(x, len(w)) for x, w in zip(table["sums"].to_pylist(), words)]
        _, sums, place = merge_sums(words, sums)
        vectors = np.rint(STEPS * sums / (np.linalg.norm(sums, axis=1, keepdims=True) + 1e-9)).astype(np.int8)
        found = np.split(place, np.cumsum([len(w) for w in words])[:-1])
        # A rare word's vector has few different numbers, so these compress as well.
        vectors = pa.array([squeeze_numbers(vectors[p].tobytes()) for p in found], pa.binary())
        return pa.table({"block": table["block"], "words": table["words"], "vectors": vectors})

    counted = dealt.groupBy("block").applyInArrow(count, "part int, block int, words binary, sums binary")
    return counted.groupBy("part").applyInArrow(total, "block int, words binary, vectors binary")


def document_vectors(texts: pa.Array, forms: np.ndarray, known: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean of each text's vectors, and the highest and lowest means of its passages.

    ``forms`` has the vector of every form, ``vectors`` those of the sorted hashed words ``known``.
    """
    offsets, codes, words = word_codes(texts)
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), 6 * DIMENSIONS), np.float32)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    hashes = word_hashes(words)
    # As for forms, a word's own index vector keeps it apart from words with the same neighbours.
    used = vectors[np.searchsorted(known, hashes)] / np.float32(STEPS) + own_vectors(hashes) / np.float32(DIMENSIONS**0.5)
    each = forms[forms_of(words, codes, offsets)], used[codes]
    passages = -(-sizes[full] // PASSAGE)
    first = np.cumsum(passages) - passages
    owner = np.repeat(np.arange(len(full)), passages)
    starts = offsets[full][owner] + (np.arange(len(owner)) - first[owner]) * PASSAGE
    counts = np.diff(np.append(starts, offsets[-1]))[:, None]
    sums = np.concatenate([np.add.reduceat(x, starts, axis=0) for x in each], axis=1)
    mean = np.add.reduceat(sums, first, axis=0) / sizes[full][:, None]
    # A short rest of a passage counts as if the text's mean filled it up.
    filled = (sums + mean[owner] * (PASSAGE - counts)) / PASSAGE
    most, least = np.maximum.reduceat(filled, first, axis=0), np.minimum.reduceat(filled, first, axis=0)
    out[full] = np.concatenate([mean, most, least], axis=1)
    return out


def measure_documents(texts: DataFrame) -> DataFrame:
    """(key, doc_id, vector) for every row of ``texts`` (key, doc_id, text); vectors are bytes in
    half precision."""
    forms = word_vectors(texts)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK))
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"))
    packed = StructType([StructField("text", BinaryType()) if f.name == "text" else f for f in dealt.schema])
    dealt = dealt.mapInArrow(pack_texts, packed)

    def measure(docs: pa.Table, vocabulary: pa.Table) -> pa.Table:
        known = np.concatenate([unpack_words(w) for w in vocabulary["words"].to_pylist()])
        vectors = np.frombuffer(b"".join(map(zlib.decompress, vocabulary["vectors"].to_pylist())), np.int8).reshape(-1, DIMENSIONS)
        order = np.argsort(known)
        known, vectors, found = known[order], vectors[order], []
        for part in texts_of(docs, SLICE):
            found += [v.tobytes() for v in document_vectors(part, forms, known, vectors).astype(np.float16)]
        return docs.select(["key", "doc_id"]).append_column("vector", pa.array(found, pa.binary()))

    schema = StructType([*texts.select("key", "doc_id").schema, StructField("vector", BinaryType())])
    vocabulary = vocabulary_vectors(dealt, blocks)
    return dealt.groupBy("block").cogroup(vocabulary.groupBy("block")).applyInArrow(measure, schema)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float16).reshape(len(vectors), -1).astype(float)


class Network:
    """Two layers, trained by Adam on standardised vectors; ``temperature`` divides its logits."""

    def __init__(self, x: np.ndarray, y: np.ndarray, epochs: int = 40, batch: int = 256, rate: float = 3e-3):
        rng = np.random.default_rng(11)
        self.mean, self.spread, self.temperature = x.mean(axis=0), x.std(axis=0) + 1e-3, 1.0
        self.layers = [
            rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)),
            np.zeros(HIDDEN),
            rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN),
            np.zeros(1),
        ]
        x = (x - self.mean) / self.spread
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.layers]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                rows, step = order[at : at + batch], step + 1
                for w, (m, v), g in zip(self.layers, moments, self._gradients(x[rows], y[rows])):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        a, b, c, d = self.layers
        hidden = np.tanh(x @ a + b)
        off = (1 / (1 + np.exp(-(hidden @ c + d))) - y) / len(y)
        back = off[:, None] * c * (1 - hidden**2)
        return [x.T @ back + 1e-4 * a, back.sum(axis=0), hidden.T @ off + 1e-4 * c, off.sum(keepdims=True)]

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh((x - self.mean) / self.spread @ a + b) @ c + d

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Choose the temperature with the least log loss on unseen labels."""
        z, sign = self.logits(x), 1 - 2 * y
        self.temperature = min(np.geomspace(0.5, 8, 60), key=lambda t: np.logaddexp(0, sign * z / t).mean())

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def score_quality(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every row of ``docs``; ``labels`` (doc_id,
    quality) are the rows to learn from."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.drop("score").withColumn(KEY, F.md5(F.concat_ws(" ", F.col("doc_id").cast("string"), text)))
    measured = materialize(measure_documents(docs.select(F.col(KEY).alias("key"), "doc_id", text.alias("text"))), "document-vectors")
    labels = sample_labels(labels, "quality", max_labels)
    known = measured.join(F.broadcast(labels), "doc_id").select("vector", "quality", "fit").toArrow()
    y, fit = known["quality"].to_numpy().astype(float), known["fit"].to_numpy()
    network, share = None, float(y.mean()) if len(y) else 0.5
    if 0 < y[~fit].sum() < (~fit).sum():
        x = as_matrix(known["vector"])
        network = Network(x[~fit], y[~fit])
        if fit.any():
            network.calibrate(x[fit], y[fit])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = network.probability(as_matrix(batch.column("vector"))) if network else np.full(batch.num_rows, share)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found.astype(float))], [KEY, "score"])

    scores = measured.select("key", "vector").dropDuplicates(["key"])
    scores = scores.mapInArrow(score, StructType([StructField(KEY, StringType()), StructField("score", DoubleType())]))
    return docs.join(scores, KEY, "left").drop(KEY)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every row of ``documents``, learned from four fifths of ``labels``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, training_labels(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.select("doc_id", held_out(), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
