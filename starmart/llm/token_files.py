"""Token files: a corpus as Parquet lists of token ids that can be read selectively.

``write_token_files`` encodes every whole text and writes one row per document in ascending
doc_id order: the ids are a list column with dictionary encoding (a vocabulary fits one dictionary
page), the numeric metadata columns are delta encoded, row groups and pages have set sizes, and
the page indexes let a reader skip to single documents. ``read_metadata`` touches no token page,
``read_tokens`` reads the ids of all or of chosen documents.

Edge cases: a null or empty text holds only the end id; repeated doc_ids each keep a row, ordered
by text; a null doc_id comes first; an empty table gives files without rows; other columns of the
input are ignored.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.batches import WordIds, text_slices, word_codes
from starmart.session import scratch_path

FILE_SCHEMA = "doc_id long, shard int, first long, n_tokens long, tokens array<int>"

#: Row groups of 64 MB and pages of 256 KB or 2,000 rows, each with an entry in the page index.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#first": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The encoder of this Python worker; later tasks of the worker reuse its remembered words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = tokenizer.model

    def encoded(words: list[str]) -> Iterator[list[int]]:
        # Lower-casing is all that happens to a word of plain letters before the model sees it.
        plain = [w.isascii() and w.isalpha() for w in words]
        others = [w for w, p in zip(words, plain) if not p]
        others = iter(tokenizer.encode_batch_fast(others, add_special_tokens=False))
        for word, is_plain in zip(words, plain):
            yield [t.id for t in model.tokenize(word.lower())] if is_plain else next(others).ids

    def encode(words: list[str], ids: array) -> list[int]:
        sizes = []
        for at in range(0, len(words), 4096):
            found = list(encoded(words[at : at + 4096]))
            ids.extend(chain.from_iterable(found))
            sizes += map(len, found)
        return sizes

    return WordIds(encode)


def encode_texts(texts: pa.Array, tokenizer_json: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, ids) of all texts, each followed by the end id.

    The tokenizer never joins across white space, nor from a letter or digit to the marks below,
    so texts are encoded word by word.
    """
    apart = pc.replace_substring_regex(texts, r"([\pL\pN])([.,!?;:%$&*#])", r"\1 \2")
    return word_ids(tokenizer_json).of_texts(*word_codes(apart), end=[end_id])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write the token files under ``path``.

    Documents are range-partitioned by doc_id, so any number of tasks writes files that follow
    each other in order; ``first`` counts the ids before a document within its file's shard.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches):
            offsets, ids = encode_texts(batch.column("text"), tokenizer_json, end_id)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(batch.num_rows, shard, np.int32)),
                    pa.array(first + offsets[:-1]),
                    pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                ],
                ["doc_id", "shard", "first", "n_tokens", "tokens"],
            )
            first += len(ids)

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    files = ordered.select("doc_id", "text").mapInArrow(encode, FILE_SCHEMA)
    files.write.options(**PARQUET_OPTIONS).parquet(path)


def _starts(spark: SparkSession, path: str) -> DataFrame:
    """Ids before each shard; one row per written shard, from metadata pages only."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    sums = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and n_tokens, without reading any ids."""
    return read_tokens(spark, path).drop("tokens")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and tokens; a filter on doc_id reads only the pages it needs."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    start = (F.col("before") + F.col("first")).alias("start")
    # One row per written file, so it can be broadcast whatever the size of the corpus.
    return files.join(F.broadcast(_starts(spark, path)), "shard").select("doc_id", start, "n_tokens", "tokens")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            kept = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return tokens.mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token files of the ``documents`` table and return each document's position,
    length and checksum as read back from them."""
    path = scratch_path(spark, "token-files")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return with_checksum(read_tokens(spark, path))
