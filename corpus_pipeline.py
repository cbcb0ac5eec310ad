"""Turns raw documents into token ids for training.

Toxic documents go, one document of each group of near-duplicates stays, personal data is replaced,
the sources are mixed to their target shares, and the mix is encoded. Each stage works on all that
the one before it kept; its result is written as a table that the next one reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.labels import training_labels
from starmart.llm.mixing import take_mix
from starmart.llm.personal_data import redact_documents
from starmart.llm.pieces import encode_pieces
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.toxicity import score_toxicity
from starmart.session import materialize

#: Documents at least this likely to be toxic are rejected.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = training_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, labels).where(F.col("score") < TOXIC).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the piece vocabulary of the folder TOKENIZER_DIR."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("personal_data", replace_personal_data),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
