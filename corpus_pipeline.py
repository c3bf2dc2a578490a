"""From raw documents to packed training sequences.

``run(spark, tables_dir)`` applies the stages in order.  Every stage reads all
that the one before it kept, and its result is written before the next begins,
so a lost executor never costs more than the current stage.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from snapgraph.llm import exact_dedup, near_dedup, packing, secrets, toxicity
from snapgraph.sources.storage import materialize, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on ``labels``, does not reject."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs, stored=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.drop_near_duplicates(docs, stored=True)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with live-looking credentials masked."""
    return secrets.mask_secrets(docs, stored=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document's pieces and their places in the sequences."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_pieces(packing.token_pieces(docs, ranks))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs, work = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"{work}/{name}")
    return docs
