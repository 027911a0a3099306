"""Turns raw documents into token ids for training.

Toxic documents go, one document of each group of near duplicates stays,
documents that hold benchmark passages go, secrets are replaced by their kind,
and what is left is encoded.  Every stage's result is written to the shared
folder before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallsight.llm.bpe import encode
from stallsight.llm.decontamination import WINDOW, find_contamination, words_of
from stallsight.llm.jaccard_join import one_of_each_class
from stallsight.llm.secret_scan import redact
from stallsight.llm.toxicity import score_toxicity
from stallsight.sources.storage import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_toxicity(docs, labels).where(~F.col("toxic")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents that five-word shingles link at 80 %, the one with the smallest id stays."""
    return one_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a whole window of a benchmark item go; shorter items, such as "yes", are in many clean texts."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(F.size(words_of(F.col("text"))) >= WINDOW)
    return find_contamination(docs, benchmark).where(F.size("hits") == 0).select(docs.columns)


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode(docs, tokenizer, ids="token_ids").drop("text").withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", replace_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; returns the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
