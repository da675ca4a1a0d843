"""The corpus pipeline: from raw documents to a mixed, tokenised training set.

Each stage takes (spark, docs, tables_dir), works on all documents that its predecessor kept and
returns a DataFrame, which is written as Parquet and read again as the next stage's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.llm import jobs
from keyedlog.llm.decontamination import drop_leaks
from keyedlog.llm.mixing import mix_documents
from keyedlog.llm.near_copies import drop_near_copies
from keyedlog.llm.token_files import TOKENIZER, tokenized
from keyedlog.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity network, trained on the folder's labels, doesn't reject."""
    score = "toxicity"
    while score in docs.columns:
        score += "_"
    scored = jobs.scored_toxicity(spark, docs, tables_dir, score)
    return scored.where(F.col(score) < 0.5).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target shares of words."""
    return mix_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mixed corpus, and each document's place in them."""
    return tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing each result in the shared storage."""
    path = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
