"""Corpus jobs over a folder of tables: each reads what it needs and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.llm import (
    context_mixing,
    decontamination,
    fill_in_middle,
    licence_scan,
    mixing,
    near_copies,
    page_text,
    secret_scan,
    token_files,
    top_matches,
    toxicity,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A document's fold, by its id; rows without one are in fold 1."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)), F.lit(1))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise all documents into ORC files; each document's first position, length and checksum."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    return token_files.tokenized(_table(spark, tables_dir, "documents"), path)


def scored_toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str, name: str = "toxicity") -> DataFrame:
    """``docs`` with their toxicity as column ``name``, by a network trained on labels outside fold 0 of 5."""
    labels = _table(spark, tables_dir, "labels").where(_fold(5) != 0)
    net = toxicity.train_on_sample(_table(spark, tables_dir, "documents"), labels)
    return toxicity.score_toxicity(docs, net, name)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks those whose labels weren't learned."""
    scored = scored_toxicity(spark, _table(spark, tables_dir, "documents").select("doc_id", "text"), tables_dir)
    score = F.col("toxicity")
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources to their target shares takes from every document."""
    mix = mixing.mixed(_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy group of every document: doc_id, class_id, class_key."""
    classes = near_copies.near_copy_classes(_table(spark, tables_dir, "documents"))
    return classes.select("doc_id", "class_id", "class_key")


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, similarity, first_word."""
    leaks = decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return leaks.drop("text_key")


def text_probability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document by models of the documents outside fold 0 of 10."""
    docs = _table(spark, tables_dir, "documents")
    scored = context_mixing.score_texts(docs, _fold(10) != 0)
    return scored.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def licence_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licence_scan.scan_licences(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.col("phrase_labels").alias("base_labels"), "labels", "score",
    )


def top_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return top_matches.top_matches(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(_table(spark, tables_dir, "pages"))


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts and a checksum of the common kinds, and all places."""
    found = secret_scan.scan_secrets(_table(spark, tables_dir, "documents"))
    common = ["assign", "access", "hex"]

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, common),
        F.sha2(places(F.filter("spans", lambda s: s.kind.isin(common))), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )


def fill_in_middle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with checksums of the result and of the text restored from it."""
    both = fill_in_middle.restore(fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents")))
    return both.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
