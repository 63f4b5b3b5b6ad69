"""Every corpus operator applied to its whole table, with production parameters.

Each function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` and ``pages.parquet``. Vocabulary files come
from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.best_fit_packing import pack_documents
from blotter.llm.html_paths import extract_main_text
from blotter.llm.hyper_language import fit_prototypes, predict_language
from blotter.llm.interpolated_lm import score_documents
from blotter.llm.latent_decontamination import benchmark_leaks
from blotter.llm.passage_chains import repeated_passages
from blotter.llm.quality_ratio import quality_verdicts
from blotter.llm.simhash_bktree import near_duplicate_groups
from blotter.llm.source_divergence import source_divergence
from blotter.llm.source_mixing import mix_sources
from blotter.llm.token_files import encoded_documents
from blotter.llm.toxicity_neighbors import fit_examples, score_toxicity
from blotter.session import ship_package

#: Score from which a text counts as toxic.
TOXIC = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int) -> Column:
    """Documents that a model is tested on and never learns from: one fold of ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def vocabulary(name: str) -> str:
    """Path of a public tokenizer's vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of every document."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the labelled examples that speak for it."""
    documents, held_out = _table(spark, folder, "documents"), _held_out(4)
    index = fit_examples(documents, _table(spark, folder, "labels").where(~held_out))
    return score_toxicity(documents, index).select(
        *("doc_id", held_out.alias("held_out"), "score"),
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
        *("neighbors", "cosines"),
    )


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, score and verdict of every document."""
    return quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, folder, "pages"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it stands."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under word n-grams learned from the corpus."""
    held_out = _held_out(7)
    scores = score_documents(_table(spark, folder, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out)


def language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    documents, held_out = _table(spark, folder, "documents"), _held_out(4)
    found = predict_language(documents, fit_prototypes(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in training sequences."""
    return pack_documents(_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to indexed files and read them back."""
    return encoded_documents(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents share, one row per document and passage."""
    return repeated_passages(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of every document."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each language's sources differ in their frequent terms, and by which ones."""
    return source_divergence(_table(spark, folder, "documents"))
