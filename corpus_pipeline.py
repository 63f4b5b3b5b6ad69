"""Prepare a training corpus: from raw documents to packed token sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the
step before it kept and the folder with the side tables, and returns documents again;
the last returns where every piece of every document stands in the sequences.

Defined results: columns beside ``doc_id`` and ``text`` are kept as they are, whatever their
names, except that ``n_chars`` follows a text that is cut; a null text counts as empty and is
rejected for want of words; of rows that repeat an id, or have none, all stay or all go; rows
without an id are never searched for passages or benchmark items; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.best_fit_packing import pack_documents
from blotter.llm.latent_decontamination import drop_contaminated
from blotter.llm.passage_chains import remove_repeated_passages
from blotter.llm.quality_ratio import quality_verdicts
from blotter.llm.queries import vocabulary
from blotter.llm.simhash_bktree import drop_near_duplicates
from blotter.llm.storage import written
from blotter.session import ship_package


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    ship_package(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rejected = written(quality_verdicts(docs, labels).where("not kept"), "rejected")
    rejected = rejected.select(F.col("doc_id").alias("rejected_id")).distinct()
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["rejected_id"]), "left_anti")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    ship_package(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has out of the later ones."""
    ship_package(spark)
    return remove_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    ship_package(spark)
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into sequences."""
    ship_package(spark)
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``; every stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
