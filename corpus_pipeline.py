"""From raw documents to packed training sequences, as stages that can run and be kept one by one.

Each stage takes a session, the documents that the stage before kept, and the folder
of corpus tables.  All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import contamination, language, lines, near_duplicates, packing
from quire.session import stage_table

# A text of which a smaller share is known in any taught language is in none of them.
LEAST_SCORE = 0.1


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents teach; texts without letters go.

    A few characters prove little: where none of n is known, the true share may still be
    3 / n (at 95 % confidence), so that much is added before a text is judged.
    """
    found = language.with_language(docs, language.train_filters(docs))
    share = F.col("score") + 3 / F.length("text")
    return found.where(F.when(F.col("lang_pred") != language.UNDETERMINED, share >= LEAST_SCORE)).select(*docs.columns)


def unshared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each without the lines that many share and a later one keeps."""
    kept = lines.without_shared_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))
    return kept.select(*docs.columns)


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth comes from benchmark items."""
    found = contamination.with_benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~contamination.is_contaminated(F.col("n_words"), contamination.hit_words())).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4,096 tokens."""
    return packing.pack_sequences(packing.tokenized_pieces(docs, packing.tokenizer_definition()))


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", unshared_lines),
    ("near-duplicate removal", different_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, sf_dir), "documents")
    return STAGES[-1][1](spark, docs, sf_dir)
