"""From raw documents to packed training sequences, one written table after another."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.common import free_name, read_corpus, staged, with_row_ids
from tickloom.llm.decontamination import leaks
from tickloom.llm.language import UNKNOWN, fit, predict
from tickloom.llm.packing import packed_documents
from tickloom.llm.repeats import kept_texts
from tickloom.llm.simhash import near_duplicate_classes
from tickloom.llm.tokens import tokenizer_path


def _without(docs: DataFrame, found: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Drop the rows of ``docs`` whose keys ``found`` returns as doc_id when each row has a doc_id of its own."""
    key = free_name(docs, "row_key")
    rows = with_row_ids(docs, key)
    dropped = found(rows.drop("doc_id").withColumnRenamed(key, "doc_id")).select(F.col("doc_id").alias(key))
    return rows.join(dropped, key, "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, such as those without any letter.

    Without any labelled text there is nothing to tell languages by, and every
    document with a letter stays.
    """
    model = fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _without(docs, lambda rows: predict(rows, model).where(F.col("lang_pred") == UNKNOWN))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate class."""
    return _without(docs, lambda rows: near_duplicate_classes(rows).where("doc_id <> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages that an earlier document has out of the later ones' texts."""
    key, cut = free_name(docs, "row_key"), free_name(docs, "text_left")
    rows = with_row_ids(docs, key)
    left = kept_texts(rows.select(F.col(key).alias("row_id"), "text")).where("n_removed > 0").select(F.col("row_id").alias(key), F.col("kept").alias(cut))
    found = rows.join(left, key, "left").withColumn("text", F.coalesce(cut, "text"))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.col(cut).isNotNull(), F.length(cut)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, lambda rows: leaks(rows, read_corpus(spark, data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packed_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the written result of the one before."""
    docs = read_corpus(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), "corpus-stage")
    return docs
