"""Prepare a corpus for training a language model: keep documents in a known language, cut repeated lines,
keep one of each group of near duplicates, mix the sources by weight, and encode the result.

Every stage takes the documents that the last one kept. All but the last return the columns they got."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import encode_documents
from ledgerline.llm.language_id import UNKNOWN, identify_languages, train
from ledgerline.llm.line_dedup import drop_repeated_lines
from ledgerline.llm.mixing import mixed_documents
from ledgerline.llm.ngram_join import similar_documents
from ledgerline.llm.queries import SOURCE_WEIGHTS, vocabulary_path, without
from ledgerline.llm.tables import read_table, stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those in none of the languages that lang names. Mixed texts of these
    languages stay. A missing lang is filled in."""
    found = stored(identify_languages(docs, train(docs), known_only=True).select("doc_id", "lang_pred"), "languages")
    kept = without(docs, found.where(F.col("lang_pred") == UNKNOWN).select("doc_id"))
    unlabelled = kept.where("lang IS NULL").drop("lang").join(found.select("doc_id", F.col("lang_pred").alias("lang")), "doc_id")
    return kept.where("lang IS NOT NULL").unionByName(unlabelled).select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that stood in an earlier document. A document of which nothing is left goes."""
    cut = drop_repeated_lines(docs)
    return (cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return without(docs, similar_documents(docs, n=5, percent=80).where("doc_id <> component_id").select("doc_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take of each source as many words as its weight asks for. A document that is taken more than once
    gives a row for each time."""
    return (mixed_documents(docs, SOURCE_WEIGHTS).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every row, as little-endian 32-bit integers, and their number."""
    return encode_documents(docs, vocabulary_path()).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", known_languages),
    ("line dedup", new_lines),
    ("n-gram Jaccard join", distinct_documents),
    ("source mixing", mixed_sources),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written as Parquet and read again by the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
