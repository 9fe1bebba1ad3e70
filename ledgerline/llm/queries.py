"""The operators of this package over the tables of a folder, with production parameters. Each function takes
a session and a folder that holds ``documents.parquet`` and ``embeddings.parquet``, reads its table whole,
and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import decode_documents, encode_documents
from ledgerline.llm.exact_dedup import exact_duplicates
from ledgerline.llm.fill_in_middle import fill_in_middle, original_text
from ledgerline.llm.language_id import identify_languages, train
from ledgerline.llm.licenses import find_licenses
from ledgerline.llm.line_dedup import drop_repeated_lines
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.ngram_join import similar_documents
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.periodic_runs import collapse_periodic_runs
from ledgerline.llm.personal_data import FORMS, find_personal_data
from ledgerline.llm.sharding import shard_by_bytes
from ledgerline.llm.tables import read_table, small_side
from ledgerline.llm.vector_join import similar_vectors

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names; every executor must have it there."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their three-word runs, as groups."""
    return similar_documents(read_table(spark, folder, "documents"), n=3, percent=90)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of nearly equal bytes."""
    placed = shard_by_bytes(read_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, train(docs.where(~held_out).select("doc_id", "text", "lang")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts of the fixed forms, and all spans."""
    docs = read_table(spark, folder, "documents")
    span = F.struct("kind_no", "start", "end", "kind")
    counts = [F.count_if(F.col("base") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in FORMS]
    per_doc = (find_personal_data(docs.select("doc_id", "text")).groupBy("doc_id")
               .agg(*counts, F.collect_list(F.when(F.col("base"), span)).alias("_base"), F.collect_list(span).alias("_all")))
    return (docs.select("doc_id").join(per_doc, "doc_id", "left")
            .select("doc_id", *(F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in FORMS),
                    F.sha2(F.coalesce(_span_list(F.col("_base")), F.lit("")), 256).alias("base_sha256"),
                    F.coalesce(_span_list(F.col("_all")), F.lit("")).alias("spans")))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies, white space aside, and which of them stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def embedding_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of the same label that point the same way."""
    return similar_vectors(read_table(spark, folder, "embeddings"), least=0.98)


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the runs of lines that stood earlier in the corpus."""
    return drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, and digests of the token ids and of what they decode to."""
    path = vocabulary_path()
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents"), path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices per document."""
    found = find_licenses(read_table(spark, folder, "documents"))
    exact = F.transform("places", lambda p: p["label"])
    every = F.concat(exact, F.transform("notices", lambda p: p["label"]))
    best = F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max(F.transform("notices", lambda p: p["score"])), F.lit(0.0)))
    first_words = F.transform("places", lambda p: p["first_word"])
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(first_words).alias("first_word"),
                        F.array_max(first_words).alias("last_word"), F.array_join(F.array_sort(F.array_distinct(exact)), ",").alias("base_labels"),
                        F.array_join(F.array_sort(F.array_distinct(every)), ",").alias("labels"), best.alias("score"), "notices")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture of the sources by weight takes of each document."""
    counts, _ = mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return counts.select("doc_id", "size", "source_size", "target", "taken")


def document_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts, and digests of the rearranged text and of the text rebuilt from it, for learning to fill in a middle."""
    filled = fill_in_middle(read_table(spark, folder, "documents"))
    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                         F.sha2(original_text(F.col("form"), F.col("text")), 256).alias("restored_sha256"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a document lies in the training sequences."""
    packed = pack_documents(read_table(spark, folder, "documents"), vocabulary_path(WORD_VOCABULARY))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the one that repeats most often, and digests of all runs and of what
    stays of the text."""
    def repeats_more(run: Column, best: Column) -> Column:
        return best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])

    found = collapse_periodic_runs(docs)
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    best = F.reduce("runs", none, lambda best, run: F.when(repeats_more(run, best), run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.withColumn("_best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
                    F.floor(1000 * F.col("_best.length") / F.col("_best.period")).alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the rows whose doc_id is in ``ids``, a stored table."""
    return docs.join(small_side(ids), "doc_id", "left_anti")
