"""The training-data operators applied to the tables of a data folder.

Each job takes the session and the folder, or the documents themselves, and
returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.llm import (
    additive_quality,
    byte_bpe,
    collision_search,
    covering_simhash,
    digest_merge,
    hilbert_shards,
    line_chunks,
    pattern_packing,
    prefix_tokens,
    relative_factors,
    spelling_variants,
    tree_bpe,
    word_runs,
)
from stocktally.llm.frames import read_table


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot along a Hilbert curve of language, source and length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    described = read_table(spark, folder, "documents").select(
        "doc_id", "lang", "source", "n_chars",
        (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return hilbert_shards.hilbert_shards(described, ["lang", "source", "n_chars"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays and how many copies there are."""
    found = digest_merge.exact_duplicates(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without multi-line passages that already stand elsewhere."""
    found = line_chunks.without_repeated_chunks(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_lines", "n_removed", "text")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the words of passages of 35 words or more that stand elsewhere."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = relative_factors.without_repeated_passages(docs, window=35)
    return found.select(
        "doc.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    counted = prefix_tokens.prefix_token_counts(
        read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model")
    )
    n_tokens = prefix_tokens.total_tokens()
    return counted.select(
        F.col("id").alias("doc_id"), "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > 4096).alias("over_limit")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    found = covering_simhash.near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, radius=2
    )
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their place in training sequences of 2,048 tokens."""
    packed = pattern_packing.pack_documents(
        read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=2048
    )
    return packed.withColumnRenamed("id", "doc_id").drop("row")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode_ids(encoded, ranks).select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def documents_by_vocabulary_file(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every document by a ``tokenizer.json`` vocabulary and the text decoded from them, as digests."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    encoded = tree_bpe.encode_texts(read_table(spark, folder, "documents"), vocabulary)
    return tree_bpe.decode_ids(encoded, vocabulary).select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def word_run_digests(docs: DataFrame) -> DataFrame:
    """For every document, its most repetitive run of words, and digests of all runs and of the text without them."""
    found = word_runs.collapse_runs(docs, min_words=24, min_repeats=3)
    ranked = F.transform("runs", lambda r: F.struct(-r["length"] / r["period"], r["start"], r["period"], r["length"]))
    written = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("best")
    return found.withColumn("best", F.array_min(ranked)).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(written, ""), 256).alias("runs_sha256"),
        F.sha2("kept_text", 256).alias("collapsed_sha256"),
    )


def word_forms(docs: DataFrame) -> DataFrame:
    """Words of 7 letters or more that occur twice, with the common form ten times as frequent."""
    found = spelling_variants.spelling_variants(docs, min_length=7, min_count=2, ratio=10)
    return found.select("word", "form", "root", "n", "n_near", "form_n")


def _held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~_held_out(F.col("doc_id")))
    model = additive_quality.learn_quality(docs, labels, "quality")
    scored = docs.select("doc_id", additive_quality.quality_score(model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector id."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    found = collision_search.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
