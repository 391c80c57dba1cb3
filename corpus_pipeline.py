"""From raw documents to packed training sequences.

Low-quality documents go first, then exact and near duplicates, then passages
that documents share. What is left is tokenised and packed. Each stage works on
everything that the one before it kept, stored as a Parquet table.

    run(spark, folder)

reads ``documents`` and ``labels`` in ``folder`` and returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.llm import additive_quality, covering_simhash, digest_merge, pattern_packing, relative_factors
from stocktally.llm.frames import keep_rows, read_table, with_file_key
from stocktally.llm.jobs import tokenizer_file
from stocktally.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, learnt from the labels, takes for low quality."""
    model = additive_quality.learn_quality(docs, read_table(spark, folder, "labels"), "quality")
    return docs.where(additive_quality.quality_score(model, F.col("text")) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the greatest id."""
    docs, key = with_file_key(docs)
    return keep_rows(docs, digest_merge.exact_duplicates(docs, key_col=key).where("kept"), key)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by near fingerprints, keep the one with the least id."""
    docs, key = with_file_key(docs)
    found = covering_simhash.near_duplicates(docs, shingle_words=3, radius=2, key_col=key)
    return keep_rows(docs, found.where("kept"), key)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words or more that stand elsewhere; other texts keep their white space."""
    found = relative_factors.without_repeated_passages(docs, window=35)
    changed = F.col("n_removed") > 0
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return found.select(
        *[F.when(changed, new[c]).otherwise(F.col("doc")[c]).alias(c) if c in new else F.col("doc")[c].alias(c)
          for c in docs.columns]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of 2,048."""
    packed = pattern_packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048, with_ids=True)
    return packed.withColumnRenamed("id", "doc_id").drop("row")


STAGES = [
    ("quality", keep_good_quality),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("shared_passages", cut_shared_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result but the last is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, folder)
