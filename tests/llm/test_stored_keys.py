"""Results meet their own documents although Spark divides the files otherwise in a later job."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from stocktally.llm import frames, hilbert_shards, line_chunks, pattern_packing, relative_factors

PARALLELISM = "spark.sql.leafNodeDefaultParallelism"


@pytest.fixture()
def docs(spark, out_dir):
    """Made-up texts in 12 files; every third one repeats an earlier text."""
    texts = ["\n".join(f"text {i - i % 3 // 2} line {j} of it" for j in range(12)) for i in range(120)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows.repartition(12).write.parquet(f"{out_dir}/docs")
    yield spark.read.parquet(f"{out_dir}/docs")
    spark.conf.unset(PARALLELISM)


@pytest.mark.parametrize(
    "job",
    [
        lambda docs: corpus_pipeline.drop_exact_copies(docs.sparkSession, docs, ""),
        lambda docs: corpus_pipeline.drop_near_copies(docs.sparkSession, docs, ""),
        lambda docs: relative_factors.without_repeated_passages(docs, 35).select("doc.doc_id", "kept_text"),
        lambda docs: line_chunks.without_repeated_chunks(docs).select("id", "text"),
    ],
    ids=["exact", "near", "passages", "lines"],
)
def test_results_do_not_depend_on_how_files_are_divided(spark, docs, job):
    def rows(before: int, after: int) -> Counter:
        spark.conf.set(PARALLELISM, before)
        result = job(docs)
        spark.conf.set(PARALLELISM, after)
        return Counter(map(tuple, result.collect()))

    assert rows(12, 2) == rows(12, 12)


def test_places_are_gapless_however_files_are_divided(spark, docs, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_SPLIT", 7)  # most groups are numbered by several tasks
    pieces = docs.selectExpr("doc_id", "5 + doc_id % 3 AS length")
    spark.conf.set(PARALLELISM, 12)
    results = hilbert_shards.hilbert_shards(docs.select("doc_id"), ["doc_id"], shards=3, bits=2), pattern_packing.pack(pieces, 32)
    spark.conf.set(PARALLELISM, 2)
    sharded, packed = (df.collect() for df in results)
    assert sorted((r["shard"], r["slot"]) for r in sharded) == [(s, i) for s in range(3) for i in range(40)]
    filled: dict[int, int] = {}
    for row in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert len(packed) == 120 and max(filled.values()) <= 32
