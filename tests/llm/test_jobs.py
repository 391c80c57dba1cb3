"""Every training-data job on the tables of a small folder, column by column against brute force."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from stocktally.llm import jobs

VOCABULARY = os.environ["TOKENIZER_DIR"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(8)
    words = ["Harbour", "lamp", "it's", "stone,", "été", "漢字", "17", "rain.\n", "moss", "key"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) for _ in range(30)]
    shared = " ".join(rng.choice(words) for _ in range(45))
    texts += [texts[2], texts[2], f"first {shared}", f"{shared} last", texts[5] + " end", None, "", " \t", "a b"]
    return {7 * i: text for i, text in enumerate(texts)}


TEXTS = made_up_texts()
PLAIN = {key: text or "" for key, text in TEXTS.items()}


def digest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(key, text, "en", f"source {key % 3}", None if text is None else len(text)) for key, text in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    docs.limit(0).write.parquet(f"{path}/nothing.parquet")
    labels = spark.createDataFrame([(key, key % 2) for key in TEXTS], "doc_id long, quality int")
    labels.write.parquet(f"{path}/labels.parquet")
    vectors = np.random.default_rng(2).standard_normal((100, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100, None), (120, [0.0] * 8)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def by_id(df) -> dict[int, tuple]:
    rows = {r["doc_id"]: tuple(r)[1:] for r in df.collect()}
    assert set(rows) == set(TEXTS)
    return rows


def test_shards(spark, folder):
    rows = by_id(jobs.shard_documents(spark, folder))
    sizes = {key: (len(text.encode()) + 1, crc32(text.encode()), "rows") for key, text in PLAIN.items()}
    assert {key: row[:3] for key, row in rows.items()} == sizes and all(row[5] is None for row in rows.values())
    counts = Counter(row[3] for row in rows.values())
    assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    assert {row[3:5] for row in rows.values()} == {(s, i) for s, n in counts.items() for i in range(n)}


def test_exact_duplicates(spark, folder):
    groups: dict[str, list[int]] = {}
    for key, text in PLAIN.items():
        groups.setdefault(text, []).append(key)
    expected = {k: (max(groups[t]), len(groups[t]), k == max(groups[t]), digest(t)) for k, t in PLAIN.items()}
    assert by_id(jobs.exact_duplicate_documents(spark, folder)) == expected


def test_repeated_passages(spark, folder):
    words = {key: WORD.findall(text) for key, text in PLAIN.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    expected = {}
    for key, found in words.items():
        gone = {j for i in range(len(found) - 34) if seen[tuple(found[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(w for i, w in enumerate(found) if i not in gone)
        expected[key] = (len(found), len(gone), digest(kept))
    assert by_id(jobs.documents_without_repeated_passages(spark, folder)) == expected
    assert sum(n > 0 for _, n, _ in expected.values()) >= 5


def test_quality(spark, folder):
    for key, (held_out, score, predicted) in by_id(jobs.document_quality(spark, folder)).items():
        assert held_out == (crc32(str(key).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)


def fingerprint(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, folder):
    prints = {key: fingerprint(text) for key, text in PLAIN.items()}
    component = {key: key for key in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                low, high = sorted((component[a], component[b]))
                component = {key: low if c == high else c for key, c in component.items()}
    expected = {key: (f"{prints[key]:016x}", component[key]) for key in prints}
    assert by_id(jobs.near_duplicate_documents(spark, folder)) == expected


def test_token_counts(spark, folder):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=f"{VOCABULARY}/piece_bpe_32k.model")
    expected = {key: (len(text.encode()), len(model.encode(text)), False) for key, text in PLAIN.items()}
    assert by_id(jobs.document_token_counts(spark, folder)) == expected


def test_token_ids_and_decoded_texts(spark, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{VOCABULARY}/byte_bpe_50k.json")
    expected = {}
    for key, text in PLAIN.items():
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected[key] = (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(decoded))
    assert by_id(jobs.documents_by_vocabulary_file(spark, folder)) == expected
    assert {key: row[2] for key, row in by_id(jobs.encoded_documents(spark, folder)).items()} == {
        key: digest(text) for key, text in PLAIN.items()
    }


def test_packed_documents(spark, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{VOCABULARY}/word_bpe_49k.json")
    rows = {r["doc_id"]: r for r in jobs.packed_documents(spark, folder).collect()}
    total = 0
    for key, text in PLAIN.items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        found = rows.pop(key)
        assert (found["piece"], found["start"], found["length"]) == (0, 0, len(ids))
        assert found["ids_crc32"] == crc32(np.array(ids, "<u4").tobytes())
        total += len(ids)
    assert not rows and 2048 < total


def test_nearest_vectors(spark, folder):
    vectors = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    table = np.array([vectors[i] for i in range(100)])
    rows = jobs.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"]) for r in rows] == [(q, k) for q in range(0, 100, 20) for k in range(1, 21)]
    hits = 0
    for query in range(0, 100, 20):
        mine = [r for r in rows if r["query_id"] == query]
        assert [(-r["score"], r["vec_id"]) for r in mine] == sorted((-r["score"], r["vec_id"]) for r in mine)
        assert all(r["score"] == pytest.approx(float(table[query] @ table[r["vec_id"]]), rel=1e-12) for r in mine)
        nearest = [i for i in np.argsort(-(table @ table[query])).tolist() if i != query][:20]
        hits += len(set(nearest) & {r["vec_id"] for r in mine})
    assert hits >= 90


def test_pipeline_stages_keep_one_copy_and_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    exact = {r["doc_id"] for r in corpus_pipeline.drop_exact_copies(spark, docs, folder).collect()}
    assert exact == {max(k for k, t in PLAIN.items() if t == text) for text in PLAIN.values()}
    near = {r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, folder).collect()}
    assert near == {component for _, component in by_id(jobs.near_duplicate_documents(spark, folder)).values()}
    cut = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_shared_passages(spark, docs, folder).collect()}
    assert cut[7 * 32] == "first" and cut[7 * 33] == "last" and cut[0] == TEXTS[0] and cut[7 * 35] is None
    nothing = spark.read.parquet(f"{folder}/nothing.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0
