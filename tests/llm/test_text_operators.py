"""The training-data operators against brute force and round trips, on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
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
)
from stocktally.llm.frames import with_stored_key

SCHEMA = "doc_id long, text string, row_key int, start string"
VOCABULARY = os.environ["TOKENIZER_DIR"]


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["wind", "Sea", "l'été", "it's", "stone,", "7", "漢字", " ", "rain.\n"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(40)]
    shared = " ".join(rng.choice(words[:6]) for _ in range(50))
    return [*texts, *texts[:6], "", None, " \t\n", "x" * 3000, shared + " a", "b " + shared, "the same " * 60, shared, shared]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with repeated rows, a null id and columns named like internal ones."""
    rows = [(i, t, 0, "s") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_hilbert_curve_steps_to_a_neighbour_each_time():
    cells = {hilbert_shards.hilbert_index((x, y, z), 3): (x, y, z) for x in range(8) for y in range(8) for z in range(8)}
    path = [cells[i] for i in range(512)]
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def test_shards_have_equal_counts_and_gapless_slots(docs, nothing):
    rows = hilbert_shards.hilbert_shards(docs, ["text", "doc_id", "start"], shards=7).collect()
    slots = Counter(r["shard"] for r in rows)
    assert len(rows) == docs.count() and max(slots.values()) - min(slots.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, i) for s, n in slots.items() for i in range(n)}
    assert hilbert_shards.hilbert_shards(nothing, ["text", "doc_id"]).count() == 0


def test_texts_with_a_common_start_fall_into_different_shards(spark):
    rows = [(i, f"https://example.org/{i % 8}", 0, None) for i in range(400)]
    found = hilbert_shards.hilbert_shards(spark.createDataFrame(rows, SCHEMA), ["text"], shards=8, bits=3)
    held = found.groupBy("shard").agg(F.collect_set("text").alias("texts")).collect()
    assert len(held) == 8 and all(len(r["texts"]) == 1 for r in held)


def test_exact_duplicates_keep_the_greatest_id(docs, nothing):
    rows = digest_merge.exact_duplicates(docs).collect()
    texts = [((r["doc_id"]), r["text"] or "") for r in docs.collect()]
    groups: dict[str, list] = {}
    for key, text in texts:
        groups.setdefault(text, []).append(-1 if key is None else key)
    expected = Counter((key, max(groups[text]) if key is not None else None, len(groups[text])) for key, text in texts)
    assert Counter((r["id"], r["keep_id"], r["copies"]) for r in rows) == expected
    assert sum(r["kept"] for r in rows) == len(groups)
    assert digest_merge.exact_duplicates(nothing).count() == 0


def test_repeated_passages_go_as_brute_force_says(docs, nothing):
    texts = [(r["text"] or "").encode().split() for r in docs.collect()]
    seen = Counter(tuple(t[i : i + 35]) for t in texts for i in range(len(t) - 34))
    expected = []
    for text in texts:
        gone = {j for i in range(len(text) - 34) if seen[tuple(text[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((len(text), len(gone), b" ".join(w for i, w in enumerate(text) if i not in gone).decode()))
    found = relative_factors.without_repeated_passages(docs, 35)
    assert Counter((r["n_words"], r["n_removed"], r["kept_text"]) for r in found.collect()) == Counter(expected)
    assert found.select("doc.*").columns == docs.columns
    assert relative_factors.without_repeated_passages(nothing, 35).count() == 0


def test_line_passages_stay_once(spark, nothing):
    passage = "\n".join(f"line {i} of a notice" for i in range(40))
    rows = [(1, "own\n" + passage, 0, ""), (2, passage + "\nother", 0, ""), (3, None, 0, ""), (4, "a\n\n\nb", 0, "")]
    found = {r["id"]: r for r in line_chunks.without_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1]["text"] == rows[0][1] and found[1]["n_removed"] == 0
    assert found[2]["n_removed"] > 20 and found[2]["text"].endswith("other")
    assert found[3]["text"] == "" and found[4]["text"] == "a\n\n\nb"
    assert line_chunks.without_repeated_chunks(nothing).count() == 0


def test_repeated_passages_of_any_length_go_whole(spark):
    rows, own = [], {}
    for n in range(2, 9):
        passage = [f"passage {n} line {i}" if i != 3 else "\n" for i in range(n)]
        for copy in range(3):
            own[10 * n + copy] = [f"before {n} {copy}", f"after {n} {copy}"][: copy + 1]
            lines = [*own[10 * n + copy][:1], *passage, *own[10 * n + copy][1:]]
            rows.append((10 * n + copy, "\n".join(lines), 0, ""))
        rows.append((10 * n + 9, "\n".join(passage), 0, ""))
        own[10 * n + 9] = []
    rows += [(200, "same\nsame\nsame", 0, ""), (201, "passage 5 line 1\nalone", 0, "")]
    found = {r["id"]: r for r in line_chunks.without_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()}
    for key, text, *_ in rows:
        whole = key % 10 == 0 or key > 200
        expected = text if whole else "\n".join(own[key])
        assert found[key]["text"] == expected
        left = expected.count("\n") + 1 if expected else 0
        assert (found[key]["n_lines"], found[key]["n_removed"]) == (text.count("\n") + 1, text.count("\n") + 1 - left)


def test_closing_brackets_that_texts_share_stay(spark):
    code = "def {0}:\n  call {0} {{\n    {0}()\n  }}\n}}"
    notice = "Licence of the file\n{\nAll may use it\n}\n"
    rows = [(i, text, 0, "") for i, text in enumerate([code.format("a"), notice + code.format("b"), notice + code.format("c")])]
    found = dict(line_chunks.without_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).select("id", "text").collect())
    assert found == {0: rows[0][1], 1: rows[1][1], 2: code.format("c")}


def test_joins_with_stored_documents_move_no_texts(spark, docs):
    stored, key = with_stored_key(docs)
    few = spark.range(100).withColumnRenamed("id", key).hint("merge")
    plan = stored.join(few, key)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan and stored.count() == docs.count()


def test_prefix_counts_are_those_of_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(VOCABULARY, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = prefix_tokens.prefix_token_counts(docs, path).withColumn("cut", prefix_tokens.characters_within(9)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text, counts = texts[row["id"]][:120], row["prefix_tokens"]
        assert counts[: len(text) + 1] == [len(model.encode(text[:i])) for i in range(len(text) + 1)]
        assert counts[-1] == len(model.encode(texts[row["id"]])) and counts[row["cut"]] <= 9


def test_byte_level_ids_are_those_of_the_library_and_decode_to_the_text(docs, nothing):
    import tiktoken

    path = os.path.join(VOCABULARY, "byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(texts[row["id"]])
        assert row["text"].decode() == texts[row["id"]]
    assert byte_bpe.encode_texts(nothing, path).count() == 0


@pytest.mark.parametrize("compared", [2_048, 1])
def test_near_fingerprints_form_the_groups_of_brute_force(docs, nothing, monkeypatch, compared):
    monkeypatch.setattr(covering_simhash, "COMPARED", compared)  # 1: every bucket is divided further
    rows = sorted(covering_simhash.near_duplicates(docs, 3, 2).collect(), key=lambda r: r["row"])
    group = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if ((a["fingerprint"] ^ b["fingerprint"]) & (2**64 - 1)).bit_count() <= 2:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    members: dict[int, set] = {}
    for g, row in zip(group, rows):
        members.setdefault(g, set()).add(row["component_id"])
    assert all(len(ids) == 1 for ids in members.values())
    assert sum(r["kept"] for r in rows) == len(members)
    assert covering_simhash.near_duplicates(nothing, 3, 2).count() == 0


def test_some_mask_leaves_out_any_two_bits():
    masks = covering_simhash.covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_packed_pieces_are_the_tokens_of_the_library(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(VOCABULARY, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = pattern_packing.pack_documents(docs, path, capacity=64, with_ids=True).collect()
    documents: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for row in sorted(rows, key=lambda r: (r["row"], r["piece"])):
        documents.setdefault(row["row"], []).extend(np.frombuffer(row["ids"], "<u4").tolist())
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    expected = [library.encode(r["text"] or "", add_special_tokens=False).ids + [0] for r in docs.collect()]
    assert [documents[key] for key in sorted(documents)] == expected
    for places in map(sorted, sequences.values()):
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= sum(map(len, expected)) / 64 * 1.1 + 1
    assert pattern_packing.pack_documents(nothing, path, 64).count() == 0


def test_quality_is_learnt_from_labelled_rows(spark, nothing):
    rng = random.Random(1)
    rows = []
    for i in range(400):  # made up: every second text is spoilt by marks
        words = [rng.choice(["wood", "river", "light", "house"]) + "###" * (i % 2) for _ in range(20)]
        rows.append((i, " ".join(words), 0, ""))
    docs = spark.createDataFrame([*rows, (900, None, 0, "")], SCHEMA)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(201, None)], "doc_id long, quality int")
    model = additive_quality.learn_quality(docs, labels, "quality")
    scores = dict(docs.select("doc_id", additive_quality.quality_score(model, F.col("text"))).collect())
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(200, 400)) and 0 <= scores[900] <= 1
    empty = additive_quality.learn_quality(nothing, labels, "quality")
    assert docs.select(additive_quality.quality_score(empty, F.col("text")).alias("s")).where("s != 0.5").count() == 0


def test_nearest_vectors_are_found(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 16))
    vectors[100:140] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [9.0] * 16)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for row in collision_search.nearest(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append(row["id"])
    hits = 0
    for i in range(0, 3000, 20):
        scores = (vectors * vectors[i]).sum(1)
        order = [j for j in np.lexsort((np.arange(3000), -scores)).tolist() if j != i][:10]
        hits += len(set(order) & set(found[i]))
    assert len(found) == 150 and hits >= 0.9 * 1500
    assert found[100] == [7, *range(101, 110)]
    assert collision_search.nearest(table.limit(0), table.limit(0), 10).count() == 0


@pytest.mark.parametrize("size", [1e-200, 1e200])
def test_tiny_and_huge_vectors_find_their_neighbours(size):
    vectors = np.random.default_rng(5).standard_normal((2000, 8))
    index = collision_search.CollisionIndex(np.concatenate([vectors * size, vectors[:2] * 1e-150 * size]), 200)
    hits = 0
    for query in vectors[:50]:
        nearest = np.argsort(-(vectors @ query))[:10]
        hits += len(set(nearest.tolist()) & set(index.candidates(query * size).tolist()))
    assert hits >= 450


def test_one_long_vector_does_not_hide_the_neighbours_of_others(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((40, 32))[np.arange(4000) % 40] + 0.3 * rng.standard_normal((4000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[1] *= 100
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = collision_search.nearest(table, table.where("vec_id % 40 = 0"), 10).select("query_id", "id").collect()
    expected = set()
    for i in range(0, 4000, 40):
        order = np.argsort(-(vectors @ vectors[i]))
        expected |= {(i, j) for j in order[order != i][:10].tolist()}
    assert len(found) == 1000 and len(expected & set(map(tuple, found))) >= 900
