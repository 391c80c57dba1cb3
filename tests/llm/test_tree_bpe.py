"""The segment-tree tokenizer against the tokenizers library."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from stocktally.llm import jobs, tree_bpe
from stocktally.llm.text_batches import Remembered


@pytest.fixture(scope="module")
def path() -> str:
    return jobs.tokenizer_file("byte_bpe_50k.json")


def odd_texts() -> list[str | None]:
    """Made-up texts of characters and strings that are split in special ways."""
    draw = random.Random(5)
    parts = [*"ab'stre lvdm  \n\t\x1c\x85 é1٣!?,.中文😀", "<|endoftext|>", " the", "'re", "<|endof", "wordж"]
    texts: list[str | None] = [None, "", "ab" * 50_000, "中文字" * 20_000]
    for _ in range(1500):
        other = chr(draw.choice([draw.randrange(0xD800), draw.randrange(0xE000, 0x110000)]))
        texts.append("".join(draw.choice([*parts, other]) for _ in range(draw.randrange(16))))
    return [*texts, *texts[:6]]


def test_ids_and_texts_are_those_of_the_library(spark, path):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = {r["id"]: r for r in tree_bpe.decode_ids(tree_bpe.encode_texts(docs, path), path).collect()}
    assert len(rows) == len(texts)
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == ids
        assert rows[i]["text"] == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_ids_cut_within_a_character_decode_as_in_the_library(path):
    library, bpe = Tokenizer.from_file(path), tree_bpe.TreeBpe(path)
    ids = library.encode("a😀中文é", add_special_tokens=False).ids
    for start in range(len(ids)):
        for stop in range(start, len(ids)):
            part = np.array(ids[start:stop], "<u4").tobytes()
            assert bpe.decode(part) == library.decode(ids[start:stop], skip_special_tokens=False)


def test_empty_table(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tree_bpe.encode_texts(docs, path).collect() == []


def test_other_kinds_of_vocabulary_are_refused(path, out_dir):
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    content["pre_tokenizer"]["add_prefix_space"] = True
    with open(f"{out_dir}/other.json", "w", encoding="utf-8") as file:
        json.dump(content, file)
    with pytest.raises(ValueError, match="plain byte-level"):
        tree_bpe.TreeBpe(f"{out_dir}/other.json")


def test_remembered_results_are_bounded_by_bytes():
    made = []

    def double(text: str) -> str:
        made.append(text)
        return text * 2

    remembered = Remembered(double, limit=100_000)
    for i in range(500):
        long = f"{i:05}" * 500  # a text without a space
        assert remembered[long] == long * 2
        held = sum(len(k) + len(v) for part in (remembered, remembered.older) for k, v in part.items())
        assert held <= 100_000
    assert remembered["a"] == remembered["a"] == "aa"
    assert made.count("a") == 1
    assert remembered["b" * 60_000] == "b" * 120_000
