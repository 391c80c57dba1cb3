"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from stocktally.llm import spelling_variants as sv


def one_letter_apart(a: str, b: str) -> bool:
    longer, shorter = (a, b) if len(a) > len(b) else (b, a)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def expected_variants(texts: list[str | None], min_length: int, min_count: int, ratio: int) -> set[tuple]:
    lower = str.maketrans(sv.UPPER, sv.LOWER)
    found = Counter(w for text in texts for w in re.findall(sv.WORD, (text or "").translate(lower)))
    n = {w: c for w, c in found.items() if len(w) >= min_length and c >= min_count}
    near = {w: [x for x in n if one_letter_apart(w, x)] for w in n}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        if best and n[best] >= ratio * n[word]:
            forms[word] = best
    rows = set()
    for word in n:
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, n[word], len(near[word]), form, n.get(form), root))
    return rows


def misspelt_texts(seed: int) -> list[str | None]:
    """Made-up words with letters inserted, deleted and replaced; each misspelling is rarer."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("aabéÿ×") for _ in range(draw.randrange(4, 9))) for _ in range(12)]
    texts: list[str | None] = [None, "", "12 34", "A" * 5000 + " " + "a" * 5000, "a" * 4999]
    texts += ["a" * 4999]
    for word in words:
        for count in (60, 10, 2):
            texts += [f"{word.upper() if count == 10 and word.isascii() else word}, "] * count
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["b", "bé"]) + word[at + 1 :]
    return texts


@pytest.mark.parametrize("indexed", [sv.INDEXED_WORDS, 3])
def test_variants_match_all_pairs(spark, monkeypatch, indexed):
    monkeypatch.setattr(sv, "INDEXED_WORDS", indexed)  # with 3, common endings are dealt to several tasks
    texts = misspelt_texts(indexed)
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = sv.spelling_variants(docs, min_length=4, min_count=2, ratio=4)
    rows = [tuple(r) for r in found.select("word", "n", "n_near", "form", "form_n", "root").collect()]
    expected = expected_variants(texts, 4, 2, 4)
    assert len(rows) == len(expected) and set(rows) == expected
    assert any(form and root != form for _, _, _, form, _, root in rows)


def test_empty_table(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
