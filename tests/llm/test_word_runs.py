"""Periodic runs against a direct search at every lag."""

from __future__ import annotations

import random

import pytest

from stocktally.llm import jobs, word_runs


def runs_at_every_lag(words: list[str], shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    found = []
    for lag in range(1, len(words) // repeats + 1):
        at = 0
        while at + lag < len(words):
            start = at
            while at + lag < len(words) and words[at] == words[at + lag]:
                at += 1
            length = at - start + lag
            smallest = not any(
                all(words[i] == words[i + less] for i in range(start, start + length - less)) for less in range(1, lag)
            )
            if at > start and length >= max(shortest, repeats * lag) and smallest:
                found.append((start, length, lag))
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_text(draw: random.Random) -> str:
    """Made-up words of a small vocabulary, some of them repeated."""
    words: list[str] = []
    for _ in range(draw.randrange(9)):
        part = [draw.choice("abcd") for _ in range(draw.randrange(1, 8))]
        words += (part * 9)[: draw.randrange(9 * len(part))]
    return draw.choice(["  ", "\n", " \t"]).join(words)


@pytest.mark.parametrize(("shortest", "repeats"), [(24, 3), (5, 4)])
def test_runs_and_collapsed_texts(spark, shortest, repeats):
    draw = random.Random(shortest)
    texts = [repetitive_text(draw) for _ in range(300)]
    texts += [None, "", " \n ", "one", "na " * 5000, "a b " * 30, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    rows = {r["id"]: r for r in word_runs.collapse_runs(docs, shortest, repeats).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = runs_at_every_lag(words, shortest, repeats)
        assert [tuple(run) for run in rows[i]["runs"]] == expected
        gone = {at for start, length, period in expected for at in range(start + period, start + length)}
        assert rows[i]["kept_text"] == " ".join(w for at, w in enumerate(words) if at not in gone)
        assert rows[i]["n_words"] == len(words)


def test_digests_name_the_most_repetitive_run(spark):
    text = "x " + "a b c " * 8 + "y " + "d e " * 12 + "z " + "f g " * 12
    docs = spark.createDataFrame([(1, text), (2, "a b c"), (3, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in jobs.word_run_digests(docs).collect()}
    assert rows[1][1:6] == (3, 26, 24, 2, 12_000)
    assert rows[2][1:6] == rows[3][1:6] == (0, None, None, None, None)
    assert rows[2]["runs_sha256"] == rows[3]["collapsed_sha256"]  # both of nothing


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert word_runs.collapse_runs(docs).collect() == []


def test_two_periods_are_refused(spark):
    with pytest.raises(ValueError, match="three periods"):
        word_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string"), min_repeats=2)
