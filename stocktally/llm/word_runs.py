"""Periodic runs of words: stretches where the same words come again and again.

A word of a run that repeats at least ``repeats`` times occurs that often within
it. So a word that is rarer than that in its segment is in no run and splits the
segment, which makes others rare in turn. What is left once nothing splits any
more is scanned at the lags where words recur, in steps that double the length
of the repeated stretches looked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stocktally.llm.frames import keyed_texts
from stocktally.llm.text_batches import text_groups

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def surviving_words(words: np.ndarray, segments: np.ndarray, repeats: int, shortest: int) -> tuple[np.ndarray, ...]:
    """Positions in segments where every word occurs ``repeats`` times, and a number for each word and segment.

    ``words`` and ``segments`` are numbers; the words of a segment stand together.
    Segments of fewer than ``shortest`` words are dropped.
    """
    at = np.arange(len(words))
    while True:
        _, kinds, counts = np.unique(segments * (words.max(initial=0) + 1) + words[at], return_inverse=True, return_counts=True)
        often = counts[kinds] >= repeats
        # A segment ends where the next survivor is not its neighbour or was in another segment.
        at, segments = at[often], segments[often]
        new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(segments, prepend=-1) != 0))
        sizes = np.diff(np.append(new, len(at)))
        long = np.repeat(sizes >= shortest, sizes)
        if often.all() and long.all():
            return at, kinds
        at, segments = at[long], np.repeat(np.arange(len(new)), sizes)[long]


def periodic_runs(at: np.ndarray, kinds: np.ndarray, repeats: int, shortest: int) -> tuple[np.ndarray, ...]:
    """Start, length and period of every run, by start and then period.

    ``at`` are positions in ascending order and ``kinds`` numbers that are equal
    for equal words of one segment. Round by round, ``kinds`` come to stand for
    1, 2, 4 and more words in a row. If as many words as a period has, or more,
    recur one period later and not before, they lie in a run of that period. A run
    of three periods always holds such words for a period above half their number.
    """
    found, size = [], 1
    while len(at):
        order = np.argsort(kinds, kind="stable")
        same = kinds[order[1:]] == kinds[order[:-1]]
        lag = np.zeros(len(at), np.int64)
        lag[order[:-1][same]] = at[order[1:][same]] - at[order[:-1][same]]
        lag[(lag > size) | (lag <= size // 2)] = 0
        new = np.flatnonzero((np.diff(lag, prepend=0) != 0) | (np.diff(at, prepend=-2) != 1))
        period, counts = lag[new], np.diff(np.append(new, len(at)))
        length = counts - 1 + size + period
        runs = (period > 0) & (length >= np.maximum(shortest, repeats * period))
        found.append(np.stack([at[new], length, period])[:, runs])
        # Only words that recur can begin a longer stretch that does.
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        at, kinds = at[again], kinds[again]
        after = np.searchsorted(at, at + size)
        whole = after < len(at)
        whole[whole] = at[after[whole]] == at[whole] + size
        pairs = kinds[whole] * (kinds.max(initial=0) + 1) + kinds[after[whole]]
        at, kinds = at[whole], np.unique(pairs, return_inverse=True)[1]
        size *= 2
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find the periodic runs of every whole text and keep the first period of each.

    Words are separated by ASCII white space. A run has the smallest period that
    fits it, at least ``min_words`` words and ``min_repeats`` (3 or more) periods,
    and ends where the next word breaks the period. Returns ``row``, ``id``,
    ``n_words``, ``runs`` (structs of ``start``, ``length`` and ``period`` in words,
    by start and then period) and ``kept_text``, the words that are in no run after
    its first period, joined by single spaces. A null or empty text has no words
    and no runs. One row per document, repeated rows included; an empty table
    gives an empty one.
    """
    if min_repeats < 3:
        raise ValueError("a run has at least three periods")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            split = [text.split() for text in texts]
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            firsts = np.concatenate(([0], np.cumsum(sizes)))
            words = pa.array(chain.from_iterable(split), pa.binary()).dictionary_encode().indices
            numbers = words.to_numpy().astype(np.int64)
            survivors = surviving_words(numbers, np.repeat(np.arange(len(split)), sizes), min_repeats, min_words)
            start, length, period = periodic_runs(*survivors, min_repeats, min_words)
            change = np.zeros(len(numbers) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            kept = np.cumsum(change)[:-1] == 0
            ends = np.searchsorted(start, firsts)
            texts_left = []
            for i, own in enumerate(split):
                if ends[i] < ends[i + 1]:
                    own = [w for w, k in zip(own, kept[firsts[i] : firsts[i + 1]].tolist()) if k]
                texts_left.append(b" ".join(own))
            start = start - np.repeat(firsts[:-1], np.diff(ends))
            runs = pa.StructArray.from_arrays(list(map(pa.array, (start, length, period))), fields=list(RUNS.value_type))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"), batch.column("id"), pa.array(sizes),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
                    pa.array(texts_left, pa.binary()).cast(pa.string()),
                ],
                ["row", "id", "n_words", "runs", "kept_text"],
            )

    texts = keyed_texts(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    runs = "array<struct<start:long,length:long,period:long>>"
    return texts.mapInArrow(collapse, f"row long, id {kind}, n_words long, runs {runs}, kept_text string")
