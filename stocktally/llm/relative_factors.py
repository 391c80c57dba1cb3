"""Removal of passages that stand elsewhere, by hashes of blocks and windows of words.

Every text is divided into blocks at content-defined places, and an index by
block says which occur again. Blocks that only ever occur with the same content
are matched whole, by a hash of their content. Where contents differ, the hashes
of all windows of words are compared one by one, so a passage is found from its
first word to its last, however it is cut into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.llm.frames import free_name, with_stored_key
from stocktally.llm.text_batches import text_groups
from stocktally.session import materialize

#: Words of the runs whose least hash in a window names its block.
ANCHOR_WORDS = 8
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, so that their order says nothing about the text."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def run_hashes(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """A hash of every ``length`` words in a row, put together from runs of powers of two."""
    n = len(words) - length + 1
    run, size, done = words, 1, 0
    total = np.zeros(n, np.uint64)
    while size <= length:
        power = np.uint64(pow(base, size, 1 << 64))
        if length & size:
            total = total * power + run[done : done + n]
            done += size
        if size * 2 <= length:
            run = run[:-size] * power + run[size:]
        size *= 2
    return mixed(total)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` values in a row."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def word_hashes(data: np.ndarray, blank: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A hash of each word that begins at one of ``begins``: a polynomial of its bytes."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASES[0]))[data[begins[0] :]]
    values[blank[begins[0] :]] = 0
    sizes = np.diff(np.append(begins, len(data)))
    powers = np.multiply.accumulate(np.full(sizes.max(), BASES[1], np.uint64))
    place = np.arange(len(values)) - np.repeat(begins - begins[0], sizes)
    return mixed(np.add.reduceat(values * powers[place], begins - begins[0]))


class TextWindows:
    """The words of several texts, one text after the other, and the windows within each text."""

    def __init__(self, texts: list[bytes], window: int):
        self.window = window
        data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        begins = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        self.words = word_hashes(data, blank, begins)
        #: Number of the first word of each text, and their number in all.
        self.firsts = np.searchsorted(begins, np.cumsum([1, *[len(text) + 1 for text in texts]]))
        self.counts = np.diff(self.firsts)
        text = np.repeat(np.arange(len(texts)), self.counts)
        #: First word of every window, and the text that it is in.
        self.begins = np.flatnonzero(self.firsts[text + 1] - np.arange(len(text)) >= window)
        self.texts = text[self.begins]

    def hashes(self, base: int) -> np.ndarray:
        """A hash of each window."""
        return run_hashes(self.words, self.window, base)[self.begins]

    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """Runs of windows with the same key: the first window of each, and the keys of all.

        The key is the least hash of a few words in the window, so equal windows
        are in blocks of the same key wherever they stand.
        """
        anchors = run_hashes(self.words, ANCHOR_WORDS, BASES[0])
        keys = sliding_least(anchors, self.window - ANCHOR_WORDS + 1)[self.begins]
        new = (keys[1:] != keys[:-1]) | (self.texts[1:] != self.texts[:-1])
        return np.concatenate(([0], np.flatnonzero(new) + 1)), keys

    def numbered(self, starts: pa.Array) -> np.ndarray:
        """First words of windows, given for each text as a list that counts from its own first word."""
        sizes = starts.value_lengths().fill_null(0).to_numpy()
        return starts.flatten().to_numpy() + np.repeat(self.firsts[:-1], sizes)

    def in_blocks(self, starts: pa.Array) -> np.ndarray:
        """Whether each window is in one of the blocks that begin at ``starts``."""
        first, _ = self.blocks()
        chosen = np.isin(self.begins[first], self.numbered(starts))
        return np.repeat(chosen, np.diff(np.append(first, len(self.begins))))

    def own(self, hashes: np.ndarray) -> np.ndarray:
        """The hashes made different for each text."""
        return hashes + self.texts.astype(np.uint64) * np.uint64(BASES[0])


def without_repeated_passages(docs: DataFrame, window: int, text_col: str = "text") -> DataFrame:
    """Remove every word that is in ``window`` words which also begin anywhere else.

    Words are separated by ASCII white space. Windows lie within one document
    and are judged on the texts as given, so every copy of a passage goes, also
    within a document. Returns ``doc``, a struct with the document's own columns,
    with ``n_words``, ``n_removed`` and ``kept_text``, the words left joined by
    single spaces. A null text has no words, one of fewer than ``window`` words
    loses none, and repeated rows are copies of each other. An empty table gives
    an empty one.
    """
    own = docs.columns
    docs, key = with_stored_key(docs)
    texts = docs.select(F.col(key).alias("row"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group in text_groups(batches):
            found = TextWindows(group, window)
            if not len(found.begins):
                continue
            first, keys = found.blocks()
            sizes = np.diff(np.append(first, len(keys)))
            place = (np.arange(len(keys)) - np.repeat(first, sizes)).astype(np.uint64)
            content = np.add.reduceat(mixed(found.hashes(BASES[1]) + place * np.uint64(BASES[0])), first)
            text = found.texts[first]
            start = (found.begins[first] - found.firsts[text]).astype(np.int32)
            columns = [pa.array(x.view(np.int64)) for x in (keys[first], content)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(text)), pa.array(start), *columns],
                ["row", "start", "key", "content"],
            )

    blocks = texts.mapInArrow(cut, "row long, start int, key long, content long")
    index = blocks.groupBy("key").agg(
        F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("alike")
    )
    shared = blocks.select("row", "start", "key").join(index.where("n > 1").select("key", "alike"), "key")
    factors = materialize(
        shared.groupBy("row").agg(
            F.collect_list(F.when(F.col("alike"), F.col("start"))).alias("whole"),
            F.collect_list(F.when(~F.col("alike"), F.col("start"))).alias("edges"),
        ),
        "text-factors",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group in text_groups(batches):
            found = TextWindows(group, window)
            first, second = found.hashes(BASES[0]), found.hashes(BASES[1])
            at = np.flatnonzero(found.in_blocks(batch.column("edges")))
            at = at[np.unique(found.own(first)[at], return_index=True)[1]]  # once for each text
            text = found.texts[at]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(pa.array(text)),
                    pa.array((found.begins[at] - found.firsts[text]).astype(np.int32)),
                    pa.array(first[at].view(np.int64)), pa.array(second[at].view(np.int64)),
                ],
                ["row", "start", "first", "second"],
            )

    edged = texts.join(factors.where(F.size("edges") > 0).select("row", "edges"), "row")
    windows = materialize(edged.mapInArrow(compare, "row long, start int, first long, second long"), "edge-windows")
    again = windows.groupBy("first", "second").count().where("count > 1")
    matched = windows.join(again, ["first", "second"], "left_semi")
    matched = matched.groupBy("row").agg(F.collect_list("start").alias("windows"))
    whole, starts = free_name(docs, "whole"), free_name(docs, "windows")
    repeated = factors.select("row", "whole").join(matched, "row", "full").toDF(key, whole, starts)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group in text_groups(batches):
            found = TextWindows(group, window)
            gone = np.zeros(len(found.words), bool)
            if len(found.begins):
                repeated = _repeated(found.own(found.hashes(BASES[1])))
                repeated |= found.in_blocks(batch.column("whole"))
                repeated |= np.isin(found.begins, found.numbered(batch.column("windows")))
                gone = _covered(found.begins[repeated], window, len(gone))
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[found.firsts])
            kept = []
            for text, n, first in zip(group, removed.tolist(), found.firsts.tolist()):
                words = text.split()
                if n:
                    words = [w for w, g in zip(words, gone[first : first + len(words)].tolist()) if not g]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(found.counts), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc", "n_words", "n_removed", "kept_text"],
            )

    found = docs.join(repeated, key, "left").select(  # the struct comes after the join, so each text moves once
        F.struct(*own).alias("doc"), F.col(text_col).alias("text"),
        F.col(whole).alias("whole"), F.col(starts).alias("windows"),
    )
    schema = found.select("doc").schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return found.mapInArrow(remove, schema)


def _repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs again in the array."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    again = np.zeros(len(values), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again


def _covered(begins: np.ndarray, window: int, n_words: int) -> np.ndarray:
    """Words that are in a window which begins at one of ``begins``."""
    change = np.zeros(n_words + 1, np.int64)
    change[begins] += 1
    change[begins + window] -= 1
    return np.cumsum(change)[:-1] > 0
