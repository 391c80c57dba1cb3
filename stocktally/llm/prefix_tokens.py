"""Exact token counts at every prefix of a text, for SentencePiece BPE models.

The encoding of a prefix ends in the one vocabulary piece that is compatible
with the last piece of the shorter prefix before it. That gives a dynamic
program over prefixes: each count is one more than the count before the last
piece. With the counts stored, a text can be cut to any token budget, or the
tokens of any leading part read off, without encoding again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.llm.frames import keyed_texts
from stocktally.llm.pair_merging import merge_pairs
from stocktally.llm.text_batches import Remembered, text_groups

#: What the model writes for a space. No piece has it after another character,
#: so words with the spaces before them are encoded independently.
MARK = "▁"
WORD = re.compile(f"{MARK}+[^{MARK}]*")


class PrefixCounter:
    """Token counts at the prefixes of texts, as the model file at ``path`` would give them."""

    def __init__(self, path: str):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain = (
            i for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        )
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        #: Finds the pieces that end at each character. Some never come out of an encoding.
        self.pieces = Automaton()
        for piece in self.ranks:
            if merge_pairs(list(piece), self.ranks) == [piece]:
                self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self.fits = Remembered(
            lambda pair: merge_pairs(list(pair[0] + pair[1]), self.ranks) == list(pair)
        )
        self.words = Remembered(lambda word: array("i", self.word_counts(word)).tobytes())

    def word_counts(self, word: str) -> list[int]:
        """Tokens of every non-empty prefix of a word."""
        fits, last, counts = self.fits, [""], [0]

        def write_as_bytes(stop: int) -> None:
            """Characters up to ``stop`` that no piece ends with."""
            for character in word[len(last) - 1 : stop]:
                last.append(character)
                counts.append(counts[-1] + len(character.encode()))

        for at, piece in self.pieces.iter(word):
            if len(last) > at + 1:
                continue  # the last piece of this prefix is known
            if len(last) <= at:
                write_as_bytes(at)
            begin = at + 1 - len(piece)
            if not begin or fits[last[begin], piece]:
                last.append(piece)
                counts.append(counts[begin] + 1)
        write_as_bytes(len(word))
        return counts[1:]

    def counts(self, text: str) -> np.ndarray:
        """Tokens of every prefix of ``text``, from the empty one to the whole."""
        if not text:
            return np.zeros(1, np.int32)
        words = [self.words[w] for w in WORD.findall(MARK + text.replace(" ", MARK))]
        within = np.frombuffer(b"".join(words), np.int32)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) // 4
        totals = np.cumsum(within[np.cumsum(sizes) - 1])
        counts = within + np.repeat(totals - within[np.cumsum(sizes) - 1], sizes)
        counts[0] = 0  # the prefix that is only the space put before a text
        return counts.astype(np.int32)


def prefix_token_counts(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``row``, ``id``, ``n_bytes`` and ``prefix_tokens`` for every document.

    ``prefix_tokens[i]`` is the exact token count of the text's first ``i``
    characters, without begin or end tokens, so the last entry counts the whole
    text. A null text counts as empty, with the single entry 0. Every worker
    reads the model from ``model_path``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(model_path)
        for batch, texts in text_groups(batches):
            counts = [counter.counts(text.decode()) for text in texts]
            offsets = pa.array(list(accumulate(map(len, counts), initial=0)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"), batch.column("id"), pa.array(map(len, texts), pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(counts))),
                ],
                ["row", "id", "n_bytes", "prefix_tokens"],
            )

    texts = keyed_texts(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(count, f"row long, id {kind}, n_bytes long, prefix_tokens array<int>")


def total_tokens(prefix_tokens: str | Column = "prefix_tokens") -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1).cast("long")


def characters_within(budget: int, prefix_tokens: str = "prefix_tokens") -> Column:
    """Length of the longest prefix of at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda tokens, i: F.when(tokens <= budget, i))
    return F.array_max(fits)
