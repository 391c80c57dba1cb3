"""Byte-level BPE for ``tokenizer.json`` files, merging with a segment tree.

The leaves of the tree are the merge ranks of the adjacent pairs of a word. Its
root is the leftmost pair of least rank, which merges next. A merge changes three
leaves, each in logarithmic time, so long words without a space stay cheap. Each
distinct word is merged once and remembered.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stocktally.llm.frames import keyed_texts
from stocktally.llm.text_batches import Remembered, text_groups

#: Pieces of a text that the split pattern of these vocabularies never joins: a word of
#: Latin letters before a space or punctuation, or else all up to the next white space.
PIECE = regex.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]++(?=[\s.,;:!?]|$)|\s*\S+|\s+")
#: Pieces that the split pattern leaves whole.
LATIN_WORD = regex.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
#: Key of a pair that does not merge; greater than all others.
NO_MERGE = 1 << 62


class TreeBpe:
    """The vocabulary, merges and special tokens of the file at ``path``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        splitter, model = content["pre_tokenizer"] or {}, content["model"]
        added = content["added_tokens"]
        if (
            splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]
            or content["normalizer"] or model.get("ignore_merges") or model.get("dropout")
            or any(token[option] for token in added for option in ("single_word", "lstrip", "rstrip"))
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self.vocabulary: dict[str, int] = model["vocab"]
        pairs = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        #: Rank of a pair of ids, written as one number, and by rank the id that the pair becomes.
        self.base = max(self.vocabulary.values()) + 2
        self.ranks = {
            self.vocabulary[a] * self.base + self.vocabulary[b]: rank for rank, (a, b) in enumerate(pairs)
        }
        self.byte_ids = [self.vocabulary[_shown_byte(byte)] for byte in range(256)]
        self.merged = [self.vocabulary[a + b] for a, b in pairs]
        self.special = {token["content"]: token["id"] for token in added}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if added else None
        self.split_word = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.words = Remembered(self._encode_word)

        #: By id, the bytes that a token stands for. Each byte is written as a character of its own.
        shown = {c: c.encode() for c in pre_tokenizers.ByteLevel.alphabet()}
        for byte in range(256):
            shown[_shown_byte(byte)] = bytes([byte])
        self.tokens = {
            i: b"".join([shown.get(c, c.encode()) for c in token])
            for token, i in (self.vocabulary | self.special).items()
        }

    def merge(self, ids: list[int]) -> list[int]:
        """Merge the leftmost adjacent pair of least rank until no pair merges."""
        n, rank_of, base, merged = len(ids), self.ranks.get, self.base, self.merged
        bits = n.bit_length()
        size = 1 << bits
        after, before = list(range(1, n + 1)), list(range(-1, n))
        ids.append(-1)  # pairs with nothing
        # A leaf holds the rank of the pair that begins there, then its own number.
        tree = [NO_MERGE] * (2 * size)
        for i in range(n):
            if (rank := rank_of(ids[i] * base + ids[i + 1])) is not None:
                tree[size + i] = rank << bits | i
        for i in range(size - 1, 0, -1):
            left, right = tree[2 * i], tree[2 * i + 1]
            tree[i] = left if left < right else right
        while (least := tree[1]) != NO_MERGE:
            i = least & (size - 1)
            gone, previous = after[i], before[i]
            new = ids[i] = merged[least >> bits]
            ids[gone] = -1
            following = after[i] = after[gone]
            before[following] = i
            right, left = rank_of(new * base + ids[following]), rank_of(ids[previous] * base + new)
            for at, value in (
                (size + gone, NO_MERGE),
                (size + i, NO_MERGE if right is None else right << bits | i),
                (size + previous % size, NO_MERGE if left is None else left << bits | previous),
            ):
                while at and tree[at] != value:
                    tree[at] = value
                    other = tree[at ^ 1]
                    at >>= 1
                    if other < value:
                        value = other
        return [i for i in ids if i >= 0]

    def _encode_word(self, word: str) -> bytes:
        if LATIN_WORD.fullmatch(word):
            ids = self.merge([self.byte_ids[byte] for byte in word.encode()])
            return array("I", ids).tobytes()
        vocabulary, ids = self.vocabulary, []
        for part, _ in self.split_word(word):
            ids += self.merge([vocabulary[c] for c in part])
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        words, ids = self.words, []
        for i, part in enumerate(parts):
            if i % 2:  # the pattern's own matches stand between the others
                ids.append(self.special[part].to_bytes(4, "little"))
            else:
                ids += [words[word] for word in PIECE.findall(part)]
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for; bytes that are not UTF-8 become U+FFFD."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def _shown_byte(byte: int) -> str:
    """The character that stands for a byte: itself if visible in Latin-1, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    if byte in visible:
        return chr(byte)
    return chr(256 + byte - sum(v < byte for v in visible))


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``row``, ``id`` and ``ids`` (little-endian unsigned 32-bit).

    One row per document, repeated rows included; an empty table gives an empty
    one. A null or empty text has no tokens. Special tokens are recognised where
    a text holds them, and none are added. Every worker reads ``vocabulary_path``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = TreeBpe(vocabulary_path)
        for batch, texts in text_groups(batches):
            ids = pa.array([bpe.encode(text.decode()) for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), ids], ["row", "id", "ids"])

    texts = keyed_texts(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"row long, id {kind}, ids binary")


def decode_ids(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` (see ``encode_texts``) with ``text``, what the ids stand for, special tokens included."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = TreeBpe(vocabulary_path)
        for batch, ids in text_groups(batches, "ids"):
            texts = pa.array([bpe.decode(i) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["row", "id", "ids", "text"])

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.mapInArrow(decode, f"row long, id {kind}, ids binary, text string")
