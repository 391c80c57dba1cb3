"""Packing documents into training sequences by fitted length patterns.

Only the histogram of lengths matters for packing, and it is no longer than a
sequence. Patterns of two or three lengths that fill a sequence exactly are
enumerated. Non-negative least squares fits how often each is to be used so
that together they reproduce the histogram. The rounded counts are packed as
patterns; what is left over goes, longest first, where it fits best.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stocktally.llm.frames import keyed_texts, number_within, with_stored_key
from stocktally.llm.text_batches import REMEMBERED_BYTES, Remembered, text_groups

#: Patterns that are kept after the first fit, and the steps of a fit.
PATTERNS, STEPS = 8_192, 200


#: A word of Latin letters, then marks. Neither is changed by normalisation but for lower case.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,:;!?*#$%&|]*)")


class WordEncoder:
    """Token ids of words, as the tokenizer file at ``path`` gives them, remembered by word.

    For tokenizers that lower-case, drop white space, separate letters from marks
    and are byte-level. Plain words then go straight to the tokenizer's model,
    which is several times as fast; all others pass through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        half = REMEMBERED_BYTES // 2
        self.words, self.letters = Remembered(self._word, half), Remembered(self._letters, half)

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if plain := PLAIN_WORD.fullmatch(text):
            letters, marks = plain.groups()
            return self.letters[letters.lower()] + (self.words[marks.encode()] if marks else b"")
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, letters: str) -> bytes:
        if not letters.isascii():
            letters = self.as_bytes.pre_tokenize_str(letters)[0][0]
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def encode(self, text: bytes) -> bytes:
        return b"".join([self.words[word] for word in text.split()])


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int = 0,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents as token ids, each followed by ``end_id``, cut where longer than ``capacity``.

    Returns one row per piece: ``row``, ``id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, if asked for, ``ids`` (little-endian unsigned 32-bit). A
    null or empty text is the end id alone. ``WordEncoder`` says which tokenizers
    ``tokenizer_path`` may name.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch, texts in text_groups(batches):
            found: list[tuple] = []
            for row, key, text in zip(batch.column("row").to_pylist(), batch.column("id"), texts):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    found.append((row, key.as_py(), piece, at // 4, len(part) // 4, crc32(part), part))
            columns = list(zip(*found))[: len(schema)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    texts = keyed_texts(docs, id_col, text_col)
    kind = texts.schema["id"].dataType
    fields = [("row", pa.int64()), ("id", to_arrow_type(kind)), ("piece", pa.int32())]
    fields += [(name, pa.int64()) for name in ("start", "length", "ids_crc32")]
    schema = pa.schema(fields + [("ids", pa.binary())] * with_ids)
    columns = f"row long, id {kind.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return texts.mapInArrow(encode, columns + ", ids binary" * with_ids)


def _patterns(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Lengths in the histogram, two or three (else 0), that fill a sequence together."""
    there = np.flatnonzero(counts[:capacity])
    found = [np.zeros((0, 3), np.int64)]
    for third in [0, *there.tolist()]:
        first = there[there >= third]
        second = capacity - third - first
        fits = (second >= first) & (counts[np.maximum(second, 0)] > 0)
        found.append(np.stack([first[fits], second[fits], np.full(fits.sum(), third)], 1))
    return np.concatenate(found)


def _fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each pattern, by non-negative least squares."""
    wanted = counts.astype(float)
    wanted[0] = 0
    uses = np.ones(len(patterns))
    target = wanted[patterns].sum(1)
    for _ in range(STEPS):  # multiplicative steps keep the counts from going below zero
        made = np.bincount(patterns.ravel(), np.repeat(uses, 3), len(counts))
        made[0] = 0
        uses *= target / np.maximum(made[patterns].sum(1), 1e-12)
    return uses


class Group(NamedTuple):
    """So many sequences with the same documents' lengths, in order: (length, times)."""

    sequences: int
    lengths: tuple[tuple[int, int], ...]


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Group]:
    """Sequences that hold the histogram's documents, none longer than ``capacity``."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    groups: list[Group] = []
    patterns = _patterns(left, capacity)
    if len(patterns):
        best = np.argsort(-_fit(patterns, left), kind="stable")[:PATTERNS]
        patterns = patterns[np.sort(best)]
        uses = _fit(patterns, left)
        for i in np.argsort(-uses, kind="stable").tolist():
            lengths = Counter(x for x in patterns[i].tolist() if x)
            times = min(round(uses[i]), *(left[x] // n for x, n in lengths.items()))
            if times > 0:
                groups.append(Group(int(times), tuple(lengths.items())))
                for x, n in lengths.items():
                    left[x] -= times * n
    return groups + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[Group]:
    """Longest first, each where the least room stays; equal sequences are handled at once."""
    by_room: dict[int, list[Group]] = {}
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        for room in range(length, capacity + 1):
            while count and (by_room.get(room) or room == capacity):
                each = min(room // length, count)
                open_group = by_room[room].pop() if room < capacity else Group(count // each, ())
                used = min(open_group.sequences, count // each)
                if used < open_group.sequences:
                    by_room[room].append(open_group._replace(sequences=open_group.sequences - used))
                filled = Group(used, (*open_group.lengths, (length, each)))
                by_room.setdefault(room - each * length, []).append(filled)
                count -= used * each
    return [group for groups in by_room.values() for group in groups]


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place in it, to rows with a token length.

    Lengths must lie between 1 and ``capacity``. Documents in a sequence follow
    one another without gaps. The pieces are stored first, each with a key, so they
    keep their places when executors are lost. Only keys and lengths are placed;
    token ids stay where they are stored. The plan is bounded by ``capacity``,
    whatever the number of rows. An empty table gives an empty one.
    """
    pieces, key = with_stored_key(pieces.drop("sequence_id", "offset"))
    lengths = pieces.select(F.col(key).alias("key"), F.col(length_col).alias("length"))
    histogram = dict(lengths.groupBy(F.col("length").cast("int")).count().collect())
    first_rank = np.zeros(capacity + 2, np.int64)
    for length, count in histogram.items():
        first_rank[length + 1] = count
    first_rank = np.cumsum(first_rank)
    taken, sequences, slots = first_rank.copy(), 0, []
    for group in plan_sequences(histogram, capacity):
        at = 0
        for length, times in group.lengths:
            slots.append((taken[length], sequences, times, at))
            taken[length] += group.sequences * times
            at += length * times
        sequences += group.sequences
    begins, first_sequence, times, offsets = np.array(sorted(slots), np.int64).reshape(-1, 4).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy().astype(np.int64)
            number = first_rank[length] + batch.column("rank").to_numpy()
            slot = np.searchsorted(begins, number, "right") - 1
            sequence, turn = np.divmod(number - begins[slot], times[slot])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(first_sequence[slot] + sequence), pa.array(offsets[slot] + turn * length)],
                ["key", "sequence_id", "offset"],
            )

    ranked = number_within(lengths, "length", "key", "rank").select("key", "length", "rank")
    places = ranked.mapInArrow(place, "key long, sequence_id long, offset long")
    return pieces.join(places.withColumnRenamed("key", key), key).drop(key)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, with_ids: bool = False, **columns: str
) -> DataFrame:
    """Token pieces of the documents (see ``token_pieces``) with their place in a sequence."""
    pieces = token_pieces(docs, tokenizer_path, capacity, with_ids=with_ids, **columns)
    return pack(pieces, capacity)
