"""Byte-level BPE encoding and decoding of whole texts.

Texts are split into words without a regular expression. Every code point has
a class, every class is a function from the state before it to the state after
it, and such functions can be composed in any grouping. So blocks of a text are
read side by side, for every state they might begin in, and their functions are
then chained. The states mark where words begin. Each distinct word is merged
once by rank and remembered. Byte offsets of the tokens are kept: decoding
places the bytes of all tokens at once by them.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stocktally.llm.frames import keyed_texts
from stocktally.llm.pair_merging import merge_pairs
from stocktally.llm.text_batches import Remembered, text_groups

#: Classes of code points. LETTER to LL_END are letters; S stands for s, t, m and d, R for r and v.
NUMBER, OTHER, SPACE, BLANK, QUOTE, LETTER, S, R, E, L, TEXT_END = range(11)
#: States after a code point. QUOTED: an apostrophe that may begin a suffix such as 's;
#: HALF_RE, HALF_LL: its first letter; SUFFIX: the suffix is complete.
START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, AFTER_BLANK, QUOTED, HALF_RE, HALF_LL, SUFFIX = range(10)
BLOCK = 512
#: Words longer than this many bytes are merged with a heap.
LONG_WORD = 200


def _transitions() -> np.ndarray:
    """Next state by class and state."""
    table = np.zeros((11, 10), np.uint8)
    table[NUMBER], table[OTHER], table[SPACE], table[BLANK] = IN_NUMBERS, IN_OTHERS, AFTER_SPACE, AFTER_BLANK
    table[LETTER:TEXT_END] = IN_LETTERS
    table[QUOTE] = QUOTED
    table[QUOTE, [IN_OTHERS, AFTER_SPACE, QUOTED]] = IN_OTHERS
    table[S, QUOTED], table[R, QUOTED], table[L, QUOTED] = SUFFIX, HALF_RE, HALF_LL
    table[E, HALF_RE] = table[L, HALF_LL] = SUFFIX
    return table


TRANSITIONS = _transitions()


def code_point_classes() -> np.ndarray:
    """Class of every code point."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for point in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LN":
            kinds[point] = LETTER if kind == "L" else NUMBER
        elif kind == "Z":
            kinds[point] = BLANK
    kinds[[9, 10, 11, 12, 13, 0x85]] = BLANK
    kinds[ord(" ")], kinds[ord("'")] = SPACE, QUOTE
    for letters, kind in (("stmd", S), ("rv", R), ("e", E), ("l", L)):
        kinds[[ord(x) for x in letters]] = kind
    return kinds


def _states(kinds: np.ndarray) -> np.ndarray:
    """State after every code point."""
    width = -(-len(kinds) // BLOCK)
    blocks = np.full(width * BLOCK, TEXT_END, np.uint8)
    blocks[: len(kinds)] = kinds
    steps = np.ascontiguousarray(blocks.reshape(width, BLOCK).T)
    flat = TRANSITIONS.ravel()
    whole = np.tile(np.arange(10, dtype=np.uint8), (width, 1))  # each block as one function
    for step in steps:
        whole = flat[step[:, None] * np.uint8(10) + whole]
    entry, state = np.zeros(width, np.uint8), START
    for i, after in enumerate(whole.tolist()):
        entry[i], state = state, after[state]
    after = np.empty_like(steps)
    for i, step in enumerate(steps):
        entry = after[i] = flat[step * np.uint8(10) + entry]
    return after.T.ravel()[: len(kinds)]


def word_starts(points: np.ndarray, text_ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Whether a word begins at each code point.

    ``points`` are texts one after the other, each followed by one code point
    at the positions ``text_ends``, which only separates them. ``classes`` are
    those of all code points.
    """
    kinds = classes[points]
    kinds[text_ends] = TEXT_END
    state = _states(kinds)
    before = np.concatenate(([START], state[:-1])).astype(np.uint8)
    run = np.array([0, 1, 2, 3, 4, 4, 3, 1, 1, 1], np.uint8)  # by state, what continues a word
    blank = (kinds == SPACE) | (kinds == BLANK)
    begins = (run[state] != run[before]) | (before == SUFFIX) | (before == START)
    begins[1:][(before[1:] == AFTER_SPACE) & ~blank[1:]] = False
    # The last of several blanks goes with the word after it, or stands alone.
    last = blank[:-1] & ~blank[1:] & (kinds[1:] != TEXT_END)
    begins[:-1][last] = True
    done = np.flatnonzero(state == SUFFIX)
    begins[done] = False
    begins[done[before[done] != QUOTED] - 1] = False
    begins[text_ends] = True
    return begins


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: the adjacent pair of least rank merges first, the leftmost of equals."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return _merge_long_word(word, ranks)
    parts = merge_pairs([word[i : i + 1] for i in range(len(word))], ranks)
    return [ranks[part] for part in parts]


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    size = len(word)
    ends = list(range(1, size + 1))  # end of the part that begins here; 0 once merged away
    begins = list(range(-1, size))  # begin of the part before the one that begins here
    heap: list[tuple[int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and ends[i] < size and (rank := ranks.get(word[i : ends[ends[i]]])) is not None:
            heapq.heappush(heap, (rank, i, ends[ends[i]]))

    for i in range(size):
        offer(i)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = ends[i]
        if not middle or middle >= size or ends[middle] != stop:
            continue  # one of the two parts has merged since
        ends[i], ends[middle] = stop, 0
        if stop < size:
            begins[stop] = i
        offer(begins[i])
        offer(i)
    return [ranks[word[i : ends[i]]] for i in range(size) if ends[i]]


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text.

    Returns ``row``, ``id``, ``ids`` (little-endian unsigned 32-bit) and ``ends``
    (the same, the byte offset in the text where each token ends), one row per
    document. A null or empty text has no tokens. Every worker reads the ranks
    from ``ranks_path``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, classes = read_ranks(ranks_path), code_point_classes()
        lengths = np.zeros(max(ranks.values()) + 1, np.uint32)
        lengths[list(ranks.values())] = [len(token) for token in ranks]
        words = Remembered(lambda w: np.array(merge_word(w.encode(), ranks), "<u4").tobytes())
        for batch, texts in text_groups(batches):
            whole = "".join(text.decode() + "\n" for text in texts)
            points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
            text_ends = np.cumsum([len(text.decode()) + 1 for text in texts]) - 1
            starts = np.flatnonzero(word_starts(points, text_ends, classes))
            last = np.searchsorted(starts, text_ends).tolist()
            cuts, first, ids = starts.tolist(), 0, []
            for stop in last:
                ids.append(b"".join([words[whole[a:b]] for a, b in zip(cuts[first:stop], cuts[first + 1 : stop + 1])]))
                first = stop + 1
            ends = [np.cumsum(lengths[np.frombuffer(x, "<u4")], dtype="<u4").tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.array(ids, pa.binary()), pa.array(ends, pa.binary())],
                ["row", "id", "ids", "ends"],
            )

    texts = keyed_texts(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"row long, id {kind}, ids binary, ends binary")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (see ``encode_texts``) with ``text``, the bytes that the ids stand for, for ``ends``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(ranks_path)
        tokens = sorted(ranks, key=ranks.__getitem__)
        stored = np.frombuffer(b"".join(tokens), np.uint8)
        places = np.zeros(max(ranks.values()) + 1, np.int64)
        places[[ranks[t] for t in tokens]] = np.cumsum([0, *map(len, tokens[:-1])])

        def text(ids: bytes, ends: bytes) -> bytes:
            stops = np.frombuffer(ends, "<u4").astype(np.int64)
            begins = np.concatenate(([0], stops))[:-1]
            shift = np.repeat(places[np.frombuffer(ids, "<u4")] - begins, stops - begins)
            return stored[shift + np.arange(len(shift))].tobytes()

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = part.column("ids")
                texts = [text(i.as_py(), e.as_py()) for i, e in zip(ids, part.column("ends"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("id"), ids, pa.array(texts, pa.binary())],
                    ["row", "id", "ids", "text"],
                )

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.mapInArrow(decode, f"row long, id {kind}, ids binary, text binary")
