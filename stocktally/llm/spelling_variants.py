"""Grouping of spelling variants: words one letter apart, and the common form of each.

Of two words that differ by one letter, one half is the same in both. The
vocabulary is indexed twice, as it is and with its words reversed, so that a
search always matches the equal half first. It then goes on across the other half,
where it may insert, delete or replace one letter. Both steps narrow an interval
of ranks in the sorted suffixes of the vocabulary (an FM-index).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.session import materialize

#: Latin letters, with the signs that stand among them in Latin-1.
WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that one task indexes, about.
INDEXED_WORDS = 50_000
#: Words looked up at once.
SEARCHED_WORDS = 5_000
#: Words that share this many last letters are compared directly, so long ones stay cheap.
LONG_END = 64


def word_counts(docs: DataFrame, min_length: int, min_count: int = 1, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least ``min_length`` letters.

    Only A to Z are lower-cased. A null text has no words.
    """
    words = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(WORD), F.lit(0))
    words = docs.select(F.explode(F.filter(words, lambda w: F.length(w) >= min_length)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _code_points(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


def differ_by_one_letter(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same, stop = 0, min(len(a), len(b))
    while same < stop:
        middle = (same + stop + 1) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            stop = middle - 1
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``text`` begin, in order; its zeros count as different, the first as least."""
    zeros = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(zeros)
    rank[zeros] = np.arange(len(zeros))
    size = 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-size] = rank[size:] + 1
        keys = rank * (max(rank.max(), len(text)) + 2) + after
        order = np.argsort(keys, kind="stable")
        new = np.diff(keys[order], prepend=-1) != 0
        rank[order] = np.cumsum(new) - 1
        if new.all():
            return order
        size *= 2


class SuffixRanks:
    """FM-index of different, non-empty words, each between two zeros."""

    def __init__(self, words: list[str]):
        self.words = words
        text = _code_points(["\0", *[word + "\0" for word in words]])
        self.letters, text = np.unique(text, return_inverse=True)
        self.size = len(text)
        suffixes = sorted_suffixes(text)
        before = text[suffixes - 1]
        self.rows = np.argsort(before, kind="stable")
        #: The letter before each suffix and the suffix's rank, sorted as one number.
        self.keys = before[self.rows] * self.size + self.rows
        self.word_at = (np.cumsum(text == 0) - 1)[suffixes]

    def step(self, letters, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes that begin with a letter and go on as those from ``low`` to ``high``."""
        first = letters * self.size
        return np.searchsorted(self.keys, first + low), np.searchsorted(self.keys, first + high)

    def one_letter_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of given and indexed words that end in the same half and differ by one letter before it."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = _code_points(words)
        text = np.searchsorted(self.letters, points)
        known = self.letters[np.minimum(text, len(self.letters) - 1)] == points
        text[~known] = len(self.letters)  # matches nothing
        begins = np.cumsum(lengths) - lengths
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def match_rest(word, left, low, high) -> None:
            """Match the first ``left`` letters of the words exactly."""
            while len(word):
                whole = left == 0
                first, stop = self.step(0, low[whole], high[whole])
                hit = first < stop
                found.append((word[whole][hit], self.word_at[self.rows[first[hit]]]))
                word, left, low, high = (x[~whole] for x in (word, left, low, high))
                left = left - 1
                low, high = self.step(text[begins[word] + left], low, high)
                word, left, low, high = (x[low < high] for x in (word, left, low, high))

        word, left = np.arange(len(words)), lengths
        low, high = np.zeros(len(words), np.int64), np.full(len(words), len(self.words) + 1)
        while len(word):
            # One word is left to compare with, often the sought word itself, or the end is long.
            direct = (high - low == 1) | (lengths[word] - left >= LONG_END)
            counts = (high - low)[direct]
            ranks = np.arange(counts.sum()) + np.repeat(low[direct] - np.cumsum(counts) + counts, counts)
            pair = np.repeat(word[direct], counts), self.word_at[ranks]
            near = [differ_by_one_letter(words[i], self.words[j]) for i, j in zip(*map(np.ndarray.tolist, pair))]
            found.append(tuple(x[np.array(near, bool)] for x in pair))
            word, left, low, high = (x[~direct] for x in (word, left, low, high))

            other = left <= (lengths[word] + 1) // 2
            at, rest, a, b = (x[other] for x in (word, left, low, high))
            more = rest > 0
            match_rest(at[more], rest[more] - 1, a[more], b[more])  # a letter less
            for letter in range(1, len(self.letters)):
                c, d = self.step(letter, a, b)
                some = c < d
                replaced = some & more
                replaced[replaced] = text[begins[at[replaced]] + rest[replaced] - 1] != letter
                match_rest(*(
                    np.concatenate(pair) for pair in (
                        (at[some], at[replaced]), (rest[some], rest[replaced] - 1),
                        (c[some], c[replaced]), (d[some], d[replaced]),
                    )
                ))
            word, left, low, high = (x[left > 0] for x in (word, left, low, high))
            left = left - 1
            low, high = self.step(text[begins[word] + left], low, high)
            word, left, low, high = (x[low < high] for x in (word, left, low, high))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (word, word)


def _near_with_same_end(words: DataFrame, end: int, tasks: int) -> DataFrame:
    """``word``, ``near`` and the ``n`` of ``near`` for near words whose second halves are equal.

    Such words share their last ``end`` letters, which say what task indexes them.
    Where very many words do, they are dealt to several tasks, and each of them
    is looked up in all.
    """
    words = words.withColumn("end", F.right("word", F.lit(end)))
    sizes = words.groupBy("end").agg(F.ceil(F.count("*") / INDEXED_WORDS).cast("int").alias("splits"))
    dealt = words.join(sizes, "end")
    own = F.pmod(F.xxhash64("word"), "splits").cast("int")
    every = F.sequence(F.lit(0), F.col("splits") - 1)
    rows = dealt.select("word", "n", "end", own.alias("split"), F.lit(False).alias("sought")).union(
        dealt.select("word", "n", "end", F.explode(every), F.lit(True))
    )
    rows = rows.repartition(tasks, "end", "split").sortWithinPartitions("sought").select("word", "n", "sought")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed, index = [], None
        for batch in batches:
            indexed.append(batch.filter(pa.compute.invert(batch["sought"])))
            sought = batch.filter(batch["sought"])
            for begin in range(0, len(sought), SEARCHED_WORDS):
                if index is None:  # words to be indexed come before all others
                    vocabulary = pa.Table.from_batches(indexed).combine_chunks()
                    index = SuffixRanks(vocabulary["word"].to_pylist())
                part = sought["word"].slice(begin, SEARCHED_WORDS)
                one, other = map(pa.array, index.one_letter_apart(part.to_pylist()))
                found = vocabulary.select(["word", "n"]).take(other)
                found = pa.table([part.take(one), found["word"], found["n"]], ["word", "near", "n"])
                yield from found.to_batches()

    return rows.mapInArrow(search, "word string, near string, n long")


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """For each word that has any, ``n_near`` words one letter apart, and the commonest as ``form`` with ``form_n``.

    ``words`` holds different words of at least ``min_length`` (2 or more) letters with
    their counts ``n``. Of equally common words, the first in code-point order is the form.
    """
    tasks = max(1, -(-words.count() // INDEXED_WORDS))
    backwards = _near_with_same_end(words.withColumn("word", F.reverse("word")), min_length // 2, tasks)
    found = _near_with_same_end(words, min_length // 2, tasks).union(
        backwards.select(F.reverse("word"), F.reverse("near"), "n")
    )
    near = found.groupBy("word").agg(F.collect_set(F.struct((-F.col("n")).alias("rank"), "near")).alias("all"))
    best = F.array_min("all")
    return near.select("word", F.size("all").cast("long").alias("n_near"), best["near"].alias("form"), (-best["rank"]).alias("form_n"))


def spelling_variants(
    docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, text_col: str = "text"
) -> DataFrame:
    """The words of all texts with the common form that each is a variant of.

    Returns ``word``, ``n``, ``n_near`` (words one letter apart), ``form``, ``form_n``
    and ``root``, one row for each word of at least ``min_length`` letters that
    occurs ``min_count`` times. The form is the commonest near word if it is at
    least ``ratio`` (2 or more) times as common, else null. ``root`` follows forms to
    the last one and is the word itself if it has none. Repeated rows count again,
    null and empty texts add nothing, and an empty table gives an empty one.
    """
    words = materialize(word_counts(docs, min_length, min_count, text_col), "word-counts")
    near = words.join(near_words(words, min_length), "word", "left")
    common = F.col("form_n") >= ratio * F.col("n")
    found = materialize(
        near.select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            *[F.when(common, F.col(c)).alias(c) for c in ("form", "form_n")],
        ),
        "word-forms",
    )
    # Counts grow by the ratio with each form, so there are few steps to the last.
    forms = found.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = forms.toDF("word", "root")
    while True:
        roots = materialize(
            roots.join(forms, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "word-roots",
        )
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
