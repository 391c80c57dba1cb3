"""A text quality classifier: a generalised additive model with pairwise interactions.

Each text becomes a few measures of its bytes, words and lines. Every measure is
cut into bins, and boosting visits the measures in turns, each time adding a tree
of three leaves to that measure's table of scores. Pairs of measures that explain
most of what is left get tables of their own. A score is the sum of one entry per
table, so every prediction can be read off the tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations
from math import log
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most so many labelled rows are learnt from, whatever the size of the tables.
SAMPLE_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, STEP, SMOOTHING = 150, 0.2, 5.0

MEASURES = (
    "log_bytes", "upper_case", "digits", "sentence_marks", "other_marks", "non_ascii", "word_length",
    "distinct_words", "repeated_words", "words_per_line", "distinct_lines", "byte_entropy",
)


def measures(text: bytes) -> list[float]:
    """The ``MEASURES`` of one text, mostly shares of its bytes, words or lines."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    size, n_words = max(1, len(text)), max(1, len(words))
    upper, letters = counts[65:91].sum(), counts[65:91].sum() + counts[97:123].sum()
    ending = counts[[33, 44, 46, 58, 59, 63]].sum()
    marks = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    shares = counts[counts > 0] / size
    return [
        log(size), upper / max(1, letters), counts[48:58].sum() / size, ending / n_words,
        (marks - ending) / n_words, counts[128:].sum() / size, size / n_words,
        len(set(words)) / n_words, sum(map(eq, words, words[1:])) / n_words,
        n_words / len(lines), len(set(lines)) / len(lines), float(-(shares * np.log2(shares)).sum()),
    ]


@dataclass
class AdditiveModel:
    """Tables of scores by bin, for single measures and for pairs of them."""

    base: float
    cuts: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        bins = binned(values, self.cuts)
        total = self.base + sum((self.tables[i, bins[:, i]] for i in range(len(self.cuts))), 0.0)
        for table, (a, b) in zip(self.pair_tables, self.pairs):
            total = total + table[bins[:, a] * PAIR_BINS // BINS, bins[:, b] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def binned(values: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, v, "right") for c, v in zip(cuts, values.T)], 1)


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + SMOOTHING)


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values by bin of the tree with three leaves that fits the slopes best."""
    first, second = np.triu_indices(BINS)
    s, w = np.cumsum(slope), np.cumsum(weight)
    leaves = [(s[first], w[first]), (s[second] - s[first], w[second] - w[first]), (s[-1] - s[second], w[-1] - w[second])]
    best = int(np.argmax(sum(_gain(*leaf) for leaf in leaves)))
    values = [leaf[0][best] / (leaf[1][best] + SMOOTHING) for leaf in leaves]
    return np.repeat(values, [first[best] + 1, second[best] - first[best], BINS - 1 - second[best]])


def _quarters(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts each measure of a pair once."""
    def sums(grid: np.ndarray) -> list[np.ndarray]:
        low = grid.cumsum(0).cumsum(1)
        rows, columns, whole = low[:, -1:], low[-1:, :], low[-1, -1]
        return [low, rows - low, columns - low, whole - rows - columns + low]

    parts = list(zip(sums(slope), sums(weight)))
    gains = sum(_gain(*part) for part in parts)
    row, column = np.unravel_index(np.argmax(gains), gains.shape)
    values = [s[row, column] / (w[row, column] + SMOOTHING) for s, w in parts]
    table = np.empty((PAIR_BINS, PAIR_BINS))
    table[: row + 1, : column + 1], table[: row + 1, column + 1 :] = values[:2]
    table[row + 1 :, : column + 1], table[row + 1 :, column + 1 :] = values[2:]
    return float(gains.max()), table


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn from rows of measures and their labels, 0 or 1; without rows every score is a half."""
    n = values.shape[1]
    inner = np.linspace(0, 1, BINS + 1)[1:-1]
    cuts = [np.quantile(v, inner) if len(v) else np.zeros(BINS - 1) for v in values.T]
    rate = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(log(rate / (1 - rate)), cuts, np.zeros((n, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if not len(labels):
        return model
    bins, total = binned(values, cuts), np.full(len(labels), model.base)

    def pull(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1 - chance), size)

    for _ in range(ROUNDS):
        for i in range(n):
            tree = STEP * _tree(*pull(bins[:, i], BINS))
            model.tables[i] += tree
            total += tree[bins[:, i]]

    grid = (PAIR_BINS, PAIR_BINS)
    coarse = bins * PAIR_BINS // BINS
    cells = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in combinations(range(n), 2)}
    def quarters(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        return _quarters(*(x.reshape(grid) for x in pull(cells[pair], PAIR_BINS**2)))

    model.pairs = sorted(cells, key=lambda pair: -quarters(pair)[0])[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), *grid))
    for _ in range(ROUNDS // 3):
        for table, pair in zip(model.pair_tables, model.pairs):
            tree = STEP * quarters(pair)[1]
            table += tree
            total += tree.ravel()[cells[pair]]
    return model


def _per_text(function: Callable[[np.ndarray], np.ndarray], kind: str, arrow: pa.DataType) -> Callable:
    """A column function of texts that hands ``function`` the measures of many at once."""

    @F.arrow_udf(kind)
    def apply(texts: pa.Array) -> pa.Array:
        rows = [measures(text.as_py() or b"") for text in texts]
        return pa.array(function(np.array(rows).reshape(-1, len(MEASURES))), arrow)

    return lambda text: apply(text.cast("binary"))


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> AdditiveModel:
    """Fit the model to at most ``sample_rows`` labelled documents, chosen by a hash of their ids.

    Rows without an id or a label are left out.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    sample = known.dropna().orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)
    measured = _per_text(lambda values: list(values), "array<double>", pa.list_(pa.float64()))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(sample), "id").select("label", measured(F.col("text")).alias("values")).collect()
    return fit(
        np.array([row["values"] for row in rows]).reshape(-1, len(MEASURES)), np.array([row["label"] for row in rows])
    )


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Probability of label 1 for whole texts; a null text counts as empty."""
    return _per_text(model.score, "double", pa.float64())(text)
