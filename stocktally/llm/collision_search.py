"""Nearest neighbours by largest inner product, found by counting hash collisions.

Every hash function is one random projection, kept as a sorted array. A query
opens a window around its own projection in each array and widens all of them
step by step. Vectors that fall into enough windows are near in most directions
and are compared exactly. Rows are searched in blocks of bounded size and similar
vector length, each with its own arrays, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections import Counter
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that are searched together.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 8_192
#: Projections, and the places in each sorted array where a window can begin or end.
PROJECTIONS, MARKS = 128, 64
#: A candidate has to be in this share of the windows.
COLLISIONS = 0.8
#: Windows widen until so large a share of a block are candidates, and no fewer than 15 times k.
CANDIDATES = 0.1
#: Vectors of one block differ in length by this factor at most. Beside a much longer
#: vector, the others would look alike in every projection.
LENGTH_BAND = 1.25
#: Growth of the windows in a step, and the vectors that show where to begin.
WIDENING, TRIALS = 1.06, 8


def usable(vector: str | Column) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    infinite = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _length_band(vector: str) -> Column:
    """Number of the band that the vector's length is in; extreme lengths share the outer bands."""
    square = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    bounded = F.greatest(F.least(square, F.lit(1e300)), F.lit(1e-300))
    return F.round(F.log(bounded) / (2 * log(LENGTH_BAND))).cast("int")


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)


def _at_least(sets: np.ndarray, needed: int) -> np.ndarray:
    """Members of at least ``needed`` of the sets, which are rows of bits; all are counted at once."""
    digits = [sets]  # binary digits of the counts, lowest first
    while len(digits[0]) > 1:
        digits = [np.concatenate([d, np.zeros_like(d[:1])]) if len(d) % 2 else d for d in digits]
        carry, sums = np.zeros_like(digits[0][::2]), []
        for a, b in ((d[::2], d[1::2]) for d in digits):
            either = a ^ b
            sums.append(either ^ carry)
            carry = (a & b) | (either & carry)
        digits = [*sums, carry]
    enough = np.full_like(digits[0][0], -1)
    for place, digit in enumerate(digits):
        enough = digit[0] & enough if needed >> place & 1 else digit[0] | enough
    return enough


class CollisionIndex:
    """Sorted projections of a block of vectors, with the set of vectors before each mark."""

    def __init__(self, vectors: np.ndarray, least: int):
        """``least``: how many candidates a search needs."""
        self.vectors, self.least = vectors, least
        if least >= len(vectors):
            return
        self.needed = ceil(COLLISIONS * PROJECTIONS)
        vectors = vectors / np.abs(vectors).max()  # squares of tiny or huge numbers leave the range of doubles
        norms = np.linalg.norm(vectors, axis=1)
        self.longest = norms.max()
        # One more component gives all vectors the same length. Nearness by distance
        # is then nearness by inner product.
        rest = np.sqrt(np.maximum(self.longest**2 - norms**2, 0))
        self.directions = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        values = (np.column_stack([vectors, rest]) @ self.directions).T
        marks = np.arange(MARKS + 1) * len(vectors) // MARKS
        self.marked = np.sort(values, axis=1)[:, marks[1:-1]]
        self.before = np.zeros((PROJECTIONS, MARKS + 1, -(-len(vectors) // 64)), np.int64)
        size = -(-len(vectors) // 8)
        for sets, places, cuts in zip(self.before.view(np.uint8)[:, :, :size], values, self.marked):
            sets[1:-1] = np.packbits(places < cuts[:, None], axis=1, bitorder="little")
            sets[-1] = np.packbits(np.ones(len(places), bool), bitorder="little")
        trials = self.vectors[:: -(-len(vectors) // TRIALS)]
        self.width = float(np.median([self._width(values, query) for query in trials])) / WIDENING

    def _centre(self, query: np.ndarray) -> np.ndarray:
        query = query / np.abs(query).max()
        return query * (self.longest / np.linalg.norm(query)) @ self.directions[:-1]

    def _width(self, values: np.ndarray, query: np.ndarray) -> float:
        """Half the width of the windows that give just enough candidates."""
        apart = np.partition(np.abs(values - self._centre(query)[:, None]), self.needed - 1, axis=0)
        return np.partition(apart[self.needed - 1], self.least - 1)[self.least - 1]

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Numbers of the vectors that are in enough of the windows around the query."""
        if self.least >= len(self.vectors):
            return np.arange(len(self.vectors))
        centre, width, each = self._centre(query)[:, None], self.width, np.arange(PROJECTIONS)
        while True:
            begins = np.count_nonzero(self.marked <= centre - width, axis=1)
            ends = np.count_nonzero(self.marked <= centre + width, axis=1) + 1
            inside = _at_least(self.before[each, ends] ^ self.before[each, begins], self.needed)
            found = np.flatnonzero(np.unpackbits(inside.view(np.uint8), bitorder="little"))
            if len(found) >= self.least:
                return found
            width = max(width * WIDENING, self.longest * 1e-6)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, except the query's own id.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, the inner
    product in double precision; of equal scores the least id comes first. Each
    candidate is scored exactly, but a near vector can be missed. Vectors that
    are null, zero, or have null or non-finite components take no part, nor do
    null ids; vectors meet only vectors of as many components. Rows repeated
    with an id count once each.
    """

    def taking_part(df: DataFrame) -> DataFrame:
        there = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
        return there.where(F.col("id").isNotNull() & usable("vector")).withColumn("length", F.size("vector"))

    rows, asked = taking_part(vectors).withColumn("band", _length_band("vector")), taking_part(queries)
    query_blocks = max(1, ceil(asked.count() / BLOCK_QUERIES))
    # The blocks of each band follow those of the bands before it.
    bands, totals = [], Counter()
    for length, band, count in rows.groupBy("length", "band").count().collect():
        bands.append((length, band, totals[length], ceil(count / BLOCK_ROWS)))
        totals[length] += bands[-1][-1]
    spark = vectors.sparkSession
    row_blocks = F.broadcast(spark.createDataFrame(bands, "length int, band int, first int, blocks int"))
    all_blocks = F.broadcast(spark.createDataFrame(list(totals.items()), "length int, blocks int"))

    def part(n: Column) -> Column:
        return F.pmod(F.xxhash64("id"), n).cast("int")

    def every(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            left = left.sort_by("id")
            ids = left["id"].to_numpy()
            index = CollisionIndex(_matrix(left["vector"]), max(15 * k, int(CANDIDATES * len(ids))))
            for own, query in zip(right["id"].to_pylist(), _matrix(right["vector"])):
                near = index.candidates(query)
                near = near[ids[near] != own]
                scores = (index.vectors[near] * query).sum(1)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), own), ids[near][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    keys = ["length", "block", "query_block"]
    block_rows = rows.join(row_blocks, ["length", "band"]).select(
        "id", "vector", "length", (F.col("first") + part(F.col("blocks"))).alias("block"),
        every(F.lit(query_blocks)).alias("query_block"),
    ).groupBy(*keys)
    block_queries = asked.join(all_blocks, "length").select(
        "id", "vector", "length", every(F.col("blocks")).alias("block"), part(F.lit(query_blocks)).alias("query_block")
    ).groupBy(*keys)
    found = block_rows.cogroup(block_queries).applyInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
