"""Near duplicates by SimHash fingerprints and covering hash tables.

A fingerprint holds, for each bit, what most of a text's shingle hashes have.
Near copies differ in few bits. Each table looks at some of the bits only, and
the bit masks are built so that for any few differing bits there is a table
that looks at none of them. So every pair within the radius meets in a table,
none by chance alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.llm.components import component_roots
from stocktally.llm.frames import keyed_texts
from stocktally.llm.text_batches import text_groups
from stocktally.session import materialize

HASH_SEED = 42
#: Fingerprints of one bucket that are compared with one another; larger ones are divided further.
COMPARED = 2_048


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text: ASCII letters in lower case, shingles counted as often as they occur."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    spans = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, zip(*spans)), repeat(HASH_SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 250):  # sums of so many bits fit into a byte
        bits = np.unpackbits(hashes[at : at + 250].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int) -> list[int]:
    """Masks of 64 bits: any ``radius`` bits are all left out by at least one of them.

    Bits get non-zero vectors of ``radius + 1`` binary places in turn. A mask has
    the bits whose vector has an odd product with the mask's own vector, and some
    vector has an even product with any ``radius`` given ones.
    """
    vectors = range(1, 2 ** (radius + 1))
    own = [vectors[bit % len(vectors)] for bit in range(64)]
    return [sum(1 << bit for bit in range(64) if (own[bit] & v).bit_count() % 2) for v in vectors]


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def _near_links(buckets: DataFrame, radius: int) -> DataFrame:
    """Within each bucket's list of fingerprints, links that connect all that are near."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends: list[np.ndarray] = [np.zeros((0, 2), np.int64)]
            for prints in batch.column("prints"):
                left = prints.values.to_numpy()
                while len(left):
                    reached, left = [left[0]], left[1:]
                    while reached and len(left):
                        here = reached.pop()
                        near = np.bitwise_count((left ^ here).view(np.uint64)) <= radius
                        found, left = left[near], left[~near]
                        ends.append(np.stack([np.full(len(found), here), found], 1))
                        reached.extend(found)
            a, b = np.concatenate(ends).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return buckets.select("prints").mapInArrow(link, "a long, b long")


def _fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links between distinct fingerprints (column ``print``) that connect all within the radius."""
    masks = covering_masks(radius)
    tables = [F.struct(_signed(m).alias("mask"), F.col("print").bitwiseAND(_signed(m)).alias("key")) for m in masks]
    keyed = prints.select("print", F.inline(F.array(*tables)))
    sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = materialize(keyed.join(sizes, ["mask", "key"]), "simhash-buckets")
    small = met.where(F.col("n") <= COMPARED).groupBy("mask", "key").agg(F.collect_list("print").alias("prints"))
    # In a larger bucket, each choice of ``radius`` of the bits that the mask leaves
    # out is cleared. The few prints that are equal then are near one another.
    large = met.where(F.col("n") > COMPARED).selectExpr("print", "mask", "-1 AS bit", "0L AS cleared")
    for _ in range(radius):
        free = F.expr("filter(sequence(bit + 1, 64), b -> b < 64 AND (shiftright(mask, b) & 1L) = 0)")
        large = large.withColumn("bit", F.explode(free)).withColumn(
            "cleared", F.expr("cleared | shiftleft(1L, bit)")
        )
    alike = large.groupBy("cleared", F.expr("print & ~cleared").alias("rest")).agg(
        F.collect_set("print").alias("prints")
    )
    stars = alike.where(F.size("prints") > 1).select(
        F.explode("prints").alias("a"), F.col("prints")[0].alias("b")
    )
    return _near_links(small, radius).union(stars)


def near_duplicates(
    docs: DataFrame, shingle_words: int, radius: int, id_col: str = "doc_id", text_col: str = "text",
    key_col: str | None = None,
) -> DataFrame:
    """Groups of documents linked, directly or through others, by near fingerprints.

    Fingerprints link if at most ``radius`` bits differ. Returns ``row`` (the
    row key, from ``key_col`` if given), ``id``, ``fingerprint`` (a long), ``component_id`` (the least id of the group) and
    ``kept`` (true for the one document of each group with the least id), one row
    per document. A text without words, null or not, has fingerprint 0 and links
    like any other. A null id is less than any other. An empty table gives an
    empty one.
    """

    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            prints = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.array(prints.view(np.int64))], ["row", "id", "print"]
            )

    texts = keyed_texts(docs, id_col, text_col, key_col)
    kind = texts.schema["id"].dataType.simpleString()
    found = materialize(texts.mapInArrow(prints_of, f"row long, id {kind}, print long"), "fingerprints")
    distinct = materialize(found.groupBy("print").agg(F.min(F.struct("id", "row")).alias("least")), "distinct-prints")
    roots = component_roots(_fingerprint_links(distinct, radius))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    first = rooted.groupBy("root").agg(F.min("least").alias("first"))
    groups = rooted.select("print", "root").join(first, "root").select("print", "first")
    return found.join(groups, "print").select(
        "row", "id", F.col("print").alias("fingerprint"),
        F.col("first.id").alias("component_id"), (F.col("first.row") == F.col("row")).alias("kept"),
    )
