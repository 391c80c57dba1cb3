"""Sharding along a Hilbert curve.

Several metadata columns are quantised into equally filled bins. Their bins
name a cell of a grid, and the Hilbert curve orders the cells so that near
cells differ little in every column. Cutting that order into runs of equal row
counts gives shards, and files within them, with narrow ranges in all columns,
so a filter on any of them skips most files.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

from stocktally.llm.frames import free_name, number_within, row_key
from stocktally.session import materialize


def hilbert_index(cell: tuple[int, ...], bits: int) -> int:
    """Position of a grid cell on the Hilbert curve of a grid with ``2 ** bits`` bins a side."""
    axes = list(cell)
    side = 1 << (bits - 1)
    while side > 1:  # undo the rotations and reflections, coarse to fine
        low = side - 1
        for i, value in enumerate(axes):
            if value & side:
                axes[0] ^= low
            else:
                swap = (axes[0] ^ axes[i]) & low
                axes[0] ^= swap
                axes[i] ^= swap
        side >>= 1
    for i in range(1, len(axes)):  # Gray code across the axes
        axes[i] ^= axes[i - 1]
    flip = 0
    for bit in range(1, bits):
        if axes[-1] >> bit & 1:
            flip ^= (1 << bit) - 1
    index = 0
    for bit in reversed(range(bits)):
        for value in axes:
            index = index << 1 | ((value ^ flip) >> bit & 1)
    return index


def _number_cuts(df: DataFrame, names: list[str], bins: int) -> dict[str, list]:
    """Values that divide each column of numbers or times into equally filled bins."""
    if not names:
        return {}
    shares = [i / bins for i in range(1, bins)]
    cuts = df.agg(*[F.percentile_approx(_comparable(df, name), shares, 10_000) for name in names]).first()
    return {name: sorted(set(found or [])) for name, found in zip(names, cuts, strict=True)}


def _text_cuts(df: DataFrame, name: str, bins: int) -> list:
    """Values that divide a column of texts into equally filled bins, by the order of whole values."""
    value = F.col("value")
    counts = df.select(F.col(name).alias("value")).where(value.isNotNull()).groupBy("value").agg(F.count("*").alias("n"))
    counts = materialize(counts.repartitionByRange(value).withColumn("part", F.spark_partition_id()), "value-counts")
    parts = counts.groupBy("part").agg(F.sum("n").alias("rows")).select(
        "part",
        (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"),  # over parts, not over rows
        F.sum("rows").over(Window.partitionBy()).alias("all_rows"),
    )
    last = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    bin_no = F.floor((last - 1) * bins / F.col("all_rows"))
    ends = counts.join(F.broadcast(parts), "part").select("value", bin_no.alias("bin")).groupBy("bin").agg(F.max("value"))
    return [value for _, value in sorted(ends.collect())][:-1]


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (StringType, BinaryType))


def _comparable(df: DataFrame, name: str) -> Column:
    """The column as its cuts are given: texts as they are, all else as a number that sorts alike."""
    if _is_text(df, name):
        return F.col(name)
    if isinstance(df.schema[name].dataType, NumericType):
        return F.col(name).cast("double")
    return F.unix_micros(F.col(name).cast("timestamp")).cast("double")


def hilbert_shards(
    df: DataFrame, dimensions: list[str], shards: int = 16, bits: int = 4
) -> DataFrame:
    """Give every row a shard and a slot; row counts of shards differ by one at most.

    Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the
    shard, along the curve), replacing columns of those names. Nulls and NaN fall
    into a column's first and last bin. Equal and repeated rows are placed one
    by one; an empty table gives an empty one. The rows are stored first, so leave
    long texts out of ``df`` and join them afterwards. The grid has
    ``2 ** (bits * len(dimensions))`` cells, at most 65,536.
    """
    if bits * len(dimensions) > 16:
        raise ValueError("the grid may have 65,536 cells at most")
    texts = [name for name in dimensions if _is_text(df, name)]
    cuts = _number_cuts(df, [name for name in dimensions if name not in texts], 1 << bits)
    cuts |= {name: _text_cuts(df, name, 1 << bits) for name in texts}
    places = [(_comparable(df, name), cuts[name]) for name in dimensions]

    df = df.drop("shard", "slot")
    key, code, step = (free_name(df, name) for name in ("row_key", "cell_code", "step"))
    start, total = free_name(df, "cell_start"), free_name(df, "all_rows")
    own = df.columns
    cell = F.lit(0)
    for value, ends in places:
        bin_no = sum((F.when(value > F.lit(end), 1).otherwise(0) for end in ends), F.lit(0))
        cell = cell * (1 << bits) + bin_no
    rows = materialize(df.select("*", row_key().alias(key), cell.alias(code)), "curve-cells")

    curve = " ".join(
        str(hilbert_index(c, bits)) for c in itertools.product(range(1 << bits), repeat=len(dimensions))
    )
    along = Window.orderBy("curve")  # over the grid's cells, not over rows
    counts = rows.groupBy(code).agg(F.count("*").alias("n")).withColumn(
        "curve", F.split(F.lit(curve), " ")[F.col(code)].cast("int")
    )
    cells = counts.select(
        code,
        (F.sum("n").over(along) - F.col("n")).alias(start),
        F.sum("n").over(Window.partitionBy()).alias(total),
    )
    position = F.col(start) + F.col(step)
    least, longer = F.floor(F.col(total) / shards), F.col(total) % shards
    in_long = longer * (least + 1)  # rows of the shards that hold one more
    shard = F.when(position < in_long, F.floor(position / (least + 1))).otherwise(
        longer + F.floor((position - in_long) / F.greatest(least, F.lit(1)))
    )
    return number_within(rows, code, key, step).join(F.broadcast(cells), code).select(
        *own,
        shard.cast("int").alias("shard"),
        (position - shard * least - F.least(shard, longer)).cast("long").alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the shards as folders ``shard=N`` of Parquet files sorted along the curve."""
    (
        sharded.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path)
    )
