"""Row keys and free column names for operators that join results back to their input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktally.session import materialize, new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def row_key() -> Column:
    """A number for each row that is unique and never null, unlike a document id.

    It follows from how Spark divides the input, so it holds within one job only;
    see ``with_stored_key``.
    """
    return F.monotonically_increasing_id()


def with_stored_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents written once with their row key, and the name of its column.

    Spark may divide the same files otherwise when it reads them again, and then
    numbers the rows otherwise. Results that are joined back to their documents
    in a later job need the stored key. The table is bucketed by it, so such joins
    move only the results, never the texts; ``spark.sql.shuffle.partitions`` sets
    the number of buckets.
    """
    key, spark = free_name(docs, "row_key"), docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_work_dir(spark, "keyed-rows")
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    keyed = docs.withColumn(key, row_key()).repartition(buckets, key)  # one file for each bucket
    keyed.write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # forgets the name only: the files stay, and ``stored`` reads them
    return stored, key


def with_file_key(table: DataFrame) -> tuple[DataFrame, str]:
    """A Parquet table as read, with a stored row key that needs no copy, and the name of its column.

    The key is a number for the row's file, then the row's position in it, so it
    stays the same however Spark divides the files. Only the list of files is
    stored and broadcast. ``table`` must come straight from ``spark.read.parquet``.
    """
    key, file, number = (free_name(table, name) for name in ("row_key", "file", "file_number"))
    path = F.col("_metadata.file_path").alias(file)
    files = table.select(path).distinct().withColumn(number, F.row_number().over(Window.orderBy(file)).cast("long"))
    files = materialize(files, "file-numbers")
    rows = table.select("*", path, F.col("_metadata.row_index").alias(key)).join(F.broadcast(files), file)
    return rows.withColumn(key, F.shiftleft(number, 40) + F.col(key)).drop(file, number), key


def keyed_texts(docs: DataFrame, id_col: str, text_col: str, key_col: str | None = None) -> DataFrame:
    """Columns ``row``, ``id`` and ``text`` of the documents, whatever else they carry.

    ``row`` is the stored key in ``key_col``, or else a new number.
    """
    key = F.col(key_col) if key_col else row_key()
    return docs.select(key.alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def keep_rows(docs: DataFrame, rows: DataFrame, key_col: str) -> DataFrame:
    """The documents whose stored key is in column ``row`` of ``rows``, without the key."""
    kept = docs.join(rows.select(F.col("row").alias(key_col)), key_col, "left_semi")
    return kept.select(*[c for c in docs.columns if c != key_col])


#: Rows of one group that a single task numbers; larger groups are split.
ROWS_PER_SPLIT = 50_000


def number_within(df: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps within each value of ``group``.

    A group of any size is numbered by many tasks: rows are dealt into splits by
    the unique column ``key``, and the splits' sizes give where each begins.
    ``group`` must have few values (tens of thousands at most), never null.
    """
    splits, part, begin = (free_name(df, c) for c in ("splits", "split_no", "split_start"))
    sizes = df.groupBy(group).agg(F.ceil(F.count("*") / ROWS_PER_SPLIT).alias(splits))
    dealt = df.join(F.broadcast(sizes), group).withColumn(
        part, F.pmod(F.xxhash64(key), F.col(splits))
    )
    counts = dealt.groupBy(group, part).agg(F.count("*").alias("n"))
    before = Window.partitionBy(group).orderBy(part)
    starts = counts.select(group, part, (F.sum("n").over(before) - F.col("n")).alias(begin))
    within = F.row_number().over(Window.partitionBy(group, part).orderBy(key)) - 1
    return dealt.join(starts, [group, part]).withColumn(name, F.col(begin) + within).drop(
        splits, part, begin
    )
