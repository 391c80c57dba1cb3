"""Removal of repeated passages of several lines.

Every two neighbouring lines are a chunk, so chunks overlap and a passage holds
the same chunks wherever it stands, whatever lines come before or after it.
Chunks that occur again anywhere are removed, apart from their first occurrence.
Together they cover every repeated passage from its first line to its last. A
passage needs two lines with words, so closing brackets that many texts share stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktally.llm.frames import keyed_texts, with_stored_key
from stocktally.session import materialize

#: Where a text is divided; empty lines in a row stay together and count as one line of a chunk.
LINE_END = r"\n(?:(?=[^\n])|(?<=[^\n]\n))"


def _with_lines(texts: DataFrame) -> DataFrame:
    return texts.withColumn("lines", F.split("text", LINE_END, -1))


def _chunk(at: Column) -> Column:
    return F.concat_ws("\n", F.get("lines", at), F.get("lines", at + 1))


def _has_word(at: Column) -> Column:
    return F.get("lines", at).rlike(r"[\p{L}\p{N}]").cast("int")


def _line_count(text: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long")


def without_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents' texts without repeated passages of two or more lines.

    Returns ``row``, ``id``, ``text``, ``n_lines`` (before) and ``n_removed``
    (lines), one row per document. Of equal chunks, also within one document,
    the one in the document with the least id stays, its first one there, unless
    it overlaps another repeated chunk; the first occurrence of a line always stays.
    Hashes only find candidates: chunks are equal if all their bytes are.
    Passages with fewer than two lines that hold a letter or digit stay. A null text counts as one empty line and is returned as
    an empty text; an empty table gives an empty one.
    """
    stored, key = with_stored_key(
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    )
    texts = keyed_texts(stored, "id", "text", key)

    def hashed(at: Column) -> Column:
        return F.xxhash64(F.get("lines", at), F.get("lines", at + 1))

    hashes = (
        _with_lines(texts).where(F.size("lines") > 1)
        .select("row", F.posexplode(F.transform(F.sequence(F.lit(0), F.size("lines") - 2), hashed)).alias("at", "hash"))
    )
    seen_again = hashes.groupBy("hash").count().where("count > 1")
    places = materialize(
        hashes.join(seen_again, "hash", "left_semi").groupBy("row").agg(F.collect_list("at").alias("places")),
        "line-places",
    )
    chunks = F.transform(
        "places",
        lambda at: F.struct(
            at.alias("at"), _chunk(at).alias("chunk"), _has_word(at).alias("word"), _has_word(at + 1).alias("next_word")
        ),
    )
    candidates = materialize(
        _with_lines(texts.join(places, "row")).select("row", "id", F.inline(chunks)).withColumn("hash", F.xxhash64("chunk")),
        "line-chunks",
    )
    first = candidates.groupBy("hash", "chunk").agg(F.min(F.struct("id", "row", "at")).alias("first"))
    repeated = candidates.join(first, ["hash", "chunk"]).where(
        (F.col("first.row") != F.col("row")) | (F.col("at") > F.col("first.at") + 1)
    )
    # Chunks that follow one another form a passage: their places grow as their numbers do.
    number = F.row_number().over(Window.partitionBy("row").orderBy("at"))
    passages = repeated.select("row", "at", "word", "next_word", (F.col("at") - number).alias("passage")).groupBy(
        "row", "passage"
    ).agg(
        F.min("at").alias("begin"), (F.max("at") + 1).alias("end"),
        (F.sum("word") + F.max_by("next_word", "at")).alias("words"),
    )
    removed = materialize(
        passages.where("words > 1").groupBy("row").agg(F.collect_list(F.sequence("begin", "end")).alias("gone")),
        "repeated-lines",
    )
    gone = F.coalesce(F.flatten("gone"), F.array().cast("array<int>"))
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.array_except(every, gone)
    left = _with_lines(texts.join(removed, "row", "left")).withColumn("kept", kept).select(
        "row", "id", _line_count("text").alias("n_lines"), F.size("kept").alias("n_kept"),
        F.array_join(F.transform("kept", lambda at: F.get("lines", at)), "\n").alias("text"),
    )
    n_left = F.when(F.col("n_kept") > 0, _line_count("text")).otherwise(0)
    return left.select("row", "id", "text", "n_lines", (F.col("n_lines") - n_left).alias("n_removed"))
