"""Drop lines that repeat across documents.

The lines' hashes are range-partitioned and sorted by document and
position, so that one pass over each range sees the first document of a
line before all later ones. The result is a bitmap per document that says
which lines stay; texts never take part in the search.

A line held by a large share of all documents would fill one range. Each
hash is therefore spread over ``SPREAD`` sub-ranges by document; the first
documents of the sub-ranges, at most ``SPREAD`` rows a line, then meet in a
second, small pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.llm.durable import text_key

MIN_CHARS = 10
SPREAD = 64
RANGE_BITS = 12
ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
OTHER_CAPITALS = r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are.

    ``translate`` does this for any text but is slow; ``lower`` does the same
    unless the text holds a capital letter beyond A-Z.
    """
    same = (F.octet_length(text) == F.char_length(text)) | ~text.rlike(OTHER_CAPITALS)
    return F.when(same, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, text_key, pos) of each line to drop.

    A line is compared without ASCII white space at its ends and without
    regard to the case of A-Z. It is dropped unless its document has the
    smallest ``doc_id`` of all that hold it; repeats within that document stay.
    Lines shorter than ``min_chars`` characters and lines of rows without a
    ``doc_id`` are neither dropped nor counted.
    """
    line = F.btrim("line", F.lit(ASCII_SPACE))
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", text_key().alias("text_key"), F.posexplode(lines_of(F.col("text"))).alias("pos", "line"))
        .where(F.char_length(line) >= min_chars)
        .select("doc_id", "text_key", "pos", ascii_lower(line).alias("key"))
        # 96 bits: at 10^12 lines a chance collision of both hashes stays unlikely
        .select("doc_id", "text_key", "pos", F.xxhash64("key").alias("h"), F.hash("key").alias("h2"),
                F.pmod(F.hash("doc_id"), F.lit(SPREAD)).cast("short").alias("part"))
    )
    # hashes are uniform, so equal ranges of them hold equal shares and need no sampling pass
    ranged = lines.withColumn("range", F.shiftright("h", 64 - RANGE_BITS)).repartition("range", "part")
    in_range = Window.partitionBy("range", "part", "h", "h2").orderBy("doc_id", "pos")
    streamed = ranged.withColumn("first_doc", F.first("doc_id").over(in_range))
    later = streamed.where("doc_id > first_doc").select("doc_id", "text_key", "pos")
    # the first document of every sub-range is still open: the smallest of them keeps the line
    across = Window.partitionBy("h", "h2").orderBy("doc_id", "pos")
    heads = (
        streamed.where("doc_id = first_doc").select("h", "h2", "doc_id", "text_key", "pos")
        .withColumn("owner", F.first("doc_id").over(across))
        .where("doc_id > owner").select("doc_id", "text_key", "pos")
    )
    return later.unionByName(heads)


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per document that loses lines: (doc_id, text_key, keep).

    ``keep`` maps a word number to 64 bits; bit b of word w tells whether line
    64 * w + b stays. Words and documents in which every line stays are left
    out, so the result is small beside the texts.
    """
    one = F.lit(1).cast("long")
    words = (
        repeated_lines(docs, min_chars)
        .groupBy("doc_id", "text_key", F.shiftright("pos", 6).alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", one, F.col("pos").bitwiseAND(63))).alias("gone"))
    )
    return words.groupBy("doc_id", "text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("gone").alias("bits")))).alias("keep"))


def kept_lines(lines: Column, keep: Column) -> Column:
    """The lines whose bit is set; ``keep`` null means that all stay."""
    # an array of words gives each line its bits without a search in the map
    words = F.transform(F.sequence(F.lit(0), F.shiftright(F.size(lines) - 1, 6)),
                        lambda w: F.coalesce(F.try_element_at(keep, w), F.lit(-1).cast("long")))
    stays = F.filter(
        F.arrays_zip(lines.alias("line"), F.flatten(F.transform(words, lambda bits: F.transform(
            F.sequence(F.lit(0), F.lit(63)), lambda b: F.call_function("getbit", bits, b)))).alias("bit")),
        lambda x: x["bit"] == 1)
    return F.when(keep.isNull(), lines).otherwise(F.transform(stays, lambda x: x["line"]))


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, other columns unchanged.

    Every row stays: a document that loses all its lines keeps an empty text,
    and a null text stays null. Rows that share a ``doc_id`` are one document:
    they keep the lines that they have in common, each by its own text.
    """
    # one struct holds the row, so that its columns can't clash with the key's
    rows = docs.select("doc_id", text_key().alias("text_key"), F.struct("*").alias("row"))
    old = F.col("row.text")
    text = F.when(F.col("keep").isNull(), old).otherwise(F.array_join(kept_lines(lines_of(old), F.col("keep")), "\n"))
    return rows.join(keep_bitmaps(docs, min_chars), ["doc_id", "text_key"], "left").select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def line_dedup_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before, lines dropped, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    lines = docs.withColumn("text_key", text_key()).join(keep_bitmaps(docs), ["doc_id", "text_key"], "left").select(
        "doc_id", "text", "keep", F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"))
    text = F.coalesce("text", F.lit(""))
    kept = F.when(F.col("keep").isNull(), text).otherwise(
        F.array_join(kept_lines(lines_of(F.col("text")), F.col("keep")), "\n"))
    gone = F.aggregate(F.map_values("keep"), F.lit(0).cast("long"),
                       lambda n, bits: n + F.bit_count(F.bitwise_not(bits)))
    return lines.select("doc_id", "n_lines", F.coalesce(gone, F.lit(0)).cast("long").alias("n_dropped"),
                        F.sha2(kept, 256).alias("kept_sha256"))
