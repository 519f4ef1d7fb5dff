"""Delimited text files of any size, read by many tasks although fields may hold line breaks.

Spark cuts a text file into blocks at line ends, and a line alone does not tell whether it
starts a record or goes on inside quoted text. The number of quotes before it does: an odd
number means inside. Each block counts its quotes, a prefix sum over the blocks gives every
block its start, and the task that reads a block judges its lines in their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.operators.ranks import running_total
from crowdlens.session import shared_root


def _with_earlier_quotes(lines: DataFrame) -> DataFrame:
    """Adds ``earlier``: the quotes on the lines before in the same block. A block is read by one task, in order."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, 0
        for batch in batches:
            if not len(batch):
                continue
            places, quotes = (batch[c].to_numpy() for c in ("block_hash", "quotes"))
            new = np.append(places[0] != last, places[1:] != places[:-1])
            ends = np.cumsum(quotes, dtype=np.int64)
            before = np.append(-held, (ends - quotes)[new])[np.cumsum(new)]
            yield batch.append_column("earlier", pa.array(ends - quotes - before))
            last, held = places[-1], int(ends[-1] - before[-1])

    lines = lines.withColumn("block_hash", F.xxhash64("file", "block"))
    fields = ", ".join(f"{name} {kind}" for name, kind in lines.dtypes)
    return lines.mapInArrow(count, f"{fields}, earlier long").drop("block_hash")


def file_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record (column ``record``) of a text file, or a folder of them, in no order.

    Quotes inside quoted text must be doubled. Line breaks inside it stay as they are; empty
    lines are no records. After a quote that is never closed, the rest of the file is one record.
    """
    shared_root(spark)
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    earlier_blocks = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("held")).select(
        "file", "block", F.coalesce(F.sum("held").over(earlier_blocks), F.lit(0)).alias("before"))
    # one row per block of a file, so few
    judged = _with_earlier_quotes(lines).join(F.broadcast(blocks), ["file", "block"]).withColumn(
        "inside", (F.col("before") + F.col("earlier")) % 2 == 1).select(
        "file", F.struct("block", "line").alias("place"), "value", "inside",
        (F.col("inside") | (F.col("quotes") % 2 == 1)).alias("broken")).checkpoint()

    # only records with line breaks need their lines put together
    pieces = judged.where("broken").select("file", "place", "value", (~F.col("inside")).cast("int").alias("starts"))
    joined = running_total(pieces, ["file"], "place", "starts", "earlier").groupBy(
        "file", (F.col("earlier") + F.col("starts")).alias("number")).agg(
        F.array_sort(F.collect_list(F.struct("place", "value"))).alias("lines"))
    records = judged.where("NOT broken").select("value").unionByName(
        joined.select(F.array_join("lines.value", "\n").alias("value")))
    return records.select(F.regexp_replace("value", r"\r$", "").alias("record")).where("record <> ''")


def _typed(name: str, kind: str) -> Column:
    text = F.nullif(F.col(f"`{name}`"), F.lit(""))
    if kind == "timestamp":  # without a zone, times are UTC
        return F.coalesce(F.concat(text, F.lit("Z")).try_cast(kind), text.try_cast(kind)).alias(name)
    return (text if kind == "string" else text.try_cast(kind)).alias(name)


def read_delimited(spark: SparkSession, path: str, header: str, sep: str, types: dict[str, str]) -> DataFrame:
    """The rows below ``header``; columns without a type are text, empty fields and unreadable values null."""
    names = [c.strip().strip('"') for c in header.lstrip("\ufeff").split(sep)]
    options = {"sep": sep, "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"}
    rows = file_records(spark, path).where(~F.col("record").isin(header, header.lstrip("\ufeff"))).select(
        F.from_csv("record", ", ".join(f"`{n}` string" for n in names), options).alias("row"))
    return rows.select("row.*").select(*[_typed(n, types.get(n, "string")) for n in names])
