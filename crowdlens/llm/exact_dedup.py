"""Exact duplicates by an exchange of compressed fingerprints.

Each text has a short fingerprint. A lot of documents sorts its distinct
fingerprints and sends them, as Golomb-coded gaps, to the owners of their
ranges. An owner sees which fingerprints several lots hold and answers each lot
with a bitmap. Only the texts marked there are shuffled, and equal ones are found
by comparing them whole; a text that merely shares a fingerprint drops out.

A text that many documents share travels once per lot and once per task, so no
task receives all copies of it. Null counts as an empty text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.durable import broadcast_if_small, checkpointed

LOT_ROWS = 1 << 22       # documents of one lot, and fingerprints of one owner
MIN_OWNER_BITS = 4
SPARE_BITS = 10          # a text of its own is shuffled in vain once in 1,024 times

_MESSAGE = "lot int, owner long, n long, rest_bits int, code binary, twice binary"


def golomb_encode(gaps: np.ndarray, rest_bits: int) -> bytes:
    """Gaps as quotients in unary, then remainders of ``rest_bits`` bits each."""
    quotients = gaps >> rest_bits
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    rests = (gaps[:, None] >> np.arange(rest_bits)) & 1
    return np.packbits(np.concatenate((unary, rests.ravel().astype(np.uint8)))).tobytes()


def golomb_decode(code: bytes, n: int, rest_bits: int) -> np.ndarray:
    """The ``n`` gaps of a code."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = np.flatnonzero(bits)[:n]
    quotients = np.diff(ends, prepend=-1) - 1
    start = int(ends[-1]) + 1 if n else 0
    rests = bits[start:start + n * rest_bits].reshape(n, rest_bits).astype(np.int64)
    return (quotients << rest_bits) + (rests << np.arange(rest_bits)).sum(axis=1)


def _bitmap(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(bitmap: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8), count=n).astype(bool)


def _sender(range_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs a lot's fingerprints into one message per owner of ``range_bits`` wide ranges."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b["fingerprint"].to_numpy() for b in batches]
        prints, copies = np.unique(np.concatenate(held or [np.zeros(0, np.int64)]), return_counts=True)
        owners, starts = np.unique(prints >> range_bits, return_index=True)
        lot = TaskContext.get().partitionId()
        for owner, mine, many in zip(owners, np.split(prints, starts[1:]), np.split(copies, starts[1:])):
            gaps = np.diff(mine, prepend=owner << range_bits)
            rest_bits = max(0, int(math.log2(max(1.0, gaps.mean()))))
            yield pa.RecordBatch.from_pydict({
                "lot": pa.array([lot], pa.int32()), "owner": [int(owner)], "n": [len(mine)],
                "rest_bits": pa.array([rest_bits], pa.int32()), "code": [golomb_encode(gaps, rest_bits)],
                "twice": [_bitmap(many > 1)]})
    return send


def _prints(message: dict, range_bits: int) -> np.ndarray:
    gaps = golomb_decode(message["code"], message["n"], message["rest_bits"])
    return np.cumsum(gaps) + (message["owner"] << range_bits)


def _owner(range_bits: int) -> Callable[[pa.Table], pa.Table]:
    """Answers each lot with a bitmap of the fingerprints that occur more than once."""
    def answer(messages: pa.Table) -> pa.Table:
        received = messages.to_pylist()
        held = [_prints(m, range_bits) for m in received]
        prints, lots = np.unique(np.concatenate(held), return_counts=True)
        repeated = lots > 1
        for m, mine in zip(received, held):
            repeated[np.searchsorted(prints, mine[_flags(m["twice"], m["n"])])] = True
        return pa.table({"lot": messages["lot"], "owner": messages["owner"],
                         "repeated": [_bitmap(repeated[np.searchsorted(prints, mine)]) for mine in held]})
    return answer


def _reader(range_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads off the fingerprints that a lot's bitmaps mark."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for m in batch.to_pylist():
                yield pa.RecordBatch.from_pydict(
                    {"fingerprint": _prints(m, range_bits)[_flags(m["repeated"], m["n"])]})
    return read


def repeated_fingerprints(prints: DataFrame, n_rows: int, bits: int) -> DataFrame:
    """Distinct values of ``prints(fingerprint)``, of ``bits`` bits each, that several rows hold."""
    range_bits = bits - min(bits, max(MIN_OWNER_BITS, math.ceil(math.log2(max(1, n_rows) / LOT_ROWS))))
    lots = max(prints.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / LOT_ROWS))
    messages = checkpointed(prints.select("fingerprint").coalesce(lots).mapInArrow(_sender(range_bits), _MESSAGE))
    answers = messages.groupBy("owner").applyInArrow(_owner(range_bits), "lot int, owner long, repeated binary")
    return messages.join(answers, ["lot", "owner"]).mapInArrow(_reader(range_bits), "fingerprint long").distinct()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Of equal texts, the row with the largest ``doc_id`` stays; a row without
    ``doc_id`` stays only where no row of its group has one. If several rows of a
    group hold the largest ``doc_id``, exactly one of them stays. An empty table
    gives an empty result, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    hashed = F.xxhash64(text)
    rows = checkpointed(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", hashed.alias("hash"),
        F.unhex(F.sha2(text, 256)).alias("digest")))
    n_rows = rows.count()
    bits = min(62, math.ceil(math.log2(n_rows + 1)) + SPARE_BITS)

    def shortened(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - bits).alias("fingerprint")

    suspects = checkpointed(repeated_fingerprints(rows.select(shortened(F.col("hash"))), n_rows, bits))
    groups = checkpointed(
        docs.select("doc_id", text.alias("text"), shortened(hashed))
        .join(broadcast_if_small(suspects), "fingerprint", "left_semi")
        .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
        .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"))
    stays = checkpointed(
        rows.join(broadcast_if_small(groups), "digest").where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .groupBy("digest", "keep_id", "group_size").agg(F.min("row").alias("keep_row")))
    return rows.join(broadcast_if_small(stays), "digest", "left").select(
        "doc_id", F.when(F.col("keep_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, as ``exact_duplicates`` chooses it."""
    key = F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))  # no clash with columns of docs
    kept = exact_duplicates(docs).where("kept").select(F.struct("doc_id", "text_sha256").alias("kept_key"))
    return (rows.join(kept, F.col("key").eqNullSafe(F.col("kept_key")), "left_semi")
            .dropDuplicates(["key"]).select("row.*"))


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every document of the ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
