"""Integer vectors from an ``embeddings`` table, and exact means of groups of them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Beyond this size a squared distance between two scaled vectors may not fit 64 bits.
LIMIT = 1 << 26


def scaled_vectors(batch: pa.RecordBatch, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable rows of ``batch``, and their vectors as integers floor(scale * x).

    Usable are vectors of ``size`` components without nulls, NaN, infinity or a
    scaled component beyond ``LIMIT``.
    """
    column = batch["embedding"]
    whole = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == size)
    flat = column.take(pa.array(whole)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = np.floor(flat.reshape(len(whole), size) * scale)  # a null has become NaN
    good = (np.abs(x) <= LIMIT).all(axis=1)
    return whole[good], x[good].astype(np.int64)


def group_sums(groups: np.ndarray, vectors: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Row count and component sums of each group."""
    order = np.argsort(groups, kind="stable")
    found, starts = np.unique(groups[order], return_index=True)
    sums = np.zeros((n_groups, vectors.shape[1]), np.int64)
    if len(found):
        sums[found] = np.add.reduceat(vectors[order], starts, axis=0)
    return np.bincount(groups, minlength=n_groups), sums


def floored_means(partial: DataFrame, size: int) -> dict[int, list[int]]:
    """Componentwise floor(sum / count) of each group of ``partial(group_id, n, sums)``.

    The caller bounds the number of groups: one row of each reaches Spark's driver.
    """
    totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(size)]
    rows = partial.groupBy("group_id").agg(F.sum("n").alias("n"), F.array(*totals).alias("sums")).collect()
    return {r["group_id"]: [int(s) // r["n"] for s in r["sums"]] for r in rows}


def digest(numbers: Iterable[int]) -> str:
    """SHA-256 of decimal integers joined by commas, in lower-case hex."""
    return hashlib.sha256(",".join(str(int(v)) for v in numbers).encode()).hexdigest()
