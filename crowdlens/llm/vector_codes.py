"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The search orders a codebook by the entries' component sums. By the
Cauchy-Schwarz inequality, the squared gap between two sums, divided by the
number of components, is never above the squared distance. So the search starts
at the part's own sum, goes outwards in both directions, and ends where that
bound strictly exceeds the best distance found. It takes entries in strides of
neighbouring sums, which lets one matrix product serve many parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.durable import broadcast_if_small, checkpointed
from crowdlens.llm.vectors import digest, floored_means, group_sums, scaled_vectors

SIZE, SCALE = 64, 1024
PARTS, ENTRIES, PASSES = 4, 256, 4
STRIDE = 32


class Codebook:
    """The entries of one part position (k x width integers), ordered by component sum."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        by_sum = np.argsort(entries.sum(axis=1), kind="stable")
        # within a stride the entries stand by index, so that the first of equal distances is the lowest
        self.strides = [np.sort(by_sum[i:i + STRIDE]) for i in range(0, len(by_sum), STRIDE)]
        sums = [entries[s].sum(axis=1) for s in self.strides]
        self.low, self.high = np.array([s.min() for s in sums]), np.array([s.max() for s in sums])

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the entry nearest to each row of ``parts``, and its squared distance."""
        width = self.entries.shape[1]
        largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(self.entries).max()))
        # matrix products of doubles are exact as long as all sums stay below 2**53
        kind = np.float64 if 4 * width * largest ** 2 < 1 << 53 else np.int64
        x, entries = parts.astype(kind), self.entries.astype(kind)
        own, squares = x.sum(axis=1), (x * x).sum(axis=1)
        code = np.full(len(x), len(entries))
        best = np.full(len(x), np.iinfo(np.int64).max if kind is np.int64 else np.inf, kind)
        home = np.minimum(np.searchsorted(self.high, own), len(self.strides) - 1)
        for start in np.unique(home):
            mine = np.flatnonzero(home == start)
            for side in (range(start, len(self.strides)), range(start - 1, -1, -1)):
                still = mine
                for stride in side:
                    gap = np.maximum(np.maximum(self.low[stride] - own[still], own[still] - self.high[stride]), 0)
                    still = still[gap * gap / width <= best[still]]
                    if not len(still):
                        break
                    some = entries[self.strides[stride]]
                    found = squares[still, None] - 2 * (x[still] @ some.T) + (some * some).sum(axis=1)
                    place = found.argmin(axis=1)
                    distance, entry = found[np.arange(len(still)), place], self.strides[stride][place]
                    better = (distance < best[still]) | ((distance == best[still]) & (entry < code[still]))
                    best[still[better]], code[still[better]] = distance[better], entry[better]
        return code, best.astype(np.int64)


def first_entries(vectors: DataFrame, entries: int, size: int, scale: int) -> np.ndarray:
    """The usable vectors with the smallest ids, ascending."""
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = scaled_vectors(batch, size, scale)
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"].take(pa.array(rows)),
                                              "x": pa.array(list(x), pa.list_(pa.int64()))})

    kept = vectors.select("vec_id", "embedding").mapInArrow(usable, "vec_id long, x array<long>")
    rows = kept.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).collect()
    return np.array([r["x"] for r in rows], np.int64).reshape(len(rows), size)


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, passes: int = PASSES,
                 size: int = SIZE, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors(vec_id, embedding, label)`` and the final codebooks (part, entry, component).

    The table has vec_id, label, code (a list of one entry number per part) and
    error (squared distances summed over the parts) for each vector of ``size``
    finite components, each taken as floor(scale * x); other rows are left out.
    Codebooks start from the vectors with the smallest ids. Each pass moves an
    entry to the floored mean of its parts; an unused one stays. Fewer vectors
    than ``entries`` give as many entries as vectors, and an empty table gives none.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("int"))
    width = size // parts
    start = first_entries(vectors, entries, size, scale)
    count = len(start)
    books = start.reshape(count, parts, width).transpose(1, 0, 2).copy()

    for _ in range(passes if count else 0):
        now = [Codebook(b) for b in books]

        def sums(batches: Iterator[pa.RecordBatch], now: list[Codebook] = now) -> Iterator[pa.RecordBatch]:
            n, total = np.zeros((parts, count), np.int64), np.zeros((parts, count, width), np.int64)
            for batch in batches:
                x = scaled_vectors(batch, size, scale)[1].reshape(-1, parts, width)
                for p, book in enumerate(now):
                    more = group_sums(book.nearest(x[:, p])[0], x[:, p], count)
                    n[p] += more[0]
                    total[p] += more[1]
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({
                "group_id": used, "n": n.ravel()[used],
                "sums": pa.array(list(total.reshape(-1, width)[used]), pa.list_(pa.int64()))})

        partial = vectors.select("embedding").mapInArrow(sums, "group_id long, n long, sums array<long>")
        for group, mean in floored_means(partial, width).items():
            books[group // count, group % count] = mean

    last = [Codebook(b) for b in books] if count else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = scaled_vectors(batch, size, scale)
            if not len(rows):
                continue
            found = [book.nearest(x[:, p * width:(p + 1) * width]) for p, book in enumerate(last)]
            codes = np.stack([f[0] for f in found], axis=1).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(rows)), "label": batch["label"].take(pa.array(rows)),
                "code": pa.array(list(codes), pa.list_(pa.int32())), "error": sum(f[1] for f in found)})

    return vectors.mapInArrow(encode, "vec_id long, label int, code array<int>, error long"), books


def code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code in hex, error, error per label and codebook hash of every usable vector of ``embeddings``."""
    codes, books = vector_codes(spark.read.parquet(f"{folder}/embeddings.parquet"))
    codes = checkpointed(codes)
    per_label = checkpointed(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    as_hex = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return codes.join(broadcast_if_small(per_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", as_hex.alias("code"), "error", "label_error", F.lit(digest(books.ravel())).alias("codebooks_sha256"))
