"""Pack documents into training sequences of a fixed number of words.

Best fit: a piece goes into the open sequence that it fills most tightly. A
sequence never holds two pieces from the same source or two copies of one text,
so bins carry one bitmap of their sources and one of their duplicate clusters;
when the tightest bin conflicts, the search goes on to the next larger residual
until a compatible one is found.

Texts longer than a sequence are first cut into full sequences and a rest.
Pieces are dealt at random into lots of bounded size, each packed by one task;
a lot leaves few sequences unfilled, so dividing the work costs little.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.durable import checkpointed

CAPACITY = 1024
LOT_PIECES = 4096

_WORD = re.compile(r"\S+")
_PIECES = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                     ("n_words", pa.int32()), ("source", pa.string()), ("cluster", pa.int64())])


def _cut(capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, source, cluster in zip(*(batch[c] for c in ("doc_id", "text", "source", "cluster"))):
                text = text.as_py() or ""
                start = count = part = 0
                for word in _WORD.finditer(text):
                    if count == capacity:
                        rows.append((doc_id.as_py(), part, start, word.start(), count, source.as_py(), cluster.as_py()))
                        start, count, part = word.start(), 0, part + 1
                    count += 1
                if count:
                    rows.append((doc_id.as_py(), part, start, len(text), count, source.as_py(), cluster.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * 7, _PIECES)], schema=_PIECES)

    return cut


def text_pieces(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` words: (doc_id, part, start, end, n_words, source, cluster).

    ``text[start:end]`` of all parts, in order, is the whole text. ``cluster``
    is equal for equal texts. Null and blank texts have no piece.
    """
    rows = docs.select("doc_id", "text", F.col("source").cast("string").alias("source"), F.xxhash64("text").alias("cluster"))
    return rows.mapInArrow(_cut(capacity), "doc_id long, part int, start int, end int, n_words int, source string, cluster long")


class Bins:
    """Open bins by residual, each with the bitmaps of what it holds."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        # bins of one residual with equal bitmaps are interchangeable and share an entry
        self.open: list[dict[tuple[int, int], list[int]]] = [{} for _ in range(capacity + 1)]
        self.filled = 0  # bit r is set while a bin of residual r is open
        self.count = 0

    def place(self, size: int, source: int, cluster: int) -> int:
        """Put a piece into the tightest compatible bin, or a new one; the bin's number."""
        rest = self.filled >> size
        residual = size - 1
        while rest:
            step = (rest & -rest).bit_length()
            residual += step
            rest >>= step
            for key, bins in self.open[residual].items():
                if not (key[0] & source or key[1] & cluster):
                    number = bins.pop()
                    if not bins:
                        del self.open[residual][key]
                        if not self.open[residual]:
                            self.filled &= ~(1 << residual)
                    self._keep(number, residual - size, key[0] | source, key[1] | cluster)
                    return number
        self.count += 1
        self._keep(self.count - 1, self.capacity - size, source, cluster)
        return self.count - 1

    def _keep(self, number: int, residual: int, sources: int, clusters: int) -> None:
        if residual:
            self.open[residual].setdefault((sources, clusters), []).append(number)
            self.filled |= 1 << residual


def _pack(capacity: int):
    def pack(rows: pa.Table) -> pa.Table:
        sizes, sources, clusters = (rows[c].to_pylist() for c in ("n_words", "source", "cluster"))
        ids, parts = rows["doc_id"].to_pylist(), rows["part"].to_pylist()
        source_bit = {s: 1 << i for i, s in enumerate(sorted({s for s in sources if s is not None}))}
        # a cluster with one piece in the lot cannot conflict and needs no bit
        seen: dict[int, int] = {}
        for c in clusters:
            seen[c] = seen.get(c, 0) + 1
        cluster_bit = {c: 1 << i for i, c in enumerate(sorted(c for c, n in seen.items() if n > 1))}
        bins = Bins(capacity)
        numbers = [0] * len(sizes)
        for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], ids[i] is None, ids[i] or 0, parts[i])):
            numbers[i] = bins.place(sizes[i], source_bit.get(sources[i], 0), cluster_bit.get(clusters[i], 0))
        return rows.append_column("bin", pa.array(numbers, pa.int32())).select(_PACKED)

    return pack


_PACKED = ["lot", "bin", "doc_id", "part", "start", "end", "n_words", "cluster"]


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """(sequence_id, doc_id, part, start, end, n_words), one row per piece of text.

    Pieces with the same ``sequence_id`` form one training sequence of at most
    ``capacity`` words, all from different sources and with different texts. A
    null source conflicts with nothing. Null and blank texts are in no sequence.
    """
    return _packed(docs, capacity).drop("cluster")


def _packed(docs: DataFrame, capacity: int) -> DataFrame:
    pieces = checkpointed(text_pieces(docs, capacity))
    lots = max(1, -(-pieces.count() // LOT_PIECES))
    lot = F.pmod(F.xxhash64("doc_id", "part"), F.lit(lots))
    packed = pieces.withColumn("lot", lot).groupBy("lot").applyInArrow(
        _pack(capacity), "lot long, bin int, doc_id long, part int, start int, end int, n_words int, cluster long")
    number = F.shiftleft("lot", 20) + F.col("bin")
    return packed.select(number.alias("sequence_id"), "doc_id", "part", "start", "end", "n_words", "cluster")


def training_sequences(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pack_documents`` with the text of every piece.

    A piece finds its text by ``doc_id`` and the text's hash, so rows without an
    id and different texts under one id keep their own.
    """
    packed = _packed(docs, capacity)
    texts = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_cluster"), "text").dropDuplicates(["_id", "_cluster"])
    piece = F.substring(F.col("text"), F.col("start") + 1, F.col("end") - F.col("start"))
    same = packed["doc_id"].eqNullSafe(texts["_id"]) & (packed["cluster"] == texts["_cluster"])
    return packed.join(texts, same, "left").select(*(c for c in packed.columns if c != "cluster"), piece.alias("text"))


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence of every piece of every document."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
