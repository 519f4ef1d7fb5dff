"""Count the tokens of each document in flat token files.

Such a file is nothing but token ids of fixed width, one document after the
other, each closed by an end-of-document id. There is no index, so the files are
searched for that id. Every file is cut into byte ranges that are searched by
tasks of their own; a prefix sum over the ranges' lengths says where their tokens
begin, one over their separator counts gives every separator its place among the
file's documents, and documents across range borders come out whole.

Spark cuts files into ranges only between lines. A line here ends with the lowest
byte of the end-of-document id: each document has at least one, and most have many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.durable import checkpointed

BLOCK_TOKENS = 1 << 20
BYTE_ORDER_MARK = b"\xef\xbb\xbf"  # not handed out by line readers when a file begins with it

# places: byte positions of separators in the range, at any alignment; heads: the bytes after each
_RANGE = pa.schema([
    ("path", pa.string()), ("file_bytes", pa.int64()), ("cut", pa.int64()), ("n_bytes", pa.int64()),
    ("first", pa.binary()), ("last", pa.binary()), ("counts", pa.list_(pa.int64())), ("nearest", pa.list_(pa.int64())),
    ("places", pa.binary()), ("heads", pa.binary()),
])


def separators(tokens: np.ndarray, end_id: int, block: int = BLOCK_TOKENS) -> np.ndarray:
    """Positions of ``end_id``, found block by block."""
    starts = range(0, len(tokens), block)
    found = np.append(0, np.cumsum([np.count_nonzero(tokens[s:s + block] == end_id) for s in starts])).astype(np.int64)
    places = np.empty(found[-1], np.int64)
    for i, s in enumerate(starts):
        places[found[i]:found[i + 1]] = s + np.flatnonzero(tokens[s:s + block] == end_id)
    return places


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int, int], bytes]]:
    """The bytes of each range, put together from its lines."""
    key, parts = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        path, cut, line = batch["path"], batch["cut"], batch["line"]
        ends = np.frombuffer(line.buffers()[1], np.int32)[line.offset:line.offset + len(line) + 1]
        new = pc.or_(pc.not_equal(path[1:], path[:-1]), pc.not_equal(cut[1:], cut[:-1]))
        borders = [0, *(np.flatnonzero(new.to_numpy(zero_copy_only=False)) + 1).tolist(), len(line)]
        for a, b in zip(borders, borders[1:]):
            here = path[a].as_py(), batch["file_bytes"][a].as_py(), cut[a].as_py()
            if here != key and parts:
                yield key, b"".join(parts)
                parts = []
            key = here
            parts.append(line.buffers()[2][int(ends[a]):int(ends[b])].to_pybytes())
    if parts:
        yield key, b"".join(parts)


def _searcher(end_id: int, width: int, head: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, data in _contents(batches):
            # a token that holds the last byte is left to the stitching: the next range may have its rest
            found = [separators(np.frombuffer(data, f"<u{width}", max(0, len(data) - 1 - i) // width, min(i, len(data) - 1)),
                                end_id) * width + i for i in range(width)]
            places = np.sort(np.concatenate(found))
            padded = np.frombuffer(data + bytes(width * (head + 1)), np.uint8)
            heads = padded[places[:, None] + width + np.arange(width * head)]
            row = (*key, len(data), data[:width * (head + 2)], data[-width:], [len(x) for x in found],
                   [int(x[0]) if len(x) else None for x in found], places.tobytes(), heads.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _RANGE)], schema=_RANGE)

    return search


def _stitch(ranges: list, end_id: int, width: int, head: int) -> dict[int, tuple[int, int, int | None, int, bytes, bytes | None]]:
    """What each range of one file, in order, has to know of the others, by its ``cut``.

    Its first byte's place in the file, the number of separators before it, the place
    of a separator at its end, the first separator after it, the bytes that follow it,
    and for the first range the file's first bytes.
    """
    size, end = ranges[0]["file_bytes"], end_id.to_bytes(width, "little")
    lead = BYTE_ORDER_MARK if sum(r["n_bytes"] for r in ranges) < size else b""
    starts = (len(lead) + np.append(0, np.cumsum([r["n_bytes"] for r in ranges]))).tolist()
    after, following, known = b"", size // width, []
    for r, start, stop in reversed(list(zip(ranges, starts, starts[1:]))):
        after = after[:max(0, size - stop)]
        align = -start % width
        count, nearest = r["counts"][align], r["nearest"][align]
        seam = (stop - 1) // width * width  # the token that holds the last byte
        if seam < start or seam + width > size or (bytes(r["last"])[seam - stop:] + after)[:width] != end:
            seam = None
        known.append((r["cut"], start, count + (seam is not None), seam, following, after))
        if nearest is not None or seam is not None:
            following = (start + nearest if nearest is not None else seam) // width
        after = (bytes(r["first"]) + (after if r["n_bytes"] <= len(r["first"]) else b""))[:width * (head + 2)]
    before, stitched = 0, {}
    for cut, start, count, seam, later, rest in reversed(known):
        stitched[cut] = start, before, seam, later, rest, None if stitched else lead + after
        before += count
    return stitched


def _counter(stitched, width: int, head: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in (r for batch in batches for r in batch.to_pylist()):
            start, before, seam, following, after, opening = stitched.value[r["path"]][r["cut"]]
            places = np.frombuffer(r["places"], np.int64)
            heads = np.frombuffer(r["heads"], np.uint8).reshape(len(places), width * head)
            aligned = (places + start) % width == 0
            places, heads = places[aligned], heads[aligned]
            for i in np.flatnonzero(places + width * (head + 1) > r["n_bytes"]):
                inside = r["n_bytes"] - int(places[i]) - width
                rest = np.frombuffer(after[:width * head - inside], np.uint8)
                heads[i, inside:inside + len(rest)] = rest
            ends = (places + start) // width
            extra = []
            if seam is not None:
                ends = np.append(ends, seam // width)
                extra = [after[seam + width - start - r["n_bytes"]:]]
            begins = ends + 1
            if opening is not None:
                begins, extra = np.append(0, begins), [opening, *extra]
            else:
                ends, before = ends[1:], before + 1
            ends = np.append(ends, following)[:len(begins)]
            more = [np.frombuffer(x[:width * head].ljust(width * head, b"\0"), np.uint8)[None] for x in extra]
            heads = np.concatenate([*more[:opening is not None], heads, *more[opening is not None:]])
            # nothing follows a separator at the file's end
            real = begins < r["file_bytes"] // width
            begins, sizes = begins[real], (ends - begins)[real]
            tokens = np.ascontiguousarray(heads[real]).view(f"<u{width}") if head else np.zeros((len(begins), 0), np.int64)
            kept = np.minimum(sizes, head)
            first = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept)), pa.int32()),
                                             pa.array(tokens[np.arange(head) < kept[:, None]].astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["path"]] * len(begins), pa.string()), pa.array(before + np.arange(len(begins))),
                 pa.array(begins), pa.array(sizes), first], names=["path", "nth", "start", "n_tokens", "head"])

    return count


def count_tokens(spark: SparkSession, folder: str, end_id: int, width: int = 2, head: int = 0) -> DataFrame:
    """(path, nth, start, n_tokens, head), one row per document in the files of ``folder``.

    ``width`` is the bytes of a token id, little-endian. ``start`` is the
    document's first token within its file, ``head`` holds its first ``head``
    tokens. The separator does not count; two in a row close an empty document.
    Tokens after the last separator form a document, an empty file has none. Files
    may have any size; ``spark.sql.files.maxPartitionBytes`` is that of a range.
    """
    low = bytes([end_id & 255])
    lines = spark.read.option("encoding", "ISO-8859-1").option("lineSep", low.decode("ISO-8859-1")).text(folder)
    ranges = checkpointed(lines.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("file_bytes"),
        F.col("_metadata.file_block_start").alias("cut"), F.concat(F.col("value").cast("binary"), F.lit(low)).alias("line"),
    ).mapInArrow(_searcher(end_id, width, head),
                 "path string, file_bytes long, cut long, n_bytes long, first binary, last binary, "
                 "counts array<long>, nearest array<long>, places binary, heads binary"))
    # one row per range, without its separators
    edges = sorted(ranges.drop("places", "heads").collect(), key=lambda r: (r["path"], r["cut"]))
    stitched = {path: _stitch(list(held), end_id, width, head) for path, held in groupby(edges, lambda r: r["path"])}
    return ranges.select("path", "file_bytes", "cut", "n_bytes", "places", "heads").mapInArrow(
        _counter(spark.sparkContext.broadcast(stitched), width, head),
        "path string, nth long, start long, n_tokens long, head array<long>")
