"""Find passages of benchmark items in a corpus.

A benchmark item is cut into windows of ten consecutive words. The windows are
searched together, Wu-Manber style, with words in the place of characters: the
two words at the end of the current position are looked up in a shift table,
which says how far the search may jump without missing a window; where it says
zero, the two words name a bucket of windows, narrowed by their first words,
and a direct comparison confirms the occurrence.

The items are worked through in blocks of bounded size, each small enough to
sit in every task beside its share of the documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.durable import checkpointed, text_key

WINDOW = 10
ITEM_BLOCK_BYTES = 2 << 20

# Letters, digits and everything beyond ASCII.
_WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def words_of(text: str | None) -> list[str]:
    """The words of a text, with A-Z in lower case; none for null."""
    return _WORD.findall((text or "").translate(_LOWER)) if text else []


class WindowSearch:
    """Finds all windows of one length in a list of words."""

    def __init__(self, length: int, windows: dict[tuple[str, ...], set[int]]):
        self.length = length
        self.block = min(2, length)
        self.default = length - self.block + 1
        self.shift: dict[tuple[str, ...], int] = {}
        # words at the end -> words at the start -> windows with their items
        self.buckets: dict[tuple[str, ...], dict[tuple[str, ...], dict[tuple[str, ...], set[int]]]] = {}
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.default), length - end)
            self.buckets.setdefault(window[-self.block:], {}).setdefault(window[:self.block], {})[window] = items

    def occurrences(self, words: list[str]) -> Iterator[tuple[int, set[int]]]:
        """(first word, item numbers) of each occurrence."""
        end, length, block = self.length, self.length, self.block
        shift, default, last = self.shift, self.default, len(words)
        while end <= last:
            tail = tuple(words[end - block:end])
            step = shift.get(tail, default)
            if step:
                end += step
                continue
            start = end - length
            candidates = self.buckets[tail].get(tuple(words[start:start + block]))
            if candidates and (items := candidates.get(tuple(words[start:end]))):
                yield start, items
            end += 1


def build_searches(texts: Iterable[str | None]) -> list[WindowSearch]:
    """One search per window length: ten words, and less for shorter items."""
    by_length: dict[int, dict[tuple[str, ...], set[int]]] = {}
    for number, text in enumerate(texts):
        words = words_of(text)
        length = min(WINDOW, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            by_length.setdefault(length, {}).setdefault(tuple(words[start:start + length]), set()).add(number)
    return [WindowSearch(length, windows) for length, windows in sorted(by_length.items())]


def _scanner(items: list[tuple]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = build_searches(text for _, text in items)
        for batch in batches:
            rows: list[tuple] = []
            for key, doc_id, text in zip(batch["text_key"], batch["doc_id"], batch["text"]):
                words = words_of(text.as_py())
                spans: list[list[int]] = []
                found: set[int] = set()
                for search in searches:
                    for start, numbers in search.occurrences(words):
                        found |= numbers
                        if spans and spans[-1][0] <= start <= spans[-1][1]:
                            spans[-1][1] = max(spans[-1][1], start + search.length)
                        else:
                            spans.append([start, start + search.length])
                known = {items[i][0] for i in found} - {None}
                rows.append((key.as_py(), doc_id.as_py(), len(words), [{"start": a, "end": b} for a, b in spans], sorted(known)))
            columns = list(zip(*rows)) or [[]] * len(_NAMES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], names=_NAMES)

    return scan


_NAMES = ["text_key", "doc_id", "n_words", "spans", "items"]
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.list_(pa.string())]
_SCHEMA = "text_key long, doc_id long, n_words long, spans array<struct<start: int, end: int>>, items array<string>"


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(text_key, doc_id, n_words, spans, items), one row per row of ``docs``.

    ``spans`` are the word ranges covered by benchmark windows; they may touch
    or overlap. ``items`` lists the ids of the items with an occurring window.
    An item of fewer than ten words is one window; null or empty texts have no
    words. Passages of items without an id count as spans but name no item.
    An empty benchmark finds nothing.
    """
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // ITEM_BLOCK_BYTES))
    texts = docs.select(text_key().alias("text_key"), "doc_id", "text")
    scans = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        scans.append(texts.mapInArrow(_scanner([tuple(r) for r in rows.distinct().collect()]), _SCHEMA))
    if blocks == 1:
        return scans[0]
    merged = scans[0].select("text_key", "doc_id", "n_words")
    hits = None
    for scan in scans:
        part = checkpointed(scan.where(F.size("spans") > 0).dropDuplicates(["text_key"]))
        hits = part if hits is None else hits.unionByName(part)
    hits = hits.groupBy("text_key").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return merged.join(hits, "text_key", "left").select(*[
        F.coalesce(f.name, F.array().cast(f.dataType)).alias(f.name) if f.name in ("spans", "items") else f.name
        for f in scans[0].schema])


def covered_words(spans: str = "spans") -> Column:
    """How many words lie in at least one span."""
    ordered = F.array_sort(F.col(spans))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))
    walk = F.aggregate(ordered, start, lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["upto"], s["start"]))).alias("n"),
        F.greatest(acc["upto"], s["end"]).alias("upto")))
    return walk["n"]


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    hit = benchmark_passages(docs, benchmark).where(F.size("spans") > 0).select("text_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), text_key().alias("text_key"))  # no clash with columns of docs
    return rows.join(hit, "text_key", "left_anti").select("row.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items they come from."""
    found = benchmark_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                               spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", covered_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
