"""Language identification by prediction by partial matching (PPM).

Each language has a context tree over the symbols of its training texts. A
text's code length under a language is the sum of -log2 of each symbol's
probability after the two symbols before it. A symbol that has not been seen
there costs an escape and is predicted from the shorter context, down to an
even choice among all symbols. The language with the shortest code wins.

The statistics are frozen after training, so every context's code lengths can
be worked out once: the trees become one table of cost by (context, symbol) and
scoring a text takes one lookup per symbol and language. Symbols are the bytes
of the UTF-8 text, with ASCII letters in lower case and every other ASCII byte
as a break between words; runs of breaks count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Symbol of each byte: 0 for a break, 1-26 for a-z, 27-154 for bytes beyond ASCII.
SYMBOLS = 155
_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)
CONTEXTS = SYMBOLS ** 3  # (two symbols of context, next symbol)
UNKNOWN = "und"
PIECE = 1 << 20


def trigram_codes(text: str) -> Iterator[np.ndarray]:
    """Codes of (two symbols before, symbol) for every symbol of a text, in pieces."""
    raw = text.encode()
    tail = np.zeros(2, np.uint8)
    for start in range(0, len(raw), PIECE):
        s = np.concatenate((tail, _SYMBOL[np.frombuffer(raw, np.uint8, min(PIECE, len(raw) - start), start)]))
        keep = (s != 0) | np.concatenate(([True], s[:-1] != 0))
        keep[:2] = True
        s = s[keep]
        tail = s[-2:]
        wide = s.astype(np.int32)
        yield (wide[:-2] * SYMBOLS + wide[1:-1]) * SYMBOLS + wide[2:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            total = counts.setdefault(lang, np.zeros(CONTEXTS, np.uint32))
            for codes in trigram_codes(text.as_py()):
                np.add.at(total, codes, 1)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())],
            names=["lang", "code", "n"])


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each symbol after each context of two, from trigram counts.

    A context in which d different symbols were seen n times gives a seen symbol
    its count over n + d and the escape d over n + d. After an escape, symbols
    that the context has seen are excluded from the shorter one.
    """
    third = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(np.float64)
    second, first = third.sum(axis=0), third.sum(axis=(0, 1))
    p = np.full(SYMBOLS, 1.0 / SYMBOLS)
    for level in (first, second, third):
        p = np.broadcast_to(p, level.shape)
        seen = level > 0
        total, kinds = level.sum(axis=-1, keepdims=True), seen.sum(axis=-1, keepdims=True)
        left = np.where(seen, 0.0, p)
        rest = left.sum(axis=-1, keepdims=True)
        escape = np.divide(kinds, total + kinds, out=np.ones_like(total), where=total > 0)
        p = np.where(seen, level / np.maximum(total + kinds, 1), escape * left / np.maximum(rest, 1e-300))
    return (-np.log2(np.maximum(p, 1e-12))).astype(np.float32).ravel()


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order and their cost tables, from all rows with text and lang.

    Every task counts its own texts; at most ``CONTEXTS`` sums a language come to
    the driver, however many documents there are.
    """
    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    sums = rows.mapInArrow(_count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    table = sums.toArrow()
    langs = sorted(set(table["lang"].to_pylist()))
    of = np.array(table["lang"].to_pylist(), dtype=object)
    code, n = table["code"].to_numpy(), table["n"].to_numpy()
    costs = np.zeros((len(langs), CONTEXTS), np.float32)
    for i, lang in enumerate(langs):
        counts = np.zeros(CONTEXTS, np.int64)
        counts[code[of == lang]] = n[of == lang]
        costs[i] = code_lengths(counts)
    return langs, costs


def _scorer(langs: list[str], model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = model.value
        for batch in batches:
            names, shares = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                if not langs or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    shares.append(0.0)
                    continue
                bits = np.zeros(len(langs))
                for codes in trigram_codes(text):
                    bits += [row[codes].sum(dtype=np.float64) for row in costs]
                best = int(bits.argmin())
                names.append(langs[best])
                shares.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(shares, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return score


def identify(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``.

    ``examples`` has text and lang. ``score`` is the probability of the language
    given the text, if all are equally likely beforehand. Texts that are null or
    have no letter, and all texts without examples, are ``und`` with a score of 0.
    """
    langs, costs = train(examples)
    model = docs.sparkSession.sparkContext.broadcast(costs)
    return docs.select("doc_id", "text").mapInArrow(_scorer(langs, model), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    return identify(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
