"""Exact duplicates against a plain grouping of small, made-up texts."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from crowdlens.llm import exact_dedup

SCHEMA = "doc_id long, text string, row string, digest int"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        mates = groups[text or ""]
        keep = max((m for m in mates if m is not None), default=None)
        out.append((doc_id, keep, len(mates), hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


def random_rows(n):
    rng = random.Random(3)
    texts = [f"text {i} " + "é" * rng.randrange(50) for i in range(n // 2)]
    rows = [(i, rng.choice(texts), "x", 1) for i in range(n)]
    return rows + [(n + i, texts[0], "x", 1) for i in range(n // 2)]  # a third of all rows


ODD = [(1, None, "x", 1), (2, "", "x", 1), (3, "a", "x", 1), (3, "a", "y", 2), (3, "b", "x", 1), (None, "b", "x", 1),
       (None, "c", "x", 1), (None, "c", "x", 1), (4, "a ", "x", 1), (5, "long " * 400_000, "x", 1),
       (6, "long " * 400_000, "x", 1)]


@pytest.mark.parametrize("rows", [random_rows(3000), ODD, [(1, "alone", "x", 1)], []])
def test_report_equals_a_plain_grouping(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    got = exact_dedup.exact_duplicate_report(spark, str(tmp_path)).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got), key=str) == expected(rows)
    kept = [r for r in got if r["kept"]]
    assert all(r["doc_id"] == r["keep_id"] for r in kept)
    assert len(kept) == len({r["text_sha256"] for r in kept}) == len({r["text_sha256"] for r in got})


def test_each_text_stays_once_with_all_columns(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["text"] or "" for r in left.collect()) == sorted({r[1] or "" for r in ODD})


def test_texts_that_share_a_fingerprint_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SPARE_BITS", 0)  # many texts now meet by chance
    rows = random_rows(600)
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got), key=str) == expected(rows)


@pytest.mark.parametrize("gaps", [[0], [5, 0, 0, 1 << 20], list(range(300)), [1 << 40]])
@pytest.mark.parametrize("rest_bits", [20, 33])
def test_golomb_code_reads_back(gaps, rest_bits):
    code = exact_dedup.golomb_encode(np.array(gaps, np.int64), rest_bits)
    assert exact_dedup.golomb_decode(code, len(gaps), rest_bits).tolist() == gaps


def test_golomb_code_is_shorter_than_the_numbers():
    prints = np.unique(np.random.default_rng(1).integers(0, 1 << 30, 10_000))
    gaps = np.diff(prints, prepend=0)
    assert len(exact_dedup.golomb_encode(gaps, 16)) < 20 * len(gaps) / 8
