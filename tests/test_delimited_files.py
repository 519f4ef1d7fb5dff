"""Records with line breaks, cut into many blocks. The texts are made up for the test."""

import random

import pytest

from crowdlens.sources import delimited, tables


def test_records_with_line_breaks_survive_small_blocks(spark, tmp_path):
    rng = random.Random(2)
    texts = ["".join(rng.choices(['"', "\n", "\r\n", ";", " ", "é", "word", "longer text"], k=rng.randrange(12))) for _ in range(3000)]
    quoted = ['"' + t.replace('"', '""') + '"' for t in texts]
    path = tmp_path / "f.csv"
    path.write_bytes(("n;text\n" + "".join(f"{i};{q}\n" for i, q in enumerate(quoted))).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        rows = delimited.read_delimited(spark, str(path), "n;text", ";", {"n": "int"})
        assert delimited.file_records(spark, str(path)).count() == 3001
        assert {r["n"]: r["text"] for r in rows.collect()} == {i: t or None for i, t in enumerate(texts)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_missing_columns_are_named(spark, tmp_path):
    (tmp_path / "f.csv").write_text("QuestionNum|SurveyAnswer|Note\n1|yes|x\n")
    with pytest.raises(ValueError, match="SurveyVersion.*ActualAnswer.*found.*Note"):
        tables.import_response_file(spark, str(tmp_path / "f.csv"))
