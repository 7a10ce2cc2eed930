"""Writers, the streaming translation and the export jobs."""

import csv
import os

import pytest
from conftest import make_lines, rows, write_tables
from pyspark.sql import functions as F

from codeloom.plans import exports, read_translation
from codeloom.streaming import read_to_aurum_stream as stream

AURUM_MED = "MedCodeId string, Term string, OriginalReadCode string, CleansedReadCode string, " \
            "SnomedCTConceptId string, SnomedCTDescriptionId string, Release string, EmisCodeCategoryId string"


def _tables(spark, tmp_path):
    lines = make_lines(spark, {
        "read/a b+c/x.txt": ["readcode", "A", "B", "Z"],
        "read/a b+c/empty.txt": ["readcode"],
        "read/d/y.txt": ["readterm\treadcode", "t\tB", "u\tA"],
    })
    aurum = spark.createDataFrame([("1", "term, \"one\"", None, "A", "S1", None, None, None),
                                   ("2", "two\tparts", None, "B", "S2", None, None, None)], AURUM_MED)
    return write_tables(spark, tmp_path / "tables", list_lines=lines, aurum_medcode=aurum)


def test_export_round_trip(spark, tmp_path):
    d = _tables(spark, tmp_path)
    out = str(tmp_path / "out")
    for _ in range(2):
        exports.export_read_to_aurum(spark, d, f"{out}/lists", f"{out}/report.tsv")
    with open(f"{out}/lists/a b+c/x.txt", newline="", encoding="utf-8") as f:
        got = list(csv.reader(f, delimiter="\t"))
    assert got[0][:4] == ["MedCodeId", "Term", "OriginalReadCode", "CleansedReadCode"]
    assert [r[:2] for r in got[1:]] == [["1", 'term, "one"'], ["2", "two\tparts"]]
    assert not os.path.exists(f"{out}/lists/a b+c/empty.txt")
    with open(f"{out}/report.tsv", encoding="utf-8") as f:
        report = f.read().splitlines()
    assert report[0].split("\t")[:3] == ["list_path", "list_name", "original_count"]
    assert len(report) == 4
    assert rows(exports.written_files(spark, f"{out}/lists")) == [("a b+c/x.txt", 2), ("d/y.txt", 2)]


def test_list_faults_round_trip(spark, tmp_path):
    lines = make_lines(spark, {"read/a/x.txt": ["readcode\tterm", "A\tt", "B", "C\tt\tmore"], "read/b/y.txt": ["readcode", "A"]})
    d = write_tables(spark, tmp_path / "tables", list_lines=lines)
    exports.export_list_faults(spark, d, f"{tmp_path}/bad", f"{tmp_path}/faults.tsv")
    with open(tmp_path / "bad/read/a/x.txt", newline="", encoding="utf-8") as f:
        assert list(csv.reader(f, delimiter="\t")) == [
            ["line_no", "reason", "line"], ["2", "field_count", "B"], ["3", "field_count", "C\tt\tmore"]]
    assert not os.path.exists(tmp_path / "bad/read/b")
    assert (tmp_path / "faults.tsv").read_text() == "list_path\tissue\tcount\nread/a/x.txt\tfield_count\t2\n"


def test_stream_matches_batch_after_restart(spark, tmp_path):
    lines = make_lines(spark, {
        "read/p/l1.txt": ["readcode", "A", "B", "A"],
        "read/p/l2.txt": ["medcode\treadcode", "9\tB", "8\tC"],
        "read/_x/l3.txt": ["readcode", "A"],
    })
    aurum = spark.createDataFrame([("1", "t", None, "A", None, None, None, None),
                                   ("2", "t", None, "A", None, None, None, None),
                                   ("3", "t", None, "B", None, None, None, None)], AURUM_MED)
    d = write_tables(spark, tmp_path / "tables", list_lines=lines, aurum_medcode=aurum)
    # Data lines arrive before their headers: headers are put in the last files.
    source = tmp_path / "incoming"
    ordered = lines.orderBy(lines.line_no.desc()).collect()
    chunks = [ordered[i::4] for i in range(4)]
    chunks = sorted(chunks, key=lambda c: sum(r.line_no == 0 for r in c))
    root = str(tmp_path / "state")
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, lines.schema).coalesce(1).write.parquet(str(source / f"part{i}"))
        staged = str(tmp_path / "staged")
        os.makedirs(staged, exist_ok=True)
        for f in os.listdir(source / f"part{i}"):
            if f.endswith(".parquet"):
                os.replace(source / f"part{i}" / f, os.path.join(staged, f"chunk{i}.parquet"))
        stream.run(spark, staged, aurum, root)
        if i == 1:
            partial = rows(stream.results(spark, root), "list_path", "MedCodeId")
            assert set(partial) <= set(rows(read_translation.read_to_aurum(spark, d), "list_path", "MedCodeId"))
    assert rows(stream.results(spark, root)) == rows(read_translation.read_to_aurum(spark, d))
    stream.run(spark, staged, aurum, root)
    assert rows(stream.results(spark, root)) == rows(read_translation.read_to_aurum(spark, d))


def test_equal_names_take_their_folders(spark, tmp_path):
    gold = spark.createDataFrame([("1", "A", 0, 0, 0, 0, "t", "b")],
                                 "medcode string, readcode string, clinicalevents bigint, immunisationevents bigint, "
                                 "referralevents bigint, testevents bigint, readterm string, databasebuild string")
    lists = {f"read_concepts/{name}.csv": ["concept_code", "A"] for name in ("a/codes", "b/codes", "b/other")}
    d = write_tables(spark, tmp_path / "tables", list_lines=make_lines(spark, lists), gold_medcode=gold)
    exports.export_enriched_readcodes(spark, d, str(tmp_path / "flat"))
    assert sorted(f for f in os.listdir(tmp_path / "flat") if f.endswith(".txt")) == ["a_codes.txt", "b_codes.txt", "other.txt"]

    lists["read_concepts/c/a_codes.csv"] = ["concept_code", "A"]
    d = write_tables(spark, tmp_path / "more", list_lines=make_lines(spark, lists), gold_medcode=gold)
    with pytest.raises(ValueError, match="a_codes.txt"):
        exports.export_enriched_readcodes(spark, d, str(tmp_path / "refused"))


def test_small_files_share_a_batch(spark, tmp_path):
    lines = make_lines(spark, {"read/a.txt": ["readcode", *map(str, range(50))]})
    lines.repartition(6).write.parquet(str(tmp_path / "lines"))
    aurum = spark.createDataFrame([("m", "7")], "MedCodeId string, CleansedReadCode string").select(
        *[F.col(c) if c in ("MedCodeId", "CleansedReadCode") else F.lit("").alias(c) for c in stream.AURUM_MEDCODE])
    stream.run(spark, str(tmp_path / "lines"), aurum, str(tmp_path / "state"))
    assert rows(stream.results(spark, str(tmp_path / "state")), "list_path", "MedCodeId") == [("read/a.txt", "m")]
    assert len(list((tmp_path / "state" / "output").glob("batch=*"))) == 1
