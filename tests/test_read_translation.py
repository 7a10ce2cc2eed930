"""Read-to-Aurum translation: hand-worked cases and DuckDB oracles."""

import os

import duckdb
import pytest
from conftest import make_lines, rows, write_tables

from codeloom.plans import read_translation as rt
from codeloom.plans import sql as oracles

AURUM_COLS = "MedCodeId string, Term string, OriginalReadCode string, CleansedReadCode string, " \
             "SnomedCTConceptId string, SnomedCTDescriptionId string, Release string, EmisCodeCategoryId string"


def aurum(spark, pairs):
    return spark.createDataFrame([(m, f"t{m}", None, c, f"S{c}", None, None, None) for m, c in pairs], AURUM_COLS)


@pytest.fixture
def fanout_tables(spark, tmp_path):
    lines = make_lines(spark, {
        "read/a/list.txt": ["\ufeffreadterm\treadcode\r", "x\tA", "y\tA\r", "z\tB", "w\tC", "v\t", "   "],
        "read/a/empty.txt": ["readcode\treadterm"],
        "read/_old/skip.txt": ["readcode", "A"],
        "read/a/one.txt": ["readcode", "A"],
    })
    dictionary = aurum(spark, [("1", "A"), ("2", "A"), ("3", "A"), ("4", "B"), ("5", "a")])
    return write_tables(spark, tmp_path, list_lines=lines, aurum_medcode=dictionary)


def test_fan_out_report(spark, fanout_tables):
    report = {r.list_path: r for r in rt.audit_read_mapping(spark, fanout_tables).collect()}
    assert set(report) == {"read/a/list.txt", "read/a/empty.txt", "read/a/one.txt"}
    r = report["read/a/list.txt"]
    assert (r.original_count, r.converted, r.not_converted) == (4, 4, 0)
    assert (r.missing_codes, r.duplicated_codes, r.unmatched_count) == ("C", "A", 1)
    one = report["read/a/one.txt"]
    assert (one.converted, one.not_converted) == (3, -2)
    empty = report["read/a/empty.txt"]
    assert (empty.list_name, empty.original_count, empty.converted, empty.missing_codes) == ("empty.txt", 0, 0, "")


def test_translation_keeps_fan_out_once(spark, fanout_tables):
    out = rows(rt.read_to_aurum(spark, fanout_tables), "list_path", "MedCodeId")
    assert [m for p, m in out if p == "read/a/list.txt"] == ["1", "2", "3", "4"]


def test_missing_ambiguous_dedupe(spark, fanout_tables):
    assert rows(rt.missing_codes(spark, fanout_tables)) == [("read/a/list.txt", "C", 1)]
    amb = rows(rt.ambiguous_codes(spark, fanout_tables))
    assert amb == [("read/a/list.txt", "A", 3, "1;2;3"), ("read/a/one.txt", "A", 3, "1;2;3")]
    d = rows(rt.dedupe_lists(spark, fanout_tables).where("list_path = 'read/a/list.txt'"))
    assert d == [("read/a/list.txt", "A", 1, 2), ("read/a/list.txt", "B", 3, 1), ("read/a/list.txt", "C", 4, 1)]


def test_rollup_and_sorting(spark, fanout_tables):
    roll = {r.folder: (r.lists, r.original_count, r.converted)
            for r in rt.folder_conversion_rollup(spark, fanout_tables).collect()}
    assert roll == {"": (3, 5, 7), "read": (3, 5, 7), "read/a": (3, 5, 7)}
    names = [r.list_name for r in rt.sorted_conversion_report(spark, fanout_tables).collect()]
    assert names == ["empty.txt", "list.txt", "one.txt"]


def test_identical_and_similar_lists(spark, tmp_path):
    codes = [f"C{i}" for i in range(10)]
    lines = make_lines(spark, {
        "read/x/a.txt": ["readcode"] + codes,
        "read/x/b.txt": ["readcode"] + list(reversed(codes)) + codes[:2],
        "read/y/c.txt": ["readcode"] + codes[:9] + ["D1"],
        "read/y/d.txt": ["readcode"] + ["E1", "E2", "E3", "E4", "E5"],
        "read/y/tiny.txt": ["readcode", "C1"],
    })
    d = write_tables(spark, tmp_path, list_lines=lines, aurum_medcode=aurum(spark, []))
    assert rows(rt.identical_lists(spark, d)) == [("read/x/a.txt", "read/x/a.txt", 10),
                                                  ("read/x/b.txt", "read/x/a.txt", 10)]
    sim = {(r.list_a, r.list_b): r.jaccard for r in rt.similar_lists(spark, d).collect()}
    assert sim == {("read/x/a.txt", "read/x/b.txt"): 1.0,
                   ("read/x/a.txt", "read/y/c.txt"): pytest.approx(9 / 11),
                   ("read/x/b.txt", "read/y/c.txt"): pytest.approx(9 / 11)}


def _duck(tables_dir):
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def _norm(values):
    return sorted(tuple("None" if v is None else str(v) for v in r) for r in values)
