"""Sheets, catalog, XML releases and the concept hierarchy on hand-built rows."""

from collections import deque

import pytest
from conftest import make_lines, rows, write_tables
from pyspark.sql import functions as F

from codeloom.operators import graph
from codeloom.plans import catalog, hierarchy
from codeloom.sources.list_tree import bind_by_header
from codeloom.sources.xml_release import flatten_rows, malformed_documents

SHEET = "sheet_id string, row_no bigint, c0 string, c1 string, c2 string, c3 string, c4 string"
AURUM_MED = "MedCodeId string, Term string, OriginalReadCode string, CleansedReadCode string, " \
            "SnomedCTConceptId string, SnomedCTDescriptionId string, Release string, EmisCodeCategoryId string"


def test_catalog_numbering(spark, tmp_path):
    lines = make_lines(spark, {
        "opcs/a/x.txt": ["code\tterm\tchapter", "A01\tOne\tA", "A02\t\t"],
        "opcs/a/b/y.txt": ["code\tterm\tchapter", "B01\tTwo\tB"],
        "opcs/a/_old/z.txt": ["code", "Z"], "opcs/top.txt": ["code", "T"], "opcs/a/c.zip": ["x"],
        "products/p/q.txt": ["prodcode", "1"],
    })
    d = write_tables(spark, tmp_path, list_lines=lines)
    assert rows(catalog.catalog_groups(spark, d)) == [(1, "a", None), (2, "b", 1)]
    assert rows(catalog.catalog_lists(spark, d)) == [(1, "y.txt", 2), (2, "x.txt", 1)]
    assert rows(catalog.catalog_codes(spark, d)) == [(1, "B01", "Two", "B"), (2, "A01", "One", "A"),
                                                     (2, "A02", "", "")]
    assert rows(catalog.catalog_append(spark, d)) == [(3, "q.txt", 3)]


def test_xml_sections(spark):
    doc = "<L><A><I><C>001</C></I></A><B><I><C>9</C><D>x &amp; y</D></I><I><C> 7 </C><D/></I></B></L>"
    docs = spark.createDataFrame([("r/vmp/f.xml", doc)], "file_path string, content string")
    assert rows(flatten_rows(docs, ["C", "D"], section="A")) == [("r/vmp/f.xml", "001", "")]
    assert rows(flatten_rows(docs, ["C", "D"], section="B")) == [("r/vmp/f.xml", " 7 ", ""),
                                                                      ("r/vmp/f.xml", "9", "x & y")]


def test_rows_of_any_tag(spark):
    docs = spark.createDataFrame([("r/f.xml", "<?xml version='1.0' encoding='UTF-8'?><L xmlns='u'><I><C>1<!-- c -->2</C></I><J><C>\n3</C><C>4</C></J><K/></L>")],
                                 "file_path string, content string")
    assert rows(flatten_rows(docs, ["C"]), "C") == [("",), ("\n3",), ("12",)]


def test_malformed_documents_are_reported(spark):
    docs = spark.createDataFrame([("r/f.xml", "<L><I><C>1</C></I><I>"), ("r/g.xml", None), ("r/h.xml", "<L><I><C>2</C></I></L>")], "file_path string, content string")
    with pytest.raises(Exception, match="malformed document r/f.xml"):
        flatten_rows(docs, ["C"]).collect()
    assert rows(flatten_rows(docs, ["C"], skip_malformed=True)) == [("r/h.xml", "2")]
    assert [(r.file_path, "no element found" in r.fault) for r in malformed_documents(docs).collect()] == [("r/f.xml", True)]


def _bfs(edges, start):
    out, seen, q = {}, set(), deque([(start, 0)])
    while q:
        node, depth = q.popleft()
        for nxt in edges.get(node, []):
            if nxt not in seen:
                seen.add(nxt)
                out[nxt] = depth + 1
                q.append((nxt, depth + 1))
    return out


def test_closure_against_breadth_first_search(spark, tmp_path):
    links = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 4), (4, 6), (1, 6), (7, 8)]
    concept = spark.createDataFrame(
        [(i, "n", str(i), None, "Read" if i == 8 else "SNOMED", None, None, None, None) for i in range(1, 9)],
        "concept_id bigint, concept_name string, concept_code string, domain_id string, vocabulary_id string, "
        "concept_class_id string, valid_start_date date, valid_end_date date, invalid_reason string")
    rel = spark.createDataFrame([(a, b, "Is a") for a, b in links] + [(6, 5, "Maps to")],
                                "concept_id_1 bigint, concept_id_2 bigint, relationship_id string")
    lines = make_lines(spark, {"snomed/x/l.csv": ["concept_code", "4", "1"]})
    d = write_tables(spark, tmp_path, concept=concept, concept_relationship=rel, list_lines=lines)
    up = {}
    for a, b in links:
        if b != 8:
            up.setdefault(a, []).append(b)
    want = sorted((s, n, k) for s in up for n, k in _bfs(up, s).items())
    assert rows(hierarchy.snomed_ancestor_closure(spark, d)) == want
    assert rows(hierarchy.expand_lists_by_descendants(spark, d)) == [
        ("snomed/x/l.csv", "2"), ("snomed/x/l.csv", "3"), ("snomed/x/l.csv", "5")]


def test_closure_of_a_long_chain_takes_few_rounds(spark):
    chain = [(i, i + 1) for i in range(90)] + [(0, 1), (5, None), (None, 5)]
    found = graph.closure(spark.createDataFrame(chain, "src long, dst long"))
    assert rows(found) == rows(spark.createDataFrame([(a, b, b - a) for a in range(90) for b in range(a + 1, 91)], "a long, b long, d int"))
    assert graph.closure(spark.createDataFrame([], "src long, dst long")).count() == 0


def _catalog_lines(spark):
    return make_lines(spark, {
        "opcs/a/x.txt": ["code\tterm\tchapter", "A01\tOne\tA"],
        "opcs/a/b/y.txt": ["code\tterm\tchapter", "B01\t\tB"],
        "read/r/l.txt": ["readterm\treadcode\tmedcode", "t\tR1\t7", "u\t\t8"],
        "icd/i/c.csv": ["ICD10 CODE,ICD10 TERM", 'E11,"Diabetes, type 2"'],
    })


def test_catalog_store_parquet_replace_and_append(spark, tmp_path):
    d = write_tables(spark, tmp_path / "tables", list_lines=_catalog_lines(spark))
    target = str(tmp_path / "catalog")
    catalog.load_catalog(spark, d, target, "opcs4")
    for _ in range(2):
        catalog.load_catalog(spark, d, target, "read")
    from codeloom.sources.catalog_store import read_catalog_table
    lists = rows(read_catalog_table(spark, target, "lists"), "list_id", "list_name", "group_id", "tree")
    assert lists == [(1, "y.txt", 2, "opcs"), (2, "x.txt", 1, "opcs"), (3, "l.txt", 3, "read")]
    codes = rows(read_catalog_table(spark, target, "codes").where("tree = 'read'"), "list_id", "medcode", "readcode")
    assert codes == [(3, "7", "R1"), (3, "8", None)]


def test_catalog_store_jdbc(spark, tmp_path):
    d = write_tables(spark, tmp_path / "tables", list_lines=_catalog_lines(spark))
    url = f"jdbc:derby:memory:catalog{tmp_path.name};create=true"
    catalog.load_catalog(spark, d, url, "opcs4")
    catalog.load_catalog(spark, d, url, "icd10", mode="append")
    catalog.load_catalog(spark, d, url, "icd10", mode="append")
    from codeloom.sources.catalog_store import read_catalog_table
    got = rows(read_catalog_table(spark, url, "lists"), "list_id", "list_name", "tree")
    assert got == [(1, "y.txt", "opcs"), (2, "x.txt", "opcs"), (3, "c.csv", "icd")]
    codes = rows(read_catalog_table(spark, url, "codes"), "list_id", "code", "term", "tree")
    assert [c[:3] for c in codes if c[3] == "icd"] == [(3, "E11", "Diabetes, type 2")]
    assert rows(read_catalog_table(spark, url, "codes").where("tree = 'opcs'"), "list_id", "code", "term") == [
        (1, "B01", ""), (2, "A01", "One")]


def test_a_long_list_meets_its_header_in_several_tasks(spark, request):
    for key, value in {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}.items():
        before = spark.conf.get(key)
        spark.conf.set(key, value)
        request.addfinalizer(lambda key=key, before=before: spark.conf.set(key, before))
    lines = make_lines(spark, {"read/long.txt": ["term\tcode", *[f"t{i}\t{i}" for i in range(20_000)]], "read/b.txt": ["code\tterm", "7\tt"]})
    bound = bind_by_header(lines, ["code"]).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.list_path, int(r.code)) for r in bound) == [("read/b.txt", 7), *[("read/long.txt", i) for i in range(20_000)]]
    assert len({r.task for r in bound if r.list_path == "read/long.txt"}) > 1
