"""Lost events, term search, cohorts and episodes against plain Python."""

import re
from collections import defaultdict
from datetime import date, timedelta

import pytest
from conftest import make_lines, scale_dir

import brute as B
from codeloom.plans import exports, patients, term_search
from codeloom.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request, data_root):
    return scale_dir(data_root, request.param)


def _table(spark, d, name, *columns):
    return [tuple(r) for r in read_table(spark, d, name).select(*columns).collect()]


def _sorted(found):
    return sorted((tuple(r) for r in found), key=lambda r: tuple((x is None, str(x)) for x in r))


def _lists(spark, d, top, column):
    files = B.files_by_path(_table(spark, d, "list_lines", "list_path", "line_no", "line"))
    return {p: {row[column] for _, row, *_ in rows} - {None} for p, rows in B.parse(files, top, ".txt", [column]).items()}


def test_term_search(spark, d):
    words = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    aurum = _table(spark, d, "aurum_medcode", "MedCodeId", "Term", "SnomedCTConceptId", "CleansedReadCode")
    phrases, concepts = defaultdict(set), defaultdict(set)
    for sheet, c0, c1, c3 in _table(spark, d, "sheet_rows", "sheet_id", "c0", "c1", "c3"):
        if sheet == "deficit_categories_v3" and words(c0):
            category = " ".join(words(c0))
            phrases[category] |= {frozenset(words(c0)), frozenset(words(c1))} - {frozenset()}
            concepts[category] |= {c3} - {None}
    terms = [("aurum", code, term, key, set(words(term))) for code, term, key, _ in aurum]
    terms += [("gold", code, term, key, set(words(term))) for code, term, key in _table(spark, d, "gold_medcode", "medcode", "readterm", "readcode")]
    want = []
    for category, own in phrases.items():
        given = {"aurum": concepts[category], "gold": {r for _, _, c, r in aurum if c in concepts[category]} - {None}}
        for dictionary, code, term, key, held in terms:
            found = sum(phrase <= held for phrase in own)
            if found:
                want.append((category, dictionary, code, term, found, key in given[dictionary]))
    assert want and _sorted(term_search.lists_from_terms(spark, d).collect()) == _sorted(want)


def test_term_lists_are_written(spark, data_root, tmp_path):
    folder = scale_dir(data_root, "sf0.001")
    exports.export_term_lists(spark, folder, str(tmp_path / "out"))
    want = term_search.lists_from_terms(spark, folder).groupBy("dictionary", "category").count().collect()
    written = {r.file: r.data_lines for r in exports.written_files(spark, str(tmp_path / "out")).collect()}
    assert written == {f"{r.dictionary}/{r.category.replace(' ', '_')}.txt": r["count"] for r in want}


def test_phrases_need_whole_words(spark):
    phrases = spark.createDataFrame([(["heart", "failure"],), (["heart"],), (["unheard"],)], "phrase array<string>")
    terms = spark.createDataFrame([("Failure, left HEART",), ("Heartburn",), ("heart-heart",), (None,), ("",)], "term string")
    found = term_search.phrases_in_terms(phrases, terms)
    assert _sorted(found.select("phrase", "term").collect()) == _sorted(
        [(["heart", "failure"], "Failure, left HEART"), (["heart"], "Failure, left HEART"), (["heart"], "heart-heart")])


def test_cohorts(spark):
    day = date(2020, 1, 1)
    # Invented records: a repeated one, and some without a patient, code or date.
    records = spark.createDataFrame(
        [(1, "a", day), (1, "a", day), (1, "b", day), (1, "b", day + timedelta(9)), (2, "a", None), (3, "z", day), (None, "a", day), (4, None, day)],
        "patient bigint, medcode string, date date")
    codes = spark.createDataFrame([("asthma", "a"), ("asthma", "b"), ("gout", "b")], "condition string, medcode string")
    assert _sorted(patients.condition_cohorts(records, codes).collect()) == _sorted(
        [("asthma", 1, day, day + timedelta(9), 2, 2), ("asthma", 2, None, None, 0, 1), ("gout", 1, day, day + timedelta(9), 2, 1)])


def test_episodes(spark):
    day = lambda n: date(2020, 1, 1) + timedelta(n)
    lines = make_lines(spark, {"products/x/one.txt": ["prodcode", "p", "p", "q"], "products/x/none.txt": ["prodcode"]})
    # Invented prescriptions: 90 days apart stay together, 91 days do not.
    records = spark.createDataFrame(
        [(1, "p", day(0)), (1, "q", day(90)), (1, "q", day(90)), (1, "p", day(181)), (2, "p", day(5)), (2, "other", day(6)), (2, "p", None), (None, "p", day(1))],
        "patient bigint, prodcode string, date date")
    path = "products/x/one.txt"
    found = patients.treatment_episodes(records, lines).select("list_path", "patient", "episode", "start_date", "end_date", "days")
    assert _sorted(found.collect()) == [(path, 1, 1, day(0), day(90), 2), (path, 1, 2, day(181), day(181), 1), (path, 2, 1, day(5), day(5), 1)]
