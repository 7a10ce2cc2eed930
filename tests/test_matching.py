"""Product, ICD, extras and comparison jobs on small hand-built tables."""

import pytest
from conftest import make_lines, rows, write_tables

from codeloom.layouts import AURUM_PRODCODE, GOLD_PRODCODE
from codeloom.plans import comparison

AURUM_MED = "MedCodeId string, Term string, OriginalReadCode string, CleansedReadCode string, " \
            "SnomedCTConceptId string, SnomedCTDescriptionId string, Release string, EmisCodeCategoryId string"
CONCEPT_DDL = "concept_id bigint, concept_name string, concept_code string, domain_id string, " \
              "vocabulary_id string, concept_class_id string, valid_start_date date, valid_end_date date, " \
              "invalid_reason string"


def gold_prod(spark, items):
    data = [(p, d, None, None, n) + (None,) * 7 for p, d, n in items]
    return spark.createDataFrame(data, ", ".join(f"{c} {'bigint' if c == 'therapyevents' else 'string'}"
                                                for c in GOLD_PRODCODE))


def aurum_prod(spark, items):
    data = [(p, d, None, n) + (None,) * 6 for p, d, n in items]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in AURUM_PRODCODE))


def _concepts(spark, items):
    return spark.createDataFrame([(i, n, c, None, v, None, None, None, r) for i, c, n, v, r in items], CONCEPT_DDL)


def test_list_comparison(spark, tmp_path):
    lines = make_lines(spark, {
        "read/u.txt": ["readcode", "A", "A", "B"], "aurum/u.txt": ["CleansedReadCode", "A", "C"],
        "read/e.txt": ["readcode", "A", "B"], "aurum/e.txt": ["MedCodeId\tCleansedReadCode", "1\tB", "2\tA"],
        "read/same.txt": ["readcode", "A"], "aurum/same.txt": ["CleansedReadCode", "A"],
        "read/only.txt": ["readcode", "A"],
    })
    d = write_tables(spark, tmp_path, list_lines=lines)
    assert rows(comparison.bag_difference(spark, d)) == [
        ("u.txt", "left_only", "A", 1), ("u.txt", "left_only", "B", 1), ("u.txt", "right_only", "C", 1)]
    assert rows(comparison.compare_by_position(spark, d)) == [("e.txt", 2, 2, "A;B"), ("same.txt", 1, 0, "A")]
    assert rows(comparison.check_conversion(spark, d)) == [
        ("e.txt", "position", None, 2), ("only.txt", "no_target", None, 1), ("u.txt", "left_only", "A", 1),
        ("u.txt", "left_only", "B", 1), ("u.txt", "right_only", "C", 1)]
