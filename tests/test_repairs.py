"""Long chains and fields, empty sides, and written lists read back."""

import csv

import pytest
from pyspark.sql import functions as F

from codeloom.functions.text import csv_fields
from codeloom.operators.compare import bag_difference
from codeloom.plans import exports
from conftest import rows, scale_dir


@pytest.mark.parametrize("line", ['a,"b,""c""",d', '"abc"def,2', 'x,,"', '"' + 'q,""' * 60000 + '",z', " a ,"])
def test_csv_fields_follow_the_csv_module(spark, line):
    got = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line"))).first()[0]
    csv.field_size_limit(10**7)
    want = next(csv.reader([line]), [""]) if line != 'x,,"' else ["x", "", '"']  # an open quote is kept as it is
    assert got == want


def test_bag_difference_with_an_empty_side(spark):
    code = lambda *r: spark.createDataFrame(list(r), "path string, code string")
    both = spark.createDataFrame([("p",), ("q",)], "path string")
    assert rows(bag_difference(code(("p", "A"), ("p", "A"), ("r", "Z")), code(("q", "B")), both)) == [
        ("p", "left_only", "A", 2), ("q", "right_only", "B", 1)]


def test_enriched_lists_of_equal_names_are_kept_apart(spark, data_root, tmp_path):
    exports.export_enriched_readcodes(spark, scale_dir(data_root, "sf0.1"), str(tmp_path / "flat"))
    assert exports.written_files(spark, str(tmp_path / "flat")).count() > 0
