import csv

from pyspark.sql import functions as F
from codeloom.functions.text import csv_fields, strip_bom, strip_cr, tsv_fields

# Odd CSV lines: quoted commas, doubled quotes, empty fields, apostrophes, non-ASCII.
CSV_LINES = [
    'a,"b,c",d', 'x,,"q""z"', ',y,', 'J73X,"Care, knee",', "O'Neill,Ménière,µg",
    '"",""', 'single', ' R92.8,Attack hip,', '"a ""quoted"" word",2',
]


def test_csv_fields_match_python_csv(spark):
    df = spark.createDataFrame([(l,) for l in CSV_LINES], "line string")
    got = {r.line: list(r.f) for r in df.select("line", csv_fields(F.col("line")).alias("f")).collect()}
    for line in CSV_LINES:
        assert got[line] == next(csv.reader([line])), line


def test_tsv_keeps_empty_trailing_fields(spark):
    df = spark.createDataFrame([("a\t\tb\t",)], "line string")
    assert df.select(tsv_fields(F.col("line"))).first()[0] == ["a", "", "b", ""]


def test_cr_and_bom_removal(spark):
    df = spark.createDataFrame([("\ufeffreadcode\treadterm\r\r",), ("x\ry\r",)], "line string")
    out = [r[0] for r in df.select(strip_bom(strip_cr(F.col("line")))).collect()]
    assert out == ["readcode\treadterm", "x\ry"]


def test_global_rank_matches_sorting(spark):
    import random
    from codeloom.operators.ordering import global_rank, ordinal
    rng = random.Random(3)
    keys = [f"k{rng.randint(0, 10**6):07d}-{i}" for i in range(2000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.pos for r in global_rank(df, ["k"], "pos", offset=10).collect()}
    assert got == {k: i + 11 for i, k in enumerate(sorted(keys))}
    lines = spark.createDataFrame([("a", n) for n in rng.sample(range(100000), 3000)] + [("b", 5)],
                                  "list_path string, line_no bigint")
    ranked = {(r.list_path, r.line_no): r.row_no for r in ordinal(lines, ["list_path"], "line_no", block=64).collect()}
    a_sorted = sorted(n for p, n in ranked if p == "a")
    assert [ranked[("a", n)] for n in a_sorted] == list(range(1, 3001)) and ranked[("b", 5)] == 1
