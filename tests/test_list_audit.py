"""List-tree audits and concept-list jobs against plain-Python versions of the rules."""

import os
import re
from collections import Counter

import duckdb
import pytest

import brute as B
from conftest import scale_dir

from codeloom.plans import  comparison


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    d = scale_dir(data_root, request.param)
    lines = duckdb.sql(f"select list_path, line_no, line from read_parquet('{d}/list_lines.parquet')").fetchall()
    return d, B.files_by_path(lines)


def _key(t):
    return tuple((v is None, str(v)) for v in t)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_check_conversion(spark, tables):
    d, files = tables
    src = {p[len("read/"):]: [r[1]["readcode"] for r in rs]
           for p, rs in B.parse(files, "read", ".txt", ["readcode"]).items()}
    tgt = {p[len("aurum/"):]: [r[1]["CleansedReadCode"] for r in rs]
           for p, rs in B.parse(files, "aurum", ".txt", ["CleansedReadCode"]).items()}
    want = []
    for x in set(src) | set(tgt):
        s = [c for c in src.get(x, []) if c is not None]
        t = [c for c in tgt.get(x, []) if c is not None]
        if x not in tgt:
            want.append((x, "no_target", None, len(s)))
        elif x not in src:
            want.append((x, "no_source", None, len(t)))
        elif len(s) != len(t):
            want += [(x, "left_only", c, n) for c, n in (Counter(s) - Counter(t)).items()]
            want += [(x, "right_only", c, n) for c, n in (Counter(t) - Counter(s)).items()]
        else:
            m = sum(a != b for a, b in zip(s, t))
            if m:
                want.append((x, "position", None, m))
    assert _rows(comparison.check_conversion(spark, d)) == sorted(want, key=_key)
