"""Plain-Python versions of the list rules, used as test oracles.

They read whole small tables into memory and follow the rules line by line,
independently of the Spark plans.
"""

from __future__ import annotations

import csv
import re
from collections import Counter, defaultdict

CODE_COLUMN = {"read": "readcode", "read_concepts": "concept_code", "snomed": "concept_code",
               "aurum": "MedCodeId", "products": "prodcode", "dmd": "dmdcode",
               "icd": "ICD10 CODE", "opcs": "code"}


def strip_cr(s):
    return re.sub(r"\r+\Z", "", s)


def blank(s):
    return re.search(r"[^ \t\n\r\f\v]", s) is None


def split(text, path):
    if path.lower().endswith(".csv"):
        return next(csv.reader([text])) if text != "" else [""]
    return text.split("\t")


def files_by_path(lines):
    """{list_path: {line_no: line}} from (list_path, line_no, line) tuples."""
    out = defaultdict(dict)
    for p, n, l in lines:
        out[p][n] = l
    return out


def hidden_folder(path, skip_top=True):
    segs = path.split("/")[:-1]
    if skip_top:
        segs = segs[1:]
    return any(s.startswith(".") or s.startswith("_") for s in segs)


def chosen(files, top, ext):
    return {p: f for p, f in files.items()
            if p.startswith(top + "/") and p.split("/")[-1].endswith(ext) and not hidden_folder(p)}


def header(path, f):
    if 0 not in f:
        return None
    return split(re.sub("^\ufeff", "", strip_cr(f[0])), path)


def rows(path, f, columns):
    """[(line_no, {col: value or None})] for non-blank data lines."""
    h = header(path, f)
    out = []
    for n in sorted(k for k in f if k > 0):
        text = strip_cr(f[n])
        if blank(text):
            continue
        vals = split(text, path)
        rec = {}
        for c in columns:
            v = None
            if h is not None and c in h:
                i = h.index(c)
                v = vals[i] if i < len(vals) else None
            rec[c] = v if v != "" else None
        out.append((n, rec, vals, h))
    return out


def parse(files, top, ext, columns):
    out = {}
    for p, f in chosen(files, top, ext).items():
        out[p] = rows(p, f, columns)
    return out
