"""More jobs against plain-Python versions of their rules, on the data tables."""

import os
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import duckdb
import pytest

import brute as B
from conftest import scale_dir
from codeloom.plans import catalog, xml_release


def _key(t):
    return tuple((v is None, str(v)) for v in t)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request, data_root):
    return scale_dir(data_root, request.param)


def _q(d, sql):
    return duckdb.sql(re.sub(r"T\((\w+)\)", lambda m: f"read_parquet('{d}/{m.group(1)}.parquet')", sql)).fetchall()


def _files(d):
    return B.files_by_path(_q(d, "select list_path, line_no, line from T(list_lines)"))


def slug(c):
    return re.sub(r"/| / | - | ", "_", c).lower()


def pstrip(s):
    return s.strip()


def _outline(d):
    rows = sorted(_q(d, "select row_no, c0, c1, c2, c3, c4 from T(sheet_rows) where sheet_id = 'atc_outline_2021'"))
    l1 = l2 = None
    out = []
    for row_no, c0, c1, c2, c3, c4 in rows:
        if all(c is None for c in (c0, c1, c2, c3, c4)):
            continue
        if c0 is not None:
            l1, l2 = c0, None
        if c1 is not None or c2 is not None:
            l2 = (c1, c2)
        if c3 is not None:
            out.append((row_no, l1, l2[0] if l2 else None, l2[1] if l2 else None, c3, c4))
    return out


def _heading(t):
    return re.sub(r"-| - | |, ", "_", pstrip(t).replace("\n", "")).lower()


def test_xml(spark, d):
    want = defaultdict(list)
    for path, content in _q(d, "select file_path, content from T(xml_files)"):
        root = ET.fromstring(content)
        if "/amp/" in path:
            for el in root:
                want["amp"].append((path, *[(el.findtext(f) or "") for f in xml_release.AMP_FIELDS]))
        if "/vmp/" in path:
            for sec, fields, key in (("VMPS", xml_release.VMP_FIELDS, "vmp"),
                                     ("VIRTUAL_PRODUCT_INGREDIENT", xml_release.VPI_FIELDS, "vpi")):
                for s in root.findall(sec):
                    for el in s:
                        want[key].append((path, *[(el.findtext(f) or "") for f in fields]))
    assert _rows(xml_release.flatten_amp_xml(spark, d)) == sorted(want["amp"], key=_key)
    assert _rows(xml_release.flatten_vmp_rows(spark, d)) == sorted(want["vmp"], key=_key)
    assert _rows(xml_release.flatten_vpi_rows(spark, d)) == sorted(want["vpi"], key=_key)


def test_catalog(spark, d):
    paths = sorted({p for p, in _q(d, "select distinct list_path from T(list_lines)")})
    kept = [p for p in paths if p.startswith("opcs/") and p.count("/") >= 2
            and not any(s.startswith((".", "_")) for s in p.split("/")[1:])
            and not p.lower().endswith((".zip", ".rar", ".7z"))]
    tree = {}
    for p in kept:
        node = tree
        for s in p.split("/")[1:-1]:
            node = node.setdefault(s, {})
        node.setdefault(None, []).append(p.rsplit("/", 1)[1])
    groups = []

    def visit(node, name, father):
        gid = len(groups) + 1
        groups.append((gid, name, father))
        for child in sorted(k for k in node if k is not None):
            visit(node[child], child, gid)

    for top in sorted(k for k in tree if k is not None):
        visit(tree[top], top, None)
    # Lists are numbered with subfolder lists before a folder's own files.
    order = []

    def number(node, path):
        for child in sorted(k for k in node if k is not None):
            number(node[child], path + [child])
        for f in sorted(node.get(None, [])):
            order.append("/".join(["opcs"] + path + [f]))

    number(tree, [])
    # Folder path to group id, replaying the pre-order walk.
    folder_ids, counter = {}, [0]

    def ids(node, path):
        counter[0] += 1
        folder_ids["/".join(path)] = counter[0]
        for child in sorted(k for k in node if k is not None):
            ids(node[child], path + [child])

    for top in sorted(k for k in tree if k is not None):
        ids(tree[top], [top])
    want_lists = [(i + 1, p.rsplit("/", 1)[1], folder_ids["/".join(p.split("/")[1:-1])]) for i, p in enumerate(order)]
    assert _rows(catalog.catalog_groups(spark, d)) == sorted(groups, key=_key)
    assert _rows(catalog.catalog_lists(spark, d)) == sorted(want_lists, key=_key)


def _bfs(adj, start):
    seen, frontier, depth, out = set(), {start}, 0, {}
    while frontier:
        depth += 1
        nxt = set()
        for n in frontier:
            for m in adj.get(n, ()):
                if m not in seen:
                    seen.add(m)
                    out[m] = depth
                    nxt.add(m)
        frontier = nxt
    return out


def test_hierarchy(spark, d):
    from codeloom.plans import hierarchy
    concepts = {r[0]: r for r in _q(d, "select concept_id, concept_code, vocabulary_id from T(concept)")}
    snomed = {i for i, r in concepts.items() if r[2] == "SNOMED"}
    up, down = defaultdict(set), defaultdict(set)
    for a, b in _q(d, "select concept_id_1, concept_id_2 from T(concept_relationship) where relationship_id = 'Is a'"):
        if a in snomed and b in snomed:
            up[a].add(b)
            down[b].add(a)
    want = [(s, a, k) for s in up for a, k in _bfs(up, s).items()]
    assert _rows(hierarchy.snomed_ancestor_closure(spark, d)) == sorted(want, key=_key)
    by_code = defaultdict(set)
    for i in snomed:
        by_code[concepts[i][1]].add(i)
    expand = set()
    for lp, rs in B.parse(_files(d), "snomed", ".csv", ["concept_code"]).items():
        codes = {r[1]["concept_code"] for r in rs if r[1]["concept_code"] is not None}
        for c in codes:
            for i in by_code.get(c, ()):
                for n in _bfs(down, i):
                    if concepts[n][1] not in codes:
                        expand.add((lp, concepts[n][1]))
    assert _rows(hierarchy.expand_lists_by_descendants(spark, d)) == sorted(expand, key=_key)
