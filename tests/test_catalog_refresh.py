"""Catalog refreshes against plain Python, reruns included."""

import pytest
from conftest import make_lines, rows, scale_dir

import brute as B
from codeloom.plans import catalog_refresh
from codeloom.sources.tables import read_table


def walk(paths):
    """Folders and files of a tree in depth-first order: folders before their subfolders, own files last."""
    groups, lists = [], []

    def visit(folder):
        inside = [p for p in paths if p.startswith(folder)]
        for name in sorted({p[len(folder):].split("/")[0] for p in inside if "/" in p[len(folder):]}):
            groups.append(f"{folder}{name}")
            visit(f"{folder}{name}/")
        if folder:
            lists.extend(sorted(p for p in inside if "/" not in p[len(folder):]))

    visit("")
    return groups, lists


def tree(files, top, column):
    """{path: codes} of the catalogued lists."""
    found = {}
    for path, f in files.items():
        below = path.split("/")[1:]
        if path.startswith(top + "/") and len(below) > 1 and not any(s[:1] in (".", "_") for s in below) and not path.lower().endswith((".zip", ".rar", ".7z")):
            found["/".join(below)] = {r[column] for _, r, *_ in B.rows("x.txt", f, [column]) if r[column] is not None}
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_of_the_data_tables(spark, data_root, scale):
    d = scale_dir(data_root, scale)
    files = B.files_by_path(tuple(r) for r in read_table(spark, d, "list_lines").select("list_path", "line_no", "line").collect())
    old, new = tree(files, "aurum", "CleansedReadCode"), tree(files, "read", "readcode")
    (old_groups, old_lists), (new_groups, new_lists) = walk(old), walk(new)
    ids = []
    for before, after in ((old_groups, new_groups), (old_lists, new_lists)):
        order = before + [x for x in after if x not in set(before)]
        ids.append({x: i + 1 for i, x in enumerate(order)})
    want = [(p, "removed" if p not in new else "kept" if p in old else "added", ids[1][p], ids[0][p.rsplit("/", 1)[0]],
             len(new.get(p, set()) - old.get(p, set())), len(old.get(p, set()) - new.get(p, set()))) for p in {**old, **new}]
    assert rows(catalog_refresh.refresh_catalog(spark, d)) == rows(spark.createDataFrame(want, "p string, s string, l long, g long, a long, r long"))


def test_reruns_and_ids_of_removed_lists(spark, tmp_path):
    root = str(tmp_path)
    lines = lambda **lists: make_lines(spark, {f"read/{k.replace('_', '/')}.txt": ["readcode", *codes] for k, codes in lists.items()})
    catalog_refresh.store(catalog_refresh.catalog_of(lines(a_x="12", b_y="3", b_c_z="4"), "read", "readcode"), root)
    tables = lambda: [rows(getattr(catalog_refresh.stored_catalog(spark, root), t)) for t in ("groups", "lists", "codes", "issued")]
    refresh = lambda df: rows(catalog_refresh.refresh(df, root, "read", "readcode"))
    fewer, more = lines(a_x="2235"), lines(a_x="2235", a_b_n="7", b_y="3")
    assert refresh(fewer) == [("a/x.txt", "kept", 1, 1, 2, 1), ("b/c/z.txt", "removed", 2, 3, 0, 1), ("b/y.txt", "removed", 3, 2, 0, 1)]
    assert tables() == [[("a", 1, "a", None)], [("a/x.txt", 1, "x.txt", 1)], [(1, "2"), (1, "3"), (1, "5")], [(3, 3)]]
    assert refresh(more) == [("a/b/n.txt", "added", 4, 4, 1, 0), ("a/x.txt", "kept", 1, 1, 0, 0), ("b/y.txt", "added", 5, 5, 1, 0)]
    before = tables()
    assert [r[1:2] + r[4:] for r in refresh(more)] == [("kept", 0, 0)] * 3 and tables() == before
    assert ("a/b", 4, "b", 1) in before[0]
    assert refresh(lines(a_x="1").where("line_no < 0")) == [("a/b/n.txt", "removed", 4, 4, 0, 1), ("a/x.txt", "removed", 1, 1, 0, 3), ("b/y.txt", "removed", 5, 5, 0, 1)]
