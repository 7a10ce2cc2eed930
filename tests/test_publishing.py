"""Publishing of lists: file names, reruns and stopped runs on made-up records, and every job on the data tables."""

import csv
import os

import pytest
from conftest import rows

from codeloom.plans import publishing

RECORD = "kind string, job string, list string, path string, header array<string>, fields array<string>"


def _publish(spark, monkeypatch, root, lists, reports=()):
    monkeypatch.setattr(publishing, "list_records", lambda *_: spark.createDataFrame(lists, RECORD))
    monkeypatch.setattr(publishing, "report_records", lambda *_: spark.createDataFrame(list(reports), RECORD))
    return publishing.publish_lists(spark, "", root)


def _files(folder):
    found = {}
    for top, _, names in os.walk(folder):
        for name in names:
            if not name.endswith(".crc"):
                with open(os.path.join(top, name), newline="", encoding="utf-8") as f:
                    found[os.path.relpath(os.path.join(top, name), folder)] = list(csv.reader(f, delimiter="\t"))
    return found


def test_reruns_leave_no_stale_file(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "out")
    record = lambda name, *fields: ("list", "j", f"read/{name}", name, ["code", "term"], list(fields))
    empty_report = ("report", "j", None, "j.tsv", ["list_path", "n"], None)
    first = [record("a b/x.txt", "1", "one\ttwo"), record("a b/x.txt", "1", "one\ttwo"), record("a b/x.txt", "0", None), record("c/y.txt", "2", "é")]
    assert publishing.published_files(spark, root) is None
    got = _publish(spark, monkeypatch, root, first, [empty_report])
    assert rows(got) == [("j", "read/a b/x.txt", 3, "list/j/a b/x.txt"), ("j", "read/c/y.txt", 1, "list/j/c/y.txt")]
    folder, _ = publishing.published_files(spark, root)
    assert _files(folder) == {"list/j/a b/x.txt": [["code", "term"], ["0", ""], ["1", "one\ttwo"], ["1", "one\ttwo"]],
                              "list/j/c/y.txt": [["code", "term"], ["2", "é"]], "report/j/j.tsv": [["list_path", "n"]]}
    again = rows(_publish(spark, monkeypatch, root, first[:3]))
    assert again == rows(got)[:1]
    folder, _ = publishing.published_files(spark, root)
    assert list(_files(folder)) == ["list/j/a b/x.txt"]

    def stop(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(publishing, "write_records", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        _publish(spark, monkeypatch, root, first)
    assert publishing.published_files(spark, root)[0] == folder


def test_names_that_clash_are_told_apart(spark):
    lists = ["read/x.txt", "icd/X.csv", "read/y.txt"]
    named = publishing.name_files(spark.createDataFrame([("list", "j", p, p.split("/")[1].replace("csv", "txt"), [], []) for p in lists], RECORD))
    names = {r.list: r.target for r in named.collect()}
    assert names["read/y.txt"] == "list/j/y.txt" and len({n.lower() for n in names.values()}) == 3
    assert all(n.endswith(".txt") for n in names.values())


def test_one_job_is_written_at_a_time(spark, tmp_path, monkeypatch):
    setting, jobs, write = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", [], publishing.write_records
    before = spark.conf.get(setting, None)

    def watched(records, root):
        assert spark.conf.get(setting) == "true"
        jobs.append({r.target.split("/")[1] for r in records.collect()})
        write(records, root)
    monkeypatch.setattr(publishing, "write_records", watched)
    _publish(spark, monkeypatch, str(tmp_path), [("list", job, "read/x.txt", "x.txt", ["code"], ["1"]) for job in "abb"])
    assert jobs == [{"a"}, {"b"}] and spark.conf.get(setting, None) == before
