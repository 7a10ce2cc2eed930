"""Lines of real files, read in blocks of different sizes."""

import pytest
from pyspark.sql import functions as F

from codeloom.sources import list_folder
from codeloom.sources.list_folder import read_list_folder

FILES = {
    "read/a b+c/x%20.txt": "﻿readcode\tterm\r\nA\t\"t\"\r\n\r\n  B\n".encode(),
    "read/_old/é.txt": "no last line feed\nend".encode(),
    ".hidden/f.bak": b"\n\n\n",
    "top.txt": b"a\rb\n\xff\n",
    "empty.txt": b"",
    "long.txt": b"".join(b"%d %s\n" % (i, b"x" * (i % 50)) for i in range(500)),
}


@pytest.mark.parametrize("block", [7, 100, 1 << 20])
def test_all_files_by_block(spark, tmp_path, block):
    for name, data in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(data)
    want = {}
    for name, data in FILES.items():
        lines = data.decode("utf-8", "replace").split("\n")
        want |= {(name, i): line for i, line in enumerate(lines if lines[-1] else lines[:-1])}
    got = read_list_folder(spark, str(tmp_path), block=block).collect()
    assert len(got) == len(want) and {(r.list_path, r.line_no): r.line for r in got} == want
    part = read_list_folder(spark, f"file://{tmp_path}", "read", block).collect()
    assert {(r.list_path, r.line_no) for r in part} == {key for key in want if key[0].startswith("read/")}


def test_folder_without_files(spark, tmp_path):
    assert read_list_folder(spark, str(tmp_path)).count() == 0


def test_many_files_are_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(list_folder, "BLOCK_BYTES", 5 * list_folder.OPEN_BYTES)
    for i in range(40):
        (tmp_path / f"{i}.txt").write_text(f"code\n{i}\n")
    got = read_list_folder(spark, str(tmp_path), block=1 << 20).withColumn("task", F.spark_partition_id())
    files = [r.files for r in got.groupBy("task").agg(F.count_distinct("list_path").alias("files")).collect()]
    assert sum(files) == 40 and len(files) > 4 and max(files) < 20
