"""Flatten drug-release XML documents held as text, one document per row.

Every child element of the root, or of one section, is a row, whatever its
tag. Leading zeros and white space stay as written and entities are decoded.
A malformed document fails the job, since its rows would be missing otherwise,
unless the caller skips such documents and reports them with
:func:`malformed_documents`. Documents are release part files, so one document
bounds the memory of one row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _parse(content: str) -> tuple[ElementTree.Element | None, str | None]:
    try:
        return ElementTree.fromstring(content), None
    except ElementTree.ParseError as error:
        return None, str(error)


def _name(element: ElementTree.Element) -> str:
    return element.tag.rsplit("}", 1)[-1]  # without its namespace


def flatten_rows(docs: DataFrame, fields: Sequence[str], section: str | None = None, *,
                 skip_malformed: bool = False, content: str = "content") -> DataFrame:
    """One row per child element of the root of ``docs(file_path, content)``, or of its ``section`` elements.

    Each of ``fields`` is a string column with the text of the child of that
    name; an absent or empty one gives ''. Null documents have no rows.
    """
    names = ["file_path", *fields]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, text in zip(*(column.to_pylist() for column in batch.columns)):
                root, fault = _parse(text)
                if fault and not skip_malformed:
                    raise ValueError(f"malformed document {path}: {fault}")
                if root is None:
                    continue
                parents = [root] if section is None else [child for child in root if _name(child) == section]
                found = [{_name(field): "".join(field.itertext()) for field in reversed(row)} for parent in parents for row in parent]
                yield pa.record_batch([pa.array([path] * len(found), pa.string()), *(pa.array([r.get(f, "") for r in found], pa.string()) for f in fields)], names=names)

    return docs.where(F.col(content).isNotNull()).select("file_path", content).mapInArrow(rows, ", ".join(f"`{n}` string" for n in names))


def malformed_documents(docs: DataFrame, content: str = "content") -> DataFrame:
    """``file_path`` and ``fault`` of each document that is no well-formed XML."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            faults = pa.array([_parse(text)[1] for text in batch.column(1).to_pylist()], pa.string())
            yield pa.record_batch([batch.column(0), faults], names=["file_path", "fault"]).filter(faults.is_valid())

    return docs.where(F.col(content).isNotNull()).select("file_path", content).mapInArrow(rows, "file_path string, fault string")
