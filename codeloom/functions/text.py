"""Column expressions for raw list lines.

All of these stay inside the JVM (no Python UDF), so line parsing runs in
whole-stage generated code next to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a separating comma: a double-quoted field whose quotes
# are doubled inside, or a run of non-comma characters. A comma is put in
# front of the line so that every field, the first included, follows one.
# Text after a closing quote belongs to the field. Possessive quantifiers keep
# the match iterative, so that a field may have any length.
_CSV_FIELD = r',((?:"(?:[^"]++|"")*+")?[^,]*)'
_QUOTED = r'\A"((?:[^"]++|"")*+)"(.*+)\z'


def strip_cr(line: Column) -> Column:
    """Drop every trailing carriage return."""
    return F.rtrim(line, F.lit("\r"))


def strip_bom(line: Column) -> Column:
    """Drop a leading UTF-8 byte order mark."""
    return F.regexp_replace(line, r"\A\x{FEFF}", "")


def is_blank(line: Column) -> Column:
    """True when a line has no non-space character."""
    return ~line.rlike(r"\S")


def tsv_fields(line: Column) -> Column:
    """Split a line on tabs, keeping empty trailing fields."""
    return F.split(line, "\t", -1)


def csv_fields(line: Column) -> Column:
    """Split a line by CSV rules with double-quote quoting.

    A quoted part at the start of a field loses its quotes, and doubled quotes
    inside it become one; everything else is taken verbatim.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(raw, _unquote)


def _unquote(field: Column) -> Column:
    part = lambda i: F.regexp_extract(field, "(?s)" + _QUOTED, i)
    return F.when(field.rlike("(?s)" + _QUOTED), F.concat(F.replace(part(1), F.lit('""'), F.lit('"')), part(2))).otherwise(field)


def split_fields(line: Column, fmt: str | Column) -> Column:
    """Split by ``fmt``: 'tsv', 'csv', or a column holding one of them."""
    if isinstance(fmt, str):
        return csv_fields(line) if fmt == "csv" else tsv_fields(line)
    return F.when(fmt == F.lit("csv"), csv_fields(line)).otherwise(tsv_fields(line))


def field_at(fields: Column, position: Column) -> Column:
    """Field at a 1-based position; null when the position is 0 or past the end."""
    return F.when(position > 0, F.get(fields, position - 1))


def empty_to_null(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def path_folder(path: Column) -> Column:
    """Path without its last segment ('' for a bare name)."""
    return F.regexp_replace(path, r"/?[^/]*\z", "")


def path_name(path: Column) -> Column:
    """Last path segment."""
    return F.substring_index(path, "/", -1)
