"""Read codelist files stored as lines (``list_path``, ``line_no``, ``line``).

A list tree is a folder tree of small delimited files; the top folder names
the layout. Every file of every folder lives in one ``list_lines`` table, so
parsing is one scan, one filter on the path and one join of data lines to
their file's header. The header side is small; adaptive execution broadcasts
it when its measured size allows and otherwise runs a sort-merge join. One
list may hold a large share of all lines, so its lines are dealt out to
several tasks for that join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeloom.functions.text import (
    empty_to_null, field_at, is_blank, path_folder, path_name, split_fields,
    strip_bom, strip_cr)
from codeloom.layouts import CODE_COLUMN_BY_TOP

LINE_RUN = 1000   # consecutive lines of a list that stay together when lines meet their header
LINE_SHARES = 32  # shares over which the runs of a long list are dealt out


def _segments(path: Column) -> Column:
    return F.split(path, "/", -1)


def _inner_folders(path: Column) -> Column:
    """Folder segments between the top folder and the file name."""
    segs = _segments(path)
    return F.slice(segs, 2, F.greatest(F.size(segs) - 2, F.lit(0)))


def _hidden(segment: Column) -> Column:
    return segment.startswith(".") | segment.startswith("_")


def path_filter(path: Column, top: str | None, extension: str | None = None, *,
                exclude_suffixes: Sequence[str] = (),
                hide_folders: bool = True, hide_files: bool = False,
                skip_top_files: bool = False,
                exclude_extensions: Sequence[str] = ()) -> Column:
    """Predicate choosing the list files of one top folder.

    ``top``: first path segment (None for every folder). ``extension``: the
    name must end with it. Folders below the top that start with '.' or '_'
    are pruned (``hide_folders``); ``hide_files`` prunes such file names too.
    ``exclude_suffixes`` drops earlier outputs such as ``_extra.txt``.
    ``skip_top_files`` drops files lying directly in the top folder.
    """
    cond = F.lit(True)
    if top is not None:
        cond = cond & path.startswith(top + "/")
    name = path_name(path)
    if extension:
        cond = cond & name.endswith(extension)
    for suffix in exclude_suffixes:
        cond = cond & ~name.endswith(suffix)
    for ext in exclude_extensions:
        cond = cond & ~F.lower(name).endswith(ext)
    if hide_folders:
        cond = cond & ~F.exists(_inner_folders(path), _hidden)
    if hide_files:
        cond = cond & ~_hidden(name)
    if skip_top_files:
        cond = cond & (F.size(_segments(path)) > 2)
    return cond


def select_files(lines: DataFrame, top: str | None, extension: str | None = None,
                 **options) -> DataFrame:
    """Lines of the files chosen by :func:`path_filter`."""
    return lines.where(path_filter(F.col("list_path"), top, extension, **options))


def manifest(files: DataFrame) -> DataFrame:
    """One row per list file (header-only files included): list_path, folder, list_name."""
    return (files.select("list_path").distinct()
            .withColumn("folder", path_folder(F.col("list_path")))
            .withColumn("list_name", path_name(F.col("list_path"))))


def file_format(path: Column) -> Column:
    """'csv' for names ending '.csv', else 'tsv'."""
    return F.when(F.lower(path).endswith(".csv"), F.lit("csv")).otherwise(F.lit("tsv"))


def headers(files: DataFrame, fmt: str | Column = "tsv") -> DataFrame:
    """Header fields of each file: list_path, header (array of names).

    The header is line 0 with a leading byte order mark and trailing
    carriage returns removed.
    """
    fmt_col = file_format(F.col("list_path")) if fmt == "auto" else fmt
    text = strip_bom(strip_cr(F.col("line")))
    return (files.where(F.col("line_no") == 0)
            .select("list_path", split_fields(text, fmt_col).alias("header")))


def data_lines(files: DataFrame) -> DataFrame:
    """Non-blank lines after the header, trailing carriage returns removed: list_path, line_no, text."""
    text = strip_cr(F.col("line"))
    return (files.where(F.col("line_no") > 0)
            .select("list_path", "line_no", text.alias("text"))
            .where(~is_blank(F.col("text"))))


def join_headers(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows of lists (``list_path``, ``line_no``) with the columns of their file's row in ``headers``, null without one.

    Runs of lines are dealt out over ``LINE_SHARES`` shares, each with its
    own copy of the header, so a very long list doesn't end up in one task.
    """
    share = F.pmod(F.floor(F.col("line_no") / LINE_RUN), F.lit(LINE_SHARES)).cast("int")
    copies = headers.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(LINE_SHARES - 1))))
    return rows.withColumn("_share", share).join(copies, ["list_path", "_share"], "left").drop("_share")


def bind_by_header(files: DataFrame, columns: Sequence[str],
                   fmt: str | Column = "tsv", aliases: Sequence[str] | None = None,
                   keep_fields: bool = False) -> DataFrame:
    """Parse data lines, finding each wanted column by its file's own header.

    Returns list_path, line_no and one string column per name in
    ``columns`` (renamed to ``aliases``); an empty or missing field is null
    and values are otherwise verbatim. Binding per file means reordered
    headers never swap columns. Lines of a file without line 0 keep null
    fields.
    """
    aliases = list(aliases or columns)
    fmt_col = file_format(F.col("list_path")) if fmt == "auto" else fmt
    positions = headers(files, fmt).select(
        "list_path",
        F.size("header").alias("header_width"),
        *[F.array_position("header", F.lit(c)).cast("int").alias(f"_pos{i}")
          for i, c in enumerate(columns)])
    joined = join_headers(data_lines(files), positions).withColumn("fields", split_fields(F.col("text"), fmt_col))
    out = [F.col("list_path"), F.col("line_no")]
    out += [empty_to_null(field_at(F.col("fields"), F.col(f"_pos{i}"))).alias(a)
            for i, a in enumerate(aliases)]
    if keep_fields:
        out += [F.col("text"), F.col("fields"), F.col("header_width")]
    return joined.select(*out)


def bind_by_position(files: DataFrame, positions: Sequence[int],
                     aliases: Sequence[str], fmt: str | Column = "tsv",
                     empty_as: str | None = None) -> DataFrame:
    """Parse data lines taking fields by 0-based position; header skipped.

    Missing and empty fields become null, or ``empty_as`` when given.
    """
    fmt_col = file_format(F.col("list_path")) if fmt == "auto" else fmt
    rows = data_lines(files).select(
        "list_path", "line_no", split_fields(F.col("text"), fmt_col).alias("fields"))
    cols = []
    for pos, alias in zip(positions, aliases):
        value = empty_to_null(F.get(F.col("fields"), pos))
        if empty_as is not None:
            value = F.coalesce(value, F.lit(empty_as))
        cols.append(value.alias(alias))
    return rows.select("list_path", "line_no", *cols)


def code_column_position(header: Column, top: Column) -> Column:
    """1-based position of the top folder's code column in a header (0 if absent)."""
    expr = F.lit(0)
    for folder, column in CODE_COLUMN_BY_TOP.items():
        expr = F.when(top == folder, F.array_position(header, F.lit(column))).otherwise(expr)
    return expr.cast("int")


def top_folder(path: Column) -> Column:
    return F.substring_index(path, "/", 1)
