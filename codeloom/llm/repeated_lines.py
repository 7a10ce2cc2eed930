"""Delete passages of whole lines that an earlier document, or an earlier place, already has.

Texts are winnowed: every window of whole lines with ``words`` words selects
its smallest line hash, so texts that share a window share a selected line.
Only selected lines are counted at first, one row each. Around those that occur
at several places, windows are then compared by the hash of all their lines.

Every line starts a window, the fewest lines from there on with enough words,
and ends one, the fewest lines up to there. In a repeated passage, every line
lies in the window it starts or in the one that ends with the passage. So the
windows around shared lines extend a match both ways to the passage's first and
last line, whichever earlier text has them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.llm.stored import stored
from codeloom.session import materialize
from codeloom.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"


def drop_repeated_lines(docs: DataFrame, words: int = 50) -> DataFrame:
    """Delete repeated passages of at least ``words`` words from ``docs(doc_id, text, ...)``.

    Passages are runs of whole lines, equal but for white space around each
    line. The first occurrence by doc_id and line stays. Blank lines inside a
    passage go with it. Returns all columns of ``docs`` with the shortened
    text, and ``removed_lines`` in place of any column of that name. Null texts stay null, texts of repeated lines
    only become empty, and rows without doc_id are left as they are.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    selected = _windows(texts, words, lambda found: F.array_distinct(F.transform(found, lambda w: F.struct(w["print"], w["at"]))))
    shared = stored(selected.groupBy("print").agg(F.count("*").alias("places")).where("places > 1").select("print"))
    windows = materialize(_windows(texts, words, lambda found: found).drop("at").join(shared, "print", "left_semi"))
    first = materialize(windows.groupBy("print", "window").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line")).alias("first"))
                        .where("n > 1").drop("n"))
    spans = windows.join(first, ["print", "window"]).where(F.struct("doc_id", "line") > F.col("first"))
    name = "spans"
    while name in docs.columns:
        name += "_"
    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias(name))

    lines = F.split("text", "\n")
    gone = F.array_distinct(F.flatten(F.transform(name, lambda s: F.sequence(s["start"], s["stop"]))))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    shortened = F.transform(F.array(lines), lambda x: F.array_join(F.transform(left, lambda i: F.get(x, i)), "\n"))[0]
    return docs.join(spans, "doc_id", "left").select(
        *[(F.when(F.isnull(name), F.col("text")).otherwise(shortened).alias("text") if c == "text" else docs[c])
          for c in docs.columns if c != "removed_lines"],
        F.when(F.isnull(name), 0).otherwise(F.size(gone)).cast("long").alias("removed_lines"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every document without the passages that earlier documents have."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _windows(docs: DataFrame, words: int, take: Callable[[Column], Column]) -> DataFrame:
    """Rows that ``take`` makes of the windows of each text.

    A window has its smallest line hash (print) and that line (at), the hash
    of all its lines (window), and its place (line, start, stop).
    """
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE))).alias("hash"), i.alias("at"),
        F.regexp_count(line, F.lit(r"[^ \t-\r]+")).alias("words")))
    docs = docs.select("doc_id", F.filter(lines, lambda x: x["words"] > 0).alias("lines"))

    def sizes(rows: Column) -> Column:
        """For each line, the lines from there on until they have enough words; null if they never do."""
        return F.transform(rows, lambda _, i: F.aggregate(
            F.slice(rows, i + 1, words), F.struct(F.lit(0).alias("n"), F.lit(0).alias("words")),
            lambda s, x: F.when(s["words"] >= words, s).otherwise(
                F.struct((s["n"] + 1).alias("n"), (s["words"] + x["words"]).alias("words"))),
            lambda s: F.when(s["words"] >= words, s["n"])))

    def window(line: Column, size: Column) -> Column:
        return _with(F.slice("lines", line + 1, size), lambda x: F.struct(
            F.array_min(x["hash"]).alias("print"), (line + F.array_position(x["hash"], F.array_min(x["hash"]))).alias("at"),
            F.xxhash64(x["hash"]).alias("window"), line.alias("line"),
            F.get(x, F.lit(0))["at"].alias("start"), F.element_at(x, -1)["at"].alias("stop")))

    docs = docs.select("doc_id", "lines", sizes(F.col("lines")).alias("onward"), _with(F.reverse("lines"), sizes).alias("back"))
    started = F.transform("onward", lambda size, i: F.when(size.isNotNull(), window(i, size)))
    # A window that its first line starts as well is there already.
    ended = F.transform("back", lambda size, i: _with(F.size("lines") - i - size, lambda line: F.when(
        F.get("onward", line) != size, window(line, size))))
    windows = F.filter(F.concat(started, ended), lambda w: w.isNotNull())
    return docs.select("doc_id", F.explode(take(windows)).alias("w")).select("doc_id", "w.*")
