"""Keep documents whose text statistics are ordinary for their language and source.

Fixed rules remove very short and very repetitive texts. All other limits
adapt: each language and source gets mergeable quantile sketches of the text
statistics, and a text far outside the middle half of its group is dropped.
Each group's sketch is mixed with that of its language, and the language's with
that of all documents, so the fewer documents a group has, the less its own count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.session import materialize
from codeloom.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
WINDOW = 8
PRIOR_DOCUMENTS = 100  # documents that the wider group around a group counts as when its limits are set
POINTS = 32            # quantiles that stand for a sketch where sketches are mixed
SPREADS = 4            # quartile ranges beyond the quartiles at which a text is out of the ordinary
# Statistics, and how far from the median a text may be however even its group is.
STATISTICS = {"symbol_share": 0.05, "word_length": 2.0, "repeated_share": 0.2, "duplicate_line_share": 0.3}


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for ``docs(doc_id, text, lang, source)``.

    Words are runs of characters other than ASCII white space; null texts have
    none. ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words in runs of eight words that occur twice or
    more. ``base_failed`` marks texts under 20 words or with over 30 % of such
    words. ``kept`` needs every statistic to lie within the adaptive limits of
    the document's language and source; null groups are groups of their own.
    """
    texts = materialize(text_statistics(docs))
    limits = adaptive_limits(texts).withColumnsRenamed({"lang": "group_lang", "source": "group_source"})
    judged = texts.join(limits, F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source")), "left")
    ordinary = F.lit(True)
    for name in STATISTICS:  # groups without limits have only documents that fail the fixed rules
        ordinary = ordinary & F.coalesce(F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ordinary).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts and shares by which texts are judged, one row per document."""
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counted = _with(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    by_line = _with(lines, lambda x: F.struct(F.size(x).alias("lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("copies")))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))
    counts = docs.select("doc_id", "lang", "source",
                         counted.alias("words"), by_line.alias("lines"), symbols.cast("long").alias("n_symbols"))
    n_words, repeated = F.col("words.n_words"), F.col("words.n_repeat_words")
    return counts.select(
        "doc_id", "lang", "source", "words.*", "n_symbols", F.col("lines.copies").cast("long").alias("n_dup_lines"),
        ((n_words < 20) | (100 * repeated > 30 * n_words)).alias("base_failed"),
        F.try_divide("n_symbols", "words.word_chars").alias("symbol_share"),
        F.try_divide("words.word_chars", n_words).alias("word_length"),
        F.try_divide(repeated, n_words).alias("repeated_share"),
        F.try_divide("lines.copies", "lines.lines").alias("duplicate_line_share"))


def adaptive_limits(texts: DataFrame) -> DataFrame:
    """Limits of each statistic per language and source, from the documents that pass the fixed rules."""
    names = list(STATISTICS)
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    points = [F.kll_sketch_get_quantile_double(n, ranks).alias(n) for n in names]
    merge = [F.kll_merge_agg_double(n).alias(n) for n in names]
    groups = materialize(texts.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(n).alias(n) for n in names]))
    overall = groups.agg(F.sum("n").alias("n"), *merge).where("n > 0").select(*points).first()
    overall = overall.asDict() if overall else {n: [] for n in names}

    own_share = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)
    languages = groups.groupBy("lang").agg(F.sum("n").alias("n"), *merge).select(F.col("lang").alias("language"), "n", *points)
    languages = (languages.withColumn("own", _weighted(names, PRIOR_DOCUMENTS * own_share))
                 .withColumns({n: F.lit(overall[n]).cast("array<double>") for n in names})
                 .select("language", F.concat("own", _weighted(names, PRIOR_DOCUMENTS * (1 - own_share))).alias("wider")))
    own = groups.select("lang", "source", "n", *points).select("lang", "source", _weighted(names, F.col("n")).alias("own"))
    mixed = own.join(languages, F.col("lang").eqNullSafe(F.col("language"))).select(
        "lang", "source", F.explode(F.concat("own", "wider")).alias("point"))
    quartiles = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    return mixed.groupBy("lang", "source").agg(*[
        F.percentile(f"point.{n}", quartiles, F.col("point.weight")).alias(n) for n in names]).select("lang", "source", *_limits(names))


def _weighted(names: list[str], weight: Column) -> Column:
    """The points in the arrays ``names``, each with a whole-number weight."""
    return F.transform(F.arrays_zip(*names), lambda point: F.struct(
        F.ceil(100 * weight).cast("long").alias("weight"), *[point[n].alias(n) for n in names]))


def _limits(names: list[str]) -> list[Column]:
    """Low and high limit of each statistic from its quartiles."""
    out = []
    for name in names:
        low, middle, high = (F.col(name)[i] for i in range(3))
        slack = F.lit(STATISTICS[name])
        out += [F.least(low - SPREADS * (high - low), middle - slack).alias(f"{name}_low"),
                F.greatest(high + SPREADS * (high - low), middle + slack).alias(f"{name}_high")]
    return out


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words inside runs of WINDOW words that occur more than once."""
    none = F.lit(0).cast("long")

    def covered(runs: Column) -> Column:
        ranked = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
        starts = _with(ranked, lambda r: F.array_sort(F.transform(
            F.filter(r, lambda x, i: F.get(r, i - 1)["run"].eqNullSafe(x["run"]) | F.get(r, i + 1)["run"].eqNullSafe(x["run"])), lambda x: x["at"])))
        return F.aggregate(
            starts, F.struct(none.alias("end"), none.alias("words")),
            lambda done, at: F.struct((at + WINDOW).cast("long").alias("end"),
                                      (done["words"] + at + WINDOW - F.greatest(done["end"], at)).cast("long").alias("words")),
            lambda done: done["words"])

    def doubled(runs: Column, length: int) -> Column:
        """Hashes of runs twice as long, from the hashes of all runs of ``length`` words."""
        return _with(runs, lambda r: F.zip_with(F.slice(r, 1, F.size(r) - length), F.slice(r, length + 1, F.size(r) - length),
                                                lambda a, b: F.xxhash64(a, b)))

    runs = F.transform(words, lambda w: F.xxhash64(w))
    for length in (1, 2, 4):  # WINDOW is 8
        runs = doubled(runs, length)
    repeated = _with(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(none))
    return F.when(F.size(words) > WINDOW, repeated).otherwise(none)
