"""Read codelists translated to Aurum medical codes, with audit reports.

Read lists are the ``read/`` files ending '.txt' (folders starting '.' or
'_' pruned), tab-separated, with the code in the ``readcode`` column found
by each file's own header. A list row matches every Aurum dictionary row
whose CleansedReadCode equals its code exactly (case and spaces count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeloom.layouts import AURUM_MEDCODE
from codeloom.operators.lookup import code_occurrences, exclude_codes as anti_join_codes
from codeloom.operators.lookup import key_fanout, lookup
from codeloom.operators.reports import conversion_report, joined_sorted
from codeloom.session import materialize
from codeloom.sources.list_tree import bind_by_header, manifest, select_files
from codeloom.sources.tables import read_table

READ_COLUMNS = ["readcode", "readterm", "medcode"]


def read_list_files(lines: DataFrame) -> DataFrame:
    return select_files(lines, "read", ".txt")


def read_rows(lines: DataFrame) -> DataFrame:
    """One row per data line: list_path, line_no, readcode, readterm, medcode."""
    return bind_by_header(read_list_files(lines), READ_COLUMNS, "tsv")


def read_codes(lines: DataFrame) -> DataFrame:
    """Distinct non-null Read codes per list: list_path, readcode, occurrences, first_line."""
    return code_occurrences(read_rows(lines), "readcode")


def aurum_fanout(aurum: DataFrame) -> DataFrame:
    """Aurum rows per Read code: readcode, targets."""
    return key_fanout(aurum, "CleansedReadCode").withColumnRenamed("CleansedReadCode", "readcode")


def coded_read_lists(lines: DataFrame, aurum: DataFrame) -> DataFrame:
    """Per-list distinct codes with their Aurum fan-out (null when unmatched)."""
    return read_codes(lines).join(aurum_fanout(aurum), "readcode", "left")


def translate_frames(lines: DataFrame, aurum: DataFrame) -> DataFrame:
    """list_path plus the eight Aurum columns, one row per (list, matched Aurum row)."""
    return lookup(read_codes(lines), aurum, "readcode", "CleansedReadCode",
                  dict_columns=AURUM_MEDCODE)


def report_frames(lines: DataFrame, aurum: DataFrame) -> DataFrame:
    files = read_list_files(lines)
    return conversion_report(manifest(files), coded_read_lists(lines, aurum), "readcode")


def _load(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "list_lines"), read_table(spark, tables_dir, "aurum_medcode")


def read_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Read list parsed into one table, columns bound by each file's header."""
    return read_rows(read_table(spark, tables_dir, "list_lines"))


def read_to_aurum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read lists translated to Aurum medical rows."""
    return translate_frames(*_load(spark, tables_dir))


def audit_read_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-list report: counts, missing and duplicated Read codes."""
    return report_frames(*_load(spark, tables_dir))


def conversion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input rows and translated rows per Read list."""
    return audit_read_mapping(spark, tables_dir).select(
        "list_path", "original_count", "converted", "not_converted")


def sorted_conversion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conversion report ordered by list name, then path."""
    return (audit_read_mapping(spark, tables_dir)
            .select("list_path", "list_name", "converted", "not_converted",
                    "missing_codes", "duplicated_codes")
            .orderBy("list_name", "list_path"))


def missing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct codes per list with no Aurum row, with their occurrences."""
    lines, aurum = _load(spark, tables_dir)
    codes = read_codes(lines)
    known = aurum_fanout(aurum).select("readcode")
    return codes.join(known, "readcode", "left_anti").select("list_path", "readcode", "occurrences")


def ambiguous_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes per list matching two or more Aurum rows, with those MedCodeIds."""
    lines, aurum = _load(spark, tables_dir)
    targets = (aurum.where(F.col("CleansedReadCode").isNotNull())
               .groupBy(F.col("CleansedReadCode").alias("readcode"))
               .agg(F.count(F.lit(1)).alias("target_count"),
                    joined_sorted(F.col("MedCodeId"), ";").alias("medcodes"))
               .where(F.col("target_count") >= 2))
    return (read_codes(lines).join(targets, "readcode", "inner")
            .select("list_path", "readcode", "target_count", "medcodes"))


def dedupe_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each list's distinct codes with first line and repeat count."""
    codes = read_codes(read_table(spark, tables_dir, "list_lines"))
    return codes.select("list_path", "readcode", "first_line", "occurrences")


def code_usage_across_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Read code: lists using it, rows holding it, Aurum rows it maps to."""
    lines, aurum = _load(spark, tables_dir)
    usage = read_codes(lines).groupBy("readcode").agg(
        F.count(F.lit(1)).alias("lists"), F.sum("occurrences").alias("rows"))
    return (usage.join(aurum_fanout(aurum), "readcode", "left")
            .select("readcode", F.col("lists").cast("bigint"), F.col("rows").cast("bigint"),
                    F.coalesce("targets", F.lit(0)).cast("bigint").alias("aurum_targets")))


def top_unmapped_read_codes(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k unmapped Read codes found in most lists, ranked."""
    lines, aurum = _load(spark, tables_dir)
    unmapped = read_codes(lines).join(aurum_fanout(aurum).select("readcode"), "readcode", "left_anti")
    counted = unmapped.groupBy("readcode").agg(F.count(F.lit(1)).alias("lists"))
    top = counted.orderBy(F.desc("lists"), F.asc("readcode")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("lists"), F.asc("readcode")))
    return top.select(rank.cast("int").alias("rank"), "readcode", "lists")


def folder_conversion_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion counts summed over every ancestor folder of each list ('' for all)."""
    report = audit_read_mapping(spark, tables_dir)
    segs = F.split(F.col("list_path"), "/", -1)
    depth = F.size(segs) - 1
    prefixes = F.transform(
        F.sequence(F.lit(0), depth),
        lambda n: F.array_join(F.slice(segs, 1, n), "/"))
    return (report.select(F.explode(prefixes).alias("folder"), "original_count", "converted")
            .groupBy("folder")
            .agg(F.count(F.lit(1)).alias("lists"),
                 F.sum("original_count").cast("bigint").alias("original_count"),
                 F.sum("converted").cast("bigint").alias("converted")))


def read_lists_to_snomed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Read list as the set of SNOMED concepts its codes reach."""
    lines, aurum = _load(spark, tables_dir)
    pairs = (aurum.where(F.col("CleansedReadCode").isNotNull() & F.col("SnomedCTConceptId").isNotNull())
             .select(F.col("CleansedReadCode").alias("readcode"),
                     F.col("SnomedCTConceptId").alias("snomed_concept")).distinct())
    return (read_codes(lines).join(pairs, "readcode", "inner")
            .groupBy("list_path", "snomed_concept")
            .agg(F.count(F.lit(1)).alias("read_codes")))


def exclude_codes(spark: SparkSession, tables_dir: str, exclusion_path: str | None = None) -> DataFrame:
    """Read list rows whose code is not in the exclusion list (default: the first list by path)."""
    rows = read_rows(read_table(spark, tables_dir, "list_lines"))
    if exclusion_path is None:
        files = read_list_files(read_table(spark, tables_dir, "list_lines"))
        chosen = files.agg(F.min("list_path").alias("_p"))
    else:
        chosen = rows.sparkSession.createDataFrame([(exclusion_path,)], "_p string")
    excluded = rows.join(chosen, rows["list_path"] == chosen["_p"], "inner").select("readcode")
    return anti_join_codes(rows, excluded, "readcode").select("list_path", "line_no", "readcode")


def identical_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lists whose code set equals another list's, grouped under the smallest path.

    Sets are compared through an order-free fingerprint (size and two sums
    of 64-bit hashes of the distinct codes), then each member is checked
    exactly against its group's first list, code by code.
    """
    codes = materialize(read_codes(read_table(spark, tables_dir, "list_lines")).select("list_path", "readcode"))
    wide = "decimal(38,0)"
    prints = codes.groupBy("list_path").agg(
        F.count(F.lit(1)).alias("codes"),
        F.sum(F.xxhash64("readcode").cast(wide)).alias("_h1"),
        F.sum(F.xxhash64("readcode", F.lit("salt")).cast(wide)).alias("_h2"))
    groups = (prints.groupBy("codes", "_h1", "_h2")
              .agg(F.min("list_path").alias("group_key"), F.count(F.lit(1)).alias("_members"))
              .where(F.col("_members") >= 2))
    members = prints.join(groups, ["codes", "_h1", "_h2"], "inner").select("list_path", "group_key", "codes")
    key_codes = codes.select(F.col("list_path").alias("group_key"), "readcode")
    shared = (codes.join(members, "list_path", "inner")
              .join(key_codes, ["group_key", "readcode"], "inner")
              .groupBy("list_path").agg(F.count(F.lit(1)).alias("_shared")))
    return (members.join(shared, "list_path", "inner")
            .where(F.col("_shared") == F.col("codes"))
            .select("list_path", "group_key", F.col("codes").cast("bigint")))


def similar_lists(spark: SparkSession, tables_dir: str, threshold: float = 0.5,
                  min_codes: int = 5) -> DataFrame:
    """Pairs of Read lists with highly overlapping code sets (exact Jaccard of
    MinHash candidates); lists with fewer than ``min_codes`` codes are ignored."""
    from codeloom.operators.similarity import similar_sets
    members = materialize(read_rows(read_table(spark, tables_dir, "list_lines"))
                          .where(F.col("readcode").isNotNull())
                          .select(F.col("list_path").alias("set_id"), F.col("readcode").alias("item")))
    return similar_sets(members, threshold, min_size=min_codes).select(
        F.col("a").alias("list_a"), F.col("b").alias("list_b"), "jaccard")
