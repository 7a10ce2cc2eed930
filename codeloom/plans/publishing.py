"""Publish the lists of every list-building job, with their links and reports, as one version of a folder.

All rows of all files are stored once, one job after the other, and are
counted and written from there. So the shuffle files of one job only are on
disk at a time. The manifest is stored beside the files, and
the version becomes current last (see :mod:`codeloom.sources.versions`): a
stopped run changes nothing, and a list that has lost its rows has no file in
the new version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.layouts import AURUM_MEDCODE, AURUM_PRODCODE, GOLD_MEDCODE
from codeloom.plans import aurum_lists, concept_lists, conditions, icd, list_audit, products, read_translation, sheets
from codeloom.session import checkpoint_root, store, without_shuffle_files
from codeloom.sources.list_tree import manifest
from codeloom.sources.tables import read_table
from codeloom.sources.versions import current_version, new_version, publish
from codeloom.sources.writers import derive_path, write_records

# Jobs that give a list_path and the columns of its output file.
MIRRORED = {
    "read_to_aurum": (read_translation.read_to_aurum, AURUM_MEDCODE),
    "snomed_to_gold": (concept_lists.snomed_to_gold, GOLD_MEDCODE),
    "enrich_readcodes": (concept_lists.enrich_readcodes, GOLD_MEDCODE),
    "products_by_id": (products.products_by_id, AURUM_PRODCODE),
    "products_by_id_or_name": (products.products_by_id_or_name, AURUM_PRODCODE),
    "products_by_hierarchy": (products.products_by_hierarchy, AURUM_PRODCODE),
    "icd_to_snomed": (icd.icd_to_snomed, AURUM_MEDCODE),
    "icd_to_read": (icd.icd_to_read, GOLD_MEDCODE),
    "suggest_extra_codes": (aurum_lists.suggest_extra_codes, AURUM_MEDCODE),
}
LINKS = {"icd_to_snomed": icd.icd_links_snomed, "icd_to_read": icd.icd_links_read}
REPORTS = {
    "read_to_aurum": read_translation.audit_read_mapping,
    "snomed_to_gold": concept_lists.snomed_to_gold_report,
    "products_by_id": products.products_by_id_report,
    "products_by_id_or_name": products.products_by_id_or_name_report,
    "products_by_hierarchy": products.products_by_hierarchy_report,
    "icd_lists": conditions.icd_extraction_report,
    "suggest_extra_codes": aurum_lists.extras_report,
    "lists_from_categories": sheets.category_report,
    "lists_from_outline": sheets.outline_report,
    "list_faults": list_audit.validate_list_files,
}


def _records(df: DataFrame, kind: str, job: str, list_: Column, path: Column, columns: list[str]) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), F.lit(job).alias("job"), list_.cast("string").alias("list"), path.alias("path"),
                     F.array(*map(F.lit, columns)).alias("header"), F.array(*[F.col(c).cast("string") for c in columns]).alias("fields"))


def list_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of every list and link file: kind, job, list, path, header and fields."""
    path = F.col("list_path")
    mirrored = derive_path(path, extension=".txt", drop_top=True)
    parts = [_records(job(spark, tables_dir), "list", name, path, mirrored, columns) for name, (job, columns) in MIRRORED.items()]
    for name, job in LINKS.items():
        links = job(spark, tables_dir)
        parts.append(_records(links, "link", name, path, mirrored, [c for c in links.columns if c != "list_path"]))
    categories, outline = sheets.lists_from_categories(spark, tables_dir), sheets.lists_from_outline(spark, tables_dir)
    parts.append(_records(categories, "list", "lists_from_categories", F.col("list_name"), F.col("list_name"), ["MedCodeId", "Term", "SnomedCTConceptId"]))
    parts.append(_records(outline, "list", "lists_from_outline", F.col("row_no"), F.concat_ws("/", "folder", "file"), ["prodcode", "dmdcode", "productname"]))
    parts.append(_records(list_audit.quarantine_bad_lines(spark, tables_dir), "bad_lines", "quarantine_bad_lines", path, path, ["line_no", "reason", "line"]))
    return _stored(parts)


def report_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the report of each job, a file each, and of an empty record that makes the file exist."""
    reports = {name: job(spark, tables_dir) for name, job in REPORTS.items()}
    files = manifest(concept_lists.concept_files(read_table(spark, tables_dir, "list_lines"), "read_concepts")).select("list_path")
    sizes = concept_lists.enrich_readcodes(spark, tables_dir).groupBy("list_path").agg(F.count("*").alias("converted"))
    reports["enrich_readcodes"] = files.join(sizes, "list_path", "left").fillna(0)
    parts = []
    for name, report in reports.items():
        rows = _records(report, "report", name, F.lit(None), F.lit(f"{name}.tsv"), report.columns)
        empty = spark.range(1).select("*", *[F.lit(None).alias(c) for c in report.columns])
        parts += [rows, _records(empty, "report", name, F.lit(None), F.lit(f"{name}.tsv"), report.columns).withColumn("fields", F.lit(None).cast("array<string>"))]
    return _stored(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _stored(parts: list[DataFrame]) -> DataFrame:
    """Union of parts that are computed and stored one at a time."""
    return _union([store(part) for part in parts])


def _plain_name() -> Column:
    return F.concat_ws("/", "kind", "job", "path")


def name_files(records: DataFrame) -> DataFrame:
    """Add ``target``: ``<kind>/<job>/<path>``, unique even where case doesn't count.

    Lists whose paths would clash all take a digest of the list into their
    file name, so a name doesn't depend on the order of lists.
    """
    files = records.groupBy("kind", "job", "list", "path").agg(F.count("fields").alias("rows"))
    whole = _plain_name()
    clash = files.groupBy(F.lower(whole).alias("folded")).agg(F.count("*").alias("files")).where("files > 1")
    digest = F.concat(F.lit("~"), F.left(F.sha2(F.concat_ws("\n", "kind", "job", "list"), 256), F.lit(12)))
    named = F.regexp_replace(whole, r"(\.[^./]*)?\z", "")
    extension = F.regexp_extract(whole, r"(\.[^./]*)\z", 1)
    return files.withColumn("folded", F.lower(whole)).join(clash.select("folded", "files"), "folded", "left").select(
        "kind", "job", "list", "path", "rows", F.when(F.isnull("files"), whole).otherwise(F.concat(named, digest, extension)).alias("target"))


def publish_tables(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Write all lists, links, reports and faults as a new version below ``root``; returns its manifest.

    The manifest has kind, job, list, rows and file_path, relative to the
    version's folder ``files``.
    """
    folder = new_version(root)
    with without_shuffle_files(spark):
        records = list_records(spark, tables_dir).unionByName(report_records(spark, tables_dir))
        name_files(records).withColumnRenamed("target", "file_path").write.parquet(f"{folder}/manifest")
        named = spark.read.parquet(f"{folder}/manifest")
        # Few files have other names than their plain ones, so the records need no shuffle to find theirs.
        renamed = store(named.where(F.col("file_path") != _plain_name()).select("kind", "job", "list", "path", "file_path"))
        for job in sorted(r.job for r in named.select("job").distinct().collect()):
            rows = records.where(F.col("job") == job).withColumn("plain", _plain_name())
            same = [F.col(f"r.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ("kind", "job", "list", "path")]
            target = F.coalesce("m.file_path", "r.plain").alias("target")
            write_records(rows.alias("r").join(renamed.alias("m"), same, "left").select(target, "r.header", "r.fields"), f"{folder}/files")
    publish(spark, folder)
    return named.select("kind", "job", "list", "rows", "file_path")


def published_files(spark: SparkSession, root: str) -> tuple[str, DataFrame] | None:
    """Folder and manifest of the files that are current below ``root``, or None before the first run."""
    folder = current_version(spark, root)
    return folder and (f"{folder}/files", spark.read.parquet(f"{folder}/manifest").select("kind", "job", "list", "rows", "file_path"))


def publish_lists(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish everything and return one row per written list: job, list, rows and file_path."""
    files = publish_tables(spark, tables_dir, root or f"{checkpoint_root(spark)}/published-{uuid.uuid4().hex}")
    return files.where("kind = 'list'").select("job", "list", "rows", "file_path")
