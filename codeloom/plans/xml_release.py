"""Drug release documents flattened into tables, and product lists per ingredient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.sources import xml_release
from codeloom.sources.tables import read_table
from codeloom.sources.xml_release import flatten_rows

# Fields of each release row type, in document order.
AMP_FIELDS = ["APID", "VPID", "NM", "DESC", "SUPPCD", "INVALID"]
VMP_FIELDS = ["VPID", "VTMID", "NM", "BASISCD"]
VPI_FIELDS = ["VPID", "ISID", "STRNT_NMRTR_VAL"]
INGREDIENTS = "VIRTUAL_PRODUCT_INGREDIENT"


def _docs(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return _of_kind(read_table(spark, tables_dir, "xml_files"), kind)


def _of_kind(docs: DataFrame, kind: str) -> DataFrame:
    return docs.where(F.col("file_path").contains(f"/{kind}/"))


def flatten_amp_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per actual product element of the AMP documents."""
    return flatten_rows(_docs(spark, tables_dir, "amp"), AMP_FIELDS)


def flatten_vmp_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per virtual product element of the VMPS section of the VMP documents."""
    return flatten_rows(_docs(spark, tables_dir, "vmp"), VMP_FIELDS, section="VMPS")


def flatten_vpi_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ingredient element of the VIRTUAL_PRODUCT_INGREDIENT section."""
    return flatten_rows(_docs(spark, tables_dir, "vmp"), VPI_FIELDS, section=INGREDIENTS)


def malformed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release documents that are no well-formed XML, with the parser's message."""
    return xml_release.malformed_documents(read_table(spark, tables_dir, "xml_files"))


def ingredient_products(docs: DataFrame, gold: DataFrame, aurum: DataFrame) -> DataFrame:
    """GOLD and Aurum products of each ingredient: ISID, dictionary, code, name.

    An ingredient's dm+d ids are its virtual products and their actual
    products; a product with several ingredients is in the list of each.
    Malformed documents are left out, to be reported by
    :func:`malformed_documents`.
    """
    virtual = (flatten_rows(_of_kind(docs, "vmp"), ["VPID", "ISID"], section=INGREDIENTS, skip_malformed=True)
               .where("VPID <> '' AND ISID <> ''").select("ISID", "VPID").distinct())
    actual = (flatten_rows(_of_kind(docs, "amp"), ["APID", "VPID"], skip_malformed=True)
              .where("APID <> '' AND VPID <> ''").select("APID", "VPID").distinct())
    ids = (virtual.withColumnRenamed("VPID", "dmd").unionByName(virtual.join(actual, "VPID").select("ISID", F.col("APID").alias("dmd"))).distinct())
    products = gold.select(F.lit("gold").alias("dictionary"), F.col("dmdcode").alias("dmd"), F.col("prodcode").alias("code"), F.col("productname").alias("name"))
    products = products.unionByName(aurum.select(F.lit("aurum").alias("dictionary"), F.col("dmdid").alias("dmd"), F.col("ProdCodeId").alias("code"), F.col("ProductName").alias("name")))
    return ids.join(products, "dmd").select("ISID", "dictionary", "code", "name").distinct()


def ingredient_product_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A product list per drug ingredient and product dictionary."""
    return ingredient_products(*(read_table(spark, tables_dir, t) for t in ("xml_files", "gold_prodcode", "aurum_prodcode")))
