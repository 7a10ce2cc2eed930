"""Draft codelists found by searching dictionary terms for the words of a category sheet.

A phrase is a set of words; a term contains it if it has all of them, in any
order. Each phrase is looked up by its rarest word only, so frequent words
such as "disease" do not bring terms together with phrases they can't hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.session import materialize
from codeloom.sources.tables import read_tables

WORD = r"[\p{L}\p{Nd}]+"


def words(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def phrases_in_terms(phrases: DataFrame, terms: DataFrame) -> DataFrame:
    """Join ``phrases`` (column ``phrase``) to the ``terms`` (column ``term``) that have all their words."""
    split = terms.withColumn("_words", F.array_distinct(words(F.col("term"))))
    by_word = split.withColumn("_word", F.explode("_words"))
    wanted = phrases.select("phrase").distinct().withColumn("_word", F.explode("phrase"))
    uses = by_word.join(wanted.select("_word").distinct(), "_word", "left_semi").groupBy("_word").agg(F.count("*").alias("_uses"))
    # A word that no term has is the rarest, and finds nothing.
    rarest = wanted.join(uses, "_word", "left").groupBy("phrase").agg(
        F.min(F.struct(F.coalesce("_uses", F.lit(0)).alias("uses"), "_word"))["_word"].alias("_word"))
    return (phrases.join(rarest, "phrase").join(by_word, "_word")
            .where(F.forall("phrase", lambda word: F.array_contains("_words", word))).drop("_word", "_words"))


def lists_from_terms_frames(sheet_rows: DataFrame, aurum: DataFrame, gold: DataFrame,
                            sheet: str = "deficit_categories_v3") -> DataFrame:
    """Per category, the rows of both dictionaries whose term has a phrase of its name or descriptions.

    ``phrases`` counts the phrases found in the term. ``known`` tells
    whether the category's own SNOMED concepts (c3) lead to the code already.
    """
    named = words(F.col("c0"))
    rows = materialize(sheet_rows.where((F.col("sheet_id") == sheet) & F.col("c0").isNotNull())
                       .select(F.array_join(named, " ").alias("category"), named.alias("name"), words(F.col("c1")).alias("about"), "c3")
                       .where("category <> ''"))
    phrases = (rows.select("category", F.explode(F.array("name", "about")).alias("phrase")).where(F.size("phrase") > 0)
               .select("category", F.array_sort(F.array_distinct("phrase")).alias("phrase")).distinct())
    terms = aurum.select(F.lit("aurum").alias("dictionary"), F.col("MedCodeId").alias("code"), F.col("Term").alias("term"), F.col("SnomedCTConceptId").alias("key")).unionByName(
        gold.select(F.lit("gold").alias("dictionary"), F.col("medcode").alias("code"), F.col("readterm").alias("term"), F.col("readcode").alias("key")))
    found = phrases_in_terms(phrases, terms).groupBy("category", "dictionary", "code", "term", "key").agg(F.count("*").alias("phrases"))

    concepts = rows.where(F.col("c3").isNotNull()).select("category", F.col("c3").alias("SnomedCTConceptId")).distinct()
    reads = concepts.join(aurum.select("SnomedCTConceptId", "CleansedReadCode"), "SnomedCTConceptId").select(
        "category", F.lit("gold").alias("dictionary"), F.col("CleansedReadCode").alias("key")).distinct()
    given = concepts.select("category", F.lit("aurum").alias("dictionary"), F.col("SnomedCTConceptId").alias("key")).unionByName(reads)
    return (found.join(given.withColumn("_given", F.lit(True)), ["category", "dictionary", "key"], "left")
            .select("category", "dictionary", "code", "term", "phrases", F.isnotnull("_given").alias("known")))


def lists_from_terms(spark: SparkSession, tables_dir: str, sheet: str = "deficit_categories_v3") -> DataFrame:
    """Draft lists for every category of a sheet, from the terms of both medical dictionaries."""
    return lists_from_terms_frames(*read_tables(spark, tables_dir, "sheet_rows", "aurum_medcode", "gold_medcode"), sheet)
