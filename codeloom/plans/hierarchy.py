"""The SNOMED is-a hierarchy: transitive closure and descendant expansion of lists.

Edges are 'Is a' relationships between SNOMED concepts; concept_id_1 is the
child and concept_id_2 the parent. Invalid concepts take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.operators.graph import closure
from codeloom.plans.concept_lists import concept_rows
from codeloom.sources.tables import read_table


def is_a_edges(concepts: DataFrame, relationships: DataFrame) -> DataFrame:
    """child, parent ids of 'Is a' links between SNOMED concepts."""
    snomed = concepts.where(F.col("vocabulary_id") == "SNOMED").select("concept_id")
    rel = relationships.where(F.col("relationship_id") == "Is a")
    return (rel.join(snomed.withColumnRenamed("concept_id", "concept_id_1"), "concept_id_1", "left_semi")
            .join(snomed.withColumnRenamed("concept_id", "concept_id_2"), "concept_id_2", "left_semi")
            .select(F.col("concept_id_1").alias("child"), F.col("concept_id_2").alias("parent")))


def ancestor_closure(concepts: DataFrame, relationships: DataFrame) -> DataFrame:
    """descendant_id, ancestor_id and the fewest steps between them."""
    edges = is_a_edges(concepts, relationships)
    return closure(edges.toDF("src", "dst")).toDF("descendant_id", "ancestor_id", "depth")


def snomed_ancestor_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every SNOMED concept with every ancestor and the fewest is-a steps to it."""
    return ancestor_closure(read_table(spark, tables_dir, "concept"),
                            read_table(spark, tables_dir, "concept_relationship"))


def expand_by_descendants_frames(lines: DataFrame, concepts: DataFrame, relationships: DataFrame) -> DataFrame:
    codes = (concept_rows(lines, "snomed").where(F.col("concept_code").isNotNull())
             .select("list_path", "concept_code").distinct())
    snomed = concepts.where(F.col("vocabulary_id") == "SNOMED").select("concept_id", "concept_code")
    listed = codes.join(snomed, "concept_code").select("list_path", F.col("concept_id").alias("ancestor_id"))
    below = ancestor_closure(concepts, relationships).join(
        snomed.withColumnRenamed("concept_id", "descendant_id"), "descendant_id").select("ancestor_id", "concept_code")
    reached = listed.join(below, "ancestor_id").select("list_path", "concept_code").distinct()
    return reached.join(codes, ["list_path", "concept_code"], "left_anti")


def expand_lists_by_descendants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each SNOMED list extended with every descendant concept of its concepts."""
    return expand_by_descendants_frames(read_table(spark, tables_dir, "list_lines"),
                                        read_table(spark, tables_dir, "concept"),
                                        read_table(spark, tables_dir, "concept_relationship"))
