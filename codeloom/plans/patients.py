"""Codelists applied to patient records: cohorts of conditions and episodes of treatment.

Records are a DataFrame of your own with one row per recorded event:
``patient``, ``date`` and a GOLD code (``medcode`` or ``prodcode``). They are
by far the largest input, so the codes of the lists are stored first: while
these are small, Spark filters the records where it reads them and shuffles
only those that belong to a list. Records without a patient or code are left
out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeloom.plans.concept_lists import enrich_readcodes_frames, snomed_to_gold_frames
from codeloom.plans.icd import icd_to_read_frames
from codeloom.plans.products import gold_product_codes
from codeloom.plans.read_translation import read_codes
from codeloom.session import store


def condition_medcodes(lines: DataFrame, gold: DataFrame, aurum: DataFrame, concepts: DataFrame, edges: DataFrame) -> DataFrame:
    """GOLD medical codes of each condition, from its Read, Read concept, SNOMED and ICD-10 lists.

    A condition is the second folder of a list's path; lists directly in a
    top folder have none. Returns distinct (condition, medcode).
    """
    lines = lines.where(F.size(F.split("list_path", "/")) > 2)
    routes = [read_codes(lines).join(gold, "readcode"), enrich_readcodes_frames(lines, gold),
              snomed_to_gold_frames(lines, aurum, gold), icd_to_read_frames(lines, concepts, edges, gold)]
    first, *others = [route.select(F.split("list_path", "/")[1].alias("condition"), "medcode") for route in routes]
    for other in others:
        first = first.unionByName(other)
    return first.distinct()


def condition_cohorts(records: DataFrame, codes: DataFrame) -> DataFrame:
    """The patients of each condition: first and last date, distinct dates, distinct codes.

    ``records``: (patient, medcode, date); ``codes``: (condition, medcode).
    Records without a date count for membership and codes only.
    """
    events = records.where("patient IS NOT NULL AND medcode IS NOT NULL").select("patient", "medcode", "date")
    return events.join(store(codes), "medcode").groupBy("condition", "patient").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days"), F.count_distinct("medcode").alias("medcodes"))


def treatment_episodes(records: DataFrame, lines: DataFrame, gap: int = 90) -> DataFrame:
    """Periods of continuous treatment per GOLD product list and patient.

    ``records``: (patient, prodcode, date). A prescription more than ``gap``
    days after the one before starts a new episode. Only distinct dates are
    ordered, so a patient's window holds at most one row per calendar day.
    """
    events = records.dropna(subset=["patient", "prodcode", "date"]).select("patient", "prodcode", "date")
    lists = store(gold_product_codes(lines).select("list_path", "prodcode"))
    dates = events.join(lists, "prodcode").select("list_path", "patient", "date").distinct()
    ordered = Window.partitionBy("list_path", "patient").orderBy("date")
    starts = F.coalesce(F.datediff("date", F.lag("date").over(ordered)) > gap, F.lit(True)).cast("int")
    return (dates.withColumn("_starts", starts).withColumn("episode", F.sum("_starts").over(ordered))
            .groupBy("list_path", "patient", "episode").agg(
                F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days")))
