"""Store catalog tables (groups, lists, codes) in Parquet folders or a database.

``replace`` truncates and reloads a table. ``append`` adds a tree's rows;
for Parquet each tree is its own ``tree=<name>`` partition written with
dynamic partition overwrite, so a rerun after a stop rewrites that tree's
rows instead of adding them twice, and earlier trees are never rewritten.
For a database, appended rows whose ids already exist are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.sources.tables import read_if_present

TABLES = ("groups", "lists", "codes")
ID_COLUMN = {"groups": "group_id", "lists": "list_id"}


def write_catalog_table(df: DataFrame, target: str, name: str, tree: str, mode: str = "replace",
                        jdbc_options: dict | None = None) -> None:
    """Write one catalog table; rows carry the ``tree`` they came from."""
    # Columns are stored nullable, so trees of other profiles can be appended
    # with columns they lack left empty.
    out = df.select(*[F.when(F.col(c).isNotNull(), F.col(c)).alias(c) for c in df.columns]).withColumn(
        "tree", F.lit(tree))
    if target.startswith("jdbc:"):
        _write_jdbc(out, target, name, mode, jdbc_options or {})
        return
    writer = out.write.partitionBy("tree")
    path = f"{target.rstrip('/')}/{name}"
    if mode == "replace":
        writer.mode("overwrite").parquet(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def _write_jdbc(df: DataFrame, url: str, name: str, mode: str, options: dict) -> None:
    def writer(frame):
        # The tree name is short text, so databases can compare and filter it.
        return (frame.write.format("jdbc").option("url", url).option("dbtable", name)
                .option("createTableColumnTypes", "tree VARCHAR(200)").options(**options))
    if mode == "replace":
        writer(df).mode("overwrite").option("truncate", "true").save()
        return
    existing = _existing(df.sparkSession, url, name, options)
    if existing is not None:
        key = ID_COLUMN.get(name)
        if key:
            df = df.join(existing.select(key).distinct(), key, "left_anti")
        else:
            trees = existing.select("tree").distinct()
            df = df.join(trees, "tree", "left_anti")
    writer(df).mode("append").save()


def _existing(spark, url: str, name: str, options: dict) -> DataFrame | None:
    try:
        df = spark.read.format("jdbc").option("url", url).option("dbtable", name).options(**options).load()
    except Exception:
        return None
    return df.toDF(*[c.lower() for c in df.columns])


def read_catalog_table(spark, target: str, name: str, jdbc_options: dict | None = None) -> DataFrame:
    if target.startswith("jdbc:"):
        df = _existing(spark, target, name, jdbc_options or {})
        if df is None:
            raise FileNotFoundError(name)
        return df
    return spark.read.option("mergeSchema", "true").parquet(f"{target.rstrip('/')}/{name}")


def catalog_maxima(spark, target: str, exclude_tree: str | None = None,
                   jdbc_options: dict | None = None) -> tuple[int, int]:
    """Largest stored group and list ids outside ``exclude_tree`` (0 when none).

    Leaving out the tree being appended keeps its ids the same when an
    interrupted append is run again.
    """
    out = []
    for name in ("groups", "lists"):
        df = (_existing(spark, target, name, jdbc_options or {}) if target.startswith("jdbc:")
              else read_if_present(spark, f"{target.rstrip('/')}/{name}"))
        if df is None:
            out.append(0)
            continue
        per_tree = df.groupBy("tree").agg(F.max(ID_COLUMN[name]).alias("_m"))
        if exclude_tree is not None:
            per_tree = per_tree.where(F.col("tree") != exclude_tree)
        out.append(int(per_tree.agg(F.coalesce(F.max("_m"), F.lit(0))).first()[0]))
    return out[0], out[1]
