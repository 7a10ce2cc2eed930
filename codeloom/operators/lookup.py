"""Equi-join lookups of list codes in code dictionaries.

Lists are first reduced to distinct (list, code) pairs with their
multiplicity, so a code repeated many times in a list is matched once, and
the join fans out only by the dictionary's own multiplicity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_occurrences(rows: DataFrame, code: str, keys: Sequence[str] = ("list_path",),
                     order: str | None = "line_no") -> DataFrame:
    """Distinct non-null codes per key with their count (and first line).

    Returns keys, ``code``, occurrences and, when ``order`` is given,
    first_line (the smallest ``order`` value holding the code).
    """
    aggs = [F.count(F.lit(1)).alias("occurrences")]
    if order:
        aggs.append(F.min(order).alias("first_line"))
    return rows.where(F.col(code).isNotNull()).groupBy(*keys, code).agg(*aggs)


def key_fanout(dictionary: DataFrame, key: str, alias: str = "targets") -> DataFrame:
    """Number of dictionary rows per non-null key value: key, ``alias``."""
    return (dictionary.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias(alias)))


def lookup(codes: DataFrame, dictionary: DataFrame, code: str, dict_key: str,
           keep: Sequence[str] = ("list_path",), dict_columns: Sequence[str] | None = None) -> DataFrame:
    """Inner equi-join of list codes to dictionary rows, keeping fan-out.

    Matching is exact and case-sensitive; null keys never match. Returns
    ``keep`` columns followed by ``dict_columns`` (all dictionary columns
    when None).
    """
    dict_columns = list(dict_columns or dictionary.columns)
    d = dictionary.where(F.col(dict_key).isNotNull())
    joined = codes.join(d, codes[code] == d[dict_key], "inner")
    return joined.select(*[codes[k] for k in keep], *[d[c] for c in dict_columns])


def exclude_codes(rows: DataFrame, excluded: DataFrame, code: str, excluded_code: str | None = None) -> DataFrame:
    """Anti-join: drop rows whose code occurs in ``excluded``; null codes dropped, repeats kept."""
    excluded_code = excluded_code or code
    ex = excluded.where(F.col(excluded_code).isNotNull()).select(
        F.col(excluded_code).alias("_excluded")).distinct()
    kept = rows.where(F.col(code).isNotNull())
    return kept.join(ex, kept[code] == ex["_excluded"], "left_anti")


def union_matches(*frames: DataFrame) -> DataFrame:
    """Distinct union by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def prefer(primary: DataFrame, fallback: DataFrame, key: Sequence[str],
           tier: str = "tier", tiers: tuple = ("primary", "fallback")) -> DataFrame:
    """All primary rows, plus fallback rows whose key has no primary row."""
    key = list(key)
    rest = fallback.join(primary.select(*key).distinct(), key, "left_anti")
    return (primary.withColumn(tier, F.lit(tiers[0]))
            .unionByName(rest.withColumn(tier, F.lit(tiers[1]))))
