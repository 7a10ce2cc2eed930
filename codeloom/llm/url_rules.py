"""Judge URLs by host rules and by a list of unwanted pages.

Everything that could make a rule or a listed page fit a URL becomes a text
key. A blocked Bloom filter of all rule and list keys drops keys that are not
there; what passes goes to an exact hash join, which removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeloom.session import materialize

BLOCK_WORDS = 4          # 64-bit words of a filter block; a key sets two bits in each
BITS_PER_KEY = 16
MOST_BLOCKS = 1 << 17    # bounds the filter at 4 MB; longer lists give more false positives, not wrong results
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """Add host, path, rule and verdict to ``pages(page_id, url)``.

    ``rules(host, path, verdict)`` fit their host and its subdomains where the
    URL's path starts with the rule's; of several, the longest wins, and of
    equally long ones the one with the longer host. Pages that no rule fits
    are blocked if their canonical URL is that of a URL in ``listed(url)``,
    and allowed otherwise. Null URLs and URLs without ``://`` have an empty
    host and path and are allowed. Rules with nulls are left out; of rules
    with the same host and path, ``allow`` wins.
    """
    rules = (rules.select(_folded(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), "verdict").dropna()
             .groupBy("rule_host", "rule_path").agg(F.min("verdict").alias("verdict")))
    entries = materialize(
        rules.select(_rule_key(F.col("rule_host"), F.col("rule_path")).alias("key"), "verdict",
                     F.concat("rule_host", "rule_path").alias("rule"), F.length("rule_host").alias("host_length"))
        .unionByName(listed.select(_page_key(F.col("url")).alias("key"), F.lit("block").alias("verdict"),
                                   F.lit(None).cast("string").alias("rule"), F.lit(0).alias("host_length"))
                     .where("key is not null").distinct()))
    lengths = [r[0] for r in rules.select(F.length("rule_path")).distinct().collect()]  # one number per path length in use

    urls = pages.select("url").where("url is not null").distinct().select("url", *_parts(F.col("url")))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>"), lambda n: n <= F.length("path"))
    fits = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda n: _rule_key(h, F.substring("path", F.lit(1), n)))))
    keys = urls.select("url", F.explode(F.concat(fits, F.array(_page_key(F.col("url"))))).alias("key"))
    count = entries.count()
    hits = possible(keys, entries.select("key"), count).join(entries.hint("shuffle_hash"), "key")
    best = hits.groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), F.struct(
        F.col("rule").isNotNull(), F.length("rule"), "host_length")).alias("best"))
    return pages.join(best, "url", "left").select(
        "page_id", *_parts(F.col("url")), F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def possible(keys: DataFrame, members: DataFrame, count: int) -> DataFrame:
    """Rows of ``keys`` whose key may be among the ``count`` keys of ``members``, by a blocked Bloom filter."""
    blocks = min(MOST_BLOCKS, max(1, -(-count * BITS_PER_KEY // (64 * BLOCK_WORDS))))
    hashed = F.xxhash64("key")
    block = F.pmod(F.xxhash64(hashed, F.lit(1)), F.lit(blocks)).cast("int")

    def bits(word: int) -> Column:
        """The two bits that a key sets in one word of its block."""
        return F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hashed, {12 * word}) & 63 as int)) | "
                      f"shiftleft(1L, cast(shiftrightunsigned(hashed, {12 * word + 6}) & 63 as int))")

    words = [f"word{i}" for i in range(BLOCK_WORDS)]
    members = members.select(hashed.alias("hashed"), block.alias("block"))
    table = members.groupBy("block").agg(*[F.bit_or(bits(i)).alias(w) for i, w in enumerate(words)])
    keys_hashed = keys.withColumns({"hashed": hashed, "block": block})
    present = F.lit(True)
    for i, w in enumerate(words):
        present = present & (F.col(w).bitwiseAND(bits(i)) == bits(i))
    return keys_hashed.join(F.broadcast(table), "block").where(present).select(*keys.columns)


def canonical_url(url: Column) -> Column:
    """Null if there is no host; else a URL without scheme, ``www.``, tracking parameters, fragment and closing slash, host in lower case."""
    host, path = _parts(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: ~p.rlike("^(utm_[^=]*|ref|gclid|fbclid)(=|$)") & (p != "")))
    return F.when(host != "", F.concat(
        F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/$", ""),
        F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(F.lit(""))))


def _folded(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def _parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    return (_folded(F.regexp_extract(rest, "^[^/?#]*", 0)).alias("host"),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def _rule_key(host: Column, path: Column) -> Column:
    return F.concat(F.lit("rule "), host, F.lit(" "), path)


def _page_key(url: Column) -> Column:
    return F.concat(F.lit("page "), canonical_url(url))
