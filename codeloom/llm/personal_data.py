"""Find personal identifiers and secrets by patterns, and further ones by the words around them.

E-mail addresses, IP addresses, card and phone numbers that pass their checks
and quoted secrets are the seeds. The words next to seeds become lexical patterns. Patterns and
the shapes of all identifier-like strings form a graph on which scores are
passed back and forth: a pattern is trusted as far as its strings are, and a
string as far as its patterns are. Trusted patterns then add strings that no
fixed expression covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.session import materialize
from codeloom.sources.tables import read_table

# Possessive quantifiers and look-behinds keep every expression linear in the text.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Keys and tokens: a long value in quotes that something is set to.
SECRET = {"secret": r"""(?<=[=:]\x20?["'])[A-Za-z0-9+/_=-]{16,}+(?=["'])"""}
# Strings with a digit or @, together with groups of digits that follow them.
LIKELY = r"(?<![^\x20\t-\r])[^\x20\t-\r0-9@]*+[0-9@][^\x20\t-\r]*+(?:\x20[(0-9][^\x20\t-\r]*+)*+"
CONTEXT = 8       # parts between spaces before and after a string in which its context words are sought
CELL = 128        # code points that share a key when overlaps are sought
LEAST_DIGITS = 4  # digits that a further identifier has, unless it has an @


def find_identifiers(docs: DataFrame, rounds: int = 3, trust: float = 0.8, support: int = 5) -> DataFrame:
    """Spans of personal identifiers in ``docs(doc_id, text)``, one row per span.

    Returns doc_id, kind, start, end (code points, end exclusive) and seed:
    whether a fixed expression found it. Further spans come from patterns
    with a score of ``trust`` that at least ``support`` seeds share; they never
    overlap seeds. Kinds are those of KINDS and ``secret``: a quoted value of 16
    or more letters, digits and signs, with a digit and a letter among them.
    Null texts have no spans; ids must be unique, since spans of rows with
    equal ids cannot be told apart.
    """
    docs = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    strings = materialize(_matches(docs, {**KINDS, **SECRET, "": LIKELY}).where(_valid()))
    seeds, likely = strings.where("kind <> ''"), strings.where("kind = ''")
    taken = seeds.select(F.col("doc_id").alias("in"), F.col("start").alias("from"), F.col("end").alias("to"), _cells("start", "end").alias("at"))
    overlap = (F.col("doc_id") == F.col("in")) & (F.col("cell") == F.col("at")) & (F.col("start") < F.col("to")) & (F.col("end") > F.col("from"))
    mixed = likely.withColumn("cell", _cells("start", "end")).join(taken, overlap).groupBy(*likely.columns).agg(
        F.sort_array(F.collect_set(F.struct("from", "to"))).alias("seeds"))
    unseen = likely.join(mixed.select("doc_id", "start"), ["doc_id", "start"], "left_anti").unionByName(_beside_seeds(mixed))
    unseen = materialize(unseen.where((F.regexp_count("string", F.lit("[0-9]")) >= LEAST_DIGITS) | F.contains("string", F.lit("@"))))
    patterns = _pattern_scores(seeds, unseen, rounds).where((F.col("score") >= trust) & (F.col("seeds") >= support))
    named = unseen.withColumn("pattern", F.explode(_patterns())).join(patterns.select("pattern", F.col("kind").alias("named"), "score"), "pattern")
    more = (named.groupBy("doc_id", "start", "end").agg(F.max(F.struct("score", "named")).alias("best"))
            .select("doc_id", F.col("best.named").alias("kind"), "start", "end", F.lit(False).alias("seed")))
    return seeds.select("doc_id", "kind", "start", "end", F.lit(True).alias("seed")).unionByName(more)


def document_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: e-mail, IP, card and phone seeds, a digest of their spans, and all spans as text."""
    docs = read_table(spark, tables_dir, "documents")
    order = F.array_position(F.array(*map(F.lit, [*KINDS, *SECRET])), F.col("kind"))
    spans = find_identifiers(docs).groupBy("doc_id").agg(
        *[F.count_if((F.col("kind") == k) & F.col("seed")).alias(f"n_{k}") for k in KINDS],
        F.sort_array(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind", "seed"))).alias("spans"))
    written = lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))
    base = F.array_join(F.transform(F.filter("spans", lambda x: x["seed"] & x["kind"].isin(*KINDS)), written), ",")
    zero, none = F.lit(0).cast("long"), F.lit("")
    return docs.select("doc_id").join(spans, "doc_id", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", zero).alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce(base, none), 256).alias("base_sha256"),
        F.coalesce(F.array_join(F.transform("spans", written), ","), none).alias("spans"))


def _cells(start: str, end: str) -> Column:
    """One row for each stretch of CELL code points that a span touches."""
    return F.explode(F.sequence(F.floor(F.col(start) / CELL), F.floor((F.col(end) - 1) / CELL)))


def _parts(text: Column, count: int) -> Column:
    """The first parts of a text between white space, or the last ones if ``count`` is negative."""
    return F.substring_index(F.translate(text, "\t\n\x0b\f\r", " " * 5), " ", count)


def _matches(docs: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """All matches with their place and the text around them.

    Splitting a text at its matches gives the lengths between them, whose
    running sum is the place of each match.
    """
    found = [F.struct(F.lit(kind).alias("kind"), F.regexp_extract_all("text", F.lit(e), 0).alias("strings"),
                      F.transform(F.split("text", e), lambda piece: F.struct(
                          F.length(piece).alias("length"), _parts(piece, -CONTEXT).alias("before"),
                          _parts(piece, CONTEXT).alias("after"))).alias("pieces")) for kind, e in expressions.items()]
    rows = docs.select("doc_id", F.inline(F.array(*found))).where(F.size("strings") > 0)
    rows = rows.select("doc_id", "kind", F.inline(F.transform("strings", lambda s, i: F.struct(
        i.alias("number"), s.alias("string"), F.get("pieces", i)["length"].alias("gap"),
        F.get("pieces", i)["before"].alias("before"), F.get("pieces", i + 1)["after"].alias("after")))))
    end = F.expr("sum(gap + length(string)) OVER (PARTITION BY doc_id, kind ORDER BY number)")
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("string")).drop("number", "gap")


def _beside_seeds(mixed: DataFrame) -> DataFrame:
    """Identifier-like strings that are left of longer ones without the ``seeds`` in them."""
    def blank(text: Column, seed: Column) -> Column:
        first = F.greatest(seed["from"] - F.col("start"), F.lit(0)).cast("int")
        size = F.least(seed["to"] - F.col("start"), F.length("string")).cast("int") - first
        return F.overlay(text, F.repeat(F.lit("\n"), size), first + 1, size)

    rest = mixed.select(F.struct("doc_id", "start", "string", "before", "after").alias("doc_id"),
                        F.aggregate("seeds", F.col("string"), blank).alias("text")).where(F.col("text").rlike("[0-9@]"))
    whole, string = F.col("doc_id"), F.rtrim(F.col("string"), F.lit(" ("))  # a bracket may open before a seed
    start, end = F.col("start").cast("int"), (F.col("start") + F.length(string)).cast("int")
    before = F.concat(whole["before"], F.substring(whole["string"], 1, start))
    after = F.concat(F.substr(whole["string"], end + 1), F.coalesce(whole["after"], F.lit("")))
    return _matches(rest, {"": LIKELY}).select(
        whole["doc_id"].alias("doc_id"), "kind", string.alias("string"), _parts(before, -CONTEXT).alias("before"),
        _parts(after, CONTEXT).alias("after"), (whole["start"] + end).alias("end"), (whole["start"] + start).alias("start"))


def _valid() -> Column:
    """Whether a match passes the check of its kind."""
    digits = F.regexp_replace("string", "[^0-9]", "")
    count, kind = F.length(digits), F.col("kind")
    in_range = F.forall(F.split("string", r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    number = lambda d: d.try_cast("int")  # the last piece is empty
    doubled = F.transform(F.split(F.reverse(digits), "(?!^)"), lambda d, i: F.when(i % 2 == 0, number(d)).otherwise(
        F.when(number(d) > 4, 2 * number(d) - 9).otherwise(2 * number(d))))
    luhn = F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0
    return (F.when(kind == "ip", in_range).when(kind == "card", F.when(count.between(13, 19), luhn).otherwise(False))
            .when(kind == "phone", count.between(9, 15)).when(kind == "secret", (count > 0) & F.col("string").rlike("[A-Za-z]")).otherwise(True))


def _patterns() -> Column:
    """Lexical patterns of a string: one and two words before it, and one before with one after."""
    words = lambda text: F.filter(F.split(F.regexp_replace(F.lower(text), "[0-9]", "0"), r"[\x20\t-\r]+"), lambda w: w != "")
    before, after = words(F.col("before")), words(F.coalesce("after", F.lit("")))
    one, two, following = F.get(F.reverse(before), F.lit(0)), F.get(F.reverse(before), F.lit(1)), F.get(after, F.lit(0))
    return F.array_compact(F.array(F.concat(one, F.lit(" _")), F.concat(two, F.lit(" "), one, F.lit(" _")), F.concat(one, F.lit(" _ "), following)))


def _pattern_scores(seeds: DataFrame, unseen: DataFrame, rounds: int) -> DataFrame:
    """Score of each pattern for each kind, after ``rounds`` passes over the pattern-shape graph."""
    shape = F.regexp_replace(F.regexp_replace("string", "[0-9]", "0"), r"\p{L}+", "a")
    edges = materialize(seeds.unionByName(unseen).select("kind", shape.alias("shape"), F.explode(_patterns()).alias("pattern"))
                        .groupBy("kind", "shape", "pattern").agg(F.count("*").alias("n")))
    known = edges.where("kind <> ''").select("kind", "shape", "pattern", "n", F.lit(1.0).alias("score"))
    open_ = edges.where("kind = ''").select("shape", "pattern", "n")
    total = edges.groupBy("pattern").agg(F.sum("n").alias("total"))

    def patterns(scored: DataFrame) -> DataFrame:
        by_kind = scored.groupBy("pattern", "kind").agg(F.sum(F.col("n") * F.col("score")).alias("weight"))
        return by_kind.join(total, "pattern").select("pattern", "kind", (F.col("weight") / (F.col("total") + 1)).alias("score"))

    scores = materialize(patterns(known))
    for _ in range(rounds):
        reach = open_.join(scores, "pattern").groupBy("shape", "kind").agg(F.sum(F.col("n") * F.col("score")).alias("weight"))
        size = open_.groupBy("shape").agg(F.sum("n").alias("size"))
        shapes = reach.join(size, "shape").select("shape", "kind", (F.col("weight") / F.col("size")).alias("score"))
        scores = materialize(patterns(known.unionByName(open_.join(shapes, "shape").select("kind", "shape", "pattern", "n", "score"))))
    return scores.join(known.groupBy("pattern", "kind").agg(F.sum("n").alias("seeds")), ["pattern", "kind"])
