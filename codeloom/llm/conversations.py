"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Its repair is a weighted parse: a cell holds, for
each symbol of a grammar in Chomsky normal form, the cheapest edits that turn a
span of turns into what the symbol stands for. Cells are closed under
insertions and combined bottom-up by span length. A symbol stands for all runs
of roles with a given first and last role, so a span gets the same cell
wherever it is split, and one split of each is enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # costs; the last is added for each truncated turn that stays
# Symbols are named by the first and last role of their runs; "" is the empty run.
SYMBOLS = ("", "ss", "su", "sa", "uu", "ua", "au", "aa")
NEXT_ROLES = ("su", "ua", "au")
SOUND = ("", "ua", "sa")
RULES = [(x, y, (x + y)[:1] + (x + y)[-1:]) for x in SYMBOLS for y in SYMBOLS if not x or not y or x[-1] + y[0] in NEXT_ROLES]
NOTHING = {"": (0, ""), "uu": (INSERT, "I"), "aa": (INSERT, "I"), "ua": (2 * INSERT, "II"), "au": (2 * INSERT, "II")}
WHITE_SPACE = " \t\n\x0b\f\r"

Cell = dict[str, tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """Cell of two neighbouring spans: the least cost, and among equal ones the edits that sort first."""
    cell: Cell = {}
    for x, y, symbol in RULES:
        if x in left and y in right:
            found = (left[x][0] + right[y][0], left[x][1] + right[y][1])
            if symbol not in cell or found < cell[symbol]:
                cell[symbol] = found
    return cell


@lru_cache(None)
def turn_cell(kind: str) -> Cell:
    """Cell of one turn.

    ``kind`` is the initial of its role (``o`` for roles that cannot stay), in
    upper case if its text is truncated, or ``x`` if the turn has to go.
    """
    cell: Cell = {"": (DELETE, "D")}
    if kind != "x":
        more = TRUNCATED * kind.isupper()
        cell |= {"uu": (REROLE + more, "R"), "aa": (REROLE + more, "R")}
        if kind.lower() != "o":
            cell[kind.lower() * 2] = (KEEP + more, "K")
    return combine(combine(NOTHING, cell), NOTHING)


@lru_cache(100_000)
def cheapest_edits(kinds: str) -> tuple[int, str]:
    """Cost and letters of the edits (Keep, Rerole, Delete, Insert) that repair turns of these kinds."""
    spans = [turn_cell(kind) for kind in kinds]
    while len(spans) > 1:
        pairs = [combine(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(pairs) * 2:]
    return min(spans[0][s] for s in SOUND if s in spans[0]) if spans else (0, "")


def judge_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation of ``turns(conv_id, turn, role, text)`` and its cheapest repair.

    Turns are taken by number, nulls first; those of one number by role and by
    the hash of their text. Each turn counts for its first fault: ``blank``
    (nothing but ASCII white space), ``duplicate`` (role and text occurred
    before) or ``truncated`` (the last character is not ``.``, ``!`` or ``?``).
    ``gaps`` counts missing turn numbers and ``illegal`` neighbouring roles that
    may not follow each other. Blank and duplicate turns are always deleted.
    ``audit`` has a letter for each edit. Null roles and texts count as empty,
    and a null conv_id is a conversation of its own. Texts are not gathered:
    a task holds a letter and a place for each turn of a conversation.
    """
    last = F.right(F.regexp_replace("text", r"[ \t-\r]++\z", ""), F.lit(1))
    order = [F.col("turn").asc_nulls_first(), "role", "hash"]
    copies = Window.partitionBy("conv_id", "role", "hash").orderBy(order[0])
    facts = _keyed(turns).select("conv_id", "turn", "role", "hash", last.alias("last"), F.row_number().over(copies).alias("copy"))
    in_order = Window.partitionBy("conv_id").orderBy(*order, "copy")
    initial = F.left("role", F.lit(1))
    fault = F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    facts = facts.select("conv_id", "turn", fault.alias("fault"), initial.alias("initial"), F.lag(initial).over(in_order).alias("earlier"),
                         F.row_number().over(in_order).alias("place"))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    gaps = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    found = facts.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault").eqNullSafe(name)).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(~F.concat("earlier", "initial").isin(*NEXT_ROLES)).alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", kind.alias("kind")))), lambda x: x["kind"]), "").alias("kinds"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits = [cheapest_edits(kinds) for kinds in batch.column("kinds").to_pylist()]
            yield pa.record_batch([*batch.drop_columns("kinds").columns, pa.array([e[0] for e in edits], pa.int64()), pa.array([e[1] for e in edits], pa.string())],
                                  names=[*batch.schema.names[:-1], "cost", "audit"])

    return found.mapInArrow(parse, StructType(found.schema.fields[:-1]).add("cost", LongType()).add("audit", StringType()))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The conversations of ``turns(conv_id, turn, role, text)`` after the repair of :func:`judge_conversations`.

    Returns conv_id, place (from 0), edit (K, R or I), role and text. Turns
    with a new role are ``user`` or ``assistant``, as are inserted ones, which
    have no text. A conversation of which nothing is left has no rows.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, place = None, 0
        for begun, part in _edited(batches):
            if begun:
                conv, place = begun.column("conv_id"), 0
            if part:
                ids = conv.take(pa.array([0] * len(part)))
                yield pa.record_batch([ids, pa.array(range(place, place + len(part)), pa.int64()), *(pa.array(c, pa.string()) for c in zip(*part))],
                                      names=["conv_id", "place", "edit", "role", "text"])
                place += len(part)

    out = StructType([turns.schema["conv_id"]]).add("place", LongType())
    for name in ("edit", "role", "text"):
        out = out.add(name, StringType())
    return _turns_by_audit(turns, judge_conversations(turns)).mapInArrow(rows, out)


def repair_report(turns: DataFrame) -> DataFrame:
    """:func:`judge_conversations` with ``repaired_sha256``, the digest of the repaired turns as lines of ``role:text``.

    A digest needs its turns in order, so the texts of a conversation pass
    through one task, which holds one batch of them at a time.
    """
    judged = judge_conversations(turns)
    names = judged.columns

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest, lead = None, None, b""
        for begun, part in _edited(batches):
            if begun:
                if conv:
                    yield _with_digest(conv, digest)
                conv, digest, lead = begun.select(names), hashlib.sha256(), b""
            for _, role, text in part:
                digest.update(lead + f"{role}:{text}".encode())
                lead = b"\n"
        if conv:
            yield _with_digest(conv, digest)

    return _turns_by_audit(turns, judged).mapInArrow(rows, StructType(judged.schema.fields).add("repaired_sha256", StringType()))


def _keyed(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.xxhash64(text).alias("hash"))


def _turns_by_audit(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """Each row of ``judged``, followed by the turns of its conversation in order."""
    both = judged.unionByName(_keyed(turns), allowMissingColumns=True)
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", F.isnull("audit"), F.col("turn").asc_nulls_first(), "role", "hash")
            .drop("turn", "hash"))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch | None, list[tuple[str, str, str]]]]:
    """The edited turns of each conversation, batch by batch, with its row of :func:`judge_conversations` where it begins."""
    repair = None
    for batch in batches:
        begun, part = None, []
        for i, (audit, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("audit", "role", "text")))):
            if audit is None:
                part += repair.turn(role, text)
                continue
            if repair:
                yield begun, part + repair.inserted()
            repair, begun, part = _Repair(audit), batch.slice(i, 1), []
        yield begun, part
    if repair:
        yield None, repair.inserted()


class _Repair:
    """Applies the letters of an audit to the turns of a conversation, one after another."""

    def __init__(self, audit: str):
        self.audit, self.at = audit, 0
        self.place = -((len(audit) - audit.count("D")) % 2)  # an odd number of turns begins with a system turn

    def inserted(self) -> list[tuple[str, str, str]]:
        out = []
        while self.audit[self.at:self.at + 1] == "I":
            out.append(self._next("I", None, ""))
        return out

    def turn(self, role: str, text: str) -> list[tuple[str, str, str]]:
        out = self.inserted()
        edit = self.audit[self.at]
        if edit == "D":
            self.at += 1
        else:
            out.append(self._next(edit, role if edit == "K" else None, text))
        return out

    def _next(self, edit: str, role: str | None, text: str) -> tuple[str, str, str]:
        role = ("user", "assistant")[self.place % 2] if role is None else role
        self.at, self.place = self.at + 1, self.place + 1
        return edit, role, text


def _with_digest(conv: pa.RecordBatch, digest) -> pa.RecordBatch:
    return conv.append_column("repaired_sha256", pa.array([digest.hexdigest()]))
