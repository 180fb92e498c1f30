"""Repair of the turn order of conversations: an optional system turn, then user and assistant in turn.

A conversation is parsed by generalised LR: its stack tops are what the last role can be, and every row shifts each top
by all edits that fit (keep, delete, rerole, insert before). Tops that become equal merge into the cheapest, ties into
the one whose edits come first in the alphabet. Every level keeps the links to the one before, so the stacks form a
graph that is walked back from the end of the conversation.

Rows are numbered in order and cut into blocks, so a conversation of any length is prepared by many tasks. One task
then sees a single character of each row of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.store import save_table
from cardlens.session import ship_package

BLOCK_BITS = 13  # a block holds so many bits of rows at most
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SHIFTS = {"": "su", "s": "u", "u": "a", "a": "u"}  # the roles that may follow each stack top, by initial
ENDS = ("", "a")  # the tops that a whole conversation may end with
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Link(NamedTuple):
    """How the best stack with a certain top came about. ``order`` compares its edits with those of the level's other tops."""

    cost: int
    order: int
    edits: object
    below: str


def shift(tops: dict[str, Link], moves: Iterable[tuple[str, str, int, object]]) -> dict[str, Link]:
    """The next level: every top moved by all (from, to, cost, edits), equal tops merged by the least (cost, edits).

    All edits of a level end with the same row, so none is the beginning of another and their order never changes later.
    """
    best: dict[str, tuple] = {}
    for below, top, cost, edits in moves:
        if below in tops:
            found = (tops[below].cost + cost, tops[below].order, edits, below)
            best[top] = min(best.get(top, found), found)
    ranked = sorted(best, key=lambda top: best[top][1:3])
    return {top: Link(best[top][0], ranked.index(top), *best[top][2:]) for top in best}


@lru_cache
def row_moves(code: str) -> list[tuple[str, str, int, str]]:
    """All moves of one row. Edits are pairs of a letter and the new role's initial, so ``IuKa`` inserts a user turn and keeps one."""
    role, must_go, extra = code.lower(), code == "-", TRUNCATED * code.isupper()
    moves = []
    for below in SHIFTS:
        for inserted, top in (("", below), *(("I" + x, x) for x in SHIFTS[below] if x != "s")):
            cost = INSERT * bool(inserted)
            moves.append((below, top, cost + DELETE, inserted + "D-"))
            for x in SHIFTS[top] if not must_go else "":
                if x == role:
                    moves.append((below, x, cost + extra, f"{inserted}K{x}"))
                elif x != "s":
                    moves.append((below, x, cost + REROLE + extra, f"{inserted}R{x}"))
    return moves


CLOSING = [(top, "end", INSERT * len(edits) // 2, edits) for top, edits in (("", ""), ("a", ""), ("u", "Ia"), ("s", "IuIa"))]


def levels(codes: str, top: str) -> list[dict[str, Link]]:
    """The stacks' graph over a block of rows that begins with one top."""
    out = [{top: Link(0, 0, "", "")}]
    for code in codes:
        out.append(shift(out[-1], row_moves(code)))
    return out


@lru_cache(maxsize=1 << 14)
def block_moves(codes: str, below: str) -> list[tuple[str, str, int, int]]:
    """A whole block as moves from one top; the edits are named by their order."""
    return [(below, top, link.cost, link.order) for top, link in levels(codes, below)[-1].items()]


@lru_cache(maxsize=1 << 14)
def block_edits(codes: str, below: str, top: str) -> list[str]:
    """The edits of each row of a block on the best way from one top to another."""
    out = []
    for level in reversed(levels(codes, below)[1:]):
        out.append(level[top].edits)
        top = level[top].below
    return out[::-1]


def repair(blocks: list[str]) -> list[list[str]]:
    """The cheapest edits of each row of a conversation, block by block; ties go to the edits that are first in the alphabet.

    A row is the initial of its role, a capital if it is truncated, ``x`` or ``X`` for other roles, ``-`` if it must go.
    """
    stacks = [{"": Link(0, 0, "", "")}]
    for codes in blocks:
        stacks.append(shift(stacks[-1], [move for below in stacks[-1] for move in block_moves(codes, below)]))
    end = shift(stacks[-1], CLOSING)["end"]
    top, out = end.below, []
    for codes, level in zip(reversed(blocks), reversed(stacks)):
        out.append(list(block_edits(codes, level[top].below, top)))
        top = level[top].below
    out[0][-1] += end.edits
    return out[::-1]


def _faults(text: Column, earlier: Column) -> Column:
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return F.when(last == "", "blank").when(earlier, "duplicate").when(~last.isin(".", "!", "?"), "truncated")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of every row, in order of ``at`` and ``step``.

    ``turns`` has conv_id (long), turn (long), role and text; other columns are ignored. Rows of a conversation are taken by turn, null
    turns first; equal turns by role, then in an order that their texts fix. Null roles and texts count as one space; rows without a conv_id are one
    conversation. ``fault`` is blank, duplicate (role and text seen earlier), truncated (no ``.``, ``!`` or ``?`` at the
    end) or null. ``edit`` is K (keep), D (delete), R (other role) or I (inserted: turn, fault and old_role are null).
    Blank and duplicate rows always go. ``role`` and ``text`` are the repaired turn's, null for what is deleted.
    Repeated rows are duplicates, an empty table gives an empty one.
    """
    spark = turns.sparkSession
    ship_package(spark)
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled)
    same = F.md5(F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.lit(":"), F.length("role"), F.lit(":"), "role", "text"))
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "same"]
    rows = rows.withColumn("same", F.unhex(same)).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = save_table(rows.withColumn("at", F.monotonically_increasing_id()), "turns")

    repeated = rows.groupBy("same").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    fault = _faults(F.col("text"), F.coalesce(F.col("first") < F.col("at"), F.lit(False)))
    marked = rows.join(repeated, "same", "left").select("conv_id", "at", fault.alias("fault"), F.substring("role", 1, 1).alias("initial"))
    marked = save_table(marked, "turn-faults")
    code = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(code)).otherwise(code)
    blocks = marked.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block")).agg(F.array_sort(F.collect_list(F.struct("at", code.alias("code")))).alias("rows"))
    blocks = blocks.select("conv_id", "block", F.col("rows.at").alias("at"), F.array_join("rows.code", "").alias("codes"))

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = ((conv, at, codes) for batch in batches for conv, at, codes in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple] = []
        for _, own in groupby(stream, itemgetter(0)):
            ats, codes = zip(*(x[1:] for x in own))
            found += zip(ats, repair(list(codes)))
            if len(found) >= 1000:
                yield edits_of(found)
                found = []
        yield edits_of(found)

    def edits_of(found: list[tuple]) -> pa.RecordBatch:
        flat = [(at, edits) for ats, own in found for at, edits in zip(ats, own)]
        return pa.RecordBatch.from_arrays([pa.array([x[0] for x in flat], pa.int64()), pa.array([x[1] for x in flat], pa.string())], ["at", "edits"])

    by_conversation = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").select("conv_id", "at", "codes")
    edits = by_conversation.mapInArrow(edit, "at long, edits string")
    known = marked.select("at", "fault").join(rows.select("conv_id", "turn", "role", "text", "at"), "at").join(edits, "at")
    steps = known.select("*", F.posexplode(F.regexp_extract_all("edits", F.lit("(..)"), F.lit(1))).alias("step", "pair"))
    letter, initial = F.substring("pair", 1, 1), F.substring("pair", 2, 1)
    own = letter != "I"
    return steps.select(
        "conv_id", "at", "step", F.when(own, F.col("turn")).alias("turn"), F.when(own, F.col("fault")).alias("fault"), F.when(own, F.col("role")).alias("old_role"), letter.alias("edit"),
        F.when(letter == "K", F.col("role")).when(initial == "u", "user").when(initial == "a", "assistant").alias("role"), F.when(letter == "I", "").when(letter != "D", F.col("text")).alias("text"),
    )


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what the repair cost.

    conv_id; gaps (turn numbers missing between the first and the last); blank, duplicate and truncated rows; illegal
    (neighbours whose roles may not follow each other); cost; audit (the edits' letters in order); repaired_sha256 (of
    the lines ``role:text`` left). A task reads a conversation's rows in order and keeps none but the letters.
    """
    ship_package(repaired.sparkSession)
    price = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        schema = pa.schema([(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string()), ("repaired_sha256", pa.string())])
        found = []
        for conv, own in groupby(stream, itemgetter(0)):
            counts, illegal, cost, audit, digest = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0, [], hashlib.sha256()
            first = last = before = None
            turns, lines = 0, 0
            for _, turn, fault, old, edit, role, text in own:
                audit.append(edit)
                cost += price[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
                if edit != "D":
                    digest.update(("\n" * (lines > 0) + f"{role}:{text}").encode())
                    lines += 1
                if edit == "I":
                    continue
                if fault:
                    counts[fault] += 1
                illegal += before is not None and before + old[:1] not in ("su", "ua", "au")
                before = old[:1]
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
            gaps = last - first + 1 - turns if turns else 0
            found.append((conv, gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest()))
            if len(found) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*found), schema)], schema=schema)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*found), schema)], schema=schema)

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step")
    return ordered.select("conv_id", "turn", "fault", "old_role", "edit", "role", "text").mapInArrow(report, REPORT)
