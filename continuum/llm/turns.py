"""Repairing the structure of conversations with the cheapest edits.

A sound conversation holds, after at most one system turn, pairs of user and assistant turns.
Every conversation is a lattice: a place says how many turns are behind, and which role came
last; edits lead from place to place.  Two Dijkstra searches, from the start and from the
possible ends, meet where their costs add up to the cheapest repair.

Tasks read turns in order as a stream.  The search gets two letters for each turn; texts stream
past later, while the edits found are applied, so no task ever holds a conversation's texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits; a truncated turn that stays adds its own.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}

_BLANKS = " \t\n\x0b\x0c\r"
_BATCH_ROWS = 2000
# The last role of a place: none yet, system, user, assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_BEFORE = ((), (), (_NONE, _SYSTEM, _ASSISTANT), (_USER,))
_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_ORDER = ["turn", "role", "digest"]


def _keeps(initial: str, last: int) -> int | None:
    """The last role after keeping a turn with this initial, if it may follow."""
    if initial == "s":
        return _SYSTEM if last == _NONE else None
    role = {"u": _USER, "a": _ASSISTANT}.get(initial)
    return role if role == _NEXT[last] else None


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that repair a conversation.

    ``initials`` holds the first letter of each turn's role, ``faults`` its fault: ``b`` blank,
    ``d`` duplicate, ``t`` truncated or ``.`` none.  Letters are Delete, Insert, Keep and Rerole;
    of equally cheap repairs, the one with the least letters in order is returned.
    """
    n = len(initials)

    def onward(place: int) -> Iterator[tuple[str, int, int]]:
        at, last = divmod(place, 4)
        if at < n:
            yield "D", DELETE, place + 4
        yield "I", INSERT, at * 4 + _NEXT[last]
        if at < n and faults[at] not in "bd":
            extra = TRUNCATED if faults[at] == "t" else 0
            kept = _keeps(initials[at], last)
            if kept is not None:
                yield "K", extra, at * 4 + 4 + kept
            yield "R", REROLE + extra, at * 4 + 4 + _NEXT[last]

    def back(place: int) -> Iterator[tuple[str, int, int]]:
        at, last = divmod(place, 4)
        for source in {place - 4, *(at * 4 + b for b in _BEFORE[last]), *(at * 4 - 4 + b for b in (*_BEFORE[last], _NONE))}:
            if source >= 0:
                yield from ((letter, cost, source) for letter, cost, target in onward(source) if target == place)

    # Each side: settled costs, reached costs, heap, and the edits it follows.
    ahead = ({}, {0: 0}, [(0, 0)], onward)
    behind = ({}, {n * 4: 0, n * 4 + _ASSISTANT: 0}, [(0, n * 4), (0, n * 4 + _ASSISTANT)], back)
    best = (DELETE + 1) * (n + 1)
    while ahead[2] and behind[2] and ahead[2][0][0] + behind[2][0][0] <= best:
        (settled, reached, heap, edits), other = (ahead, behind) if ahead[2][0] <= behind[2][0] else (behind, ahead)
        cost, place = heappop(heap)
        if place in settled:
            continue
        settled[place] = cost
        if place in other[1]:
            best = min(best, cost + other[1][place])
        for _, step, to in edits(place):
            if cost + step < reached.get(to, best + 1):
                reached[to] = cost + step
                heappush(heap, (cost + step, to))

    # Places of the first search from which a cheapest crossing to the second one can be reached.
    gone, left = ahead[0], behind[1]
    leads = [p for p, cost in gone.items() if any(cost + step + left.get(to, best + 1) == best for _, step, to in onward(p))]
    crossing = set(leads)
    while leads:
        place = leads.pop()
        for _, step, source in back(place):
            if source not in crossing and source in gone and gone[source] + step == gone[place]:
                crossing.add(source)
                leads.append(source)

    letters, place, cost = [], 0, 0
    while cost < best or place not in (n * 4, n * 4 + _ASSISTANT):
        letter, cost, place = min((letter, cost + step, to) for letter, step, to in onward(place)
                                  if cost + step + left.get(to, best + 1) == best or (to in crossing and cost + step == gone[to]))
        letters.append(letter)
    return best, "".join(letters)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batched(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reports():
        for conv_id, turns in groupby(_rows(batches), key=lambda row: row[0]):
            initials, faults, seen = [], [], set()
            first = last = None
            distinct = 0
            for _, turn, role, digest, fault in turns:
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                key = (role, digest)
                faults.append("d" if key in seen and fault != "b" else fault)
                seen.add(key)
                initials.append(role[:1] or " ")
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            cost, audit = cheapest_edits("".join(initials), "".join(faults))
            gaps = last - first + 1 - distinct if distinct else 0
            yield conv_id, gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit

    return _batched(reports(), [f.split()[0] for f in _REPORT.split(", ")], [pa.int64()] * 7 + [pa.string()])


def _turns(conversations: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    solid = F.btrim(text, F.lit(_BLANKS))
    fault = F.when(solid == "", "b").when(F.right(solid, F.lit(1)).isin(".", "!", "?"), ".").otherwise("t")
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.md5(text).alias("digest"), fault.alias("fault"), text.alias("text"))


def report_faults(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``conversations (conv_id, turn, role, text)``.

    Turns are taken in order of ``turn``, nulls first, then of role and a digest of the text; a null
    role or text reads as one space.  Returns one row per ``conv_id``, null among them: ``gaps``
    (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` (turns, each by its first
    fault), ``illegal`` (neighbours whose roles don't follow each other), ``cost`` and ``audit``,
    the letters of the edits.
    """
    turns = _turns(conversations).select("conv_id", "turn", "role", "digest", "fault")
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER).mapInArrow(_report, _REPORT)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[int, str, str, str]]]]:
    """Each conversation's id with its repaired turns (place, edit, role, text), both in order."""
    def repaired(rows):
        audit, at, place, last = next(rows)[3], 0, 0, "a"
        for _, role, text, _ in rows:
            while audit[at] == "I":
                last = "a" if last == "u" else "u"
                yield place, "I", ROLES[last], ""
                at, place = at + 1, place + 1
            edit, at = audit[at], at + 1
            if edit != "D":
                last = role[:1] if edit == "K" else "a" if last == "u" else "u"
                yield place, edit, role if edit == "K" else ROLES[last], text
                place += 1
        for _ in audit[at:]:
            last = "a" if last == "u" else "u"
            yield place, "I", ROLES[last], ""
            place += 1

    for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
        yield conv_id, repaired(rows)


def _apply(conversations: DataFrame, reports: DataFrame, edit: Callable, schema: str) -> DataFrame:
    """Run ``edit`` over every conversation's turns in order, its audit before them."""
    turns = _turns(conversations).select("conv_id", "turn", "role", "digest", "text", F.lit(None).cast("string").alias("audit"))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in [("turn", "long"), ("role", "string"), ("digest", "string"), ("text", "string")]]
    both = reports.select("conv_id", *nothing, "audit").unionByName(turns)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", F.desc_nulls_last("audit"), *_ORDER) \
        .select("conv_id", "role", "text", "audit").mapInArrow(edit, schema)


def repair_conversations(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` from 0, ``edit`` (its letter), ``role`` and ``text``.

    ``reports`` comes from ``report_faults`` on the same conversations.
    """
    def edit(batches):
        rows = ((conv_id, *turn) for conv_id, turns in _edited(batches) for turn in turns)
        return _batched(rows, ["conv_id", "place", "edit", "role", "text"], [pa.int64(), pa.int64()] + [pa.string()] * 3)

    return _apply(conversations, reports, edit, "conv_id long, place long, edit string, role string, text string")


def digest_repairs(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its repaired turns, written ``role:text`` on a line each."""
    def digest(turns):
        sha = hashlib.sha256()
        for place, _, role, text in turns:
            sha.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        return sha.hexdigest()

    def edit(batches):
        return _batched(((conv_id, digest(turns)) for conv_id, turns in _edited(batches)), ["conv_id", "repaired_sha256"], [pa.int64(), pa.string()])

    return _apply(conversations, reports, edit, "conv_id long, repaired_sha256 string")
