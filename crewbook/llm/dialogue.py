"""Repair of conversations whose messages are missing, empty, repeated, cut off or out of order.

A training conversation is an optional system message, then user and assistant in turn.
The cheapest edits that give this order are found by one dynamic program from the last
message to the first. Its weights are single integers: the high digits are the cost, the
low ones spell the edits, one digit each, with zeros after the last. So the smallest
integer is the cheapest repair and, of equally cheap ones, the first in the alphabet.

A conversation's messages are read in order by one task, since each edit depends on all
that follow. The task keeps two marks a message; texts wait in a buffer that moves to the
task's own disk when it is large.

Results: null roles and texts count as empty; messages are taken by turn (null first),
then role, then text; rows without ``conv_id`` form a conversation of their own; an empty
table gives an empty result. Columns other than the four named here are not read.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\x0b\x0c\r"
_DIGIT = {edit: i for i, edit in enumerate("DIKR", 1)}
_BITS = 3
#: The role that may follow each role's initial; a system message may only open.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


class Costs(NamedTuple):
    """Price of each edit, and of leaving a message that breaks off."""
    delete: int = 2
    insert: int = 5
    keep: int = 0
    rerole: int = 1
    truncated: int = 5


def cheapest_edits(marks: list[tuple[str, str | None]], costs: Costs = Costs()) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, for the role initial and fault of every message.

    Edits are K(eep), R(erole), D(elete) and I(nsert), in order. Blank and duplicate messages are always deleted.
    """
    width = _BITS * (3 * len(marks) + 2)  # more than two insertions in one place never pay
    low = (1 << width) - 1

    def led(edit: str, cost: int, rest: int) -> int:
        return ((rest >> width) + cost << width) | _DIGIT[edit] << width - _BITS | (rest & low) >> _BITS

    def with_insertions(best: dict[str, int]) -> dict[str, int]:
        user, assistant = best["u"], best["a"]
        best["u"], best["a"] = min(user, led("I", costs.insert, assistant)), min(assistant, led("I", costs.insert, user))
        return best | {opening: min(best[opening], led("I", costs.insert, best["u"])) for opening in ("", "s")}

    never = 1 << width + 64
    # What is left to pay after each last role: a conversation may be empty or end with the assistant.
    best = with_insertions({"": 0, "s": never, "u": never, "a": 0})
    for initial, fault in reversed(marks):
        here = {}
        for last, following in _NEXT.items():
            here[last] = led("D", costs.delete, best[last])
            if fault not in (BLANK, DUPLICATE):
                more = costs.truncated if fault == TRUNCATED else 0
                here[last] = min(here[last], led("R", costs.rerole + more, best[following]))
                if initial == following or (last, initial) == ("", "s"):
                    here[last] = min(here[last], led("K", costs.keep + more, best[initial]))
        best = with_insertions(here)
    digits = ((best[""] & low) >> at & 7 for at in range(width - _BITS, -1, -_BITS))
    return best[""] >> width, "".join(" DIKR"[d] for d in digits if d)


def _fault(role: str, text: str, seen: set[bytes]) -> str | None:
    said = text.rstrip(_SPACE)
    key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    again = key in seen
    seen.add(key)
    return BLANK if not said else DUPLICATE if again else None if said[-1] in ".!?" else TRUNCATED


def _edited(messages: Iterator[tuple[str, str]], edits: str) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of every message that a repaired conversation has."""
    last = ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(messages)
        if edit != "D":
            role = role if edit == "K" else ROLES[_NEXT[last]]
            last = role[:1]
            yield edit, role, text


def _repaired(rows: Iterator[tuple], costs: Costs) -> Iterator[tuple[dict, Iterator[tuple[str, str, str]]]]:
    """For each conversation of sorted ``conv_id, turn, role, text``: its summary and its messages after repair."""
    for conv_id, messages in groupby(rows, key=lambda r: r[0]):
        marks, seen, turns, gaps = [], set(), [], 0
        with tempfile.SpooledTemporaryFile(max_size=16 << 20) as texts:
            for _, turn, role, text in messages:
                role, text = role or "", text or ""
                marks.append((role[:1], _fault(role, text, seen)))
                pickle.dump((role, text), texts)
                if turn is not None:
                    gaps += max(turn - turns[-1] - 1, 0) if turns else 0
                    turns = [turn]
            texts.seek(0)
            cost, edits = cheapest_edits(marks, costs)
            found = [fault for _, fault in marks]
            illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(marks, marks[1:]))
            yield ({"conv_id": conv_id, "gaps": gaps, BLANK: found.count(BLANK), DUPLICATE: found.count(DUPLICATE),
                    TRUNCATED: found.count(TRUNCATED), "illegal": illegal, "cost": cost, "audit": edits},
                   _edited((pickle.load(texts) for _ in marks), edits))


def _over_conversations(messages: DataFrame, schema: str, rows_of: Callable, costs: Costs) -> DataFrame:
    """The rows that ``rows_of`` makes of every conversation's summary and repaired messages."""
    columns = ["conv_id", "turn", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        out, size = [], 0
        for summary, repaired in _repaired(rows, costs):
            for row in rows_of(summary, repaired):
                out.append(row)
                size += 100 + sum(len(v) for v in row.values() if isinstance(v, str))
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(out, schema=kinds)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema=kinds)

    placed = messages.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)
    kinds = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in schema.split(", "))])
    return placed.mapInArrow(run, schema)


def repair(messages: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The messages of every conversation after its cheapest repair.

    ``conv_id``, ``place`` (from 0), ``role``, ``text`` and the ``edit`` that each message went through.
    """
    def rows_of(summary: dict, repaired: Iterator) -> Iterator[dict]:
        for place, (edit, role, text) in enumerate(repaired):
            yield {"conv_id": summary["conv_id"], "place": place, "role": role, "text": text, "edit": edit}

    return _over_conversations(messages, "conv_id long, place long, role string, text string, edit string", rows_of, costs)


def diagnose(messages: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row a conversation: what is wrong with it, the cheapest edits, and the digest of the repaired messages.

    ``gaps`` counts turn numbers that are missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` count messages by their first fault; ``illegal`` counts neighbours whose roles don't follow each
    other. ``repaired_sha256`` is of the lines ``role:text``.
    """
    def rows_of(summary: dict, repaired: Iterator) -> Iterator[dict]:
        digest = hashlib.sha256()
        for place, (_, role, text) in enumerate(repaired):
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield summary | {"repaired_sha256": digest.hexdigest()}

    return _over_conversations(messages, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                         "cost long, audit string, repaired_sha256 string", rows_of, costs)
