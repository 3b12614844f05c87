"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A sound conversation is empty, or has an optional system turn and then user and
assistant in turn. The cheapest edits that make one so are found by dynamic
programming over its turns: what has been kept so far can only end in four ways,
so four costs are carried from turn to turn. Spark brings each conversation
together and sorts it; the costs then run through it batch by batch, and only a
small number for each turn is remembered to find the way back. Those of very long
conversations go to the shared folder, so memory does not grow with a conversation.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from growthlens.llm.files import new_file, new_folder, open_file, remove_file
from growthlens.llm.frames import saved

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
SPILL = 1 << 20
# Ways in which the kept turns can end: with none, the system turn, a user, an assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_NONE: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_INITIALS = "sua"
_SPACES = " \t\n\x0b\x0c\r"
_SOUND, _CUT, _GONE = range(3)
_TOO_DEAR = 4 * DELETE
_EMPTY = sha256(b"").hexdigest()

Ends = tuple  # (cost above the cheapest, place among the ends by their edits) for each way to end, or None


def step(ends: Ends, initial: int, fault: int) -> tuple[Ends, int, tuple]:
    """Carry the costs over one turn: the new ends, what the cheapest costs more, and for each end its (end before, edits).

    Equal costs are settled by the edits' letters. Edits of different ends differ
    before the shorter one is over, so their order never changes later on and a
    place stands for all that came before.
    """
    found: dict[int, tuple] = {}

    def offer(end: int, cost: int, place: int, edits: str, before: int) -> None:
        if end not in found or (cost, place, edits) < found[end][:3]:
            found[end] = (cost, place, edits, before)

    for before, state in enumerate(ends):
        if state is None:
            continue
        (cost, place), at, edits = state, before, ""
        for _ in range(3):
            offer(at, cost + DELETE, place, edits + "D", before)
            if fault != _GONE:
                extra = TRUNCATED * (fault == _CUT)
                fits = _SYSTEM if at == _NONE and initial == 0 else _NEXT[at] if _NEXT[at] - 1 == initial else None
                if fits is not None:
                    offer(fits, cost + extra, place, edits + "K", before)
                offer(_NEXT[at], cost + REROLE + extra, place, edits + "R", before)
            cost, at, edits = cost + INSERT, _NEXT[at], edits + "I"
    least = min(f[0] for f in found.values())
    near = {end: f for end, f in found.items() if f[0] - least <= _TOO_DEAR}
    places = {end: k for k, end in enumerate(sorted(near, key=lambda e: near[e][1:3]))}
    return (tuple((near[e][0] - least, places[e]) if e in near else None for e in range(4)), least,
            tuple((near[e][3], near[e][2]) if e in near else None for e in range(4)))


class _Steps:
    """All steps met so far, by number; there are few, as costs far above the cheapest are dropped."""

    def __init__(self) -> None:
        self.known: dict[tuple, tuple[Ends, int, int]] = {}
        self.ways: list[tuple] = []

    def take(self, ends: Ends, kind: int) -> tuple[Ends, int, int]:
        """The new ends, the added cost and the step's number."""
        key = (ends, kind)
        if key not in self.known:
            after, cost, way = step(ends, *divmod(kind, 3))
            self.known[key] = (after, cost, len(self.ways))
            self.ways.append(way)
        return self.known[key]


class _Conversation:
    """Costs, counts and the way back of one conversation, turn by turn."""

    def __init__(self, steps: _Steps, folder: str, spill: int) -> None:
        self.steps, self.folder, self.spill = steps, folder, spill
        self.ends: Ends = ((0, 0), None, None, None)
        self.cost, self.illegal, self.last = 0, 0, None
        self.trail, self.files = array("H"), []

    def add(self, kind: int) -> None:
        initial = kind // 3
        if self.last is not None and (self.last, initial) not in ((0, 1), (1, 2), (2, 1)):
            self.illegal += 1
        self.last = initial
        self.ends, cost, number = self.steps.take(self.ends, kind)
        self.cost += cost
        self.trail.append(number)
        if len(self.trail) >= self.spill:
            with new_file(self.folder, ".steps") as (out, address):
                out.write(zlib.compress(self.trail.tobytes(), 1))
            self.files.append(address)
            self.trail = array("H")

    def _back(self) -> Iterator[int]:
        yield from reversed(self.trail)
        for address in reversed(self.files):
            with open_file(address) as file:
                part = array("H", zlib.decompress(file.read()))
            yield from reversed(part)
            remove_file(address)

    def finish(self) -> tuple[int, str]:
        """Cost and letters of the cheapest edits."""
        close = {_NONE: "", _ASSISTANT: "", _USER: "I", _SYSTEM: "II"}
        cost, _, edits, end = min((s[0] + INSERT * len(close[e]), s[1], close[e], e) for e, s in enumerate(self.ends) if s)
        parts = [edits]
        for number in self._back():
            end, edits = self.steps.ways[number][end]
            parts.append(edits)
        return self.cost + cost, "".join(reversed(parts))


def _read(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns in use, under private names, null roles and texts empty, with a digest to tell texts apart."""
    return turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))


def _kind(role: Column, text: Column, again: Column) -> Column:
    """A turn's initial (system, user, assistant, other) and whether it is sound, cut off or to be deleted, as one number."""
    initial = F.coalesce(*(F.when(F.startswith(role, F.lit(x)), k) for k, x in enumerate(_INITIALS)), F.lit(3))
    bare = F.rtrim(text, F.lit(_SPACES))
    fault = F.when(again | (bare == ""), _GONE).when(F.substring(bare, -1, 1).isin(".", "!", "?"), _SOUND).otherwise(_CUT)
    return initial * 3 + fault


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         ids: DataFrame | None = None, spill: int = SPILL) -> DataFrame:
    """Faults and cheapest repair of each conversation: ``(conversation, gaps, blank, duplicate, truncated, illegal, cost, audit)``.

    Turns are taken in order of ``turn``, null first; those that share one, by
    role and then by a digest of the text. A turn is blank without a character other than ASCII
    white space, duplicate if its role and text came before, truncated if it does
    not end in one of ``.!?``; its first fault counts. ``illegal`` counts neighbours other than
    system-user, user-assistant and assistant-user, and ``gaps`` the missing turn
    numbers between the first and the last. Null roles and texts are empty.

    ``audit`` has a letter for each edit in order: K keeps a turn, R gives it another
    role, D deletes it (always if blank or duplicate), I inserts an empty one. Among repairs
    of equal cost the first in ASCII order is taken. Conversations that only ``ids``
    names have no turns: all counts are 0 and ``audit`` is empty.
    """
    folder = new_folder(turns.sparkSession, "conversation-steps")
    rows = _read(turns, conversation, turn, role, text)
    seen = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("turn"))
    narrow = rows.select("conv", "turn", "role", "digest", _kind(F.col("role"), F.col("text"), F.lit(False)).alias("kind"))
    # The window's keys begin with the conversation, so it needs no shuffle of its own.
    flagged = narrow.repartition("conv").withColumn("seen", seen)
    blank = F.col("kind") % 3 == _GONE
    fault = F.when(blank, 1).when(F.col("seen") > 1, 2).when(F.col("kind") % 3 == _CUT, 3).otherwise(0)
    kind = F.when(F.col("seen") > 1, F.col("kind") - F.col("kind") % 3 + _GONE).otherwise(F.col("kind"))
    ordered = flagged.sortWithinPartitions("conv", "turn", "role", "digest", "seen").select(
        "conv", F.coalesce("turn", F.lit(0)).cast("bigint").alias("turn"), F.col("turn").isNotNull().alias("numbered"), kind.alias("kind"), fault.alias("fault"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, now, name, counts, numbers = _Steps(), None, None, [], []

        def report() -> tuple:
            cost, audit = now.finish()
            gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
            return (name, gaps, *counts[1:], now.illegal, cost, audit)

        for batch in batches:
            done = []
            for conv, number, numbered, kind, fault in zip(*(batch[c].tolist() for c in ("conv", "turn", "numbered", "kind", "fault")), strict=True):
                if now is None or conv != name:
                    if now is not None:
                        done.append(report())
                    now, name, counts, numbers = _Conversation(steps, folder, spill), conv, [0] * 4, []
                now.add(kind)
                counts[fault] += 1
                if numbered and not numbers:
                    numbers = [number, number, 1]
                elif numbered and number != numbers[1]:
                    numbers[1:] = [number, numbers[2] + 1]
            yield pd.DataFrame(done, columns=names)
        if now is not None:
            yield pd.DataFrame([report()], columns=names)

    names = [conversation, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kind_of = turns.schema[conversation].dataType.simpleString()
    found = ordered.where("conv is not null").mapInPandas(run, f"`{conversation}` {kind_of}, " + ", ".join(f"{c} bigint" for c in names[1:-1]) + ", audit string")
    if ids is None:
        return found
    return ids.select(conversation).where(F.col(conversation).isNotNull()).distinct().join(found, conversation, "left").na.fill(0, names[1:-1]).na.fill("", ["audit"])


def repaired_turns(turns: DataFrame, repairs: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations, ``(conversation, place, role, text)``, from the turns and what :func:`repair_conversations` found.

    Rows of one conversation follow one another in order within one partition.
    """
    rows = _read(turns, conversation, turn, role, text)
    edits = repairs.select(F.col(conversation).alias("conv"), "audit")
    # Each conversation's edits come first in its order, then its turns.
    both = rows.withColumn("audit", F.lit(None).cast("string")).unionByName(edits, allowMissingColumns=True)
    ordered = both.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "role", "digest").select("conv", "audit", "role", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, edits, at, place, first = None, "", 0, 0, 0

        def expected() -> str:
            return "user" if (place - first) % 2 == 0 else "assistant"

        for batch in batches:
            made = []
            for conv, audit, own, words in zip(*(batch[c].tolist() for c in ("conv", "audit", "role", "text")), strict=True):
                if isinstance(audit, str):
                    name, edits, at, place = conv, audit, 0, 0
                    first = (len(edits) - edits.count("D")) % 2
                else:
                    edit, at = edits[at], at + 1
                    if edit != "D":
                        made.append((name, place, own if edit == "K" else expected(), words))
                        place += 1
                while edits[at : at + 1] == "I":
                    made.append((name, place, expected(), ""))
                    at, place = at + 1, place + 1
            yield pd.DataFrame(made, columns=[conversation, "place", "role", "text"])

    kind_of = turns.schema[conversation].dataType.simpleString()
    return ordered.where("conv is not null").mapInPandas(run, f"`{conversation}` {kind_of}, place bigint, role string, text string")


def transcript_digests(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``(conversation, sha256)`` of the lines ``role:text`` of each conversation that :func:`repaired_turns` returned."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, digest = None, None
        for batch in batches:
            done = []
            for conv, place, role, text in zip(*(batch[c].tolist() for c in (conversation, "place", "role", "text")), strict=True):
                if place == 0:
                    if digest is not None:
                        done.append((name, digest.hexdigest()))
                    name, digest = conv, sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pd.DataFrame(done, columns=[conversation, "sha256"])
        if digest is not None:
            yield pd.DataFrame([(name, digest.hexdigest())], columns=[conversation, "sha256"])

    return repaired.mapInPandas(run, f"`{conversation}` {repaired.schema[conversation].dataType.simpleString()}, sha256 string")


def audit_conversations(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, cheapest repair and the digest of the repaired text of every conversation in ``ids``."""
    repairs = saved(repair_conversations(turns, ids=ids), "conversation-repairs")
    digests = transcript_digests(repaired_turns(turns, repairs.where("audit <> ''"))).withColumnRenamed("sha256", "repaired_sha256")
    return repairs.join(digests, "conv_id", "left").na.fill(_EMPTY, ["repaired_sha256"])
