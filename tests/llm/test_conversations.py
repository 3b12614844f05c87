"""Repairs against a brute-force search over all edits; the conversations are made up for the test."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

import pytest

from growthlens.llm.conversations import audit_conversations, repair_conversations, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string"
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(rows: list[tuple[str, bool, int]]) -> tuple[int, str]:
    """Cost and letters of the best repair of ``(initial, must go, truncated)`` rows, by trying all edits."""

    @cache
    def rest(k: int, so_far: str) -> tuple[int, str] | None:
        if not any(SOUND.fullmatch(so_far + more) for more in ("", "a", "ua")):
            return None
        options = []

        def offer(cost: int, letter: str, after: tuple[int, str] | None) -> None:
            if after is not None:
                options.append((cost + after[0], letter + after[1]))

        if k == len(rows):
            if SOUND.fullmatch(so_far):
                return 0, ""
        else:
            initial, gone, cut = rows[k]
            offer(4, "D", rest(k + 1, so_far))
            if not gone:
                offer(3 * cut, "K", rest(k + 1, so_far + initial))
                for x in "ua":
                    offer(3 + 3 * cut, "R", rest(k + 1, so_far + x))
        if len(so_far) < 2 * len(rows) + 3:
            for x in "ua":
                offer(3, "I", rest(k, so_far + x))
        return min(options, default=None)

    return rest(0, "")


def expected(rows: list[tuple]) -> dict:
    rows = sorted(((t, r or "", x or "") for _, t, r, x, _ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], sha256(r[2].encode()).digest()))
    seen, judged, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        judged.append((role[:1] or "-", fault in ("blank", "duplicate"), int(fault == "truncated")))
    cost, audit = cheapest(judged)
    numbers = {t for t, *_ in rows if t is not None}
    lines, k = [], 0
    first = (len(audit) - audit.count("D")) % 2
    for letter in audit:
        role = ("user", "assistant")[(len(lines) - first) % 2]
        if letter in "KR":
            lines.append(f"{rows[k][1] if letter == 'K' else role}:{rows[k][2]}")
        elif letter == "I":
            lines.append(f"{role}:")
        k += letter != "I"
    return {**counts, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "illegal": sum(a + b not in ("su", "ua", "au") for (a, *_), (b, *_) in zip(judged, judged[1:])),
            "cost": cost, "audit": audit, "repaired_sha256": sha256("\n".join(lines).encode()).hexdigest()}


@pytest.fixture(scope="module")
def talks():
    draw = random.Random(3)
    texts = ["One.", "Two!", "Three?", "cut off", "", " \n", None, "Ends. \t", "é", "Four. "]
    made = {}
    for conv in range(150):
        roles = ["user", "assistant", "system", None, "User", "", "upset"] if conv % 3 else ["user", "assistant", "system"]
        made[conv] = [(conv, draw.choice([k, k, k + 1, None]), draw.choice(roles), draw.choice(texts), "x") for k in range(draw.randrange(1, 7))]
    made[150] = [(150, k, ("user", "assistant")[k % 2], f"{k}.", "x") for k in range(9)]
    return made


def test_repairs_match_brute_force(spark, talks):
    turns = spark.createDataFrame([r for rows in talks.values() for r in rows], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(k,) for k in [*talks, 999, None]], "conv_id bigint")
    got = {r["conv_id"]: r.asDict() for r in audit_conversations(turns, ids).collect()}
    assert len(got) == len(talks) + 1
    for conv, rows in talks.items():
        want = expected(rows)
        assert {k: got[conv][k] for k in want} == want, rows
    assert got[999] == {"conv_id": 999, **dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0), "audit": "", "repaired_sha256": sha256(b"").hexdigest()}


def test_long_conversations_spill_their_way_back(spark):
    rows = [(k % 2, k // 2, ("user", "assistant", "user", "user")[k // 2 % 4], f"{k}.", "x") for k in range(5000)]
    turns = spark.createDataFrame(rows, SCHEMA)
    whole = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    assert {r["conv_id"]: r for r in repair_conversations(turns, spill=64).collect()} == whole
    mended = repaired_turns(turns, repair_conversations(turns, spill=64)).collect()
    for conv in (0, 1):
        roles = [r["role"][0] for r in sorted((r for r in mended if r["conv_id"] == conv), key=lambda r: r["place"])]
        assert SOUND.fullmatch("".join(roles)) and len(roles) == len(whole[conv]["audit"]) - whole[conv]["audit"].count("D")


def test_an_empty_table_has_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(empty, empty).count() == 0
