"""Counts against a brute-force version, and the learned verdict on planted texts; all texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from growthlens.llm.quality import judge_quality

SCHEMA = "doc_id bigint, text string, votes string, kept string"


def expected(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    at: dict[tuple, list[int]] = {}
    for k in range(len(words) - 7):
        at.setdefault(tuple(words[k : k + 8]), []).append(k)
    repeated = len({x for places in at.values() if len(places) > 1 for k in places for x in range(k, k + 8)})
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeated,
            "base_failed": len(words) < 20 or 100 * repeated > 30 * len(words)}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdeéüñ") for _ in range(draw.randrange(2, 9)))
    sentence = lambda n: " ".join(word() for _ in range(n)).capitalize() + "."
    good = [" ".join(sentence(9) for _ in range(draw.randrange(3, 30))) for _ in range(300)]
    marked = [" ".join(f"{word()}{draw.choice(['***', '###', '$$$'])}" for _ in range(80)) for _ in range(15)]
    shouted = ["!! ".join(word().upper() for _ in range(80)) for _ in range(15)]
    run = sentence(10)
    odd = [None, "", " \n\t", "one", "\x0b", "ä b c", f"{run} {run}", f"{run} x {run} y {run}", f"{run[:-1]} " * 50, "a b c d e f g h " * 3, "a " * 40,
           "same line here\n" * 9 + "\n \n\nother", " ".join(sentence(12) for _ in range(4000)), f"{good[0]} {good[1]} {good[0]}", "a|b <c> # d"]
    return good, marked + shouted, odd


def test_counts_match_brute_force_and_bad_texts_go(spark, texts):
    good, bad, odd = texts
    rows = [(k, t, "x", "y") for k, t in enumerate(good + bad + odd)]
    got = {r["doc_id"]: r.asDict() for r in judge_quality(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()}
    assert len(got) == len(rows)
    for key, text, *_ in rows:
        want = expected(text)
        assert {name: got[key][name] for name in want} == want, text
        assert not (want["base_failed"] and got[key]["kept"])
    assert all(got[k]["kept"] for k in range(len(good)))
    assert not any(got[k]["kept"] for k in range(len(good), len(good) + len(bad)))


def test_tables_of_any_size(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
    (row,) = judge_quality(spark.createDataFrame([(None, None, None, None)], SCHEMA)).collect()
    assert row["doc_id"] is None and row["base_failed"] and row["kept"] is False
    same = [(7, "The same plain text of more than twenty words, which says nothing at all but says it in the usual way that people write.", None, None)] * 5
    assert [r["kept"] for r in judge_quality(spark.createDataFrame(same, SCHEMA)).collect()] == [True] * 5
