"""Operators on texts, each held against a brute-force version on rows made up for the test."""

from __future__ import annotations

import random
import re
import time
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from growthlens.llm import duplicates, language, leaks, pages, substrings, toxicity
from growthlens.llm.words import words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_words string"


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(draw: random.Random, n: int, vocabulary: int = 4000) -> str:
    return " ".join(f"w{draw.randrange(vocabulary)}é"[: draw.randrange(3, 8)] for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: copies, near copies, shared passages, nulls, empty and very long texts, ties and a column named like a result."""
    draw = random.Random(5)
    base = [prose(draw, draw.choice([3, 40, 300, 900])) for _ in range(30)]
    shared = prose(draw, 130)
    near = base[2:9]
    texts = base + base[:4] + [t.replace(" ", "  ", 1) + " end" for t in near] + [f"{prose(draw, 50)} {shared} {prose(draw, 60)}" for _ in range(6)]
    texts += [None, "", "   ", "one", "!?", prose(draw, 30000), "same line of words again and again. " * 60]
    return [(k, t, "en", f"s{k % 3}", "extra") for k, t in enumerate(texts)]


def test_words_of_long_texts_take_little_memory():
    texts = [b"word 12, " * 100_000, b"w" * 400_000 + b" word", b"", b"word"]  # made up
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    tracemalloc.start()
    hashes, first = words(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert first.tolist() == [0, 200_000, 200_002, 200_002, 200_003]
    assert len(set(hashes.tolist())) == 3 and hashes[0] == hashes[199_998] == hashes[200_001] == hashes[200_002]
    assert peak < 32 * len(data)


def test_benchmark_overlaps_match_brute_force(spark, odd_docs):
    draw = random.Random(6)
    items = [("b", " ".join(odd_docs[5][1].split()[:30])), ("a", "one"), ("c", prose(draw, 20)), ("d", None), ("e", "..."), (None, odd_docs[7][1]), ("a", "one")]
    docs, bench = spark.createDataFrame(odd_docs, DOCS), spark.createDataFrame(items, "item_id string, text string")
    for size in (leaks.BLOCK_BYTES, 300):  # one block of items, and several
        got = {r["doc_id"]: r for r in leaks.benchmark_overlaps(docs, bench, block_bytes=size).collect()}
        for key, text, *_ in odd_docs:
            words, hit, found = words_of(text), set(), set()
            for name, item in items:
                w = words_of(item)
                size_ = min(10, len(w))
                windows = {tuple(w[k : k + size_]) for k in range(len(w) - size_ + 1)} if w else set()
                at = [k for k in range(len(words) - size_ + 1) if w and tuple(words[k : k + size_]) in windows]
                hit.update(x for k in at for x in range(k, k + size_))
                found.update([name] if at and name else [])
            row = got[key]
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(found))
    assert leaks.benchmark_overlaps(docs.limit(0), bench).count() == 0
    assert leaks.benchmark_overlaps(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_near_duplicates_find_every_link(spark, odd_docs):
    docs = spark.createDataFrame(odd_docs, DOCS)
    got = {r["doc_id"]: r["group_id"] for r in duplicates.near_duplicates(docs).collect()}
    sets = {}
    for key, text, *_ in odd_docs:
        w = words_of(text)
        sets[key] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    for a, x in sets.items():
        for b, y in sets.items():
            similar = bool(x & y) and len(x & y) / len(x | y) >= 0.8
            assert not similar or got[a] == got[b]
    assert got[0] == got[30] == 0 and got[9] == 9
    nulls = [k for k, t, *_ in odd_docs if t is None]
    assert all(got[k] == k for k in nulls)
    assert duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_dart_signatures_agree_as_often_as_weighted_sets_overlap():
    draw = np.random.default_rng(3)
    common, own = draw.integers(0, 2**63, 900).astype(np.uint64), draw.integers(0, 2**63, 200).astype(np.uint64)
    cells, text = np.concatenate((common, own[:100], common, own[100:])), np.repeat([0, 1], 1000)
    signature = duplicates.dart_signatures(cells, text, 2, 2048)
    assert abs((signature[0] == signature[1]).mean() - 900 / 1100) < 0.05


def test_difference_cover_gives_every_distance():
    for most in (20, 181, 340, 1000):
        cover, period = substrings.difference_cover(most)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_repeated_substrings_match_brute_force(spark, odd_docs):
    docs = spark.createDataFrame(odd_docs, DOCS)
    data = {k: (t or "").encode() for k, t, *_ in odd_docs}
    seen = Counter(b[k : k + 400] for b in data.values() for k in range(len(b) - 399))
    for row in substrings.remove_repeats(docs).collect():
        b = data[row["doc_id"]]
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 399):
            if seen[b[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        spans = int(np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1))
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) == (len(b), int(gone.sum()), spans, kept)
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    """Texts drawn from made-up syllables, a set for each language."""
    draw = random.Random(1)
    syllables = {"aa": "th ing he an er", "bb": "sch ei ung ge ver", "cc": "ción ar os ue ñ"}
    text = lambda k, n: "".join(draw.choice(syllables[k].split()) + draw.choice(["", " "]) for _ in range(n))
    train = [(i, text(k, 80), k) for i in range(90) for k in syllables] + [(999, None, "aa"), (998, "x", None)]
    model = language.train_languages(spark.createDataFrame(train, "doc_id bigint, text string, lang string"))
    tests = [(k, text(k, 40)) for k in syllables for _ in range(30)] + [("und", None), ("und", ""), ("und", "123 !!")]
    rows = language.identify_languages(spark.createDataFrame(tests, "want string, text string"), model).collect()
    assert all(r["want"] == r["lang_pred"] for r in rows)
    assert all(0 <= r["score"] <= 1 for r in rows)
    empty = language.train_languages(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert {r["lang_pred"] for r in language.identify_languages(spark.createDataFrame(tests, "want string, text string"), empty).collect()} == {"und"}


def test_codewords_are_distinct():
    for n in (2, 3, 4, 5, 6, 40):
        codes = language.codewords(n)
        assert codes.shape[0] == n and len(np.unique(codes, axis=0)) == n


def test_toxicity_finds_documents_and_sentences(spark):
    """Made-up sentences; the invented word grumblefoo makes a document toxic."""
    draw = random.Random(2)
    rows = []
    for k in range(400):
        sentences = [prose(draw, 8, 300) for _ in range(draw.randrange(1, 12))]
        if k % 4 == 0:
            sentences[draw.randrange(len(sentences))] += " grumblefoo"
        rows.append((k, ". ".join(sentences), int(k % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows if k % 5] + [(900, None)], "doc_id bigint, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()}
    assert all(got[k]["toxic"] == bool(y) for k, _, y in rows)
    assert all("grumblefoo" in s["text"] for k, _, y in rows if y for s in got[k]["offending"])
    assert not got[900]["toxic"] and not got[901]["toxic"]


PAGE = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">The menu of the site</a></ul></nav>
<div class="cookie-notice">We use the cookies that are needed for this site and you can read more of it in our long policy text.</div>
{body}
<aside>The other stories of the day that you may want to read after this one, and more of them.</aside>
<div id="comments"><p>I think that this is the best story of the year and it was a joy to read it to the end.</p></div>
<form><label>Your name</label><input name="n"></form><footer>&copy; 2020 The site</footer></body></html>"""
STORY = "It was the best of the days for all of us, and we had to go to the city by the sea with the children and the dog."


@pytest.mark.parametrize("wrap", ["<article>{}</article>", "<main>{}</main>", "<div class='content'>{}</div>"])
def test_page_text_is_the_article(wrap):
    body = wrap.format(f"<h1>A &amp; B</h1><p>{STORY}<br>More\n of   it.</p><p>Yes.</p><p>{STORY}</p>")
    assert pages.main_text(PAGE.format(body=body)) == f"A & B\n{STORY} More of it.\nYes.\n{STORY}"


def test_page_text_of_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p>"), (4, "<article><p>cut &amp; sh"), (5, "plain"), (6, "<p" * 500)]
    got = {r["page_id"]: r["text"] for r in pages.extract_pages(spark.createDataFrame(rows, "page_id bigint, html string")).collect()}
    assert got[1] == got[2] == got[3] == "" and got[4] == "cut & sh" and got[5] == "plain"


def test_near_copies_are_found_inside_a_family_of_one_template(spark):
    """Made-up texts that share a long template: five pairs of near copies among many that are not similar enough, and many lone pairs."""
    draw = random.Random(11)
    template, rows, pairs = prose(draw, 130).split(), [], []

    def add(words: list[str]) -> int:
        rows.append((len(rows), " ".join(words), None, None, None))
        return len(rows) - 1

    for k in range(60):
        text = template + prose(draw, 60).split()
        one = add(text)
        if k < 5:
            pairs.append((one, add([*text[:-2], "other", "end"])))
    for _ in range(60):
        text = prose(draw, 100).split()
        pairs.append((add(text), add([*text[:50], "changed", *text[51:]])))
    got = {r["doc_id"]: r["group_id"] for r in duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert [p for p in pairs if got[p[0]] != got[p[1]]] == []
    assert len(set(got.values())) == len(rows) - len(pairs)


def test_page_head_may_be_left_open():
    for start in ("<body><p>", "<p>", "<span>", ""):
        assert pages.main_text(f"<html><head><title>Title</title><meta charset=utf-8>\n{start}The text of the page.") == "The text of the page."


def test_page_parts_are_judged_by_whole_names_and_in_any_language():
    assert pages.main_text(f"<article class='post category-social'><p>{STORY}</p></article>") == STORY
    assert pages.main_text(f"<article class='social'><div class='post-header'><h1>Title</h1></div><p>{STORY}</p><article class='comment'><p>{STORY}</p></article></article>") == f"Title\n{STORY}"
    russian = "Вчера вечером жители города собрались возле старого моста, чтобы обсудить будущее набережной. " * 3
    assert pages.main_text(f"<div><a href=x>Главная страница</a></div><div><p>{russian}</p></div>") == russian.strip()


def test_an_article_keeps_links_lists_and_text_around_drawings():
    sources = "<ul><li><a href=a>The first source</a></li><li><a href=b>The second one</a></li></ul>"
    page = f"<article><p>{STORY}</p><p><a href=c>All of this is one link.</a></p>{sources}<p>Bye.</p></article>"
    assert pages.main_text(PAGE.format(body=page)) == f"{STORY}\nAll of this is one link.\nThe first source\nThe second one\nBye."
    assert pages.main_text(f"<article><p>Before <svg/>and after <svg><text>no</text></svg>it.</p></article>") == "Before and after it."
    for inner in ("<p>{}</p>", "<article><p>{}</p><form>Your name</form></article>"):
        assert pages.main_text(f"<body><form action=x>{inner.format(STORY)}</form></body>") == STORY


def test_deeply_nested_pages_take_linear_time():
    def seconds(depth: int) -> float:
        start = time.process_time()
        assert pages.main_text("<div>x" * depth + "</b>" * depth).count("x") == depth
        return time.process_time() - start

    seconds(1000)
    assert seconds(40000) < 30 * max(seconds(4000), 0.01)


@pytest.mark.parametrize("length", range(9))
def test_toxicity_of_texts_of_a_few_bytes(spark, length):
    """Such texts are learned from and scored like any other; the words are made up."""
    rows = [(k, "x" * length if k % 2 else "grumblefoo here.", k % 2 == 0) for k in range(8)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    model = toxicity.train_toxicity(docs, spark.createDataFrame([(k, int(y)) for k, _, y in rows], "doc_id bigint, toxic int"))
    assert {r["doc_id"]: r["toxic"] for r in toxicity.score_toxicity(docs, model).collect()} == {k: y for k, _, y in rows}


def test_a_text_and_its_repetition_share_bands_and_agree():
    text = " ".join(f"word{k}" for k in range(200))
    keys, short, _ = duplicates._band_keys(pa.RecordBatch.from_arrays([pa.array([text, " ".join([text] * 3)])], ["text"]))
    one, three = map(set, keys.to_pylist())
    assert len(one & three) > 8
    assert duplicates._agreement(pa.RecordBatch.from_arrays([short[:1], short[1:]], ["a", "b"]))[0][0].as_py() > 0.9


def test_matching_holds_little_more_than_a_shard():
    text = " ".join(f"w{k * 7919 % 50021}" for k in range(2000))  # words made up for the test
    batch = pa.RecordBatch.from_pydict({"text": [text] * 800})
    compute = leaks._matcher(SimpleNamespace(value=leaks.item_block([("a", text[:200])], 10)), "text", False)
    tracemalloc.start()
    found = compute(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found[0]) == 800 and batch.nbytes > 8 << 20
    assert peak < 100 << 20
