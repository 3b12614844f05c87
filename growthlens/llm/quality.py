"""Quality of documents by weak supervision.

No single rule tells good text from bad, and a text that fails one of many rules
need not be bad. Each rule therefore votes good or bad, or abstains. How often
each rule votes which way on good and on bad documents is estimated from the
votes alone by expectation-maximisation, and a document is kept if it is probably
good given all of its votes. All of it is written in SQL expressions; the
estimation sees only how many documents voted in each way, never the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.llm.frames import saved

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30
ROUNDS = 25
SMOOTHING = 0.5
KEEP_FROM = 0.5
_SPACE = r"[\x20\x09-\x0D]+"
_WORDED = r"[^\x20\x09-\x0D]"
_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_shouts": r"!",
    "n_capitals": r"[A-Z]",
    "n_plain_words": r"(?<!\S)[\p{L}\p{M}\p{N}'’-]+[.,;:!?]?(?!\S)",
}
_BAD, _ABSTAIN, _GOOD = range(3)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is evaluated once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words in runs of ``window`` words, a power of two, that occur twice or more, the first time included.

    Equal runs are brought together by sorting their 64-bit hashes with their
    places, so the work grows with the text only as sorting does.
    """
    def covered(places: Column) -> Column:
        """Words under the runs that begin at the sorted ``places``."""
        return F.aggregate(places, F.struct(F.lit(0).alias("words"), F.lit(-window).alias("last")), lambda s, at: F.struct(
            (s["words"] + F.least(F.lit(window), at - s["last"])).alias("words"), at.alias("last")))["words"]

    def again(runs: Column) -> Column:
        """Places of the runs whose hash has an equal neighbour."""
        same = lambda x, k: (x["hash"] == F.get(runs, k - 1)["hash"]) | (x["hash"] == F.get(runs, k + 1)["hash"])
        return F.sort_array(F.filter(runs, lambda x, k: F.coalesce(same(x, k), x["hash"] == F.get(runs, k + 1)["hash"], x["hash"] == F.get(runs, k - 1)["hash"], F.lit(False)))["at"])

    def count(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda x, k: F.struct(x.alias("hash"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _once(runs, lambda r: covered(again(r)))).otherwise(0)

    def joined(step: int) -> Callable[[Column], Column]:
        """Hashes of runs twice as long, from those of runs of ``step`` words."""
        return lambda h: F.transform(h, lambda x, k: F.xxhash64(x, F.get(h, k + step)))

    hashes, step = words, 1
    while step < window:
        hashes, step = _once(hashes, joined(step)), 2 * step
    whole = _once(hashes, lambda h: count(F.slice(h, F.lit(1), F.size(h) - window + 1)))
    return F.when(F.size(words) > window, whole).otherwise(0).cast("bigint")


def text_measures(text: Column) -> Column:
    """What the rules look at, as one struct of counts; all are 0 for null.

    Words are runs of characters other than ASCII white space. A plain word has
    letters and digits only, apart from one mark at its end.
    """
    text = F.coalesce(text, F.lit(""))
    spaced = F.trim(F.regexp_replace(text, _SPACE, " "))
    worded = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(_WORDED)))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("bigint")

    def counts(own: Column) -> Column:
        n = F.when(own[0] == "", 0).otherwise(F.size(own)).cast("bigint")
        return F.struct(n.alias("n_words"), F.size(F.array_distinct(own)).cast("bigint").alias("n_distinct"), repeated_words(own).alias("n_repeat_words"))

    def lines(own: Column) -> Column:
        return F.struct(F.size(own).cast("bigint").alias("n_lines"), (F.size(own) - F.size(F.array_distinct(own))).cast("bigint").alias("n_dup_lines"))

    def measures(line: Column) -> Column:
        return _once(F.split(line, " "), lambda own: F.struct(counts(own).alias("words"), (F.length(line) - F.size(own) + 1).cast("bigint").alias("word_chars")))

    return F.struct(_once(spaced, measures).alias("text"), _once(worded, lines).alias("lines"),
                    *(count(pattern).alias(name) for name, pattern in _PATTERNS.items()))


def _vote(share: Column, good_to: float, bad_from: float, heard: Column) -> Column:
    """Good up to one limit, bad from another; no vote in between or without enough text to judge."""
    return F.when(heard & (share >= bad_from), _BAD).when(heard & (share <= good_to), _GOOD).otherwise(_ABSTAIN)


def rule_votes() -> list[Column]:
    """The votes of all rules on a row with the columns of :func:`text_measures`."""
    words, some = F.col("n_words"), F.col("n_words") >= LEAST_WORDS
    per_word = lambda name: F.try_divide(F.col(name), words)
    length = per_word("word_chars")
    return [
        _vote(per_word("n_symbols"), 0.05, 0.3, some),
        _vote(1 - per_word("n_plain_words"), 0.2, 0.4, some & (length <= 12)),
        _vote(per_word("n_shouts"), 0.15, 0.5, some),
        _vote(F.try_divide("n_capitals", "word_chars"), 0.15, 0.5, some),
        _vote(F.try_divide("n_dup_lines", "n_lines"), 0.1, 0.3, F.col("n_lines") > 3),
        _vote(per_word("n_repeat_words"), 0.1, 0.2, some),
        _vote(1 - per_word("n_distinct"), 0.7, 0.9, words.between(LEAST_WORDS, 2000)),
        F.when(some & ((length < 2) | (length > 40)), _BAD).when(some & length.between(3, 12), _GOOD).otherwise(_ABSTAIN),
    ]


def _posterior(model: Column, votes: Column) -> Column:
    """Probability that a document with these votes is good."""
    def evidence(side: str) -> Column:
        return F.aggregate(F.zip_with(model["rates"], votes, lambda r, v: F.ln(F.element_at(r[side], v + 1))), F.lit(0.0), lambda a, b: a + b)

    return 1 / (1 + F.exp(F.ln((1 - model["prior"]) / model["prior"]) + evidence("bad") - evidence("good")))


def estimate_votes(ballots: DataFrame, rules: int, rounds: int = ROUNDS, smoothing: float = SMOOTHING) -> DataFrame:
    """``(votes, probability)`` for each way to vote, from ``ballots`` with ``votes`` and the number ``n`` of documents.

    There are at most ``3**rules`` ways to vote, however many documents. The first
    round takes nine documents in ten for good, and bad votes for rare on these and
    common on the others.
    """
    table = ballots.agg(F.array_sort(F.collect_list(F.struct("votes", F.col("n").cast("double").alias("n")))).alias("table"))
    side = lambda *shares: F.array(*(F.lit(float(s)) for s in shares))
    rates = F.array_repeat(F.struct(side(0.02, 0.1, 0.88).alias("good"), side(0.4, 0.1, 0.5).alias("bad")), rules)
    start = F.struct(F.lit(0.9).alias("prior"), rates.alias("rates"))

    def total(weighed: Column, name: str, counts: Callable[[Column], Column] | None = None) -> Column:
        return F.aggregate(weighed, F.lit(0.0), lambda s, x: s + (F.when(counts(x), x[name]).otherwise(0.0) if counts else x[name]))

    def better(model: Column, _: Column) -> Column:
        weighed = F.transform("table", lambda x: _once(_posterior(model, x["votes"]), lambda p: F.struct(
            x["votes"].alias("votes"), (x["n"] * p).alias("good"), (x["n"] * (1 - p)).alias("bad"))))

        def refit(w: Column) -> Column:
            def shares(rule: Column, name: str, all_: Column) -> Column:
                return F.transform(F.array(*map(F.lit, range(3))), lambda v: (total(w, name, lambda x: F.element_at(x["votes"], rule) == v) + smoothing) / (all_ + 3 * smoothing))

            return _once(F.struct(total(w, "good").alias("good"), total(w, "bad").alias("bad")), lambda t: F.struct(
                ((t["good"] + smoothing) / (t["good"] + t["bad"] + 2 * smoothing)).alias("prior"),
                F.transform(F.sequence(F.lit(1), F.lit(rules)), lambda j: F.struct(shares(j, "good", t["good"]).alias("good"), shares(j, "bad", t["bad"]).alias("bad"))).alias("rates")))

        return _once(weighed, refit)

    fitted = table.withColumn("model", F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, better))
    return fitted.select("model", F.inline("table")).select("votes", _posterior(F.col("model"), F.col("votes")).alias("probability"))


def judge_quality(docs: DataFrame, text: str = "text", key: str = "doc_id", keep_from: float = KEEP_FROM) -> DataFrame:
    """One row for each document: ``key``, the counts of its text, ``base_failed``, ``probability`` of being good, and ``kept``.

    ``base_failed`` marks texts too short or too repetitive to judge otherwise; they are
    never kept. The others are kept from a probability of ``keep_from``. Null texts have no words.
    Equal texts get equal results; a table of any size, or none, gives its own estimate.
    """
    measured = docs.select(F.col(key).alias("key"), text_measures(F.col(text)).alias("m")).select(
        "key", "m.text.words.*", "m.text.word_chars", "m.lines.*", *(f"m.{n}" for n in _PATTERNS))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    votes = rule_votes()
    voted = saved(measured.withColumn("votes", F.array(*votes)).withColumn("base_failed", failed), "quality-votes")
    ballots = voted.groupBy("votes").agg(F.count(F.when(~F.col("base_failed"), 1)).alias("n"))
    ways = saved(estimate_votes(ballots, len(votes)), "quality-estimate")
    return voted.join(F.broadcast(ways), "votes").select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("probability") >= keep_from)).alias("kept"), "probability", "votes")
