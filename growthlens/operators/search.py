"""Search-term reports.

Search terms arrive as free text: mixed scripts, stray white space, any case
and sometimes very long. A term is normalised by turning every run of white
space into one space, trimming and lower-casing; the whole text is kept
(nothing is cut to a prefix).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import local_date, param_string, week_start
from growthlens.functions.time import DEFAULT_TZ, MICROS_PER_HOUR
from growthlens.operators.following import with_following

# White space collapsed inside a search term: space, tab, line breaks, form feed.
WHITE_SPACE = "[ \\t\\n\\r\\f]+"
# The same for every character that Unicode counts as white space.
UNICODE_WHITE_SPACE = "\\p{IsWhite_Space}+"


def normalise_term(term: Column, white_space: str = WHITE_SPACE) -> Column:
    return F.lower(F.trim(F.regexp_replace(term, white_space, " ")))


def weekly_top_terms(app_logs: DataFrame, top: int = 20, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per Sunday week: the ``top`` most searched normalised terms, ties kept.

    Searches are distinct (device, time, term) events, so repeated deliveries
    count once; searchers are distinct devices. Empty terms are skipped. The
    rank filter is applied per week before the shuffle as well.
    """
    ts = F.col("event_timestamp")
    searches = (
        app_logs.where((F.col("event_name") == "click_search") & ts.isNotNull())
        .select(
            "user_pseudo_id",
            "event_timestamp",
            normalise_term(param_string("event_params", "search_term")).alias("term"),
        )
        .where(F.col("term").isNotNull() & (F.col("term") != ""))
        .distinct()
    )
    per_term = searches.groupBy(week_start(local_date("event_timestamp", tz)).alias("week_start"), "term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_pseudo_id").alias("searchers")
    )
    w = Window.partitionBy("week_start").orderBy(F.desc("searches"))
    return per_term.withColumn("rk", F.rank().over(w).cast("bigint")).where(F.col("rk") <= top)


def search_outcomes(app_logs: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Per normalised term: its ``searches``, and how many led to a food before the session's next search.

    A search leads to a food if its session clicks one or puts one in the cart
    at the same time or later, but before the next later search. Repeated
    deliveries of a search count once; searches without a term or session are left out.
    """
    searching = F.col("event_name") == "click_search"
    term = normalise_term(param_string("event_params", "search_term"), UNICODE_WHITE_SPACE)
    rows = app_logs.where(
        F.col("event_name").isin("click_search", "click_food", "click_cart") & F.col("event_timestamp").isNotNull()
    ).select(
        "user_pseudo_id",
        param_string("event_params", "session_id").alias("session_id"),
        F.col("event_timestamp").alias("t"),
        searching.alias("searching"),
        F.when(searching, term).alias("search_term"),
    )
    named = ~F.col("searching") | (F.col("search_term") != "")
    steps = rows.where(F.col("session_id").isNotNull() & named).distinct()
    marks = {"next_search": (F.col("searching"), 1), "next_food": (~F.col("searching"), 0)}
    followed = with_following(steps, ["user_pseudo_id", "session_id"], "t", marks, bucket_micros).where("searching")
    found = F.col("next_food").isNotNull() & (F.col("next_search").isNull() | (F.col("next_food") < F.col("next_search")))
    return followed.groupBy("search_term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(found).alias("successful")
    ).withColumn("success_rate", F.col("successful") / F.col("searches"))
