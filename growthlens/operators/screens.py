"""Ways through the app: moves between screens and the paths that many sessions share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import param_string
from growthlens.functions.time import MICROS_PER_HOUR
from growthlens.sources.tables import saved


def _timed_views(app_logs: DataFrame) -> DataFrame:
    views = app_logs.where((F.col("event_name") == "screen_view") & F.col("event_timestamp").isNotNull()).select(
        "user_pseudo_id",
        param_string("event_params", "session_id").alias("session_id"),
        F.col("event_timestamp").alias("t"),
        param_string("event_params", "firebase_screen").alias("screen"),
    )
    return views.where(F.col("session_id").isNotNull() & F.col("screen").isNotNull())


def screen_views(app_logs: DataFrame) -> DataFrame:
    """Distinct ``(user_pseudo_id, session_id, t, screen)`` of all timed views of a screen within a session."""
    return _timed_views(app_logs).distinct()


def screen_moves(app_logs: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """How often people move from one screen to the next within a session, and each move's share.

    A session's last view moves to NULL. Views are put in order within time
    buckets; the step from one bucket to the next is read off the buckets' first
    and last views, so a session that never ends fills no single task.
    """
    views = screen_views(app_logs).withColumn("bucket", F.floor(F.col("t") / bucket_micros))
    session = ["user_pseudo_id", "session_id"]
    ordered = Window.partitionBy(*session, "bucket").orderBy("t", "screen")
    inside = views.select(F.col("screen").alias("from_screen"), F.lead("screen").over(ordered).alias("to_screen")).where(
        F.col("to_screen").isNotNull()
    )
    view = F.struct("t", "screen")
    edges = views.groupBy(*session, "bucket").agg(F.min(view).alias("first"), F.max(view).alias("last"))
    following = F.lead("first").over(Window.partitionBy(*session).orderBy("bucket"))["screen"]
    across = edges.select(F.col("last.screen").alias("from_screen"), following.alias("to_screen"))
    moves = inside.unionByName(across).groupBy("from_screen", "to_screen").agg(F.count(F.lit(1)).alias("moves"))
    total = F.sum("moves").over(Window.partitionBy("from_screen"))
    return moves.withColumn("share", F.col("moves") / total)


def session_steps(app_logs: DataFrame) -> DataFrame:
    """``(steps, sessions)``: each sequence of screens, repeats in a row merged, and how many sessions followed it."""
    views = F.array_sort(F.collect_set(F.struct("t", "screen")))["screen"]
    sessions = _timed_views(app_logs).groupBy("user_pseudo_id", "session_id").agg(views.alias("views"))
    steps = F.filter("views", lambda screen, k: (k == 0) | (screen != F.get("views", k - 1)))
    return sessions.groupBy(steps.alias("steps")).agg(F.count(F.lit(1)).alias("sessions"))


def _after(steps: Column, screen: Column) -> Column:
    """What follows the first ``screen`` of ``steps``."""
    return F.slice(steps, F.array_position(steps, screen).cast("int") + 1, F.greatest(F.size(steps), F.lit(1)))


def frequent_paths(steps: DataFrame, share: float = 0.01) -> DataFrame:
    """Every path of two or more screens that at least ``share`` of the sessions contain.

    A session contains a path if it shows its screens in that order, with any
    steps between. Paths grow by one screen at a time, and only frequent ones
    grow on, as no longer path can be more frequent. Of a session only what
    follows the earliest match of a path matters, so sessions with the same
    rest are counted together from then on. Paths are counted before any rest
    is cut, so only the rests of frequent paths are shuffled and stored.
    """
    steps = saved(steps, "session-steps")
    total = steps.agg(F.sum("sessions")).first()[0] or 0
    none = F.array().cast("array<string>")
    open_ = steps.select(none.alias("path"), F.col("steps").alias("rest"), "sessions")
    found: DataFrame | None = None
    while True:
        grown = open_.select("path", "rest", "sessions", F.explode(F.array_distinct("rest")).alias("screen"))
        counts = grown.groupBy("path", "screen").agg(F.sum("sessions").alias("sessions"))
        frequent = saved(counts.withColumn("share", F.col("sessions") / F.lit(total)).where(F.col("share") >= share), "frequent-paths")
        paths = frequent.select(F.concat("path", F.array("screen")).alias("path"), "sessions", "share")
        found = paths if found is None else found.unionByName(paths)
        if frequent.isEmpty():
            return found.where(F.size("path") > 1)
        rests = grown.join(frequent.select("path", "screen"), ["path", "screen"], "left_semi").select(
            F.concat("path", F.array("screen")).alias("path"), _after(F.col("rest"), F.col("screen")).alias("rest"), "sessions"
        )
        open_ = saved(rests.where(F.size("rest") > 0).groupBy("path", "rest").agg(F.sum("sessions").alias("sessions")), "path-rests")
