"""Streaming jobs over app events arriving as Parquet files.

Each job is a Structured Streaming query with a checkpoint folder, so a
restart resumes from the last committed micro-batch without losing or
repeating input. Results are written idempotently per micro-batch:

* additive or bounded results (hourly counts, daily actives) keep their
  state in Spark's state store and rewrite the small result table;
* the daily funnel, which late rows can revise arbitrarily, lands each
  micro-batch's narrow rows in a staging table keyed by batch id, then
  recomputes only the result partitions the batch touched from the staging
  table (dynamic partition overwrite);
* sessions are stored as each micro-batch sees them and merged when read, so
  a micro-batch reads nothing but its own events. Carts and payments are kept the same way.

Replaying a batch after a failure rewrites the same staging folder and the
same partitions, so every job is exactly-once end to end.
"""

from __future__ import annotations



from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions import has_params, local_date, local_datetime, param_string
from growthlens.operators import abandoned as AC
from growthlens.operators import funnel as FN
from growthlens.operators import sessions as SS
from growthlens.operators.cleaning import distinct_by_day, new_rows, split_invalid
from growthlens.plans.funnel import END, START
from growthlens.plans.ingest import APP_LOG_COLUMNS
from growthlens.sources import SCHEMAS, job_output_dir, read_stream, write_table
from growthlens.sources.tables import path_kind


def _exists(spark: SparkSession, path: str) -> bool:
    return path_kind(spark, path) is not None


def _start(writer, checkpoint: str, processing_time: str | None):
    """Start a stream: until the available input is drained when
    ``processing_time`` is None, else continuously every ``processing_time``."""
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _drain(query) -> None:
    query.awaitTermination()


# --- ingestion -------------------------------------------------------------


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Apply one micro-batch of raw events to the clean table and quarantine."""
    spark = batch.sparkSession
    valid, bad = split_invalid(batch, ["event_timestamp", "event_date"])
    write_table(bad, f"{out_dir}/quarantine/batch_id={batch_id}")
    clean = f"{out_dir}/clean"
    if _exists(spark, clean):
        existing = spark.read.schema(SCHEMAS["app_logs"]).parquet(clean)
        fresh = new_rows(valid, existing, APP_LOG_COLUMNS, "event_date").hint("rebalance", "event_date")
    else:
        fresh = distinct_by_day(valid, APP_LOG_COLUMNS, "event_date")
    fresh.write.mode("append").partitionBy("event_date").parquet(clean)


def start_stream_ingest(
    spark: SparkSession,
    source: str,
    out_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start ingesting arriving event files into ``<out_dir>/clean`` (quarantine
    in ``<out_dir>/quarantine``); returns the StreamingQuery."""
    events = read_stream(spark, source, "app_logs", max_files_per_trigger)
    writer = events.writeStream.foreachBatch(lambda df, i: ingest_batch(df, i, out_dir))
    return _start(writer, f"{out_dir}/_checkpoint", processing_time)


def stream_ingest_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest app events into the clean event table (drains the input, then returns the table)."""
    out = job_output_dir(spark, "stream_ingest_app_logs", data_dir)
    _drain(start_stream_ingest(spark, data_dir, out))
    return spark.read.schema(SCHEMAS["app_logs"]).parquet(f"{out}/clean").select(*APP_LOG_COLUMNS)


# --- daily funnel ------------------------------------------------------------


def _funnel_rows(batch: DataFrame) -> DataFrame:
    names = sorted({n for n, _ in FN.DEFAULT_STEPS})
    return batch.where(
        F.col("event_name").isin(names)
        & F.col("event_date").between(F.lit(START), F.lit(END))
        & has_params("event_params")
    ).select(
        *FN.EVENT_KEY_WITH_PLATFORM,
        param_string("event_params", "firebase_screen").alias("screen"),
    )


# Staged funnel rows; event_date and batch_id come from the folder names.
FUNNEL_STAGING_SCHEMA = (
    "event_timestamp bigint, event_name string, user_id bigint, user_pseudo_id string, platform string, "
    "screen string, batch_id bigint, event_date date"
)


def funnel_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    staging = f"{out_dir}/staging"
    write_table(_funnel_rows(batch), f"{staging}/batch_id={batch_id}", partition_by=["event_date"])
    touched = _funnel_rows(batch).select("event_date").distinct()
    staged = (
        spark.read.schema(FUNNEL_STAGING_SCHEMA).parquet(staging).join(touched, "event_date", "left_semi")
    )
    events = staged.groupBy(*FN.EVENT_KEY_WITH_PLATFORM).agg(F.max("screen").alias("screen"))
    label = F.concat(F.col("event_name"), F.lit("-"), F.col("screen"))
    counts = (
        events.select("event_date", "user_pseudo_id", label.alias("screen_view"))
        .withColumn("step_number", FN.step_number(F.col("screen_view")))
        .where(F.col("step_number").isNotNull())
        .distinct()
        .groupBy("event_date", "screen_view", "step_number")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    # A row without a step replaces a date whose last step has gone.
    emptied = touched.select(
        "event_date", F.lit(None).cast("string").alias("screen_view"), F.lit(None).cast(counts.schema["step_number"].dataType).alias("step_number"),
        F.lit(0).cast("bigint").alias("cnt"),
    )
    write_table(counts.unionByName(emptied), f"{out_dir}/result", partition_by=["event_date"], dynamic=True)


def start_funnel_daily_stream(
    spark: SparkSession, source: str, out_dir: str, processing_time: str | None = None
):
    """Start keeping the daily open funnel in ``<out_dir>/result``; returns the StreamingQuery.

    Each date also has a row without a step; :func:`funnel_result` reads the table without these.
    """
    events = read_stream(spark, source, "app_logs")
    writer = events.writeStream.foreachBatch(lambda df, i: funnel_batch(df, i, out_dir))
    return _start(writer, f"{out_dir}/_checkpoint", processing_time)


def funnel_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily open funnel that the stream keeps in ``out_dir``."""
    return spark.read.schema("screen_view string, step_number bigint, cnt bigint, event_date date").parquet(
        f"{out_dir}/result"
    ).where(F.col("step_number").isNotNull()).select("event_date", "screen_view", "step_number", "cnt")


def funnel_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open funnel kept current as events arrive (drains the input, then returns it)."""
    out = job_output_dir(spark, "funnel_daily_stream", data_dir)
    _drain(start_funnel_daily_stream(spark, data_dir, out))
    if not _exists(spark, f"{out}/result"):
        return FN.open_funnel(spark.createDataFrame([], SCHEMAS["app_logs"]), START, END)
    return funnel_result(spark, out)


# --- daily active users and hourly volume (state store) ---------------------


def start_daily_active_users_stream(
    spark: SparkSession, source: str, out_dir: str, processing_time: str | None = None
):
    """Start keeping daily active devices in ``<out_dir>/result``; returns the StreamingQuery.

    The stream keeps the distinct (date, device) pairs in the state store and
    the per-date counts in a streaming aggregate; each micro-batch rewrites
    the result table (one row per date). Late rows count on their own date
    however late, so the state keeps every pair (use a RocksDB state store
    for large volumes).
    """
    events = read_stream(spark, source, "app_logs")
    counts = (
        events.where(F.col("event_timestamp").isNotNull())
        .select(local_date("event_timestamp").alias("local_date"), "user_pseudo_id")
        .dropDuplicates(["local_date", "user_pseudo_id"])
        .groupBy("local_date")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    table = f"{out_dir}/result"
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda df, i: write_table(df, table))
    return _start(writer, f"{out_dir}/_checkpoint", processing_time)


def daily_active_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active devices kept current as events stream in (drains the input, then returns it)."""
    out = job_output_dir(spark, "daily_active_users_stream", data_dir)
    _drain(start_daily_active_users_stream(spark, data_dir, out))
    return spark.read.schema("local_date date, active_users bigint").parquet(f"{out}/result")


# Seoul keeps a whole-hour offset, so its hours start where the epoch's do.
HOUR_MICROS = 3_600_000_000


def start_hourly_event_counts_stream(
    spark: SparkSession, source: str, out_dir: str, processing_time: str | None = None
):
    """Start counting events per Seoul hour and event name into ``<out_dir>/result``."""
    events = read_stream(spark, source, "app_logs")
    counts = (
        events.where(F.col("event_timestamp").isNotNull())
        .select(
            local_datetime(F.col("event_timestamp") - F.pmod("event_timestamp", F.lit(HOUR_MICROS))).alias("hour_start"),
            "event_name",
        )
        .groupBy("hour_start", "event_name")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    table = f"{out_dir}/result"
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda df, i: write_table(df, table))
    return _start(writer, f"{out_dir}/_checkpoint", processing_time)


def hourly_event_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per Seoul hour and event name, every delivery counted (drains the input, then returns it)."""
    out = job_output_dir(spark, "hourly_event_counts_stream", data_dir)
    _drain(start_hourly_event_counts_stream(spark, data_dir, out))
    return spark.read.schema("hour_start timestamp_ntz, event_name string, events bigint").parquet(f"{out}/result")


# --- sessions ---------------------------------------------------------------


SESSION_PART_DDL = "user_pseudo_id string, session_start bigint, session_end bigint, events bigint, batch_id bigint"


def sessions_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store the sessions within one micro-batch, under its own number.

    Nothing else is read or rewritten, however late the events are: sessions of
    different micro-batches are merged by whoever reads the result. A repeated
    micro-batch replaces its own folder.
    """
    parts = SS.session_summary(batch).select("user_pseudo_id", "session_start", "session_end", "events")
    write_table(parts, f"{out_dir}/parts/batch_id={batch_id}")


def start_sessionize_stream(spark: SparkSession, source: str, out_dir: str, processing_time: str | None = None):
    """Start maintaining app sessions below ``out_dir``; returns the StreamingQuery."""
    events = read_stream(spark, source, "app_logs")
    writer = events.writeStream.foreachBatch(lambda df, i: sessions_batch(df, i, out_dir))
    return _start(writer, f"{out_dir}/_checkpoint", processing_time)


def sessions_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions of all events that the stream has taken in so far."""
    return SS.merged_sessions(spark.read.schema(SESSION_PART_DDL).parquet(f"{out_dir}/parts"))


def sessionize_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """App sessions maintained from the event stream, revised when late events arrive."""
    out = job_output_dir(spark, "sessionize_stream", data_dir)
    _drain(start_sessionize_stream(spark, data_dir, out))
    return sessions_result(spark, out)


# --- carts ------------------------------------------------------------------


CART_STEP_DDL = "user_pseudo_id string, session_id string, t bigint, user_id bigint, food_id bigint, batch_id bigint"


def carts_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store the distinct cart and payment clicks of one micro-batch, under its own number.

    A late payment withdraws a cart and a late food adds to one when the result
    is next read. A repeated micro-batch replaces its own folder.
    """
    write_table(AC.cart_steps(batch), f"{out_dir}/steps/batch_id={batch_id}")


def start_abandoned_carts_stream(spark: SparkSession, source: str, out_dir: str, processing_time: str | None = None):
    """Start following carts and payments below ``out_dir``; returns the StreamingQuery."""
    events = read_stream(spark, source, "app_logs")
    writer = events.writeStream.foreachBatch(lambda df, i: carts_batch(df, i, out_dir))
    return _start(writer, f"{out_dir}/_checkpoint", processing_time)


def abandoned_carts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The carts left without a payment, by all events that the stream has taken in so far."""
    return AC.abandoned_carts(spark.read.schema(CART_STEP_DDL).parquet(f"{out_dir}/steps").drop("batch_id"))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foods left in carts without a payment, kept current from the event stream, so that reminders can be sent."""
    out = job_output_dir(spark, "abandoned_carts", data_dir)
    _drain(start_abandoned_carts_stream(spark, data_dir, out))
    return abandoned_carts_result(spark, out)


ABANDONED_CARTS_SQL = """
WITH e AS (
  SELECT user_pseudo_id AS u, event_timestamp AS t, event_name AS name, user_id,
         list_max(list_transform(list_filter(event_params, lambda e: e.key = 'session_id'), lambda e: e.value.string_value)) AS s,
         list_max(list_transform(list_filter(event_params, lambda e: e.key = 'food_id'), lambda e: e.value.int_value)) AS food
  FROM app_logs WHERE event_timestamp IS NOT NULL AND event_name IN ('click_cart', 'click_payment')),
c AS (SELECT *, max(t) OVER (PARTITION BY u, s) AS last_t FROM e WHERE name = 'click_cart' AND s IS NOT NULL AND food IS NOT NULL)
SELECT u AS user_pseudo_id, s AS session_id, max(t) AS last_cart_timestamp, max(user_id) AS user_id, list_sort(list(DISTINCT food)) AS foods
FROM c WHERE NOT EXISTS (SELECT 1 FROM e p WHERE p.name = 'click_payment' AND p.u = c.u AND p.t BETWEEN c.t AND c.last_t + 3600000000)
GROUP BY u, s
"""

HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', make_timestamp(event_timestamp) + INTERVAL 9 HOUR) AS hour_start, event_name,
       CAST(count(*) AS BIGINT) AS events
FROM app_logs WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
"""
