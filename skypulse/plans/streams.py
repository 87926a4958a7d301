"""Streaming jobs run to completion over the landed tables, and their batch counterparts.

Each function starts the live job against the archive standing in for the topic, lets it
consume everything available (`availableNow`), and reads the sink back as a table. Lakes and
checkpoints go to a fresh folder below the shared checkpoint folder. The production triggers
(10 or 15 seconds) are the defaults of the jobs in `skypulse.streaming.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skypulse.operators import lstm
from skypulse.plans.feed import parse_messages_v3, sequence_frames
from skypulse.operators.ordered import CHUNK, OrderKey, with_chunks
from skypulse.plans.models import saved_boosted, saved_forest
from skypulse.schemas import LAKE_COLUMNS, TOPICS
from skypulse.session import materialize, read_table, table_path, use_utc, work_path
from skypulse.sources.messages import one_copy_each, parse_messages, read_messages
from skypulse.sources.sinks import console_sink, read_batch_folders
from skypulse.streaming import jobs as J
from skypulse.streaming import live_status

MESSAGES_TABLE = "weather_messages"
LAKE_TABLE = "scored_readings"
PARAMS_TABLE = "forecast_params"
SCORED_LAKE_COLUMNS = ["kafka_partition", "kafka_offset"] + LAKE_COLUMNS


def _run_dir(spark: SparkSession, job: str) -> str:
    return work_path(spark, "streams", job, unique=True)


def read_topic_messages(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """Land every message of the chosen topics once, bytes untouched, and read the landing back."""
    use_utc(spark)
    run = _run_dir(spark, "landing")
    topics = list(topics) if topics is not None else sorted(TOPICS.values())
    src = J.read_messages_stream(spark, table_path(data_dir, MESSAGES_TABLE), topics=topics)
    J.finish(J.land_messages(src, f"{run}/lake", f"{run}/checkpoint", trigger="availableNow"))
    return one_copy_each(spark.read.parquet(f"{run}/lake"))


def append_lake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scored rows into a Parquet lake with a checkpoint and read the lake back."""
    use_utc(spark)
    run = _run_dir(spark, "append_lake")
    src = J.lake_stream(spark, table_path(data_dir, LAKE_TABLE))
    J.finish(J.append_lake(src, f"{run}/lake", f"{run}/checkpoint", trigger="availableNow"))
    return spark.read.parquet(f"{run}/lake").select(*LAKE_COLUMNS)


def idempotent_batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scored rows into one folder per micro-batch and read them back with the batch number."""
    use_utc(spark)
    run = _run_dir(spark, "batch_append")
    src = J.lake_stream(spark, table_path(data_dir, LAKE_TABLE))
    J.finish(J.append_batches(src, f"{run}/lake", f"{run}/checkpoint", trigger="availableNow"))
    return read_batch_folders(spark, f"{run}/lake").select(*LAKE_COLUMNS, "batch_id")


def serve_live_status(spark: SparkSession, data_dir: str, run: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Keep the live status of all cities and of each one in a small table, fed by the stream of scored rows.

    Another run with the same `run` folder goes on from its checkpoint.
    """
    use_utc(spark)
    run = run or _run_dir(spark, "live_status")
    src = J.lake_stream(spark, table_path(data_dir, LAKE_TABLE), max_files_per_trigger)
    J.finish(live_status.keep_status(src, run, trigger="availableNow"))
    return live_status.read_status(spark, run)


def keyed_buffer_stream(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Keep each city's last ten complete readings in stream state and emit the sequence ending at every reading."""
    use_utc(spark)
    run = _run_dir(spark, "keyed_buffer")
    src = J.messages_stream(spark, source or table_path(data_dir, MESSAGES_TABLE), "v3", once=True)
    J.finish(J.keyed_buffer_query(src, f"{run}/lake", f"{run}/checkpoint", trigger="availableNow"))
    return spark.read.parquet(f"{run}/lake")


def sequence_model(spark: SparkSession, data_dir: str):
    """The sequence network's parameters and scaler from the parameter table."""
    return lstm.params_from_table(read_table(spark, data_dir, PARAMS_TABLE))


def stream_sequence_scoring(spark: SparkSession, data_dir: str, source: str | None = None,
                            run: str | None = None, max_files_per_trigger=None, preview_rows: int = 20) -> DataFrame:
    """The live sequence job over the archive; returns the lake it wrote."""
    use_utc(spark)
    run = run or _run_dir(spark, "sequence_scoring")
    theta, mean, std = sequence_model(spark, data_dir)
    # A copy of a message must not enter a city's buffer again, however late it comes.
    src = J.messages_stream(spark, source or table_path(data_dir, MESSAGES_TABLE), "v3", max_files_per_trigger,
                            once=True)
    J.finish(J.sequence_scoring_query(src, theta, mean, std, f"{run}/lake", f"{run}/checkpoint",
                                      trigger="availableNow", preview_rows=preview_rows))
    return read_batch_folders(spark, f"{run}/lake").select(*SCORED_LAKE_COLUMNS)


def backfill_sequence_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the sequence-scored lake in batch from the whole archive and write it as Parquet.

    Buffers come from chunked trailing windows instead of state, so a city with a large share of
    the archive spreads over many tasks; the rows equal the live job's.
    """
    use_utc(spark)
    theta, mean, std = sequence_model(spark, data_dir)
    frames = sequence_frames(parse_messages_v3(spark, data_dir))
    scored = J.score_buffered(frames, theta, mean, std)
    out = out_dir or f"{_run_dir(spark, 'backfill')}/lake"
    scored.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def quarantine_messages(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Append the messages that no scoring job can use to a table of their own, and read it back.

    Another run with the same `run` folder goes on from its checkpoint.
    """
    use_utc(spark)
    run = run or _run_dir(spark, "quarantine")
    src = J.read_messages_stream(spark, table_path(data_dir, MESSAGES_TABLE), topics=sorted(TOPICS.values()))
    J.finish(J.append_lake(J.rejected_messages(src), f"{run}/rejected", f"{run}/checkpoint", "availableNow"))
    return one_copy_each(spark.read.parquet(f"{run}/rejected"))


def _forest_stream(spark, data_dir, once=False):
    model = saved_forest(spark, data_dir)
    src = J.messages_stream(spark, table_path(data_dir, MESSAGES_TABLE), "v1", once=once)
    return J.forest_scored(src, model)


def _boosted_stream(spark, data_dir, once=False):
    model = saved_boosted(spark, data_dir)
    src = J.messages_stream(spark, table_path(data_dir, MESSAGES_TABLE), "v2", once=once)
    return J.boosted_scored(src, model)


def stream_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-generation live job: forest predictions appended to a Parquet lake."""
    use_utc(spark)
    run = _run_dir(spark, "forest_scoring")
    J.finish(J.append_lake(_forest_stream(spark, data_dir), f"{run}/lake", f"{run}/checkpoint", "availableNow"))
    return one_copy_each(spark.read.parquet(f"{run}/lake"))


def stream_boosted_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-generation live job: clamped boosted-tree predictions appended to a Parquet lake."""
    use_utc(spark)
    run = _run_dir(spark, "boosted_scoring")
    J.finish(J.append_lake(_boosted_stream(spark, data_dir), f"{run}/lake", f"{run}/checkpoint", "availableNow"))
    return one_copy_each(spark.read.parquet(f"{run}/lake"))


def window_averages_stream(spark: SparkSession, data_dir: str, preview_rows: int = 20) -> DataFrame:
    """First-generation window summary; each batch's changed windows are printed untruncated."""
    use_utc(spark)
    run = _run_dir(spark, "window_averages")
    windows = J.window_averages(J.for_windows(_forest_stream(spark, data_dir, once=True)), watermark=None)
    J.finish(J.window_summary_sink(windows, f"{run}/windows", f"{run}/checkpoint", trigger="availableNow",
                                   preview_rows=preview_rows))
    return _final(spark, f"{run}/windows", windows.columns)


def window_volatility_stream(spark: SparkSession, data_dir: str, preview_rows: int = 20) -> DataFrame:
    """Second-generation window summary with volatility; changed windows are printed untruncated."""
    use_utc(spark)
    run = _run_dir(spark, "window_volatility")
    windows = J.window_volatility(J.for_windows(_boosted_stream(spark, data_dir, once=True)), watermark=None)
    J.finish(J.window_summary_sink(windows, f"{run}/windows", f"{run}/checkpoint", trigger="availableNow",
                                   preview_rows=preview_rows))
    return _final(spark, f"{run}/windows", windows.columns)


def _final(spark, path, columns):
    final = J.final_windows(spark, path)
    if final is None:
        return spark.createDataFrame([], spark.range(0).select(
            *[F.lit(None).alias(c) for c in columns]).schema)
    return final.select(*columns)


def volatility_windows_unscored(messages: DataFrame, watermark=J.WATERMARK) -> DataFrame:
    """Second-generation window volatility straight from parsed readings (no model)."""
    parsed = parse_messages(messages, "v2")
    rows = parsed.filter(F.col("event_time").isNotNull() & F.col("temperature").isNotNull()
                         & ~F.isnan("temperature"))
    return J.window_volatility(rows, "event_time", watermark, with_position=False, with_pm25=False)


def resume_window_query(spark: SparkSession, source: str, windows: str, checkpoint: str, max_files_per_trigger=None):
    """One run of the restartable window summary; call again with the same folders to resume."""
    src = J.messages_stream(spark, source, "v2", max_files_per_trigger, once=True)
    return J.finish(J.window_summary_sink(volatility_windows_unscored(src), windows, checkpoint, "availableNow"))


def read_final_windows(spark: SparkSession, windows: str) -> DataFrame:
    """The newest version of every window of a restartable window summary."""
    cols = ["window_start", "window_end", "city", "avg_temp", "temp_volatility", "events_processed", "is_anomaly"]
    return _final(spark, windows, cols)


def stream_fan_out(spark: SparkSession, data_dir: str, print_windows: bool = False) -> DataFrame:
    """One parsed, scored stream feeding two sinks at their own triggers: the lake (append) and
    the window summary (update). Returns one row per sink with the rows it holds."""
    use_utc(spark)
    run = _run_dir(spark, "fan_out")
    scored = _boosted_stream(spark, data_dir, once=True)
    lake_q = J.append_lake(scored, f"{run}/lake", f"{run}/lake_checkpoint", "availableNow")
    windows = J.window_volatility(J.for_windows(scored), watermark=None)
    win_q = J.window_summary_sink(windows, f"{run}/windows", f"{run}/window_checkpoint", "availableNow")
    queries = [lake_q, win_q]
    if print_windows:
        queries.append(console_sink(windows, trigger="availableNow"))
    for q in queries:
        J.finish(q)
    lake_rows = one_copy_each(spark.read.parquet(f"{run}/lake")).count()
    final = J.final_windows(spark, f"{run}/windows")
    window_rows = final.count() if final is not None else 0
    return spark.createDataFrame([("lake", int(lake_rows), f"{run}/lake"), ("window_summary", int(window_rows),
                                  f"{run}/windows")], "sink string, rows bigint, path string")


def late_row_drops(spark: SparkSession, data_dir: str, generation: str = "v2", delay_minutes: int = 10,
                   chunk_rows: int = 100_000) -> DataFrame:
    """Rows of a topic that an event-time watermark of `delay_minutes` drops from the window summary.

    Messages are taken in arrival order (kafka_ts, partition, offset). A row is dropped when its
    window had closed: when the window's end is not after the newest event time seen before minus the delay. Spark moves
    the watermark once per micro-batch, so a live job drops a subset of these rows; this is the
    bound for a job that sees one row per batch. Arrivals are cut into chunks of about
    `chunk_rows` rows; the running maximum is computed inside each chunk and carried across
    chunks through the small per-chunk table, so no task sees more than one chunk.
    """
    use_utc(spark)
    msgs = read_messages(spark, table_path(data_dir, MESSAGES_TABLE), topics=[TOPICS[generation]])
    rows = parse_messages(msgs, generation, keep=("kafka_partition", "kafka_offset", "kafka_ts")).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "city", "event_time")
    rows = with_chunks(materialize(rows), [], [OrderKey(c) for c in ("kafka_ts", "kafka_partition", "kafka_offset")], chunk_rows)
    per_chunk = rows.groupBy(CHUNK).agg(F.max("event_time").alias("_cmax"))
    before = Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.withColumn("_prev", F.max("_cmax").over(before)).select(CHUNK, "_prev")
    arrival = Window.partitionBy(CHUNK).orderBy("kafka_ts", "kafka_partition", "kafka_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    seen = rows.withColumn("_within", F.max("event_time").over(arrival)).join(carried, CHUNK)
    newest = F.greatest(F.col("_within"), F.col("_prev"))
    watermark = newest - F.make_dt_interval(mins=F.lit(delay_minutes))
    flagged = seen.withColumn("watermark", watermark).filter(
        F.col("event_time").isNotNull() & (F.window("event_time", J.WINDOW)["end"] <= F.col("watermark")))
    return flagged.select(
        "kafka_partition", "kafka_offset", "city", "event_time", "kafka_ts", "watermark",
        F.window("event_time", J.WINDOW)["start"].alias("window_start"),
        ((F.unix_micros("watermark") - F.unix_micros("event_time")) / 1e6).alias("late_seconds"))
