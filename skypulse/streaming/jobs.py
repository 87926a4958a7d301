"""Structured Streaming jobs of the live system.

Every job reads a stream, transforms it with the same operators as its batch form, and writes
to a sink with a checkpoint, so a restarted job resumes from stored offsets and state. On a
cluster the source is the topic (`read_topic_stream`); offline, the landed archive stands in
(`read_messages_stream`), with the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skypulse.functions import buffer_status, clamp_non_negative, is_present, parse_event_time, volatility_flag
from skypulse.operators import lstm
from skypulse.schemas import LAKE, PAYLOADS, TOPICS
from skypulse.session import stream_table
from skypulse.sources.messages import computed_once, json_field, json_object, parse_messages, read_messages_stream
from skypulse.sources.sinks import batch_folder_sink, parquet_stream_sink, write_batch_folder
from skypulse.streaming.state import keyed_buffer

FOREST_FEATURES = ["temperature", "humidity", "pressure", "wind_speed", "cloud"]
BOOSTED_FEATURES = ["latitude", "longitude", "month", "hour", "temperature", "humidity", "pressure",
                    "wind_speed", "cloud"]
SEQUENCE_FEATURES = BOOSTED_FEATURES
WATERMARK = "10 minutes"
WINDOW = "5 minutes"


def finish(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for a bounded (availableNow) query to end and surface its failure, if any."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def lake_stream(spark: SparkSession, path: str, max_files_per_trigger=None) -> DataFrame:
    """A Parquet lake (folder or single file) read as a stream with the lake schema."""
    return stream_table(spark, path, LAKE, max_files_per_trigger)


def with_lateness(sdf: DataFrame, ts: str = "event_time", delay: str = WATERMARK) -> DataFrame:
    """Event-time watermark: windows older than the newest event minus `delay` are finalised and
    evicted, and rows arriving for them are dropped by the stateful operators downstream."""
    return sdf.withWatermark(ts, delay)


def complete(df: DataFrame, cols) -> DataFrame:
    """Rows in which none of `cols` is null or NaN."""
    cond = None
    for c in cols:
        cond = is_present(c) if cond is None else cond & is_present(c)
    return df.filter(cond)


# ---------------------------------------------------------------------------------------------
# Landing and appending


def land_messages(messages: DataFrame, lake: str, checkpoint: str, trigger="10 seconds") -> StreamingQuery:
    """Land topic messages as they are (bytes untouched) into a Parquet lake."""
    cols = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "value"]
    return parquet_stream_sink(messages.select(*cols), lake, checkpoint, trigger)


def append_lake(rows: DataFrame, lake: str, checkpoint: str, trigger="10 seconds") -> StreamingQuery:
    """Append scored rows to the lake; the checkpoint makes restarts neither lose nor repeat rows."""
    return parquet_stream_sink(rows, lake, checkpoint, trigger)


def append_batches(rows: DataFrame, lake: str, checkpoint: str, trigger="15 seconds",
                   preview_rows: int = 0) -> StreamingQuery:
    """Write every non-empty micro-batch to `lake/batch_id=N`; a replayed batch overwrites its folder."""
    return batch_folder_sink(rows, lake, checkpoint, trigger, output_mode="append", preview_rows=preview_rows)


NEEDED_FIELDS = {"v1": FOREST_FEATURES, "v2": BOOSTED_FEATURES, "v3": ["city", "timestamp", *SEQUENCE_FEATURES]}


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that their topic's scoring job can't use, unchanged, with the reason and the bad fields.

    `reason` is `unreadable` for what is no JSON object in UTF-8, else `incomplete`. A field is bad if it is
    missing, null, NaN or of the wrong type; the timestamp also if it can't be parsed.
    """
    found = F.col("_object")

    def bad(generation: str) -> Column:
        names = []
        for field in sorted(NEEDED_FIELDS[generation]):
            value = json_field(found, field, PAYLOADS[generation][field].dataType.simpleString())
            if field == "timestamp":
                value = parse_event_time(value)
            fine = value.isNotNull() if field in ("city", "timestamp") else is_present(value)
            names.append(F.when(~fine, F.lit(field)))
        return F.array_join(F.array(*names), ", ")  # which leaves out nulls

    fields = F.coalesce(*[F.when(F.col("topic") == TOPICS[g], bad(g)) for g in NEEDED_FIELDS])
    cols = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "value"]
    told = messages.select(*cols, json_object("value").alias("_object")).select(*cols, computed_once(
        F.when(found.isNull(), "unreadable").otherwise("incomplete").alias("reason"),
        F.when(found.isNotNull(), fields).alias("fields")))
    return told.where("fields is null or fields <> ''").fillna("", ["fields"])


# ---------------------------------------------------------------------------------------------
# Tree scoring streams (first and second generation)


def forest_scored(messages: DataFrame, model) -> DataFrame:
    """First generation: parse, drop readings missing a feature, predict (not clamped)."""
    parsed = parse_messages(messages, "v1")
    rows = complete(parsed, FOREST_FEATURES).select(
        "kafka_partition", "kafka_offset", "city",
        *[F.col(c).cast("double").alias(c) for c in FOREST_FEATURES], "event_time")
    scored = model.transform(rows).withColumnRenamed("prediction", "predicted_pm2_5")
    return scored.select("kafka_partition", "kafka_offset", "city", *FOREST_FEATURES, "predicted_pm2_5",
                         F.col("event_time").alias("timestamp"))


def boosted_scored(messages: DataFrame, model) -> DataFrame:
    """Second generation: nine features, prediction clamped at zero."""
    parsed = parse_messages(messages, "v2")
    rows = complete(parsed, BOOSTED_FEATURES).select(
        "kafka_partition", "kafka_offset", "city",
        *[F.col(c).cast("double").alias(c) for c in BOOSTED_FEATURES], "event_time")
    scored = model.transform(rows).withColumn("predicted_pm2_5", clamp_non_negative("prediction"))
    return scored.select("kafka_partition", "kafka_offset", "city", "latitude", "longitude", *FOREST_FEATURES,
                         "predicted_pm2_5", F.col("event_time").alias("timestamp"))


def window_averages(scored: DataFrame, ts: str = "timestamp", watermark: str | None = WATERMARK) -> DataFrame:
    """Per 5-minute tumbling window and city: mean temperature, mean prediction, count."""
    rows = scored.filter(F.col(ts).isNotNull())
    if watermark:
        rows = with_lateness(rows, ts, watermark)
    agg = rows.groupBy(F.window(ts, WINDOW).alias("w"), "city").agg(
        F.avg("temperature").alias("avg_temp"), F.avg("predicted_pm2_5").alias("avg_pm2_5"),
        F.count(F.lit(1)).alias("events_processed"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "city",
                      "avg_temp", "avg_pm2_5", "events_processed")


def window_volatility(scored: DataFrame, ts: str = "timestamp", watermark: str | None = WATERMARK,
                      with_position: bool = True, with_pm25: bool = True) -> DataFrame:
    """Per 5-minute window and city: first position, mean and sample deviation of temperature,
    mean prediction, count and the anomaly flag (deviation above 1.0; 0.0 for one row)."""
    rows = scored.filter(F.col(ts).isNotNull())
    if watermark:
        rows = with_lateness(rows, ts, watermark)
    aggs = []
    if with_position:
        first = F.min_by(F.struct("latitude", "longitude"), F.struct(ts, "kafka_partition", "kafka_offset"))
        aggs.append(first.alias("first"))
    aggs += [F.avg("temperature").alias("avg_temp"), F.stddev_samp("temperature").alias("sd")]
    if with_pm25:
        aggs.append(F.avg("predicted_pm2_5").alias("avg_pm2_5"))
    aggs.append(F.count(F.lit(1)).alias("events_processed"))
    agg = rows.groupBy(F.window(ts, WINDOW).alias("w"), "city").agg(*aggs)
    vol = F.coalesce(F.col("sd"), F.lit(0.0))
    cols = [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "city"]
    if with_position:
        cols += [F.col("first.latitude").alias("lat"), F.col("first.longitude").alias("lon")]
    cols += ["avg_temp", vol.alias("temp_volatility")]
    if with_pm25:
        cols.append("avg_pm2_5")
    cols += ["events_processed", volatility_flag(vol).alias("is_anomaly")]
    return agg.select(*cols)


def window_summary_sink(windows: DataFrame, path: str, checkpoint: str, trigger="15 seconds",
                        preview_rows: int = 0) -> StreamingQuery:
    """Update-mode window summary: each batch's changed windows land in their own folder, and
    the newest version of a window is the one with the highest batch number."""
    return batch_folder_sink(windows, path, checkpoint, trigger, output_mode="update", preview_rows=preview_rows)


def final_windows(spark: SparkSession, path: str, key=("window_start", "city")) -> DataFrame:
    """The latest version of every window from an update-mode summary lake."""
    from skypulse.session import dir_is_empty

    if dir_is_empty(spark, path):
        return None
    versions = spark.read.parquet(path)
    cols = [c for c in versions.columns if c not in key and c != "batch_id"]
    latest = versions.groupBy(*key).agg(F.max_by(F.struct(*cols), "batch_id").alias("v"))
    return latest.select(*key, *[F.col(f"v.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------------------------------------
# Sequence scoring stream (third generation)


def complete_sequence_readings(messages: DataFrame) -> DataFrame:
    parsed = parse_messages(messages, "v3", keep=("kafka_partition", "kafka_offset", "kafka_ts"))
    return complete(parsed.filter(F.col("city").isNotNull() & F.col("event_time").isNotNull()), SEQUENCE_FEATURES)


def score_buffered(frames: DataFrame, theta, mean, std, n: int = 10) -> DataFrame:
    """Forecast full buffers with the sequence network: warm-up rows get 0.0 and a buffering
    status; from the n-th reading the scaled buffer is scored, with negative or NaN results
    clamped to 0.0."""
    scored = lstm.score_frames(frames, theta, "sequence", "_forecast", mean, std)
    pred = F.when(F.col("fill") < n, F.lit(0.0)).otherwise(clamp_non_negative("_forecast", nan_to_zero=True))
    pred = F.coalesce(pred, F.lit(0.0))
    return scored.select(
        "kafka_partition", "kafka_offset", "city", "timestamp", "latitude", "longitude", "temperature",
        "humidity", "pressure", "wind_speed", "cloud", pred.alias("predicted_pm2_5"),
        buffer_status("fill", n).alias("buffer_status"))


def sequence_scoring_query(messages: DataFrame, theta, mean, std, lake: str, checkpoint: str,
                           trigger="15 seconds", preview_rows: int = 20, n: int = 10) -> StreamingQuery:
    """Keep each city's last n readings in state, forecast from them and append to the lake.

    The stateful buffer runs in the stream; the network runs per micro-batch inside
    `foreachBatch`, batched with NumPy, and each batch lands in its own folder, so a replayed
    batch overwrites instead of duplicating.
    """
    frames = keyed_buffer(complete_sequence_readings(messages), n)

    def write(batch, batch_id):
        write_batch_folder(score_buffered(batch, theta, mean, std, n), batch_id, lake, preview_rows)

    writer = frames.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger in (None, "availableNow"):
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def keyed_buffer_query(messages: DataFrame, lake: str, checkpoint: str, trigger="15 seconds", n: int = 10):
    frames = keyed_buffer(complete_sequence_readings(messages), n).select(
        "kafka_partition", "kafka_offset", "city", "fill", "sequence")
    return parquet_stream_sink(frames, lake, checkpoint, trigger)


def messages_stream(spark: SparkSession, source: str, generation: str, max_files_per_trigger=None,
                    once: bool = False) -> DataFrame:
    """A topic generation's messages from the landed archive."""
    return read_messages_stream(spark, source, topics=[TOPICS[generation]], max_files_per_trigger=max_files_per_trigger,
                                once=once)


def for_windows(scored: DataFrame) -> DataFrame:
    """The branch of a scored stream that feeds windows: rows with an event time, behind a watermark.

    The watermark only closes windows: a late row counts as long as its own is open. The lake takes the
    stream itself, with all rows. A topic never repeats an offset; a landed archive that may do so is read
    with `once`.
    """
    return with_lateness(scored.filter(F.col("timestamp").isNotNull()), "timestamp")


# ---------------------------------------------------------------------------------------------
# Production entry points: the topic as source, the jobs' own triggers


def live_sequence_job(spark: SparkSession, servers: str, params_path: str, lake: str, checkpoint: str,
                      topic: str = TOPICS["v3"], max_offsets_per_trigger: int | None = 100_000,
                      trigger: str = "15 seconds") -> StreamingQuery:
    """Third-generation live job: buffer each city's readings from the topic, forecast with the
    stored sequence network and append every 15 seconds to the lake, with a preview per batch.
    `max_offsets_per_trigger` bounds a micro-batch and so what one busy city brings into a task."""
    from skypulse.sources.messages import read_topic_stream

    theta, mean, std = lstm.params_from_table(spark.read.parquet(params_path))
    src = read_topic_stream(spark, servers, [topic], max_offsets_per_trigger=max_offsets_per_trigger)
    return sequence_scoring_query(src, theta, mean, std, lake, checkpoint, trigger=trigger, preview_rows=20)


def live_tree_jobs(spark: SparkSession, servers: str, model_path: str, lake: str, windows: str, checkpoint: str,
                   generation: str = "v2", max_offsets_per_trigger: int | None = 100_000) -> list[StreamingQuery]:
    """First- or second-generation live jobs from one topic: scored rows appended to the lake
    every 10 seconds and the 5-minute window summary updated every 15 seconds, each with its own
    checkpoint. Only the windows have a watermark; the lake gets every row."""
    from pyspark.ml import PipelineModel

    from skypulse.sources.messages import read_topic_stream

    model = PipelineModel.load(model_path)
    src = read_topic_stream(spark, servers, [TOPICS[generation]], max_offsets_per_trigger=max_offsets_per_trigger)
    scored = (forest_scored if generation == "v1" else boosted_scored)(src, model)
    if generation == "v1":
        summary = window_averages(for_windows(scored), watermark=None)
    else:
        summary = window_volatility(for_windows(scored), watermark=None)
    return [
        append_lake(scored, lake, f"{checkpoint}/lake", trigger="10 seconds"),
        window_summary_sink(summary, windows, f"{checkpoint}/windows", trigger="15 seconds", preview_rows=20),
    ]
