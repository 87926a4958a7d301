"""Sinks: topic messages, appended Parquet lakes, per-batch lake folders and the console."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, FloatType

# Timestamps in messages: UTC with six fraction digits.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def to_message_value(df: DataFrame, fields) -> Column:
    """One UTF-8 JSON object of `fields`: nulls written as null, NaN as a bare NaN token,
    timestamps in UTC with microseconds."""
    fields = list(fields)
    opts = {"ignoreNullFields": "false", "timestampFormat": MESSAGE_TIME_FORMAT, "timeZone": "UTC"}
    text = F.to_json(F.struct(*[F.col(c) for c in fields]), opts)
    floats = [f.name for f in df.schema.fields if f.name in fields and isinstance(f.dataType, (DoubleType, FloatType))]
    if floats:
        # Spark quotes non-finite numbers; readers of the topic expect the bare tokens.
        names = "|".join(floats)
        text = F.regexp_replace(text, f'"({names})":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    return text


def write_to_topic(df: DataFrame, servers: str, topic: str, key: str | None = None) -> None:
    """Publish the `value` column (and `key`, if named) with acknowledgement by all replicas
    and up to three retries per failed send."""
    cols = [F.col("value").cast("binary").alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("binary").alias("key"))
    (
        df.select(*cols).write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.retries", "3")
        .save()
    )


def _trigger(writer, trigger):
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def parquet_stream_sink(sdf: DataFrame, path: str, checkpoint: str, trigger="10 seconds",
                        partition_by=None) -> StreamingQuery:
    """Append a stream to a Parquet lake. The file sink's log in `path` and the checkpoint make
    each input row land exactly once across restarts."""
    writer = sdf.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start(path)


def write_batch_folder(batch: DataFrame, batch_id: int, path: str, preview_rows: int = 0) -> None:
    """Write one micro-batch to `path/batch_id=N`, replacing what a replay of N left there.

    An empty batch writes nothing. The batch is persisted so the preview, the emptiness check
    and the write read it once.
    """
    batch = batch.persist()
    try:
        if batch.isEmpty():
            return
        if preview_rows:
            batch.show(preview_rows, truncate=False)
        # Replaces only this batch number's folder, which this query wrote if the batch ran before.
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")
    finally:
        batch.unpersist()


def batch_folder_sink(sdf: DataFrame, path: str, checkpoint: str, trigger="15 seconds", output_mode="update",
                      preview_rows: int = 0) -> StreamingQuery:
    """Idempotent sink for update-mode streams: one Parquet folder per micro-batch number."""
    writer = (
        sdf.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_batch_folder(batch, batch_id, path, preview_rows))
    )
    return _trigger(writer, trigger).start()


def each_batch_sink(sdf: DataFrame, write, checkpoint: str, trigger="10 seconds") -> StreamingQuery:
    """Call `write(batch, batch_id)` for every micro-batch of new rows; after a failure, a batch may come again."""
    writer = sdf.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()


def console_sink(sdf: DataFrame, output_mode="update", trigger="15 seconds", rows: int = 20,
                 checkpoint: str | None = None) -> StreamingQuery:
    """Print changed rows untruncated."""
    writer = sdf.writeStream.format("console").outputMode(output_mode).option("truncate", False).option(
        "numRows", rows)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_batch_folders(spark, path: str) -> DataFrame:
    """Read a per-batch lake back with the batch number of each row's folder."""
    return spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("long"))
