"""Topic messages: the landed archive, the live topic stream and payload decoding.

A message is identified by (topic, kafka_partition, kafka_offset). The archive may hold the
same message more than once; every reader keeps one copy. Payloads are flat UTF-8 JSON
readings whose schema depends on the topic's generation (see `skypulse.schemas`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skypulse.functions import parse_event_time
from skypulse.schemas import MESSAGES, PAYLOADS, TOPICS
from skypulse.session import stream_table

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]


def read_messages(spark: SparkSession, path: str, topics=None) -> DataFrame:
    """The landed archive as a table, one row per message, optionally for some topics only.

    The topic filter reaches the Parquet scan; deduplication is one shuffle on the message key,
    with a map-side pass that already drops copies within each input split.
    """
    df = spark.read.parquet(path)
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df.dropDuplicates(MESSAGE_KEY)


def read_messages_stream(spark: SparkSession, path: str, topics=None, max_files_per_trigger=None,
                         once: bool = False) -> DataFrame:
    """The archive as a stream, standing in for the topic when no broker is reachable.

    `path` is a folder of Parquet files or one Parquet file.

    The archive may hold a message twice. A job that appends each message on its own lets copies
    pass, and its readers drop them with `one_copy_each`. Where a copy would change other results,
    `once` keeps the keys of all messages seen as state. Neither way limits how late a message,
    or a copy, may come. A topic itself never repeats an offset.
    """
    df = stream_table(spark, path, MESSAGES, max_files_per_trigger)
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df.dropDuplicates(MESSAGE_KEY) if once else df


def one_copy_each(landed: DataFrame) -> DataFrame:
    """Rows of a landing or lake with one copy of each message."""
    return landed.dropDuplicates([c for c in MESSAGE_KEY if c in landed.columns])


def read_topic_stream(spark: SparkSession, servers: str, topics, starting: str = "latest",
                      fail_on_data_loss: bool = False, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to live topics through Spark's Kafka source.

    Missing offsets are tolerated (`failOnDataLoss=false`) and progress lives in the query's
    checkpoint. `maxOffsetsPerTrigger` bounds a micro-batch, which also bounds what one hot
    key brings into a stateful task. Columns follow the archive's layout.
    """
    if isinstance(topics, str):
        topics = [topics]
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .option("failOnDataLoss", str(bool(fail_on_data_loss)).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("kafka_offset"),
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("kafka_ts"),
        "value",
    )


# What the JSON types of a value are called where a column type accepts them.
JSON_TYPES = {"string": "STRING", "double": "BIGINT|DECIMAL.*|DOUBLE|FLOAT", "int": "BIGINT"}


def json_object(value) -> Column:
    """The JSON object that message bytes hold, as a variant that keeps the type of each field.

    Null for invalid UTF-8, for anything but an object, and for text after its closing brace. A bare NaN is
    a number.
    """
    text = F.col(value).cast("string") if isinstance(value, str) else value.cast("string")
    # An element of our own after the text shows that the text was exactly one value.
    whole = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<variant>", {"allowSingleQuotes": "false"})
    return F.when(F.is_valid_utf8(text) & (F.size(whole) == 2) & F.schema_of_variant(F.get(whole, F.lit(0))).startswith("OBJECT"),
                  F.get(whole, F.lit(0)))


def json_field(found: Column, name: str, kind: str) -> Column:
    """A field of a `json_object` as `kind`; null if it is missing or has another JSON type."""
    said = F.schema_of_variant(F.try_variant_get(found, f"$.{name}", "variant"))
    return F.when(said.rlike(f"^({JSON_TYPES[kind]})$"), F.try_variant_get(found, f"$.{name}", kind))


def payload_fields(found: Column, generation: str = "v3") -> list[Column]:
    """All fields of a generation's readings, from their `json_object`."""
    return [json_field(found, f.name, f.dataType.simpleString()).alias(f.name) for f in PAYLOADS[generation].fields]


def computed_once(*columns: Column) -> Column:
    """The columns, to be selected together, behind a border that later filters don't cross.

    Spark moves a filter on computed columns below them and computes them again there, once for each time
    that the filter names one. For decoded messages that takes far longer than the decoding.
    """
    return F.inline(F.array(F.struct(*columns)))


def parse_messages(df: DataFrame, generation: str = "v3", keep=("kafka_partition", "kafka_offset")) -> DataFrame:
    """Flat typed readings plus `event_time` (UTC), keeping the named message columns.

    A message that is no JSON object keeps its row, with nulls; so does a field of the wrong JSON type.
    """
    out = df.select(*keep, json_object("value").alias("_object"))
    out = out.select(*keep, computed_once(*payload_fields(F.col("_object"), generation)))
    return out.withColumn("event_time", parse_event_time("timestamp"))


def topic_of(generation: str) -> str:
    return TOPICS[generation]
