"""The scored lake as the reports read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType, TimestampType

from skypulse.functions import parse_event_time
from skypulse.schemas import LAKE, LAKE_COLUMNS
from skypulse.session import dir_is_empty, latest_version, new_version, path_exists

LAKE_WITH_TIME = StructType(LAKE.fields + [StructField("event_time", TimestampType(), True)])

COMPACTED = StructType(LAKE.fields + [StructField("event_date", DateType(), True)])


def empty_lake(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LAKE_WITH_TIME)


def normalise_lake(df: DataFrame) -> DataFrame:
    """Lake columns in order; numbers as double (unparsable text null) and a parsed event time."""
    cols = []
    for field in LAKE.fields:
        if field.name not in df.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, DoubleType):
            cols.append(F.col(field.name).try_cast("double").alias(field.name))
        elif isinstance(field.dataType, StringType):
            cols.append(F.col(field.name).cast("string").alias(field.name))
        else:
            cols.append(F.col(field.name))
    df = df.select(*cols)
    return df.withColumn("event_time", parse_event_time("timestamp"))


def load_scored_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read the lake at `path`; a missing or empty lake is an empty table, other failures raise."""
    if not path_exists(spark, path) or dir_is_empty(spark, path):
        return empty_lake(spark)
    return normalise_lake(spark.read.parquet(path))


def compact_lake(lake: DataFrame, base: str) -> DataFrame:
    """Rewrite a lake by event date below `base`, each distinct row once, and read the new version back.

    Every run writes a version of its own, in files of the size that Spark advises. Readers take the newest
    finished one (`read_compacted`), so they never see half a lake, and older versions stay intact.
    """
    spark = lake.sparkSession
    rows = normalise_lake(lake).withColumn("event_date", F.to_date("event_time")).drop("event_time").distinct()
    path = new_version(spark, base)
    rows.hint("rebalance", F.col("event_date")).write.partitionBy("event_date").parquet(path)
    return read_compacted(spark, base)


def read_compacted(spark: SparkSession, base: str) -> DataFrame:
    """The newest finished version of a compacted lake; no rows if there is none."""
    path = latest_version(spark, base, "_SUCCESS")
    if path is None:
        return spark.createDataFrame([], COMPACTED)
    return spark.read.schema(COMPACTED).parquet(path)


__all__ = ["LAKE_COLUMNS", "LAKE_WITH_TIME", "compact_lake", "empty_lake", "load_scored_lake", "normalise_lake", "read_compacted"]
