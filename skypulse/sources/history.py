"""The historical weather table: safe names, types and a parsed observation time."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from skypulse.functions import parse_history_time
from skypulse.schemas import HISTORY


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Replace `.` and `-` in column names with `_`; two names that collide are an error."""
    new = [re.sub(r"[.\-]", "_", c) for c in df.columns]
    seen = {}
    for old, name in zip(df.columns, new):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {old!r} both become {name!r}")
        seen[name] = old
    return df.toDF(*new)


def read_history_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read the delimited history export with a header line.

    Types are inferred only when no schema is given; inference costs an extra pass over the
    file, so production jobs should pass the schema.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return sanitize_columns(reader.csv(path))


def read_history_export(spark: SparkSession, path: str) -> DataFrame:
    """The history columns of a delimited export, found by name, in one pass over the file.

    Other columns are left out; text that is no number becomes null.
    """
    df = sanitize_columns(spark.read.option("header", True).csv(path))

    def typed(field):
        value = F.col(field.name)
        if isinstance(field.dataType, IntegerType):
            value = value.try_cast("double")  # exports write whole numbers with a fraction, too
        return value.try_cast(field.dataType).alias(field.name)

    return df.select(*[typed(f) for f in HISTORY.fields])


def load_history(df: DataFrame) -> DataFrame:
    """Sanitised names plus `observed_at`, the `yyyy-MM-dd HH:mm` wall time read as UTC."""
    df = sanitize_columns(df)
    return df.withColumn("observed_at", parse_history_time("last_updated"))
