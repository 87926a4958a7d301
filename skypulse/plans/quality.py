"""Data-quality reports on the live feed and the lake.

City names arrive in several spellings (case, padding, Unicode composition), and every job
groups by exact text. These reports show how the spellings split a place, and which cities
have gone quiet.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skypulse.operators.live import interval, newest_event
from skypulse.operators.reports import distribution_gap
from skypulse.plans.feed import complete_readings, parse_messages_v3
from skypulse.plans.history_reports import boosted_rows, history
from skypulse.plans.live_reports import scored_lake
from skypulse.schemas import SEQUENCE_FEATURES
from skypulse.session import materialize


@F.pandas_udf(StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """Composed Unicode (NFC), trimmed and case-folded; null stays null."""
    return names.map(lambda s: unicodedata.normalize("NFC", s).strip().casefold() if isinstance(s, str) else None)


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical city name: each exact spelling in the live feed with its readings, and
    how many spellings the place has.

    Spellings are counted first (a partial aggregate per split), so the Python step that
    canonicalises names sees one row per distinct spelling, not one per reading.
    """
    readings = parse_messages_v3(spark, data_dir).filter(F.col("city").isNotNull())
    spellings = readings.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    named = spellings.withColumn("canonical_city", canonical_name("city"))
    per_place = named.groupBy("canonical_city").agg(F.count(F.lit(1)).alias("variants"))
    return named.join(per_place, "canonical_city").select("canonical_city", "city", "rows", "variants")


def lake_freshness_by_city(spark: SparkSession, data_dir: str, horizon="1 hour") -> DataFrame:
    """Per city of the lake: newest event time, its lag behind the newest event of the whole
    lake, and rows within `horizon` of that newest event."""
    lake = scored_lake(spark, data_dir).filter(F.col("city").isNotNull())
    anchor = newest_event(lake)
    per_city = lake.groupBy("city").agg(
        F.max("event_time").alias("newest_event"),
        F.count_if(F.col("event_time") >= anchor - interval(horizon)).alias("recent_rows"),
    )
    lag = (F.unix_micros(anchor) - F.unix_micros(F.col("newest_event"))) / F.lit(1e6)
    return per_city.select("city", "newest_event", lag.alias("lag_seconds"), "recent_rows")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means, deviations and the largest gap between the distributions of each model feature, in the live feed
    and in the history that the models were trained on.

    Values are compared as stored, so a feature in other units stands out.
    """
    live = complete_readings(parse_messages_v3(spark, data_dir))
    past = boosted_rows(history(spark, data_dir))
    pair = lambda side: F.inline(F.array(*[F.struct(F.lit(k).alias("position"), (F.col(c) + F.lit(0.0)).alias("value"), F.lit(side).alias("live"))
                                           for k, c in enumerate(SEQUENCE_FEATURES, 1)]))
    values = materialize(live.select(pair(True)).unionAll(past.select(pair(False))))
    figures = [f(F.when(F.col("live") == side, F.col("value"))).alias(f"{name}_{what}")
               for side, name in ((True, "live"), (False, "history")) for what, f in (("mean", F.avg), ("std", F.stddev_pop))]
    names = spark.createDataFrame(list(enumerate(SEQUENCE_FEATURES, 1)), "position int, feature string")
    told = names.join(values.groupBy("position").agg(*figures), "position", "left").join(distribution_gap(values, "position", "value"), "position", "left")
    scale = F.when(F.col("history_std") == 0, 1.0).otherwise(F.col("history_std"))
    return told.select("position", "feature", "live_mean", "live_std", "history_mean", "history_std",
                       ((F.col("live_mean") - F.col("history_mean")) / scale).alias("shift"), F.col("gap").alias("distribution_gap"))
