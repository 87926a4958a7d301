"""Retraining from a delimited export: the split, the saved models and their errors."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skypulse.plans import models
from skypulse.schemas import HISTORY_COLUMNS
from skypulse.session import read_table
from skypulse.sources.history import load_history, read_history_export


def test_export_equals_the_table(spark, sf_tiny, scratch_dir):
    table = read_table(spark, sf_tiny, "history_readings").select(*HISTORY_COLUMNS)
    path = os.path.join(scratch_dir, "export")
    # Columns in another order, one more than needed and a name with a dot, as exports have them.
    named = table.select(F.lit("x").alias("moon.phase"), *reversed(HISTORY_COLUMNS)).withColumnRenamed("air_quality_pm2_5", "air_quality_PM2.5")
    named.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    read = read_history_export(spark, path)
    assert read.dtypes == table.dtypes
    assert read.exceptAll(table).count() == table.exceptAll(read).count() == 0
