"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skypulse.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to a new folder below the shared one and continue from the copy.

    Later passes read the columns they need, and a lost executor costs no more than its own tasks.
    """
    path = work_path(df.sparkSession, "llm", name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
