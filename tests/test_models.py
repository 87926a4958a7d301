"""Model checks: gradients, scaling, tree quality, the sequence network and the isolation forest."""

from __future__ import annotations

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from skypulse.operators import isolation
from skypulse.plans import models
from skypulse.session import spread_over_cores


def test_scaler_statistics_and_scaling(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    stats = {r.feature: r for r in models.scaler_stats(df, ["a", "b"]).collect()}
    assert abs(stats["a"].std - np.sqrt(2 / 3)) < 1e-12 and stats["b"].std == 0.0
    seq = spark.createDataFrame([([[1.0, 7.0], [2.0, 7.0], [3.0, 7.0]],)], "s array<array<double>>")
    scaled = seq.select(models.scale_sequence_column("s", [2.0, 7.0], [np.sqrt(2 / 3), 0.0]).alias("z")).first().z
    assert np.allclose([v[0] for v in scaled], [-1.224745, 0.0, 1.224745], atol=1e-6)
    assert [v[1] for v in scaled] == [0.0, 0.0, 0.0]


def test_training_sequences_counts(spark, sf_tiny):
    seqs = models.training_sequences(spark, sf_tiny)
    hist = models.history(spark, sf_tiny)
    complete = models.history_sequences(hist, n=10)
    assert seqs.count() == complete.count()
    assert seqs.filter(F.size("features") != 10).count() == 0


def test_trees_beat_the_mean(spark, sf_tiny):
    out = models.train_forest_model(spark, sf_tiny).toPandas()
    var = out["label"].var(ddof=0)
    mse = ((out["label"] - out["prediction"]) ** 2).mean()
    assert mse < var
    assert out["prediction"].between(out["label"].min(), out["label"].max()).all()
    rt = models.model_roundtrip(spark, sf_tiny).toPandas()
    assert (rt["prediction_before"] == rt["prediction_after"]).all()


def test_isolation_forest_finds_planted_outliers(spark):
    rng = np.random.default_rng(1)
    # Made-up measurements: a tight cluster, far points and rows with a missing value.
    bulk = rng.normal(0, 1, size=(980, 3))
    far = rng.normal(0, 1, size=(20, 3)) + 40
    rows = [tuple(map(float, r)) for r in np.vstack([bulk, far])] + [(None, 1.0, 1.0)] * 5
    df = spark.createDataFrame(rows, "a double, b double, c double")
    nodes = isolation.fit(df, ["a", "b", "c"], trees=50, sample=128, seed=3)
    labels = isolation.label_outliers(df, nodes, ["a", "b", "c"]).toPandas()
    assert (labels.loc[labels["a"] > 20, "anomaly"] == -1).all()
    assert labels["anomaly"].isna().sum() == 5
    assert (labels["anomaly"] == -1).sum() <= 20 + 1


def test_sequence_training_converges(spark, sf_tiny):
    losses = models.sequence_training_losses(spark, sf_tiny).orderBy("epoch").toPandas()
    assert list(losses["epoch"]) == list(range(1, 16))
    assert np.isfinite(losses["mean_loss"]).all() and (losses["mean_loss"] >= 0).all()
    assert losses["mean_loss"].iloc[-1] < losses["mean_loss"].iloc[0]
    assert (losses["sequences"] == models.training_sequences(spark, sf_tiny).count()).all()


def test_history_backfill_uses_the_saved_forest(spark, sf_tiny):
    scored = models.score_history_forest(spark, sf_tiny)
    hist = models.history(spark, sf_tiny)
    assert scored.count() == hist.count()
    model = models.saved_forest(spark, sf_tiny)
    rows = models.forest_rows(hist).limit(200)
    direct = sorted(r.prediction for r in model.transform(rows).select("prediction").collect())
    features = F.col("air_quality_pm2_5").isNotNull() & F.col("predicted_pm2_5").isNotNull()
    backfilled = sorted(r.predicted_pm2_5 for r in scored.filter(features).select("predicted_pm2_5").collect())
    assert set(direct) <= set(backfilled)
    incomplete = hist.filter(F.col("temperature_celsius").isNull() | F.col("humidity").isNull()
                             | F.col("pressure_mb").isNull() | F.col("wind_kph").isNull() | F.col("cloud").isNull())
    assert scored.filter(F.col("predicted_pm2_5").isNull()).count() >= incomplete.count()


def test_rows_for_boosting_take_a_partition_per_core(spark):
    """However wide shuffles are: each of the hundreds of passes starts a task per partition."""
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        assert spread_over_cores(spark.range(1000)).rdd.getNumPartitions() == cores
        assert spread_over_cores(spark.range(1000), rows_each=50).rdd.getNumPartitions() == max(cores, 20)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
