"""Model jobs: tree training and scoring, the feature scaler, training sequences and the
sequence network.

Models are saved below the cluster's shared checkpoint folder (`spark.checkpoint.dir`), in a
folder per data set, so the live jobs and later runs load what training wrote.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skypulse.operators import isolation, lstm
from skypulse.operators import trees as T
from skypulse.operators.ordered import (
    CHUNK,
    HALO,
    OrderKey,
    trailing_window,
    with_chunks,
    with_halo,
    with_positions,
)
from skypulse.operators.reports import exact_percentiles
from skypulse.plans.history_reports import BOOSTED_FEATURES, FOREST_FEATURES, boosted_rows, forest_rows, history
from skypulse.schemas import HISTORY_COLUMNS, HISTORY_SEQUENCE_FEATURES
from skypulse.session import (
    latest_version,
    materialize,
    new_version,
    read_table,
    spread_over_cores,
    spread_rows,
    stable_path,
    work_path,
)

PARAMS_TABLE = "forecast_params"


def model_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where versions of a model trained on `data_dir` live in the shared folder.

    Every fit writes a new version folder; readers take the newest finished one. No run
    deletes what another run wrote.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return stable_path(spark, "models", digest, name)


def _checkpointed(df: DataFrame, spread=spread_rows) -> DataFrame:
    """Spread rows over the cluster's cores and cut lineage with a reliable checkpoint in the
    shared folder, so iterative training uses every core and lost executors do not recompute
    the input."""
    return spread(df).checkpoint(eager=True)


# ---------------------------------------------------------------------------------------------
# Trees


def fit_forest(spark: SparkSession, data_dir: str):
    """Train the first-generation forest on all complete history rows and save a new version of it."""
    rows = _checkpointed(forest_rows(history(spark, data_dir)))
    model = T.train_random_forest(rows, FOREST_FEATURES)
    T.save_model(model, new_version(spark, model_dir(spark, data_dir, "forest")))
    return model, rows


def fit_boosted(spark: SparkSession, data_dir: str):
    """Train the second-generation boosted trees on all complete history rows and save a new version."""
    rows = _checkpointed(boosted_rows(history(spark, data_dir)), spread_over_cores)
    model = T.train_gbt(rows, BOOSTED_FEATURES)
    T.save_model(model, new_version(spark, model_dir(spark, data_dir, "boosted")))
    return model, rows


def saved_forest(spark: SparkSession, data_dir: str):
    """The newest saved forest for this data set, training and saving one first if none exists."""
    base = model_dir(spark, data_dir, "forest")
    if latest_version(spark, base, "metadata") is None:
        fit_forest(spark, data_dir)
    return T.load_model(latest_version(spark, base, "metadata"))


def saved_boosted(spark: SparkSession, data_dir: str):
    """The newest saved boosted model for this data set, training one first if none exists."""
    base = model_dir(spark, data_dir, "boosted")
    if latest_version(spark, base, "metadata") is None:
        fit_boosted(spark, data_dir)
    return T.load_model(latest_version(spark, base, "metadata"))


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the first-generation forest on all complete history rows, save it, and return each
    training row's label with the fitted model's prediction."""
    model, rows = fit_forest(spark, data_dir)
    return model.transform(rows).select("label", "prediction")


def train_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the second-generation boosted trees on nine features, save them, and return each
    training row's label with the unclamped prediction."""
    model, rows = fit_boosted(spark, data_dir)
    return model.transform(rows).select("label", "prediction")


def score_history_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill forest predictions for every history row; incomplete rows get null."""
    model = saved_forest(spark, data_dir)
    h = history(spark, data_dir)
    feats = h.select(
        "location_name", "observed_at", "air_quality_pm2_5",
        F.col("temperature_celsius").cast("double").alias("temperature"),
        F.col("humidity").cast("double").alias("humidity"),
        F.col("pressure_mb").cast("double").alias("pressure"),
        F.col("wind_kph").cast("double").alias("wind_speed"),
        F.col("cloud").cast("double").alias("cloud"),
    )
    scored = T.score(model, feats, FOREST_FEATURES, "predicted_pm2_5")
    return scored.select("location_name", "observed_at", "air_quality_pm2_5", "predicted_pm2_5")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the freshly fitted forest twice to one path (overwriting), reload it, and put the fitted
    and the reloaded model's predictions side by side for every training row."""
    model, rows = fit_forest(spark, data_dir)
    path = new_version(spark, model_dir(spark, data_dir, "forest_roundtrip"))
    T.save_model(model, path)
    T.save_model(model, path)  # the second save replaces what the first wrote
    reloaded = T.load_model(path)
    assembled = model.stages[0].transform(rows)
    before = model.stages[1].copy().setPredictionCol("prediction_before")
    after = reloaded.stages[1].copy().setPredictionCol("prediction_after")
    return after.transform(before.transform(assembled)).select("label", "prediction_before", "prediction_after")


# ---------------------------------------------------------------------------------------------
# Scaler and sequences


SCALER_FEATURES = ["latitude", "longitude", "month", "hour", "temperature", "humidity", "pressure", "wind_speed",
                   "cloud"]


def scaler_stats(rows: DataFrame, features=SCALER_FEATURES) -> DataFrame:
    """Mean and population standard deviation per feature, one aggregation pass."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    wide = rows.agg(*aggs)
    stacked = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"), F.col(f"m_{c}").alias("mean"),
                 F.col(f"s_{c}").alias("std"))
        for i, c in enumerate(features)
    ])
    return wide.select(F.inline(stacked))


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaler statistics over complete history rows, stored as a table for serving."""
    stats = scaler_stats(boosted_rows(history(spark, data_dir)))
    path = new_version(spark, model_dir(spark, data_dir, "scaler"))
    stats.write.parquet(path)
    return spark.read.parquet(path)


SEQUENCE_ORDER_REST = [c for c in HISTORY_COLUMNS if c != "location_name"]


def numbered_history(hist: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """The complete rows with their `position` in their location, by observation time (ties by the other columns)."""
    feats = {
        "latitude": F.col("latitude").cast("double"), "longitude": F.col("longitude").cast("double"),
        "month": F.month("observed_at").cast("double"), "hour": F.hour("observed_at").cast("double"),
        "temperature_celsius": F.col("temperature_celsius").cast("double"),
        "humidity": F.col("humidity").cast("double"), "pressure_mb": F.col("pressure_mb").cast("double"),
        "wind_kph": F.col("wind_kph").cast("double"), "cloud": F.col("cloud").cast("double"),
    }
    cond = F.col("air_quality_pm2_5").isNotNull() & ~F.isnan("air_quality_pm2_5")
    for c in HISTORY_SEQUENCE_FEATURES:
        cond = cond & feats[c].isNotNull() & ~F.isnan(feats[c])
    rows = hist.filter(cond & F.col("location_name").isNotNull())
    order = [OrderKey("observed_at")] + [OrderKey(c) for c in SEQUENCE_ORDER_REST]
    rows = with_chunks(rows, ["location_name"], order, chunk_rows)
    numbered = with_positions(rows, ["location_name"], order, F.col(CHUNK), "position")
    return numbered.drop("_chunk").withColumn(
        "_vec", F.array(*[feats[c] for c in HISTORY_SEQUENCE_FEATURES]))


def history_sequences(hist: DataFrame, n: int = 10, chunk_rows: int = 100_000) -> DataFrame:
    """Every run of n consecutive complete rows of a location with the next row's PM2.5."""
    return sequences_of(numbered_history(hist, chunk_rows), n, chunk_rows)


def sequences_of(numbered: DataFrame, n: int = 10, chunk_rows: int = 100_000, keep: tuple[str, ...] = ()) -> DataFrame:
    """The sequences of `numbered_history` rows, with the columns `keep` of the row that gives the label.

    The numbering is cut into `chunk_rows`-row chunks, and each chunk gets the n rows before it, so a
    location with most of the data still spreads over many tasks.
    """
    by_pos = [OrderKey("position")]
    bucket = F.floor((F.col("position") - 1) / F.lit(chunk_rows)).cast("long")
    ctx = with_halo(numbered.select("location_name", "position", "_vec", "air_quality_pm2_5", *keep),
                    ["location_name"], by_pos, bucket, n + 1)
    w = trailing_window(["location_name"], by_pos, n + 1).rowsBetween(-n, -1)
    out = ctx.withColumn("features", F.collect_list("_vec").over(w)).filter(~F.col(HALO))
    return out.filter(F.size("features") == n).select(
        "location_name", (F.col("position") - n).cast("int").alias("start_position"), "features",
        F.col("air_quality_pm2_5").cast("double").alias("label"), *keep)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of ten consecutive complete history rows of a location, labelled with the next row's
    PM2.5.
    """
    return history_sequences(history(spark, data_dir))


def stored_scaler(spark: SparkSession, data_dir: str):
    """The stored sequence network's parameters and scaler statistics, from the parameter table."""
    theta, mean, std = lstm.params_from_table(read_table(spark, data_dir, PARAMS_TABLE))
    return theta, mean, std


def scale_sequence_column(seq_col: str, mean, std) -> F.Column:
    """(x - mean[j]) / std[j] for feature j of every step; a zero deviation counts as one."""
    m = F.array(*[F.lit(float(v)) for v in mean])
    s = F.array(*[F.lit(float(v) if v != 0 else 1.0) for v in std])
    return F.transform(seq_col, lambda step: F.transform(
        step, lambda x, j: (x - F.get(m, j)) / F.get(s, j)))


def scale_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences standardised with the stored scaler, as the live job scales its buffers."""
    _, mean, std = stored_scaler(spark, data_dir)
    seqs = training_sequences(spark, data_dir)
    return seqs.select("location_name", "start_position",
                       scale_sequence_column("features", mean, std).alias("scaled"), "label")


def score_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored network's forecast for every history training sequence, with its error against the label."""
    theta, _, _ = stored_scaler(spark, data_dir)
    scaled = scale_sequences(spark, data_dir)
    scored = lstm.score_frames(scaled, theta, "scaled", "forecast")
    return scored.select("location_name", "start_position", "label", "forecast",
                         (F.col("forecast") - F.col("label")).alias("error"))


def forecast_error_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact percentiles of the sequence forecast's error per location."""
    errors = materialize(score_sequences(spark, data_dir).select("location_name", "error"))
    means = errors.groupBy("location_name").agg(F.count(F.lit(1)).alias("sequences"), F.avg("error").alias("mean_error"),
                                                F.avg(F.abs("error")).alias("mean_absolute_error"))
    shares = {"p10_error": 0.1, "median_error": 0.5, "p90_error": 0.9}
    return means.join(exact_percentiles(errors, "location_name", "error", shares), "location_name")


# ---------------------------------------------------------------------------------------------
# Training the sequence network


def fit_sequence_model(spark: SparkSession, data_dir: str, epochs: int = 15, batch: int = 256, lr: float = 0.001,
                       seed: int = 42):
    """Train on scaled history sequences; store parameters (with the scaler) and epoch losses."""
    hist = history(spark, data_dir)
    return fit_network(history_sequences(hist), boosted_rows(hist), model_dir(spark, data_dir, "sequence_model"), epochs, batch, lr, seed)


def fit_network(seqs: DataFrame, rows: DataFrame, folder: str, epochs: int = 15, batch: int = 256, lr: float = 0.001,
                seed: int = 42) -> str:
    """Train the network on `seqs`, scaled by the statistics of `rows`, and save a new version below `folder`."""
    spark = seqs.sparkSession
    scaler = scaler_stats(rows).orderBy("position").collect()
    mean = np.array([r["mean"] for r in scaler], dtype=float)
    std = np.array([r["std"] if r["std"] is not None else 0.0 for r in scaler], dtype=float)
    scaled = seqs.select(scale_sequence_column("features", mean, std).alias("scaled"), "label")
    theta, losses = lstm.train(scaled, work_path(spark, "sequence_training", unique=True), epochs=epochs, batch=batch, lr=lr, seed=seed)
    base = new_version(spark, folder)
    lstm.params_table(spark, theta, mean, std).write.parquet(f"{base}/params")
    spark.createDataFrame(losses, "epoch int, sequences bigint, mean_loss double").write.parquet(f"{base}/losses")
    return base


def _trained(spark: SparkSession, data_dir: str) -> str:
    base = model_dir(spark, data_dir, "sequence_model")
    if latest_version(spark, base, "losses/_SUCCESS") is None:
        fit_sequence_model(spark, data_dir)
    return latest_version(spark, base, "losses/_SUCCESS")


def train_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sequence network on scaled history sequences; returns the stored parameter table."""
    return spark.read.parquet(f"{fit_sequence_model(spark, data_dir)}/params")


def sequence_training_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch mean batch loss of the newest training run (training first if there is none)."""
    return spark.read.parquet(f"{_trained(spark, data_dir)}/losses")


# ---------------------------------------------------------------------------------------------
# Isolation forest over temperature, humidity and wind


OUTLIER_FEATURES = ["temperature_celsius", "humidity", "wind_kph"]


def fit_isolation_forest(spark: SparkSession, data_dir: str, trees: int = 100, sample: int = 256,
                         seed: int = 42) -> DataFrame:
    """Fit the forest on complete history rows and store its node table."""
    nodes = isolation.fit(history(spark, data_dir), OUTLIER_FEATURES, trees, sample, seed)
    path = new_version(spark, model_dir(spark, data_dir, "isolation_forest"))
    nodes.write.parquet(path)
    return spark.read.parquet(path)


def label_outliers(spark: SparkSession, data_dir: str, contamination: float = 0.02) -> DataFrame:
    """Label every history row: -1 for the most anomalous share of complete rows, +1 for the
    rest, null where temperature, humidity or wind is missing."""
    nodes = fit_isolation_forest(spark, data_dir)
    h = history(spark, data_dir).select("location_name", "observed_at", *OUTLIER_FEATURES)
    return isolation.label_outliers(h, nodes, OUTLIER_FEATURES, contamination)
