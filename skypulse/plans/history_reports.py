"""Historical dashboard jobs over `history_readings` in a data folder.

The historical table is read once per job; Parquet column pruning means each panel scans only
the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skypulse.functions import is_present
from skypulse.operators import reports as R
from skypulse.operators.ordered import CHUNK, OrderKey, with_chunks, with_positions
from skypulse.operators.sampling import seeded_sample as _seeded_sample
from skypulse.schemas import HISTORY_COLUMNS
from skypulse.session import read_table, use_utc, work_path
from skypulse.sources.history import load_history as _load_history

HISTORY_TABLE = "history_readings"
FOREST_FEATURES = ["temperature", "humidity", "pressure", "wind_speed", "cloud"]
BOOSTED_FEATURES = ["latitude", "longitude", "month", "hour", "temperature", "humidity", "pressure",
                    "wind_speed", "cloud"]


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history table with safe names and `observed_at` (UTC)."""
    use_utc(spark)
    return _load_history(read_table(spark, data_dir, HISTORY_TABLE))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history table with safe column names and `observed_at` parsed from `last_updated` (UTC)."""
    return history(spark, data_dir)


def forest_rows(hist: DataFrame, wind_factor: float = 1.0) -> DataFrame:
    """First-generation training rows: five measurements under stream names plus the label."""
    rows = hist.select(
        F.col("temperature_celsius").cast("double").alias("temperature"),
        F.col("humidity").cast("double").alias("humidity"),
        F.col("pressure_mb").cast("double").alias("pressure"),
        (F.col("wind_kph").cast("double") * F.lit(float(wind_factor))).alias("wind_speed"),
        F.col("cloud").cast("double").alias("cloud"),
        F.col("air_quality_pm2_5").cast("double").alias("label"),
    )
    return _complete(rows, FOREST_FEATURES + ["label"])


def boosted_rows(hist: DataFrame, wind_factor: float = 1.0) -> DataFrame:
    """Second-generation training rows: position, month, hour, five measurements, label.

    `wind_factor` turns the history's km/h into the unit of the stream that the model will score.
    """
    rows = hist.select(
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.month("observed_at").cast("double").alias("month"),
        F.hour("observed_at").cast("double").alias("hour"),
        F.col("temperature_celsius").cast("double").alias("temperature"),
        F.col("humidity").cast("double").alias("humidity"),
        F.col("pressure_mb").cast("double").alias("pressure"),
        (F.col("wind_kph").cast("double") * F.lit(float(wind_factor))).alias("wind_speed"),
        F.col("cloud").cast("double").alias("cloud"),
        F.col("air_quality_pm2_5").cast("double").alias("label"),
    )
    return _complete(rows, BOOSTED_FEATURES + ["label"])


def _complete(df: DataFrame, cols) -> DataFrame:
    cond = None
    for c in cols:
        cond = is_present(c) if cond is None else cond & is_present(c)
    return df.filter(cond)


def forest_training_rows(spark: SparkSession, data_dir: str, wind_factor: float = 1.0) -> DataFrame:
    """First-generation training rows: five measurements under stream names and the PM2.5 label, complete rows only."""
    return forest_rows(history(spark, data_dir), wind_factor)


def boosted_training_rows(spark: SparkSession, data_dir: str, wind_factor: float = 1.0) -> DataFrame:
    """Second-generation training rows: position, month, hour, five measurements and the label, complete rows only."""
    return boosted_rows(history(spark, data_dir), wind_factor)


def wind_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Row counts of wind speed in equal-width bins between its minimum and maximum, empty bins included."""
    return R.equal_width_histogram(history(spark, data_dir), "wind_kph", bins)


def temperature_density_grid(spark: SparkSession, data_dir: str, cell_deg: float = 10) -> DataFrame:
    """Rows, sum and mean of temperature per `cell_deg`-degree grid cell."""
    return R.density_grid(history(spark, data_dir), "latitude", "longitude", "temperature_celsius", cell_deg)


def feels_like_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and felt temperature of every row with both, with humidity and the gap between them."""
    h = history(spark, data_dir)
    return h.filter(F.col("temperature_celsius").isNotNull() & F.col("feels_like_celsius").isNotNull()).select(
        "temperature_celsius", "feels_like_celsius", "humidity",
        (F.col("feels_like_celsius") - F.col("temperature_celsius")).alias("gap"))


SAMPLE_COLUMNS = ["country", "location_name", "latitude", "longitude", "last_updated", "temperature_celsius",
                  "feels_like_celsius", "humidity", "visibility_km", "wind_kph"]


def seeded_sample(spark: SparkSession, data_dir: str, n: int = 3000, seed: int = 42) -> DataFrame:
    """A repeatable sample of whole history rows for scatter displays (the rows, not a subset of columns, are drawn)."""
    raw = read_table(spark, data_dir, HISTORY_TABLE)
    return _seeded_sample(raw, n, seed).select(*SAMPLE_COLUMNS)


def ordered_readings(spark: SparkSession, data_dir: str, chunk_rows: int = 100_000) -> DataFrame:
    """Number all history rows by location, then observation time (missing last), then the other columns.

    Positions are global. Within a location they come from time chunks of about `chunk_rows`
    rows and running counts;
    each location then adds the rows of all locations before it, from a running sum over the
    per-location totals, a table with one row per location.
    """
    h = history(spark, data_dir)
    rest = [c for c in HISTORY_COLUMNS if c != "location_name"]
    order = [OrderKey("observed_at", nulls_first=False)] + [OrderKey(c, nulls_first=False) for c in rest]
    chunked = with_chunks(h, ["location_name"], order, chunk_rows)
    within = with_positions(chunked, ["location_name"], order, F.col(CHUNK), name="_pos").drop(CHUNK)
    totals = h.groupBy("location_name").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.col("location_name").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = within.join(offsets, within["location_name"].eqNullSafe(offsets["location_name"])).select(
        within["*"], offsets["_off"])
    return joined.select(
        (F.col("_off") + F.col("_pos")).cast("long").alias("position"),
        "location_name", "observed_at", "temperature_celsius", "air_quality_pm2_5")


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (month, hour) of the observation time, the unparsable pair included."""
    h = history(spark, data_dir)
    return h.groupBy(F.month("observed_at").cast("int").alias("month"),
                     F.hour("observed_at").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("rows"))


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: rows, distinct countries, mean temperature and mean PM2.5 to one decimal (half to even)."""
    h = history(spark, data_dir)
    return h.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("country").alias("countries"),
        F.bround(F.avg("temperature_celsius"), 1).alias("avg_temperature"),
        F.bround(F.avg("air_quality_pm2_5"), 1).alias("avg_pm2_5"),
    )


def hottest_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k countries with the highest mean temperature, ranked."""
    return R.top_k_means(history(spark, data_dir), "country", "temperature_celsius", k, True, "mean_temperature")


def coldest_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k countries with the lowest mean temperature, ranked; countries without a mean are left out."""
    return R.top_k_means(history(spark, data_dir), "country", "temperature_celsius", k, False, "mean_temperature")


def pollution_hotspots(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k location names with the highest mean PM2.5, ranked."""
    return R.top_k_means(history(spark, data_dir), "location_name", "air_quality_pm2_5", k, True, "mean_pm2_5")


def top_conditions(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The k most frequent condition texts with counts and their share of those k."""
    top = R.top_k_shares(history(spark, data_dir), "condition_text", k)
    return top.select("rank", F.col("condition_text").alias("condition"), "count", "share")


def most_frequent_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k countries with the most rows, ranked."""
    return R.top_k_counts(history(spark, data_dir), "country", k)


def _top_country_rows(h: DataFrame, k: int) -> DataFrame:
    return R.keep_top_groups(h, "country", k)


def top_country_rows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Every row of the k most frequent countries."""
    return _top_country_rows(history(spark, data_dir), k).select(
        "country", "location_name", "last_updated", "temperature_celsius", "humidity", "uv_index",
        "air_quality_pm2_5")


def uv_box_stats(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Exact UV index quartiles, 1.5 IQR whiskers and outlier counts for each of the k most frequent countries."""
    rows = _top_country_rows(history(spark, data_dir), k)
    return R.exact_box_stats(rows, "country", "uv_index")


def uv_box_stats_approx(spark: SparkSession, data_dir: str, k: int = 10, accuracy: int = 10_000) -> DataFrame:
    """UV index quartiles per top country from mergeable sketches, for tables too large for exact order statistics."""
    rows = _top_country_rows(history(spark, data_dir), k)
    return R.approx_quartiles(rows, "country", "uv_index", accuracy)


def humidity_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct humidity value with its right-closed humidity zone."""
    return R.zone_counts(history(spark, data_dir), "humidity")


def visibility_by_humidity_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four humidity zones in order with rows and mean visibility (null for an empty zone)."""
    return R.mean_by_zone(history(spark, data_dir), "humidity", "visibility_km")


HISTORICAL_PANELS = {
    "global_kpis": global_kpis,
    "hottest_countries": hottest_countries,
    "coldest_countries": coldest_countries,
    "pollution_hotspots": pollution_hotspots,
    "top_conditions": top_conditions,
    "most_frequent_countries": most_frequent_countries,
    "uv_box_stats": uv_box_stats,
    "visibility_by_humidity_zone": visibility_by_humidity_zone,
    "wind_histogram": wind_histogram,
    "temperature_density_grid": temperature_density_grid,
    "feels_like_gap": feels_like_gap,
}


def historical_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Produce every historical panel in one run and write each as Parquet under `out_dir`.

    Returns one row per panel with its row count and location. `out_dir` defaults to a fresh
    folder below the cluster's shared checkpoint folder; a given folder must not hold the
    panels already (nothing is overwritten).
    """
    from concurrent.futures import ThreadPoolExecutor

    out_dir = out_dir or work_path(spark, "historical_report", unique=True)

    def produce(item):
        name, panel = item
        path = f"{out_dir}/{name}"
        panel(spark, data_dir).write.mode("errorifexists").parquet(path)
        return name, int(spark.read.parquet(path).count()), path

    # Panels are independent jobs; submitting them from threads lets Spark run them side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(produce, HISTORICAL_PANELS.items()))
    return spark.createDataFrame(rows, "panel string, rows bigint, path string")
