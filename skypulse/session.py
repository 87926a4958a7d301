"""Session helpers shared by every job: UTC time, table paths and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "skypulse",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, Arrow on, no web UI.

    `shuffle_partitions` is the width of shuffles; without it, Spark's own setting holds.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Event times on the wire and in the lake are UTC; parse and extract in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder laid out as `<dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger=None) -> DataFrame:
    """Read a Parquet table as a stream, be it one file or a folder of them.

    A file stream needs a directory, so a lone file is streamed through its folder with a name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Jobs write models, lakes and stream checkpoints below it, so that every executor can read
    them after a failure. The folder is the session's checkpoint directory, else the
    `spark.checkpoint.dir` setting, else a folder inside the SQL warehouse, which a cluster
    keeps on shared storage. A job never invents a machine-local temporary folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    for key, suffix in (("spark.checkpoint.dir", ""), ("spark.sql.warehouse.dir", "/_skypulse_checkpoints")):
        try:
            value = spark.conf.get(key)
        except Exception:
            value = None
        if value:
            spark.sparkContext.setCheckpointDir(value.rstrip("/") + suffix)
            return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("no shared folder: set spark.checkpoint.dir to a folder every executor can reach")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared folder; `unique` appends a fresh run id."""
    pieces = [shared_dir(spark), "skypulse", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(p.strip("/") if i else p for i, p in enumerate(pieces))


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A path in the shared folder that is the same in every session, for what others load later.

    Spark gives each application a checkpoint folder of its own; this path lies beside those.
    """
    own = shared_dir(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or own.rpartition("/")[0]
    return "/".join([root.rstrip("/"), "skypulse", *parts])


def local_path(path: str) -> str:
    """Strip a `file:` scheme so Python code can test for existence of local paths."""
    return path[5:] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's file system, so it works for any URI the cluster uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a single file, not a folder, by Hadoop's file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def new_version(spark: SparkSession, base: str) -> str:
    """A fresh, time-ordered sub-folder of `base`; earlier versions are left untouched."""
    import time

    return f"{base}/v{time.time_ns():020d}"


def latest_version(spark: SparkSession, base: str, marker: str) -> str | None:
    """The newest version folder of `base` whose `marker` entry exists (a finished write)."""
    for name in reversed(list_dir(spark, base)):
        if name.startswith("v") and path_exists(spark, f"{base}/{name}/{marker}"):
            return f"{base}/{name}"
    return None


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Jobs pass only folders that they wrote in the same run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def dir_is_empty(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return True
    statuses = fs.listStatus(hpath)
    return not any(
        not s.getPath().getName().startswith(("_", ".")) for s in statuses
    )


def spread_rows(df: DataFrame) -> DataFrame:
    """Round-robin rows over the cluster's shuffle width (at least one partition per core).

    A small input (one file) or adaptive execution merging small shuffle outputs can leave a
    CPU-heavy stage (Python scoring, tree training) on a few cores. An explicit partition count
    is kept by adaptive execution, and it follows `spark.sql.shuffle.partitions`, the width a
    cluster sizes for its data.
    """
    spark = df.sparkSession
    target = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(target)


def spread_over_cores(df: DataFrame, rows_each: int = 250_000) -> DataFrame:
    """Round-robin rows over the cluster's cores, in more partitions only if one had over `rows_each` rows.

    For input with hundreds of passes, as boosted trees make them: each pass over more partitions than cores
    starts tasks that have little to do.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_each)))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and continue from the written copy.

    Used where an expensive input (decoded JSON) feeds several passes of one job: each pass then
    reads the written columns instead of decoding again, and a lost executor does not send the
    job back to the raw messages.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
