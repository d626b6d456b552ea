"""Run history tables: task status events merged per task run, and model metrics.

Parquet has no in-place update, so merges produce a new snapshot folder: the
previous snapshot's rows and the new events are reduced together and written
to ``<base>/snapshot-<n>``.  The folder being read is never overwritten; a
snapshot counts only once Spark's ``_SUCCESS`` marker exists, so a failed write
is simply retried as the same snapshot number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

RUN_KEY = ["dag_id", "task_id", "execution_date"]
RUN_STATE_DDL = ("dag_id string, task_id string, execution_date timestamp, duration_sec decimal(10,2), "
                 "status string, logged_at timestamp, log_id bigint, first_logged_at timestamp")
DEFAULT_STATUS = "success"


def reduce_run_events(events: DataFrame) -> DataFrame:
    """Winning event per run key: latest ``logged_at``, ties by larger ``log_id``.

    Works on raw events and on earlier reduced state alike (both carry
    ``first_logged_at``; for raw events it is their own ``logged_at``), so
    merging batches in any order or twice gives the same state.
    """
    if "first_logged_at" not in events.columns:
        events = events.withColumn("first_logged_at", F.col("logged_at"))
    order = F.struct("logged_at", "log_id")
    win = F.max_by(F.struct("duration_sec", "status", "logged_at", "log_id"), order)
    agg = events.groupBy(*RUN_KEY).agg(win.alias("w"), F.min("first_logged_at").alias("first_logged_at"))
    return agg.select(*RUN_KEY, "w.duration_sec", "w.status", "w.logged_at", "w.log_id", "first_logged_at")


def run_table(state: DataFrame) -> DataFrame:
    """Present reduced state: null duration as 0.00, null status as 'success'."""
    return state.select(
        *RUN_KEY,
        F.coalesce("duration_sec", F.lit(0).cast("decimal(10,2)")).cast("decimal(10,2)").alias("duration_sec"),
        F.coalesce("status", F.lit(DEFAULT_STATUS)).alias("status"),
        "first_logged_at", F.col("logged_at").alias("updated_at"))


def merge_run_events(state: DataFrame | None, events: DataFrame) -> DataFrame:
    """New state from the previous state (or None) and a batch of events."""
    ev = events.dropDuplicates(["log_id"]).select(
        *RUN_KEY, "duration_sec", "status", "logged_at", "log_id",
        F.col("logged_at").alias("first_logged_at"))
    both = ev if state is None else state.select(*ev.columns).unionByName(ev)
    return reduce_run_events(both)


def filesystem(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Path) for ``path``, so listing and existence checks work on any storage."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def latest_snapshot(spark: SparkSession, base: str) -> tuple[int, str | None]:
    """(number, path) of the newest committed snapshot under ``base``; (-1, None) if none."""
    fs, root = filesystem(spark, base)
    if not fs.exists(root):
        return -1, None
    best = (-1, None)
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if not name.startswith("snapshot-"):
            continue
        try:
            n = int(name.split("-", 1)[1])
        except ValueError:
            continue
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        if fs.exists(marker) and n > best[0]:
            best = (n, st.getPath().toString())
    return best


def upsert_run_log(spark: SparkSession, base: str, events: DataFrame) -> str:
    """Merge ``events`` into the run table under ``base``; returns the new snapshot path."""
    n, path = latest_snapshot(spark, base)
    state = spark.read.schema(RUN_STATE_DDL).parquet(path) if path else None
    new_path = f"{base.rstrip('/')}/snapshot-{n + 1}"
    merge_run_events(state, events).write.mode("overwrite").parquet(new_path)
    return new_path


def read_run_table(spark: SparkSession, base: str) -> DataFrame:
    _, path = latest_snapshot(spark, base)
    if path is None:
        return spark.createDataFrame([], RUN_STATE_DDL).transform(run_table)
    return run_table(spark.read.schema(RUN_STATE_DDL).parquet(path))


def task_duration_stats(runs: DataFrame) -> DataFrame:
    """Per (dag, task): runs, successes, failures, mean and max duration, latest execution."""
    return runs.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.when(F.col("status") == "success", 1).otherwise(0)).cast("bigint").alias("succeeded"),
        F.sum(F.when(F.col("status") == "failed", 1).otherwise(0)).cast("bigint").alias("failed"),
        F.avg(F.col("duration_sec").cast("double")).alias("mean_duration"),
        F.max("duration_sec").cast("decimal(10,2)").alias("max_duration"),
        F.max("execution_date").alias("last_execution"))


METRIC_ROWS = [("val_macro_f1", "macro_f1", "val"), ("test_macro_f1", "macro_f1", "test"),
               ("test_accuracy", "accuracy", "test")]
METRICS_KEY = ["version_id", "metric_name", "split"]


def model_metric_rows(versions: DataFrame) -> DataFrame:
    """Three long rows per model version; missing or NaN values become 0."""
    items = [F.struct(F.lit(m).alias("metric_name"), F.lit(s).alias("split"),
                      F.col(c).cast("double").alias("v")) for c, m, s in METRIC_ROWS]
    long = versions.select("version_id", "dag_id", "execution_date",
                           F.col("model_kind").alias("model_name"), F.explode(F.array(*items)).alias("m"))
    value = F.when(F.col("m.v").isNull() | F.isnan("m.v"), F.lit(0.0)).otherwise(F.col("m.v"))
    return long.select("version_id", "dag_id", "execution_date", "model_name", "m.metric_name",
                       value.cast("decimal(38,18)").cast("decimal(10,6)").alias("metric_value"), "m.split")


def append_model_metrics(spark: SparkSession, path: str, versions: DataFrame) -> DataFrame:
    """Append rows for versions not yet in the metrics table at ``path``; returns the appended rows."""
    rows = model_metric_rows(versions)
    fs, p = filesystem(spark, path)
    if fs.exists(p):
        existing = spark.read.parquet(path).select(*METRICS_KEY)
        rows = rows.join(existing, METRICS_KEY, "left_anti")
    rows = rows.dropDuplicates(METRICS_KEY)
    rows.write.mode("append").parquet(path)
    return rows
