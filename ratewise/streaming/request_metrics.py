"""Per-minute request metrics maintained from the request-log stream.

Re-delivered events are dropped by ``event_id`` with streaming de-duplication
(state kept in the checkpoint; use the RocksDB state store for large logs).
Late events are never dropped: each micro-batch aggregates its own events into
partial per-minute metrics, written under ``partials/batch=<id>``.  The metrics
table is the sum (and maximum) of the partials per window and endpoint, so a
window that receives a late event is corrected when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.operators.service import minute_metrics
from ratewise.sources.tables import SCHEMAS

PARTIALS = "partials"


def start(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
          max_files_per_trigger: int | None = None, file_glob: str | None = None):
    """Start the stream over the Parquet request-log files in folder ``source``
    (only names matching ``file_glob`` when given); returns the query."""
    reader = spark.readStream.schema(SCHEMAS["request_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    events = reader.parquet(source).dropDuplicates(["event_id"])
    target = f"{out.rstrip('/')}/{PARTIALS}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        part = minute_metrics(batch)
        part.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_metrics(spark: SparkSession, out: str) -> DataFrame:
    """The current metrics table: partials combined per (window_start, endpoint)."""
    ddl = ("window_start timestamp, endpoint string, n bigint, errors bigint, observed bigint, "
           "duration_sum double, max_duration double, batch bigint")
    parts = spark.read.schema(ddl).parquet(f"{out.rstrip('/')}/{PARTIALS}")
    return parts.groupBy("window_start", "endpoint").agg(
        F.sum("n").alias("n"), F.sum("errors").alias("errors"), F.sum("observed").alias("observed"),
        F.sum("duration_sum").alias("duration_sum"), F.max("max_duration").alias("max_duration"))


def run_to_end(spark: SparkSession, source: str, out: str, checkpoint: str, **kw) -> DataFrame:
    """Process everything available at ``source`` and return the metrics table."""
    q = start(spark, source, out, checkpoint, available_now=True, **kw)
    q.awaitTermination()
    return read_metrics(spark, out)
