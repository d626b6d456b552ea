"""Streaming request metrics: restarts and late or repeated events give the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ratewise.operators.service import distinct_events, minute_metrics
from ratewise.sources.tables import read_table, stream_path
from ratewise.streaming import request_metrics
from tests.helpers import spark_rows


def test_stream_with_restart_equals_batch(spark, small, tmp_dir):
    log = read_table(spark, small, "request_log")
    src = os.path.join(tmp_dir, "src")
    # Three deliveries, the last one repeating some earlier events and adding late ones.
    log.filter(F.col("event_id") % 3 == 0).write.parquet(f"{src}/part=0")
    log.filter(F.col("event_id") % 3 == 1).write.parquet(f"{src}/part=1")
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    request_metrics.run_to_end(spark, src, out, ckpt, max_files_per_trigger=1)
    first = request_metrics.read_metrics(spark, out).count()
    log.filter((F.col("event_id") % 3 == 2) | (F.col("event_id") % 5 == 0)).write.parquet(f"{src}/part=2")
    request_metrics.run_to_end(spark, src, out, ckpt, max_files_per_trigger=1)
    request_metrics.run_to_end(spark, src, out, ckpt)
    got = spark_rows(request_metrics.read_metrics(spark, out))
    want = spark_rows(minute_metrics(distinct_events(log)))
    assert first > 0 and got == want


@pytest.mark.parametrize("as_folder", [False, True])
def test_stream_reads_a_table_stored_as_file_or_folder(spark, small, tmp_dir, as_folder):
    batch = spark.read.parquet(f"{small}/request_log.parquet")
    folder = small
    if as_folder:
        folder = tmp_dir
        batch.repartition(3).write.parquet(f"{folder}/request_log.parquet")
    got = request_metrics.run_to_end(spark, stream_path(folder, "request_log"), f"{tmp_dir}/out", f"{tmp_dir}/progress")
    assert got.agg({"n": "sum"}).first()[0] == batch.dropDuplicates(["event_id"]).count()
