"""Streaming jobs run to completion over the current files (``availableNow``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators.materialize import checkpoint_dir
from ratewise.session import scratch_path
from ratewise.sources.tables import read_table, stream_path
from ratewise.streaming import request_metrics, scoring


def request_metrics_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute request metrics maintained by a stream over the request log."""
    checkpoint_dir(spark)
    work = scratch_path(spark, "request-metrics")
    return request_metrics.run_to_end(spark, stream_path(folder, "request_log"), f"{work}/table", f"{work}/checkpoint")


def score_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads scored by a stream with a saved bundle, exactly once across restarts."""
    from ratewise.plans.scoring import train_bundle
    from ratewise.sources import bundle as B
    checkpoint_dir(spark)
    work = scratch_path(spark, "score-stream")
    path = B.save_bundle(spark, f"{work}/bundles", train_bundle(spark, folder))
    q = scoring.start(spark, stream_path(folder, "scoring_requests"), read_table(spark, folder, "lexicon"), path,
                      f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return scoring.read_predictions(spark, f"{work}/out")
