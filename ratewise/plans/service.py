"""Service analytics jobs over the request and prediction logs (batch form)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import service as Sv
from ratewise.sources.tables import read_table


def _requests(spark, folder):
    return Sv.distinct_events(read_table(spark, folder, "request_log"))


def _predictions(spark, folder):
    return read_table(spark, folder, "prediction_log")


def request_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per minute by method, endpoint and status."""
    return Sv.request_counts(_requests(spark, folder))


def latency_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative duration histogram per minute, method and endpoint."""
    return Sv.latency_histogram(_requests(spark, folder))


def latency_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """p50, p95 and p99 per endpoint over sliding five-minute windows, from buckets."""
    return Sv.latency_quantiles(_requests(spark, folder))


def latency_quantiles_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch percentiles of raw durations per endpoint over sliding five-minute windows."""
    return Sv.latency_quantiles_approx(_requests(spark, folder))


def throughput_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per second per endpoint and overall, per minute."""
    return Sv.throughput(_requests(spark, folder))


def error_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Handled-error share per endpoint and type, and overall, over five-minute windows."""
    return Sv.error_rate(_requests(spark, folder))


def error_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per second by type over five-minute windows."""
    return Sv.error_mix(_requests(spark, folder))


def prediction_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Served predictions per minute by model and predicted rating."""
    return Sv.prediction_mix(_predictions(spark, folder))


def confidence_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative histogram per minute of the top class probability."""
    return Sv.confidence_histogram(_predictions(spark, folder))


def slo_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latency, error and availability objectives judged per five-minute window."""
    return Sv.slo_status(_requests(spark, folder))
