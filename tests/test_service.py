"""Windowed service analytics on small made-up logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratewise.operators import service as Sv

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
LOG_DDL = ("event_id long, ts timestamp, endpoint string, method string, status int, "
           "duration_sec double, error_type string")


def log(spark, rows):
    return spark.createDataFrame(rows, LOG_DDL)


def test_latency_quantiles_from_buckets(spark):
    # Ten requests in one minute: durations 0.05 x4, 0.3 x4, 2.0 x2.
    durs = [0.05] * 4 + [0.3] * 4 + [2.0] * 2
    rows = [(i, T0 + dt.timedelta(seconds=i), "/predict", "POST", 200, d, None) for i, d in enumerate(durs)]
    q = Sv.latency_quantiles(log(spark, rows)).filter(F.col("window_start") == T0).first()
    # p50: rank 5 lies in (0.25, 0.5] holding counts 4 -> 8: 0.25 + 0.25 * (5 - 4) / 4.
    assert q["p50"] == pytest.approx(0.3125)
    # p95: rank 9.5 in (1, 2.5]: 1 + 1.5 * (9.5 - 8) / 2.
    assert q["p95"] == pytest.approx(2.125)


def test_quantile_in_infinite_bucket_is_last_bound(spark):
    rows = [(i, T0, "/p", "GET", 200, 9.0, None) for i in range(5)]
    q = Sv.latency_quantiles(log(spark, rows)).first()
    assert q["p99"] == 5.0


def test_histogram_is_cumulative_and_ignores_nulls(spark):
    rows = [(1, T0, "/p", "GET", 200, -0.001, None), (2, T0, "/p", "GET", 200, 0.2, None),
            (3, T0, "/p", "GET", 200, None, None), (4, T0, "/p", "GET", 200, 7.0, None)]
    h = {r["le"]: r["n"] for r in Sv.latency_histogram(log(spark, rows)).collect()}
    assert h[0.005] == 1 and h[0.25] == 2 and h[5.0] == 2 and h[float("inf")] == 3
    ns = [h[k] for k in sorted(h)]
    assert ns == sorted(ns)


def test_error_rate_and_slo(spark):
    rows = [(i, T0, "/predict", "POST", 200, 0.1, None) for i in range(90)]
    rows += [(100 + i, T0, "/predict", "POST", 422, 0.1, "validation_error") for i in range(10)]
    er = Sv.error_rate(log(spark, rows)).filter(F.col("window_start") == T0).collect()
    by = {(r["endpoint"], r["error_type"]): r["rate"] for r in er}
    assert by[("/predict", "validation_error")] == pytest.approx(0.1)
    assert by[("*", "*")] == pytest.approx(0.1)
    slo = Sv.slo_status(log(spark, rows)).filter(F.col("window_start") == T0).first()
    assert slo["status"] == "critical" and not slo["errors_ok"] and slo["p95_ok"]


def test_sliding_windows_hold_each_event_five_times(spark):
    rows = [(1, T0 + dt.timedelta(seconds=30), "/p", "GET", 200, 0.1, "rate_limited")]
    mix = Sv.error_mix(log(spark, rows)).collect()
    assert len(mix) == 5 and all(r["per_second"] == pytest.approx(1 / 300) for r in mix)


def test_confidence_histogram_is_cumulative(spark):
    at = dt.datetime(2026, 3, 2, 0, 0, 30)
    rows = [(at, [0.45, 0.3]), (at, [0.1, 0.9]), (at, [0.05, 0.95]), (at, [1.0]), (at, None), (at + dt.timedelta(minutes=1), None)]
    found = Sv.confidence_histogram(spark.createDataFrame(rows, "ts timestamp, probs array<double>")).collect()
    assert {r.le: r.n for r in found} == {0.5: 1, 0.6: 1, 0.7: 1, 0.8: 1, 0.9: 2, 0.95: 3, 0.98: 3, 0.99: 3, 1.0: 4, float("inf"): 4}
