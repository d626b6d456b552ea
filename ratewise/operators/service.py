"""Service analytics over request and prediction logs, on event-time windows.

Every operator is one windowed aggregation plus a projection, so the same code
runs on a batch DataFrame or a streaming one.  Windows are epoch-aligned on the
event time ``ts`` (UTC).  Histograms use fixed bucket bounds: one conditional
count per bound inside the same aggregation, then the counts are turned into
rows.  Quantiles are read off the cumulative bucket counts with linear
interpolation inside the bucket, as a Prometheus-style histogram quantile does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

REQUEST_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0]
PREDICTION_BOUNDS = [0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0]
CONFIDENCE_BOUNDS = [0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.98, 0.99, 1.0]
INF = float("inf")

P95_TARGET = 0.5
P99_TARGET = 1.0
ERROR_TARGET = 0.01
AVAILABILITY_TARGET = 0.995
CRITICAL_ERROR_RATE = 0.05


def distinct_events(log: DataFrame, key: str = "event_id") -> DataFrame:
    """Re-delivered events repeat their key with identical values; keep one."""
    return log.dropDuplicates([key])


def tumbling(ts: str = "ts", size: str = "1 minute") -> Column:
    return F.window(ts, size)


def sliding(ts: str = "ts", size: str = "5 minutes", slide: str = "1 minute") -> Column:
    return F.window(ts, size, slide)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def request_counts(log: DataFrame) -> DataFrame:
    return (log.groupBy(tumbling().alias("w"), "method", "endpoint", "status")
               .agg(F.count(F.lit(1)).alias("n"))
               .select(F.col("w.start").alias("window_start"), "method", "endpoint", "status", "n"))


def _bucket_counts(value: Column, bounds: list[float]) -> list[Column]:
    return [_count_if(value <= b).alias(f"__le{i}") for i, b in enumerate(bounds)]


def _bucket_rows(bounds: list[float]) -> Column:
    """Array of (le, n) structs from the ``__le<i>`` columns and ``__obs`` (+Inf)."""
    items = [F.struct(F.lit(b).cast("double").alias("le"), F.col(f"__le{i}").alias("n"))
             for i, b in enumerate(bounds)]
    items.append(F.struct(F.lit(INF).alias("le"), F.col("__obs").alias("n")))
    return F.array(*items)


def cumulative_histogram(df: DataFrame, value: str, window: Column, keys: list[str],
                         bounds: list[float]) -> DataFrame:
    """(window_start, keys..., le, n): observations <= le, +Inf counting all observed."""
    obs = df.filter(F.col(value).isNotNull())
    agg = obs.groupBy(window.alias("w"), *keys).agg(
        F.count(F.lit(1)).alias("__obs"), *_bucket_counts(F.col(value), bounds))
    return agg.select(F.col("w.start").alias("window_start"), *keys,
                      F.explode(_bucket_rows(bounds)).alias("h")).select("window_start", *keys, "h.*")


def latency_histogram(log: DataFrame, bounds: list[float] = REQUEST_BOUNDS) -> DataFrame:
    return cumulative_histogram(log, "duration_sec", tumbling(), ["method", "endpoint"], bounds)


def histogram_quantile(q: float, counts: list[Column], total: Column, bounds: list[float]) -> Column:
    """Quantile from cumulative bucket counts; the +Inf bucket answers the last finite bound."""
    rank = F.lit(q) * total
    result = F.lit(bounds[-1])
    prev_bound = [0.0] + bounds[:-1]
    prev_count = [F.lit(0)] + counts[:-1]
    # Build from the last bucket backwards so the first qualifying bucket wins.
    for i in reversed(range(len(bounds))):
        lo, hi = prev_bound[i], bounds[i]
        interp = F.lit(lo) + F.lit(hi - lo) * (rank - prev_count[i]) / (counts[i] - prev_count[i])
        result = F.when(counts[i] >= rank, interp).otherwise(result)
    return result


def _quantile_agg(df: DataFrame, window: Column, keys: list[str], bounds: list[float]) -> DataFrame:
    d = F.col("duration_sec")
    return df.groupBy(window.alias("w"), *keys).agg(
        F.count(F.lit(1)).alias("__events"),
        _count_if(F.col("error_type").isNotNull()).alias("__errors"),
        _count_if(d.isNotNull()).alias("__obs"),
        *_bucket_counts(d, bounds))


def latency_quantiles(log: DataFrame, bounds: list[float] = REQUEST_BOUNDS) -> DataFrame:
    agg = _quantile_agg(log, sliding(), ["endpoint"], bounds).filter(F.col("__obs") > 0)
    counts = [F.col(f"__le{i}") for i in range(len(bounds))]
    qs = {f"p{int(q * 100)}": histogram_quantile(q, counts, F.col("__obs"), bounds)
          for q in (0.5, 0.95, 0.99)}
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "endpoint", *[v.cast("double").alias(k) for k, v in qs.items()])


def latency_quantiles_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per 5-minute window and endpoint: observed count and sketch percentiles of raw durations.

    Each answer is an observed duration whose rank is within n / accuracy of the exact rank.
    """
    obs = log.filter(F.col("duration_sec").isNotNull())
    agg = obs.groupBy(sliding().alias("w"), "endpoint").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_sec", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return agg.select(F.col("w.start").alias("window_start"), "endpoint", "n",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def throughput(log: DataFrame) -> DataFrame:
    """Requests per second per endpoint per minute, plus an all-endpoint '*' row."""
    per = log.groupBy(tumbling().alias("w"), "endpoint").agg(F.count(F.lit(1)).alias("n"))
    tot = per.groupBy("w").agg(F.sum("n").alias("n")).withColumn("endpoint", F.lit("*"))
    both = per.unionByName(tot.select("w", "endpoint", "n"))
    return both.select(F.col("w.start").alias("window_start"), "endpoint",
                       (F.col("n") / 60.0).alias("rps"))


def error_rate(log: DataFrame) -> DataFrame:
    """Per 5-minute window: errors of each (endpoint, error type) over that endpoint's
    events, plus an overall ('*', '*') row."""
    w = sliding().alias("w")
    per_ep = log.groupBy(w, "endpoint").agg(F.count(F.lit(1)).alias("events"))
    errs = (log.filter(F.col("error_type").isNotNull())
               .groupBy(sliding().alias("w"), "endpoint", "error_type").agg(F.count(F.lit(1)).alias("errors")))
    rows = errs.join(per_ep, ["w", "endpoint"]).select(
        "w", "endpoint", "error_type", (F.col("errors") / F.col("events")).alias("rate"))
    tot = per_ep.groupBy("w").agg(F.sum("events").alias("events")).join(
        errs.groupBy("w").agg(F.sum("errors").alias("errors")), "w", "left")
    overall = tot.select("w", F.lit("*").alias("endpoint"), F.lit("*").alias("error_type"),
                         (F.coalesce("errors", F.lit(0)) / F.col("events")).alias("rate"))
    return rows.unionByName(overall).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "endpoint", "error_type", F.col("rate").cast("double").alias("rate"))


def error_mix(log: DataFrame, seconds: int = 300) -> DataFrame:
    errs = log.filter(F.col("error_type").isNotNull())
    agg = errs.groupBy(sliding().alias("w"), "error_type").agg(F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "error_type", (F.col("n") / float(seconds)).alias("per_second"))


def prediction_mix(preds: DataFrame) -> DataFrame:
    agg = preds.groupBy(tumbling().alias("w"), "model_name", "label").agg(F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("w.start").alias("window_start"), "model_name", "label", "n")


def confidence_histogram(preds: DataFrame, bounds: list[float] = CONFIDENCE_BOUNDS) -> DataFrame:
    conf = preds.filter(F.col("probs").isNotNull()).withColumn("confidence", F.array_max("probs"))
    return cumulative_histogram(conf, "confidence", tumbling(), [], bounds)


def slo_status(log: DataFrame, bounds: list[float] = REQUEST_BOUNDS) -> DataFrame:
    """Per 5-minute window: p95, p99, error rate, availability, objective flags and a status."""
    agg = _quantile_agg(log, sliding(), [], bounds)
    counts = [F.col(f"__le{i}") for i in range(len(bounds))]
    has = F.col("__obs") > 0
    p95 = F.when(has, histogram_quantile(0.95, counts, F.col("__obs"), bounds))
    p99 = F.when(has, histogram_quantile(0.99, counts, F.col("__obs"), bounds))
    er = F.col("__errors") / F.col("__events")
    out = agg.select(F.col("w.start").alias("window_start"), p95.cast("double").alias("p95"),
                     p99.cast("double").alias("p99"), er.cast("double").alias("error_rate"))
    out = out.withColumn("availability", 1 - F.col("error_rate"))
    out = out.withColumns({
        "p95_ok": F.coalesce(F.col("p95") < P95_TARGET, F.lit(True)),
        "p99_ok": F.coalesce(F.col("p99") < P99_TARGET, F.lit(True)),
        "errors_ok": F.col("error_rate") < ERROR_TARGET,
        "availability_ok": F.col("availability") > AVAILABILITY_TARGET,
    })
    status = (F.when(F.col("error_rate") > CRITICAL_ERROR_RATE, "critical")
               .when(F.coalesce(F.col("p99") > P99_TARGET, F.lit(False))
                     | (F.col("error_rate") > ERROR_TARGET), "warning").otherwise("ok"))
    return out.withColumn("status", status)


def minute_metrics(log: DataFrame) -> DataFrame:
    """Per 1-minute window and endpoint: events, errors, observed durations, their sum and max."""
    d = F.col("duration_sec")
    agg = log.groupBy(tumbling().alias("w"), "endpoint").agg(
        F.count(F.lit(1)).alias("n"), _count_if(F.col("error_type").isNotNull()).alias("errors"),
        _count_if(d.isNotNull()).alias("observed"), F.sum(d).alias("duration_sum"),
        F.max(d).alias("max_duration"))
    return agg.select(F.col("w.start").alias("window_start"), "endpoint", "n", "errors", "observed",
                      F.coalesce("duration_sum", F.lit(0.0)).alias("duration_sum"), "max_duration")
