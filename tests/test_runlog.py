"""Run-log merging: order independence, idempotence and snapshots."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ratewise.sources import runlog as RL

DDL = ("log_id long, dag_id string, task_id string, execution_date timestamp, duration_sec decimal(10,2), "
       "status string, logged_at timestamp")
D = dt.datetime(2026, 1, 5)


def t(minutes: int) -> dt.datetime:
    return D + dt.timedelta(minutes=minutes)


def events(spark):
    rows = [(1, "dag", "a", D, Decimal("1.50"), "up_for_retry", t(1)),
            (2, "dag", "a", D, None, None, t(5)),
            (3, "dag", "a", D, Decimal("9.00"), "failed", t(5)),
            (3, "dag", "a", D, Decimal("9.00"), "failed", t(5)),
            (4, "dag", "b", D, Decimal("2.00"), "success", t(2))]
    return spark.createDataFrame(rows, DDL)


def table(df):
    return sorted(tuple(r) for r in RL.run_table(df).collect())


def test_winner_is_latest_then_larger_id(spark):
    rows = {r["task_id"]: r for r in RL.run_table(RL.merge_run_events(None, events(spark))).collect()}
    assert rows["a"]["status"] == "failed" and rows["a"]["duration_sec"] == Decimal("9.00")
    assert rows["a"]["first_logged_at"] == D + dt.timedelta(minutes=1)


def test_batches_in_any_order_give_same_table(spark):
    ev = events(spark)
    whole = table(RL.merge_run_events(None, ev))
    first, second = ev.filter("log_id in (2, 4)"), ev.filter("log_id in (1, 3)")
    a = RL.merge_run_events(RL.merge_run_events(None, first), second)
    b = RL.merge_run_events(RL.merge_run_events(None, second), first)
    again = RL.merge_run_events(a, second)
    assert table(a) == whole and table(b) == whole and table(again) == whole


def test_snapshots_never_overwrite_what_they_read(spark, tmp_dir):
    ev = events(spark)
    p1 = RL.upsert_run_log(spark, tmp_dir, ev.filter("log_id < 3"))
    p2 = RL.upsert_run_log(spark, tmp_dir, ev.filter("log_id >= 3"))
    assert p1 != p2
    assert sorted(tuple(r) for r in RL.read_run_table(spark, tmp_dir).collect()) == table(
        RL.merge_run_events(None, ev))


def test_model_metrics_append_once(spark, tmp_dir):
    versions = spark.createDataFrame(
        [(1, "lr", "logreg", "dag", D, D, 0.5, float("nan"), None, "Production", "{}")],
        "version_id long, model_name string, model_kind string, dag_id string, execution_date timestamp, "
        "registered_at timestamp, val_macro_f1 double, test_macro_f1 double, test_accuracy double, "
        "stage string, params string")
    path = f"{tmp_dir}/metrics"
    assert RL.append_model_metrics(spark, path, versions).count() == 3
    RL.append_model_metrics(spark, path, versions)
    rows = spark.read.parquet(path).collect()
    assert len(rows) == 3
    vals = {(r["metric_name"], r["split"]): r["metric_value"] for r in rows}
    assert vals[("macro_f1", "test")] == Decimal("0") and vals[("macro_f1", "val")] == Decimal("0.5")
