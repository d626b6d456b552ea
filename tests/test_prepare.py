"""Dataset preparation end to end on the smallest tables: write, skip, reload, drift report."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ratewise.plans import prepare as P


def test_capped_rows_keep_at_most_n_per_rating(spark, small):
    rows = P.prepare_dataset_job(spark, small)
    per = rows.groupBy("overall").count().collect()
    assert all(r["count"] <= 100 for r in per)
    train_users = rows.filter(F.col("split") != "train").filter(F.col("user_review_count").isNotNull())
    assert train_users.filter(F.col("user_review_count") < 1).count() == 0


def test_inject_drift_twice_and_written_beside_input(spark, small, tmp_dir):
    from ratewise.operators.reviews import shift_features
    from ratewise.plans.text import inject_drift_job, text_features_job, write_shifted
    base = {r["review_id"]: r["text_len"] for r in text_features_job(spark, small).collect()}
    once = inject_drift_job(spark, small)
    twice = {r["review_id"]: r["text_len"] for r in shift_features(once).collect()}
    assert all(abs(twice[k] - (base[k] * 2.25 + 25)) < 1e-9 for k in base)
    path = write_shifted(once, os.path.join(tmp_dir, "features"))
    assert path.endswith("features_drifted") and spark.read.parquet(path).count() == len(base)
