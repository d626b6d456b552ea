"""Plans that must not shuffle review texts."""

from __future__ import annotations

import re

import pytest

from ratewise.plans import splits, text


@pytest.mark.parametrize("job", [splits.random_split_job, splits.user_stats_job, splits.label_distribution_job,
                                 text.text_features_job, text.sentiment_score_job])
def test_review_texts_stay_out_of_exchanges(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    exchanges = re.findall(r"\(\d+\) Exchange\n(Input \[\d+\]: .*)", plan)
    assert exchanges and not any("reviewText" in e or "clean_text" in e for e in exchanges)


def test_texts_of_model_rows_are_kept_out_of_the_measured_table(spark, small):
    """Texts and terms are the widest columns, so they take no part in the joins with reviewer and product statistics."""
    from pathlib import Path

    from ratewise.plans.vectors import model_rows
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).parent
    before = set(folder.rglob("measured-reviews-*"))
    rows = model_rows(spark, small)
    assert rows.count() == rows.select("review_id").distinct().count() > 0 and rows.filter("terms IS NULL").isEmpty()
    written = set(folder.rglob("measured-reviews-*")) - before
    assert written and not {"terms", "clean_text"} & set(spark.read.parquet(*map(str, written)).columns)
