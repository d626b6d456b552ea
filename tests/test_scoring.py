"""Scoring of payloads in batch and as a stream, with one model. The payloads are made up for the tests."""

from __future__ import annotations

import json

import pytest

from ratewise.plans.scoring import score_requests, train_bundle
from ratewise.sources.bundle import load_bundle, save_bundle
from ratewise.sources.tables import SCHEMAS, read_table
from ratewise.streaming import scoring

BODIES = [{"texts": ["A great story", "A great   STORY!", None, "dull plot"]}, {"data": [{"reviewText": "lovely book", "text_len": 5}]},
          {"texts": []}, {"texts": "no list"}]


@pytest.fixture(scope="module")
def saved(spark, small, tmp_path_factory):
    return save_bundle(spark, str(tmp_path_factory.mktemp("bundles")), train_bundle(spark, small))


@pytest.fixture(scope="module")
def requests(spark):
    rows = [(i, None, "/predict", json.dumps(body)) for i, body in enumerate(BODIES)]
    return spark.createDataFrame(rows + [(9, None, "/predict", "{broken"), rows[0]], SCHEMAS["scoring_requests"])


def test_loaded_bundle_keeps_baseline_and_schemas(spark, saved):
    bundle = load_bundle(spark, saved)
    assert {r.feature for r in bundle.baseline.collect()} == {"text_len", "word_count", "kindle_freq", "avg_word_length", "sentiment"}
    assert bundle.input_schema["text"] == "string" and bundle.output_schema["label"] == "int"


def test_accepted_texts_are_scored_and_the_others_explained(spark, small, requests, saved, tmp_dir):
    found = {(r.req_id, r.position): r for r in
             score_requests(spark, requests, read_table(spark, small, "lexicon"), saved, tmp_dir).collect()}
    assert set(found) == {(0, 0), (0, 1), (0, 3), (1, 0)}
    classes = load_bundle(spark, saved).classes
    for r in found.values():
        assert abs(sum(r.probs) - 1) < 1e-6 and r.label == classes[r.probs.index(max(r.probs))]
    assert found[0, 0].probs == found[0, 1].probs
    rejects = spark.read.parquet(f"{tmp_dir}/rejects").collect()
    assert {(r.req_id, r.position) for r in rejects} == {(0, 2), (2, None), (3, None), (9, None)} and all(r.reason for r in rejects)


def test_stream_scores_each_request_once_across_restarts(spark, small, requests, saved, tmp_dir):
    lexicon = read_table(spark, small, "lexicon")
    requests.filter("req_id = 0").write.parquet(f"{tmp_dir}/in")
    for step in range(2):
        scoring.start(spark, f"{tmp_dir}/in", lexicon, saved, f"{tmp_dir}/out", f"{tmp_dir}/progress").awaitTermination()
        found = sorted((r.req_id, r.position) for r in scoring.read_predictions(spark, f"{tmp_dir}/out").collect())
        assert found == [(0, 0), (0, 1), (0, 3), (1, 0)][:3 + step]
        requests.filter("req_id < 2").write.mode("append").parquet(f"{tmp_dir}/in")
