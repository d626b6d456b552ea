"""Term counts, vocabularies and TF-IDF against a plain count in memory."""

from __future__ import annotations

import collections
import math

from ratewise.operators import features, vectorize

DOCS = {1: "b a b c a b".split(), 2: ["a"], 3: [], 4: None, 5: "c c d".split()}


def frame(spark):
    return spark.createDataFrame(list(DOCS.items()), "review_id int, terms array<string>")


def test_terms_are_counted_inside_each_document(spark):
    rows = vectorize.term_counts(frame(spark), "terms")
    assert dict(rows.dtypes)["count"] == "bigint"
    assert sorted(map(tuple, rows.collect())) == sorted(
        (i, term, n) for i, terms in DOCS.items() for term, n in collections.Counter(terms or []).items())


def test_counting_terms_needs_no_shuffle(spark):
    plan = vectorize.term_counts(frame(spark), "terms")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_unit_length_tfidf_equals_a_plain_count(spark):
    docs = frame(spark)
    idf, n = features.fit_tfidf(docs, size=3)
    rows = vectorize.l2_normalise(vectorize.weighted(
        vectorize.vocabulary_counts(vectorize.term_counts(docs, "terms"), idf), idf)).collect()
    found = {(r.review_id, r.term): r.weight for r in rows}
    counts = {i: collections.Counter(terms or []) for i, terms in DOCS.items()}
    frequency = {t: sum(t in c for c in counts.values()) for t in "abc"}  # d is the rarest and has no place
    wanted = {}
    for i, c in counts.items():
        weights = {t: c[t] * (math.log((1 + len(DOCS)) / (1 + frequency[t])) + 1) for t in "abc" if c[t]}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        wanted |= {(i, t): w / norm for t, w in weights.items()}
    assert n == len(DOCS) and found.keys() == wanted.keys()
    assert all(math.isclose(found[k], wanted[k], rel_tol=1e-9) for k in wanted)


def test_unsmoothed_weights_are_saved(spark, small, tmp_dir):
    from ratewise.plans.vectors import count_vectors_job, idf_weights_job
    weights = {(r.review_id, r.term_index): r.weight for r in idf_weights_job(spark, small, f"{tmp_dir}/idf").collect()}
    saved = {r.term_index: r.idf for r in spark.read.parquet(f"{tmp_dir}/idf").collect()}
    counts = {(r.review_id, r.term_index): r["count"] for r in count_vectors_job(spark, small).collect()}
    assert weights.keys() == counts.keys() and len(weights) > 0
    assert all(math.isclose(w, counts[k] * saved[k[1]], abs_tol=1e-12) and w >= 0 for k, w in weights.items())


def test_unsmoothed_idf_by_hand(spark):
    vocabulary = spark.createDataFrame([("a", 0, 3), ("b", 1, 9)], "term string, term_index int, df long")
    assert {r.term: round(r.idf, 9) for r in vectorize.unsmoothed_idf(vocabulary, 9).collect()} == {"a": round(math.log(10 / 4), 9), "b": 0.0}


def test_design_blocks(spark, small):
    """Numeric columns are standard on train rows; text blocks have the length of their weight."""
    from pyspark.sql import functions as F
    from ratewise.plans.vectors import assemble_weighted_job, impute_scale_job, model_rows
    train = model_rows(spark, small).filter("split = 'train'").select("review_id")
    scaled = impute_scale_job(spark, small).join(train, "review_id").drop("review_id")
    for name in scaled.columns:
        mean, std = scaled.agg(F.avg(name), F.stddev_pop(name)).first()
        assert abs(mean) < 1e-9 and (abs(std - 1) < 1e-9 or std == 0)
    design = assemble_weighted_job(spark, small)
    assert design.filter("value = 0").count() == 0
    numeric = design.agg(F.max("position")).first()[0] - 8
    lengths = design.filter(F.col("position") < numeric).groupBy("review_id").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("n"))
    assert lengths.filter(F.abs(F.col("n") - 0.5) > 1e-9).count() == 0 and lengths.count() > 0


def test_design_values_are_taken_out_inside_their_rows(spark, small, capsys):
    from ratewise.plans.vectors import assemble_weighted_job
    found = assemble_weighted_job(spark, small)
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert found.filter("value = 0").isEmpty() and found.count() == found.select("review_id", "position").distinct().count()


def test_values_of_sparse_and_dense_vectors(spark):
    from pyspark.ml.linalg import Vectors
    from ratewise.operators.features import vector_values
    df = spark.createDataFrame([(1, Vectors.sparse(5, {1: 2.0, 4: 0.5})), (2, Vectors.dense(1.0, 0.0, 3.0)), (3, Vectors.sparse(5, {}))],
                               ["review_id", "v"])
    assert sorted(map(tuple, vector_values(df, "v").collect())) == [(1, 1, 2.0), (1, 4, 0.5), (2, 0, 1.0), (2, 2, 3.0)]
