"""Validation rules fire on a dirty review table made up for the test."""

from __future__ import annotations

from ratewise.operators import quality as Q
from ratewise.plans.quality import validate_splits

DDL = "review_id long, reviewText string, overall int, reviewerID string"
# Made-up rows: null, empty, 'nan', blank and valid texts; out-of-range and null ratings; a repeat.
ROWS = [(1, None, 5, "A"), (2, "", 4, "B"), (3, "nan", 6, "C"), (4, "   ", 0, "D"),
        (5, "fine text", None, "E"), (6, "fine text", 3, "F"), (6, "fine text", 3, "F")]


def findings(df):
    return {(r["check"], r["column"]): r["n"] for r in df.collect()}


def test_row_rules(spark):
    df = spark.createDataFrame(ROWS, DDL)
    f = findings(Q.row_findings(df, ["required", "ranges", "text"]))
    assert f[("nulls", "reviewText")] == 1 and f[("nulls", "overall")] == 1
    assert f[("below_min", "overall")] == 1 and f[("above_max", "overall")] == 1
    assert f[("null_or_empty", "reviewText")] == 3
    assert f[("blank", "reviewText")] == 2 and f[("too_short", "reviewText")] == 1


def test_empty_table(spark):
    f = findings(Q.row_findings(spark.createDataFrame([], DDL), ["required"]))
    assert f == {("empty_table", None): 0}


def test_duplicates_and_schema(spark):
    df = spark.createDataFrame(ROWS, DDL)
    f = findings(Q.duplicate_findings(df))
    assert f[("repeated_lines", None)] == 1 and f[("duplicate_rows", None)] == 1
    s = findings(Q.check_schema(spark, df.drop("overall")))
    assert s == {("missing_required", "overall"): 1, ("unexpected_column", "review_id"): 1}


def test_validate_splits_verdicts(spark):
    good = spark.createDataFrame([(i, f"text {i}", 1 + i % 5, "A") for i in range(20)], DDL)
    bad = spark.createDataFrame(ROWS, DDL)
    out = validate_splits(spark, {"train": good, "val": good, "test": bad})
    v = {(r["split"], r["check"]): r["n"] for r in out.collect() if r["check"] == "verdict"}
    assert v == {("train", "verdict"): 1, ("val", "verdict"): 1, ("test", "verdict"): 0,
                 ("all", "verdict"): 0}
    missing = validate_splits(spark, {"train": good, "val": None, "test": good})
    assert ("val", "missing_split") in {(r["split"], r["check"]) for r in missing.collect()}


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(ROWS, DDL)
    got = {r["review_id"]: r["reasons"] for r in Q.quarantine(df).collect()}
    assert got[1] == ["null_text"] and got[2] == ["empty_text"]
    assert got[3] == ["empty_text", "label_out_of_range"] and got[5] == ["null_label"]
    assert got[6] == []


def test_run_validation_fails_only_when_asked(spark, tmp_dir):
    import pytest

    from ratewise.plans.quality import InvalidDataset, run_validation
    bad = spark.createDataFrame(ROWS, DDL)
    out = run_validation(spark, {"train": bad}, out=f"{tmp_dir}/findings")
    assert out.filter("check = 'verdict' and split = 'all'").first()["n"] == 0
    with pytest.raises(InvalidDataset):
        run_validation(spark, {"train": bad}, fail_on_invalid=True)


def test_validation_of_unequal_splits(spark, small):
    from ratewise.plans.quality import validate_splits
    rows = spark.read.parquet(f"{small}/reviews.parquet")
    found = validate_splits(spark, {"train": rows, "val": rows.drop("reviewText", "overall"), "test": rows.limit(0)}).collect()
    by_split = {s: {(r["check"], r["column"]) for r in found if r["split"] == s} for s in ("val", "test")}
    assert by_split["test"] == {("missing_split", None), ("verdict", None)}
    assert any(column == "reviewText" for _, column in by_split["val"])


def test_table_profile(spark):
    found = {r["column"]: tuple(r)[1:] for r in Q.table_profile(spark.createDataFrame(ROWS, DDL)).collect()}
    assert found == {"review_id": ("bigint", 7, 0, None, None, None), "overall": ("int", 7, 1, None, None, None),
                     "reviewerID": ("string", 7, 0, None, None, None),
                     "reviewText": ("string", 7, 1, 0, 9, (0 + 3 + 3 + 9 * 3) / 6)}


def test_schemas_and_label_shares_against_the_first_split(spark):
    df = spark.createDataFrame(ROWS, DDL)
    found = Q.compare_schemas(spark, {"train": df, "val": df.drop("overall"), "test": df.withColumn("source", df.review_id)})
    assert {tuple(r) for r in found.collect()} == {("val", "missing_column", "overall", "warning", 1),
                                                   ("test", "extra_column", "source", "warning", 1)}
    labels = [("train", 1)] * 3 + [("train", 5)] * 7 + [("val", 1)] + [("val", 5)] * 3 + [("test", 5), ("test", 4), ("test", None)]
    shares = {(r["split"], r["overall"]): (round(r["diff"], 9), r["flagged"]) for r in
              Q.compare_label_shares(spark.createDataFrame(labels, "split string, overall int"), "train").collect()}
    assert shares == {("val", 1): (0.05, False), ("val", 5): (0.05, False), ("test", 5): (0.2, True)}


def test_outliers_lie_beyond_three_deviations(spark):
    base = spark.createDataFrame([("x", 10.0, 2.0), ("flat", 1.0, 0.0), ("one", 1.0, None)], "feature string, mean double, std double")
    rows = [(i, f, v) for i, (f, v) in enumerate([("x", 16.0), ("x", 16.1), ("x", 3.9), ("x", 4.0), ("flat", 99.0), ("one", 99.0)])]
    found = Q.flag_outliers(spark.createDataFrame(rows, "review_id int, feature string, value double"), base).collect()
    assert {r.review_id for r in found} == {1, 2}


def test_duplicates_compare_rows_whole(spark):
    """Nulls in different columns hash alike but are different rows."""
    rows = [(1, None, "a"), (2, "a", None), (3, "a", None), (3, "a", None), (4, "long text " * 50, "b"), (5, "long text " * 50, "b")]
    df = spark.createDataFrame(rows, "review_id int, reviewText string, reviewerID string")
    assert findings(Q.duplicate_findings(df)) == {("repeated_lines", None): 1, ("duplicate_rows", None): 3}


def test_quarantined_reviews_are_written_with_reasons(spark, tmp_dir):
    counts = Q.write_quarantine(Q.quarantine(spark.createDataFrame(ROWS, DDL)), f"{tmp_dir}/clean", f"{tmp_dir}/held")
    assert {r.reason: r.n for r in counts.collect()} == {"null_text": 1, "empty_text": 3, "label_out_of_range": 2, "null_label": 1}
    assert spark.read.parquet(f"{tmp_dir}/clean").count() == 2 and "reasons" in spark.read.parquet(f"{tmp_dir}/held").columns
