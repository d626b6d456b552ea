"""Validation jobs over the review table and its splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.functions.hashing import split_label, unit_hash
from ratewise.operators import quality as Q
from ratewise.operators.materialize import keep
from ratewise.session import scratch_path
from ratewise.sources.tables import read_reviews, read_table

SPLITS = ("train", "val", "test")


def _raw(spark, folder):
    return read_table(spark, folder, "reviews")


def check_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing required, wrongly typed and unexpected columns of the review table."""
    return Q.check_schema(spark, _raw(spark, folder))


def check_required_job(spark: SparkSession, folder: str) -> DataFrame:
    """Empty-table and required-column null findings of the review table."""
    return Q.row_findings(_raw(spark, folder), ["required"])


def check_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-range and non-numeric value counts of the review table's numeric columns."""
    return Q.row_findings(_raw(spark, folder), ["ranges"])


def check_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Null, empty, blank, too short and too long review texts."""
    return Q.row_findings(_raw(spark, folder), ["text"])


def count_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines and repeated content under different ids."""
    return Q.duplicate_findings(_raw(spark, folder))


def table_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Type and null count per column, with length statistics of the review text."""
    return Q.table_profile(_raw(spark, folder))


def quarantine_reviews_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Accepted flag and every reason a review is held back.

    Accepted reviews go to ``out``/clean, the others with their reasons to ``out``/quarantine.
    """
    marked, out = keep(Q.quarantine(read_reviews(spark, folder))), out or scratch_path(spark, "quarantine")
    Q.write_quarantine(marked, f"{out}/clean", f"{out}/quarantine")
    return marked.select("review_id", "accepted", "reasons")


def _stand_in_splits(spark, folder):
    return _raw(spark, folder).withColumn("split", split_label(unit_hash("split", "review_id")))


def compare_schemas_job(spark: SparkSession, folder: str) -> DataFrame:
    """Splits with deliberate schema faults (val lacks 'helpful', test adds 'source')."""
    rows = _stand_in_splits(spark, folder)
    splits = {
        "train": rows.filter(F.col("split") == "train").drop("split"),
        "val": rows.filter(F.col("split") == "val").drop("split", "helpful"),
        "test": rows.filter(F.col("split") == "test").drop("split").withColumn("source", F.lit("x")),
    }
    return Q.compare_schemas(spark, splits)


def compare_label_shares_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rating shares of each split against the first split, flagged above 0.1."""
    return Q.compare_label_shares(_stand_in_splits(spark, folder), "train")


def validate_dataset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Findings per split, cross-split consistency and verdicts for hash-assigned splits."""
    rows = _stand_in_splits(spark, folder)
    return validate_splits(spark, {s: rows.filter(F.col("split") == s).drop("split") for s in SPLITS})


def validate_splits(spark: SparkSession, splits: dict[str, DataFrame | None],
                    rules: Q.ReviewSchemaRules = Q.ReviewSchemaRules()) -> DataFrame:
    """Findings per split, cross-split consistency over the valid splits, and verdicts.

    ``splits`` maps split name to its table, or None when it could not be read.
    Each present split is checked on the columns that it has, in one aggregation for
    the row rules plus one for duplicates.  Findings with n = 0 are omitted.  A split is valid when it
    has no error.  Returns (split, check, column, severity, n).
    """
    ddl = "split string, " + Q.FINDINGS_DDL
    parts = []
    present = {}
    for name, df in splits.items():
        if df is None or df.isEmpty():
            parts.append(spark.createDataFrame([(name, "missing_split", None, "error", 0)], ddl))
            continue
        present[name] = df
        parts.append(spark.createDataFrame([(name, *f) for f in Q.schema_findings(df.schema, rules)], ddl))
        tagged = df.withColumn("split", F.lit(name))
        if Q.required_rules(df, rules) + Q.range_rules(df, rules) + Q.text_rules(df, rules):
            parts.append(Q.row_findings(tagged, ["required", "ranges", "text"], rules, group_cols=["split"])
                         .select("split", "check", "column", "severity", "n"))
        parts.append(Q.duplicate_findings(tagged, group_cols=["split"]).filter(F.col("n") > 0)
                     .select("split", "check", "column", "severity", "n"))
    findings = parts[0]
    for p in parts[1:]:
        findings = findings.unionByName(p)
    findings = findings.cache()
    # The verdict is one small row per split; the cross-split checks depend on it.
    bad = {r["split"] for r in findings.filter(F.col("severity") == "error").select("split").distinct().collect()}
    valid_names = [n for n in splits if n in present and n not in bad]
    out = findings
    if len(valid_names) >= 2:
        out = out.unionByName(_cross_split(spark, present, valid_names))
    verdicts = [(n, "verdict", None, "info", 0 if n in bad or n not in present else 1) for n in splits]
    verdicts.append(("all", "verdict", None, "info", int(len(valid_names) == len(splits))))
    return out.unionByName(spark.createDataFrame(verdicts, ddl))


def _cross_split(spark, present, names, label="overall"):
    """Schema and label-share comparison of each later valid split with the first valid one."""
    ddl = "split string, " + Q.FINDINGS_DDL
    base = present[names[0]].columns
    schema_rows = []
    for other in names[1:]:
        cols = present[other].columns
        schema_rows += [(other, "missing_column", c, "warning", 1) for c in base if c not in cols]
        schema_rows += [(other, "extra_column", c, "warning", 1) for c in cols if c not in base]
    out = spark.createDataFrame(schema_rows, ddl)
    with_label = [n for n in names if label in present[n].columns]
    if len(with_label) >= 2 and with_label[0] == names[0]:
        rows = None
        for n in with_label:
            part = present[n].select(label).withColumn("split", F.lit(n))
            rows = part if rows is None else rows.unionByName(part)
        cmp = Q.compare_label_shares(rows, names[0], label_col=label)
        flagged = cmp.filter("flagged").groupBy("split").agg(F.count(F.lit(1)).alias("n"))
        out = out.unionByName(flagged.select(
            "split", F.lit("label_share_diff").alias("check"), F.lit(label).alias("column"),
            F.lit("warning").alias("severity"), F.col("n").cast("bigint")))
    return out


class InvalidDataset(RuntimeError):
    """Raised when validation is asked to fail on an invalid verdict."""


def run_validation(spark: SparkSession, splits: dict[str, DataFrame | None], out: str | None = None,
                   fail_on_invalid: bool = False) -> DataFrame:
    """Validate, write the findings table to ``out`` (when given), log errors and
    warnings, and raise :class:`InvalidDataset` only when asked and invalid."""
    import logging
    log = logging.getLogger(__name__)
    findings = validate_splits(spark, splits)
    if out:
        findings.write.mode("overwrite").parquet(out)
        findings = spark.read.parquet(out)
    for r in findings.filter(F.col("severity").isin("error", "warning")).collect():
        level = logging.ERROR if r["severity"] == "error" else logging.WARNING
        log.log(level, "%s %s %s: %s", r["split"], r["check"], r["column"], r["n"])
    verdict = findings.filter((F.col("split") == "all") & (F.col("check") == "verdict")).first()
    if fail_on_invalid and (verdict is None or verdict["n"] != 1):
        raise InvalidDataset("dataset validation failed")
    return findings
