"""Sampling, splitting and entity-statistics jobs over the valid reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.functions import text as T
from ratewise.operators import entities as E
from ratewise.operators import sampling as S
from ratewise.operators.materialize import keep
from ratewise.operators.reviews import with_split
from ratewise.plans.common import valid_columns
from ratewise.sources.tables import distinct_by_key, read_table

DEFAULT_CAP = 100


def cap_per_class_job(spark: SparkSession, folder: str, n: int = DEFAULT_CAP) -> DataFrame:
    """At most 100 hash-chosen valid reviews per rating."""
    valid = valid_columns(spark, folder, "overall")
    return S.cap_per_class(valid, n).select("review_id", "overall")


def random_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hash-based train / val / test assignment of the valid reviews."""
    return with_split(valid_columns(spark, folder)).select("review_id", "split")


def stratified_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-rating 15% test and 17.647% of the rest as validation."""
    valid = valid_columns(spark, folder, "overall")
    return S.stratified_split(valid).select("review_id", "split")


def stratified_folds_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Rating-preserving cross-validation folds of the train rows."""
    rows = with_split(valid_columns(spark, folder, "overall"))
    train = rows.filter(F.col("split") == "train").drop("split")
    return S.stratified_folds(train, k).select("review_id", "overall", "fold")


def union_splits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and validation rows pooled for the final refit."""
    rows = with_split(valid_columns(spark, folder, "overall"))
    return S.union_splits(rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "val"))


def sample_rows_job(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Five hash-chosen reviews for spot checks."""
    lines = read_table(spark, folder, "reviews")
    chosen = S.sample_rows(lines.select("review_id").distinct(), n)
    texts = lines.join(F.broadcast(chosen), "review_id", "left_semi")
    return distinct_by_key(texts.select("review_id", T.or_empty("reviewText").alias("reviewText")), "review_id")


def _train_with_len(spark: SparkSession, folder: str) -> DataFrame:
    rows = valid_columns(spark, folder, "reviewerID", "asin", T.text_len("clean_text").alias("text_len"))
    return with_split(rows).filter(F.col("split") == "train")


def user_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cleaned length and row count per reviewer over the train rows."""
    return E.user_stats(_train_with_len(spark, folder))


def item_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cleaned length and row count per product over the train rows."""
    return E.item_stats(_train_with_len(spark, folder))


def attach_entity_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid review with its reviewer and product train statistics."""
    rows = keep(with_split(valid_columns(spark, folder, "reviewerID", "asin", T.text_len("clean_text").alias("text_len"))))
    train = rows.filter(F.col("split") == "train")
    out = E.attach_entity_stats(rows, E.user_stats(train), E.item_stats(train))
    return out.select("review_id", "split", "user_avg_len", "user_review_count",
                      "item_avg_len", "item_review_count")


def stage_counts_job(spark: SparkSession, folder: str, n: int = DEFAULT_CAP) -> DataFrame:
    """Rows after each preparation stage: read, distinct lines, valid, capped, per split."""
    from ratewise.plans.prepare import stage_counts
    return stage_counts(read_table(spark, folder, "reviews"), n)


def label_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share per (split, rating), plus the same over all splits as 'all'."""
    from pyspark.sql import Window
    counts = (with_split(valid_columns(spark, folder, "overall")).groupBy("split", "overall")
              .agg(F.count(F.lit(1)).alias("n")))
    overall = counts.groupBy("overall").agg(F.sum("n").alias("n")).withColumn("split", F.lit("all"))
    both = counts.unionByName(overall.select("split", "overall", "n"))
    return both.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("split")))
