"""Dataset preparation: raw reviews to cleaned, featured, balanced, split training rows.

Order of work: de-duplicate export lines, clean the text, drop unusable rows
(null checks first so they reach the scan), cap each rating at N rows, assign
splits, then measure the cleaned text and score sentiment (the expensive part
runs after the cap), and finally attach reviewer and product statistics from
the train rows.  Text vectors (counts with a minimum in-document count, and
IDF) are fitted on train rows only.
"""

from __future__ import annotations

import logging

from pyspark.ml.feature import CountVectorizerModel, IDF
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.functions import text as T
from ratewise.operators import drift as D
from ratewise.operators import entities as E
from ratewise.operators import reviews as R
from ratewise.operators import sampling as S
from ratewise.operators import vectorize as V
from ratewise.operators.materialize import keep
from ratewise.sources.runlog import filesystem
from ratewise.sources.tables import distinct_by_key, drop_index_column, read_table

log = logging.getLogger(__name__)

PREPARED_COLUMNS = [
    "review_id", "split", "reviewText", "overall", "reviewerID", "asin", "text_len", "word_count",
    "kindle_freq", "exclamation_count", "question_count", "caps_ratio", "avg_word_length", "sentiment",
    "sentiment_category", "sentiment_strength", "user_avg_len", "user_review_count", "item_avg_len",
    "item_review_count"]
SPLITS = ("train", "val", "test")
DEFAULT_CAP = 100


def prepare_rows(reviews: DataFrame, lexicon: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """The prepared rows (no vectors), one per kept review."""
    present = drop_index_column(reviews).filter(
        F.col(R.TEXT_COL).isNotNull() & F.col(R.LABEL_COL).isNotNull())
    valid = R.valid_reviews(distinct_by_key(present, "review_id"))
    capped = S.cap_per_class(valid.drop(R.TEXT_COL), cap)
    rows = S.random_split(capped)
    rows = R.with_clean_features(rows, lexicon)
    rows = keep(R.with_sentiment_buckets(rows))
    train = rows.filter(F.col("split") == "train")
    rows = E.attach_entity_stats(rows, E.user_stats(train), E.item_stats(train))
    rows = rows.withColumn("reviewText", F.col("clean_text"))
    return rows.select(*PREPARED_COLUMNS)


def stage_counts(reviews: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Rows after each stage: read, distinct lines, valid, capped, and per split."""
    lines = keep(distinct_by_key(reviews, "review_id").select("review_id", R.TEXT_COL, R.LABEL_COL))
    valid = R.valid_reviews(lines)
    capped = S.random_split(S.cap_per_class(valid.select("review_id", "overall"), cap))
    stages = [("read", reviews), ("lines", lines), ("valid", valid), ("capped", capped)]
    out = None
    for name, df in stages:
        part = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n")
        out = part if out is None else out.unionByName(part)
    per = capped.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    grid = reviews.sparkSession.createDataFrame([(s,) for s in SPLITS], "stage string")
    return out.unionByName(grid.join(per.withColumnRenamed("split", "stage"), "stage", "left").select(
        "stage", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def with_text_vectors(rows: DataFrame, vocab_size: int = V.COUNT_VOCAB_SIZE, min_df: int = V.COUNT_MIN_DF,
                      min_tf: int = V.COUNT_MIN_TF):
    """Add words, rawFeatures (vocabulary counts, counts below ``min_tf`` dropped) and
    tfidfFeatures (IDF fitted on train rows).  Returns (rows, vocabulary DataFrame)."""
    rows = rows.withColumn("words", T.tokens("reviewText"))
    train = rows.filter(F.col("split") == "train")
    vocab = keep(V.fit_vocabulary(V.term_counts(train, "words"), vocab_size, min_df, min_tf))
    terms = [r["term"] for r in vocab.orderBy("term_index").collect()]
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="words", outputCol="rawFeatures", minTF=min_tf)
    counted = cv.transform(rows)
    idf = IDF(inputCol="rawFeatures", outputCol="tfidfFeatures").fit(counted.filter(F.col("split") == "train"))
    return idf.transform(counted), vocab


def splits_exist(spark: SparkSession, out: str) -> bool:
    fs, root = filesystem(spark, out)
    jvm = spark.sparkContext._jvm
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(root, "_SUCCESS")):
        return False
    return all(fs.exists(jvm.org.apache.hadoop.fs.Path(root, f"split={s}")) for s in SPLITS)


def prepare_dataset(spark: SparkSession, reviews: DataFrame, lexicon: DataFrame, out: str,
                    force: bool = False, cap: int = DEFAULT_CAP) -> DataFrame | None:
    """Write the prepared rows with text vectors to ``out`` partitioned by split.

    Skips (returns None) when a committed output with all three splits exists,
    unless ``force``.  The fitted vocabulary is written to ``out + '_vocabulary'``.
    Returns the stage counts.
    """
    if not force and splits_exist(spark, out):
        log.info("prepared splits exist at %s; skipping", out)
        return None
    rows, vocab = with_text_vectors(keep(prepare_rows(reviews, lexicon, cap)))
    rows.write.mode("overwrite").partitionBy("split").parquet(out)
    vocab.write.mode("overwrite").parquet(out.rstrip("/") + "_vocabulary")
    counts = stage_counts(reviews, cap)
    for r in counts.collect():
        log.info("stage %s: %d rows", r["stage"], r["n"])
    return counts


def prepare_dataset_job(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared training rows: cleaned, featured, capped, split, with entity statistics."""
    return prepare_rows(read_table(spark, folder, "reviews"), read_table(spark, folder, "lexicon"))


DRIFT_REPORT_FEATURES = ["text_len", "word_count", "kindle_freq", "exclamation_count", "question_count",
                         "caps_ratio", "avg_word_length", "sentiment", "user_avg_len", "user_review_count",
                         "item_avg_len", "item_review_count"]


def drift_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows against val and test rows shifted by x * 1.5 + 10 (a stand-in for new data)."""
    rows = keep(prepare_dataset_job(spark, folder))
    expected = rows.filter(F.col("split") == "train")
    actual = R.shift_features(rows.filter(F.col("split") != "train"))
    return D.drift_report(expected, actual, DRIFT_REPORT_FEATURES)


def write_drift_report(report: DataFrame, out: str) -> list[str]:
    """Write the report as CSV and JSON under ``out``; returns (and logs) the drifted features."""
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(out.rstrip("/") + "/csv")
    report.coalesce(1).write.mode("overwrite").json(out.rstrip("/") + "/json")
    drifted = [r["feature"] for r in report.filter("drift").select("feature").collect()]
    log.warning("drifted features: %s", drifted)
    return drifted
