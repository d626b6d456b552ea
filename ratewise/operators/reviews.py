"""Review-table transformations: cleaning, validity, text features, model columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ratewise.functions import text as T
from ratewise.functions.hashing import split_label, unit_hash
from ratewise.functions.sentiment import sentiment_category, sentiment_strength, with_sentiment

TEXT_COL = "reviewText"
LABEL_COL = "overall"
ID_COL = "review_id"

NUMERIC_FEATURES = ["text_len", "word_count", "kindle_freq", "exclamation_count", "question_count",
                    "caps_ratio", "avg_word_length", "sentiment", "user_avg_len", "user_review_count",
                    "item_avg_len", "item_review_count"]

# Features measured on the cleaned text and compared for drift and outliers.
DRIFT_FEATURES = ["text_len", "word_count", "kindle_freq", "avg_word_length", "sentiment"]


def with_clean_text(df: DataFrame, text_col: str = TEXT_COL, out: str = "clean_text") -> DataFrame:
    return df.withColumn(out, T.clean_text(text_col))


def filter_valid(df: DataFrame, text_col: str = TEXT_COL, label_col: str = LABEL_COL,
                 clean_col: str = "clean_text") -> DataFrame:
    """Rows usable for training: text and label present, cleaned text not empty.

    Null checks run before cleaning so they can be pushed to the scan.
    """
    if clean_col not in df.columns:
        df = with_clean_text(df, text_col, clean_col)
    return (df.filter(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
              .filter(F.length(clean_col) > 0))


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct, valid reviews with their cleaned text in ``clean_text``."""
    return filter_valid(with_clean_text(reviews))


def with_text_features(df: DataFrame, text_col: str, keyword: str = "kindle",
                       only: list[str] | None = None) -> DataFrame:
    cols = T.text_feature_columns(text_col, keyword)
    if only is not None:
        cols = {k: v for k, v in cols.items() if k in only}
    return df.withColumns(cols)


def with_split(df: DataFrame, id_col: str = ID_COL, out: str = "split") -> DataFrame:
    """Reproducible ~70/15/15 train/val/test assignment from the 'split' hash."""
    return df.withColumn(out, split_label(unit_hash("split", id_col)))


def with_clean_features(df: DataFrame, lexicon: DataFrame, clean_col: str = "clean_text",
                        keyword: str = "kindle") -> DataFrame:
    """Text measurements and sentiment of the cleaned text, as stored for training.

    Punctuation and capitals are measured after cleaning, so they are 0.
    """
    df = with_text_features(df, clean_col, keyword)
    df = df.withColumn("__words", T.tokens(clean_col))
    df = with_sentiment(df, "__words", clean_col, lexicon).drop("__words")
    return df


def with_sentiment_buckets(df: DataFrame, score_col: str = "sentiment") -> DataFrame:
    return df.withColumns({"sentiment_category": sentiment_category(score_col),
                           "sentiment_strength": sentiment_strength(score_col)})


def select_model_columns(df: DataFrame, text_col: str = TEXT_COL, label_col: str = LABEL_COL,
                         id_col: str | None = ID_COL,
                         features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Text, label as int and whichever known numeric features exist; rows
    without text or label are dropped."""
    present = [c for c in features if c in df.columns]
    keep = ([id_col] if id_col and id_col in df.columns else []) + [text_col]
    out = df.filter(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    return out.select(*keep, F.col(label_col).cast("int").alias(label_col), *present)


def shift_features(df: DataFrame, features: list[str] | None = None, scale: float = 1.5,
                   offset: float = 10.0) -> DataFrame:
    """Drifted copy for testing the drift monitor: ``x * scale + offset`` as double.

    Defaults to text_len, word_count, kindle_freq and sentiment where present.
    Values that are not numbers become null; nulls stay null.
    """
    wanted = features or ["text_len", "word_count", "kindle_freq", "sentiment"]
    present = [c for c in wanted if c in df.columns]
    return df.withColumns({c: F.col(c).try_cast("double") * F.lit(scale) + F.lit(offset)
                           for c in present})
