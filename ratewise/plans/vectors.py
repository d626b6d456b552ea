"""Text-vector and design-matrix jobs over the valid reviews (fitted on train rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.functions import text as T
from ratewise.operators import entities as E
from ratewise.operators import features as Fe
from ratewise.operators import reviews as R
from ratewise.operators import vectorize as V
from ratewise.operators.materialize import keep, stored
from ratewise.plans.common import clean_featured, valid_split
from ratewise.plans.text import ENGLISH_STOP_WORDS
from ratewise.session import scratch_path
from ratewise.sources.tables import read_table


def word_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reviews with split and cleaned-text words."""
    return valid_split(spark, folder).withColumn("words", T.tokens("clean_text"))


def _count_state(spark, folder):
    docs = keep(word_docs(spark, folder).select("review_id", "split", "words"))
    counts = keep(V.term_counts(docs, "words"))
    train_ids = docs.filter(F.col("split") == "train").select("review_id")
    train_counts = counts.join(train_ids, "review_id", "left_semi")
    vocab = keep(V.fit_vocabulary(train_counts, V.COUNT_VOCAB_SIZE, V.COUNT_MIN_DF, V.COUNT_MIN_TF))
    return docs, counts, vocab


def count_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of train-fitted vocabulary terms per valid review (counts below 2 dropped)."""
    _, counts, vocab = _count_state(spark, folder)
    return V.vocabulary_counts(counts, vocab, V.COUNT_MIN_TF)


def idf_weights_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Vocabulary counts weighted by unsmoothed train IDF; the fitted weights (term_index, term, idf) are saved to ``out``."""
    docs, counts, vocab = _count_state(spark, folder)
    m = docs.filter(F.col("split") == "train").count()
    vc = V.vocabulary_counts(counts, vocab, V.COUNT_MIN_TF)
    out = out or scratch_path(spark, "idf-weights")
    V.unsmoothed_idf(vocab, m).write.parquet(out)
    return V.weighted(vc, spark.read.parquet(out)).select("review_id", "term_index", "weight")


def numeric_inputs(rows: DataFrame) -> DataFrame:
    """Split, label and the nine numeric inputs of measured reviews; texts are measured once, for rows and statistics alike."""
    rows = stored(rows.select("review_id", "split", "overall", "reviewerID", "asin", *R.DRIFT_FEATURES), "measured-reviews")
    train = rows.filter(F.col("split") == "train")
    rows = E.attach_entity_stats(rows, E.user_stats(train), E.item_stats(train))
    return rows.select("review_id", "split", "overall", *Fe.SCALED_FEATURES)


def model_rows(spark: SparkSession, folder: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Valid reviews with split, label, n-gram terms and the nine numeric inputs."""
    columns = ("review_id", "split", "overall", "reviewerID", "asin", "clean_text")
    reviews = stored(valid_split(spark, folder).select(*columns), "cleaned-reviews")  # so that texts are cleaned once
    rows = numeric_inputs(R.with_clean_features(reviews, read_table(spark, folder, "lexicon")))
    # Texts join the finished numbers, so they are shuffled once and not with every statistic.
    texts = reviews.select(F.col("review_id").alias("__id"), "clean_text")
    rows = rows.join(texts, F.col("review_id").eqNullSafe(F.col("__id")))
    return stored(Fe.with_terms(rows, stop_words).drop("__id", "clean_text"), "model-rows")


def tfidf_vectors(spark: SparkSession, folder: str, size: int = V.TFIDF_DEFAULT_TERMS) -> tuple[DataFrame, list[str]]:
    """(review_id, split, tfidf) of all valid reviews, each vector of unit length, and the vocabulary in order."""
    rows = stored(Fe.with_terms(valid_split(spark, folder), ENGLISH_STOP_WORDS).select("review_id", "split", "terms"), "terms")
    idf = Fe.fit_tfidf(rows.filter(F.col("split") == "train"), size=size)[0].orderBy("term_index").collect()
    vocabulary = [r["term"] for r in idf]
    return Fe.unit_tfidf(rows, vocabulary, [r["idf"] for r in idf]).select("review_id", "split", "tfidf"), vocabulary


def tfidf_l2_job(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed unigram and bigram TF-IDF per review, scaled to unit length."""
    vectors, vocabulary = tfidf_vectors(spark, folder)
    terms = F.broadcast(spark.createDataFrame(list(enumerate(vocabulary)), "position int, term string"))
    return Fe.vector_values(vectors, "tfidf").join(terms, "position").select("review_id", "term", F.col("value").alias("weight"))


def impute_scale_job(spark: SparkSession, folder: str) -> DataFrame:
    """The nine numeric inputs with nulls as 0, standardised by train statistics."""
    rows = stored(numeric_inputs(clean_featured(spark, folder)), "numeric-inputs")
    means, stds = Fe.scaling_stats(rows.filter(F.col("split") == "train"), Fe.SCALED_FEATURES)
    return rows.select("review_id", *[v.cast("double").alias(c) for c, v in
                                      Fe.scaled_columns(means, stds, Fe.SCALED_FEATURES).items()])


def assemble_weighted_job(spark: SparkSession, folder: str, text_weight: float = 0.5,
                          numeric_weight: float = 2.0) -> DataFrame:
    """Long form of the design vectors: (review_id, position, value) for non-zero values."""
    rows = model_rows(spark, folder)
    state = Fe.fit_design(rows.filter(F.col("split") == "train"), ENGLISH_STOP_WORDS, text_weight=text_weight,
                          numeric_weight=numeric_weight)
    return Fe.vector_values(Fe.design_vectors(rows, state), "features")
