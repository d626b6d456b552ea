"""Text jobs: cleaning, measurements, sentiment, tokens and n-grams per review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.functions import text as T
from ratewise.functions.sentiment import with_sentiment
from ratewise.operators import reviews as R
from ratewise.plans.common import read_valid_reviews
from ratewise.sources.tables import distinct_by_key, read_reviews, read_table

# Standard English stop list used by the text analyser (the widely used
# "english" list of 318 words from the Glasgow Information Retrieval Group).
ENGLISH_STOP_WORDS = frozenset("""
a about above across after afterwards again against all almost alone along already also
although always am among amongst amoungst amount an and another any anyhow anyone anything
anyway anywhere are around as at back be became because become becomes becoming been before
beforehand behind being below beside besides between beyond bill both bottom but by call can
cannot cant co con could couldnt cry de describe detail do done down due during each eg eight
either eleven else elsewhere empty enough etc even ever every everyone everything everywhere
except few fifteen fifty fill find fire first five for former formerly forty found four from
front full further get give go had has hasnt have he hence her here hereafter hereby herein
hereupon hers herself him himself his how however hundred i ie if in inc indeed interest into
is it its itself keep last latter latterly least less ltd made many may me meanwhile might
mill mine more moreover most mostly move much must my myself name namely neither never
nevertheless next nine no nobody none noone nor not nothing now nowhere of off often on once
one only onto or other others otherwise our ours ourselves out over own part per perhaps
please put rather re same see seem seemed seeming seems serious several she should show side
since sincere six sixty so some somehow someone something sometime sometimes somewhere still
such system take ten than that the their them themselves then thence there thereafter thereby
therefore therein thereupon these they thick thin third this those though three through
throughout thru thus to together too top toward towards twelve twenty two un under until up
upon us very via was we well were what whatever when whence whenever where whereafter whereas
whereby wherein whereupon wherever whether which while whither who whoever whole whom whose
why will with within without would yet you your yours yourself yourselves
""".split())


def clean_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per review: its cleaned text."""
    return read_reviews(spark, folder).select("review_id", T.clean_text("reviewText").alias("clean_text"))


def text_features_job(spark: SparkSession, folder: str, keyword: str = "kindle") -> DataFrame:
    """Raw-text measurements per review."""
    df = R.with_text_features(read_table(spark, folder, "reviews"), "reviewText", keyword)
    return distinct_by_key(df.select("review_id", *T.TEXT_FEATURES), "review_id")


def sentiment_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon polarity of each review's cleaned tokens; short raw texts score 0."""
    df = read_table(spark, folder, "reviews").withColumn("__w", T.tokens(T.clean_text("reviewText")))
    df = with_sentiment(df, "__w", "reviewText", read_table(spark, folder, "lexicon"))
    return distinct_by_key(df.select("review_id", "sentiment"), "review_id")


def sentiment_buckets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment score with its category and strength labels."""
    return R.with_sentiment_buckets(sentiment_score_job(spark, folder))


def filter_valid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with text and rating whose cleaned text is not empty."""
    return read_valid_reviews(spark, folder).select("review_id", "overall", "clean_text")


def select_model_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Text, integer label and known numeric features of rows with text and label."""
    return R.select_model_columns(read_reviews(spark, folder))


def tokenize_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each review's cleaned text."""
    return read_reviews(spark, folder).select(
        "review_id", T.tokens(T.clean_text("reviewText")).alias("words"))


def word_ngrams_job(spark: SparkSession, folder: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Unigrams then bigrams of each review after stop-word removal."""
    words = T.without_stop_words(T.word_unigrams("reviewText"), list(stop_words))
    df = read_reviews(spark, folder).select("review_id", words.alias("__u"))
    return df.select("review_id", T.with_bigrams(F.col("__u")).alias("ngrams"))


def write_shifted(shifted: DataFrame, input_path: str, suffix: str = "_drifted") -> str:
    """Write a drifted copy next to its input (``<input><suffix>``), never over it."""
    target = input_path.rstrip("/") + suffix
    if target == input_path.rstrip("/"):
        raise ValueError("the drifted copy must not replace its input")
    shifted.write.mode("overwrite").parquet(target)
    return target


def inject_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-text features of every review, shifted by x * 1.5 + 10 (a drifted copy)."""
    df = R.with_text_features(read_table(spark, folder, "reviews"), "reviewText",
                              only=["text_len", "word_count", "kindle_freq"])
    df = df.select("review_id", "text_len", "word_count", "kindle_freq", "overall")
    return R.shift_features(distinct_by_key(df, "review_id"))


def stem_tokens_job(spark: SparkSession, folder: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """ASCII-letter tokens of two or more letters, stop words removed, Porter2-stemmed."""
    from ratewise.functions.stemming import stems
    toks = T.without_stop_words(T.ascii_letter_tokens("reviewText"), list(stop_words))
    df = read_reviews(spark, folder).select("review_id", toks.alias("__t"))
    return df.select("review_id", stems(F.col("__t")).alias("stems"))
