"""Lexicon-based polarity of review text.

A lexicon table ``(term, polarity, subjectivity, intensity, kind)`` lists
polarity words ('word') and modifiers ('negation', 'intensifier').  Each word
token found in the lexicon scores its polarity, multiplied by the intensity of
the immediately preceding token when that token is a modifier.  The review's
score is the mean of those scores (0 when nothing matches), clamped to
[-1, 1] and rounded to 4 decimals.  This follows the lexicon approach of
De Smedt and Daelemans, "Pattern for Python" (JMLR 2012).

Tokens are joined to the lexicon, whatever its size: Spark broadcasts it if it
is small.  Only tokens that are lexicon words go on, and their scores are summed
by row before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ratewise.functions.text import strip_unicode

MODIFIER_KINDS = ("negation", "intensifier")
MIN_GUARD_CHARS = 3

POSITIVE_THRESHOLD = 0.1
NEGATIVE_THRESHOLD = -0.1
STRONG_THRESHOLD = 0.5
MODERATE_THRESHOLD = 0.2


def with_sentiment(df: DataFrame, words_col: str, guard_col: str, lexicon: DataFrame,
                   out: str = "sentiment", key: str | list[str] = "review_id") -> DataFrame:
    """Add ``out`` to ``df`` from its token array ``words_col``.

    ``key`` names the columns that tell rows apart; rows that share them must be
    copies.  ``guard_col`` is the text whose stripped length decides the
    short-text rule (fewer than 3 characters, or null, score 0).
    """
    keys = [key] if isinstance(key, str) else list(key)
    words = F.col(words_col)
    before = F.concat(F.array(F.lit(None).cast("string")), F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))))
    tokens = df.select(*keys, F.explode_outer(F.arrays_zip(words.alias("term"), before.alias("prev"))).alias("t")) \
        .select(*keys, "t.term", "t.prev")
    terms = lexicon.filter(F.col("kind") == "word").select("term", F.col("polarity").cast("double").alias("polarity"))
    modifiers = lexicon.filter(F.col("kind").isin(*MODIFIER_KINDS)) \
        .select(F.col("term").alias("prev"), F.col("intensity").cast("double").alias("intensity"))
    scores = (tokens.join(terms, "term").join(modifiers, "prev", "left").groupBy(*keys)
              .agg(F.avg(F.col("polarity") * F.coalesce("intensity", F.lit(1.0))).alias("__mean")))
    short = F.col(guard_col).isNull() | (F.length(strip_unicode(F.col(guard_col))) < MIN_GUARD_CHARS)
    clamped = F.least(F.greatest(F.coalesce("__mean", F.lit(0.0)), F.lit(-1.0)), F.lit(1.0))
    return (df.withColumn("__short", short).join(scores, keys, "left")
              .withColumn(out, F.when(F.col("__short"), F.lit(0.0)).otherwise(F.round(clamped, 4)))
              .drop("__short", "__mean"))


def sentiment_category(s: str | Column) -> Column:
    """'positive' above 0.1, 'negative' below -0.1, else 'neutral' (strict bounds)."""
    c = F.col(s) if isinstance(s, str) else s
    return (F.when(c > POSITIVE_THRESHOLD, "positive")
             .when(c < NEGATIVE_THRESHOLD, "negative").otherwise("neutral"))


def sentiment_strength(s: str | Column) -> Column:
    """'strong' when |s| > 0.5, 'moderate' when |s| > 0.2, else 'weak'."""
    c = F.abs(F.col(s) if isinstance(s, str) else s)
    return (F.when(c > STRONG_THRESHOLD, "strong")
             .when(c > MODERATE_THRESHOLD, "moderate").otherwise("weak"))
