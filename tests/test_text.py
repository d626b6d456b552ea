"""Text cleaning, measurements, tokens, n-grams, sentiment and stemming on known inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewise.functions import text as T
from ratewise.functions.sentiment import sentiment_category, sentiment_strength, with_sentiment
from ratewise.functions.stemmer import stem

KNOWN = [
    ("Great Kindle book!!! See http://x.co/a?b=1 NOW", "great kindle book see now", 25, 5, 1),
    ("Don't buy this.", "don t buy this", 14, 4, 0),
    ("café 5/5", "caf", 3, 1, 0),
    ("Отличная книга! 😊", "", 0, 0, 0),
    ("http", "http", 4, 1, 0),
    ("ahttpb c", "a c", 3, 2, 0),
    ("kindlekindle Rekindled", "kindlekindle rekindled", 22, 2, 3),
    ("http://a b c", "b c", 3, 2, 0),
    (None, "", 0, 0, 0),
]


def test_clean_and_measure_known_texts(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_) in enumerate(KNOWN)], "id int, t string")
    df = df.withColumn("c", T.clean_text("t"))
    df = df.withColumns({"len": T.text_len("c"), "words": T.word_count("c"), "kw": T.keyword_freq("c")})
    got = {r["id"]: (r["c"], r["len"], r["words"], r["kw"]) for r in df.collect()}
    for i, (_, clean, n, w, k) in enumerate(KNOWN):
        assert got[i] == (clean, n, w, k)


def test_clean_is_idempotent_and_ascii(spark):
    # Made-up texts with links, digits, other scripts and odd spacing.
    texts = ["A\tB\n\nC", "x" * 6000 + " tail", "Ünïcödé ÅB", "http://a.b/c?d Hello​World",
             "  lots   of   space  ", "MiXeD 123 caps!!!"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    df = df.withColumn("c", T.clean_text("t")).withColumn("cc", T.clean_text("c"))
    for r in df.collect():
        assert r["c"] == r["cc"]
        assert all(ch == " " or "a" <= ch <= "z" for ch in r["c"])
        assert "  " not in r["c"] and r["c"] == r["c"].strip()
        assert len(r["c"]) <= 5000


def test_raw_features(spark):
    df = spark.createDataFrame([("Hi THERE!? ok",), ("",), (None,)], "t string")
    rows = df.select(*[v.alias(k) for k, v in T.text_feature_columns("t").items()]).collect()
    assert rows[0]["text_len"] == 13 and rows[0]["word_count"] == 3
    assert rows[0]["exclamation_count"] == 1 and rows[0]["question_count"] == 1
    assert rows[0]["caps_ratio"] == pytest.approx(6 / 13)
    assert rows[0]["avg_word_length"] == pytest.approx(13 / 3)
    for r in rows[1:]:
        assert (r["text_len"], r["word_count"], r["caps_ratio"], r["avg_word_length"]) == (0, 0, 0.0, 0.0)


def test_tokens_never_contain_empty_word(spark):
    df = spark.createDataFrame([("",), ("a b",)], "c string").select(T.tokens("c").alias("w"))
    assert [r["w"] for r in df.collect()] == [[], ["a", "b"]]


def test_ngrams_unigrams_then_bigrams(spark):
    df = spark.createDataFrame([("The cat sat on a mat",), ("one",), (None,)], "t string")
    words = T.without_stop_words(T.word_unigrams("t"), ["the", "on", "a"])
    got = [r["g"] for r in df.select(words.alias("u")).select(T.with_bigrams(F.col("u")).alias("g")).collect()]
    assert got == [["cat", "sat", "mat", "cat sat", "sat mat"], ["one"], []]


LEXICON = [("good", 0.7, 0.6, None, "word"), ("bad", -0.7, 0.67, None, "word"),
           ("not", None, None, -0.5, "negation"), ("very", None, None, 1.3, "intensifier")]


@pytest.mark.parametrize("text,expected", [
    ("not good", -0.35), ("very good", 0.91), ("good bad", 0.0), ("nothing here", 0.0),
    ("ok", 0.0), ("good not bad", 0.525), ("very very good", 0.91), ("", 0.0)])
def test_sentiment_scores(spark, text, expected):
    lex = spark.createDataFrame(LEXICON, "term string, polarity double, subjectivity double, "
                                         "intensity double, kind string")
    df = spark.createDataFrame([(1, text)], "review_id long, t string").withColumn("w", T.tokens(T.clean_text("t")))
    got = with_sentiment(df, "w", "t", lex).first()["sentiment"]
    assert got == pytest.approx(expected)


def test_sentiment_buckets_are_strict(spark):
    df = spark.createDataFrame([(0.1,), (-0.1,), (0.5,), (0.2,), (0.51,), (-0.6,)], "s double")
    got = [(r[0], r[1]) for r in df.select(sentiment_category("s"), sentiment_strength("s")).collect()]
    assert got == [("neutral", "weak"), ("neutral", "weak"), ("positive", "moderate"),
                   ("positive", "weak"), ("positive", "strong"), ("negative", "strong")]


@pytest.mark.parametrize("word,expected", [
    ("caresses", "caress"), ("ponies", "poni"), ("ties", "tie"), ("running", "run"),
    ("generously", "generous"), ("happiness", "happi"), ("hopeful", "hope"), ("kindles", "kindl"),
    ("characters", "charact"), ("succeeded", "succeed"), ("skies", "sky"), ("by", "by")])
def test_porter2_stems(word, expected):
    assert stem(word) == expected


def test_texts_of_one_request_keep_their_own_sentiment(spark):
    lex = spark.createDataFrame(LEXICON, "term string, polarity double, subjectivity double, "
                                         "intensity double, kind string")
    df = spark.createDataFrame([(1, 0, "good book"), (1, 1, "bad book")], "req_id long, position int, t string") \
        .withColumn("w", T.tokens("t"))
    got = {r["position"]: r["sentiment"] for r in with_sentiment(df, "w", "t", lex, key=["req_id", "position"]).collect()}
    assert got[0] > 0 > got[1]


def test_stop_words_are_looked_up_by_hash(spark, capsys):
    """Every word of every text meets the list, so it must not be searched word by word."""
    stop = [f"stop{i}" for i in range(300)]
    words = spark.createDataFrame([(["stop1", "kept", "stop299", "kept"],)], "w array<string>") \
        .select(T.without_stop_words(F.col("w"), stop).alias("w"))
    assert words.first()["w"] == ["kept", "kept"]
    words.explain()
    assert " INSET " in capsys.readouterr().out
