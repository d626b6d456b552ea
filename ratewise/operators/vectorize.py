"""Text vectors fitted on training rows: vocabularies, counts, IDF and TF-IDF.

Terms are counted inside each document's row, so single tokens are never
shuffled.  Fitting is one distributed aggregation per vocabulary: per-term
document frequency and total count (combined map-side), then the top terms (a
bounded top-k with the term as tie-break).  The fitted
vocabulary holds at most a few thousand terms, so it is broadcast to score
every document.  Results come in long form ``(review_id, term_index, value)``;
:mod:`ratewise.operators.features` turns the same fitted state into Spark ML
vectors for model training.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

COUNT_VOCAB_SIZE = 6144
COUNT_MIN_DF = 3
COUNT_MIN_TF = 2
TFIDF_DEFAULT_TERMS = 5000


def counted_terms(terms: Column) -> Column:
    """The distinct terms of an array with their counts, as array<struct<term, count>>; null for an empty or null array."""
    def runs(ordered: Column) -> Column:
        n = F.size(ordered)
        starts = F.filter(F.sequence(F.lit(1), n),
                          lambda i: (i == 1) | (F.get(ordered, i - 1) != F.get(ordered, i - 2)))
        return F.zip_with(starts, F.slice(starts, 2, n), lambda a, b: F.struct(
            F.get(ordered, a - 1).alias("term"), (F.coalesce(b, n + 1) - a).cast("bigint").alias("count")))

    # The array of one element binds the sorted terms to a name, so they are sorted once.
    return F.when(F.size(terms) > 0, F.get(F.transform(F.array(F.array_sort(terms)), runs), F.lit(0)))


def term_counts(docs: DataFrame, terms_col: str, key: str = "review_id") -> DataFrame:
    """(key, term, count) for every term occurring in a document's term array; ``docs`` has one row per key."""
    return docs.select(key, F.explode(counted_terms(F.col(terms_col))).alias("t")).select(key, "t.term", "t.count")


def fit_vocabulary(train_counts: DataFrame, size: int, min_df: int = 1, min_tf: int = 1) -> DataFrame:
    """(term, term_index, df, total): the ``size`` terms with the largest total count
    among terms in at least ``min_df`` documents; ties by term ascending.

    ``df`` counts documents where the term has at least ``min_tf`` occurrences.
    """
    stats = train_counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("count").alias("total"),
        F.sum(F.when(F.col("count") >= min_tf, 1).otherwise(0)).alias("df"))
    top = stats.filter(F.col("docs") >= min_df).orderBy(F.desc("total"), F.asc("term")).limit(size)
    w = Window.orderBy(F.desc("total"), F.asc("term"))
    return top.select("term", (F.row_number().over(w) - 1).cast("int").alias("term_index"),
                      F.col("df").cast("bigint").alias("df"), F.col("total").cast("bigint").alias("total"))


def vocabulary_counts(counts: DataFrame, vocab: DataFrame, min_tf: int = 1,
                      key: str = "review_id") -> DataFrame:
    """(key, term_index, term, count) of vocabulary terms with at least ``min_tf`` occurrences.

    The vocabulary is bounded by its fitted size, so it is broadcast.
    """
    j = counts.filter(F.col("count") >= min_tf).join(F.broadcast(vocab.select("term", "term_index")), "term")
    return j.select(key, "term_index", "term", F.col("count").cast("bigint").alias("count"))


def unsmoothed_idf(vocab: DataFrame, n_docs) -> DataFrame:
    """(term_index, idf) with idf = ln((m + 1) / (df + 1))."""
    return vocab.select("term_index", "term", F.log((F.lit(n_docs) + 1) / (F.col("df") + 1)).alias("idf"))


def smoothed_idf(vocab: DataFrame, n_docs) -> DataFrame:
    """(term_index, idf) with idf = ln((1 + n) / (1 + df)) + 1."""
    return vocab.select("term_index", "term", (F.log((F.lit(n_docs) + 1) / (F.col("df") + 1)) + 1).alias("idf"))


def weighted(counts: DataFrame, idf: DataFrame, key: str = "review_id") -> DataFrame:
    """(key, term_index, term, weight = count * idf)."""
    j = counts.join(F.broadcast(idf.select("term_index", "idf")), "term_index")
    return j.select(key, "term_index", "term", (F.col("count") * F.col("idf")).alias("weight"))


def l2_normalise(rows: DataFrame, key: str = "review_id", value: str = "weight") -> DataFrame:
    """Divide each document's values by their Euclidean norm."""
    norm = F.sqrt(F.sum(F.col(value) * F.col(value)).over(Window.partitionBy(key)))
    return rows.withColumn(value, F.col(value) / norm)


def idf_vector(idf_rows: list, size: int) -> list[float]:
    """Dense idf values by term index from collected (term_index, idf) rows."""
    out = [0.0] * size
    for r in idf_rows:
        out[r[0]] = float(r[1])
    return out


def ln_ratio(n: int, df: int) -> float:
    return math.log((n + 1) / (df + 1))
