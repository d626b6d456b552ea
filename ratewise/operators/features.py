"""The model's design matrix: TF-IDF text block and standardised numeric block.

``fit_design`` fits everything on training rows only (vocabulary and IDF by a
distributed aggregation; means and population standard deviations by one
aggregate) and returns a small :class:`DesignState`; ``design_vectors`` applies
it to any rows with native Spark ML stages (vocabulary counts, element-wise
products, normalisation, assembly), so scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, VectorAssembler
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, functions as F

from ratewise.functions import text as T
from ratewise.operators import vectorize as V
from ratewise.operators.reviews import DRIFT_FEATURES

SCALED_FEATURES = DRIFT_FEATURES + ["user_avg_len", "user_review_count", "item_avg_len", "item_review_count"]
DEFAULT_TEXT_WEIGHT = 0.5
DEFAULT_NUMERIC_WEIGHT = 2.0


@dataclass
class DesignState:
    """Fitted state of the design matrix; small enough to keep on the driver."""
    vocabulary: list[str]
    idf: list[float]
    means: dict[str, float]
    stds: dict[str, float]
    stop_words: list[str] = field(default_factory=list)
    text_weight: float = DEFAULT_TEXT_WEIGHT
    numeric_weight: float = DEFAULT_NUMERIC_WEIGHT
    numeric: list[str] = field(default_factory=lambda: list(SCALED_FEATURES))

    @property
    def names(self) -> list[str]:
        return list(self.vocabulary) + list(self.numeric)

    def to_dict(self) -> dict:
        return dict(self.__dict__)


def ngram_terms(clean_col: str, stop_words) -> F.Column:
    """Unigrams then bigrams of the cleaned text, stop words removed."""
    words = T.without_stop_words(T.word_unigrams(clean_col), list(stop_words))
    return words


def with_terms(df: DataFrame, stop_words, clean_col: str = "clean_text", out: str = "terms") -> DataFrame:
    df = df.withColumn("__u", ngram_terms(clean_col, stop_words))
    return df.withColumn(out, T.with_bigrams(F.col("__u"))).drop("__u")


def fit_tfidf(train: DataFrame, terms_col: str = "terms", size: int = V.TFIDF_DEFAULT_TERMS,
              key: str = "review_id") -> tuple[DataFrame, int]:
    """(vocabulary with smoothed idf, number of train documents)."""
    n = train.select(key).distinct().count()
    vocab = V.fit_vocabulary(V.term_counts(train, terms_col, key), size)
    return V.smoothed_idf(vocab, n), n


def scaling_stats(train: DataFrame, cols: list[str]) -> tuple[dict, dict]:
    """Means and population standard deviations after nulls become 0 (one aggregate)."""
    filled = train.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    row = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return ({c: float(row[f"m_{c}"] or 0.0) for c in cols}, {c: float(row[f"s_{c}"] or 0.0) for c in cols})


def scaled_columns(state_means: dict, state_stds: dict, cols: list[str]) -> dict:
    """(x - mean) / std, or x - mean when std is 0; nulls are 0 first."""
    out = {}
    for c in cols:
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(state_means[c])
        s = state_stds[c]
        out[c] = x / F.lit(s) if s > 0 else x
    return out


def fit_design(train: DataFrame, stop_words, size: int = V.TFIDF_DEFAULT_TERMS,
               text_weight: float = DEFAULT_TEXT_WEIGHT, numeric_weight: float = DEFAULT_NUMERIC_WEIGHT,
               numeric: list[str] = SCALED_FEATURES, terms_col: str = "terms") -> DesignState:
    idf, _ = fit_tfidf(train, terms_col, size)
    rows = idf.orderBy("term_index").collect()
    means, stds = scaling_stats(train, numeric)
    return DesignState([r["term"] for r in rows], [float(r["idf"]) for r in rows], means, stds,
                       sorted(stop_words), text_weight, numeric_weight, list(numeric))


def unit_tfidf(df: DataFrame, vocabulary: list[str], idf: list[float], terms_col: str = "terms", out: str = "tfidf") -> DataFrame:
    """Append each row's TF-IDF vector, scaled to unit length."""
    counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=terms_col, outputCol="__tf")
    weights = ElementwiseProduct(scalingVec=DenseVector(idf), inputCol="__tf", outputCol="__tfidf")
    unit = Normalizer(p=2.0, inputCol="__tfidf", outputCol=out)
    return unit.transform(weights.transform(counts.transform(df))).drop("__tf", "__tfidf")


def vector_values(df: DataFrame, col: str, key: str = "review_id") -> DataFrame:
    """(key, position, value) of the non-zero values of a vector column, taken out inside each row."""
    vector = F.unwrap_udt(col)
    indices = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1))  # a dense vector has none
    pairs = F.arrays_zip(indices.alias("position"), vector["values"].alias("value"))
    return df.select(key, F.inline(pairs)).filter("value != 0")


def design_vectors(df: DataFrame, state: DesignState, terms_col: str = "terms",
                   out: str = "features") -> DataFrame:
    """Append the design vector: text block (unit-length TF-IDF x text weight), then numeric block."""
    text = ElementwiseProduct(scalingVec=DenseVector([state.text_weight] * len(state.vocabulary)),
                              inputCol="__unit", outputCol="__text")
    x = text.transform(unit_tfidf(df, state.vocabulary, state.idf, terms_col, "__unit"))
    num = scaled_columns(state.means, state.stds, state.numeric)
    x = x.withColumns({f"__n_{c}": v * F.lit(state.numeric_weight) for c, v in num.items()})
    asm = VectorAssembler(inputCols=["__text"] + [f"__n_{c}" for c in state.numeric], outputCol=out)
    x = asm.transform(x)
    return x.drop("__unit", "__text", *[f"__n_{c}" for c in state.numeric])
