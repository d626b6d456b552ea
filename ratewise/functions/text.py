"""Text normalisation and per-review text measurements, as native Spark expressions.

All functions return Columns, so they stay inside whole-stage code generation
and need no Python workers.  Regular expressions use Java's ``(?U)`` flag where
whitespace must follow Unicode rules.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

MAX_CLEAN_CHARS = 5000

# Unicode-aware "non-whitespace run" and "whitespace" patterns (Java regex).
NON_SPACE_RUN = r"(?U)\S+"
SPACE_RUN = r"(?U)\s+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def or_empty(text: str | Column) -> Column:
    """Null text as ''."""
    return F.coalesce(_col(text), F.lit(""))


def clean_text(text: str | Column, max_chars: int = MAX_CLEAN_CHARS) -> Column:
    """Lower-case ASCII letters and single spaces.

    Steps, in order: null to ''; keep the first ``max_chars`` code points; lower
    case; every 'http' followed by non-whitespace becomes a space (also inside a
    word); everything outside a-z becomes a space; runs of spaces collapse;
    trim.  The result is idempotent.
    """
    c = F.lower(F.substring(or_empty(text), 1, max_chars))
    c = F.regexp_replace(c, r"(?U)http\S+", " ")
    c = F.regexp_replace(c, r"[^a-z]+", " ")
    return F.trim(c)


def tokens(clean: str | Column) -> Column:
    """Words of an already cleaned text; '' gives an empty array, never ['']."""
    c = _col(clean)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, " "))


def text_len(text: str | Column) -> Column:
    """Number of code points; null counts as ''."""
    return F.length(or_empty(text)).cast("int")


def word_count(text: str | Column) -> Column:
    """Maximal runs of non-whitespace (Unicode White_Space); 0 for ''."""
    return F.regexp_count(or_empty(text), F.lit(NON_SPACE_RUN)).cast("int")


def keyword_freq(text: str | Column, keyword: str = "kindle") -> Column:
    """Non-overlapping, case-insensitive occurrences of ``keyword``, left to right."""
    return F.regexp_count(F.lower(or_empty(text)), F.lit(re.escape(keyword.lower()))).cast("int")


def char_count(text: str | Column, char: str) -> Column:
    """Occurrences of one literal character."""
    return F.regexp_count(or_empty(text), F.lit(re.escape(char))).cast("int")


def caps_ratio(text: str | Column) -> Column:
    """Unicode upper-case letters over max(length, 1)."""
    t = or_empty(text)
    return (F.regexp_count(t, F.lit(r"\p{Lu}")) / F.greatest(F.length(t), F.lit(1))).cast("double")


def avg_word_length(text: str | Column) -> Column:
    """Length over max(word count, 1), so spaces count towards the length."""
    return (text_len(text) / F.greatest(word_count(text), F.lit(1))).cast("double")


def strip_unicode(text: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (like Python's str.strip)."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


TEXT_FEATURES = ["text_len", "word_count", "kindle_freq", "exclamation_count",
                 "question_count", "caps_ratio", "avg_word_length"]


def text_feature_columns(text: str | Column, keyword: str = "kindle") -> dict[str, Column]:
    """The seven text measurements of one text column, by output name."""
    return {
        "text_len": text_len(text),
        "word_count": word_count(text),
        "kindle_freq": keyword_freq(text, keyword),
        "exclamation_count": char_count(text, "!"),
        "question_count": char_count(text, "?"),
        "caps_ratio": caps_ratio(text),
        "avg_word_length": avg_word_length(text),
    }


# Word characters: letters, digits and underscore (Java's Unicode \w would also
# take combining marks and joiners).
WORD_RUN = r"[\p{L}\p{N}_]{2,}"


def word_unigrams(text: str | Column) -> Column:
    """Runs of two or more word characters (letters, digits, underscore) in lower-cased text."""
    return F.regexp_extract_all(F.lower(or_empty(text)), F.lit(WORD_RUN), 0)


# Zero-width spaces and joiners, byte-order mark and no-break space.
INVISIBLE_SPACES = "[\u200b\u200c\u200d\ufeff\u00a0]"


def ascii_letter_tokens(text: str | Column) -> Column:
    """Runs of two or more ASCII letters, lower-cased, after mapping zero-width
    and no-break spaces to spaces."""
    t = F.regexp_replace(or_empty(text), INVISIBLE_SPACES, " ")
    return F.transform(F.regexp_extract_all(t, F.lit(r"[A-Za-z]{2,}"), 0), lambda w: F.lower(w))


def without_stop_words(words: Column, stop_words: list[str]) -> Column:
    """Drop words found in ``stop_words``, keeping order and repeats."""
    if not stop_words:
        return words
    return F.filter(words, lambda w: ~w.isin(sorted(set(stop_words))))


def shifted_pairs(words: Column) -> tuple[Column, Column]:
    """(words without the last, words without the first): adjacent pairs, same length."""
    n = F.size(words)
    return (F.slice(words, 1, F.greatest(n - 1, F.lit(0))),
            F.slice(words, 2, F.greatest(n - 1, F.lit(0))))


def with_bigrams(words: Column) -> Column:
    """All unigrams in order, then all adjacent bigrams joined by one space.

    Bigrams come from zipping the array with itself shifted by one, so no
    lambda reaches back into the whole array.
    """
    left, right = shifted_pairs(words)
    return F.concat(words, F.zip_with(left, right, lambda a, b: F.concat_ws(" ", a, b)))
