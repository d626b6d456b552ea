"""Stemmed tokens as a column: Arrow-batched pandas UDF around the Porter2 helper."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from ratewise.functions import stemmer
from ratewise.functions.stemmer import stem

# Ship the helper with the UDF so executors need not have this package installed.
cloudpickle.register_pickle_by_value(stemmer)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf("array<string>")
def stem_arrays(tokens: pd.Series) -> pd.Series:
    """Stem every token of every array in the batch; repeated words are stemmed once per batch."""
    memo: dict[str, str] = {}

    def one(arr):
        if arr is None:
            return None
        out = []
        for w in arr:
            s = memo.get(w)
            if s is None:
                s = memo[w] = stem(w)
            out.append(s)
        return out

    return tokens.apply(one)


def stems(tokens: Column) -> Column:
    return stem_arrays(tokens)
