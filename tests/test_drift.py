"""PSI, exact cuts and bins against known answers and a NumPy brute force."""

from __future__ import annotations

import numpy as np
import pytest


def long(spark, values, feature="x"):
    return spark.createDataFrame([(feature, float(v)) for v in values], "feature string, value double")


def brute_cuts(values, bins=10):
    v = sorted(values)
    n = len(v)
    out = []
    for k in range(bins + 1):
        i, r = divmod(k * (n - 1), bins)
        out.append(v[i] if r == 0 else v[i] + (v[i + 1] - v[i]) * r / bins)
    return sorted(set(out))


def brute_psi(expected, actual, cuts):
    m = len(cuts)
    if len(expected) < 10 or len(actual) < 10 or m <= 2:
        return 0.0

    def counts(xs):
        c = [0] * (m - 1)
        for x in xs:
            if x < cuts[0] or x > cuts[-1]:
                continue
            j = max(i for i in range(m) if cuts[i] <= x)
            c[min(j, m - 2)] += 1
        return c
    e, a = counts(expected), counts(actual)
    nb = m - 1
    es = [(c + 1e-6) / (sum(e) + 1e-6 * nb) for c in e]
    as_ = [(c + 1e-6) / (sum(a) + 1e-6 * nb) for c in a]
    return sum((x - y) * np.log(x / y) for x, y in zip(as_, es))


def test_baseline_skips_nulls_and_nan(spark):
    from ratewise.operators.entities import baseline_stats
    rows = spark.createDataFrame([(1.0, 5), (3.0, None), (float("nan"), None), (None, None)], "a double, b int")
    found = {r.feature: tuple(r)[1:] for r in baseline_stats(rows, ["a", "b"]).collect()}
    assert found == {"a": (2, 2.0, pytest.approx(2 ** 0.5), 1.0, 3.0), "b": (1, 5.0, None, 5.0, 5.0)}
