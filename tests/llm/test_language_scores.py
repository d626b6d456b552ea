"""Language scores against exact counts of all words and pairs. All texts are made up for the tests."""

from __future__ import annotations

import collections
import math
import random

import pytest

from ratewise.llm import lm_score


def brute_force(rows, target):
    """{doc_id: (target loss, background loss)} from plain counters of the other documents' words and pairs."""
    texts = {doc: (text or "").split() for doc, text in rows}
    pairs = {doc: list(zip([None, *found], found)) for doc, found in texts.items()}
    sides = [[doc for doc in texts if (doc in target) == chosen] for chosen in (True, False)]
    word = [collections.Counter(w for doc in side for w in texts[doc]) for side in sides]
    pair = [collections.Counter(p for doc in side for p in pairs[doc]) for side in sides]
    totals = [sum(c.values()) for c in word]
    losses = {}
    for doc, found in pairs.items():
        losses[doc] = []
        for side in (0, 1):
            scale = totals[0] / totals[1] if side else 1
            own = doc in sides[side]
            left_word = {w: scale * (word[side][w] - own * n) for w, n in collections.Counter(texts[doc]).items()}
            left_pair = {p: scale * (pair[side][p] - own * n) for p, n in collections.Counter(found).items()}
            loss = 0
            for before, w in found:
                together = min(left_pair[before, w] / max(left_word.get(before, 0), 1), 1)
                alone = (left_word[w] + 0.5) / (totals[0] + 0.5 * sum(totals))
                loss -= math.log(0.6 * together + 0.4 * alone)
            losses[doc].append(loss / max(len(found), 1))
    return losses


@pytest.mark.parametrize("n, part_bytes", [(40, 1 << 20), (400, 4000)])
def test_scores_equal_exact_counts_at_any_size(spark, n, part_bytes):
    rng = random.Random(n)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.4)) % (50 * n)}" for _ in range(rng.randrange(60)))) for i in range(n)]
    rows += [(n, None), (n + 1, ""), (n + 2, rows[1][1]), (n + 3, "same " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    wanted = brute_force(rows, {i for i in range(n) if i % 3 == 0})
    got = lm_score.score_by_target(docs, docs.filter(f"doc_id % 3 = 0 AND doc_id < {n}"), part_bytes).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.target_loss, r.background_loss) == pytest.approx(wanted[r.doc_id], abs=1e-9)
        assert r.score == pytest.approx(r.target_loss - r.background_loss)
