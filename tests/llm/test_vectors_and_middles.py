"""Fill-in-the-middle examples, nearest neighbours and hard negatives against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratewise.llm import fill_in_middle as fim, hard_negatives, nearest

VECTORS = "vec_id bigint, embedding array<float>, label int"


def plain_example(key, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    one, two, plain, spm = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or plain % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if spm % 100 < 20 else "psm"
    return (len(units), form, len(prefix), len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_examples_equal_a_plain_version_and_restore_the_text(spark):
    rng = random.Random(3)
    texts = ["", None, "x" * 40_000, " " * 9000, "a<P>b", "<S", "P>a<", "日本語 é😀\n", "one", "\x00 \x7f"]
    texts += ["".join(rng.choices(["word", "é", "日", "😀", " ", "\n", "<", "S>", ".", "Ab"], k=rng.randrange(1500))) for _ in range(150)]
    shared = "".join(rng.choices("the quick brown fox. ", k=5000))
    texts += [shared[rng.randrange(99):] + str(i) for i in range(20)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (7, texts[7]), (8, "another text")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("output", F.lit(1)).withColumn("n", F.lit("x"))
    found = fim.middle_examples(docs).withColumn("restored", fim.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in found} == {
        (key, *plain_example(key, text), text or "") for key, text in rows}
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fim.middle_examples(docs.limit(0)).collect() == []


def test_chunks_of_shared_passages_are_counted_once():
    text = "".join(random.Random(1).choices("some words, and more ", k=60_000))
    counter = fim.ChunkCounter()
    counts = [len(c) for _, c in counter.texts(pa.array([text]))]
    known = len(counter.known)
    assert counts == [len(re.findall("[A-Za-z]+|[^A-Za-z]", text))] and known > 50
    list(counter.texts(pa.array(["Something else first. " + text])))
    assert len(counter.known) < known + 4
    small = fim.ChunkCounter(cache_bytes=3000)
    assert [len(c) for _, c in small.texts(pa.array([text]))] == counts and small.held < 10_000


@pytest.fixture(scope="module")
def vectors(spark):
    """Ten blurred clusters, a vector with many copies, ties, repeated rows, and rows that take no part."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(10, 24))
    values = centres[np.arange(1500) % 10] * 0.4 + rng.normal(size=(1500, 24))
    values = (values / np.linalg.norm(values, axis=1)[:, None]).astype(np.float32)
    values[600:900] = values[600]
    rows = [(i, v.tolist(), i % 10) for i, v in enumerate(values)]
    nan, inf = float("nan"), float("inf")
    odd = [(2000, None, 1), (2020, [0.0] * 24, 1), (2040, [nan] + [1.0] * 23, 2), (2060, [inf] * 24, 2), (2080, [None] * 24, 3),
           (None, rows[0][1], 0), (2100, rows[20][1], None), (2120, [1.0, 2.0], 0), (2140, [], 0), rows[0], rows[40]]
    return spark.createDataFrame(rows + odd, VECTORS).withColumns({"length": F.lit("x"), "across": F.lit(0), "down": F.lit(0), "rank": F.lit(0)})


def usable(df, zero: bool, label: bool):
    rows = {r.vec_id: r for r in df.collect() if r.vec_id is not None and r.embedding and None not in r.embedding
            and np.isfinite(r.embedding).all() and (zero or any(r.embedding)) and (not label or r.label is not None)}
    return list(rows.values())


@pytest.mark.parametrize("tile_values, share", [(nearest.search_tiles.__globals__["TILE_VALUES"], nearest.SHARE), (24 * 400, 1.0)])
def test_nearest_neighbours_against_all_pairs(spark, vectors, monkeypatch, tile_values, share):
    monkeypatch.setitem(nearest.search_tiles.__globals__, "TILE_VALUES", tile_values)
    found, rows = {}, usable(vectors, zero=False, label=False)
    for r in nearest.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), share=share).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = wanted = 0
    for query in rows:
        others = [r for r in rows if r.vec_id != query.vec_id and len(r.embedding) == len(query.embedding)]
        if query.vec_id % 20 or not others:
            assert query.vec_id not in found
            continue
        scores = (np.array([r.embedding for r in others]) * np.array(query.embedding)).sum(axis=1)
        best = sorted(zip((-scores).tolist(), (r.vec_id for r in others)))[:20]
        got = found[query.vec_id]
        assert [rank for rank, _, _ in got] == list(range(1, 21))
        assert [(-s, i) for _, i, s in got] == sorted((-s, i) for _, i, s in got)
        exact = dict(zip((r.vec_id for r in others), scores.tolist()))
        assert all(abs(exact[i] - s) < 1e-12 for _, i, s in got)
        hits += len({i for _, i in best} & {i for _, i, _ in got})
        wanted += 20
    assert hits >= (wanted if share == 1 else 0.95 * wanted) and set(found) == {i for i in range(0, 1500, 20)} | {2100}
    assert nearest.nearest_neighbours(vectors.limit(0), vectors.filter("vec_id = 0")).collect() == []


def plain_negatives(rows, anchors):
    values = np.floor(np.array([r.embedding for r in rows], np.float64) * 256)
    out = set()
    for a, anchor in enumerate(rows):
        if anchor.vec_id not in anchors:
            continue
        scored = sorted((-int(s), r.vec_id, r.label) for s, r in zip(values @ values[a], rows) if r.vec_id != anchor.vec_id)
        for score, positive, _ in [x for x in scored if x[2] == anchor.label][:5]:
            window = [x for x in scored if x[2] != anchor.label and 30 * -score <= 100 * -x[0] <= 90 * -score][:10]
            out |= {(anchor.vec_id, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(window, 1)}
    return out


@pytest.mark.parametrize("tile_values", [1 << 22, 24 * 300])
def test_hard_negatives_equal_all_pairs(spark, vectors, monkeypatch, tile_values):
    monkeypatch.setitem(hard_negatives.search_tiles.__globals__, "TILE_VALUES", tile_values)
    rows = [r for r in usable(vectors, zero=True, label=True) if len(r.embedding) == 24]
    found = hard_negatives.mine_hard_negatives(vectors, vectors.filter("vec_id % 50 = 0 OR vec_id > 1999")).collect()
    anchors = {r.vec_id for r in rows if r.vec_id % 50 == 0 or r.vec_id > 1999}
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_negatives(rows, anchors)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), vectors).collect() == []


def test_short_windows_and_rare_labels_are_given_whole(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=9).astype(np.float32).tolist(), 1 if i < 3 else 2 + i % 2) for i in range(40)]
    df = spark.createDataFrame(rows, VECTORS)
    assert set(map(tuple, hard_negatives.mine_hard_negatives(df, df).collect())) == plain_negatives(df.collect(), set(range(40)))


def test_index_leaves_out_dimensions_but_no_row():
    rng = np.random.default_rng(6)
    rows = np.floor(rng.normal(size=(3000, 40)) * np.geomspace(1, 60, 40))
    index = hard_negatives.NormBoundIndex(rows, 200)
    assert index.left_out.mean() > 1
    queries = rows[:20]
    thresholds = 200 * np.linalg.norm(queries, axis=1)
    for query, threshold, (found, scores) in zip(queries, thresholds, index.at_least(queries, thresholds)):
        exact = rows @ query
        assert sorted(found) == np.flatnonzero(exact >= threshold).tolist() and (exact[found] == scores).all()
