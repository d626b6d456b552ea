"""The text-corpus operators against brute force, round trips and held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import decontaminate, exact_dedup, line_dedup, lm_score, near_dedup, packing, quality, shards
from ratewise.llm.inputs import tokenizer_file
from ratewise.llm.token_counts import TokenTransducer, count_tokens

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VOCABULARY = ["amber", "brook", "cedar", "dune", "ember", "fjord", "grove", "heath", "isle", "jade", "kelp", "lark", "moor",
              "néon", "opal", "pine", "quay", "reef", "slate", "tarn", "umber", "vale", "wren", "yew", "zinc"]


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(VOCABULARY) + str(rng.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, ties, repeated rows, and columns whose names the operators use themselves."""
    long = " ".join(prose(1, 30_000))
    rows = [(1, "a b c"), (2, None), (3, ""), (4, "  \n "), (5, long), (6, long), (None, "no id"), (7, "x" * 50_000),
            (8, "twice"), (8, "twice"), (9, "日本語 😀 <|endoftext|> <s>"), (10, "A  b\nc"), (11, "a b c")]
    columns = "doc_id bigint, text string"
    return spark.createDataFrame(rows, columns).withColumns(
        {name: F.lit(1) for name in ("row", "shard", "bucket", "words", "hash", "record", "is_target", "band", "digest")})


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


OPERATORS = {
    "contamination": lambda s, d: decontaminate.find_contaminated(d, s.createDataFrame(
        [(1, "a b c"), (1, None), (None, "twice")], "item_id int, text string")),
    "tokens": lambda s, d: count_tokens(d, tokenizer_file("piece_bpe_32k.model")),
    "language": lambda s, d: lm_score.score_by_target(d, d.filter("doc_id < 6")),
    "quality": lambda s, d: quality.score_quality(d, d.select("doc_id", (F.col("doc_id") % 2).alias("quality"))),
    "near": lambda s, d: near_dedup.near_dedup(d),
    "exact": lambda s, d: exact_dedup.exact_dedup(d),
    "lines": lambda s, d: line_dedup.remove_repeated_lines(d),
    "shards": lambda s, d: shards.assign_shards(d, 3),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_row_of_odd_and_empty_tables(spark, odd, name):
    found = [r.doc_id for r in OPERATORS[name](spark, odd).collect()]
    assert collections.Counter(found) == collections.Counter(r.doc_id for r in odd.collect())
    assert OPERATORS[name](spark, odd.limit(0)).collect() == []


def test_contamination_equals_brute_force(spark):
    passage, short, medium = prose(2, 40), ["heath3", "isle9"], prose(3, 10)
    items = [("i1", " ".join(passage)), ("i2", " ".join(short)), ("i3", "; ".join(medium).upper().replace("É", "é")), ("i4", "")]
    texts = [" ".join(prose(10 + i, i) + passage[i:i + 9 + i % 9] + prose(50 + i, 5 * i)) for i in range(30)]
    texts += [" ".join(prose(5, 9) + short + medium), " ".join(passage * 3), "", None, " ".join(medium)]
    got = {r.doc_id: r for r in decontaminate.find_contaminated(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"),
        spark.createDataFrame(items, "item_id string, text string")).collect()}
    for doc, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, wanted in items:
            wanted = words(wanted)
            size = min(13, len(wanted))
            windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item)
        row = got[doc]
        assert (row.n_words, row.n_hit, row.n_items) == (len(own), len(hit), len(found))
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(own))


def test_token_counts_equal_the_tokenizer(spark, small):
    import pyarrow as pa
    import sentencepiece
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    rng = random.Random(4)
    texts += ["".join(rng.choices(" \n▁abtheén日😀\t'.<s>", k=rng.randrange(3000))) for _ in range(40)] + ["", None, "a" * 9000]
    wanted = [len(model.encode(t or "")) for t in texts]
    assert TokenTransducer(path).count(pa.array(texts)).tolist() == wanted
    assert TokenTransducer(path, table_bytes=1 << 20).count(pa.array(texts)).tolist() == wanted  # starts anew at times


def test_packed_pieces_round_trip(spark, odd):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    source = odd.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    rows = packing.pack_documents(source, tokenizer_file("byte_bpe_50k.tiktoken"), length=64).collect()
    ids = {r.doc_id: plain.encode(r.text or "", add_special_tokens=False).ids + [0] for r in source.collect()}
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, found in pieces.items():
        found.sort()
        assert sum(length for _, _, length in found) == len(ids[doc])
        assert all(length == 64 for _, _, length in found[1:])
    for found in sequences.values():
        found.sort()
        assert [o for o, _ in found] == [sum(n for _, n in found[:i]) for i in range(len(found))]
        assert sum(n for _, n in found) <= 64


def test_best_fit_takes_the_fullest_sequence_and_closes_the_fullest():
    bins = packing.BestFit(10, most_open=2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    bins = packing.BestFit(10, most_open=2)
    assert [bins.place(n)[0] for n in (6, 7, 8, 2, 3)] == [0, 1, 2, 1, 0]  # 8 opened a third and closed at once


def test_language_score_prefers_texts_like_the_target(spark):
    rows = [(i, " ".join(prose(i, 80) if i % 2 else [w[::-1] for w in prose(i, 80)])) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    scores = {r.doc_id: r.score for r in lm_score.score_by_target(docs, docs.filter("doc_id % 2 = 1 AND doc_id < 60")).collect()}
    assert max(scores[i] for i in range(61, 80, 2)) < min(scores[i] for i in range(60, 80, 2))


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.score_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    held = scored.filter("held_out").join(labels, "doc_id").select((F.col("predicted") == F.col("quality")).cast("int").alias("right"))
    assert held.agg(F.avg("right")).first()[0] > 0.95


def test_near_copies_equal_brute_force(spark):
    rng, texts = random.Random(8), []
    for group in range(12):
        base = prose(100 + group, 60 + 20 * group)
        for _ in range(6):
            changed = list(base)
            for _ in range(rng.choice([0, 1, 2, 12])):
                changed[rng.randrange(len(changed))] = "other"
            texts.append(" ".join(changed))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(words, texts)]
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                old, new = max(parent[i], parent[j]), min(parent[i], parent[j])
                parent = [new if p == old else p for p in parent]
    rows = near_dedup.near_dedup(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(parent))


def test_near_copies_are_read_from_files(spark, capsys):
    """Rows held by checkpoints keep every plan that made them in the driver's memory."""
    text = " ".join(prose(3, 80))
    near_dedup.near_dedup(spark.createDataFrame([(1, text), (2, text), (3, "another one")], "doc_id int, text string")) \
        .select("class_id").explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and plan.count("ExistingRDD") == 1, plan  # the documents themselves


def classes_by_brute_force(texts: list[str], threshold: float = 0.8) -> dict[int, int]:
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(words, texts)]
    found = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if found[i] != found[j] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                old, new = max(found[i], found[j]), min(found[i], found[j])
                found = [new if c == old else c for c in found]
    return dict(enumerate(found))


def filled_template(seed: int, n: int, changes: tuple[int, int]) -> list[str]:
    """Texts that differ from one template in single words, each at places of its own."""
    rng, template, texts = random.Random(seed), prose(seed, 400), []
    for i in range(n):
        changed = list(template)
        for place in rng.sample(range(80), rng.randint(*changes)):
            changed[place * 5] = f"new{i}x{place}"
        texts.append(" ".join(changed))
    return texts


def test_links_around_the_threshold_are_all_found(spark):
    """Most pairs of these texts lie just below the threshold, so many likely links prove wrong."""
    texts = filled_template(31, 300, (5, 6))
    rows = near_dedup.near_dedup(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == classes_by_brute_force(texts)


def test_large_buckets_lose_no_copy_of_a_common_source(spark, monkeypatch):
    """Copies that are near their source but not near each other, in buckets far larger than a part."""
    monkeypatch.setattr(near_dedup, "RUN", 16)
    rng, source, texts = random.Random(9), prose(200, 300), []
    for i in range(250):
        changed = list(source)
        for k in range(6 if i else 0):  # 266 of 326 shingles in common with the source
            changed[rng.randrange(36) * 8 + k % 5] = f"new{i}x{k}"
        texts.append(" ".join(changed))
    alone = [(1000 + i, " ".join(prose(900 + i, 100))) for i in range(40)]
    docs = spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)] + alone, "doc_id int, text string")
    rows = {r.doc_id: r.class_id for r in near_dedup.near_dedup(docs).collect()}
    assert rows == {i + 1: 1 for i in range(250)} | {i: i for i, _ in alone}


def test_members_of_large_buckets_meet_beyond_their_neighbours(spark, monkeypatch):
    """Each outer text is near one close copy only, whose own neighbours are too far from it."""
    monkeypatch.setattr(near_dedup, "RUN", 32)
    rng, source, texts = random.Random(17), prose(300, 400), []
    for i in range(400):
        changed = list(source)
        for place in rng.sample(range(80), 2):
            changed[place * 5] = f"copy{i}x{place}"
        texts.append(" ".join(changed))
    for i in range(100):
        changed = texts[i].split()
        for place in rng.sample([p for p in range(80) if not changed[p * 5].startswith("copy")], 8):
            changed[place * 5] = f"outer{i}x{place}"
        texts.append(" ".join(changed))
    rows = near_dedup.near_dedup(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == classes_by_brute_force(texts)


def test_darts_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    items, a = rng.integers(0, 2**63, 60, dtype=np.uint64), rng.uniform(0.2, 4, 60)
    b = a * rng.uniform(0.5, 1.5, 60)
    one, two = near_dedup.throw_darts(np.r_[items, items], np.repeat([0, 1], 60), 2, 4096, np.r_[a, b])
    assert abs((one == two).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text).cast("string")])
def test_exact_copies_even_if_digests_collide(spark, digest):
    texts = ["a b", "a\n\tb", "c d", None, "", "a b ", "c d", "e f"]
    rows = exact_dedup.exact_dedup(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == {
        0: (0, 2, True), 1: (0, 2, False), 2: (2, 2, True), 3: (3, 2, True), 4: (3, 2, False), 5: (5, 1, True),
        6: (2, 2, False), 7: (7, 1, True)}


def test_repeated_passages_go_and_the_rest_stays(spark):
    passage = " ".join(prose(70, 60))
    own = [f"own {' '.join(prose(i, 6))}\nline {i}" for i in range(4)]
    texts = [f"{o}\n{passage}\n{o} end" for o in own] + ["short\nshort"]
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert rows[0].text == texts[0] and rows[4].text == texts[4]
    for i in (1, 2, 3):
        assert rows[i].text == f"{own[i]}\n{own[i]} end" and rows[i].n_removed == 1


def test_repeated_passages_of_short_lines_go_whole(spark):
    """Wherever the passage begins, and whatever stands around it."""
    passage = [" ".join(prose(400 + i, n)) for i, n in enumerate([4, 9, 70, 3, 8, 5, 12, 2, 9, 7])]
    short = [" ".join(prose(500 + i, 9)) for i in range(6)]
    own = [[" ".join(prose(600 + 9 * i + k, 5 + k)) for k in range(4)] for i in range(12)]
    texts = ["\n".join(o[:i % 4] + (short if i % 2 else passage) + o[i % 4:]) for i, o in enumerate(own)] + ["\n".join(["again and again"] * 40)]
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert [rows[i].text for i in (0, 1)] == texts[:2]
    assert [rows[i].text for i in range(2, 12)] == ["\n".join(o) for o in own[2:]]
    assert rows[12].text == "\n".join(["again and again"] * 17)


def test_shards_hold_each_record_once_and_grow_by_taking_only(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(3000)], "doc_id int, text string")
    assigned = shards.assign_shards(docs, 7)
    assert dict(assigned.dtypes)["slot"] == "bigint"  # a shard may hold more rows than an int counts
    rows = assigned.collect()
    places = collections.defaultdict(list)
    for r in rows:
        places[r.shard].append((r.slot, r.doc_id))
        assert r.grown_shard in (r.shard, 7)
    assert all(sorted(s for s, _ in p) == list(range(len(p))) for p in places.values()) and len(places) == 7
    small_buckets = shards.shuffle_records(docs, 7, bucket_bytes=500).select("shard", "slot").distinct()
    assert small_buckets.count() == 3000
    order = [d for _, d in sorted(places[0])]
    assert order != sorted(order) and rows != sorted(rows)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, small):
    import corpus_pipeline
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumn("band", F.lit(1))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
    assert corpus_pipeline.run(spark, small).select("doc_id").distinct().count() > 100
