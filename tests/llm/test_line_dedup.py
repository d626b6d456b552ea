"""Repeated passages against a brute-force version. All texts are made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np

from ratewise.llm import line_dedup


def plain_removal(texts: list[str]) -> list[str]:
    """Every run of lines with 50 words, from a line with words to another: all but the first of equal ones go."""
    seen, out = {}, []
    for doc, text in enumerate(texts):
        lines = text.split("\n")
        counts = [len(line.split()) for line in lines]
        runs = []
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if counts[a] and counts[b - 1] and sum(counts[a:b]) >= 50:
                    if sum(counts[a:b - 1]) < 50 or sum(counts[a + 1:b]) < 50:
                        runs.append((a, b))
                    else:
                        break
        gone = set()
        for a, b in runs:
            first = seen.setdefault("\n".join(lines[a:b]), (doc, a, b))
            if first[0] != doc or a >= first[2]:
                gone |= set(range(a, b))
        out.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return out


def texts_with_shared_passages(n: int) -> list[str]:
    rng = random.Random(12)
    words = [f"w{i}" for i in range(400)]

    def lines(n: int, longest: int) -> list[str]:
        return [" ".join(rng.choices(words, k=rng.randint(0, longest))) for _ in range(n)]

    shared = [lines(rng.randint(2, 25), rng.choice([6, 20, 70])) for _ in range(12)]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(1, 3)):
            passage = rng.choice(shared)
            begin = rng.randrange(3)
            parts += lines(rng.randint(0, 6), 12) + passage[begin:len(passage) - rng.randrange(3)] + [""] * rng.randrange(3)
        texts.append("\n".join(parts))
    return texts


def test_passages_at_any_place_equal_brute_force(spark):
    texts = texts_with_shared_passages(90)
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(plain_removal(texts)))
    assert sum(r.n_removed > 0 for r in rows) > 30


def test_passages_are_compared_byte_by_byte(spark):
    """A digest with four values takes most passages for repeated; only those with equal lines go."""
    texts = texts_with_shared_passages(40)
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"),
                                            lambda data: bytes(15) + bytes([sum(data) % 4])).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(plain_removal(texts)))


def test_rolling_hashes_depend_on_their_stretch_only():
    values = np.random.default_rng(1).integers(0, 2**32, 50)
    moved = line_dedup.rolling_hashes(np.r_[values[:7], values], np.arange(57) + 5)
    assert (moved[7:] == line_dedup.rolling_hashes(values, np.arange(50) + 5)).all() and len(set(moved[7:])) == 50


def test_a_megabyte_of_blank_lines_is_no_work():
    data = np.frombuffer(b"\n" * 1_000_000 + b"word " * 60, np.uint8)
    start = time.process_time()
    lines = line_dedup.Lines(data)
    assert [x.tolist() for x in lines.chunks()] == [[0], [1]] and len(lines.digests(*lines.windows())) == 1
    assert time.process_time() - start < 1


def test_boundaries_do_not_shift():
    """Lines before a passage move none of the chunks inside it."""
    rng = random.Random(2)
    passage = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(200)]

    def found(before: int) -> set[bytes]:
        lines = line_dedup.Lines(np.frombuffer("\n".join(["other words"] * before + passage).encode(), np.uint8))
        return set(lines.digests(*lines.chunks()))

    assert len(found(0) & found(7)) >= len(found(0)) - 3
