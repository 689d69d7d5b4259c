"""Periodic runs equal those found by comparing every word with every later one."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from rentlake.llm.periodic_runs import find_runs, periodic_runs, run_digests


def compared(words: list, min_words: int = 24) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run, length = words[start : end + q], end + q - start
            smallest = not any(run[p:] == run[:-p] for p in range(1, q))
            if end > start and length >= max(min_words, 3 * q) and smallest:
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_sequence(rng: random.Random) -> list[int]:
    """Blocks repeated within blocks, cut off anywhere: runs that touch, overlap and nest."""
    words: list[int] = []
    for _ in range(rng.randint(1, 4)):
        block = [rng.randint(0, rng.choice([1, 2, 5, 50])) for _ in range(rng.randint(1, rng.choice([3, 10, 40])))]
        if rng.random() < 0.3:
            block = block * rng.randint(1, 3) + block[: rng.randint(0, len(block))]
        words += block * rng.randint(1, rng.choice([1, 4, 9])) + block[: rng.randint(0, len(block))]
    return words[:400]


def test_equals_comparing_all_words():
    rng = random.Random(5)
    for _ in range(400):
        words = made_up_sequence(rng)
        assert find_runs(np.array(words)) == compared(words), words
        assert find_runs(np.array(words), min_words=9) == compared(words, 9), words


def test_odd_rows(spark):
    # Made-up texts: missing, blank, just long enough, just too short, and one very long repeat.
    texts = [
        None, "", " \n ", " ".join(["go"] * 24), " ".join(["go"] * 23), "start " + "la di da\t" * 40_000 + "end",
        " ".join(str(k % 8) for k in range(24)), "É é " * 12 + "x", "É é " * 12 + "x",
    ]
    rows = [(k, text, "another meaning") for k, text in enumerate(texts)] + [(None, "a b " * 20, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs(docs.repartition(3))
    assert found.count() == len(rows)
    by_id = {row.doc_id: row for row in found.collect()}
    digests = {row.doc_id: row for row in run_digests(found).collect()}
    for doc_id, text, _ in rows:
        words = (text or "").split()
        if len(words) > 1000:
            assert [tuple(run) for run in by_id[doc_id].runs] == [(1, 120_000, 3)]
            assert by_id[doc_id].collapsed == "start la di da end"
            continue
        runs, kept = compared(words), [True] * len(words)
        for start, length, period in runs:
            kept[start + period : start + length] = [False] * (length - period)
        assert [tuple(run) for run in by_id[doc_id].runs] == runs
        assert by_id[doc_id].collapsed == " ".join(w for w, k in zip(words, kept, strict=True) if k)
        assert digests[doc_id].n_runs == len(runs)
        assert digests[doc_id].runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert digests[doc_id].exponent_milli == (max(1000 * n // q for _, n, q in runs) if runs else None)
    assert periodic_runs(docs.where(F.lit(False))).count() == 0
