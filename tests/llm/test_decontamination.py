"""Benchmark leaks: the index against plain scoring, and leaks planted in documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rentlake.llm import decontamination
from rentlake.llm.decontamination import BenchmarkIndex, ItemStatistics, find_leaks, without_leaks


def sentences(rng, n):
    words = [f"w{rng.randrange(300)}" for _ in range(n)]
    return " ".join(word + ("." if k % 11 == 10 else "") for k, word in enumerate(words)) + "."


@pytest.mark.parametrize("threshold", [0.15, 0.5])
def test_wand_finds_what_plain_scoring_finds(monkeypatch, threshold):
    monkeypatch.setattr(decontamination, "POSTINGS_A_BLOCK", 3)
    rng = random.Random(2)
    items = [(k, sentences(rng, rng.randrange(3, 60))) for k in range(200)]
    terms = [text.replace(".", "").split() for _, text in items]
    frequency = Counter(term for own in terms for term in set(own))
    index = BenchmarkIndex(items, ItemStatistics(200, sum(map(len, terms)) / 200, max(map(len, terms)), frequency))
    for _ in range(60):
        query = sorted(rng.sample(range(len(index.terms)), rng.randrange(1, 90)))
        plain = {}
        for term in query:
            for item, weight in zip(index.postings[term].items, index.postings[term].weights, strict=True):
                plain[item] = plain.get(item, 0) + weight
        expected = {item: score for item, score in plain.items() if score >= threshold}
        assert dict(index.above(query, threshold)) == pytest.approx(expected)


def test_planted_leaks_are_found_and_clean_documents_stay(spark):
    rng = random.Random(4)
    items = [(k, sentences(rng, rng.randrange(12, 50))) for k in range(30)]
    clean = [sentences(rng, rng.choice([5, 90, 900])) for _ in range(40)]
    rows = [(k, text) for k, text in enumerate(clean)] + [(100, None), (101, ""), (102, "?!")]
    planted = [(200 + k, f"{clean[k]} {text.upper()}\n{clean[k + 1]}") for k, (_, text) in enumerate(items)]
    docs = spark.createDataFrame([*rows, *planted, planted[0]], "doc_id long, text string").selectExpr("*", "1 AS item_id")
    benchmark = spark.createDataFrame([*items, items[0], (99, None), (98, ""), (None, "x")], "item_id long, text string")
    for items_a_pass in (50_000, 10):
        found = find_leaks(docs, benchmark, items_a_pass=items_a_pass).collect()
        assert sorted((row.doc_id, row.item_id) for row in found) == sorted([(200, 0), *((200 + k, k) for k in range(30))])
    assert sorted(row.doc_id for row in without_leaks(docs, benchmark).collect()) == [row[0] for row in rows]
    assert find_leaks(docs, benchmark.where("false")).count() == 0
    assert find_leaks(docs.where("false"), benchmark).count() == 0


def test_a_long_item_does_not_widen_the_search_for_short_ones(spark):
    rng = random.Random(7)
    short, long = "a1 a2 a3 a4 a5 a6 a7 a8 a9. b1 b2 b3 b4 b5.", sentences(rng, 2000)
    terms = short.replace(".", "").split()
    # Made-up documents: the short item's word pairs far apart, the item as it is, and the long item.
    scattered = " ".join(f"{one} {two} {sentences(rng, 100)}" for one, two in zip(terms, terms[1:], strict=False))
    whole = f"{sentences(rng, 700)} {short} {sentences(rng, 700)}"
    docs = spark.createDataFrame([(1, scattered), (2, whole), (3, f"{sentences(rng, 900)} {long}")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, short), (2, long)], "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in find_leaks(docs, benchmark).collect()}
    assert (1, 1) not in found and {(2, 1), (3, 2)} <= found


def test_splitting_the_benchmark_changes_nothing(spark):
    rng = random.Random(12)
    items = [(k, sentences(rng, rng.randrange(5, 80))) for k in range(60)]
    # Made-up documents that repeat items with a growing share of changed words: some just miss the threshold.
    texts = []
    for k, text in items:
        words = text.split()
        for place in rng.sample(range(len(words)), len(words) * k // 100):
            words[place] = f"x{rng.randrange(99)}"
        texts.append((k, f"{sentences(rng, 40)} {' '.join(words)} {sentences(rng, 300)}"))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = [{(row.doc_id, row.item_id): row.score for row in find_leaks(docs, benchmark, items_a_pass=n).collect()} for n in (60, 10)]
    assert 20 < len(found[0]) < 60
    assert found[0] == pytest.approx(found[1])
