"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from rentlake.llm import jaccard_join
from rentlake.operators import graph
from rentlake.operators.graph import edge_components
from rentlake.session import stored


def brute_force(rows, words, percent):
    """(n_shingles, component) of each row, from all pairs of sets."""
    sets = []
    for _, text in rows:
        found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        windows = [tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))] if found else []
        sets.append(set(windows))
    label = {k: k for k in range(len(rows))}

    def root(k):
        while label[k] != k:
            k = label[k]
        return k

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                label[max(a, b, key=lambda k: rows[k][0])] = min(a, b, key=lambda k: rows[k][0])
    return {row[0]: (len(sets[k]), rows[root(k)][0]) for k, row in enumerate(rows)}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: families of near copies edited more and more, exact copies, short and empty ones."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    shared = [rng.choice(vocabulary) for _ in range(60)]
    texts = [None, "", "  ", "one", "One", "one two", "one two three four", "ONE two three four"]
    for family in range(6):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([40, 120, 700]))] + shared * (family % 2)
        for copy in range(25):
            words = list(base)
            for _ in range(rng.randrange(1 + copy * len(base) // 500 + 1)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        texts += texts[-3:]
    texts += [" ".join(rng.choice(vocabulary) for _ in range(50)) for _ in range(40)]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize(("words", "percent", "block"), [(4, 85, 2048), (5, 80, 8)])
def test_groups_match_all_pairs(spark, rows, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int").repartition(5)
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in jaccard_join.near_duplicates(docs, words, percent).collect()}
    assert found == brute_force(rows, words, percent)


def test_near_copies_are_not_compared_in_every_block_they_share(spark, monkeypatch):
    """Made-up near copies, each with one word of its own, share some 40 blocks."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(10_000)}" for _ in range(200)]
    texts = [" ".join([*base[: k % 200], f"own{k}", *base[k % 200 + 1 :]]) for k in range(300)]
    found = []

    def counted(df, purpose):
        rows = stored(df, purpose)
        if purpose == "candidates":
            found.append(rows.count())
        return rows

    monkeypatch.setattr(jaccard_join, "stored", counted)
    groups = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {row.component_id for row in groups.collect()} == {0}
    assert sum(found) <= 20 * len(texts)


def test_two_groups_are_not_compared_member_by_member(spark):
    """Made-up members of one block: two linked groups whose bitmaps are all alike."""
    members = spark.range(200).selectExpr("id AS doc_id", "100 AS n", "unhex(repeat('0f', 32)) AS bits")
    blocks = spark.range(200).selectExpr("7L AS token", "id AS doc_id", "id % 2 AS component", "200L AS size")
    found = jaccard_join.candidate_pairs(blocks, members, 80, 1).collect()
    assert len([row for row in found if row.b is not None]) == 1
    assert [(row.token, row.a) for row in found if row.b is None] == [(7, None)]


def test_odd_rows(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(7, text), (7, text), (None, text), (3, None), (3, None)], "doc_id long, text string")
    found = sorted(jaccard_join.near_duplicates(docs).collect(), key=str)
    assert [tuple(row) for row in found] == [(3, 0, 3), (3, 0, 3), (7, 4, 7), (7, 4, 7), (None, 4, None)]
    assert jaccard_join.keep_one_of_each(docs).count() == 3
    assert jaccard_join.near_duplicates(docs.where("false")).count() == 0


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 600).selectExpr("id AS a", "id - 1 AS b")
    found = edge_components(chain)
    assert found.count() == 599
    assert found.where("component != 0").count() == 0


@pytest.mark.parametrize("joined", [500_000, 50])
def test_components_of_names_and_numbers(spark, monkeypatch, joined):
    monkeypatch.setattr(graph, "JOINED_EDGES", joined)
    edges = spark.range(1, 400).where("id % 100 != 0").selectExpr("id AS a", "id - 1 AS b").repartition(4)
    edges = edges.union(edges)
    found = {row.id: row.component for row in edge_components(edges).collect()}
    assert found == {k: k // 100 * 100 for k in range(400) if k % 100}
    named = edge_components(edges.selectExpr("format_string('%04d', a) AS a", "format_string('%04d', b) AS b")).collect()
    assert {int(row.id): int(row.component) for row in named} == found and len(named) == len(found)


def test_small_graphs_need_no_round(spark, monkeypatch):
    monkeypatch.setattr(graph, "_contract", None)
    assert edge_components(spark.range(1, 600).selectExpr("id AS a", "id - 1 AS b")).count() == 599
