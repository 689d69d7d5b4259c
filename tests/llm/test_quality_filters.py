"""Quality scores on held-out documents, and the quality rules against plain counting."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlake.llm.quality_model import FEATURES, FlatTrees, document_quality, keep_good_documents, score_quality
from rentlake.llm.quality_rules import apply_rules, clean_documents


def test_flat_trees_follow_their_splits():
    stump = [(1, 0.5, 1, 2, 0.0), (0, 0.0, 1, 1, -1.0), (0, 0.0, 2, 2, 2.0)]
    scores = FlatTrees([stump, [(0, 0.0, 0, 0, 1.0)]], [1.0, 0.5]).scores(np.array([[9, 0.5], [0, 0.6]]))
    assert scores == pytest.approx([1 / (1 + np.exp(1)), 1 / (1 + np.exp(-5))])


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality in (0, 1)").select("doc_id", "quality")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").select("score", "quality").collect()
    good, bad = ([row.score for row in rows if row.quality == label] for label in (1, 0))
    assert good and bad
    ranked = sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)
    assert ranked > 0.9


def test_scores_of_odd_rows(spark):
    # Made-up examples: words against runs of symbols.
    rows = [(k, "plain words in a row " * 9 if k % 2 else "## || $$ !! " * 9, "x") for k in range(60)]
    rows += [(100, None, None), (101, "", "x"), (None, "some words", "x"), (101, "", "x"), (102, "long text " * 200_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.range(60).selectExpr("id AS doc_id", "int(id % 2) AS quality")
    found = score_quality(docs, labels).collect()
    assert len(found) == len(rows)
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in found)
    assert all(row.predicted == row.doc_id % 2 for row in found if row.doc_id is not None and row.doc_id < 60)
    assert keep_good_documents(docs, labels).columns == docs.columns
    assert {row.score for row in score_quality(docs, labels.where("false")).collect()} == {0.5}
    assert score_quality(docs.where("false"), labels).count() == 0
    assert len(FEATURES) == len(set(FEATURES))


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(windows)
    repeated = {k + i for k, window in enumerate(windows) if often[window] > 1 for i in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    symbols = sum((text or "").count(mark) for mark in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_counting(spark):
    rng = random.Random(9)
    # Made-up texts: few distinct words, so that windows and lines repeat; white space and marks of all kinds.
    texts = [None, "", " \n\t", "a", "a b", "a a a a", "é é é é\n\né é\n", "x\x1cy \x0b z", "<a> | #\r\n<a> | #\r\n<a> | #\n"]
    texts += ["".join(rng.choice(["a", "b", "ñ", "#"]) + rng.choice([" ", " ", "\n", "  "]) for _ in range(rng.randrange(90))) for _ in range(60)]
    docs = spark.createDataFrame([(k, text, None) for k, text in enumerate(texts)], "doc_id long, text string, source string")
    for row in apply_rules(docs).collect():
        counts = plain_counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])


def test_boilerplate_goes_and_copies_stay(spark):
    rng = random.Random(3)

    def prose(n: int) -> str:
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    notice = prose(60)  # a made-up notice under every page of one host
    rows = [(k, f"{prose(80)}\n{notice.upper() if k % 2 else notice}", "a") for k in range(30)]
    rows += [(100, f"{prose(9)}\n{notice}", "a"), (101, f"{prose(9)}\n{notice}", "b")]
    copied = prose(90)
    rows += [(200 + k, copied, "a") for k in range(40)] + [(300, None, "a"), (300, "", None), (None, prose(70), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_words", F.lit("x")).repartition(4)
    kept = {row.doc_id: row.text for row in clean_documents(docs).collect()}
    assert set(kept) == {*range(30), 101, *range(200, 240), None}
    assert all(kept[k] == rows[k][1].split("\n")[0] for k in range(30))
    assert kept[101].endswith(notice) and kept[200] == copied
    assert clean_documents(docs).columns == docs.columns
    assert apply_rules(docs.where("false")).count() == 0


def test_pages_of_mostly_shared_lines_are_rejected(spark):
    rng = random.Random(6)

    def prose(n: int) -> str:
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    # Made-up hosts: 2 to 10 lines with five sixths of the words stand on every page.
    shared = {n: [prose(100 // n) for _ in range(n)] for n in (2, 4, 10)}
    rows = [(1000 * n + k, "\n".join([prose(20), *lines]), f"host{n}") for n, lines in shared.items() for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = apply_rules(docs).collect()
    assert len(found) == len(rows)
    assert all(not row.kept and not row.base_failed and len(row.removed) == row.doc_id // 1000 for row in found)


def test_copies_of_a_page_do_not_hide_its_footer(spark):
    rng = random.Random(8)

    def prose(n: int) -> str:
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    footer, copied = prose(15), prose(80)  # a made-up footer under different pages and many copies of one more
    rows = [(k, f"{prose(80)}\n{footer}", "a") for k in range(12)] + [(100 + k, f"{copied} {k}\n{footer}", "a") for k in range(40)]
    found = apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == len(rows)
    assert all(row.kept and row.removed == [1] for row in found)


def test_templates_are_told_from_edited_copies(spark):
    rng = random.Random(11)

    def prose(n: int) -> str:
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    def edited(lines: list[str]) -> str:
        words = [line.split() for line in lines]
        for _ in range(2):
            rng.choice(words)[rng.randrange(9)] = prose(1)
        return "\n".join(map(" ".join, words))

    # Made-up hosts: pages of which 92% and 96% are one template, and copies of a page with two words changed in each.
    templates = {host: [prose(n) for _ in range(10)] for host, n in (("92", 23), ("96", 24))}
    own = {"92": 20, "96": 10}
    rows = [(int(host) * 100 + k, "\n".join([*lines[:4], prose(own[host]), *lines[4:]]), host) for host, lines in templates.items() for k in range(30)]
    page = [prose(12) for _ in range(12)]
    rows += [(k, edited(page), "copies") for k in range(40)] + [(100 + k, f"{prose(4)}\n" + "\n".join(page), "dated") for k in range(40)]
    found = apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)).collect()
    assert len(found) == len(rows)
    assert {row.doc_id for row in found if row.kept} == {k for k, _, host in rows if host in ("copies", "dated")}
