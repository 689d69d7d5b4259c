"""Scores equal a plain dictionary version of the same model."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlake.llm import language_model
from rentlake.llm.language_model import discounts, score_texts, train_model
from rentlake.session import scratch_path


class PlainModel:
    def __init__(self, texts: list[str], order: int):
        self.order, self.levels = order, []
        counts = Counter(g for text in texts for g in self.ngrams(text, order))
        self.words = Counter(w for text in texts for w in [*text.lower().split(), "</s>"])
        for _ in range(order):
            seen = Counter(min(c, 5) for c in counts.values())
            taken = discounts(*(seen[k] for k in range(1, 5)))
            total, freed = Counter(), Counter()
            for gram, count in counts.items():
                total[gram[:-1]] += count
                freed[gram[:-1]] += taken[min(count, 3)]
            self.levels.insert(0, (counts, taken, total, freed))
            counts = Counter(gram[1:] for gram in counts)

    def ngrams(self, text: str, order: int) -> list[tuple[str, ...]]:
        words = ["<s>"] * (self.order - 1) + text.lower().split() + ["</s>"]
        return [tuple(words[k - order + 1 : k + 1]) for k in range(self.order - 1, len(words))]

    def score(self, text: str) -> float:
        found = 0.0
        for gram in self.ngrams(text, self.order):
            chance = 1 / (len(self.words) + 1)
            for n, (counts, taken, total, freed) in enumerate(self.levels, 1):
                own = gram[-n:]
                if total[own[:-1]]:
                    chance = (counts[own] - taken[min(counts[own], 3)] + freed[own[:-1]] * chance) / total[own[:-1]]
            found += math.log10(chance)
        return found


# Made-up texts with repeated rows, missing text, odd white space and words never seen in training.
TRAIN = [" ".join(f"w{(i * k) % 17}" for i in range(k % 50)) for k in range(200)] + ["The cat\tsat", "the cat sat", "the  CAT ran\n", None, ""]
TEXTS = ["the cat sat", "The dog sat on w3 w6", None, "", " \n", "w1 w2 w3 w4 w5 w6 " * 3000, "the cat sat", "ÄÖ ä"]


@pytest.mark.parametrize(("order", "slice_bytes"), [(1, 8_000_000), (2, 500), (3, 2_000)])
def test_equals_dictionary_version(spark, monkeypatch, order, slice_bytes):
    monkeypatch.setattr(language_model, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(language_model, "FLUSH_NGRAMS", 700)
    train = spark.createDataFrame([(text, "another meaning") for text in TRAIN], "text string, level string")
    model = train_model(train.repartition(3), scratch_path(spark, "model"), order)
    docs = spark.createDataFrame([(k, t, 0.0) for k, t in enumerate(TEXTS)], "doc_id long, text string, score double")
    found = {row.doc_id: row for row in score_texts(docs, model).collect()}
    plain = PlainModel([text or "" for text in TRAIN], order)
    n = sum(plain.words.values())
    assert (model.train_tokens, model.vocabulary) == (n, len(plain.words))
    for k, text in enumerate(text or "" for text in TEXTS):
        tokens = [*text.lower().split(), "</s>"]
        assert (found[k].n_tokens, found[k].n_known) == (len(tokens), sum(w in plain.words for w in tokens))
        assert found[k].base_score == pytest.approx(sum(math.log10((plain.words[w] + 1) / (n + len(plain.words) + 1)) for w in tokens))
        assert found[k].score == pytest.approx(plain.score(text))


def test_no_training_rows(spark):
    empty = spark.createDataFrame([], "text string")
    model = train_model(empty, scratch_path(spark, "model"))
    docs = spark.createDataFrame([(1, "any text")], "doc_id long, text string")
    assert (model.train_tokens, model.vocabulary) == (0, 0)
    assert score_texts(docs, model).select("n_known", "score").first() == (0, 0.0)
    assert score_texts(docs.where(F.lit(False)), model).count() == 0


def test_contexts_are_looked_up_with_the_ngrams():
    lengths = []

    def find(length, keys):
        lengths.append(length)
        return np.ones((len(keys), 6), np.uint64)

    model = language_model.LanguageModel("", 3, None, 0, ((0.0, 0.5, 1.0, 1.5),) * 3, (1,) * 6)
    sequence = np.array([0, 0, 5, 6, 1], np.uint64)  # two begin marks, two words, an end mark
    chance, _ = language_model._probabilities(model, find, sequence, np.array([2, 3, 4]))
    assert len(chance) == 3 and lengths == [1, 2, 3]


def test_followers_of_a_context_share_a_slice_unless_it_is_very_frequent():
    followers = np.arange(2, 502, dtype=np.uint64)
    slices = [
        len(set(language_model._slices(language_model.placed_keys([np.full(500, w, np.uint64), np.full(500, 9, np.uint64), followers], 500), 7)))
        for w in (5000, 5)
    ]
    assert slices[0] == 1 and slices[1] > 100


def test_repeated_ngrams_are_looked_up_once_in_file_order():
    asked = []

    def find(length, keys):
        asked.append(keys)
        return np.ones((len(keys), 6), np.uint64)

    model = language_model.LanguageModel("", 3, None, 5, ((0.0, 0.5, 1.0, 1.5),) * 3, (1,) * 6)
    sequence = np.array([0, 0, *[5, 6, 7] * 100, 1], np.uint64)
    language_model._probabilities(model, find, sequence, np.arange(2, len(sequence)))
    assert [len(keys) for keys in asked] == [5, 6, 6]
    for keys in asked:
        places = language_model._slices(keys, 5) << np.uint64(44) | keys & np.uint64((1 << 44) - 1)
        assert (places[1:] > places[:-1]).all()
