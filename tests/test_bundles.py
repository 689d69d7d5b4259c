"""Amenity bundles against counting every subset of every advert's amenities."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from rentlake.operators.bundles import amenity_bundles


def test_equals_counting_all_subsets(spark):
    rng = random.Random(2)
    # Made-up adverts in several list styles, with repeated items, blanks and missing lists.
    names = ["Pool", "gym", "Air con", "Lift", "garden", "Study", "spa"]
    lists = [[name for k, name in enumerate(names) if rng.random() < 0.6 / (k + 1)] for _ in range(900)]
    texts = [rng.choice([", ".join(own), '["' + '", "'.join(own) + '"]', ",".join([*own, *own]).lower()]) for own in lists]
    rows = [(text,) for text in [*texts, None, "", " , ", "[]"]]
    baskets = [{name.lower() for name in own} for own in lists if own]
    counts = Counter(subset for own in baskets for size in range(1, 8) for subset in combinations(sorted(own), size))
    expected = {}
    for bundle, n in counts.items():
        if len(bundle) > 1 and n >= 10:
            for item in bundle:
                others = tuple(other for other in bundle if other != item)
                confidence = n / counts[others]
                expected[",".join(others), item] = (n, confidence, confidence * len(baskets) / counts[(item,)])
    found = amenity_bundles(spark.createDataFrame(rows, "amenities string")).collect()
    assert {(row.antecedent, row.consequent): tuple(row[2:]) for row in found} == {key: pytest.approx(value) for key, value in expected.items()}
    assert len(found) == len(expected) > 50
