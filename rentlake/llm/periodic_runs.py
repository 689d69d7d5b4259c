"""Stretches of a text that repeat one sequence of words over and over.

A run is a longest stretch of words in which words one period apart are equal,
with at least MIN_REPEATS periods and MIN_WORDS words.  Runs are found by seed
and extend: a run of period q matches itself q words later, over a guaranteed
number of words, so the index holds grams of that length.  Each gram is paired
with its next occurrence in the same document only.  A gram at least as long
as the period cannot recur earlier than one period on, so these pairs miss no
run, and a text of one repeated word has as many pairs as words, not its
square.  Longer periods are found with grams of doubled length.  A seed is
extended to both sides word by word; what its lag has covered so far
suppresses the seeds inside.

Every document is handled where it is read: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm.batches import by_bytes
from rentlake.llm.words import hash_words, mix, split_words, window_hashes

MIN_WORDS, MIN_REPEATS = 24, 3
RUN = "struct<start: long, length: long, period: long>"
FOUND = f"doc_id long, runs array<{RUN}>, strongest {RUN}, collapsed string"
_RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def guaranteed_overlap(min_words: int, min_repeats: int) -> int:
    """The least number of words over which any run matches itself one period later."""
    return min(max(min_words - q, (min_repeats - 1) * q) for q in range(1, min_words + 1))


def _equal_ahead(one: np.ndarray, other: np.ndarray) -> int:
    """Number of leading places at which both arrays agree."""
    most, done, step = min(len(one), len(other)), 0, 64
    while done < most:
        end = min(done + step, most)
        apart = np.flatnonzero(one[done:end] != other[done:end])
        if len(apart):
            return done + int(apart[0])
        done, step = end, 2 * step
    return most


def _next_occurrences(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose gram occurs again, ascending, and how far on it next does."""
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    places, lags = order[:-1][same], (order[1:] - order[:-1])[same]
    ascending = np.argsort(places)
    return places[ascending], lags[ascending]


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """All runs of a sequence of word numbers as (start, length, period), by start, then period."""
    if min_repeats < 3:
        raise ValueError("a run needs at least three periods")
    runs, shortest, size = [], 1, guaranteed_overlap(min_words, min_repeats)
    grams = window_hashes(np.array([0, len(words)]), mix(words.astype(np.uint64) + np.uint64(1)), size)[1]
    while size < len(words):
        places, lags = _next_occurrences(grams)
        if not len(places):
            break
        fitting = (lags >= shortest) & (lags <= size)
        by_lag = np.argsort(lags[fitting], kind="stable")  # places stay ascending
        places, lags = places[fitting][by_lag], lags[fitting][by_lag]
        for lag, first, seeds_of_lag in zip(*np.unique(lags, return_index=True, return_counts=True), strict=True):
            lag, seeds, k = int(lag), places[first : first + seeds_of_lag], 0
            while k < len(seeds):
                seed = int(seeds[k])
                start = seed - _equal_ahead(words[:seed][::-1], words[: seed + lag][::-1])
                covered = seed + _equal_ahead(words[seed:], words[seed + lag :])
                if covered + lag - start >= max(min_words, min_repeats * lag):
                    runs.append((start, covered + lag - start, lag))
                k = max(k + 1, int(np.searchsorted(seeds, covered)))
        grams = mix(grams[:-size] * np.uint64(0x9E3779B97F4A7C15) + grams[size:])
        shortest, size = size + 1, 2 * size
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _repetitive(offsets: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """Texts in which some gram of ``size`` words occurs twice."""
    gram_offsets, grams = window_hashes(offsets, hashes, size)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(gram_offsets))
    order = np.argsort(mix(grams + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    again = (grams[order[1:]] == grams[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    return np.unique(text[order[1:]][again])


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Runs of every whole text of ``docs`` and the text without their repeats.

    Returns for each row ``doc_id``, ``runs`` (by start, then period; words
    count from 0), ``strongest`` (the run with the most periods; ties go to
    the earlier start, then the shorter period; NULL without runs) and
    ``collapsed``: the words joined by one space, each run cut down to its
    first period.  NULL and empty texts have no runs and collapse to an empty
    text.  Repeated rows are handled each; other columns are ignored.
    """
    size = guaranteed_overlap(min_words, min_repeats)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            offsets, words = split_words(batch.column("text"))
            numbers = words.dictionary_encode().indices.to_numpy()
            found: list[list[dict[str, int]]] = [[] for _ in range(batch.num_rows)]
            strongest: list[dict[str, int] | None] = [None] * batch.num_rows
            kept = np.ones(len(words), bool)
            for text in _repetitive(offsets, hash_words(words), size).tolist():
                begin, end = offsets[text], offsets[text + 1]
                runs = find_runs(numbers[begin:end], min_words, min_repeats)
                for start, length, period in runs:
                    kept[begin + start + period : begin + start + length] = False
                found[text] = [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs]
                if runs:  # sorted by start, then period; max keeps the first of equals
                    strongest[text] = max(found[text], key=lambda run: Fraction(run["length"], run["period"]))
            ends = np.concatenate(([0], np.cumsum(kept)))[offsets]
            left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept)))
            arrays = [batch.column("doc_id"), pa.array(found, pa.list_(_RUN_TYPE)), pa.array(strongest, _RUN_TYPE), pc.binary_join(left, " ")]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "runs", "strongest", "collapsed"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(search, FOUND)


def run_digests(found: DataFrame) -> DataFrame:
    """One row of plain columns per row of ``periodic_runs``: the number of runs,
    the strongest one, and digests of all runs and of the collapsed text."""
    line = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
