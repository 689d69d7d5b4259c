"""Incremental refresh of the suburb summary after new files arrive.

Only suburbs that received new rows are re-aggregated (from all of their
Silver rows), and only states that contain such a suburb are re-ranked;
every other summary row is carried over unchanged.  The result equals a
full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.operators.gold import rank_suburbs, suburb_aggregates, suburb_rows

KEYS = ("locality", "state")


def _null_safe_semi(left: DataFrame, keys: DataFrame, cols: tuple[str, ...], how: str) -> DataFrame:
    """Semi or anti join on ``cols`` where NULL matches NULL."""
    renamed = keys.select(*[F.col(c).alias(f"_k_{c}") for c in cols])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"_k_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how)


def refresh_touched_states(previous: DataFrame, silver: DataFrame, arrived: DataFrame) -> DataFrame:
    """Summary rows of every state that received new rows, after ``arrived``
    Silver rows were appended.

    ``previous`` is the stored summary before the append and ``silver`` all
    Silver rows after it.  Touched suburbs are re-aggregated from all their
    rows; untouched suburbs of touched states are carried over; the touched
    states are re-ranked.  Rows of other states are not returned, since
    they do not change.
    """
    touched = suburb_rows(arrived).select(*KEYS).distinct()
    touched_states = touched.select("state").distinct()
    recomputed = suburb_aggregates(_null_safe_semi(suburb_rows(silver), touched, KEYS, "left_semi"))
    carried = _null_safe_semi(previous, touched, KEYS, "left_anti").drop("rent_rank_in_state")
    in_touched_states = _null_safe_semi(carried.unionByName(recomputed), touched_states, ("state",), "left_semi")
    return rank_suburbs(in_touched_states).select(*previous.columns)


def refresh_suburb_summary(previous: DataFrame, silver: DataFrame, arrived: DataFrame) -> DataFrame:
    """The whole suburb summary after the append: untouched states as they
    were, touched states refreshed."""
    touched_states = suburb_rows(arrived).select("state").distinct()
    untouched = _null_safe_semi(previous, touched_states, ("state",), "left_anti")
    return untouched.unionByName(refresh_touched_states(previous, silver, arrived))
