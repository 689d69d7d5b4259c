"""Readers and writers: the delivered feed, delivered CSV files and layer tables."""

from rentlake.sources.feed import Feed
from rentlake.sources.lake import Lake, LoadResult

__all__ = ["Feed", "Lake", "LoadResult"]
