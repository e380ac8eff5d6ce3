"""Joins against lookup tables.

Area, suburb and census lookups are small and fixed in size, but they are
still only broadcast after their row count is checked against a bound. Above
it both sides are shuffled. The planner isn't asked: it judges by the size of
files, where millions of keys can take a few megabytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every executor.
LOOKUP_MAX_ROWS = 200_000


def fits_broadcast(lookup: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> bool:
    """True when ``lookup`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return lookup.limit(max_rows + 1).count() <= max_rows


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Column | str | list,
    how: str = "inner",
    max_rows: int = LOOKUP_MAX_ROWS,
) -> DataFrame:
    """Join a large ``df`` to a lookup, broadcasting the lookup if and only if its
    size is proven small."""
    lookup = F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup.hint("merge")
    return df.join(lookup, on, how)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL matches NULL, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else (cond & c)
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
