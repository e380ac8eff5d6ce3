"""Storing gold tables organised by their surrogate key.

Each table is range-partitioned on its key and sorted within files, so the
files cover disjoint key ranges and Parquet's per-row-group min/max
statistics let a key lookup or a join on the key skip everything else. The
file count follows the row count (``rows_per_file``), so files stay a
reasonable size at any scale.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_FILE = 2_000_000


def write_keyed(df: DataFrame, key: str, path: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> int:
    """Write ``df`` to ``path`` range-partitioned and sorted on ``key``; returns the row count."""
    rows = df.count()
    files = max(1, math.ceil(rows / rows_per_file))
    df.repartitionByRange(files, F.col(key)).sortWithinPartitions(key).write.mode("overwrite").parquet(path)
    return rows


def lookup(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose key equals ``value``; the equality reaches the Parquet scan
    as a pushed filter, which skips row groups outside the key's range."""
    return df.where(F.col(key) == F.lit(value))
